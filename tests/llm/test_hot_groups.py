"""Data skew tests, where one text, id, source or host accounts for a third of all rows.

No single task may receive all rows of the hot key, and row counts must not grow quadratically.
"""

import pyarrow as pa
import pyarrow.dataset as ds
import pytest

from tests.llm.support import generate_prose
from tests.task_load import SMALL_CLUSTER_CONF, measure_peak_metrics
from vinledger.llm import documents, queries
from vinledger.llm.chat import format_conversations
from vinledger.llm.lm_scoring import cross_entropy_difference
from vinledger.llm.tables import read_table
from vinledger.llm.token_files import read_token_files, write_token_files

ROWS = 6_000


@pytest.fixture(scope="module")
def hot_corpus(tmp_path_factory) -> str:
    """Write a skewed synthetic corpus: every third row has the same text, source and host."""
    data_dir = tmp_path_factory.mktemp("hot")
    keys = [n if n % 3 else 0 for n in range(ROWS)]
    data = {
        "doc_id": range(ROWS),
        "page_id": range(ROWS),
        "text": [generate_prose(key, 12) for key in keys],
        "source": [str(key % 9) for key in keys],
        "url": [f"https://site{key}.example.net/en/{n}" for n, key in enumerate(keys)],
    }
    data["text"][1:3] = (
        f"{generate_prose(1, 3000)} Edition {edition}" for edition in (1, 2)
    )
    write_options = {"max_rows_per_file": ROWS // 8, "max_rows_per_group": ROWS // 8}
    for name in ("documents", "pages"):
        ds.write_dataset(
            pa.table(data),
            data_dir / f"{name}.parquet",
            format="parquet",
            **write_options,
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "curriculum_mix", "url_verdicts"]
)
def test_queries_avoid_task_skew_and_row_explosion(
    spark, configure, hot_corpus, monkeypatch, name
):
    def run_job() -> None:
        assert getattr(queries, name)(spark, hot_corpus).toArrow().num_rows == ROWS

    monkeypatch.setattr(documents, "_MAX_BROADCAST_ROWS", 0)
    configure(SMALL_CLUSTER_CONF)
    metrics = measure_peak_metrics(spark, run_job)
    assert 0 < metrics.rows_into_one_task < ROWS // 3
    assert metrics.rows_out_of_one_operator <= 6 * ROWS


def test_chat_formatting_avoids_skew_on_tied_turn_numbers(spark, configure, hot_corpus):
    messages = read_table(spark, hot_corpus, "documents").selectExpr(
        "source AS conv_id", "0 AS turn", "'user' AS role", "url AS text"
    )

    def run_job() -> None:
        parts = format_conversations(messages).toArrow()["formatted"].to_pylist()
        counts = [formatted.count("https://") for formatted in parts]
        assert (sum(counts), max(counts)) == (ROWS, 1024)

    configure(SMALL_CLUSTER_CONF)
    assert 0 < measure_peak_metrics(spark, run_job).rows_into_one_task < ROWS // 3


@pytest.fixture
def hot_ids(spark, hot_corpus):
    """Return documents where a third are exact duplicates and another third share only an id."""
    docs = read_table(spark, hot_corpus, "documents")
    return docs.selectExpr("IF(doc_id % 3 < 2, doc_id % 3, doc_id) AS doc_id", "text")


def test_lm_scoring_avoids_skew_on_hot_ids(spark, configure, hot_ids):
    def run_job() -> None:
        target = spark.range(2).toDF("doc_id")
        scores = cross_entropy_difference(hot_ids, target, block_bytes=20_000).toArrow()
        assert (scores.num_rows, sum(scores["in_target"].to_pylist())) == (
            ROWS,
            2 * ROWS // 3,
        )

    configure(SMALL_CLUSTER_CONF)
    assert 0 < measure_peak_metrics(spark, run_job).rows_into_one_task < ROWS // 3


def test_token_file_write_avoids_skew_on_hot_ids(
    spark, configure, hot_ids, vocabulary, tmp_path
):
    configure(SMALL_CLUSTER_CONF)
    metrics = measure_peak_metrics(
        spark, lambda: write_token_files(hot_ids, str(tmp_path), vocabulary, 2)
    )
    assert 0 < metrics.rows_into_one_task < ROWS // 3
    written = read_token_files(spark, str(tmp_path)).toArrow().sort_by("start")
    assert written["doc_id"].to_pylist() == sorted(
        hot_ids.toArrow()["doc_id"].to_pylist()
    )
