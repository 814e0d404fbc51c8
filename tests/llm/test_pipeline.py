import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    unpack_token_ids,
    documents,
    generate_junk_text,
    generate_prose,
    token_ids,
)
from tests.support import to_multiset

CLEAN_DOC_IDS = range(100, 220)
JUNK_DOC_IDS = range(300, 360)
EXACT_COPY, NEAR_COPY = 400, 401


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    rows_with_source = [
        (*row, ("a", "b", "c", None)[(row[0] or 0) % 4]) for row in rows
    ]
    documents(spark, rows_with_source, ", source STRING").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id BIGINT, quality INT")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rows = [
        *((i, generate_prose(i, 4000 if i == 101 else i)) for i in CLEAN_DOC_IDS),
        *((i, generate_junk_text(i)) for i in JUNK_DOC_IDS),
        (EXACT_COPY, generate_prose(100, 100).replace("\n", " \n")),
        (NEAR_COPY, generate_prose(101, 4000) + " again."),
        *EDGE_CASE_DOCS,
    ]
    labels = [(i, 1) for i in CLEAN_DOC_IDS[::2]] + [(i, 0) for i in JUNK_DOC_IDS[::2]]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_pipeline_applies_each_stage_and_preserves_curriculum_order(
    spark, corpus, tmp_path
):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes and set(
            to_multiset(docs, *CONFLICTING_COLUMNS)
        ) == {tuple(CONFLICTING_COLUMNS)}
        result = stage(spark, docs, corpus)
        result.write.parquet(str(tmp_path / name))
        results.append(result.collect())
        docs = spark.read.parquet(str(tmp_path / name))

    *filtered, mixed, sequences = results
    quality_ids, exact_dedup_ids, near_dedup_ids = (
        {row.doc_id for row in rows} for rows in filtered
    )
    assert quality_ids.isdisjoint(JUNK_DOC_IDS) and near_dedup_ids.issuperset(
        CLEAN_DOC_IDS
    )
    assert (
        EXACT_COPY in quality_ids - exact_dedup_ids
        and NEAR_COPY in exact_dedup_ids - near_dedup_ids
    )
    assert (
        len({row.text for row in mixed}) < len(mixed)
        and {r.doc_id for r in mixed} < near_dedup_ids
    )

    expected = [token for row in mixed for token in token_ids(row.text, 1)]
    packed = [token for row in sorted(sequences) for token in unpack_token_ids(row.ids)]
    assert packed[: len(expected)] == expected and not any(packed[len(expected) :])
    assert sorted(corpus_pipeline.run(spark, corpus).collect()) == sorted(sequences)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
