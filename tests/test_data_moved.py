"""Test the shuffle volume and output size of large jobs. All names, contacts and text are synthetic.

One column is padded with long random text, so shuffle bytes show how many times it was shuffled.
"""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tests.support import (
    JUNE,
    assert_same_rows,
    to_multiset,
    feed_rows,
    run_sql,
    write_tables,
)
from tests.task_load import SMALL_CLUSTER_CONF, PeakMetrics, measure_peak_metrics
from vinledger.catalog import all_queries
from vinledger.learning import linkage
from vinledger.matching.buyers import find_similar_names
from vinledger.operators import gathering
from vinledger.plans.published import vin_histories
from vinledger.sales.report import REPORT_HEADINGS
from vinledger.sources.tables import FolderTables
from vinledger.sql_texts import load_sql

ROWS = 1_000
TEXT_BYTES = 4_000
TOTAL_TEXT_BYTES = ROWS * TEXT_BYTES


def _make_long_text(seed: int) -> str:
    return random.Random(seed).randbytes(TEXT_BYTES // 2).hex()


def test_names_in_small_groups_are_compared_without_signatures(spark):
    names_df = spark.range(ROWS).selectExpr(
        "id DIV 2 AS phone", "concat('QUIJOZANDO', id) AS text"
    )
    metrics = measure_peak_metrics(
        spark, lambda: find_similar_names(names_df, ["phone"], by_length=True).toArrow()
    )
    assert 0 < metrics.shuffled_rows < 10 * ROWS


def test_common_contacts_are_discounted_without_shuffling_buyers(
    spark, configure, tmp_path
):
    rows = (
        {"buyer_id": n, "phone": f"{n % 2 * n:07d}", "doc_type": _make_long_text(n)}
        for n in range(ROWS)
    )
    buyers_df = FolderTables(spark, write_tables(tmp_path, buyers=rows)).buyers
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    metrics = measure_peak_metrics(
        spark, lambda: linkage.build_match_attributes(buyers_df).toArrow()
    )
    assert 0 < metrics.shuffled_bytes < TOTAL_TEXT_BYTES / 2


def test_report_details_are_counted_without_shuffling_them(spark, store):
    rows = [("vin", _make_long_text(n // 2), str(n)) for n in range(ROWS)]
    blank_columns = dict.fromkeys(
        REPORT_HEADINGS.keys() - {"vin", "surname", "status"}, lit("")
    )
    report_df = (
        spark.createDataFrame(rows, "vin STRING, surname STRING, status STRING")
        .withColumns({**blank_columns, "handed_over_on": lit(JUNE.date())})
        .withColumnsRenamed(REPORT_HEADINGS)
    )
    store.replace_all("run", change_report=report_df, next_feed=spark.range(0))
    histories_df = vin_histories(store)
    assert (
        0
        < measure_peak_metrics(spark, histories_df.toArrow).shuffled_bytes
        < TOTAL_TEXT_BYTES / 10
    )
    assert to_multiset(histories_df, "vin", "report_details") == {("vin", ROWS // 2): 1}


def _verify_and_measure_query(spark, query_name: str, data_dir: str) -> PeakMetrics:
    """Assert that a query's rows match its reference SQL and return its peak metrics."""
    expected = run_sql(load_sql(query_name), data_dir)
    assert expected.num_rows
    return measure_peak_metrics(
        spark,
        lambda: assert_same_rows(all_queries()[query_name](spark, data_dir), expected),
    )


def _make_deliveries(count: int) -> list[dict]:
    return [
        {"vin": str(n), "delivered_on": JUNE.date(), "loaded_at": JUNE}
        for n in range(count)
    ]


def test_released_ledger_rows_are_not_shuffled(spark, configure, tmp_path):
    ledger_rows = [
        {"vin": str(n), "state": 1, "remarks": _make_long_text(n)} for n in range(ROWS)
    ]
    ledger_rows.append({"vin": "0", "state": 0, "vehicle_type": "VP"})
    data_dir = write_tables(
        tmp_path, feed_ledger=ledger_rows, deliveries=_make_deliveries(ROWS)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        0
        < _verify_and_measure_query(spark, "ledger_next", data_dir).shuffled_bytes
        < TOTAL_TEXT_BYTES / 10
    )


def _make_sales_tables(vehicle_count: int, buyers: int) -> dict[str, list[dict]]:
    """Build sales tables with reportable vehicles assigned round-robin to `buyers` buyers."""
    sale = {
        "model_code": "m",
        "sale_code": "7",
        "sold_on": JUNE.date(),
        "handed_over_at": JUNE,
    }
    buyer = {"doc_type": "CC", "city_code": "c", "email": "buyer@mail.test"}
    codes = [("model", "m"), ("city", "c"), ("department", "d")]
    return {
        "vehicles": [
            {**sale, "vin": str(n), "doc_number": str(n % buyers), "doc_type": "CC"}
            for n in range(vehicle_count)
        ],
        "buyers": [
            {**buyer, "buyer_id": n, "doc_number": str(n)} for n in range(buyers)
        ],
        "code_lists": [
            {"kind": kind, "code": code, "parent_code": "d"} for kind, code in codes
        ],
    }


def test_final_survey_records_are_not_shuffled(spark, tmp_path):
    tables = _make_sales_tables(ROWS, buyers=10)
    tables["buyers"] = [
        {**buyer, "surname": _make_long_text(0)} for buyer in tables["buyers"]
    ]
    metrics = _verify_and_measure_query(
        spark, "survey_master_extract", write_tables(tmp_path, **tables)
    )
    assert 0 < metrics.shuffled_bytes < TOTAL_TEXT_BYTES / 2


# Target about 1,000 rows per task. Key sizes stay well below Spark's skew-splitting threshold.
_SMALL_TASKS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_sliced_matches_standard_join(spark, configure, how):
    def make_join_input(value_col: str, rows_per_key: dict[str | None, int]):
        rows = [
            {"key": key, value_col: n or None}
            for key, count in rows_per_key.items()
            for n in range(count)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    sales_df = make_join_input(
        "sale", {"fleet": 2_500, "shared": 2, "small": 3, "unknown": 1_500, None: 1_200}
    )
    sales_df = sales_df.union(spark.range(2_500).selectExpr("'shared'", "1"))
    buyers_df = make_join_input(
        "buyer", {"fleet": 2, "shared": 2_500, "small": 2, "idle": 1_500, None: 1}
    )
    configure(_SMALL_TASKS_CONF)
    expected = sales_df.distinct().join(buyers_df, "key", how).toArrow()
    assert_same_rows(
        gathering.join_sliced(sales_df, buyers_df, ["key"], how).distinct(), expected
    )


def test_published_tables_are_smaller_than_default_parquet(spark, store, tmp_path):
    def get_parquet_size(folder: str | Path) -> int:
        return sum(file.stat().st_size for file in Path(folder).glob("*.parquet"))

    df = spark.createDataFrame(
        [(_make_long_text(n),) for n in range(ROWS)], "text STRING"
    )
    df.write.parquet(str(tmp_path / "default"))
    assert (
        0
        < get_parquet_size(store.write("texts", df))
        < 0.7 * get_parquet_size(tmp_path / "default")
    )


def test_large_run_shuffles_sales_only_by_vin_and_document(spark, configure, tmp_path):
    tables = _make_sales_tables(ROWS, ROWS)
    indexed_sales = enumerate(tables["vehicles"])
    tables["vehicles"] = [
        {**sale, "reason": _make_long_text(n)} for n, sale in indexed_sales
    ]
    feed = feed_rows(*({"vin": str(n)} for n in range(ROWS)))
    data_dir = write_tables(
        tmp_path, **tables, feed_rows=feed, deliveries=_make_deliveries(ROWS)
    )
    configure(SMALL_CLUSTER_CONF)
    assert (
        0
        < _verify_and_measure_query(spark, "change_report", data_dir).shuffled_bytes
        < 3 * TOTAL_TEXT_BYTES
    )
