"""Test query plan properties that affect performance on a large cluster."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from tests.support import sample_dir
from vinledger.catalog import all_queries
from vinledger.feed.cleaning import get_clean_rows, flag_rejected_rows
from vinledger.sales.report import build_change_report
from vinledger.sources.scratch import materialize
from vinledger.sources.tables import FolderTables

QUERIES = all_queries()
# Queries that take out_dir read their results back from a store, so their plans are uninformative.
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "out_dir" not in inspect.signature(query).parameters
]
JIT_HUGE_METHOD_LIMIT = 8_000


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_global_window(
    spark, configure, empty_dir, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = _get_executed_plan(QUERIES[name](spark, empty_dir))
    assert not re.search("Python|Pandas|CartesianProduct|Broadcast", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_vehicle_report_uses_full_join_keys_and_avoids_lookup_shuffles(spark):
    plan = _get_executed_plan(QUERIES["vehicle_report"](spark, sample_dir("sf0.1")))
    assert not re.search(r"Join .*\(origin", plan)
    assert not re.search(r"hashpartitioning\((\w+_code|showroom_id)#\w+, \d", plan)


@pytest.fixture
def large_tables(spark, configure) -> FolderTables:
    """Return sample tables with Spark configured to broadcast only the static lookup tables.

    AQE is disabled so that plans show all exchange reuse.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    configure({"spark.sql.adaptive.enabled": "false"})
    return FolderTables(spark, sample_dir("sf0.1"))


@pytest.mark.parametrize(
    ("name", "shuffles", "scans"),
    [("vehicle_report", 18, 2), ("vehicle_mail_fallback", 9, 1)],
)
def test_shuffle_and_buyer_scan_counts_are_bounded(
    spark, large_tables, name, shuffles, scans
):
    plan = _get_executed_plan(QUERIES[name](spark, large_tables))
    assert len(re.findall("- Exchange ", plan)) <= shuffles
    assert (
        len(re.findall(r"FileScan parquet \[.*doc_number#.*(email|surname)#", plan))
        == scans
    )


def test_small_change_report_does_not_shuffle_historical_data(large_tables):
    vins_df = large_tables.vehicles.select("vin").limit(20).distinct()
    changes_df = vins_df.selectExpr(
        "vin", "array('Si') AS statuses", "false AS consent_changed"
    )
    report_df = build_change_report(materialize(changes_df), large_tables)
    assert report_df.collect()

    def count_shuffled_rows(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    assert (
        0 < count_shuffled_rows(report_df._jdf.queryExecution().executedPlan()) < 1_000
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, configure, awkward_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = _get_executed_plan(QUERIES["ledger_release"](spark, awkward_dir))
    assert "EqualTo(state,0)" in plan and "EqualTo(vehicle_type,VP)" in plan
    assert "GreaterThanOrEqual(delivered_on,2024-05-31)" in plan
    assert "ReadSchema: struct<vin:string,delivered_on:date>" in plan


def test_vin_status_shuffles_each_input_once(spark, configure, awkward_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = _get_executed_plan(QUERIES["vin_status"](spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 2)


def test_top_fleet_buyers_uses_partial_window_group_limit(spark, awkward_dir):
    plan = _get_executed_plan(QUERIES["top_fleet_buyers"](spark, awkward_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_cleaning_codegen_stays_within_jit_method_size_limit(spark, awkward_dir):
    clean_df = get_clean_rows(
        flag_rejected_rows(FolderTables(spark, awkward_dir).feed_rows)
    )
    code = spark._jvm.PythonSQLUtils.explainString(
        clean_df._jdf.queryExecution(), "codegen"
    )
    method_sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert 0 < max(method_sizes) <= JIT_HUGE_METHOD_LIMIT
