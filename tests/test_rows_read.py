"""Test table scan counts for the large jobs. All VINs, documents and addresses are synthetic.

One table is much larger than the others, so its scan count can be inferred from total rows read.
"""

from collections import Counter

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    HEADER,
    JUNE,
    assert_same_rows,
    to_multiset,
    make_feed_line,
    run_sql,
    write_tables,
)
from tests.task_load import measure_peak_metrics
from vinledger.catalog import all_queries
from vinledger.functions.dates import DEFAULT_WINDOW
from vinledger.operators.gathering import PartitionPlan, count_rows
from vinledger.plans.published import read_statuses
from vinledger.sales.report import survey_records
from vinledger.sources.tables import FolderTables
from vinledger.sql_texts import load_sql
from vinledger.streaming.feed_runs import reconcile_new_files

ROWS = 100_000


def test_single_batch_scans_deliveries_once(spark, store, tmp_path):
    confirmed_vins = [*map(str, range(ROWS)), "0", "", None]
    deliveries = [
        {"vin": vin, "delivered_on": JUNE.date(), "loaded_at": JUNE}
        for vin in confirmed_vins
    ]
    ledger = [
        {"vin": vin, "vehicle_type": "VP", "state": 0} for vin in ("1", "1", None)
    ]
    tables = FolderTables(
        spark, write_tables(tmp_path, deliveries=deliveries, feed_ledger=ledger)
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    lines = (make_feed_line(vin=vin) for vin in ("0", "0", "", " ", "new"))
    (inbox / "feed.csv").write_text("\n".join([HEADER, *lines]))

    def run_job() -> None:
        reconcile_new_files(
            str(inbox),
            tables,
            store,
            DEFAULT_WINDOW,
            only=["vin_status", "ledger_next"],
        )

    assert measure_peak_metrics(spark, run_job).rows_read // ROWS == 1
    expected = [("0", "Si"), ("", "Si"), (" ", "No"), ("new", "No"), ("1", "Procesado")]
    assert to_multiset(read_statuses(store, store.head())) == Counter(expected)


def _count_scans(spark, query_name: str, data_dir: str) -> int:
    """Assert that a query matches its reference SQL and return the large table's scan count."""
    expected = run_sql(load_sql(query_name), data_dir)
    assert expected.num_rows > 1
    metrics = measure_peak_metrics(
        spark,
        lambda: assert_same_rows(all_queries()[query_name](spark, data_dir), expected),
    )
    return metrics.rows_read // ROWS


def _write_edge_case_tables(data_dir, **extra_rows: list[dict]) -> str:
    """Write tables with nulls, duplicates and malformed VINs, plus any extra rows per table."""
    tables = {
        name: [*rows, *extra_rows.get(name, ())]
        for name, rows in generate_edge_case_tables(seed=2).items()
    }
    return write_tables(data_dir, **tables)


def _make_inactive_buyers() -> list[dict]:
    return [{"buyer_id": ROWS + n, "doc_number": f"idle {n}"} for n in range(ROWS)]


@pytest.mark.parametrize(
    ("untouched", "scans"), [(0, 3), (4_000, 2)], ids=["large", "small"]
)
def test_change_report_does_not_rescan_buyers_per_join_key(
    spark, tmp_path, untouched, scans
):
    vehicles = [{"vin": f"untouched {n}"} for n in range(untouched)]
    data_dir = _write_edge_case_tables(
        tmp_path, buyers=_make_inactive_buyers(), vehicles=vehicles
    )
    assert _count_scans(spark, "change_report", data_dir) == scans


def test_precomputed_buyer_bucket_counts_match_partition_plan_inputs(
    spark, awkward_dir, monkeypatch
):
    calls, original_of = {}, PartitionPlan.of

    def record_call(keys, *dfs, counts):
        calls[tuple(keys)] = dfs, counts
        return original_of(keys, *dfs, counts=counts)

    monkeypatch.setattr(PartitionPlan, "of", record_call)
    survey_records(FolderTables(spark, awkward_dir))
    dfs, counts = calls["origin", "key"]
    assert counts and counts == count_rows(["origin", "key"], *dfs)


def test_export_detects_fleet_with_one_vehicle_scan(spark, configure, tmp_path):
    fleet_key = {"doc_type": "NIT", "doc_number": "fleet"}
    sale = {
        **fleet_key,
        "sale_code": "7",
        "sold_on": JUNE.date(),
        "handed_over_at": JUNE,
    }
    codes = [("model", "van"), ("city", "port"), ("department", "coast")]
    data_dir = _write_edge_case_tables(
        tmp_path,
        vehicles=[
            {
                **sale,
                "vin": f"van {n}",
                "model_code": "van" if n < 1_500 else "unlisted",
            }
            for n in range(ROWS)
        ],
        feed_rows=[
            {"row_id": ROWS + n, "arrived_at": JUNE, "vin": f"van {n}"}
            for n in range(ROWS // 9)
        ],
        buyers=[
            {**fleet_key, "buyer_id": ROWS, "city_code": "port"},
            {"buyer_id": ROWS + 1, "email": "lessee@mail.test"},
        ],
        company_deals=[
            {"vin": vin, "end_buyer_id": ROWS + 1} for vin in ("van 1", "van 1", None)
        ],
        code_lists=[
            {"kind": kind, "code": code, "parent_code": "coast"} for kind, code in codes
        ],
    )
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    # One vehicle scan each for the row count, join keys, fleet lookups, other lookups and sales.
    assert _count_scans(spark, "change_report_export", data_dir) == 5
