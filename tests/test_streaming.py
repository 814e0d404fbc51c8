"""Test that streaming results are independent of batching, row order and restarts."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    HEADER,
    append_rows,
    assert_same_rows,
    at,
    to_multiset,
    make_feed_line,
    feed_rows,
    run_sql,
    list_scratch_dirs,
    write_tables,
)
from vinledger.functions.dates import DEFAULT_WINDOW, ReleaseWindow
from vinledger.plans import published
from vinledger.sources import tables as table_sources
from vinledger.sources.ledger import read_ledger
from vinledger.sources.store import Store
from vinledger.sources.tables import FolderTables
from vinledger.sql_texts import load_sql
from vinledger.streaming import queries, runner
from vinledger.streaming.feed_runs import batch_run_id, reconcile_new_files

STREAMED_TABLES = {
    "stream_ledger_release": ["deliveries"],
    "stream_feed_delivery_match": ["feed_rows", "deliveries"],
    "stream_overdue_vins": ["feed_rows", "deliveries"],
    "stream_feed_dedup": ["feed_rows"],
    "stream_dealer_windows": ["feed_rows"],
    "stream_survey_eligibility": ["feed_rows"],
}


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that fails a job just before or just after it publishes its first commit."""
    original_publish = Store.publish

    def run_with_failure(job, after_publishing: bool) -> None:
        def failing_publish(*args):
            if after_publishing:
                original_publish(*args)
            raise OSError("machine lost")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Store, "publish", failing_publish)
            job()

    return run_with_failure


@pytest.fixture
def reductions(monkeypatch) -> list:
    """Record one entry each time the reduced static side of a stream is materialized."""
    calls = []
    original_materialize = runner.materialize

    def materialize_spy(df, **options):
        calls.append(None)
        return original_materialize(df, **options)

    monkeypatch.setattr(runner, "materialize", materialize_spy)
    return calls


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_recovers_from_crashes_with_out_of_order_rows(
    spark, store, tmp_path, crash, name
):
    tables = generate_edge_case_tables(seed=3)
    streamed_tables = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    for rows in streamed_tables.values():
        random.Random(0).shuffle(rows)
    data_dir = write_tables(tmp_path, **tables)

    def run_query():
        return getattr(queries, name)(spark, data_dir, store.root)

    for batch_index in range(3):
        for table, rows in streamed_tables.items():
            append_rows(tmp_path, table, rows[batch_index::3])
        if batch_index:
            crash(run_query, after_publishing=batch_index == 1)
        result_df = run_query()
    assert_same_rows(result_df, run_sql(load_sql(name), data_dir))


def test_late_arriving_confirmation_retracts_alert(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path, feed_rows=feed_rows({"vin": "A", "vehicle_type": "VP"})
    )
    alerts_df = queries.stream_overdue_vins(spark, data_dir, store.root)
    assert to_multiset(alerts_df) == Counter([("A", at(14), None)])

    append_rows(tmp_path, "deliveries", [{"vin": "A", "loaded_at": at(14)}])
    assert queries.stream_overdue_vins(spark, data_dir, store.root).isEmpty()


def test_deadline_triggers_alert_without_new_rows_or_rewriting_existing_alerts(
    spark, store, tmp_path
):
    def get_alerts_on(day: int) -> set:
        window = ReleaseWindow(date(2024, 6, day))
        return set(
            to_multiset(
                queries.stream_overdue_vins(spark, data_dir, store.root, window), "vin"
            )
        )

    rows = (
        {"vin": str(day), "vehicle_type": "VP", "arrived_at": at(day)} for day in (0, 5)
    )
    data_dir = write_tables(tmp_path, feed_rows=feed_rows(*rows))
    assert get_alerts_on(16) == {("0",)}
    assert get_alerts_on(25) == {("0",), ("5",)}
    latest_part = store.head().folders("overdue_alert_changes")[-1]
    assert to_multiset(spark.read.parquet(latest_part), "vin") == Counter([("5",)])


@pytest.mark.parametrize("name", ["stream_ledger_release", "stream_dealer_windows"])
def test_static_side_is_materialized_once(
    spark, store, tmp_path, monkeypatch, reductions, name
):
    monkeypatch.setattr(table_sources, "_BYTES_PER_BATCH", 1)
    tables, [streamed_table] = generate_edge_case_tables(seed=3), STREAMED_TABLES[name]
    append_rows(tmp_path, streamed_table, tables[streamed_table][::2])
    data_dir = write_tables(tmp_path, **tables)
    initial_dirs = list_scratch_dirs(spark)

    result_df = getattr(queries, name)(spark, data_dir, store.root)
    assert_same_rows(result_df, run_sql(load_sql(name), data_dir))
    assert (store.head().number, len(reductions), list_scratch_dirs(spark)) == (
        2,
        1,
        initial_dirs,
    )


def test_bad_files_do_not_block_stream_and_each_run_publishes_all_outputs(
    spark, empty_dir, store, tmp_path
):
    def ingest_files(files: dict[str, str]) -> None:
        for name, text in files.items():
            (landing_dir / name).write_text(text)
        reconcile_new_files(
            str(landing_dir), FolderTables(spark, empty_dir), store, DEFAULT_WINDOW
        )

    landing_dir = tmp_path / "inbox"
    columns = HEADER.split(";")
    landing_dir.mkdir()
    ingest_files(
        {
            "full [1] 100%.csv": f"{HEADER}\n{make_feed_line(vin='A')}",
            "no remarks.csv": f"{';'.join(columns[:-1])}\n{make_feed_line(vin='B')[:-1]}",
            "reordered.csv": f"{';'.join(columns[::-1])}\n{make_feed_line(remarks='C')}",
            "_hidden.csv": f"{HEADER}\n{make_feed_line(vin='D')}",
            "not zipped.gz": HEADER,
        }
    )
    verdicts = to_multiset(store.read("file_quarantine", "verdict STRING"))
    assert verdicts == Counter([("hidden_name",), ("unreadable",)])
    ingest_files({"later.csv": f"{HEADER}\n{make_feed_line(vin='A')}"})

    expected_histories = [
        ("A", 2, ("No",), 0),
        ("B", 1, ("No",), 0),
        ("C", 1, ("No",), 0),
    ]
    assert to_multiset(published.vin_histories(store)) == Counter(expected_histories)
    first_commit, second_commit = (
        store.find(batch_run_id(batch_id)) for batch_id in range(2)
    )
    for output in (
        "feed_backup",
        "vin_status",
        "run_audit",
        "change_report",
        "report_files",
    ):
        assert [] != first_commit.folders(output) != second_commit.folders(output)


def test_due_vins_are_released_before_any_file_arrives(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path, **{**generate_edge_case_tables(seed=3), "feed_rows": []}
    )
    landing_dir = Path(tmp_path, "inbox")
    landing_dir.mkdir()
    reconcile_new_files(
        str(landing_dir), FolderTables(spark, data_dir), store, DEFAULT_WINDOW
    )
    ledger_df = read_ledger(store).drop("extras", "copies")
    assert_same_rows(ledger_df, run_sql(load_sql("ledger_next"), data_dir))
