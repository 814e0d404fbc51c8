"""End-to-end tests of the daily run, using synthetic VINs named after the scenario they cover."""

import csv
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.support import (
    HEADER,
    JUNE,
    append_rows,
    to_multiset,
    make_feed_line,
    list_scratch_dirs,
    write_tables,
)
from vinledger.feed.repair import repair_rejects
from vinledger.functions.dates import ReleaseWindow
from vinledger.ledger.expiry import expire_ledger, read_expired
from vinledger.ledger.upkeep import compact_ledger
from vinledger.monitoring.queries import unreported_deliveries
from vinledger.plans import published, queries
from vinledger.plans.run import Run, RunSpec, StepFailed, run_daily, run_raw_files
from vinledger.sales.report import REPORT_HEADINGS
from vinledger.schema import CONTACT_CONSENTS
from vinledger.sources import feed_files
from vinledger.sources.feed_files import write_feed
from vinledger.sources.ledger import RELEASED_PART, import_ledger, read_ledger
from vinledger.sources.store import Commit, Store
from vinledger.sources.tables import FolderTables, Tables

MONDAY_MORNING = datetime(2024, 6, 10, 8, 5, 9, tzinfo=UTC)
MONDAY_RUN = RunSpec("monday", ReleaseWindow(date(2024, 6, 10), 7), MONDAY_MORNING)
TUESDAY_RUN = RunSpec("tuesday", ReleaseWindow(date(2024, 6, 11), 7))
FEED_AND_LEDGER = ["next_feed", "ledger_next"]

CONSENT_GAP = {**dict.fromkeys(CONTACT_CONSENTS, "Y"), "survey_ok": "N"}
FEED = [
    make_feed_line(vin="confirmed", vehicle_type="VP", phone1="0412.0", **CONSENT_GAP),
    make_feed_line(vin="taxi", vehicle_type="VU"),
    make_feed_line(vin="early", vehicle_type="VP", delivery_date="09/06/2024"),
    make_feed_line(vin="early", vehicle_type="VP", delivery_date="09/06/2024"),
    make_feed_line(vin="garbled", vehicle_type="VP", phone2="S/N"),
    "short;VP",
]


def _make_confirmation(vin: str, delivered_on: date) -> dict:
    return {"vin": vin, "delivered_on": delivered_on, "loaded_at": JUNE}


def _make_tables(spark, folder: Path) -> Tables:
    pending_row = {"vehicle_type": "VP", "delivery_date": "01/05/2024", "state": 0}
    document = {"doc_number": "1", "doc_type": "CC"}
    sale = {
        "model_code": "m",
        "sold_on": JUNE.date(),
        "handed_over_at": JUNE,
        "sale_code": "7",
    }
    sale["service"] = "PAR"
    data_dir = write_tables(
        folder,
        feed_ledger=[
            {**pending_row, "vin": "due"},
            {**pending_row, "vin": "due"},
            {**pending_row, "vin": "due", "vehicle_type": "VU"},
            {**pending_row, "vin": "stranded"},
            {**pending_row, "vin": "requested"},
        ],
        deliveries=[
            _make_confirmation("confirmed", date(2024, 1, 2)),
            _make_confirmation("taxi", date(2024, 6, 9)),
            _make_confirmation("due", date(2024, 6, 3)),
            _make_confirmation("due", date(2023, 6, 3)),
            _make_confirmation("stranded", date(2024, 6, 2)),
        ],
        resend_list=[{"vin": "requested"}, {"vin": "due"}],
        vehicles=[
            {"vin": vin, **document, **sale} for vin in ("confirmed", "due", "stranded")
        ],
        buyers=[{"buyer_id": 1, **document, "city_code": "c"}],
        code_lists=[
            {"kind": "model", "code": "m"},
            {"kind": "city", "code": "c", "parent_code": "d"},
            {"kind": "department", "code": "d"},
        ],
    )
    return FolderTables(spark, data_dir)


def _write_feed_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def _read_sent_rows(store: Store, commit: Commit) -> Counter:
    return to_multiset(published.read_next_feed(store, commit), "vin", "delivery_date")


def _read_output_rows(commit: Commit, output: str) -> list[dict]:
    files = Path(*commit.folders(output)).glob("*.csv")
    lines_per_file = (file.read_text().splitlines() for file in files)
    return [
        row for lines in lines_per_file for row in csv.DictReader(lines, delimiter=";")
    ]


EXPECTED_FROM_LEDGER = Counter(
    [("due", "03/06/2024"), ("due", "03/06/2023"), ("requested", "01/05/2024")]
)
EXPECTED_SENT = EXPECTED_FROM_LEDGER + Counter([("confirmed", "02/01/2024")])
EXPECTED_LEDGER = Counter(
    {("due", 1): 3, ("stranded", 0): 1, ("requested", 0): 1, ("early", 0): 2}
)


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    return _make_tables(spark, tmp_path)


@pytest.fixture
def feed(tmp_path) -> str:
    return _write_feed_file(tmp_path / "feed.csv", HEADER, *FEED)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> tuple[Store, Commit]:
    folder = tmp_path_factory.mktemp("run")
    store = Store(spark, str(folder / "out"))
    feed = _write_feed_file(folder / "feed.csv", HEADER, *FEED)
    return store, run_daily(feed, _make_tables(spark, folder), store, MONDAY_RUN)


def test_next_feed_contains_confirmed_released_and_resent_rows(finished):
    assert _read_sent_rows(*finished) == EXPECTED_SENT
    [row] = [
        row
        for row in _read_output_rows(finished[1], "next_feed")
        if "confirmed" in row.values()
    ]
    assert ";".join(row) == HEADER
    assert ";".join(row.values()) == (
        "confirmed;VP;02/01/2024 12:00:00;02/01/2024;02/01/2024;;;412;;Y;Y;Y;Y;Y;02/01/2024;"
    )


def test_ledger_adds_unconfirmed_rows_and_marks_all_rows_of_released_vins(finished):
    assert to_multiset(read_ledger(*finished), "vin", "state") == EXPECTED_LEDGER


def test_report_lists_affected_vins_with_report_headings(spark, finished):
    actual = to_multiset(
        published.read_report(*finished), "vin", "status", "consent_changed"
    )
    assert actual == Counter(
        {("confirmed", "Si", "Si"): 1, ("due", "Procesado", "No"): 2}
    )
    assert "Vin" in spark.read.parquet(*finished[1].folders("change_report")).columns


def test_every_row_is_backed_up_or_quarantined(finished):
    assert finished[1].folders("feed_backup")[0].endswith("10062024.080509")
    assert published.read_backup(*finished).count() == len(FEED) - 2
    rejects = to_multiset(published.read_rejects(*finished), "vin", "bad_fields")
    assert rejects == Counter([("garbled", ("phone2",))])
    quarantine_df = finished[0].read(
        "line_quarantine", "line_no BIGINT, line_text STRING", finished[1]
    )
    assert to_multiset(quarantine_df) == Counter([(7, "short;VP")])


def test_audit_counts_each_stage(finished):
    audit_df = published.read_audit(*finished)
    assert set(to_multiset(audit_df, "run_id", "run_time")) == {
        ("monday", MONDAY_RUN.run_time)
    }
    assert {
        row.stage: (row.row_count, row.vin_count) for row in audit_df.collect()
    } == {
        "read": (5, 4),
        "rejected": (1, 1),
        "delivered": (2, 2),
        "parked": (2, 1),
        "released": (2, 1),
        "resent": (1, 1),
        "public": (0, 0),
    }


def test_counts_rows_in_published_outputs(finished):
    assert dict(published.count_output_rows(*finished).collect()) == {
        "next_feed": 4,
        "ledger_next": 7,
        "change_report": 3,
        "feed_backup": 4,
        "feed_rejects": 1,
    }


def test_rerunning_completed_run_id_is_idempotent(finished, tables, feed):
    store, commit = finished
    assert run_daily(feed, tables, store, MONDAY_RUN) == commit == store.head()


@pytest.mark.parametrize("lines", [(), (HEADER,)], ids=["zero bytes", "header only"])
def test_empty_feed_still_releases_and_resends(tables, store, tmp_path, lines):
    feed = _write_feed_file(tmp_path / "feed.csv", *lines)
    commit = run_daily(
        feed, tables, store, MONDAY_RUN, [*FEED_AND_LEDGER, "feed_backup"]
    )
    assert _read_sent_rows(store, commit) == EXPECTED_FROM_LEDGER
    assert to_multiset(read_ledger(store), "vin", "state")[("due", 1)] == 3
    assert not Path(store.root, "feed_backup").exists()


def test_empty_outputs_preserve_schema(spark, empty_dir, store, feed):
    commit = run_daily(feed, FolderTables(spark, empty_dir), store, MONDAY_RUN)
    files = Path(*commit.folders("next_feed")).glob("*.csv")
    assert [file.read_text() for file in files] == [HEADER + "\n"]
    assert len(spark.read.parquet(*commit.folders("change_report")).columns) == 19


@pytest.mark.parametrize("reconcile", [run_daily, run_raw_files])
@pytest.mark.parametrize("place", ["absent", "without files"])
def test_run_fails_when_feed_is_missing(tables, store, tmp_path, reconcile, place):
    (tmp_path / "without files").mkdir()
    with pytest.raises(StepFailed, match="read_feed"):
        reconcile(str(tmp_path / place), tables, store, MONDAY_RUN)
    assert store.head().number == 0


@pytest.mark.parametrize(
    ("owner", "method", "step"),
    [
        (Run, "write_next_feed", "next_feed"),
        (Run, "write_ledger", "ledger_next"),
        (Store, "publish", "publish"),
    ],
)
def test_failed_run_publishes_nothing_and_can_be_restarted(
    spark, tables, store, feed, monkeypatch, caplog, owner, method, step
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    initial_commit = import_ledger(store, tables)
    with monkeypatch.context() as patch, pytest.raises(StepFailed):
        patch.setattr(owner, method, raise_disk_full)
        run_daily(feed, tables, store, MONDAY_RUN, FEED_AND_LEDGER)
    assert f"step {step} failed: disk full" in caplog.text
    assert store.head() == initial_commit

    commit = run_daily(
        feed, tables, Store(spark, store.root), MONDAY_RUN, FEED_AND_LEDGER
    )
    assert _read_sent_rows(store, commit) == EXPECTED_SENT
    assert to_multiset(read_ledger(store), "vin", "state") == EXPECTED_LEDGER


def test_next_run_resumes_from_compacted_ledger(spark, tables, store, feed, tmp_path):
    steps = [*FEED_AND_LEDGER, "feed_backup", "run_audit"]
    monday_commit = run_daily(feed, tables, store, MONDAY_RUN, steps)
    compaction_commit = compact_ledger(store)
    append_rows(
        tmp_path, "deliveries", [_make_confirmation("early", date(2024, 6, 11))]
    )
    updated_tables = FolderTables(spark, str(tmp_path))
    tuesday_commit = run_daily(
        _write_feed_file(tmp_path / "none.csv"),
        updated_tables,
        store,
        TUESDAY_RUN,
        steps,
    )

    assert _read_sent_rows(store, tuesday_commit) == Counter(
        [("early", "11/06/2024"), ("requested", "01/05/2024")]
    )
    assert ("early", 1, 2) in to_multiset(read_ledger(store), "vin", "state", "copies")
    assert tuesday_commit.folders(RELEASED_PART)[:-1] == compaction_commit.folders(
        RELEASED_PART
    )
    released_audit_df = published.read_audit(store, tuesday_commit).filter(
        "stage = 'released'"
    )
    assert to_multiset(released_audit_df, "run_id", "row_count") == Counter(
        [("monday", 2), ("tuesday", 2)]
    )
    assert published.read_backup(store, monday_commit).count() == 4


def test_next_run_ingests_repaired_rejects(finished, tables, store, tmp_path):
    landing_dir = str(tmp_path / "inbox")
    write_feed(repair_rejects(published.read_rejects(*finished)), landing_dir)
    commit = run_daily(
        landing_dir, tables, store, TUESDAY_RUN, ["feed_backup", "feed_rejects"]
    )
    assert to_multiset(
        published.read_backup(store, commit), "vin", "phone2"
    ) == Counter([("garbled", "")])
    assert published.read_rejects(store, commit).isEmpty()


def test_expiry_archives_only_rows_ineligible_for_sending(tables, store, feed):
    for _ in range(2):
        expire_ledger(store, tables, MONDAY_RUN.window, grace_days=0)
        archived_rows = to_multiset(read_expired(store), "vin", "last_dated_on")
        assert archived_rows == Counter([("stranded", date(2024, 6, 2))])

    assert (
        _read_sent_rows(
            store, run_daily(feed, tables, store, MONDAY_RUN, FEED_AND_LEDGER)
        )
        == EXPECTED_SENT
    )
    retained_rows, expired_rows = (
        to_multiset(read(store), "vin", "state") for read in (read_ledger, read_expired)
    )
    assert retained_rows + expired_rows == EXPECTED_LEDGER


def test_extra_columns_pass_through_directly_and_via_ledger(
    spark, tables, store, tmp_path
):
    landing_dir = tmp_path / "inbox"
    _write_feed_file(
        landing_dir / "a.csv", f"COLOR;{HEADER}", f"red;{FEED[0]}", 'broken"line'
    )
    _write_feed_file(landing_dir / "b.csv", f"{HEADER};DOORS", f"{FEED[2]};5")
    _write_feed_file(landing_dir / "c.csv", "a,b", "1,2")
    steps = [*FEED_AND_LEDGER, "file_quarantine", "line_quarantine"]
    monday_commit = run_raw_files(str(landing_dir), tables, store, MONDAY_RUN, steps)

    colors = {
        row["SDI_VHCL.VIN"]: row["COLOR"]
        for row in _read_output_rows(monday_commit, "next_feed")
    }
    assert colors == {"confirmed": "red", "due": "", "requested": ""}
    extras = to_multiset(published.read_sent_rows(store, monday_commit), "extras")
    assert extras == Counter({(("COLOR=red",),): 1, ((),): 3})
    assert to_multiset(store.read("file_quarantine", "verdict STRING")) == Counter(
        [("missing_columns",)]
    )
    reasons = to_multiset(store.read("line_quarantine", "reason STRING"))
    assert reasons == Counter([("bad_quotes",), ("bad_header",)])

    append_rows(
        tmp_path, "deliveries", [_make_confirmation("early", date(2024, 6, 11))]
    )
    updated_tables = FolderTables(spark, str(tmp_path))
    empty_feed = _write_feed_file(tmp_path / "none.csv")
    tuesday_commit = run_daily(
        empty_feed, updated_tables, store, TUESDAY_RUN, FEED_AND_LEDGER
    )
    doors = {
        row["SDI_VHCL.VIN"]: row["DOORS"]
        for row in _read_output_rows(tuesday_commit, "next_feed")
    }
    assert doors == {"early": "5", "requested": ""}


def test_rejects_preserve_source_row_ids(spark, awkward_dir, store, tmp_path):
    tables = FolderTables(spark, awkward_dir)
    landing_dir = str(tmp_path / "inbox")
    write_feed(tables.feed_rows, landing_dir, "row_id")
    scratch_dirs_before = list_scratch_dirs(spark)
    commit = run_daily(
        landing_dir, tables, store, MONDAY_RUN, ["feed_rejects", "feed_backup"]
    )
    assert list_scratch_dirs(spark) == scratch_dirs_before

    rejects_df = spark.read.parquet(*commit.folders("feed_rejects"))
    assert to_multiset(rejects_df) == to_multiset(
        queries.feed_rejects(spark, awkward_dir).fillna("")
    )
    assert to_multiset(published.read_backup(store, commit)) == to_multiset(
        queries.feed_backup(spark, awkward_dir)
    )


def test_run_exports_report_as_csv(finished):
    assert Counter(
        row["Vin"] for row in _read_output_rows(finished[1], "report_files")
    ) == {
        "confirmed": 1,
        "due": 2,
    }


def test_each_report_file_respects_record_limit_and_has_header(
    spark, tables, store, monkeypatch
):
    monkeypatch.setattr(feed_files, "MAX_RECORDS_PER_FILE", 1)
    exported_df = queries.change_report_export(
        spark, tables, store.root, MONDAY_RUN.window
    )
    header = ";".join(REPORT_HEADINGS.values())
    assert [row.record_text for row in exported_df.filter("is_header").collect()] == [
        header
    ]

    files = Path(*store.head().folders("report_files")).glob("*.csv")
    rows = exported_df.filter("NOT is_header").collect()
    assert len(rows) == 2
    file_contents = {file.read_text(encoding="utf-8-sig") for file in files}
    assert file_contents == {f"{header}\n{row.record_text}\n" for row in rows}


def test_ledger_compaction_preserves_all_rows(spark, tables, store):
    import_ledger(store, tables)
    compact_ledger(store)
    ledger_df = queries.ledger_next(spark, tables, store.root, MONDAY_RUN.window)
    assert to_multiset(ledger_df, "vin", "state") == {
        ("due", 1): 3,
        ("stranded", 0): 1,
        ("requested", 0): 1,
    }


def test_unreported_deliveries_excludes_sent_and_archived_vins(
    spark, tables, store, feed
):
    expire_ledger(store, tables, MONDAY_RUN.window, grace_days=0)
    run_daily(feed, tables, store, MONDAY_RUN, FEED_AND_LEDGER)
    current_tables = tables.with_ledger(read_ledger(store))
    year_window = ReleaseWindow(date(2024, 6, 10), 365)

    without_history_df = unreported_deliveries(spark, current_tables, year_window)
    assert set(to_multiset(without_history_df, "vin")) == {
        ("confirmed",),
        ("stranded",),
    }
    assert unreported_deliveries(
        spark, current_tables, year_window, store.root
    ).isEmpty()
