"""Queries that compute individual run outputs, using the full `feed_rows` table as the feed.

See `vinledger.catalog` for the shared arguments. The end-to-end job, from feed files to
all outputs, is `vinledger.plans.run.run_daily`. Do not run these queries against that job's
store: publishing a ledger without its outgoing feed would mark unsent rows as released.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from vinledger.feed.cleaning import (
    get_clean_rows,
    get_rejected_rows,
    flag_rejected_rows,
)
from vinledger.functions.columns import sum_where
from vinledger.functions.dates import DEFAULT_WINDOW, ReleaseWindow
from vinledger.functions.feed import is_pending
from vinledger.functions.text import null_to_empty
from vinledger.operators.frames import expand_copies, union_all
from vinledger.plans import published, tracing
from vinledger.plans.reconciliation import Reconciliation, vin_statuses
from vinledger.plans.replay import replay
from vinledger.plans.run import Run, RunSpec, write_backup
from vinledger.sales.export import REPORT_FILES, read_report_lines
from vinledger.schema import RELEASED
from vinledger.sources.ledger import read_ledger
from vinledger.sources.store import Store
from vinledger.sources.tables import Source, Tables, open_tables


def _plan_from_tables(tables: Tables, window: ReleaseWindow) -> Reconciliation:
    return Reconciliation.of(
        flag_rejected_rows(tables.feed_rows), tables.ledger, tables, window
    )


def _run_from_tables(
    store: Store, source: Source, run_name: str, window: ReleaseWindow
) -> Run:
    tables = open_tables(store.spark, source)
    spec = RunSpec(f"{run_name}-{window.run_date}-{window.days}d", window)
    return Run(flag_rejected_rows(tables.feed_rows), tables, store, spec)


def next_feed(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Write the confirmed, released and resent rows to feed files for the survey system.

    Confirmed and released rows are emitted once per confirmed date of their VIN, which replaces
    the dealer's date. Consent gaps are filled, public vehicles are excluded and rows are
    deduplicated. Publishes `next_feed` and `feed_rejects`, and returns the outgoing rows.
    """
    store = Store(spark, out_dir)
    commit = _run_from_tables(store, source, "next_feed", window).execute(
        ["next_feed", "feed_rejects"]
    )
    return published.read_next_feed(store, commit)


def ledger_next(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Publish the updated ledger and return all its rows.

    Unconfirmed feed rows are inserted as pending. If a VIN has a pending private row and a
    delivery within the release window, all its rows are released.
    """
    store = Store(spark, out_dir)
    commit = _run_from_tables(store, source, "ledger_next", window).execute(
        ["ledger_next"]
    )
    return expand_copies(read_ledger(store, commit)).drop("extras", "copy")


def change_report(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Publish the business report of affected vehicles, with their owners and statuses.

    Returns the `vehicle_report` rows for the VINs in `vin_status`, once per status.
    `consent_changed` is 'Si' if the run enabled survey consent for the VIN.
    """
    store = Store(spark, out_dir)
    commit = _run_from_tables(store, source, "change_report", window).execute(
        ["change_report"]
    )
    return published.read_report(store, commit)


def change_report_export(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Export the change report as spreadsheet-compatible, semicolon-delimited files.

    The files are published as `report_files` once fully written. Returns the header and data
    lines as text, read back from the files.
    """
    store = Store(spark, out_dir)
    run = _run_from_tables(store, source, f"export-{store.head().number}", window)
    return read_report_lines(store, run.execute(["change_report", REPORT_FILES]))


def run_audit(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Append the run's row and VIN counts to the audit table so that runs can be compared.

    Returns one row per stage. Row counts satisfy read = rejected + delivered + parked.
    """
    store = Store(spark, out_dir)
    commit = _run_from_tables(store, source, "run_audit", window).execute(["run_audit"])
    audit = published.read_audit(store, commit)
    return audit.filter(col("run_id") == commit.label).drop("run_id", "run_time")


def feed_backup(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Back up the cleaned feed as semicolon-delimited files in a folder named by run timestamp.

    Includes all non-quarantined rows, without deduplication. Earlier backups are retained,
    and an empty feed produces no backup.
    """
    store = Store(spark, out_dir)
    spec = RunSpec("feed_backup", window)
    feed = get_clean_rows(flag_rejected_rows(open_tables(spark, source).feed_rows))
    commit = store.publish(
        store.head(), spec.run_id, write_backup(store, feed, spec.run_time)
    )
    return published.read_backup(store, commit)


def feed_rejects(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Quarantine feed rows with a non-numeric dealer or phone code.

    The rows are published unmodified, with the invalid field names in `bad_fields`.
    """
    feed_rows = open_tables(spark, source).feed_rows.drop("arrived_at")
    return Store(spark, out_dir).replace(
        "feed_rejects", get_rejected_rows(flag_rejected_rows(feed_rows))
    )


def vin_status(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the change report statuses for each VIN.

    One row per VIN and status: 'Si' (confirmed), 'No' (parked), 'Procesado' (released) or
    'Reenvio' (resent).
    """
    return vin_statuses(_plan_from_tables(open_tables(spark, source), window).decisions)


def feed_row_fates(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the outcome of each feed row, to help answer dealer inquiries about surveys.

    `fate` is 'sent', 'withheld_as_public', 'parked', 'parked_and_resent' or 'quarantined'.
    """
    plan = _plan_from_tables(open_tables(spark, source), window)
    return tracing.classify_feed_rows(plan.screened, plan.decisions)


def resend_pending(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the rows that the run resends on request and that later runs will send again.

    One row per distinct record, with its ledger row count in `copies`.
    """
    tables = open_tables(spark, source)
    return tracing.resent_rows(
        _plan_from_tables(tables, window).next_ledger(), tables.resend_list
    )


def ledger_changes(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the ledger diff for a dry run, without writing anything.

    One row per changed VIN, with its pending and released row counts before and after.
    """
    plan = _plan_from_tables(open_tables(spark, source), window)
    return tracing.diff_ledgers(plan.ledger, plan.next_ledger())


def repeated_surveys(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find vehicles for which the outgoing feed would trigger duplicate surveys.

    One row per VIN with multiple consenting rows, listing the fields that differ between them.
    """
    return tracing.find_duplicate_sends(
        _plan_from_tables(open_tables(spark, source), window).next_feed()
    )


def daily_run_replay(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Backfill the ledger as if the job had run once on each feed arrival day.

    Each day uses only the confirmations loaded as of that day. Publishes the final ledger and
    returns one row of counts per day. A restart resumes after the last committed day and
    publishes late-arriving rows as `late_feed` for a later run.
    """
    return replay(open_tables(spark, source), Store(spark, out_dir), window.days)


def daily_run_restart(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Simulate a failure and restart, then count the published ledger and feed rows per VIN.

    The first attempt stops at the worst point: after writing the ledger but before the feed.
    The second completes the run from persisted state alone, and the third is a no-op.
    """
    store = Store(spark, out_dir)

    def create_attempt() -> Run:
        return _run_from_tables(Store(spark, store.root), source, "restart", window)

    create_attempt().write(["ledger_next"])
    create_attempt().execute(["next_feed", "ledger_next"])
    create_attempt().execute(["next_feed", "ledger_next"])

    head = store.head()
    published_rows = union_all(
        read_ledger(store, head).select("vin", "state", "copies"),
        published.read_next_feed(store, head).select("vin", lit(True).alias("sent")),
    )
    return published_rows.groupBy(null_to_empty("vin").alias("vin")).agg(
        sum_where(is_pending(), "copies").alias("pending_rows"),
        sum_where(col("state") == RELEASED, "copies").alias("released_rows"),
        count("sent").alias("sent_rows"),
    )
