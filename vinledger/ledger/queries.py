"""Ledger queries. See `vinledger.catalog` for their common arguments."""

from pyspark.sql import DataFrame, SparkSession

from vinledger.functions.dates import DEFAULT_WINDOW, ReleaseWindow
from vinledger.ledger import expiry, pending, upkeep
from vinledger.sources.ledger import import_ledger, read_ledger
from vinledger.sources.store import Store
from vinledger.sources.tables import Source, open_tables


def ledger_release(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """List the pending private rows the run releases, with their qualifying delivery dates.

    Returns one row per distinct record and delivery date in the window; `copies` counts the
    matching pairs of ledger rows and confirmations.
    """
    tables = open_tables(spark, source)
    return pending.get_releasable_rows(tables.ledger, tables.deliveries, window)


def resend_outcomes(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Classify each resend request against the ledger state before the run.

    Returns one row per requested VIN, with outcome 'resent', 'not_parked', 'already_released',
    'not_private' or 'released_now'.
    """
    tables = open_tables(spark, source)
    return pending.classify_resend_requests(
        tables.resend_list, tables.ledger, tables.deliveries, window
    )


def public_pending_top(
    spark: SparkSession,
    source: Source,
    window: ReleaseWindow = DEFAULT_WINDOW,
    places: int = 500,
) -> DataFrame:
    """List delivered vehicles that remain pending because they are not private.

    Returns the first `places` VINs in sorted order, each with its non-private pending row count.
    """
    tables = open_tables(spark, source)
    vins = pending.count_delivered_non_private(tables.ledger, tables.deliveries, window)
    return vins.orderBy("vin").limit(places)


def ledger_pending_causes(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report why each VIN is pending and whether it can still be released.

    Returns one row per pending VIN. Its `cause` is 'undelivered', 'not_private', 'releasable',
    'future', 'missed_window' or 'undated'.
    """
    tables = open_tables(spark, source)
    return pending.classify_pending_vins(tables.ledger, tables.deliveries, window)


def release_window_sweep(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare release windows from 0 to 365 days to help choose a window length.

    Returns one row per length, counting the VINs it would release and those delivered too early.
    """
    tables = open_tables(spark, source)
    return pending.compare_windows(tables.ledger, tables.deliveries, window.run_date)


def ledger_compaction(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Compact the ledger by collapsing duplicates into one row with a `copies` count.

    Subsequent runs use the new version; the previous version remains readable.
    """
    store = Store(spark, out_dir)
    import_ledger(store, open_tables(spark, source))
    return read_ledger(store, upkeep.compact_ledger(store)).drop("extras")


def ledger_expiry(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
    grace_days: int = 60,
) -> DataFrame:
    """Archive expired pending VINs so that daily runs no longer process them.

    A VIN expires when all its delivery dates are more than `grace_days` before the window.
    Publishes the pruned ledger and `ledger_expired` together, and returns `ledger_expired`.
    """
    store = Store(spark, out_dir)
    commit = expiry.expire_ledger(store, open_tables(spark, source), window, grace_days)
    return expiry.read_expired(store, commit).drop("extras")


def ledger_upsert_latest(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert unconfirmed feed rows into `current_ledger`, which has one row per VIN.

    A VIN's latest feed row replaces its pending row; a released row is never overwritten.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    initial_ledger = upkeep.deduplicate_by_vin(tables.ledger)
    if "current_ledger" not in store.head().outputs:
        store.replace_all("opening-current-ledger", current_ledger=initial_ledger)
    target = store.read("current_ledger", initial_ledger.schema)
    merged = upkeep.merge_unconfirmed(target, tables.feed_rows, tables.deliveries)
    return store.replace("current_ledger", merged)


def deliveries_incremental_merge(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge confirmations by month into `current_confirmations`, one row per VIN.

    The delivery date comes from the latest load with a non-null date. Only months that are new
    or have changed since the last call are merged.
    """
    deliveries = open_tables(spark, source).deliveries
    return upkeep.merge_confirmations(deliveries, Store(spark, out_dir))
