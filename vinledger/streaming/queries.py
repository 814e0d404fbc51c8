"""Streaming job entry points. See `vinledger.catalog` for their common arguments.

Each call processes the rows added since the last call with the same `out_dir` and returns
the output table stored there. Without `out_dir`, the job starts from the beginning.
"""

from pyspark.sql import DataFrame, SparkSession

from vinledger.functions.dates import DEFAULT_WINDOW, ReleaseWindow
from vinledger.sources.store import Store
from vinledger.sources.tables import Source, open_tables
from vinledger.streaming import live_tables
from vinledger.streaming.alerts import track_overdue
from vinledger.streaming.dedup import append_new_records
from vinledger.streaming.matches import match_streams


def stream_ledger_release(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Stream confirmations and record a release for each open ledger VIN as soon as it is due.

    Returns one row per VIN, for its earliest confirmation loaded within `window.days` of the
    delivery date.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    deliveries = tables.stream("deliveries")
    return live_tables.track_releases(deliveries, tables.ledger, store, window.days)


def stream_feed_delivery_match(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Join the feed and confirmation streams and record each feed row's wait time.

    Returns one row per feed row and distinct dated confirmation for its VIN, where the
    confirmation was loaded from 7 days before to 30 days after the row arrived.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    return match_streams(tables.stream("feed_rows"), tables.stream("deliveries"), store)


def stream_overdue_vins(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Alert on private vehicles that weren't confirmed within two weeks of their first report.

    Returns one row per VIN whose deadline has passed by the end of the run date.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    feed_rows = tables.stream("feed_rows")
    deliveries = tables.stream("deliveries")
    return track_overdue(feed_rows, deliveries, store, window.day_end)


def stream_feed_dedup(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed stream, keeping the first occurrence of each normalized record."""
    feed_rows = open_tables(spark, source).stream("feed_rows")
    return append_new_records(feed_rows, Store(spark, out_dir))


def stream_dealer_windows(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Stream the feed and count rows per dealer over seven-day sliding windows.

    Returns one row per dealer and window, including unconfirmed and consent-gap row counts.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    return live_tables.track_dealer_windows(
        tables.stream("feed_rows"), tables.deliveries, store
    )


def stream_survey_eligibility(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Stream the feed and track survey eligibility for each VIN based on its latest row."""
    feed_rows = open_tables(spark, source).stream("feed_rows")
    return live_tables.track_eligibility(feed_rows, Store(spark, out_dir))
