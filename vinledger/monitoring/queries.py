"""Monitoring reports. See `vinledger.catalog` for their common arguments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vinledger.feed.cleaning import flag_rejected_rows
from vinledger.functions.dates import DEFAULT_WINDOW, ReleaseWindow
from vinledger.monitoring import agreement, backlog, dealers, funnel
from vinledger.operators.frames import union_all
from vinledger.plans.published import reported_vins
from vinledger.plans.reconciliation import Reconciliation
from vinledger.sources.store import Store
from vinledger.sources.tables import Source, open_tables


def backlog_aging(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report the age of each dealer's unconfirmed rows, both pending and new.

    Returns one row per dealer and age band, in days since the reported delivery date.
    """
    tables = open_tables(spark, source)
    return backlog.backlog_by_age(
        tables.ledger, tables.feed_rows, tables.deliveries, window.run_date
    )


def dealer_daily_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return each dealer's unconfirmed VIN count as a gap-filled daily time series.

    A VIN is attributed to the dealer who first reported it, from that day until its first
    confirmation is loaded.
    """
    tables = open_tables(spark, source)
    return backlog.daily_backlog(tables.feed_rows, tables.deliveries)


def confirmation_cohorts(
    spark: SparkSession, source: Source, window: ReleaseWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare confirmation speed across cohorts of VINs first reported in the same week.

    Returns one row per week and age in days, counting only VINs that old by the run date.
    """
    tables = open_tables(spark, source)
    return backlog.cohort_confirmation_rates(
        tables.feed_rows, tables.deliveries, window.run_date
    )


def dealer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare dealers by row count, rejects, confirmation rate and consent gaps.

    Returns one row per dealer and month, plus dealer subtotals and a grand total keyed 'all'.
    """
    tables = open_tables(spark, source)
    return dealers.build_scorecard(tables.feed_rows, tables.deliveries)


def dealer_volume_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect dealers who delay rows or resend them in bulk.

    Returns one row per dealer and day whose volume exceeds three times the trailing
    four-week mean.
    """
    return dealers.detect_volume_spikes(open_tables(spark, source).feed_rows)


def delivery_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List VINs with conflicting confirmed delivery dates, since each date triggers a survey."""
    tables = open_tables(spark, source)
    return agreement.find_conflicting_dates(tables.deliveries, tables.feed_rows)


def handover_date_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report how far each showroom's handover dates differ from the confirmed delivery dates.

    Returns one row per showroom, with the mean, median and 95th percentile of the gap in days.
    """
    tables = open_tables(spark, source)
    return agreement.handover_gaps(tables.vehicles, tables.deliveries, tables.showrooms)


def survey_funnel(
    spark: SparkSession,
    source: Source,
    window: ReleaseWindow = DEFAULT_WINDOW,
    since: date | None = None,
) -> DataFrame:
    """Report each dealer's conversion from private handover to survey, with drop-off by stage.

    Returns one row per dealer and handover month, starting at `since` (default: the start of
    the run's quarter). Counts VINs handed over, reported, readable, cleared, sent and surveyed.
    """
    tables = open_tables(spark, source)
    end_date = window.run_date
    quarter_start = date(end_date.year, end_date.month - (end_date.month - 1) % 3, 1)
    handovers = funnel.get_latest_handovers(
        tables.vehicles, since or quarter_start, end_date
    )
    plan = Reconciliation.of(
        flag_rejected_rows(tables.feed_rows), tables.ledger, tables, window
    )
    return funnel.build_funnel(handovers, plan.stored(), tables.showrooms)


def unreported_deliveries(
    spark: SparkSession,
    source: Source,
    window: ReleaseWindow = DEFAULT_WINDOW,
    runs_dir: str | None = None,
) -> DataFrame:
    """Find buyers who get no survey because their dealer never reported the delivery.

    Returns one row per private vehicle and dealer whose VIN was confirmed within the window but
    is in neither the feed nor the ledger. Pass the run store as `runs_dir` to exclude VINs that
    earlier runs sent directly or archived; otherwise they are listed too.
    """
    tables = open_tables(spark, source)
    reported = union_all(tables.feed_rows.select("vin"), tables.ledger.select("vin"))
    if runs_dir:
        reported = union_all(reported, reported_vins(Store(spark, runs_dir)))
    sales = tables.vehicles.join(tables.showrooms, "showroom_id", "left")
    return agreement.find_unreported_deliveries(
        tables.deliveries, reported, sales, window
    )


def vin_source_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the VINs in each combination of feed, ledger, confirmations and sales records."""
    tables = open_tables(spark, source)
    return agreement.vin_coverage(
        in_feed=tables.feed_rows,
        in_ledger=tables.ledger,
        in_deliveries=tables.deliveries,
        in_vehicles=tables.vehicles,
    )
