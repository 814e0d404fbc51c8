"""Compute the expected outcome of a run for pending ledger rows.

All functions expect ledger rows with a `copies` count. They aggregate the ledger and the
confirmations by VIN before joining them, so duplicates on either side do not cause
join fan-out.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from vinledger.functions.columns import explode_variants, sum_where
from vinledger.functions.dates import ReleaseWindow
from vinledger.functions.feed import is_open, is_pending, is_private
from vinledger.operators.joins import balanced_join
from vinledger.schema import FEED_FIELDS

WINDOW_LENGTHS = (0, 7, 15, 30, 60, 90, 180, 365)


def _count_rows_per_vin(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter(col("vin").isNotNull())
        .groupBy("vin")
        .agg(
            sum_where(is_pending(), "copies").alias("pending_rows"),
            sum_where(is_open(), "copies").alias("open_rows"),
            sum_where(is_pending() & ~is_private(), "copies").alias("non_private_rows"),
        )
    )


def _summarize_confirmations_per_vin(
    deliveries: DataFrame, window: ReleaseWindow
) -> DataFrame:
    delivered_on = col("delivered_on")
    return deliveries.groupBy("vin").agg(
        (count_if(window.holds("delivered_on")) > 0).alias("due"),
        F.max(delivered_on).alias("last_delivered_on"),
        F.max(when(delivered_on <= window.run_date, delivered_on)).alias("last_so_far"),
    )


def get_releasable_rows(
    ledger: DataFrame, deliveries: DataFrame, window: ReleaseWindow
) -> DataFrame:
    """Join distinct open rows to delivery dates in the window; `copies` counts the source pairs."""
    open_rows = (
        ledger.filter(is_open())
        .groupBy(*FEED_FIELDS)
        .agg(F.sum("copies").alias("copies"))
    )
    due = (
        deliveries.filter(window.holds("delivered_on"))
        .groupBy("vin", "delivered_on")
        .count()
    )
    pair_count = (col("copies") * col("count")).alias("copies")
    return balanced_join(open_rows, due, "vin").select(
        *FEED_FIELDS, "delivered_on", pair_count
    )


def classify_resend_requests(
    resend_list: DataFrame,
    ledger: DataFrame,
    deliveries: DataFrame,
    window: ReleaseWindow,
) -> DataFrame:
    """Return whether each requested VIN can be resent from the ledger, or the reason it cannot."""
    requests = (
        resend_list.select("vin")
        .dropna()
        .groupBy("vin")
        .agg(count("*").alias("requests"))
    )
    due = _summarize_confirmations_per_vin(
        deliveries.filter(window.holds("delivered_on")), window
    )
    pending_rows = col("pending_rows")
    open_rows = col("open_rows")
    outcome = (
        when(pending_rows.isNull(), "not_parked")
        .when(pending_rows == 0, "already_released")
        .when(open_rows == 0, "not_private")
        .when(col("due"), "released_now")
        .otherwise("resent")
    )
    resent_rows = when(outcome == "resent", open_rows).otherwise(0)
    return (
        requests.join(_count_rows_per_vin(ledger), "vin", "left")
        .join(due, "vin", "left")
        .select(
            "vin",
            "requests",
            outcome.alias("outcome"),
            resent_rows.alias("resent_rows"),
        )
    )


def count_delivered_non_private(
    ledger: DataFrame, deliveries: DataFrame, window: ReleaseWindow
) -> DataFrame:
    """Return the confirmed VINs whose non-private rows stay pending, with a count of those rows."""
    non_private_rows = col("non_private_rows")
    is_released = col("due") & (col("open_rows") > 0)
    return (
        _count_rows_per_vin(ledger.filter(is_pending()))
        .join(_summarize_confirmations_per_vin(deliveries, window), "vin")
        .filter((non_private_rows > 0) & ~is_released)
        .select("vin", non_private_rows.alias("pending_rows"))
    )


def classify_pending_vins(
    ledger: DataFrame, deliveries: DataFrame, window: ReleaseWindow
) -> DataFrame:
    """Classify each pending VIN by the reason it has not been released.

    Only 'releasable' and 'future' VINs can be released without a new confirmation.
    """
    is_due = col("due")
    last_delivered_on = col("last_delivered_on")
    cause = (
        when(is_due.isNull(), "undelivered")
        .when(col("open_rows") == 0, "not_private")
        .when(is_due, "releasable")
        .when(last_delivered_on > window.run_date, "future")
        .when(last_delivered_on.isNotNull(), "missed_window")
        .otherwise("undated")
    )
    return (
        _count_rows_per_vin(ledger.filter(is_pending()))
        .join(_summarize_confirmations_per_vin(deliveries, window), "vin", "left")
        .select("vin", "pending_rows", cause.alias("cause"), last_delivered_on)
    )


def compare_windows(
    ledger: DataFrame,
    deliveries: DataFrame,
    run_date: date,
    lengths: Sequence[int] = WINDOW_LENGTHS,
) -> DataFrame:
    """For each window length, count the VINs and rows released and the VINs delivered too early."""

    def build_window_metrics(window: ReleaseWindow) -> dict[str, object]:
        is_released = window.holds("last_so_far")
        return {
            "window_days": window.days,
            "released_vins": count_if(is_released),
            "released_rows": sum_where(is_released, "open_rows"),
            "stranded_vins": count_if(col("last_delivered_on") < window.first_day),
        }

    confirmations = _summarize_confirmations_per_vin(
        deliveries, ReleaseWindow(run_date)
    )
    vins = _count_rows_per_vin(ledger.filter(is_open())).join(confirmations, "vin")
    return vins.select(
        explode_variants(
            *(build_window_metrics(ReleaseWindow(run_date, days)) for days in lengths)
        )
    )
