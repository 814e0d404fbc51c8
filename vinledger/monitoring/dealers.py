"""Reporting volume and data quality metrics per dealer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    try_divide,
    unix_date,
)

from vinledger.feed.cleaning import flag_rejected_rows
from vinledger.feed.confirmations import mark_delivered
from vinledger.functions.dates import utc_day, utc_month
from vinledger.functions.feed import dealer, has_consent_gap, is_public
from vinledger.functions.text import empty_to_null

DEALER_AND_MONTH = ("dealer", "arrival_month")


def with_dealer_and_month(feed_rows: DataFrame) -> DataFrame:
    """Add the `dealer` and `arrival_month` grouping columns."""
    return feed_rows.withColumns(
        {"dealer": dealer(), "arrival_month": utc_month("arrived_at")}
    )


def with_subtotals(df: DataFrame, *measures: Column) -> DataFrame:
    """Roll up by dealer and month, using 'all' as the key in subtotal and grand total rows."""
    return (
        df.rollup(*DEALER_AND_MONTH)
        .agg(*measures)
        .fillna("all", list(DEALER_AND_MONTH))
    )


def build_scorecard(feed_rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count rows, VINs, rejects and outcomes by dealer and month; outcomes exclude rejects."""
    flagged = with_dealer_and_month(flag_rejected_rows(feed_rows)).withColumns(
        {"public": is_public(), "consent_gap": has_consent_gap()}
    )
    is_accepted = ~col("rejected")
    outcome_counts = {
        outcome: count_if(is_accepted & col(outcome))
        for outcome in ("delivered", "public", "consent_gap")
    }
    return with_subtotals(
        mark_delivered(flagged, deliveries),
        F.count("*").alias("row_count"),
        count_distinct(empty_to_null("vin")).alias("vins"),
        count_if("rejected").alias("rejected_rows"),
        *(count.alias(f"{outcome}_rows") for outcome, count in outcome_counts.items()),
        try_divide(outcome_counts["delivered"], count_if(is_accepted)).alias(
            "delivered_share"
        ),
    )


def detect_volume_spikes(
    feed_rows: DataFrame, lookback_days: int = 28, factor: int = 3, min_rows: int = 3
) -> DataFrame:
    """Find days on which a dealer's row count exceeds `factor` times its trailing mean.

    A day is evaluated only once the feed has `lookback_days` of history before it.
    """
    arrival_day = utc_day("arrived_at")
    first_eligible_day = feed_rows.agg(
        date_add(F.min(arrival_day), lookback_days)
    ).scalar()
    daily = feed_rows.groupBy(
        dealer().alias("dealer"), arrival_day.alias("arrival_day")
    ).agg(F.count("*").alias("row_count"))
    window = Window.partitionBy("dealer").orderBy(unix_date("arrival_day"))
    row_count = col("row_count")
    rows_before = col("rows_before")
    return (
        daily.withColumn(
            "rows_before",
            F.sum(row_count).over(window.rangeBetween(-lookback_days, -1)),
        )
        .fillna(0)
        .filter(col("arrival_day") >= first_eligible_day)
        .filter(
            (row_count >= min_rows) & (row_count * lookback_days > rows_before * factor)
        )
        .select(*daily.columns, (rows_before / lookback_days).alias("usual_rows"))
    )
