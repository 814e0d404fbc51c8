"""Consistency checks among delivery confirmations and against the other source systems."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lit, when

from vinledger.functions.columns import sum_where
from vinledger.functions.dates import ReleaseWindow, utc_day
from vinledger.functions.feed import has_vin
from vinledger.functions.vehicles import is_private_service, is_sold
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join


def find_conflicting_dates(deliveries: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Find VINs with multiple confirmed dates; each date produces a survey row for the buyer."""
    delivered_on = col("delivered_on")
    # The window runs after aggregation, so it has one row per date regardless of duplicates.
    previous_date = lag(delivered_on).over(
        Window.partitionBy("vin").orderBy(delivered_on)
    )
    conflicts = (
        deliveries.filter(col("vin").isNotNull())
        .groupBy("vin", delivered_on)
        .count()
        .withColumn("gap", datediff(delivered_on, previous_date))
        .groupBy("vin")
        .agg(
            F.sum("count").alias("confirmations"),
            count(delivered_on).alias("date_count"),
            F.min(delivered_on).alias("first_date"),
            F.max(delivered_on).alias("last_date"),
            F.max("gap").alias("largest_gap_days"),
        )
        .filter(col("date_count") >= 2)
    )
    feed_counts = feed_rows.groupBy("vin").agg(count("*").alias("feed_row_count"))
    return conflicts.join(feed_counts, "vin", "left").fillna(0, ["feed_row_count"])


def handover_gaps(
    vehicles: DataFrame, deliveries: DataFrame, showrooms: DataFrame
) -> DataFrame:
    """Summarize, per showroom, the days from handover to the VIN's earliest confirmed date.

    Percentiles are exact. They are computed from a histogram of the gaps, which avoids
    sorting all rows of the largest showroom.
    """
    handovers = vehicles.select(
        "vin", "showroom_id", utc_day("handed_over_at").alias("day")
    )
    confirmed = deliveries.groupBy("vin").agg(
        F.min("delivered_on").alias("delivered_on")
    )
    gap = col("gap")
    cases = F.sum("count")
    window = Window.partitionBy("showroom_id")
    histogram = (
        balanced_join(handovers.dropna().distinct(), confirmed.dropna(), "vin")
        .groupBy("showroom_id", datediff("delivered_on", "day").alias("gap"))
        .count()
        .withColumns(
            {"so_far": cases.over(window.orderBy(gap)), "total": cases.over(window)}
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, gap))

    gap_stats = histogram.groupBy("showroom_id").agg(
        cases.alias("cases"),
        sum_where(gap == 0, "count").alias("same_day_cases"),
        (F.sum(gap * col("count")) / cases).alias("mean_gap"),
        percentile(50).alias("median_gap"),
        percentile(95).alias("p95_gap"),
    )
    return showrooms.select("showroom_id", "dealer_code").join(gap_stats, "showroom_id")


def find_unreported_deliveries(
    deliveries: DataFrame, reported: DataFrame, sales: DataFrame, window: ReleaseWindow
) -> DataFrame:
    """Return private `sales` delivered within the window whose VIN is missing from `reported`."""
    occurrences = union_all(
        deliveries.filter(window.holds("delivered_on")).select("vin", "delivered_on"),
        reported.select("vin", lit(True).alias("report")),
    )
    unreported = (
        occurrences.groupBy("vin")
        .agg(
            F.max("delivered_on").alias("delivered_on"),
            count("report").alias("reports"),
        )
        .filter(col("reports") == 0)
    )
    missed_sales = balanced_join(
        sales.filter(is_sold() & is_private_service()), unreported, "vin"
    )
    return missed_sales.select("vin", "dealer_code", "delivered_on").distinct()


def vin_coverage(**sources: DataFrame) -> DataFrame:
    """Count VINs per combination of sources; each keyword names that source's flag column."""
    occurrences = (
        df.select("vin", lit(True).alias(flag)) for flag, df in sources.items()
    )
    return (
        union_all(*occurrences)
        .filter(has_vin())
        .groupBy("vin")
        .agg(*((count(flag) > 0).alias(flag) for flag in sources))
        .groupBy(*sources)
        .agg(count("*").alias("vins"))
    )
