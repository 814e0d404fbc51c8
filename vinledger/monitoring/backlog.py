"""Size and age of the backlog of reported vehicles awaiting confirmation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    ifnull,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from vinledger.functions.columns import explode_variants, sum_where
from vinledger.functions.dates import read_date, utc_day
from vinledger.functions.feed import dealer, has_vin, is_pending
from vinledger.functions.text import empty_to_null
from vinledger.operators.frames import union_all
from vinledger.operators.joins import anti_join

COHORT_AGES = (0, 3, 7, 14, 30)


def first_reports(
    feed_rows: DataFrame, deliveries: DataFrame, *fields: str
) -> DataFrame:
    """Return each VIN's first feed row (`arrived_at` and `fields`) and earliest `loaded_at`."""
    first_row = F.min(struct("arrived_at", "row_id", *fields))
    reports = feed_rows.filter(has_vin()).groupBy("vin").agg(first_row.alias("report"))
    first_loads = deliveries.groupBy("vin").agg(F.min("loaded_at").alias("loaded_at"))
    return reports.join(first_loads, "vin", "left").select(
        "vin", "report.*", "loaded_at"
    )


def _age_band(age: Column) -> Column:
    return (
        when(age.isNull(), "unknown")
        .when(age < 0, "future")
        .when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 180, "91-180")
        .otherwise("181+")
    )


def backlog_by_age(
    ledger: DataFrame, feed_rows: DataFrame, deliveries: DataFrame, run_date: date
) -> DataFrame:
    """Count unconfirmed rows, pending or new, by dealer and age of the reported delivery date."""
    candidates = union_all(
        ledger.filter(is_pending()), feed_rows.withColumn("copies", lit(1))
    )
    dealer_total = F.sum("pending_rows").over(Window.partitionBy("dealer"))
    return (
        anti_join(candidates, deliveries, "vin")
        .withColumn("age", datediff(lit(run_date), read_date(col("delivery_date"))))
        .groupBy(dealer().alias("dealer"), _age_band(col("age")).alias("age_band"))
        .agg(
            F.sum("copies").alias("pending_rows"),
            count_distinct(empty_to_null("vin")).alias("pending_vins"),
        )
        .withColumn("dealer_share", col("pending_rows") / dealer_total)
    )


def _backlog_changes(feed_rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Emit an `opened` and a `closed` event, each with its `day`, per group of a dealer's VINs."""
    opened_on, closed_on, vin_count = map(col, ("opens", "closes", "vins"))
    intervals = (
        first_reports(feed_rows, deliveries, "delivery_dealer")
        .withColumns({"opens": utc_day("arrived_at"), "closes": utc_day("loaded_at")})
        .groupBy(dealer().alias("dealer"), opened_on, closed_on)
        .agg(count_if(closed_on.isNull() | (closed_on > opened_on)).alias("vins"))
    )
    events = explode_variants(
        {"day": opened_on, "opened": vin_count}, {"day": closed_on, "closed": vin_count}
    )
    return intervals.select("dealer", events).fillna(0)


def daily_backlog(feed_rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count opened, closed and still-open VINs per dealer for every day in the feed's range."""
    arrival_day = utc_day("arrived_at")
    date_range = struct(
        F.min(arrival_day).alias("start"), F.max(arrival_day).alias("end")
    )
    day, backlog_day, start, end = map(
        col, ("day", "backlog_day", "span.start", "span.end")
    )
    window = Window.partitionBy("dealer").orderBy(day)
    daily_changes = (
        _backlog_changes(feed_rows, deliveries)
        .withColumn("span", feed_rows.agg(date_range).scalar())
        .filter(day.between(start, end))
        .groupBy("dealer", day, "span")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("open_vins", F.sum(col("opened") - col("closed")).over(window))
    )
    # Fill date gaps: each row covers the days until the next one, and a dealer's first row
    # also covers the days before it.
    fill_start = when(row_number().over(window) == 1, start).otherwise(day)
    fill_end = ifnull(date_sub(lead(day).over(window), 1), end)
    all_days = daily_changes.withColumn("days", sequence(fill_start, fill_end))
    return all_days.withColumn("backlog_day", explode("days")).select(
        "dealer",
        backlog_day,
        when(backlog_day == day, col("opened")).otherwise(0).alias("opened"),
        when(backlog_day == day, col("closed")).otherwise(0).alias("closed"),
        when(backlog_day >= day, col("open_vins")).otherwise(0).alias("open_vins"),
    )


def cohort_confirmation_rates(
    feed_rows: DataFrame,
    deliveries: DataFrame,
    run_date: date,
    ages: Sequence[int] = COHORT_AGES,
) -> DataFrame:
    """Compute the confirmation rate of each weekly cohort of new VINs at each age reached."""
    cutoff_date = date_add("start", col("after_days"))
    return (
        first_reports(feed_rows, deliveries)
        .groupBy(
            utc_day("arrived_at").alias("start"),
            utc_day("loaded_at").alias("confirmed_on"),
        )
        .count()
        .withColumn("after_days", explode(lit(list(ages))))
        .filter(cutoff_date <= run_date)
        .groupBy(trunc("start", "week").alias("cohort_week"), "after_days")
        .agg(
            F.sum("count").alias("observed_vins"),
            sum_where(col("confirmed_on") <= cutoff_date, "count").alias(
                "confirmed_vins"
            ),
        )
        .withColumn("confirmed_share", col("confirmed_vins") / col("observed_vins"))
    )
