"""Enrich feed rows with delivery confirmations."""

from pyspark.sql import DataFrame

from vinledger.functions.columns import alias_columns
from vinledger.functions.feed import confirmed_dates
from vinledger.functions.text import null_to_empty
from vinledger.operators.joins import balanced_join, flag_matching


def mark_delivered(feed_rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add a `delivered` flag: true if any confirmation matches the exact VIN, on any date."""
    return flag_matching(feed_rows, deliveries, "vin", "delivered")


def rewrite_dates(feed_rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the four rewritten date fields per feed row and distinct confirmed date of its VIN."""
    date_columns = confirmed_dates("delivered_on")
    date_changed = date_columns["delivery_date"] != null_to_empty("delivery_date")
    confirmations = deliveries.select("vin", "delivered_on").distinct()
    return balanced_join(feed_rows, confirmations, "vin", "left").select(
        "row_id",
        "delivered_on",
        *alias_columns(date_columns),
        date_changed.alias("date_moved")
    )
