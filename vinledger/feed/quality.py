"""Data quality checks for feed row issues that a run silently accepts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, trim

from vinledger.functions.columns import explode_variants, sum_where
from vinledger.functions.dates import read_date, read_date_of_time, utc_day
from vinledger.functions.feed import is_well_formed_vin
from vinledger.functions.text import null_to_empty
from vinledger.schema import CONSENTS, DATE_FIELDS, FEED_FIELDS, PRIVATE, PUBLIC

_DATE_PARSERS = {
    "last_update": read_date_of_time,
    **dict.fromkeys(DATE_FIELDS, read_date),
}


def _format_checks() -> dict[str, Column]:
    """Map each checked field to its error condition. Only the VIN and vehicle type are required."""
    return {
        "vin": ~is_well_formed_vin(),
        "vehicle_type": ~null_to_empty("vehicle_type").isin(PRIVATE, PUBLIC),
        **{
            field: (col(field) != "") & parser(col(field)).isNull()
            for field, parser in _DATE_PARSERS.items()
        },
        **{field: ~col(field).isin("", "Y", "N") for field in CONSENTS},
    }


def find_format_errors(feed_rows: DataFrame) -> DataFrame:
    """Return one row per malformed VIN, vehicle type, date or flag, with its raw value."""
    checks = (
        {"field_name": field, "field_value": col(field), "faulty": is_invalid}
        for field, is_invalid in _format_checks().items()
    )
    return (
        feed_rows.select("row_id", explode_variants(*checks))
        .filter("faulty")
        .drop("faulty")
    )


def profile_fields(feed_rows: DataFrame) -> DataFrame:
    """Compute row, null, blank and distinct counts and max length per arrival day and field."""
    value = col("value")
    return (
        feed_rows.withColumn("arrival_day", utc_day("arrived_at"))
        .unpivot("arrival_day", list(FEED_FIELDS), "field_name", "value")
        .groupBy("arrival_day", "field_name", "value")
        .count()
        .groupBy("arrival_day", "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(value.isNull(), "count").alias("null_rows"),
            sum_where(trim(value) == "", "count").alias("blank_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )
