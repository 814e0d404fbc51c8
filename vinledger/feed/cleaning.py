"""Split the feed into valid rows and rejected rows to quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, ifnull

from vinledger.functions.codes import parse_code, is_invalid_code
from vinledger.functions.columns import any_of, is_true, labels_where
from vinledger.functions.feed import is_public
from vinledger.schema import CODE_FIELDS, FEED_FIELDS, record_columns


def _code_field_checks() -> dict[str, Column]:
    return {field: is_invalid_code(col(field)) for field in CODE_FIELDS}


def flag_rejected_rows(feed_df: DataFrame) -> DataFrame:
    """Add a `rejected` flag that is true when any code field is invalid."""
    return feed_df.withColumn(
        "rejected", is_true(any_of(_code_field_checks().values()))
    )


def get_rejected_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the raw rows to quarantine, with their invalid field names in `bad_fields`."""
    rejected_df = flagged_df.filter("rejected").drop("rejected")
    return rejected_df.withColumn("bad_fields", labels_where(_code_field_checks()))


def normalize_feed(feed_df: DataFrame) -> DataFrame:
    """Normalize numeric codes and fill null feed fields with ''. Unparseable text is preserved."""
    code_cols = {field: ifnull(parse_code(col(field)), field) for field in CODE_FIELDS}
    return feed_df.withColumns(code_cols).fillna("", list(FEED_FIELDS))


def get_clean_rows(flagged_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the normalized valid rows, with the record columns followed by `extra_cols`."""
    valid_df = flagged_df.filter(~col("rejected"))
    return normalize_feed(valid_df.select(*record_columns(flagged_df), *extra_cols))


def get_exportable_rows(feed_df: DataFrame) -> DataFrame:
    """Drop public vehicles, fill nulls with '' and deduplicate rows for the survey export."""
    return feed_df.filter(~is_public()).select(*FEED_FIELDS).fillna("").distinct()
