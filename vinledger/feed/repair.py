"""Repair quarantined rows whose invalid codes have an unambiguous correction.

A run quarantines a whole row for one invalid code, so its buyer is never surveyed. Most such
codes are null placeholders or numbers with display formatting. Anything else, such as a dealer
code with a letter attached or two phone numbers in one field, is left for manual review.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    ifnull,
    length,
    regexp_extract,
    substring_index,
    trim,
    when,
)

from vinledger.feed.cleaning import get_clean_rows, flag_rejected_rows
from vinledger.functions.buyers import LANDLINE_DIGITS, MOBILE_DIGITS
from vinledger.functions.text import extract_digits
from vinledger.schema import CODE_FIELDS, PHONE_FIELDS

_ANY_DIGIT = r"\p{Nd}"
# Allow at most two decimals: a comma before three digits could be a thousands separator.
_DECIMAL_COMMA = r"\A *[0-9]+,[0-9]{1,2} *\z"
_GROUPED_PHONE = r"(?i)\A([0-9 ()-]+)(?:ext\.? *[0-9]+ *)?\z"


def _repair_field(field: str) -> Column:
    value = col(field)
    number = when(value.rlike(_DECIMAL_COMMA), trim(substring_index(value, ",", 1)))
    if field in PHONE_FIELDS:
        number = number.otherwise(
            extract_digits(regexp_extract(value, _GROUPED_PHONE, 1))
        )
        number = when(length(number).isin(LANDLINE_DIGITS, MOBILE_DIGITS), number)
    return (
        when(~array_contains("bad_fields", field), value)
        .when(~value.rlike(_ANY_DIGIT), "")
        .otherwise(ifnull(number, value))
    )


def repair_rejects(rejected_rows: DataFrame) -> DataFrame:
    """Return rejected rows whose `bad_fields` were all repaired, cleaned and with `row_id`."""
    repaired_rows = rejected_rows.withColumns(
        {field: _repair_field(field) for field in CODE_FIELDS}
    )
    clean_rows = get_clean_rows(
        flag_rejected_rows(repaired_rows), "row_id", "bad_fields"
    )
    return clean_rows.withColumnRenamed("bad_fields", "repaired_fields")
