"""Column expressions for cleaning and normalizing strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    ifnull,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    rtrim,
    trim,
    when,
)

from vinledger.functions.columns import ColumnOrName

# The survey system represents a missing value as a single space.
BLANK = " "


def clean_chars(
    text: Column, drop: str = "", swap: Mapping[str, str] | None = None
) -> Column:
    """Remove the characters in `drop` and apply the replacements in `swap`."""
    # `replace` only scans a string that has no match, whereas `translate` would rebuild it.
    for old, new in {**dict.fromkeys(drop, ""), **(swap or {})}.items():
        text = replace(text, lit(old), lit(new))
    return text


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing CR left by a Windows line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return ifnull(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return null_to_empty(trim(text)) == ""


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def normalize_for_comparison(text: ColumnOrName) -> Column:
    """Lowercase and strip trailing spaces to match how the sales system compares strings."""
    return lower(rtrim(text))
