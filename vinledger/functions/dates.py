"""Feed date parsing and formatting, and UTC helpers independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from vinledger.functions.columns import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as yyyy-MM."""
    return substring_index(utc_day(timestamp).cast("string"), "-", 2)


def utc_midnight(date_column: ColumnOrName) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return timestamp_seconds(unix_date(date_column).cast("bigint") * SECONDS_PER_DAY)


def plus_days(timestamp: ColumnOrName, days: int) -> Column:
    """Add `days` 24-hour periods to a timestamp, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + days * MICROS_PER_DAY)


def format_feed_date(date_column: ColumnOrName) -> Column:
    """Format a date as dd/MM/yyyy, the feed's date format."""
    return date_format(date_column, "dd/MM/yyyy")


def _parse_leading_date(text: Column, pattern: str) -> Column:
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(rf"\A{pattern}\z"), iso_date.try_cast("date"))


def read_date(text: Column) -> Column:
    """Parse a strict dd/MM/yyyy date, returning null for anything else."""
    return _parse_leading_date(text, _DATE_PATTERN)


def read_date_of_time(text: Column) -> Column:
    """Parse the date from a strict dd/MM/yyyy HH:mm:ss string, returning null for anything else."""
    return _parse_leading_date(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


@dataclass(frozen=True)
class ReleaseWindow:
    """Delivery date range that releases a pending vehicle: the run date and the prior `days`."""

    run_date: date
    days: int = 30

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError(f"a release window cannot last {self.days} days")

    @property
    def first_day(self) -> date:
        """The earliest delivery date that releases a vehicle."""
        return self.run_date - timedelta(days=self.days)

    @property
    def day_end(self) -> datetime:
        """Midnight UTC at the end of the run date."""
        return datetime.combine(self.run_date + timedelta(days=1), time(), UTC)

    @property
    def month_start(self) -> datetime:
        """Midnight UTC at the start of the run date's month."""
        return datetime.combine(self.run_date.replace(day=1), time(), UTC)

    def holds(self, date_column: str) -> Column:
        """Check whether `date_column` falls within the window, inclusive of both bounds."""
        return col(date_column).between(self.first_day, self.run_date)


# Queries never read the system clock, which keeps them reproducible. They use this
# window unless another is provided.
DEFAULT_WINDOW = ReleaseWindow(date(2024, 6, 30))
