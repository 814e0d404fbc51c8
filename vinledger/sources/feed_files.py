"""Write semicolon-delimited files and read them back.

Files are UTF-8 with a header, and every field is a string to preserve leading zeros. A field is
quoted only if it contains ';', '"' or a line break. See `vinledger.feed.landing` for reading
externally produced files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, map_from_entries

from vinledger.schema import FEED_FIELDS, FEED_HEADERS

# Small enough for one task to read, and below the spreadsheet limit of 1,048,576 rows.
MAX_RECORDS_PER_FILE = 1_000_000

_OPTIONS = {
    "sep": ";",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Disable comments; by default a VIN starting with '#' would be treated as one.
    "comment": "\uffff",
}


def write_delimited(df: DataFrame, folder: str) -> None:
    """Write `df` as delimited files in a new folder, with its column names as the header."""
    writer = df.write.options(**_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE)
    writer.option("maxColumns", len(df.columns)).csv(folder, header=True, emptyValue="")


def read_delimited(
    spark: SparkSession,
    folders: Sequence[str],
    columns: Sequence[str],
    skip_header: bool = True,
) -> DataFrame:
    """Read the leading columns of `write_delimited` output as `columns`, filling nulls with ''."""
    reader = spark.read.schema(", ".join(f"{name} STRING" for name in columns)).options(
        **_OPTIONS
    )
    return reader.csv(list(folders), header=skip_header, multiLine=True).fillna("")


def _extra_column_names(df: DataFrame) -> list[str]:
    if "extras" not in df.columns:
        return []
    return sorted(
        name for (name,) in df.select(explode("extras.name")).distinct().collect()
    )


def write_feed(df: DataFrame, folder: str, *trailing_columns: str) -> None:
    """Write the feed fields, one column per name in `extras`, and then `trailing_columns`."""
    extra_headers = _extra_column_names(df)
    extras = (map_from_entries("extras")[name] for name in extra_headers)
    flattened = df.select(*FEED_FIELDS, *extras, *trailing_columns)
    write_delimited(
        flattened.toDF(*FEED_HEADERS.values(), *extra_headers, *trailing_columns),
        folder,
    )


def read_written_feed(spark: SparkSession, *folders: str) -> DataFrame:
    """Read back the feed fields exactly as passed to `write_feed`, except that nulls become ''."""
    return read_delimited(spark, folders, FEED_FIELDS)
