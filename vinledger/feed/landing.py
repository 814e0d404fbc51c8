"""Ingest feed files for a run, accounting for every file and every line.

Files of all sizes share one code path: they are split into lines in parallel, and each line is
parsed using its file's header. Each data line is parsed into a record or reported as malformed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from vinledger.feed import parsing
from vinledger.feed.cleaning import flag_rejected_rows
from vinledger.feed.parsing import STANDARD_FORMAT, FeedFormat
from vinledger.schema import FEED_FIELDS
from vinledger.sources.filesystem import FileSystem
from vinledger.sources.scratch import COMPRESSED_WRITE_OPTIONS, materialize_and_count
from vinledger.sources.text_lines import TextFiles, read_lines

# Records without a source ID get the surrogate ID -(file_number * LINES_PER_FILE_NUMBER + line_no).
LINES_PER_FILE_NUMBER = 10**12


@dataclass(frozen=True)
class IngestedFeed:
    """Ingestion result: `screened` records, `bad_lines` with reasons, and status of all `files`.

    A file's `verdict` is a value from `parsing.check_files`, 'unreadable' or 'hidden_name'.
    """

    screened: DataFrame
    bad_lines: DataFrame
    files: DataFrame


def _ingest_lines(text_files: TextFiles, form: FeedFormat) -> IngestedFeed:
    """Parse and validate each line once, so that all outputs derive from the same rows."""
    inspected_files = parsing.inspect_files(text_files.lines, form)
    validated_lines = parsing.validate_lines(text_files.lines, inspected_files, form)
    line_id = col("file_number") * LINES_PER_FILE_NUMBER + col("line_no")
    row_id = coalesce(parsing.source_row_id(), -line_id).alias("row_id")
    reason = col("reason")
    malformed_text = when(reason.isNotNull(), col("line_text")).alias("line_text")
    parsed = parsing.parse_lines(validated_lines, form, row_id, reason, malformed_text)
    has_extras = col("extras").isNotNull()
    staged, extras_row_count = materialize_and_count(
        flag_rejected_rows(parsed), has_extras, COMPRESSED_WRITE_OPTIONS
    )
    records = staged.filter(reason.isNull()).select(
        "row_id", *FEED_FIELDS, "extras", "rejected"
    )

    file_checks = text_files.files.join(
        inspected_files.select(*parsing.CHECK_COLUMNS), "file_name", "left"
    )
    verdict = coalesce("fault", "verdict", lit("empty"))
    return IngestedFeed(
        screened=records if extras_row_count else records.drop("extras"),
        bad_lines=parsing.get_malformed_lines(staged),
        files=file_checks.withColumn("verdict", verdict).drop("fault"),
    )


def read_feed(
    spark: SparkSession, path: str, form: FeedFormat = STANDARD_FORMAT
) -> IngestedFeed:
    """Read a feed file or folder. Empty files yield no records; raise if no file is readable."""
    text_files = read_lines(spark, [path], FileSystem(spark, path).hidden_files(path))
    if not text_files.readable:
        raise FileNotFoundError(f"no readable feed files in {path}")
    return _ingest_lines(text_files, form)


def ingest_feed_files(
    spark: SparkSession,
    folder: str,
    paths: Sequence[str],
    form: FeedFormat = STANDARD_FORMAT,
) -> IngestedFeed:
    """Ingest zero or more files from a folder, also reporting the folder's hidden files."""
    return _ingest_lines(
        read_lines(spark, paths, FileSystem(spark, folder).hidden_files(folder)), form
    )
