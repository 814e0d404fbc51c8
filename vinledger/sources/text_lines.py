"""Read text files with line numbers, without requiring any task to load a whole file."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    parse_url,
    replace,
    row_number,
    url_decode,
    when,
)

from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join
from vinledger.operators.ordering import number_rows
from vinledger.sources.filesystem import input_files
from vinledger.sources.scratch import (
    COMPRESSED_WRITE_OPTIONS,
    materialize,
    materialize_and_count,
)

log = logging.getLogger(__name__)

_LINES_PER_BLOCK = 4_096
_FAILED_FILE = re.compile(
    r"\[FAILED_READ_FILE\S*] Encountered error while reading file (\S+)\."
)


@dataclass(frozen=True)
class TextFiles:
    """The result of reading a set of text files.

    `files` has each file's `file_name`, `file_number` and `fault` (why it could not be read).
    `lines` has `file_name`, `file_number`, `line_no` and `line_text`. `readable` is the number
    of files without a fault.
    """

    files: DataFrame
    lines: DataFrame
    readable: int


def _uri_to_path(uri_col: str) -> Column:
    """Extract the decoded path from a file URI."""
    path = parse_url(uri_col, lit("PATH"))
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _materialize_lines(text_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the materialized lines of fully readable files and the paths of unreadable ones."""
    lines = text_df.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("piece"),
        col("value").alias("line_text"),
    )
    failed_paths: list[str] = []
    while True:
        try:
            remaining = (
                lines.filter(~_uri_to_path("uri").isin(failed_paths))
                if failed_paths
                else lines
            )
            numbered_lines = remaining.withColumn(
                "serial", monotonically_increasing_id()
            )
            return (
                materialize(numbered_lines, options=COMPRESSED_WRITE_OPTIONS),
                failed_paths,
            )
        except Exception as error:
            match = _FAILED_FILE.search(str(error))
            if not match or (path := unquote(urlsplit(match[1]).path)) in failed_paths:
                raise
            log.warning("%s can't be read; going on without it", path)
            failed_paths.append(path)


def _compute_split_offsets(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each split's offset (`shift`) from `serial` to line number; null if no lines."""
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("uri").orderBy("piece")
    )
    splits = lines.groupBy("uri", "piece").agg(
        _uri_to_path("uri").alias("file_name"),
        (cumulative_count - F.max("serial")).alias("shift"),
    )
    numbered_files = files.withColumn(
        "file_number", row_number().over(Window.orderBy("file_name"))
    )
    return numbered_files.join(splits, "file_name", "full")


def read_lines(
    spark: SparkSession, paths: Sequence[str], hidden_paths: Sequence[str] = ()
) -> TextFiles:
    """Read all files at or below `paths` as numbered lines.

    Large files are read in multiple splits. Lines are numbered within each split, then offset
    by the line counts of the preceding splits. A file that fails midway contributes no lines.
    Spark refuses to read `hidden_paths`, so they are only listed, with a `hidden_name` fault.
    """
    text_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    lines, failed_paths = _materialize_lines(text_df)

    file_name = col("file_name")
    fault = col("fault")
    listed_files = input_files(text_df).select(_uri_to_path("value").alias("file_name"))
    hidden_file_name = explode(lit(list(hidden_paths)).cast("ARRAY<STRING>")).alias(
        "file_name"
    )
    files = union_all(
        listed_files.withColumn(
            "fault", when(file_name.isin(failed_paths), "unreadable")
        ),
        spark.range(1).select(hidden_file_name, lit("hidden_name").alias("fault")),
    )
    # Materialize the splits so Spark knows they are small and joins without shuffling the lines.
    is_first_split = coalesce("piece", lit(0)) == 0
    splits, readable_count = materialize_and_count(
        _compute_split_offsets(lines, files), is_first_split & fault.isNull()
    )
    numbered_lines = balanced_join(lines, splits, ["uri", "piece"]).select(
        file_name,
        "file_number",
        (col("serial") + col("shift")).alias("line_no"),
        "line_text",
    )
    return TextFiles(
        splits.filter(is_first_split).select(file_name, "file_number", fault),
        numbered_lines,
        readable_count,
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add `position`, which numbers the given lines of each file consecutively from 1."""
    block = floor(col("line_no") / _LINES_PER_BLOCK)
    return number_rows(lines, "file_name", block, ["line_no"])
