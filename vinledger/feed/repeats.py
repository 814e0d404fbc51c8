"""Detect files resent under another name, which would create duplicate pending rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    conv,
    count,
    min_by,
    sha2,
    struct,
    substring,
)

from vinledger.feed.parsing import drop_empty_lines
from vinledger.operators.joins import balanced_join
from vinledger.sources.text_lines import with_positions

# A fingerprint uses the first 240 bits of a SHA-256, split into four chunks that each fit a bigint.
_HASH_CHUNKS = 4
_HEX_DIGITS_PER_CHUNK = 15


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    """Compute each file's `content_lines` count and an order-sensitive content `fingerprint`.

    Each line is hashed with its position and the hashes are combined with XOR, so a file
    of any size can be fingerprinted without collecting its lines.
    """
    hashed_lines = drop_empty_lines(lines).select(
        "file_name", "line_no", sha2("text", 256).alias("digest")
    )
    chunk_starts = range(1, _HASH_CHUNKS * _HEX_DIGITS_PER_CHUNK, _HEX_DIGITS_PER_CHUNK)
    chunks = (
        conv(substring("digest", start, _HEX_DIGITS_PER_CHUNK), 16, 10)
        for start in chunk_starts
    )
    return (
        with_positions(hashed_lines)
        .withColumn("digest", sha2(concat("digest", "position"), 256))
        .groupBy("file_name")
        .agg(
            count("*").alias("content_lines"),
            array([bit_xor(chunk.cast("bigint")) for chunk in chunks]).alias(
                "fingerprint"
            ),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """For each file with at least two non-empty lines, find the earliest with the same content.

    Line endings, byte order marks and empty lines are ignored; line order matters.
    """
    arrival_times = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    files = (
        _fingerprint_files(lines)
        .filter(col("content_lines") >= 2)
        .join(arrival_times, "file_name")
    )
    content_keys = ["content_lines", "fingerprint"]
    earliest_file_name = min_by("file_name", struct("arrived_at", "file_name"))
    first_files = files.groupBy(*content_keys).agg(
        earliest_file_name.alias("first_file")
    )
    is_duplicate = col("first_file") != col("file_name")
    return balanced_join(files, first_files, content_keys).select(
        "file_name", "content_lines", "first_file", is_duplicate.alias("is_repeat")
    )
