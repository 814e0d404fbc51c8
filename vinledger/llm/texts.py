"""Word splitting and shingling helpers for Spark columns and Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_count, regexp_replace
from xxhash import xxh64_intdigest

from vinledger.functions.columns import ColumnOrName
from vinledger.functions.text import null_to_empty
from vinledger.llm.arrays import (
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    to_bytes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Bytes of text a task processes at a time, regardless of Spark's batch size.
_BATCH_BYTES = 2 << 20
_HASHES_PER_BATCH = 1 << 16
_SHINGLE_SEED = 42


def word_count(text: ColumnOrName) -> Column:
    """Count the words in `text`; null counts as 0."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space; null becomes ''."""
    return regexp_replace(null_to_empty(text), WHITESPACE_PATTERN, " ")


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = _BATCH_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, whole texts) in batches of about `batch_bytes`; null becomes ''."""
    texts = texts.fill_null("")
    for rows in iter_batch_slices(pc.binary_length(texts).to_numpy(), batch_bytes):
        yield rows, texts[rows]


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: ColumnOrName, return_type: str
) -> Column:
    """Apply `function` to batches of `text` in an Arrow UDF, with nulls replaced by ''."""

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch) for _, batch in iter_text_batches(texts)]
        )

    return apply_in_batches(text)


def _drop_empty_strings(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    items = lists.flatten()
    non_empty = pc.binary_length(items).to_numpy() > 0
    return items.filter(non_empty), np.diff(
        lengths_to_offsets(non_empty)[lists.offsets.to_numpy()]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and the word count per text."""
    return _drop_empty_strings(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of non-empty lines and their count per text."""
    return _drop_empty_strings(pc.split_pattern(texts, "\n"))


def hash_slices(
    data: bytes, starts: np.ndarray, stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute the XXH64 hash of each `data[start:stop]`."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _HASHES_PER_BATCH):
        batch = slice(batch_start, batch_start + _HASHES_PER_BATCH)
        slices = map(
            data.__getitem__, map(slice, starts[batch].tolist(), stops[batch].tolist())
        )
        hashes[batch] = np.fromiter(
            map(xxh64_intdigest, slices, repeat(seed)), np.uint64
        )
    return hashes


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 (seed 42) of every shingle, including duplicates, and the count per text.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A
    shorter text produces one shingle, and a text without words produces none.
    """
    words, word_counts = split_words(pc.ascii_lower(texts.cast(pa.string())))
    data, offsets = to_bytes(pc.binary_join_element_wise(words, "", " "))
    counts = np.where(
        word_counts > shingle_words, word_counts - shingle_words + 1, word_counts > 0
    )
    starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], counts)
    stops = starts + np.repeat(np.minimum(word_counts, shingle_words), counts)
    return (
        hash_slices(data.tobytes(), offsets[starts], offsets[stops] - 1, _SHINGLE_SEED),
        counts,
    )
