"""One-permutation MinHash fingerprints for estimating the Jaccard similarity of documents.

Each shingle is hashed once into a bin, and each bin keeps its minimum. Empty bins are filled from
non-empty ones (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing",
2017). Only a few low bits of each bin are stored, and the estimate is corrected for the
resulting random collisions (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    shiftrightunsigned,
    when,
    zip_with,
)

from vinledger.functions.columns import ColumnOrName
from vinledger.llm.arrays import lengths_to_parent_indices, mix64, to_lists
from vinledger.llm.texts import map_texts, shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBES_PER_BATCH = 1 << 16


def _densify(minima: np.ndarray) -> None:
    """Fill each empty bin in place from the first non-empty bin in its probe sequence."""
    filled = minima != _EMPTY_BIN
    num_bins = minima.shape[1]
    rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    attempt_counter = count()
    while len(rows):
        # Try more probes per bin as fewer empty bins remain.
        attempts = np.fromiter(
            attempt_counter, np.int64, min(_PROBES_PER_BATCH // len(rows) + 1, num_bins)
        )
        probes = mix64(
            (attempts * num_bins + empty_bins[:, None]).view(np.uint64)
        ) % np.uint64(num_bins)
        hits = filled[rows[:, None], probes]
        found = hits.any(axis=1)
        source_bins = probes[found, hits[found].argmax(axis=1)]
        minima[rows[found], empty_bins[found]] = minima[rows[found], source_bins]
        rows = rows[~found]
        empty_bins = empty_bins[~found]


@dataclass(frozen=True)
class MinHash:
    """MinHash with `bins` bins of `bits` bits each, over shingles of `shingle_words` words."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bins must have 1, 2, 4, 8 or 16 bits, and fill whole 64-bit words"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the full text, with its bins packed into an array of bigints.

        It depends only on the set of shingles. A text shorter than a shingle counts as one
        shingle. All texts without words, including null, share one distinct fingerprint.
        """
        return map_texts(self.sketch, text, "ARRAY<BIGINT>")

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprints of a batch of non-null texts."""
        hashes, counts = shingle_hashes(texts, self.shingle_words)
        values, bins = np.divmod(hashes, np.uint64(self.bins))
        minima = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima.ravel(),
            lengths_to_parent_indices(counts) * self.bins + bins.view(np.int64),
            values,
        )
        _densify(minima)

        # Salt by bin index so that bins densified from the same value collide independently.
        salts = mix64(np.arange(self.bins, dtype=np.uint64))
        low_bits = mix64(minima ^ salts) & np.uint64(2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = (
            (low_bits.reshape(-1, len(shifts)) << shifts).sum(axis=1).view(np.int64)
        )
        return to_lists(packed, np.arange(len(texts) + 1) * (self.bins // len(shifts)))

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))

        def count_differing_bins(left_word: Column, right_word: Column) -> Column:
            folded = diff_bits = left_word.bitwiseXOR(right_word)
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftrightunsigned(diff_bits, shift))
            return bit_count(folded.bitwiseAND(lit(int(low_bit_mask.view(np.int64)))))

        mismatches_per_word = zip_with(left, right, count_differing_bins)
        mismatches = aggregate(mismatches_per_word, lit(0), lambda acc, x: acc + x)
        estimate = 1 - mismatches / (self.bins * (1 - 2**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)
