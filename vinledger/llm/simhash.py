"""Near-deduplication by SimHash: texts that share most shingles differ in few fingerprint bits."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count

from vinledger.functions.columns import ColumnOrName
from vinledger.llm.arrays import lengths_to_parent_indices
from vinledger.llm.documents import (
    DecisionTable,
    document_key,
    select_representatives,
    keep_one_per_group,
)
from vinledger.llm.hamming_links import SHARD_SIZE, hamming_links
from vinledger.llm.texts import map_texts, shingle_hashes
from vinledger.operators.graph import connected_components
from vinledger.sources.scratch import materialize

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHash:
    """SimHash over word shingles; fingerprints match within Hamming distance `max_distance`."""

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = SHARD_SIZE

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the strict bitwise majority of the shingle hashes as a bigint; 0 if no words."""
        return map_texts(self.sketch, text, "BIGINT")

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for a batch of non-null texts."""
        hashes, shingle_counts = shingle_hashes(texts, self.shingle_words)
        bin_offsets = lengths_to_parent_indices(shingle_counts) * 256
        bit_counts = []
        # A histogram of byte values takes an eighth of the work of counting individual bits.
        for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T:
            histograms = np.bincount(
                bin_offsets + byte_values, minlength=256 * len(texts)
            )
            bit_counts.append(histograms.reshape(-1, 256) @ _BITS_OF_BYTE)
        majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return pa.array(
            np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        )


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Group documents into connected components of matching fingerprints.

    Returns groups in the schema described in `documents`, plus each text's `fingerprint`. The
    representative is the smallest `doc_id`, with nulls last. Null texts and texts without words
    have fingerprint 0, which is matched like any other. Identical rows count as duplicates;
    rows that only share an id do not. Other columns are ignored. Empty input returns no rows.
    """
    fingerprints = docs.select(
        document_key(), simhash.fingerprint("text").alias("fingerprint")
    )
    fingerprints = materialize(
        fingerprints.groupBy(fingerprints.columns).agg(count("*").alias("copies"))
    )

    edges = hamming_links(fingerprints, simhash.max_distance, simhash.shard_size)
    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "component"
    )
    members = DecisionTable(components).attach_to(fingerprints, "fingerprint", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    return select_representatives(members, "component").drop("component")


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all columns."""
    return keep_one_per_group(docs, find_near_duplicate_groups(docs, simhash))
