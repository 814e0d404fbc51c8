"""Exact deduplication using polynomial fingerprints with byte-for-byte verification.

A text's fingerprint is its length and the value of the polynomial whose coefficients are its
bytes. Since hash(a + b) = hash(a) + base^len(a) * hash(b), the chunks of a large text are hashed
in separate tasks and then summed. Texts with equal fingerprints are compared chunk by chunk with
their group's representative, so a hash collision costs time but never merges distinct texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
)

from vinledger.functions.text import null_to_empty
from vinledger.llm.arrays import to_bytes
from vinledger.llm.documents import (
    DecisionTable,
    document_key,
    select_representatives,
    keep_one_per_group,
)
from vinledger.llm.texts import normalize_whitespace
from vinledger.operators.joins import balanced_join
from vinledger.sources.scratch import materialize, materialize_and_count, release


@dataclass(frozen=True)
class Polynomial:
    """Polynomial hash parameters: base, prime modulus and chunk size in bytes."""

    base: int = 0x1B873593CC9E2D51
    modulus: int = 2**61 - 1
    chunk_bytes: int = 1 << 16

    def __post_init__(self) -> None:
        if not (0 < self.chunk_bytes <= 1 << 22 and 1 < self.modulus < 2**63):
            raise ValueError(
                "chunks must have 1 byte to 4 MiB, and the modulus fit a bigint"
            )

    def shifted_hash(self, chunk_col: str, offset_col: str) -> Column:
        """Compute a chunk's contribution to the hash of its text, given its byte offset."""
        base, modulus = self.base, self.modulus
        power_iter = accumulate(
            repeat(base), lambda acc, x: acc * x % modulus, initial=1
        )
        powers = np.fromiter(power_iter, np.int64, self.chunk_bytes)

        @arrow_udf("bigint")
        def hash_chunks(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            # Split the powers into 32-bit halves so a chunk's dot product cannot overflow.
            power_halves = np.stack([powers >> 32, powers & 0xFFFFFFFF])
            for chunks, offsets in batches:
                data, bounds = to_bytes(chunks)
                hashes = []
                for start, stop, shift in zip(bounds, bounds[1:], offsets.to_pylist()):
                    high, low = (
                        power_halves[:, : stop - start] @ data[start:stop]
                    ).tolist()
                    hashes.append(
                        ((high << 32) + low) * pow(base, shift, modulus) % modulus
                    )
                yield pa.array(hashes, pa.int64())

        return hash_chunks(chunk_col, offset_col)


def _split_into_chunks(texts: DataFrame, chunk_size: int) -> DataFrame:
    """Normalize whitespace and replace `text` with one or more rows of `chunk` and `offset`."""
    normalized = texts.withColumn("text", normalize_whitespace("text").cast("binary"))
    offsets = sequence(lit(0), greatest(length("text") - 1, lit(0)), lit(chunk_size))
    chunk = substring("text", col("offset") + 1, lit(chunk_size))
    return (
        normalized.withColumn("offset", explode(offsets))
        .withColumn("chunk", chunk)
        .drop("text")
    )


def polynomial_fingerprints(
    docs: DataFrame, polynomial: Polynomial = Polynomial()
) -> DataFrame:
    """Return each `document` with its `copies` and a `fingerprint` independent of chunk size."""
    texts = docs.select(document_key(), "text")
    chunk_size = polynomial.chunk_bytes
    is_oversized = octet_length(null_to_empty("text")) > chunk_size
    repartitioned = _split_into_chunks(
        texts.filter(is_oversized), chunk_size
    ).repartition("document", "offset")
    chunks = _split_into_chunks(texts.filter(~is_oversized), chunk_size).unionByName(
        repartitioned
    )

    hashed = chunks.select(
        "document",
        "offset",
        length("chunk").alias("length"),
        polynomial.shifted_hash("chunk", "offset").alias("hash"),
    )
    text_hash = F.sum(col("hash").cast("decimal(19, 0)")) % polynomial.modulus
    fingerprint = struct(
        F.sum("length").alias("length"), text_hash.cast("bigint").alias("hash")
    )
    distinct_chunks = hashed.groupBy(hashed.columns).count()
    return distinct_chunks.groupBy("document").agg(
        F.max("count").alias("copies"), fingerprint.alias("fingerprint")
    )


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Return documents with a chunk that differs from their representative's at the same offset."""
    is_representative = col("document") == col("keeper")
    join_keys = ["keeper", "offset"]
    reference_chunks = (
        chunks.filter(is_representative)
        .select(*join_keys, col("chunk").alias("original"))
        .distinct()
    )
    chunk_pairs = balanced_join(
        chunks.filter(~is_representative), reference_chunks, join_keys
    )
    return (
        chunk_pairs.filter(col("chunk") != col("original"))
        .select("document")
        .distinct()
    )


def find_exact_duplicate_groups(
    docs: DataFrame, polynomial: Polynomial = Polynomial()
) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization.

    Returns groups as described in the `documents` module, with each text's `fingerprint`. The
    representative has the smallest `doc_id`, nulls last. Null text is treated as empty, and texts
    are compared in full. Duplicate rows count as copies of one document, while rows that only
    share an ID do not. Other columns are ignored, and empty input produces no rows.
    """
    texts = docs.select(document_key(), "text")
    members = polynomial_fingerprints(docs, polynomial).withColumn("mismatches", lit(0))
    members, iteration = materialize(members), 0
    while True:
        # Documents that differed from their representative form a new group to be verified.
        keyed_members = members.withColumn("guess", struct("fingerprint", "mismatches"))
        groups = materialize(
            select_representatives(keyed_members, "guess").drop("guess")
        )
        unverified_groups = groups.filter(
            (col("group_size") > 1) & (col("mismatches") == iteration)
        )
        candidates = DecisionTable(unverified_groups.select("document", "keeper"))
        candidate_texts = candidates.attach_to(texts, "document")
        chunks = materialize(
            _split_into_chunks(candidate_texts, polynomial.chunk_bytes)
        )
        collisions, num_collisions = materialize_and_count(
            _find_hash_collisions(chunks)
        )
        release(members, candidates.rows, chunks)
        if not num_collisions:
            return groups.drop("mismatches")

        iteration += 1
        reassigned = groups.join(
            collisions.withColumn("now", lit(iteration)), "document", "left"
        )
        members = reassigned.withColumn("mismatches", coalesce("now", "mismatches"))
        members = materialize(members.drop("now", "keeper", "group_size"))
        release(groups, collisions)


def drop_exact_duplicates(
    docs: DataFrame, polynomial: Polynomial = Polynomial()
) -> DataFrame:
    """Return one row, with all its columns, per group from `find_exact_duplicate_groups`."""
    return keep_one_per_group(docs, find_exact_duplicate_groups(docs, polynomial))
