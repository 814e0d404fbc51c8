"""Link all fingerprints within a Hamming distance using sharded vantage-point trees.

The top of the tree is fit on a small sample, and its leaves define the shards. Each fingerprint
is a *member* of one shard and is sent as a *query* to the later shards that its search radius
overlaps. Each shard's task builds the rest of the tree over its members and streams the queries
through it. The sample only affects load balancing, never the resulting connected components.

Dense clusters have far more matching pairs than fingerprints, so each task merges pairs with
union-find as it goes and emits at most one link per member and query, preserving connectivity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil, log2
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from vinledger.llm.arrays import (
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    runs,
    mix64,
    to_lists,
)
from vinledger.llm.vantage_tree import VantageTree, bit_slices
from vinledger.sources.scratch import materialize_and_count

Batches = Iterator[pa.RecordBatch]

SHARD_SIZE = 1 << 20
SAMPLE_PER_SHARD = 32

_MIN_SHARD_SIZE = 512
_LEAF_SIZE = 8
_PAIRS_PER_BATCH = 1 << 18

_SHARD_BATCH_SCHEMA = (
    "shard INT, visiting BOOLEAN, points ARRAY<BIGINT>, budgets ARRAY<TINYINT>"
)


def _tree_depth(num_leaves: float) -> int:
    return ceil(log2(max(num_leaves, 1)))


@dataclass(frozen=True)
class _ShardMap:
    """The top of the tree. Skewed leaves are salted across shards starting at `first_shard`."""

    tree: VantageTree
    first_shard: np.ndarray
    free_bits: range

    def route(self, max_distance: int, batches: Batches) -> Batches:
        fanout = np.diff(self.first_shard)
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            leaves = self.tree.leaves(points)
            home_shards = (
                self.first_shard[leaves]
                + (mix64(points) >> 1).view(np.int64) % fanout[leaves]
            )
            budgets = np.full(len(points), max_distance, np.int8)
            for queries, leaves, remaining in self.tree.search(points, budgets):
                shards = concat_ranges(self.first_shard[leaves], fanout[leaves])
                queries = np.repeat(queries, fanout[leaves])
                remaining = np.repeat(remaining, fanout[leaves])
                # For a cross-shard pair, only the point in the earlier shard is sent as a query.
                for is_query, compare in ((False, np.equal), (True, np.greater)):
                    mask = compare(shards, home_shards[queries])
                    yield _batch_by_shard(
                        shards[mask], is_query, points[queries[mask]], remaining[mask]
                    )


def _batch_by_shard(
    shards: np.ndarray, is_query: bool, points: np.ndarray, budgets: np.ndarray
) -> pa.RecordBatch:
    """Group points into one row per destination shard."""
    order = np.argsort(shards)
    shards, sizes = np.unique(shards, return_counts=True)
    return pa.record_batch(
        {
            "shard": shards.astype(np.int32),
            "visiting": np.full(len(shards), is_query),
            "points": to_lists(points[order].view(np.int64), lengths_to_offsets(sizes)),
            "budgets": to_lists(budgets[order], lengths_to_offsets(sizes)),
        }
    )


def _plan_shards(points: DataFrame, num_points: int, shard_size: int) -> _ShardMap:
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(num_points / shard_size),
        min(parallelism, num_points // _MIN_SHARD_SIZE),
        1,
    )
    sample_size = SAMPLE_PER_SHARD * (num_shards - 1)
    sampled = points.filter(
        pmod(xxhash64("fingerprint"), lit(max(num_points, 1))) < sample_size
    )
    sample = np.sort(
        sampled.limit(2 * sample_size).toArrow()["fingerprint"].to_numpy()
    ).view(np.uint64)

    depth = _tree_depth(num_shards)
    used_bits = 64 * depth // max(_tree_depth(num_points / _LEAF_SIZE), depth + 1)
    tree = VantageTree.fit(sample, bit_slices(range(used_bits), depth))
    leaf_fractions = np.bincount(tree.leaves(sample), minlength=tree.leaf_count) / max(
        len(sample), 1
    )
    fanout = np.maximum(np.rint(leaf_fractions * num_points / shard_size), 1).astype(
        np.int64
    )
    return _ShardMap(tree, lengths_to_offsets(fanout), range(used_bits, 64))


class _Shard:
    """A search tree over one shard's members, with a union-find of their connected components."""

    def __init__(self, members: np.ndarray, bits: range, max_distance: int) -> None:
        depth = min(_tree_depth(len(members) / _LEAF_SIZE), len(bits))
        self._tree = VantageTree.fit(members, bit_slices(bits, depth))
        leaves = self._tree.leaves(members)
        self._members = members[np.argsort(leaves)]
        self._leaf_sizes = np.bincount(leaves, minlength=self._tree.leaf_count)
        self._leaf_starts = lengths_to_offsets(self._leaf_sizes)
        self._parents = np.arange(len(members))
        self._max_distance = max_distance

    def visit(self, points: np.ndarray, budgets: np.ndarray) -> pa.RecordBatch:
        """Union all members within range of each query point, and link the point to one of them."""
        representatives = np.full(len(points), -1)
        for queries, members in self._close_pairs(points, budgets):
            unassigned = representatives[queries] < 0
            representatives[queries[unassigned]] = members[unassigned]
            self._merge(representatives[queries], members)
        return _build_link_batch(
            points[representatives >= 0],
            self._members[representatives[representatives >= 0]],
        )

    def own_links(self) -> pa.RecordBatch:
        """Union members within range of each other, and link each to its component's root."""
        self.visit(
            self._members, np.full(len(self._members), self._max_distance, np.int8)
        )
        return _build_link_batch(
            self._members, self._members[self._roots(np.arange(len(self._members)))]
        )

    def _close_pairs(self, points: np.ndarray, budgets: np.ndarray) -> Iterator[tuple]:
        for query_indices, leaves, _ in self._tree.search(points, budgets):
            sizes = self._leaf_sizes[leaves]
            for chunk in iter_batch_slices(sizes, _PAIRS_PER_BATCH):
                queries = np.repeat(query_indices[chunk], sizes[chunk])
                members = concat_ranges(self._leaf_starts[leaves[chunk]], sizes[chunk])
                distances = np.bitwise_count(points[queries] ^ self._members[members])
                matches = np.flatnonzero(distances <= self._max_distance)
                yield queries[matches], members[matches]

    def _roots(self, members: np.ndarray) -> np.ndarray:
        while not np.array_equal(parents := self._parents[members], members):
            self._parents[members] = self._parents[parents]
            members = self._parents[members]
        return members

    def _merge(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            left, right = left[differs := left != right], right[differs]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def _build_link_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    differs = left != right
    return pa.record_batch(
        {"a": left[differs].view(np.int64), "b": right[differs].view(np.int64)}
    )


def _unpack(batches: Batches) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_query = np.asarray(batch["visiting"])
        for rows in runs(2 * shards + is_query):
            points = batch["points"][rows].flatten().to_numpy().view(np.uint64)
            budgets = batch["budgets"][rows].flatten().to_numpy()
            yield shards[rows.start], is_query[rows.start], points, budgets


def _search_shards(bits: range, max_distance: int, batches: Batches) -> Batches:
    """Yield each shard's links. Input must be sorted by shard, with members before queries."""
    for _, shard_chunks in groupby(_unpack(batches), key=itemgetter(0)):
        shard = None
        for is_query, chunks in groupby(shard_chunks, key=itemgetter(1)):
            if not is_query:
                members = np.concatenate([points for *_, points, _ in chunks])
                shard = _Shard(members, bits, max_distance)
            elif shard:
                yield from (
                    shard.visit(points, budgets) for *_, points, budgets in chunks
                )
        if shard:
            yield shard.own_links()


def hamming_links(
    df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return links (`a`, `b`) with the same connectivity as all pairs within `max_distance` bits.

    `df` must have a bigint `fingerprint` column; duplicates and nulls are dropped. Each task
    holds about `shard_size` fingerprints. About `SAMPLE_PER_SHARD` per shard, and at most twice
    that, are collected to the driver to determine the shard boundaries.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("fingerprints differ in 0 to 64 bits")
    points, num_points = materialize_and_count(
        df.select("fingerprint").dropna().distinct()
    )
    shard_map = _plan_shards(points, num_points, shard_size)
    shard_batches = points.mapInArrow(
        partial(shard_map.route, max_distance), _SHARD_BATCH_SCHEMA
    )
    # The search costs far more than the data size suggests, so Spark must not coalesce partitions.
    partitioned = shard_batches.repartitionById(int(shard_map.first_shard[-1]), "shard")
    search = partial(_search_shards, shard_map.free_bits, max_distance)
    return partitioned.sortWithinPartitions("shard", "visiting").mapInArrow(
        search, "a BIGINT, b BIGINT"
    )
