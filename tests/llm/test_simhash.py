from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    by_id,
    reference_connected_components,
    documents,
    generate_prose,
    load_sample_texts,
    shingles,
)
from tests.support import to_multiset, sample_dir
from vinledger.llm.documents import expand_group_rows
from vinledger.llm.hamming_links import hamming_links
from vinledger.llm.queries import as_hex, near_duplicates
from vinledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from vinledger.llm.vantage_tree import VantageTree, bit_slices


def reference_simhash(text: str | None) -> int:
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 4)]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> Counter:
    """Return a multiset of (document ID, fingerprint, first ID in its near-duplicate group)."""
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in sorted(rows, key=by_id)
    ]
    components = reference_connected_components((value for _, value in fingerprints), 4)
    first_ids = {}
    return Counter(
        (i, f"{h:016x}", first_ids.setdefault(components[h], i))
        for i, h in fingerprints
    )


def generate_clustered_points() -> np.ndarray:
    """Generate random points, chains with steps near the distance threshold, and a dense cluster."""
    rng = np.random.default_rng(1)

    def generate_bit_masks(count: int, max_bits: int) -> np.ndarray:
        bit_sets = (
            rng.choice(64, rng.integers(1, max_bits + 1), False) for _ in range(count)
        )
        return np.array(
            [sum(1 << int(bit) for bit in bits) for bits in bit_sets], np.uint64
        )

    random_points = rng.integers(0, 2**64, 1500, np.uint64)
    chains = [
        start ^ np.bitwise_xor.accumulate(generate_bit_masks(30, 6))
        for start in random_points[:60]
    ]
    return np.concatenate(
        [
            random_points,
            *chains,
            random_points[-1] ^ generate_bit_masks(2000, 6),
            random_points[:9],
        ]
    )


@pytest.mark.parametrize(
    "max_distance, shard_size", [(4, 150), (4, 10**6), (1, 600), (7, 1500)]
)
def test_hamming_links_match_brute_force_components(
    spark, small_batches, max_distance, shard_size
):
    points = generate_clustered_points()
    df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    ).coalesce(3)
    edges = hamming_links(df, max_distance, shard_size).collect()

    expected = reference_connected_components(points.tolist(), max_distance)
    neighbours = defaultdict(set)
    for a, b in ((a % 2**64, b % 2**64) for a, b in edges):
        assert expected[a] == expected[b]
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = frontier = set(expected.values())
    while frontier := set().union(*(neighbours[point] for point in frontier)) - visited:
        visited = visited | frontier
    assert visited == set(expected)


def test_edge_count_is_linear_for_dense_cluster(spark):
    points = {1 << i | 1 << j for i in range(63) for j in range(63)}
    df = spark.createDataFrame([(point,) for point in points], "fingerprint BIGINT")
    assert len(points) - 1 <= hamming_links(df, 4).count() < 5 * len(points)


def test_vantage_tree_is_balanced_and_prunes_most_leaves():
    points = np.random.default_rng(1).integers(0, 2**64, 1 << 17, np.uint64)
    tree = VantageTree.fit(points, bit_slices(range(64), 14))
    visits = sum(
        len(leaves) for _, leaves, _ in tree.search(points[:500], np.full(500, 4))
    )
    assert np.bincount(tree.leaves(points)).max() < 40
    assert visits / 500 < 0.05 * tree.leaf_count


@pytest.mark.parametrize("odd", [True, False])
def test_deduplication_handles_edge_cases_near_duplicates_and_empty_input(spark, odd):
    near_duplicate_rows = [
        (100 + n, f"{generate_prose(1, 3000)} Edition {n}") for n in range(5)
    ]
    rows = (
        [
            *EDGE_CASE_DOCS,
            *near_duplicate_rows,
            (110, generate_prose(8).replace(" ", "\t")),
        ]
        if odd
        else []
    )
    docs = documents(spark, rows)
    expected = reference_groups(rows)
    actual = expand_group_rows(find_near_duplicate_groups(docs))
    assert (
        to_multiset(actual.select("doc_id", as_hex(actual.fingerprint), "keep_id"))
        == expected
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (i,) for i, _, keep_id in expected if i == keep_id
    )


def test_sample_components_match_brute_force(spark):
    expected = reference_groups(list(load_sample_texts(sample_dir("sf0.01")).items()))
    actual = near_duplicates(spark, sample_dir("sf0.01"))
    assert to_multiset(actual, "doc_id", "fingerprint", "component_id") == expected
