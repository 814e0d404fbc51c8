"""Test generic operators against brute-force implementations and under data skew."""

import random
from collections import Counter
from functools import partial
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor

from tests.support import to_multiset, list_scratch_dirs
from vinledger.operators import graph
from vinledger.operators.frames import expand_copies
from vinledger.operators.joins import balanced_join, anti_join, flag_matching, semi_join
from vinledger.operators.ordering import number_rows
from vinledger.operators.similarity import similarity_self_join, similarity_join


def _make_df(spark, columns: str, rows):
    values = zip(*rows, strict=True)
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), values, strict=True)))
    )


def test_existence_joins_do_not_duplicate_rows_or_match_null_keys(spark):
    left_df = _make_df(spark, "key", [("a",), ("a",), ("b",), (None,)])
    right_df = _make_df(spark, "key", [("a",), ("a",), (None,)])
    assert to_multiset(semi_join(left_df, right_df, "key")) == Counter({("a",): 2})
    assert to_multiset(anti_join(left_df, right_df, "key")) == Counter(
        [("b",), (None,)]
    )
    expected = Counter({("a", True): 2, ("b", False): 1, (None, False): 1})
    assert to_multiset(flag_matching(left_df, right_df, "key", "found")) == expected


def test_join_keys_match_across_integer_widths(spark):
    bigint_df = spark.range(3)
    assert (
        balanced_join(bigint_df, bigint_df.select(col("id").cast("int")), "id").count()
        == 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    joined_df = balanced_join(skewed_df, skewed_df.groupBy("key").count(), "key", how)
    result_df = joined_df.groupBy("key").agg(
        dict.fromkeys(joined_df.columns[1:], "max")
    )
    assert result_df.toArrow().num_rows == 60_001
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_numbered_across_blocks(spark):
    rng = random.Random(1)
    groups = {"hot": rng.sample(range(-500, 500), 300), "single": [7], "": [-1, 0, 1]}
    df = _make_df(
        spark, "name value", [(n, v) for n, values in groups.items() for v in values]
    )
    expected = [
        (name, value, position, len(values))
        for name, values in groups.items()
        for position, value in enumerate(sorted(values), start=1)
    ]
    numbered_df = number_rows(df, "name", floor(col("value") / 16), ["value"])
    assert to_multiset(
        numbered_df, "name", "value", "position", "group_size"
    ) == Counter(expected)


def _edit_distance(left: str, right: str) -> int:
    prev_costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        costs = [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_costs[j] + (left_char != right_char)
            costs.append(min(costs[-1] + 1, prev_costs[j + 1] + 1, substitution_cost))
        prev_costs = costs
    return prev_costs[-1]


@pytest.mark.parametrize(("max_edits", "pieces"), [(1, 2), (1, 9), (2, 3), (2, 6)])
def test_similarity_join_matches_brute_force(spark, max_edits, pieces):
    rng = random.Random(pieces)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *"abñ"]) + text[pos + rng.randrange(2) :]
            )
        return text

    stems = {size: "".join(rng.choices("abcdef", k=size)) for size in range(24)}
    left, right = (
        {(size, add_typos(stem)) for size, stem in stems.items() for _ in range(25)}
        for _ in "lr"
    )
    expected = [
        (group, text, other, distance)
        for (group, text), (other_group, other) in product(left, right)
        if group == other_group
        and (distance := _edit_distance(text, other)) <= max_edits
    ]
    input_dfs = _make_df(spark, "stem text", left), _make_df(
        spark, "stem other_text", right
    )
    assert to_multiset(
        similarity_join(*input_dfs, max_edits, pieces, within=["stem"])
    ) == Counter(expected)


@pytest.mark.parametrize("by_length", [False, True])
def test_similarity_self_join_matches_brute_force_for_small_and_large_groups(
    spark, by_length
):
    rng = random.Random(1)
    words = [
        "".join(letters)
        for size in range(5, 10)
        for letters in product("ab", repeat=size)
    ]
    groups = {size: rng.sample(words, size) for size in (1, 2, 32, 33, 120)}
    expected = [
        (group, text, other, distance)
        for group, texts in groups.items()
        for text, other in product(texts, texts)
        if (distance := _edit_distance(text, other)) <= 2
    ]
    rows = [
        (group, text)
        for group, texts in groups.items()
        for text in [*texts, *texts, None]
    ]
    result_df = similarity_self_join(
        _make_df(spark, "stem text", rows), 2, 6, ["stem"], by_length
    )
    assert to_multiset(result_df) == Counter(expected)


@pytest.fixture
def passes(spark, monkeypatch) -> list[int]:
    """Record the number of new scratch directories present at the start of each graph iteration."""
    dir_counts = []
    initial_dirs = list_scratch_dirs(spark)

    def spy_on_step(step, *args):
        dir_counts.append(len(list_scratch_dirs(spark) - initial_dirs))
        return step(*args)

    for name in ("_contract", "_improvements"):
        monkeypatch.setattr(graph, name, partial(spy_on_step, getattr(graph, name)))
    return dir_counts


def test_connected_components_handles_long_chain_star_and_random_edges(spark, passes):
    rng = random.Random(2)
    edges = [
        *pairwise(range(-1_000, 0)),
        *((1_500, leaf) for leaf in range(1_000, 2_000)),
        *((rng.randrange(400), rng.randrange(400)) for _ in range(220)),
    ]
    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b and components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))

    expected = Counter(
        (node, min(members), len(members)) for node, members in components.items()
    )
    assert (
        to_multiset(graph.connected_components(_make_df(spark, "a b", edges)))
        == expected
    )
    assert len(passes) <= 8


def test_find_nearest_targets_handles_long_chain_cycles_and_ties(spark, passes):
    rng = random.Random(4)
    edges = [
        *((node, via, 1) for node, via in pairwise(range(1_000, 1_301))),
        *((node, via, 1) for node, via in pairwise([500, 501, 502, 503, 501])),
        *(
            (rng.randrange(150), rng.randrange(150), rng.randrange(2))
            for _ in range(260)
        ),
    ]
    targets = [(1_300, 9), *((rng.randrange(150), rng.randrange(9)) for _ in range(25))]
    nearest = {node: (0, target) for node, target in sorted(targets, reverse=True)}
    for _, (node, via, distance) in product(range(310), edges):
        if via in nearest:
            candidate = (nearest[via][0] + distance, nearest[via][1])
            nearest[node] = min(nearest.get(node, candidate), candidate)

    input_dfs = _make_df(spark, "node via distance", edges), _make_df(
        spark, "node target", targets
    )
    expected = Counter((node, *route) for node, route in nearest.items())
    assert to_multiset(graph.find_nearest_targets(*input_dfs)) == expected
    assert len(passes) <= 12


def test_scratch_dir_count_is_bounded_for_deep_branching_graph(spark, passes):
    depth, initial_dirs = 10, list_scratch_dirs(spark)
    edges = [
        (node, node // 2 * 2 - step, 1)
        for node in range(2, 2 * depth)
        for step in (1, 2)
    ]
    input_dfs = _make_df(spark, "node via distance", edges), _make_df(
        spark, "node target", [(0, 7)]
    )
    expected = Counter((node, node // 2, 7) for node in range(2 * depth) if node != 1)
    assert to_multiset(graph.find_nearest_targets(*input_dfs)) == expected
    assert len(passes) == depth and max(passes) <= 6
    assert len(list_scratch_dirs(spark) - initial_dirs) == 1


def test_expand_copies_handles_small_and_large_counts(spark):
    df = _make_df(spark, "id copies", [(1, 1), (2, 10_000), (3, 20_001)])
    expected = Counter(
        (row.id, i + 1) for row in df.collect() for i in range(row.copies)
    )
    assert to_multiset(expand_copies(df)) == expected
