from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    load_sample_texts,
    words,
)
from tests.support import to_multiset, sample_dir
from vinledger.llm.mixing import plan_mix, sharpening_schedule
from vinledger.llm.queries import curriculum_mix, weighted_mix


def corpus(spark, **counts: int):
    """Create a corpus with the given number of ten-word documents per source."""
    sources = Counter(counts).elements()
    return documents(
        spark, [(i, "w " * 10, s) for i, s in enumerate(sources)], ", source STRING"
    )


def make_schedule(spark, *points: tuple):
    return spark.createDataFrame(
        list(points), "source STRING, progress DOUBLE, weight DOUBLE"
    )


def sum_taken_by_source(rows: list) -> Counter:
    return sum((Counter({row.source: row.taken}) for row in rows), Counter())


def test_redistributes_excess_until_no_source_exceeds_capacity(spark):
    # Source a caps at 30 of the 2,000 words. Source b's share of the rest is 985, capped at 750.
    docs = corpus(spark, a=1, b=25, c=74, d=100)
    weights = make_schedule(
        spark, *((s, 0.5, w) for s, w in zip("abcd", (4.0, 2.0, 1.0, 1.0)))
    )
    rows = plan_mix(docs, weights).report().collect()
    targets = {"a": 30, "b": 750, "c": 610, "d": 610}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sum_taken_by_source(rows) == targets
    assert {row.taken for row in rows if row.source in "cd"} == {0, 10}


def test_mix_follows_schedule_throughout_training(spark, small_batches):
    curves = {
        "a": ([0, 1], [2, 0]),
        "b": ([0.2, 0.5, 0.8], [0, 3, 1]),
        "c": ([0.4], [1]),
    }
    points = [
        (s, float(t), float(w)) for s, curve in curves.items() for t, w in zip(*curve)
    ]
    ignored_points = [
        ("a", None, 9.0),
        ("a", 0.5, None),
        ("a", 2.0, 9.0),
        ("c", 0.4, 0.5),
    ]
    docs = corpus(spark, a=150, b=400, c=400, unscheduled=50)
    mix = plan_mix(
        docs, make_schedule(spark, *points, *ignored_points, ("absent", 0.0, 5.0))
    )
    draws = sorted(
        (pos, r.doc_id, r.source) for r in mix.report().collect() for pos in r.positions
    )

    grid = (np.arange(10_000) + 0.5) / 10_000
    cum_weights = {
        source: np.interp(grid, *curve).cumsum() for source, curve in curves.items()
    }
    total_weight = sum(cumulative[-1] for cumulative in cum_weights.values())
    for step in range(999, 10_000, 1_000):
        draw_counts = Counter(source for pos, _, source in draws if pos <= grid[step])
        assert all(
            abs(draw_counts[s] - 1_000 * cum_weights[s][step] / total_weight) < 0.6
            for s in curves
        )
    assert "unscheduled" not in draw_counts
    assert [row.doc_id for row in mix.documents().collect()] == [i for _, i, _ in draws]


def test_edge_case_mix_is_complete_and_independent_of_partitioning(spark):
    rows = [(*doc, (None, "Z", "é", "a")[(doc[0] or 0) % 4]) for doc in EDGE_CASE_DOCS]
    docs = documents(spark, rows, ", source STRING")
    mix = weighted_mix(docs)
    report = mix.report().toArrow()
    assert to_multiset(report, "doc_id", "size") == Counter(
        (i, len(words(text))) for i, text, _ in rows
    )
    assert to_multiset(report) == to_multiset(
        weighted_mix(docs.repartition(5)).report()
    )

    sampled = mix.documents().toArrow()
    assert sampled.column_names == docs.columns and set(
        to_multiset(sampled, *CONFLICTING_COLUMNS)
    ) == {tuple(CONFLICTING_COLUMNS)}
    word_count = sum(len(words(text)) for text in sampled["text"].to_pylist())
    assert word_count == sum(report["taken"].to_pylist())


@pytest.mark.parametrize("draws", [400, 1_400])
def test_sampling_cutoff_can_split_a_group_of_duplicates(spark, small_batches, draws):
    rows = [(1, "w " * 10, "a", tag) for tag in range(1_000)]
    docs = documents(spark, rows, ", source STRING, tag INT")
    mix = plan_mix(docs, make_schedule(spark, ("a", 0.0, 1.0)), budget=draws / 1_000)
    report = mix.report().collect()
    assert len(report) == 1_000 and sum_taken_by_source(report) == {"a": 10 * draws}
    positions = sorted(pos for row in report for pos in row.positions)
    assert positions == pytest.approx((np.arange(draws) + 0.5) / draws)

    draw_counts = Counter(row.tag for row in mix.documents().collect())
    assert sorted(draw_counts.values()) == sorted(
        len(row.positions) for row in report if row.taken
    )


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    docs = spark.createDataFrame(
        [(s,) for s in (None, "é", "a", "Z", "a")], "source STRING"
    )
    mean_weights = sharpening_schedule(docs, (5, 2, 1)).groupBy("source").avg("weight")
    assert dict(mean_weights.collect()) == {"Z": 5, "a": 2, "é": 1, None: 5}


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = weighted_mix(documents(spark, rows, ", source STRING"))
    assert list(to_multiset(mix.report(), "target", "taken").elements()) == [
        (0, 0)
    ] * len(rows)
    assert mix.documents().count() == 0


def test_source_totals_are_within_half_a_document_of_target_on_sample_data(spark):
    rows = curriculum_mix(spark, sample_dir("sf0.01")).collect()
    sizes = {
        i: len(words(text))
        for i, text in load_sample_texts(sample_dir("sf0.01")).items()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken <= 3 * row.size for row in rows)
    targets = {row.source: row.target for row in rows}
    totals = sum_taken_by_source(rows)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert (
            abs(totals[source] - target)
            <= max(r.size for r in rows if r.source == source) / 2
        )
