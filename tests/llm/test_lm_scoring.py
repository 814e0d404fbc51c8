import re
from collections import Counter
from functools import cache
from math import log2
from statistics import mean

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    run_corpus_sql,
    documents,
    generate_junk_text,
    generate_prose,
    words,
)
from tests.support import to_multiset, sample_dir
from vinledger.llm import gram_totals
from vinledger.llm.arrays import from_varints, to_varints
from vinledger.llm.lm_scoring import NgramConfig, cross_entropy_difference
from vinledger.llm.queries import lm_scores


@cache
def events(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, from lowest to highest order."""
    tokens = [word.lower().strip(".,;:") for word in words(text)]
    padded = [*[" start"] * order, *tokens, " end"]
    ends = range(order + 1, len(padded) + 1)
    return [[tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends]


def reference_loss(
    text: str, train_texts: list, num_tokens: int, corpus: list, config: NgramConfig
) -> float:
    """Compute cross-entropy under an n-gram model with counts scaled to `num_tokens` tokens."""
    unigram_counts = Counter(grams[0] for doc in corpus for grams in events(doc, 1))
    train_grams = [
        gram
        for doc in train_texts
        for grams in events(doc, config.order)
        for gram in grams
    ]
    counts = Counter(train_grams)
    contexts = Counter(gram[:-1] for gram in train_grams)
    total = unigram_counts.total()
    losses = []
    for grams in events(text, config.order):
        prob = unigram_counts[grams[0]] / total
        for gram in (gram for gram in grams if contexts[gram[:-1]]):
            gram_count, context_count = (
                n * num_tokens / contexts[()]
                for n in (counts[gram], contexts[gram[:-1]])
            )
            prob = (gram_count + config.prior * prob) / (context_count + config.prior)
        losses.append(-log2(prob))
    return round(mean(losses), 9)


@pytest.mark.parametrize(
    "order, target",
    [(1, [7, 20]), (2, [1, 7, 7, 8, 20, 21, 99, None]), (3, [4, 22]), (2, [])],
)
def test_losses_match_leave_one_out_reference(spark, order, target):
    rows = [
        *EDGE_CASE_DOCS,
        *((20 + n, generate_prose(n)) for n in range(3)),
        (30, generate_junk_text(2)),
    ]
    rows += [(21, generate_prose(1))] * 4 + [(None, generate_prose(9))] * 2
    config = NgramConfig(order)
    corpus = [text for _, text in rows]
    expected = Counter()
    target_ids = set(target) - {None}
    for index, (doc_id, text) in enumerate(rows):
        other_rows = rows[:index] + rows[index + 1 :]
        train_sets = [text for i, text in other_rows if i in target_ids], [
            text for _, text in other_rows
        ]
        num_tokens = sum(len(words(doc)) + 1 for doc in train_sets[0])
        losses = (
            reference_loss(text, train_texts, num_tokens, corpus, config)
            for train_texts in train_sets
        )
        expected[doc_id, doc_id in target_ids, len(words(text)) + 1, *losses] += 1

    target_df = spark.createDataFrame([(doc_id,) for doc_id in target], "doc_id BIGINT")
    scores = cross_entropy_difference(
        documents(spark, rows), target_df, config, block_bytes=9_000
    )
    assert to_multiset(scores.drop("score")) == expected


def test_multi_hop_routing_matches_single_hop_scores(spark, monkeypatch):
    docs = documents(spark, [(n, generate_prose(n)) for n in range(60)])
    target_df = spark.range(0, 60, 3).toDF("doc_id")
    expected = to_multiset(cross_entropy_difference(docs, target_df))
    monkeypatch.setattr(gram_totals, "MAX_FAN_OUT", 3)
    assert gram_totals.RoutingNetwork.of_at_least(20) == gram_totals.RoutingNetwork(
        fan_out=3, hops=3
    )
    assert (
        to_multiset(cross_entropy_difference(docs, target_df, block_bytes=1_600))
        == expected
    )


def test_reuses_block_shuffle_with_duplicate_ids(spark):
    scores = cross_entropy_difference(
        documents(spark, EDGE_CASE_DOCS), spark.range(8).toDF("doc_id")
    )
    assert len(scores.collect()) == len(EDGE_CASE_DOCS)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*hashpartitioning\(block#", plan)


def test_empty_input_returns_no_scores(spark):
    target_df = spark.range(3).toDF("doc_id")
    assert cross_entropy_difference(documents(spark, []), target_df).count() == 0


def test_held_out_good_documents_score_lower_and_shuffle_is_reused(spark):
    scores = lm_scores(spark, sample_dir("sf0.01"))
    rows = scores.collect()
    assert "ReusedExchange" in scores._jdf.queryExecution().executedPlan().toString()

    held_out = {row.doc_id: row.score for row in rows if not row.in_target}
    labels = to_multiset(
        run_corpus_sql("FROM labels", sample_dir("sf0.01")), "doc_id", "quality"
    )
    bad_scores, good_scores = (
        [held_out[i] for i, q in labels if q == label and i in held_out]
        for label in (0, 1)
    )
    assert np.less.outer(good_scores, bad_scores).mean() > 0.8


def test_varint_encoding_round_trips():
    counts = np.array([0, 1, 127, 128, 16_383, 16_384, 2**40, 2**63 - 1])
    assert (
        from_varints(to_varints(counts, np.array([0, 0, 3, 8]))).tolist()
        == counts.tolist()
    )
