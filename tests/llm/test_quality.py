from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    run_corpus_sql,
    documents,
    generate_junk_text,
    generate_prose,
)
from tests.support import to_multiset, sample_dir
from vinledger.llm.boosting import BoostingParams, fit_boosted_trees
from vinledger.llm.quality import fit_quality
from vinledger.llm.queries import quality_scores
from vinledger.llm.tables import is_held_out, read_table
from vinledger.llm.text_statistics import text_statistics

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_text_statistics_match_hand_computed_values():
    texts = pa.array(["other words", "", "A b c.\nA b c.\n\n#1 b", "x"])
    statistics = text_statistics(texts)
    expected = {
        "bytes": 19,
        "upper_case_share": 2 / 19,
        "symbol_share": 1 / 19,
        "words": 8,
        "word_length": 11 / 8,
        "repeated_word_share": 4 / 8,
        "commonest_word_share": 3 / 8,
        "repeated_triple_share": 1 / 6,
        "lines": 3,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: statistics[name][2] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in statistics.values())


def test_text_statistics_are_independent_of_batching():
    texts = pa.array([text or "" for _, text in EDGE_CASE_DOCS])
    batch_stats = text_statistics(texts)
    for row in range(len(texts)):
        row_stats = text_statistics(texts[row : row + 1])
        assert all(
            row_stats[name][0] == values[row] for name, values in batch_stats.items()
        )


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(1).random((3000, 5))
    labels = ((features[:, 1] > 0.3) ^ (features[:, 3] > 0.6)).astype(int)
    forest = fit_boosted_trees(
        features[:2000], labels[:2000], BoostingParams(trees=30, depth=3)
    )
    assert ((forest.predict(features[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97

    def get_leaf_value(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.value[tree, node - 7]
        go_left = row[forest.feature[tree, node]] <= forest.threshold[tree, node]
        return get_leaf_value(row, tree, 2 * node + (1 if go_left else 2))

    margins = [
        forest.bias + sum(get_leaf_value(row, tree) for tree in range(30))
        for row in features[:50]
    ]
    assert forest.predict(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


def test_filters_unseen_junk_and_keeps_prose_despite_edge_case_rows_and_labels(spark):
    rows = [
        (100 + n, generate_prose(n) if n % 2 else generate_junk_text(n))
        for n in range(200)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (4, 7),
        (7, 1),
        (7, 1),
        (8, 0),
        (8, 1),
        (999, 0),
    ]
    labels = spark.createDataFrame(
        [(i, i % 2) for i, _ in rows[:120]] + edge_case_labels, LABEL_SCHEMA
    )
    docs = documents(spark, rows + EDGE_CASE_DOCS)
    model = fit_quality(docs, labels, max_examples=100)
    refit_model = fit_quality(
        docs.repartition(5), labels.repartition(2), max_examples=100
    )
    assert np.array_equal(model.forest.value, refit_model.forest.value)

    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert {i for (i,) in to_multiset(filtered_df, "doc_id")} & set(
        range(220, 300)
    ) == set(range(221, 300, 2))
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())


def test_score_defaults_to_half_without_training_examples(spark):
    model = fit_quality(documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert set(
        to_multiset(documents(spark, EDGE_CASE_DOCS).select(model.score("text")))
    ) == {(0.5,)}
    assert model.keep_good(documents(spark, [])).count() == 0


def test_holdout_accuracy_is_high_without_label_leakage(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    rows = sorted(quality_scores(spark, data_dir).collect())
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    true_labels = dict(
        to_multiset(
            run_corpus_sql("SELECT doc_id, quality FROM labels", data_dir)
        ).keys()
    )
    is_correct = [
        r.predicted == true_labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.95

    labels = read_table(spark, data_dir, "labels")
    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == rows
