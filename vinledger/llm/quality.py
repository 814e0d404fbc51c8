"""A document quality classifier using boosted trees, with text statistics as the only features.

It is fit on a bounded sample of the labelled documents. Scoring is one pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from vinledger.functions.columns import ColumnOrName
from vinledger.llm.arrays import to_lists
from vinledger.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from vinledger.llm.text_statistics import text_statistics
from vinledger.llm.texts import map_texts

MAX_EXAMPLES = 50_000
THRESHOLD = 0.5


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    return to_lists(features.ravel(), np.arange(len(features) + 1) * features.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, small enough to serialize with each task."""

    forest: TreeEnsemble

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is high quality, treating null as empty."""
        forest = self.forest
        return map_texts(
            lambda texts: pa.array(forest.predict(_extract_features(texts))),
            text,
            "DOUBLE",
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows whose `text` scores at least `threshold`, including duplicates and all columns."""
        return docs.filter(self.score("text") >= threshold)


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Take the `sample_size` labels with the lowest hash buckets, sorting only about twice that many."""
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(labels.count(), 1)))
    return (
        labels.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "doc_id", "quality")
        .limit(sample_size)
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Fit a classifier on `labels`, which map each `doc_id` to a `quality` of 1 (good) or 0.

    At most `max_examples` labels are sampled by a hash of the id, and only those documents'
    features are collected. Labels with a null or unknown id, or any other quality, are ignored.
    Duplicate labels count once, and conflicting labels once each. If an id has several texts,
    one is chosen deterministically. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.select("doc_id", "quality").dropna().filter(col("quality").isin(0, 1))
    )
    sampled_labels = _sample_labels(valid_labels.distinct(), max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with_features = labelled.withColumn(
        "features", map_texts(_extract_feature_lists, "text", "ARRAY<DOUBLE>")
    )
    examples = with_features.groupBy("doc_id", "quality").agg(
        F.min("features").alias("features")
    )

    table = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("quality", "ascending")]
    )
    num_features = _extract_features(pa.array([""])).shape[1]
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return QualityModel(
        fit_boosted_trees(features, table["quality"].to_numpy(), params)
    )
