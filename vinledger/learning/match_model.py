"""Unsupervised model for deciding whether two registrations belong to the same buyer.

This is the record linkage model of Fellegi and Sunter (1969). Comparing two registrations
gives a pattern of agreement levels. Each level's probability among non-matches (u) is
estimated from random pairs, and its probability among matches (m) by expectation maximisation.
Spark counts the pairs per pattern. There are at most 4,096 patterns, so fitting the model on
the driver is cheap.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

COMPARISON_FIELDS = ("given", "family", "document", "address", "numbers", "city")
UNKNOWN, DIFFERENT, CLOSE, EQUAL = LEVELS = range(4)

# EM is initialized by treating pairs with at least this many equal fields as matches.
_INITIAL_MIN_EQUAL_FIELDS = 3

AgreementPattern = tuple[int, ...]


def count_patterns(comparisons: DataFrame) -> dict[AgreementPattern, int]:
    """Count the pairs with each agreement pattern."""
    rows = comparisons.groupBy(*COMPARISON_FIELDS).count().collect()
    return {tuple(pattern): count for *pattern, count in rows}


@dataclass(frozen=True)
class MatchModel:
    """Models the log odds of a match as `prior` plus one weight per comparison field."""

    prior: float
    weights: Mapping[str, list[float]]

    def probability(self, pattern: AgreementPattern) -> float:
        """Return the match probability for an agreement pattern."""
        levels = zip(COMPARISON_FIELDS, pattern, strict=True)
        log_odds = self.prior + sum(
            self.weights[field][level] for field, level in levels
        )
        return 1 / (1 + math.exp(-log_odds))

    def is_match(self) -> Column:
        """Check whether a compared pair's match probability exceeds 0.5."""
        field_weights = (
            lit(weights)[col(field)] for field, weights in self.weights.items()
        )
        return self.prior + sum(field_weights) > 0

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights by field and level, plus the prior in a row with `respect` = 'prior'."""
        rows = [
            {"respect": field, "level": level, "weight": weight}
            for field, weights in self.weights.items()
            for level, weight in enumerate(weights)
        ]
        rows.append({"respect": "prior", "weight": self.prior})
        return spark.createDataFrame(pa.Table.from_pylist(rows))


def _estimate_level_probabilities(
    pattern_counts: Mapping[AgreementPattern, float], field_index: int
) -> dict[int, float]:
    """Estimate a field's level probabilities, ignoring UNKNOWN and smoothing to avoid zeros."""
    level_counts = Counter({level: 0.5 for level in LEVELS if level != UNKNOWN})
    for pattern, count in pattern_counts.items():
        if pattern[field_index] != UNKNOWN:
            level_counts[pattern[field_index]] += count
    return {
        level: count / level_counts.total() for level, count in level_counts.items()
    }


def fit_match_model(
    candidate_counts: Mapping[AgreementPattern, int],
    random_pair_counts: Mapping[AgreementPattern, int],
    num_registrations: int,
    iterations: int = 30,
) -> MatchModel:
    """Fit the model to the candidate patterns with EM, assuming all other pairs are non-matches."""
    total_pairs = num_registrations * (num_registrations - 1) / 2
    u_probs = [
        _estimate_level_probabilities(random_pair_counts, index)
        for index in range(len(COMPARISON_FIELDS))
    ]
    match_counts = {
        pattern: count
        for pattern, count in candidate_counts.items()
        if pattern.count(EQUAL) >= _INITIAL_MIN_EQUAL_FIELDS
    }
    for _ in range(iterations):
        weights = {}
        for index, field in enumerate(COMPARISON_FIELDS):
            m_probs = _estimate_level_probabilities(match_counts, index)
            weights[field] = [
                (
                    math.log(m_probs[level] / u_probs[index][level])
                    if level in m_probs
                    else 0.0
                )
                for level in LEVELS
            ]
        model = MatchModel(
            math.log((sum(match_counts.values()) + 0.5) / (total_pairs + 1)), weights
        )
        match_counts = {
            pattern: count * model.probability(pattern)
            for pattern, count in candidate_counts.items()
        }
    return model
