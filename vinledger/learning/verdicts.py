"""Evaluate predicted buyer clusters against manually reviewed pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when

from vinledger.operators.joins import balanced_join

_PAIR_KEY = ("buyer_id", "other_buyer_id")


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict per pair of distinct IDs, lower ID first; ties resolve to a match."""
    pair_key = least(*_PAIR_KEY).alias("buyer_id"), greatest(*_PAIR_KEY).alias(
        "other_buyer_id"
    )
    latest_verdict = F.max(struct("reviewed_at", "same_buyer"))["same_buyer"]
    valid_verdicts = verdicts.dropna(subset="same_buyer").filter(
        "buyer_id != other_buyer_id"
    )
    return valid_verdicts.groupBy(*pair_key).agg(latest_verdict.alias("same_buyer"))


def audit_clusters(clusters: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict and audit `outcome` for each pair with both IDs in `clusters`."""
    clusters = clusters.select("buyer_id", "cluster_id")
    is_same_buyer = col("same_buyer")
    with_first_cluster = balanced_join(
        get_latest_verdicts(verdicts), clusters, "buyer_id"
    )
    with_both_clusters = balanced_join(
        with_first_cluster,
        clusters.toDF("other_buyer_id", "other_cluster"),
        "other_buyer_id",
    )
    outcome = when(
        col("cluster_id") == col("other_cluster"),
        when(is_same_buyer, "rightly_merged").otherwise("wrongly_merged"),
    ).otherwise(when(is_same_buyer, "missed").otherwise("rightly_apart"))
    return with_both_clusters.select(
        *_PAIR_KEY, is_same_buyer, outcome.alias("outcome")
    )
