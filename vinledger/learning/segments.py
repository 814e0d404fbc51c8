"""Segment dealers by reporting behaviour to identify the support each one needs."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    var_pop,
)

from vinledger.feed.confirmations import mark_delivered
from vinledger.functions.feed import dealer
from vinledger.functions.text import null_to_empty
from vinledger.sources.scratch import materialize

_SHARE_COLUMNS = ("unconfirmed_share", "no_survey_share", "no_phone_share")
_MAX_ATTEMPTS = 10
# A clustering with a higher fraction of unexplained variance is treated as a poor local optimum.
_MAX_UNEXPLAINED_VARIANCE = 0.6


def build_dealer_features(
    feed_rows: DataFrame, deliveries: DataFrame, min_rows: int = 5
) -> DataFrame:
    """Compute unconfirmed, opt-out and missing-phone rates for dealers with at least `min_rows`."""
    row_count = count("*")
    return (
        mark_delivered(feed_rows.withColumn("dealer", dealer()), deliveries)
        .groupBy("dealer")
        .agg(
            row_count.alias("rows"),
            (count_if(~col("delivered")) / row_count).alias("unconfirmed_share"),
            (count_if(col("survey_ok") == "N") / row_count).alias("no_survey_share"),
            (count_if(null_to_empty("phone1") == "") / row_count).alias(
                "no_phone_share"
            ),
        )
        .filter((col("dealer") != "") & (col("rows") >= min_rows))
        .drop("rows")
    )


def segment_dealers(dealer_features: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each dealer a `segment` by running k-means to convergence.

    Retries with a new seed if a segment is empty or too much variance is unexplained.
    If no attempt is acceptable, the best one is used.
    """
    feature_array = array(*_SHARE_COLUMNS)
    points = materialize(dealer_features.orderBy("dealer")).withColumn(
        "features", array_to_vector(feature_array)
    )
    variance = sum(var_pop(col_name) for col_name in _SHARE_COLUMNS)
    num_distinct, total_sum_of_squares = points.agg(
        count_distinct(feature_array), count("*") * variance
    ).first()
    if num_distinct < 2:
        return points.select(*dealer_features.columns, lit(0).alias("segment"))

    def compute_cost(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (
            min(num_segments, num_distinct) - num_nonempty,
            model.summary.trainingCost / total_sum_of_squares,
        )

    models = []
    for seed in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments, seed=seed, initSteps=2 + seed, tol=0.0, maxIter=1_000
        )
        models.append(kmeans.fit(points))
        if compute_cost(models[-1]) <= (0, _MAX_UNEXPLAINED_VARIANCE):
            break
    predictions = min(models, key=compute_cost).transform(points)
    return predictions.select(
        *dealer_features.columns, col("prediction").alias("segment")
    )
