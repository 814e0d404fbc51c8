"""Predict which newly reported vehicles will still be unconfirmed after a week."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, col, datediff

from vinledger.functions.dates import plus_days, read_date, utc_day
from vinledger.functions.feed import dealer, is_well_formed_vin
from vinledger.functions.text import normalize_for_comparison
from vinledger.learning import linear
from vinledger.monitoring.backlog import first_reports
from vinledger.sources.store import Store

GRACE_DAYS = 7

_MODEL = "late_confirmation_model"


def build_report_examples(feed_rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build feature `tokens`, a `deadline` and a `late` label for each VIN's first report."""
    days_since_delivery = datediff(
        utc_day("arrived_at"), read_date(col("delivery_date"))
    )
    tokens = linear.to_feature_tokens(
        dealer=dealer(),
        type=normalize_for_comparison("vehicle_type"),
        age=(2 * asinh(days_since_delivery)).cast("int"),
        well_formed=is_well_formed_vin(),
    )
    deadline = plus_days("arrived_at", GRACE_DAYS)
    loaded_at = col("loaded_at")
    fields = ("delivery_dealer", "vehicle_type", "delivery_date")
    return first_reports(feed_rows, deliveries, *fields).select(
        "vin",
        "arrived_at",
        tokens.alias("tokens"),
        deadline.alias("deadline"),
        (loaded_at.isNull() | (loaded_at > deadline)).alias("late"),
    )


def train(examples: DataFrame, store: Store, cutoff: datetime) -> None:
    """Train and publish a model on the VINs whose deadline passed before `cutoff`."""
    training_data = examples.filter(col("deadline") < cutoff)
    estimator = LogisticRegression(regParam=0.01, maxIter=15)
    linear.publish_models(
        store, _MODEL, [linear.fit(estimator, training_data, col("late"))]
    )


def score(examples: DataFrame, store: Store) -> DataFrame:
    """Add `late_score`, the published model's probability of a late confirmation."""
    [model] = linear.load_models(store, _MODEL, LogisticRegressionModel)
    return linear.predict(model, examples, "late_score")
