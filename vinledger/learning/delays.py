"""Predict a confirmation's load delay in days from showroom and sale features.

Delays are long-tailed and their causes are multiplicative, so the model is linear in
asinh(delay), a log-like transform that also accepts zero and negative values. Converted back
to days, it predicts the typical delay rather than a mean skewed by dates with the wrong year.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, datediff, sinh, struct

from vinledger.functions.dates import utc_day
from vinledger.functions.text import normalize_for_comparison
from vinledger.learning import linear
from vinledger.sources.store import Store

_MODEL = "load_delay_model"
_SALE_FEATURES = ("showroom_id", "service", "sale_code", "model_code", "policy_code")


def build_delay_examples(deliveries: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each VIN's sale features, with `loaded_at` and `delay_days` of its first dated load."""
    first_loads = (
        deliveries.filter(col("delivered_on").isNotNull())
        .groupBy("vin")
        .agg(F.min(struct("loaded_at", "delivered_on")).alias("load"))
    )
    # Deduplicate sales per VIN by taking the max struct, which prefers non-null values.
    sales = vehicles.groupBy("vin").agg(F.max(struct(*_SALE_FEATURES)).alias("sale"))
    delay = datediff(utc_day("load.loaded_at"), "load.delivered_on").alias("delay_days")
    return first_loads.join(sales, "vin").select(
        "vin", "load.loaded_at", delay, "sale.*"
    )


def _with_tokens(sales: DataFrame) -> DataFrame:
    features = {name: col(name) for name in _SALE_FEATURES} | {
        "service": normalize_for_comparison("service")
    }
    return sales.withColumn("tokens", linear.to_feature_tokens(**features))


def train(examples: DataFrame, store: Store, cutoff: datetime) -> None:
    """Train and publish a model on the VINs loaded before `cutoff`."""
    training_data = _with_tokens(examples.filter(col("loaded_at") < cutoff))
    estimator = LinearRegression(regParam=0.1, solver="l-bfgs", maxIter=15)
    linear.publish_models(
        store, _MODEL, [linear.fit(estimator, training_data, asinh("delay_days"))]
    )


def score(sales: DataFrame, store: Store) -> DataFrame:
    """Add `predicted_days` to examples or `vehicles` rows using the published model."""
    [model] = linear.load_models(store, _MODEL, LinearRegressionModel)
    predictions = linear.predict(model, _with_tokens(sales), "scaled_delay")
    return predictions.select(
        *sales.columns, sinh("scaled_delay").alias("predicted_days")
    )
