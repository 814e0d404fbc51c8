"""Training, scoring and persistence of linear models over hashed feature tokens.

An example is a row with `tokens`, an array of strings such as 'dealer=412'. Feature hashing
needs no vocabulary, so nulls and unseen values need no special handling, and the model size
is small and fixed regardless of the training data.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit

from vinledger.operators.frames import union_all
from vinledger.sources.store import Store

_NUM_FEATURES = 1 << 14


def to_feature_tokens(**features: Column) -> Column:
    """Build an array of 'name=value' tokens; a null value yields just the name."""
    return array(
        [
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        ]
    )


def _hash_features(examples: DataFrame, num_features: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(examples)


def fit(estimator: Estimator, examples: DataFrame, label: Column) -> Model:
    """Fit `estimator` to predict `label` from `tokens`.

    Two examples without tokens, labelled 0 and 1, act as a weak prior. They ensure a usable
    model even when the training data is empty or has only one label value.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array().alias("tokens"), col("id").alias("label")
    )
    labelled = examples.select("tokens", label.cast("double").alias("label"))
    return estimator.fit(_hash_features(union_all(labelled, prior), _NUM_FEATURES))


def predict(model: Model, examples: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col` with a regression's prediction or a classifier's probability of class 1."""
    is_classifier = isinstance(model, LogisticRegressionModel)
    prediction = (
        vector_to_array(col("probability"))[1] if is_classifier else col("prediction")
    )
    scored = model.transform(_hash_features(examples, model.numFeatures))
    return scored.select(*examples.columns, prediction.alias(output_col))


def publish_models(store: Store, name: str, models: Sequence[Model]) -> None:
    """Save `models` and publish them as the current version of `name`."""
    folders = [store.new_folder(name) for _ in models]
    for model, folder in zip(models, folders, strict=True):
        model.save(folder)
    store.publish(store.head(), name, {name: folders})


def load_models(store: Store, name: str, model_class: type[Model]) -> list[Model]:
    """Load the models currently published under `name`."""
    folders = store.head().folders(name)
    if not folders:
        raise FileNotFoundError(f"no {name} has been trained in {store.root}")
    return [model_class.load(folder) for folder in folders]
