"""Classify buyers as companies or individuals by name, to catch those the name patterns miss.

Names are assigned to folds by hash, and each fold's model is trained on the other folds.
Scoring is always out-of-fold, which prevents leakage: no buyer is scored by a model that
was trained on that buyer or on another with the same name.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    try_element_at,
    when,
    xxhash64,
)

from vinledger.functions.buyers import LEGAL_PERSON, NATURAL_PERSON
from vinledger.functions.contacts import to_unaccented_upper
from vinledger.functions.text import clean_chars
from vinledger.learning import linear
from vinledger.operators.concurrency import run_concurrently
from vinledger.operators.frames import union_all
from vinledger.sources.store import Store

_MODEL = "company_name_model"
_FOLDS = 2


def is_registered_company() -> Column:
    """Return the label: true for a legal person, false for a natural person, otherwise null."""
    person_type = col("person_type")
    return when(person_type == LEGAL_PERSON, True).when(
        person_type == NATURAL_PERSON, False
    )


def _words(col_name: str) -> Column:
    normalized = clean_chars(lower(to_unaccented_upper(col(col_name))), drop=".")
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}&]+"), 0)


def build_name_examples(names: DataFrame) -> DataFrame:
    """Replace `first_name` and `surname` with feature `tokens` and a hash-based `fold`."""
    first_name = col("first_name")
    surname = col("surname")
    structure_tokens = linear.to_feature_tokens(
        words=concat_ws(
            "+", *(least(size(name), lit(4)) for name in (first_name, surname))
        ),
        repeated=first_name == surname,
        opening=get(first_name, 0),
        closing=try_element_at(concat(first_name, surname), lit(-1)),
    )
    return (
        names.withColumns({name: _words(name) for name in ("first_name", "surname")})
        .withColumn("tokens", concat(first_name, surname, structure_tokens))
        .withColumn("fold", pmod(xxhash64(first_name, surname), lit(_FOLDS)))
        .drop("first_name", "surname")
    )


def train(examples: DataFrame, store: Store) -> None:
    """Train and publish one model per fold, using examples with a non-null `is_company`."""
    label = col("is_company")

    def fit_fold(holdout_fold: int) -> LogisticRegressionModel:
        training_data = examples.filter(
            label.isNotNull() & (col("fold") != holdout_fold)
        )
        estimator = LogisticRegression(regParam=3e-4, standardization=False, maxIter=10)
        return linear.fit(estimator, training_data, label)

    linear.publish_models(
        store, _MODEL, run_concurrently(store.spark, fit_fold, range(_FOLDS))
    )


def score(examples: DataFrame, store: Store) -> DataFrame:
    """Add `company_score` to the output of `build_name_examples` using the published models."""
    scored_folds = (
        linear.predict(model, examples.filter(col("fold") == fold), "company_score")
        for fold, model in enumerate(
            linear.load_models(store, _MODEL, LogisticRegressionModel)
        )
    )
    return union_all(*scored_folds).drop("tokens", "fold")
