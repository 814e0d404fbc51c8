"""Queries that train and apply a model. See `vinledger.catalog` for their common arguments.

Time-based predictions cover the month of the run date and use a model trained only on
data from before that month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vinledger.functions.dates import DEFAULT_WINDOW, ReleaseWindow
from vinledger.learning import companies, delays, lateness, segments
from vinledger.learning.merged_buyers import merge_buyers
from vinledger.learning.verdicts import audit_clusters
from vinledger.sources.scratch import materialize
from vinledger.sources.store import Store
from vinledger.sources.tables import Source, open_tables


def learn_company_buyers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Score the probability that each buyer is a company, using only its name.

    Returns one row per buyer with its registered type and an out-of-fold score. Use
    `companies.score` to score new names with the published models.
    """
    store = Store(spark, out_dir)
    label = companies.is_registered_company().alias("is_company")
    names = open_tables(spark, source).buyers.select(
        "buyer_id", label, "first_name", "surname"
    )
    examples = materialize(companies.build_name_examples(names))
    companies.train(examples, store)
    return companies.score(examples, store)


def learn_late_confirmation(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Score the month's new VINs by their risk of remaining unconfirmed for a week.

    Returns one row per VIN; `was_late` is the actual outcome, if known by the run date.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    examples = materialize(
        lateness.build_report_examples(tables.feed_rows, tables.deliveries)
    )
    lateness.train(examples, store, window.month_start)
    recent_examples = examples.filter(col("arrived_at") >= window.month_start)
    was_late = when(col("deadline") < window.day_end, col("late"))
    return lateness.score(recent_examples, store).select(
        "vin", "late_score", was_late.alias("was_late")
    )


def learn_load_delay(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    window: ReleaseWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Predict the days between a delivery and its confirmation being loaded, from sale features.

    Returns one row per VIN first confirmed in the month, with the actual and predicted delay.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    examples = materialize(
        delays.build_delay_examples(tables.deliveries, tables.vehicles)
    )
    delays.train(examples, store, window.month_start)
    recent_examples = examples.filter(col("loaded_at") >= window.month_start)
    return delays.score(recent_examples, store).select(
        "vin", "delay_days", "predicted_days"
    )


def learn_dealer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster dealers into four segments by unconfirmed, survey opt-out and missing-phone rates."""
    tables = open_tables(spark, source)
    return segments.segment_dealers(
        segments.build_dealer_features(tables.feed_rows, tables.deliveries)
    )


def learn_buyer_match(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate buyer registrations with a record linkage model.

    Returns one golden record per buyer, keyed by their lowest ID, with the best available
    name, document and contacts.
    """
    tables = open_tables(spark, source)
    return merge_buyers(
        tables.buyers, tables.buyer_registrations, Store(spark, out_dir)
    )


def buyer_match_audit(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the merged buyers against manually reviewed pairs.

    Returns one row per labelled pair, marked 'rightly_merged', 'wrongly_merged', 'missed' or
    'rightly_apart'. Uses the clusters published by `learn_buyer_match`, running it first if
    there are none. The review verdicts are never used for training.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    if "buyer_clusters" not in store.head().outputs:
        learn_buyer_match(spark, tables, store.root)
    clusters = store.read("buyer_clusters", "buyer_id BIGINT, cluster_id BIGINT")
    return audit_clusters(clusters, tables.buyer_reviews)
