"""Compaction, deduplication and upserts that limit the size of the ledger and confirmations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit, struct, when

from vinledger.functions.dates import utc_month
from vinledger.functions.feed import has_vin, is_pending
from vinledger.schema import PENDING, record_columns
from vinledger.sources.growing_tables import KeyedTable
from vinledger.sources.ledger import read_ledger, write_ledger
from vinledger.sources.store import Commit, Store

_CURRENT_VALUE_COLUMNS = ("vehicle_type", "delivery_date", "survey_ok")


def compact_ledger(store: Store) -> Commit:
    """Publish a ledger version with nulls replaced by '' and duplicates aggregated into `copies`.

    The written version is validated first and is not published if its total `copies` changed.
    """
    base_commit = store.head()
    original = read_ledger(store, base_commit)
    grouped = original.fillna("").groupBy(*record_columns(original), "state")
    outputs = write_ledger(store, grouped.agg(F.sum("copies").alias("copies")))
    compacted = read_ledger(
        store, Commit(base_commit.number + 1, "compaction", outputs)
    )
    signed_counts = compacted.select("copies").union(original.select(-col("copies")))
    [row_count_delta] = signed_counts.agg(F.sum("copies")).first()
    if row_count_delta:
        raise RuntimeError(
            f"compaction would change the ledger's size by {row_count_delta} rows"
        )
    return store.publish(base_commit, "compaction", outputs)


def deduplicate_by_vin(ledger: DataFrame) -> DataFrame:
    """Return one row per VIN, preferring pending rows and breaking ties by the smallest values."""
    preferred_row = F.min(struct("state", *_CURRENT_VALUE_COLUMNS)).alias("chosen")
    deduplicated = ledger.filter(has_vin()).fillna("").groupBy("vin").agg(preferred_row)
    return deduplicated.select(
        "vin", *(f"chosen.{name}" for name in (*_CURRENT_VALUE_COLUMNS, "state"))
    )


def merge_unconfirmed(
    target: DataFrame, feed_rows: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Upsert each unconfirmed VIN's latest feed row into a ledger with one row per VIN.

    `merge_action` is 'inserted' for new VINs, 'updated' for pending VINs, and 'kept' for VINs
    that are already released or absent from the source.
    """
    source = (
        feed_rows.filter(has_vin())
        .fillna("")
        .groupBy("vin")
        .agg(
            F.max(struct("arrived_at", "row_id", *_CURRENT_VALUE_COLUMNS)).alias(
                "latest"
            )
        )
        .join(deliveries.select("vin").distinct(), "vin", "left_anti")
    )
    latest = col("latest")
    action = (
        when(col("state").isNull(), "inserted")
        .when(is_pending() & latest.isNotNull(), "updated")
        .otherwise("kept")
    )
    values = (
        when(action == "kept", col(name)).otherwise(latest[name]).alias(name)
        for name in _CURRENT_VALUE_COLUMNS
    )
    merged = target.join(source, "vin", "full")
    state = ifnull("state", lit(PENDING)).alias("state")
    return merged.select("vin", *values, state, action.alias("merge_action"))


def merge_confirmations(deliveries: DataFrame, store: Store) -> DataFrame:
    """Merge monthly batches of loads into a stored table with one row per VIN and return it.

    Unchanged months are skipped, so reruns are idempotent. A month that has changed, such as
    the current month, replaces its previously merged batch.
    """
    table = KeyedTable(
        store,
        "current_confirmations",
        "vin STRING, latest_dated STRUCT<loaded_at: TIMESTAMP, delivered_on: DATE>, "
        "first_loaded_at TIMESTAMP, last_loaded_at TIMESTAMP, confirmations BIGINT",
        keys=["vin"],
        merges={
            "latest_dated": F.max,
            "first_loaded_at": F.min,
            "last_loaded_at": F.max,
            "confirmations": F.sum,
        },
    )
    loaded_at = col("loaded_at")
    delivered_on = col("delivered_on")
    loads = deliveries.filter(col("vin").isNotNull()).select(
        "vin",
        when(delivered_on.isNotNull(), struct(loaded_at, delivered_on)).alias(
            "latest_dated"
        ),
        loaded_at.alias("first_loaded_at"),
        loaded_at.alias("last_loaded_at"),
        lit(1).alias("confirmations"),
        utc_month(loaded_at).alias("batch"),
    )
    table.mirror(loads)
    return table.read().select(
        "vin",
        "latest_dated.delivered_on",
        "first_loaded_at",
        "last_loaded_at",
        "confirmations",
    )
