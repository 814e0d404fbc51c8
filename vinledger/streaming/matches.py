"""Incrementally join the feed stream with the confirmation stream.

Either side of a match can arrive first, and arbitrarily late, so both are kept in a state table.
Each batch appends only pairs that involve its new events, so no pair is emitted twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    timestamp_micros,
    unix_micros,
)

from vinledger.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join
from vinledger.sources.growing_tables import AppendTable
from vinledger.sources.store import Store
from vinledger.streaming.runner import process_available_batches

# Feed events set `row_id` and confirmations set `delivered_on`. Timestamps are stored as
# integers to enable Parquet data skipping on time filters.
_EVENT_SCHEMA = "vin STRING, micros BIGINT, row_id BIGINT, delivered_on DATE"
_MATCH_SCHEMA = "row_id BIGINT, loaded_at TIMESTAMP, delivered_on DATE, vin STRING, wait_seconds BIGINT"


def _feed_events(events: DataFrame) -> DataFrame:
    return events.filter(col("row_id").isNotNull()).drop("delivered_on")


def _load_events(events: DataFrame) -> DataFrame:
    return events.filter(col("delivered_on").isNotNull()).drop("row_id")


def _interval_join(
    feed_events: DataFrame,
    load_events: DataFrame,
    micros_before: int,
    micros_after: int,
) -> DataFrame:
    """Join feed rows to confirmations loaded within [-micros_before, micros_after] of arrival.

    Timestamps are bucketed by the interval length, so each interval spans at most two buckets.
    Adding the bucket to the join key avoids a cross product over a hot VIN's entire history.
    """

    def to_bucket(micros: Column) -> Column:
        return floor(micros / (micros_before + micros_after + 1))

    arrived = col("arrived")
    loaded = col("loaded")
    buckets = sequence(
        to_bucket(arrived - micros_before), to_bucket(arrived + micros_after)
    )
    arrivals = feed_events.withColumnRenamed("micros", "arrived")
    loads = load_events.withColumnRenamed("micros", "loaded")
    pairs = balanced_join(
        arrivals.withColumn("stretch", explode(buckets)),
        loads.withColumn("stretch", to_bucket(loaded)),
        ["vin", "stretch"],
    )
    wait_micros = loaded - arrived
    return pairs.filter(wait_micros.between(-micros_before, micros_after)).select(
        "row_id",
        timestamp_micros(loaded).alias("loaded_at"),
        "delivered_on",
        "vin",
        (wait_micros / MICROS_PER_SECOND).cast("bigint").alias("wait_seconds"),
    )


def match_streams(
    feed_rows: DataFrame,
    deliveries: DataFrame,
    store: Store,
    days_before: int = 7,
    days_after: int = 30,
) -> DataFrame:
    """Append new matches to `delivery_matches` and return the table.

    A feed row matches each dated confirmation for its VIN that was loaded from `days_before`
    days before to `days_after` days after the row arrived.
    """
    events = AppendTable(store, "match_events", _EVENT_SCHEMA)
    matches = AppendTable(store, "delivery_matches", _MATCH_SCHEMA)
    micros_before = days_before * MICROS_PER_DAY
    micros_after = days_after * MICROS_PER_DAY

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{matches.name}-{batch_id}"
        min_ts, max_ts = batch_df.agg(F.min("micros"), F.max("micros")).first()
        if min_ts is None or store.find(label):
            return
        base = store.head()
        margin = max(micros_before, micros_after)
        old_events = events.read(base).filter(
            col("micros").between(min_ts - margin, max_ts + margin)
        )
        loads = _load_events(batch_df).distinct()
        new_loads = loads.join(_load_events(old_events), loads.columns, "left_anti")
        part_folder = store.write(
            events.name, union_all(_feed_events(batch_df), new_loads)
        )
        new_events = store.spark.read.schema(_EVENT_SCHEMA).parquet(part_folder)
        new_matches = union_all(
            _interval_join(
                _feed_events(new_events),
                _load_events(union_all(old_events, new_events)),
                micros_before,
                micros_after,
            ),
            _interval_join(
                _feed_events(old_events),
                _load_events(new_events),
                micros_before,
                micros_after,
            ),
        )
        outputs = {
            **events.with_part(base, part_folder),
            **matches.with_rows(base, new_matches),
        }
        store.publish(base, label, outputs)

    stream_df = union_all(
        feed_rows.select("vin", unix_micros("arrived_at").alias("micros"), "row_id"),
        deliveries.select(
            "vin", unix_micros("loaded_at").alias("micros"), "delivered_on"
        ),
    )
    process_available_batches(
        stream_df.filter(col("vin").isNotNull()), store, matches.name, match_batch
    )
    return matches.read()
