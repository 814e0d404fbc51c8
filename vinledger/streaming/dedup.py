"""Deduplicate feed records, regardless of how often or how late dealers resend them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from vinledger.feed.cleaning import normalize_feed
from vinledger.schema import FEED_FIELDS, FEED_SCHEMA
from vinledger.sources.growing_tables import AppendTable
from vinledger.sources.store import Store
from vinledger.streaming.runner import process_available_batches


def deduplicate_stream(feed_rows: DataFrame) -> DataFrame:
    """Emit each normalized record in the first batch that contains it. Requires update mode.

    `dropDuplicates` would send all duplicates of a record to one task, whereas partial
    aggregation combines them before the shuffle. A record is new if all of its occurrences
    are in the same batch.
    """
    records = normalize_feed(feed_rows).withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        records.groupBy(*FEED_FIELDS)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def append_new_records(feed_rows: DataFrame, store: Store) -> DataFrame:
    """Append previously unseen records to `distinct_records` and return the table."""
    table = AppendTable(store, "distinct_records", FEED_SCHEMA)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consume the whole batch even if it is already published, so Spark commits its state.
        part_folder = store.write(table.name, batch_df)
        label = f"{table.name}-{batch_id}"
        if not store.find(label):
            base = store.head()
            store.publish(base, label, table.with_part(base, part_folder))

    process_available_batches(
        deduplicate_stream(feed_rows),
        store,
        table.name,
        append_batch,
        output_mode="update",
    )
    return table.read()
