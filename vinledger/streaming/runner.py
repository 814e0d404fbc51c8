"""Run streaming queries over all available data in micro-batches."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame

from vinledger.sources.growing_tables import KeyedTable
from vinledger.sources.scratch import materialize, release, scratch_scope
from vinledger.sources.store import Store


class StaticLookupTable:
    """A large static lookup table, keyed by VIN and shared across micro-batches.

    `lookup_df` must have one row per VIN. It is materialized once, on first use, and released
    when the `with` block exits.
    """

    def __init__(self, lookup_df: DataFrame) -> None:
        self._per_vin = lookup_df
        self._stored: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        release(*self._stored)

    @property
    def is_stored(self) -> bool:
        """Whether an earlier batch has materialized the lookup table."""
        return bool(self._stored)

    def rows_for(self, vins: DataFrame, is_single_batch: bool = False) -> DataFrame:
        """Return the rows matching the materialized `vins`, avoiding a shuffle if `vins` is small.

        With `is_single_batch`, no other batch reuses the table, so all rows are returned without
        materializing, already partitioned for the caller's join. In that case `vins` does not
        need to be materialized either.
        """
        if is_single_batch:
            return self._per_vin
        if not self._stored:
            self._stored.append(materialize(self._per_vin, scoped=False))
        return self._stored[0].join(vins, "vin", "left_semi")


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch of data that has arrived since the last call.

    The checkpoint is kept in the store under `job_name`. After a restart, an unfinished batch
    is replayed with the same id and rows, so `process_batch` must skip batch ids that it has
    already published. Any data it materializes is released after each batch.
    """
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{job_name}")
        .trigger(availableNow=True)
        .foreachBatch(scratch_scope()(process_batch))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Upsert each batch into `table` exactly once and return the table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(str(batch_id), prepare(batch_df))

    process_available_batches(stream_df, table.store, table.name, upsert_batch)
    return table.read()
