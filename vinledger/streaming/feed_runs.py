"""Trigger reconciliation runs as feed files arrive."""

import re
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from vinledger.feed.landing import ingest_feed_files
from vinledger.feed.parsing import STANDARD_FORMAT, FeedFormat
from vinledger.functions.dates import ReleaseWindow
from vinledger.plans.reconciliation import confirmations_per_vin
from vinledger.plans.run import FileRun, RunSpec, step
from vinledger.sources.ledger import has_ledger
from vinledger.sources.scratch import materialize, scratch_scope
from vinledger.sources.store import Commit, Store
from vinledger.sources.tables import Tables
from vinledger.streaming.runner import StaticLookupTable, process_available_batches

FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def batch_run_id(batch_id: int) -> str:
    """Return the run id for a batch, which is also its commit label."""
    return f"feed-batch-{batch_id}"


def _escaped_paths(batch_df: DataFrame) -> list[str]:
    """Return the batch's file paths with glob metacharacters escaped."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for (path,) in batch_df.collect()]


def _lookup_batch_vins(
    table: StaticLookupTable, more_to_come: bool, vins: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `vins` and their rows in `table`, materializing only if batches share the table."""
    is_single_batch = not (more_to_come or table.is_stored)
    if not is_single_batch:
        vins = materialize(vins)
    return vins, table.rows_for(vins, is_single_batch)


def reconcile_new_files(
    feed_folder: str,
    tables: Tables,
    store: Store,
    window: ReleaseWindow,
    files_per_batch: int = FILES_PER_BATCH,
    only: Sequence[str] | None = None,
    form: FeedFormat = STANDARD_FORMAT,
    started_at: datetime | None = None,
) -> Commit:
    """Reconcile the files that have arrived since the last call and return the latest commit.

    The stream is used only for file discovery; files are ingested as in any other run. Each
    batch runs against the previous batch's ledger and publishes all outputs, or those listed
    in `only`, under its own run id. If no file has ever arrived, a single run with an empty
    feed still processes the releases and resends that are due.
    """

    def reconcile_batch(paths: Sequence[str], run_id: str) -> None:
        if store.find(run_id):
            return
        spec = RunSpec(run_id, window, started_at)
        # Another batch can only follow if this one reached the file limit.
        lookup = partial(
            _lookup_batch_vins, confirmations, len(paths) >= files_per_batch
        )
        with scratch_scope():
            with step(spec, "read_feed"):
                feed = ingest_feed_files(store.spark, feed_folder, paths, form)
            FileRun(feed, tables, store, spec, lookup).execute(only)

    reader = store.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.load(
        feed_folder, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    with StaticLookupTable(
        confirmations_per_vin(tables.deliveries, window)
    ) as confirmations:
        process_available_batches(
            files.select("path"),
            store,
            "feed_runs",
            lambda batch_df, batch_id: reconcile_batch(
                _escaped_paths(batch_df), batch_run_id(batch_id)
            ),
        )
        if not has_ledger(store.head()):
            reconcile_batch([], "no-feed-yet")
    return store.head()
