"""Read and write the persisted ledger.

Released rows are immutable and eventually make up most of the ledger. They are stored
append-only, separately from pending rows, so a run only reads and rewrites the
pending rows. `copies` is the number of identical rows that a stored row represents; it is
1 until the ledger is compacted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vinledger.schema import EXTRAS_SCHEMA, FEED_SCHEMA, RELEASED
from vinledger.sources.store import Commit, Outputs, Store
from vinledger.sources.tables import Tables

LEDGER_SCHEMA = f"{FEED_SCHEMA}, {EXTRAS_SCHEMA}, state INT, copies BIGINT"
PENDING_PART = "ledger_pending"
RELEASED_PART = "ledger_released"


def has_ledger(commit: Commit) -> bool:
    """Return whether a ledger, even an empty one, had been published as of `commit`."""
    return PENDING_PART in commit.outputs


def read_ledger(store: Store, commit: Commit | None = None) -> DataFrame:
    """Read the full ledger as of `commit`, which defaults to the latest commit."""
    commit = commit or store.head()
    if not has_ledger(commit):
        raise FileNotFoundError(f"no ledger has been published in {store.root}")
    folders = commit.folders(PENDING_PART) + commit.folders(RELEASED_PART)
    return store.spark.read.schema(LEDGER_SCHEMA).parquet(*folders)


def read_working_ledger(store: Store, commit: Commit, tables: Tables) -> DataFrame:
    """Read the rows to rewrite: the pending rows, or all of `tables.ledger` for a new store."""
    return (
        store.read(PENDING_PART, LEDGER_SCHEMA, commit)
        if has_ledger(commit)
        else tables.ledger
    )


def write_ledger(
    store: Store, df: DataFrame, prior_released_folders: Sequence[str] = ()
) -> Outputs:
    """Write an unpublished ledger version consisting of `df` and `prior_released_folders`."""
    flagged = df.withColumn("released", col("state").eqNullSafe(RELEASED))
    released_folders, pending_folders = store.write_split("ledger", flagged, "released")
    return {
        PENDING_PART: pending_folders,
        RELEASED_PART: [*prior_released_folders, *released_folders],
    }


def import_ledger(store: Store, tables: Tables) -> Commit:
    """Publish `tables.ledger` as the initial version, unless the store already has a ledger."""
    head = store.head()
    if has_ledger(head):
        return head
    return store.publish(head, "opening-ledger", write_ledger(store, tables.ledger))
