"""Archive stale rows from the pending ledger.

Every run reads and rewrites all pending rows. Without expiry, rows that are never confirmed
or that missed their release window would stay pending indefinitely. Expired rows are archived
in full, but later runs never release or resend them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from vinledger.functions.dates import ReleaseWindow, read_date
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join
from vinledger.sources.ledger import LEDGER_SCHEMA, PENDING_PART, import_ledger
from vinledger.sources.store import Commit, Store
from vinledger.sources.tables import Tables

_ARCHIVE = "ledger_expired"


def _get_latest_delivery_dates(pending: DataFrame, tables: Tables) -> DataFrame:
    """Return the latest reported or confirmed delivery date per pending VIN not on the resend list."""
    vin_records = union_all(
        pending.select(
            "vin", "state", read_date(col("delivery_date")).alias("delivered_on")
        ),
        tables.deliveries.select("vin", "delivered_on"),
        tables.resend_list.select("vin", lit(True).alias("request")),
    )
    can_expire = (count("state") > 0) & (count("request") == 0)
    last_dated_on = when(can_expire, F.max("delivered_on"))
    return vin_records.groupBy("vin").agg(last_dated_on.alias("last_dated_on")).dropna()


def expire_ledger(
    store: Store, tables: Tables, window: ReleaseWindow, grace_days: int
) -> Commit:
    """Archive VINs whose latest delivery date is more than `grace_days` before the release window.

    A VIN stays pending if it is on the resend list or has no parseable date.
    """
    if grace_days < 0:
        raise ValueError(f"a grace of {grace_days} days would expire vins that are due")
    base_commit = import_ledger(store, tables)
    pending = store.read(PENDING_PART, LEDGER_SCHEMA, base_commit)
    last_dated_on = col("last_dated_on")
    cutoff = window.first_day - timedelta(days=grace_days)
    stale_vins = _get_latest_delivery_dates(pending, tables).filter(
        last_dated_on < cutoff
    )
    joined = balanced_join(pending, stale_vins, "vin", "left")
    flagged = joined.withColumn("expired", last_dated_on.isNotNull())
    expired_folders, pending_folders = store.write_split("ledger", flagged, "expired")
    outputs = {
        PENDING_PART: pending_folders,
        _ARCHIVE: [*base_commit.folders(_ARCHIVE), *expired_folders],
    }
    return store.publish(base_commit, "expiry", outputs)


def read_expired(store: Store, commit: Commit | None = None) -> DataFrame:
    """Read all rows archived as of `commit`, each with its VIN's `last_dated_on`."""
    return store.read(_ARCHIVE, f"{LEDGER_SCHEMA}, last_dated_on DATE", commit)
