"""Alerts for private vehicles that stay unconfirmed for too long.

Feed rows and confirmations are merged into one watch list. Each batch re-evaluates only its own
VINs, and a change in evaluation time re-evaluates only VINs whose deadline was crossed. Late
rows therefore update or retract alerts, and deadlines expire even when no data arrives.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from vinledger.functions.columns import is_true
from vinledger.functions.dates import plus_days
from vinledger.functions.feed import has_vin, is_private
from vinledger.operators.frames import union_all
from vinledger.sources.growing_tables import KeyedTable
from vinledger.sources.scratch import materialize, scratch_scope
from vinledger.sources.store import Commit, Outputs, Store
from vinledger.streaming.runner import process_available_batches

_EVALUATED_AT = "overdue_judged_at"


class _OverdueTracker:
    """Maintains the watch list and alerts in a store, evaluated as of `now`."""

    def __init__(self, store: Store, now: datetime) -> None:
        self.store, self.now = store, now
        self.watched = KeyedTable(
            store,
            "watched_vins",
            "vin STRING, due_at TIMESTAMP, confirmed_at TIMESTAMP",
            keys=["vin"],
            merges={"due_at": F.min, "confirmed_at": F.min},
        )
        self.alerts = KeyedTable(
            store,
            "overdue_alert_changes",
            "vin STRING, latest STRUCT<version: INT, overdue: BOOLEAN, due_at: TIMESTAMP, "
            "confirmed_at: TIMESTAMP>",
            keys=["vin"],
            merges={"latest": F.max},
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of events and publish the resulting alert changes in the same commit."""
        vins = batch_df.select("vin")
        self.watched.upsert(
            str(batch_id), batch_df, lambda commit: self._judge(commit, vins)
        )

    def catch_up(self) -> None:
        """Re-evaluate the VINs whose deadline falls between the last evaluation and `now`."""
        head = self.store.head()
        now = self.now
        due_at = col("due_at")
        last_evaluation = self.store.read(_EVALUATED_AT, "moment STRING", head).first()
        evaluated_at = (
            datetime.fromisoformat(last_evaluation.moment) if last_evaluation else None
        )
        if evaluated_at == now:
            return
        affected = self.watched.unmerged(head).filter(
            is_true(due_at < evaluated_at) != (due_at < now)
        )
        with scratch_scope():
            outputs = (
                {} if affected.isEmpty() else self._judge(head, affected.select("vin"))
            )
        timestamp_df = self.store.spark.range(1).select(
            lit(now.isoformat()).alias("moment")
        )
        folder = self.store.write(_EVALUATED_AT, timestamp_df)
        self.store.publish(head, _EVALUATED_AT, {**outputs, _EVALUATED_AT: [folder]})

    def _judge(self, commit: Commit, vins: DataFrame) -> Outputs:
        """Stage alerts for overdue `vins` and retractions for those that are no longer overdue."""
        vins = materialize(vins.distinct())
        due_at = col("due_at")
        is_overdue = is_true(due_at < self.now) & ~is_true(
            col("confirmed_at") <= due_at
        )
        version = lit(commit.number).alias("version")
        latest = struct(version, is_overdue.alias("overdue"), due_at, "confirmed_at")
        previous_alerts = self.alerts.read_keys(commit, vins)
        candidates = self.watched.read_keys(commit, vins).join(
            previous_alerts, "vin", "left"
        )
        changes = candidates.filter(is_overdue | col("latest.overdue"))
        return self.alerts.with_rows(
            commit, changes.select("vin", latest.alias("latest"))
        )


def track_overdue(
    feed_rows: DataFrame,
    deliveries: DataFrame,
    store: Store,
    now: datetime,
    grace_days: int = 14,
) -> DataFrame:
    """Maintain an alert for each private VIN not confirmed within `grace_days`, as of `now`."""
    deadline = plus_days("arrived_at", grace_days)
    events = union_all(
        feed_rows.filter(is_private()).select("vin", deadline.alias("due_at")),
        deliveries.select("vin", col("loaded_at").alias("confirmed_at")),
    )
    tracker = _OverdueTracker(store, now)
    tracker.catch_up()
    process_available_batches(
        events.filter(has_vin()), store, tracker.watched.name, tracker.take_in
    )
    alerts = tracker.alerts.read().filter("latest.overdue")
    return alerts.select("vin", "latest.due_at", "latest.confirmed_at")
