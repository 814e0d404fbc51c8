"""The daily run: reconcile a feed and publish all its outputs atomically.

A run first writes every output to new folders, the ledger last, and then publishes
them in a single commit under its run ID. If it fails before the commit, readers and the
next attempt still see the old ledger; if it is rerun afterwards, it finds its commit
and does nothing. This ensures that no released row is lost and no row is parked twice.
"""

import logging
from collections import ChainMap
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vinledger.feed.cleaning import get_rejected_rows
from vinledger.feed.landing import IngestedFeed, read_feed
from vinledger.feed.parsing import RAW_FORMAT, STANDARD_FORMAT, FeedFormat, is_usable
from vinledger.functions.dates import ReleaseWindow
from vinledger.operators.concurrency import run_concurrently
from vinledger.plans.reconciliation import (
    Lookup,
    Reconciliation,
    stage_counts,
    get_affected_vins,
    vin_statuses,
)
from vinledger.sales.export import REPORT_FILES, write_report_files
from vinledger.sales.report import REPORT_HEADINGS, build_change_report
from vinledger.sources.feed_files import write_feed
from vinledger.sources.growing_tables import AppendTable
from vinledger.sources.ledger import RELEASED_PART, read_working_ledger, write_ledger
from vinledger.sources.scratch import materialize_and_count, scratch_scope
from vinledger.sources.store import Commit, Outputs, Store
from vinledger.sources.tables import Tables

log = logging.getLogger(__name__)

AUDIT_SCHEMA = "run_id STRING, run_time TIMESTAMP, stage STRING, row_count BIGINT, vin_count BIGINT"
_LEDGER_STEP = "ledger_next"
_STEPS_THAT_READ_DECISIONS = {
    "change_report",
    "next_feed",
    "vin_status",
    "run_audit",
    _LEDGER_STEP,
}


@dataclass(frozen=True)
class RunSpec:
    """The ID, release window and optional start time of a run."""

    run_id: str
    window: ReleaseWindow
    started_at: datetime | None = None

    @property
    def run_time(self) -> datetime:
        """The backup and audit timestamp: `started_at`, defaulting to the end of the run date."""
        return self.started_at or datetime.combine(
            self.window.run_date, time(23, 59, 59), UTC
        )


class StepFailed(RuntimeError):
    """Raised when a step fails; none of the run's outputs have been published."""


@contextmanager
def step(spec: RunSpec, name: str) -> Iterator[None]:
    """Log a step's outcome and wrap any exception in `StepFailed`."""
    try:
        yield
    except Exception as exc:
        log.error("run %s: step %s failed: %s", spec.run_id, name, exc)
        raise StepFailed(f"run {spec.run_id}: step {name} failed") from exc
    log.info("run %s: step %s is done", spec.run_id, name)


class Run:
    """A reconciliation of a screened feed against the latest ledger published in `store`.

    The first run in a store starts from `tables.ledger`. Consecutive runs can share a
    `confirmations` lookup.
    """

    def __init__(
        self,
        screened: DataFrame,
        tables: Tables,
        store: Store,
        spec: RunSpec,
        confirmations: Lookup | None = None,
    ) -> None:
        self.tables = tables
        self.store = store
        self.spec = spec
        with step(spec, "open_tables"):
            self.base = store.head()
            ledger = read_working_ledger(store, self.base, tables)
            self.plan = Reconciliation.of(
                screened, ledger, tables, spec.window, confirmations
            )

    def steps(self) -> dict[str, Callable[[], Outputs]]:
        """Return the steps by name; each writes one output and returns the folders to publish."""
        return {
            "change_report": self.write_report,
            "next_feed": self.write_next_feed,
            "feed_backup": self.write_backup,
            "feed_rejects": self.write_rejects,
            "vin_status": self.write_statuses,
            "run_audit": self.write_audit,
            _LEDGER_STEP: self.write_ledger,
        }

    def execute(self, only: Sequence[str] | None = None) -> Commit:
        """Write and publish all outputs, or those in `only`; a no-op for a published run ID."""
        if existing_commit := self.store.find(self.spec.run_id):
            return existing_commit
        with scratch_scope():
            outputs = self.write(only)
        with step(self.spec, "publish"):
            return self.store.publish(self.base, self.spec.run_id, outputs)

    def write(self, only: Sequence[str] | None = None) -> Outputs:
        """Write outputs without publishing: independent ones concurrently, the ledger last."""
        step_names = list(only or [*self.steps(), REPORT_FILES])
        if len(_STEPS_THAT_READ_DECISIONS.intersection(step_names)) > 1:
            with step(self.spec, "decide"):
                self.plan = self.plan.stored()
        parallel_steps = (
            name for name in step_names if name not in (REPORT_FILES, _LEDGER_STEP)
        )
        outputs = dict(
            ChainMap(
                *run_concurrently(self.store.spark, self._take_step, parallel_steps)
            )
        )
        if REPORT_FILES in step_names:
            with step(self.spec, REPORT_FILES):
                report = self.store.spark.read.parquet(*outputs["change_report"])
                outputs |= write_report_files(self.store, report)
        if _LEDGER_STEP in step_names:
            outputs |= self._take_step(_LEDGER_STEP)
        return outputs

    def write_report(self) -> Outputs:
        """Write the change report with its business-facing column headings."""
        affected_vins, vin_count = materialize_and_count(
            get_affected_vins(self.plan.decisions)
        )
        report = build_change_report(affected_vins, self.tables, vin_count)
        return self._write_table(
            "change_report", report.withColumnsRenamed(REPORT_HEADINGS)
        )

    def write_next_feed(self) -> Outputs:
        """Write the outgoing feed files for the survey system."""
        outgoing = self.plan.next_feed()
        outputs: Outputs = {"sent_rows": []}
        if "extras" in outgoing.columns:
            # The header depends on the data, so materialize the rows before writing the files.
            outputs = self._write_table("sent_rows", outgoing)
            outgoing = self.store.spark.read.schema(outgoing.schema).parquet(
                *outputs["sent_rows"]
            )
        folder = self.store.new_folder("next_feed")
        write_feed(outgoing, folder)
        return {**outputs, "next_feed": [folder]}

    def write_backup(self) -> Outputs:
        """Write a backup of the cleaned feed."""
        return write_backup(self.store, self.plan.feed, self.spec.run_time)

    def write_rejects(self) -> Outputs:
        """Quarantine the rows with unparseable codes."""
        return self._write_table("feed_rejects", get_rejected_rows(self.plan.screened))

    def write_statuses(self) -> Outputs:
        """Write the status of each VIN affected by the run."""
        return self._write_table("vin_status", vin_statuses(self.plan.decisions))

    def write_audit(self) -> Outputs:
        """Append this run's stage counts to the audit table."""
        counts = stage_counts(self.plan.decisions).withColumns(
            {"run_id": lit(self.spec.run_id), "run_time": lit(self.spec.run_time)}
        )
        return AppendTable(self.store, "run_audit", AUDIT_SCHEMA).with_rows(
            self.base, counts
        )

    def write_ledger(self) -> Outputs:
        """Write the next version of the ledger."""
        return write_ledger(
            self.store, self.plan.next_ledger(), self.base.folders(RELEASED_PART)
        )

    def _take_step(self, name: str) -> Outputs:
        with step(self.spec, name):
            return self.steps()[name]()

    def _write_table(self, output_name: str, df: DataFrame) -> Outputs:
        return {output_name: [self.store.write(output_name, df)]}


class FileRun(Run):
    """A run over feed files that also quarantines unusable files and malformed lines."""

    def __init__(
        self,
        feed: IngestedFeed,
        tables: Tables,
        store: Store,
        spec: RunSpec,
        confirmations: Lookup | None = None,
    ) -> None:
        self.feed = feed
        super().__init__(feed.screened, tables, store, spec, confirmations)

    def steps(self) -> dict[str, Callable[[], Outputs]]:
        return {
            **super().steps(),
            "file_quarantine": self.write_file_verdicts,
            "line_quarantine": self.write_line_quarantine,
        }

    def write_file_verdicts(self) -> Outputs:
        """Record each feed file as either read or quarantined."""
        files = self.feed.files.withColumn("usable", is_usable())
        usable, quarantined = self.store.write_split("feed_files", files, "usable")
        if quarantined:
            log.warning(
                "run %s: feed files were quarantined; see %s",
                self.spec.run_id,
                *quarantined,
            )
        return {"files_read": usable, "file_quarantine": quarantined}

    def write_line_quarantine(self) -> Outputs:
        """Quarantine the lines that could not be parsed into records."""
        return self._write_table("line_quarantine", self.feed.bad_lines)


def write_backup(store: Store, feed: DataFrame, run_time: datetime) -> Outputs:
    """Write a cleaned feed to a folder suffixed with the run time, unless the feed is empty."""
    if feed.isEmpty():
        return {"feed_backup": []}
    folder = store.new_folder("feed_backup", f"_{run_time:%d%m%Y.%H%M%S}")
    write_feed(feed, folder)
    return {"feed_backup": [folder]}


def run_daily(
    feed_path: str,
    tables: Tables,
    store: Store,
    spec: RunSpec,
    only: Sequence[str] | None = None,
    form: FeedFormat = STANDARD_FORMAT,
) -> Commit:
    """Reconcile the feed in a file or folder, leaving the input unmodified.

    Each file is parsed using its own header, and unreadable input is quarantined. A missing feed
    fails the run. An empty one doesn't: parked vehicles are still released and resent. `only`
    restricts the run to the named steps.
    """
    if existing_commit := store.find(spec.run_id):
        return existing_commit
    with scratch_scope():
        with step(spec, "read_feed"):
            feed = read_feed(store.spark, feed_path, form)
        return FileRun(feed, tables, store, spec).execute(only)


def run_raw_files(
    feed_folder: str,
    tables: Tables,
    store: Store,
    spec: RunSpec,
    only: Sequence[str] | None = None,
) -> Commit:
    """Call `run_daily` on files in the raw format written by the dealers' export tools."""
    return run_daily(feed_folder, tables, store, spec, only, RAW_FORMAT)
