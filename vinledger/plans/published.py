"""Readers for published run outputs."""

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    count,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from vinledger.feed.parsing import extras_as_text
from vinledger.ledger.expiry import read_expired
from vinledger.operators.frames import union_all
from vinledger.plans.run import AUDIT_SCHEMA
from vinledger.sales.report import REPORT_HEADINGS
from vinledger.schema import EXTRAS_SCHEMA, FEED_SCHEMA
from vinledger.sources.feed_files import read_written_feed
from vinledger.sources.ledger import read_ledger
from vinledger.sources.store import Commit, Store

_REPORT_SCHEMA = ", ".join(
    f"`{header}` {'DATE' if column == 'handed_over_on' else 'STRING'}"
    for column, header in REPORT_HEADINGS.items()
)
_REJECTS_SCHEMA = f"row_id BIGINT, {FEED_SCHEMA}, bad_fields ARRAY<STRING>"


def list_runs_after(store: Store, commit_number: int) -> list[Commit]:
    """Return the commits after `commit_number` that published a new outgoing feed, oldest first.

    A commit references only the latest feed. Downstream consumers should checkpoint the last
    commit number they processed and request the commits after it.
    """
    commits = map(store.commit, range(commit_number, store.head().number + 1))
    return [
        commit
        for previous, commit in pairwise(commits)
        if commit.folders("next_feed") != previous.folders("next_feed")
    ]


def combine_runs(store: Store) -> Commit:
    """Return a copy of the head commit whose per-run outputs include the rows of all runs."""
    head = store.head()
    runs = list_runs_after(store, 0)
    combined_outputs = {
        output: sorted({folder for run in runs for folder in run.folders(output)})
        for output in (
            "next_feed",
            "feed_backup",
            "feed_rejects",
            "vin_status",
            "change_report",
        )
    }
    return replace(head, outputs={**head.outputs, **combined_outputs})


def read_next_feed(store: Store, commit: Commit) -> DataFrame:
    """Read the outgoing feed files."""
    return read_written_feed(store.spark, *commit.folders("next_feed"))


def read_sent_rows(store: Store, commit: Commit) -> DataFrame:
    """Read the outgoing rows, with `extras` formatted as 'name=value'."""
    sent_rows = store.read("sent_rows", f"{FEED_SCHEMA}, {EXTRAS_SCHEMA}", commit)
    if not commit.folders("sent_rows"):
        sent_rows = union_all(sent_rows, read_next_feed(store, commit))
    return sent_rows.withColumn("extras", extras_as_text())


def read_backup(store: Store, commit: Commit) -> DataFrame:
    """Read the backup of the run's cleaned feed."""
    return read_written_feed(store.spark, *commit.folders("feed_backup"))


def read_rejects(store: Store, commit: Commit) -> DataFrame:
    """Read the rows that the run quarantined."""
    return store.read("feed_rejects", _REJECTS_SCHEMA, commit)


def read_report(store: Store, commit: Commit) -> DataFrame:
    """Read the change report, renaming its display headers to internal column names."""
    return store.read("change_report", _REPORT_SCHEMA, commit).toDF(*REPORT_HEADINGS)


def read_statuses(store: Store, commit: Commit) -> DataFrame:
    """Read the statuses of the VINs affected by the run."""
    return store.read("vin_status", "vin STRING, status STRING", commit)


def read_audit(store: Store, commit: Commit) -> DataFrame:
    """Read the stage counts for this run and all earlier runs."""
    return store.read("run_audit", AUDIT_SCHEMA, commit)


def count_output_rows(store: Store, commit: Commit) -> DataFrame:
    """Count the rows in each of the run's five main outputs."""
    readers = {
        "next_feed": read_next_feed,
        "ledger_next": read_ledger,
        "change_report": read_report,
        "feed_backup": read_backup,
        "feed_rejects": read_rejects,
    }
    row_count = count("*").alias("row_count")
    output_counts = (
        reader(store, commit).agg(lit(name).alias("output_name"), row_count)
        for name, reader in readers.items()
    )
    return union_all(*output_counts)


def reported_vins(store: Store) -> DataFrame:
    """Return the VINs that earlier runs read, sent or archived, including duplicates."""
    all_runs = combine_runs(store)
    readers = (read_next_feed, read_backup, read_rejects, read_expired)
    return union_all(*(reader(store, all_runs).select("vin") for reader in readers))


def vin_histories(store: Store) -> DataFrame:
    """Aggregate `backup_rows`, `statuses` and distinct `report_details` per VIN over all runs."""
    all_runs = combine_runs(store)
    report = read_report(store, all_runs).drop("status", "consent_changed")
    # Only a distinct count is needed, so shuffle a hash instead of the full row.
    row_hash = unhex(sha2(to_json(struct(*report.columns)), 256))
    distinct_details = report.select("vin", row_hash).distinct()
    history = union_all(
        read_backup(store, all_runs).select("vin", lit(True).alias("backed_up")),
        read_statuses(store, all_runs),
        distinct_details.select("vin", lit(True).alias("reported")),
    )
    return history.groupBy("vin").agg(
        count("backed_up").alias("backup_rows"),
        sort_array(collect_set("status")).alias("statuses"),
        count("reported").alias("report_details"),
    )
