"""Tests for the command-line interface."""

import json

import pytest

from tests.support import HEADER, make_feed_line
from vinledger import cli
from vinledger.catalog import all_queries
from vinledger.ledger.upkeep import compact_ledger
from vinledger.sources.ledger import read_ledger


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize(
    ("command", "label"), [("run", "2024-06-10"), ("follow", "feed-batch-0")]
)
def test_run_prints_output_paths(empty_dir, store, tmp_path, capsys, command, label):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "feed.csv").write_text(f"{HEADER}\n{make_feed_line(vin='A')}\n")
    path_args = ["--feed", str(inbox), "--tables", empty_dir, "--out", store.root]

    assert cli.main([command, *path_args, "--run-date", "2024-06-10"]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert (summary["label"], summary["outputs"]) == (label, store.head().outputs)
    assert [row.vin for row in read_ledger(store).collect()] == ["A"]


def test_reports_every_outgoing_feed(empty_dir, store, tmp_path, capsys):
    def run_and_get_labels(*args: str) -> list[str]:
        assert cli.main([*args, "--out", store.root]) == 0
        return [
            json.loads(line)["label"] for line in capsys.readouterr().out.splitlines()
        ]

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for vin in "AB":
        (inbox / f"{vin}.csv").write_text(f"{HEADER}\n{make_feed_line(vin=vin)}\n")
    follow_args = (
        "follow",
        "--feed",
        str(inbox),
        "--tables",
        empty_dir,
        "--files-per-batch",
        "1",
    )
    assert run_and_get_labels(*follow_args) == ["feed-batch-0", "feed-batch-1"]
    assert run_and_get_labels(*follow_args) == []

    compact_ledger(store)
    assert run_and_get_labels("runs", "--after", "1") == ["feed-batch-1"]


def test_failed_run_exits_with_status_1(empty_dir, store, tmp_path):
    path_args = [
        "--feed",
        str(tmp_path / "absent"),
        "--tables",
        empty_dir,
        "--out",
        store.root,
    ]
    assert cli.main(["run", *path_args]) == 1


def test_query_uses_run_date_and_writes_result(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    options = [
        "--tables",
        awkward_dir,
        "--run-date",
        "2020-01-01",
        "--result",
        result_path,
    ]
    assert cli.main(["query", "ledger_pending_causes", *options]) == 0
    causes = {row.cause for row in spark.read.parquet(result_path).collect()}
    assert "future" in causes and "releasable" not in causes


def test_query_reads_ledger_written_by_run(spark, empty_dir, store, tmp_path):
    feed_path = tmp_path / "feed.csv"
    result_path = str(tmp_path / "result")
    feed_path.write_text(f"{HEADER}\n{make_feed_line(vin='A')}\n")
    query_args = [
        "query",
        "ledger_pending_causes",
        "--tables",
        empty_dir,
        "--ledger",
        store.root,
    ]
    with pytest.raises(FileNotFoundError, match="no ledger"):
        cli.main(query_args)

    assert (
        cli.main(
            [
                "run",
                "--feed",
                str(feed_path),
                "--tables",
                empty_dir,
                "--out",
                store.root,
            ]
        )
        == 0
    )
    assert cli.main([*query_args, "--result", result_path]) == 0
    [row] = spark.read.parquet(result_path).collect()
    assert (row.vin, row.cause) == ("A", "undelivered")


def test_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(descriptions.values())
