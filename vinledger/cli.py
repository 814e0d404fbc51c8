"""Command-line interface for scheduled jobs. A failed run exits with status 1."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime

from vinledger.catalog import all_queries
from vinledger.feed.parsing import (
    MISSING_VALUE_WORDS,
    RAW_FORMAT,
    STANDARD_FORMAT,
    FeedFormat,
)
from vinledger.functions.dates import ReleaseWindow
from vinledger.plans.published import list_runs_after
from vinledger.plans.run import RunSpec, StepFailed, run_daily
from vinledger.session import build_session
from vinledger.sources.ledger import read_ledger
from vinledger.sources.store import Commit, Store
from vinledger.sources.tables import CatalogTables, FolderTables, Tables
from vinledger.streaming.feed_runs import FILES_PER_BATCH, reconcile_new_files


def _build_release_window(args: argparse.Namespace) -> ReleaseWindow:
    return ReleaseWindow(args.run_date, args.window_days)


def _build_tables(args: argparse.Namespace) -> Tables:
    spark = build_session()
    return (
        CatalogTables(spark, args.catalog)
        if args.catalog
        else FolderTables(spark, args.tables)
    )


def _build_feed_format(args: argparse.Namespace) -> FeedFormat:
    return (
        RAW_FORMAT
        if args.raw_files
        else replace(STANDARD_FORMAT, missing_words=args.missing_words)
    )


def _print_commits(*commits: Commit) -> None:
    for commit in commits:
        print(json.dumps(asdict(commit)))


def _cmd_run(args: argparse.Namespace) -> None:
    spec = RunSpec(
        args.run_id or args.run_date.isoformat(),
        _build_release_window(args),
        datetime.now(UTC),
    )
    tables = _build_tables(args)
    store = Store(tables.spark, args.out)
    _print_commits(
        run_daily(args.feed, tables, store, spec, form=_build_feed_format(args))
    )


def _cmd_follow(args: argparse.Namespace) -> None:
    tables = _build_tables(args)
    store = Store(tables.spark, args.out)
    previous_head = store.head()
    options = {"form": _build_feed_format(args), "started_at": datetime.now(UTC)}
    reconcile_new_files(
        args.feed,
        tables,
        store,
        _build_release_window(args),
        args.files_per_batch,
        **options,
    )
    _print_commits(*list_runs_after(store, previous_head.number))


def _cmd_runs(args: argparse.Namespace) -> None:
    _print_commits(*list_runs_after(Store(build_session(), args.out), args.after))


def _cmd_query(args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    tables = _build_tables(args)
    if args.ledger:
        tables = tables.with_ledger(read_ledger(Store(tables.spark, args.ledger)))
    options = {
        "out_dir": args.out,
        "window": _build_release_window(args),
        "runs_dir": args.ledger,
    }
    kwargs = {
        name: options[name]
        for name in inspect.signature(query).parameters
        if name in options
    }
    result_df = query(tables.spark, tables, **kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    source_group = common_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="folder of the input tables, each as <name>.parquet"
    )
    source_group.add_argument("--catalog", help="Spark namespace of the input tables")
    common_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="yyyy-mm-dd; by default today in UTC",
    )
    common_parser.add_argument(
        "--window-days", type=int, default=30, help="length of the release window"
    )

    feed_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    feed_parser.add_argument(
        "--feed", required=True, help="feed file, or folder of feed files"
    )
    feed_parser.add_argument(
        "--out", required=True, help="folder of the ledger and all outputs"
    )
    feed_parser.add_argument(
        "--missing-words",
        action="store_true",
        help=f"read {', '.join(MISSING_VALUE_WORDS)} as missing values",
    )
    feed_parser.add_argument(
        "--raw-files",
        action="store_true",
        help="as --missing-words, and every record is one line without stray quotes",
    )

    parser = argparse.ArgumentParser(prog="vinledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[feed_parser], help="reconcile one day's feed"
    )
    run_parser.add_argument(
        "--run-id", help="a run id is applied only once; by default the run date"
    )
    run_parser.set_defaults(command=_cmd_run)

    follow_parser = subparsers.add_parser(
        "follow", parents=[feed_parser], help="reconcile newly arrived files"
    )
    follow_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    follow_parser.set_defaults(command=_cmd_follow)

    runs_parser = subparsers.add_parser(
        "runs", help="print the outputs of the published runs"
    )
    runs_parser.add_argument(
        "--out", required=True, help="folder of the ledger and all outputs"
    )
    runs_parser.add_argument(
        "--after", type=int, default=0, help="last commit number already dealt with"
    )
    runs_parser.set_defaults(command=_cmd_runs)

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run one of the listed queries"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--ledger", help="the runs' --out folder, to query their current ledger"
    )
    query_parser.add_argument(
        "--out", help="folder for the tables, models or progress that it keeps"
    )
    query_parser.add_argument(
        "--result", help="new folder for the result; else a few rows are shown"
    )
    query_parser.set_defaults(command=_cmd_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_cmd_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vinledger").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except StepFailed:
        return 1
    return 0
