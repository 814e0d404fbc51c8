"""Backfill a backlog of feeds, with the same result as one run per arrival day.

The days do not need to run sequentially. A row is parked as pending if and only if it
arrives before its VIN's first confirmation is loaded, and the VIN is released on the first
run day with a loaded confirmation inside the release window. All its rows are already
parked by then, so a single pass over the tables can process a whole date range.
"""

from collections.abc import Sequence
from datetime import date
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    when,
)

from vinledger.feed.cleaning import get_clean_rows, flag_rejected_rows
from vinledger.functions.columns import is_true, explode_variants, sum_where
from vinledger.functions.dates import utc_day
from vinledger.functions.feed import is_pending, is_private
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join
from vinledger.plans.reconciliation import to_pending_ledger_rows
from vinledger.schema import RELEASED, record_columns
from vinledger.sources.feed_files import write_feed
from vinledger.sources.growing_tables import AppendTable
from vinledger.sources.ledger import (
    RELEASED_PART,
    import_ledger,
    read_working_ledger,
    write_ledger,
)
from vinledger.sources.scratch import materialize, materialize_and_count, release
from vinledger.sources.store import Commit, Store
from vinledger.sources.tables import Tables

LATE_FEED = "late_feed"

_DAYS_SCHEMA = (
    "run_day DATE, passed_rows BIGINT, parked_rows BIGINT, released_vins BIGINT, "
    "pending_rows BIGINT"
)


def _is_confirmed_on_arrival() -> Column:
    """Check whether a feed row, joined to its VIN's timeline, was confirmed by its arrival day."""
    return is_true(col("run_day") >= col("visible_from"))


def _first_run_on_or_after(day: Column, run_days: Sequence[date]) -> Column:
    """Return the earliest of `run_days` on or after `day`, or null if there is none."""
    run_day = when(day <= run_days[0], run_days[0]).when(day.isin(*run_days), day)
    for prev_day, next_day in pairwise(run_days):
        if (next_day - prev_day).days > 1:
            run_day = run_day.when(day < next_day, next_day)
    return run_day


def _build_timelines(
    feed: DataFrame,
    ledger: DataFrame,
    deliveries: DataFrame,
    run_days: Sequence[date],
    window_days: int,
) -> DataFrame:
    """Return `visible_from` (first confirmation load), `released_on` and `carried_rows` per VIN."""
    confirmations = (
        deliveries.withColumn("loaded_on", utc_day("loaded_at"))
        .withColumn("usable_from", greatest("loaded_on", "delivered_on"))
        .withColumn("seen_on", _first_run_on_or_after(col("usable_from"), run_days))
    )
    combined_rows = union_all(
        confirmations,
        feed.select("vin", "run_day", is_private().alias("private")),
        ledger.filter(is_pending()).select(
            "vin", "copies", is_private().alias("private")
        ),
    )
    private = col("private")
    is_in_window = datediff("seen_on", "delivered_on") <= window_days
    vin_stats = combined_rows.groupBy("vin").agg(
        F.min("loaded_on").alias("visible_from"),
        F.min(when(is_in_window, col("seen_on"))).alias("due_on"),
        F.min(when(private, col("run_day"))).alias("first_private_day"),
        sum_where(private, "copies").alias("open_rows"),
        F.sum("copies").alias("carried_rows"),
        count("run_day").alias("feed_rows"),
    )
    has_open_row = (col("open_rows") > 0) | (
        col("first_private_day") < col("visible_from")
    )
    released_on = when(col("vin").isNotNull() & has_open_row, col("due_on"))
    return vin_stats.filter(greatest("carried_rows", "feed_rows") > 0).select(
        "vin", "visible_from", released_on.alias("released_on"), "carried_rows"
    )


def _build_events(feed: DataFrame, timelines: DataFrame, first_day: date) -> DataFrame:
    """Return opening balance, arrival and release events with their `day` and `pending` delta."""
    passed, parked, carried = map(col, ("passed", "parked", "carried"))
    released_on = col("released_on")
    arrivals = (
        balanced_join(feed.select("vin", "run_day"), timelines, "vin")
        .groupBy("run_day", released_on)
        .agg(
            count_if(_is_confirmed_on_arrival()).alias("passed"),
            count_if(~_is_confirmed_on_arrival()).alias("parked"),
        )
    )
    releases = timelines.groupBy(released_on).agg(
        F.sum("carried_rows").alias("carried"), count("*").alias("vins")
    )
    arrival_event = {
        "day": col("run_day"),
        "passed": passed,
        "parked": parked,
        "pending": parked,
    }
    release_event = {"day": released_on, "released": col("vins"), "pending": -carried}
    return union_all(
        timelines.agg(
            lit(first_day).alias("day"), F.sum("carried_rows").alias("pending")
        ),
        arrivals.select(
            explode_variants(arrival_event, {"day": released_on, "pending": -parked})
        ),
        releases.select(explode_variants(release_event)),
    ).fillna(0)


def _daily_counts(
    feed: DataFrame, timelines: DataFrame, run_days: Sequence[date]
) -> DataFrame:
    event_day = col("day")
    is_event_day = event_day == col("run_day")
    # The pending count is a running total: each delta applies to its run day and all later ones.
    affected_days = F.filter(lit(list(run_days)), lambda run_day: run_day >= event_day)
    return (
        _build_events(feed, timelines, run_days[0])
        .withColumn("run_day", explode(affected_days))
        .groupBy("run_day")
        .agg(
            sum_where(is_event_day, "passed").alias("passed_rows"),
            sum_where(is_event_day, "parked").alias("parked_rows"),
            sum_where(is_event_day, "released").alias("released_vins"),
            F.sum("pending").alias("pending_rows"),
        )
    )


def _build_final_ledger(
    feed: DataFrame, ledger: DataFrame, timelines: DataFrame
) -> DataFrame:
    rows = union_all(ledger, to_pending_ledger_rows(feed))
    state = when(col("released_on").isNotNull(), RELEASED).otherwise(col("state"))
    return (
        balanced_join(rows, timelines, "vin", "left")
        .filter(~_is_confirmed_on_arrival())
        .select(*record_columns(rows), state.alias("state"), "copies")
    )


def _unreplayed_days(
    arrivals: DataFrame, watermark: date | None, until: date
) -> list[date]:
    """Return the sorted arrival days after `watermark` (the last replayed day) through `until`.

    The collect is safe because it returns at most one row per calendar day.
    """
    days = (row.run_day for row in arrivals.select("run_day").distinct().collect())
    return sorted(
        day for day in days if (watermark is None or day > watermark) and day <= until
    )


def _write_late_rows(
    past_arrivals: DataFrame, processed_ids: AppendTable, head: Commit
) -> Commit:
    """Publish rows ingested after their day was replayed as a new folder in `late_feed`."""
    unprocessed_rows = past_arrivals.join(
        processed_ids.read(head), "row_id", "left_anti"
    )
    late_rows, late_count = materialize_and_count(unprocessed_rows)
    if late_count:
        folder = processed_ids.store.new_folder(LATE_FEED)
        write_feed(late_rows, folder, "row_id")
        outputs = {
            LATE_FEED: [*head.folders(LATE_FEED), folder],
            **processed_ids.with_rows(head, late_rows.select("row_id")),
        }
        head = processed_ids.store.publish(head, "replay-late-rows", outputs)
    release(late_rows)
    return head


def replay(
    tables: Tables,
    store: Store,
    window_days: int = 30,
    until: date = date.max,
    days_per_commit: int = 92,
) -> DataFrame:
    """Replay the arrival days of `feed_rows` through `until` and return the counts for all days.

    The ledger and the counts are committed together in batches of `days_per_commit` days.
    An interrupted replay resumes after the last committed day. Late-arriving rows for a day
    that was already replayed do not change its counts: they are published once, as a new
    folder of feed files in `late_feed`, to be passed to a later run.
    """
    counts_table = AppendTable(store, "replayed_days", _DAYS_SCHEMA)
    processed_ids = AppendTable(store, "replayed_rows", "row_id BIGINT")
    head = store.head()
    arrivals = tables.feed_rows.withColumn("run_day", utc_day("arrived_at"))
    [watermark] = counts_table.read(head).agg(F.max("run_day")).first()
    if watermark:
        head = _write_late_rows(
            arrivals.filter(col("run_day") <= watermark), processed_ids, head
        )
    for run_days in batched(
        _unreplayed_days(arrivals, watermark, until), days_per_commit
    ):
        batch = arrivals.filter(col("run_day").between(run_days[0], run_days[-1]))
        feed = get_clean_rows(flag_rejected_rows(batch), "run_day")
        ledger = read_working_ledger(store, head, tables)
        timelines = materialize(
            _build_timelines(feed, ledger, tables.deliveries, run_days, window_days)
        )
        final_ledger = _build_final_ledger(feed, ledger, timelines)
        outputs = {
            **counts_table.with_rows(head, _daily_counts(feed, timelines, run_days)),
            **processed_ids.with_rows(head, batch.select("row_id")),
            **write_ledger(store, final_ledger, head.folders(RELEASED_PART)),
        }
        head = store.publish(head, f"replay-{run_days[-1]}", outputs)
        release(timelines)
    return counts_table.read(import_ledger(store, tables))
