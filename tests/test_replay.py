"""Test that a multi-day replay matches sequential daily runs."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests.awkward_tables import INVALID_NUMBERS, generate_edge_case_tables
from tests.support import append_rows, at, to_multiset, feed_rows, write_tables
from vinledger.feed.landing import read_feed
from vinledger.plans.replay import LATE_FEED, replay
from vinledger.schema import CODE_FIELDS
from vinledger.sources.ledger import read_ledger
from vinledger.sources.tables import FolderTables


def _replay_day_by_day(
    tables: dict[str, list[dict]], window_days: int
) -> tuple[Counter, Counter]:
    ledger = [
        (row["vin"], row["vehicle_type"], row["state"]) for row in tables["feed_ledger"]
    ]
    daily_counts = []
    for day in sorted({row["arrived_at"].date() for row in tables["feed_rows"]}):
        deliveries = [
            (row["vin"], row["delivered_on"] or date.max)
            for row in tables["deliveries"]
            if row["loaded_at"].date() <= day and row["vin"] is not None
        ]
        feed = [
            (row["vin"] or "", row["vehicle_type"] or "", 0)
            for row in tables["feed_rows"]
            if row["arrived_at"].date() == day
            and not any(row[field] in INVALID_NUMBERS for field in CODE_FIELDS)
        ]
        parked = [row for row in feed if row[0] not in dict(deliveries)]
        ledger += parked
        eligible = {
            vin
            for vin, delivered_on in deliveries
            if day - timedelta(window_days) <= delivered_on <= day
        }
        released = eligible & {
            vin
            for vin, vehicle_type, state in ledger
            if (vehicle_type, state) == ("VP", 0)
        }
        ledger = [
            (vin, vehicle_type, 1 if vin in released else state)
            for vin, vehicle_type, state in ledger
        ]
        num_pending = sum(state == 0 for *_, state in ledger)
        daily_counts.append(
            (day, len(feed) - len(parked), len(parked), len(released), num_pending)
        )
    return Counter(daily_counts), Counter(ledger)


@pytest.mark.parametrize(("window_days", "days_per_commit"), [(30, 92), (1, 6)])
def test_resumed_replay_matches_sequential_daily_runs(
    spark, store, tmp_path, window_days, days_per_commit
):
    rows_by_table = generate_edge_case_tables(seed=window_days)
    tables = FolderTables(spark, write_tables(tmp_path, **rows_by_table))
    expected_counts, expected_ledger = _replay_day_by_day(rows_by_table, window_days)

    stop_date = date(2024, 5, 18)
    partial_df = replay(tables, store, window_days, stop_date, days_per_commit)
    assert to_multiset(partial_df) == Counter(
        row for row in expected_counts if row[0] <= stop_date
    )

    assert (
        to_multiset(replay(tables, store, window_days, days_per_commit=days_per_commit))
        == expected_counts
    )
    assert (
        to_multiset(read_ledger(store), "vin", "vehicle_type", "state")
        == expected_ledger
    )

    final_head = store.head()
    assert to_multiset(replay(tables, store, window_days)) == expected_counts
    assert store.head() == final_head


def test_late_arriving_rows_are_emitted_once_without_changing_earlier_days(
    spark, store, tmp_path
):
    def resume_replay() -> Counter:
        return to_multiset(
            replay(FolderTables(spark, str(tmp_path)), store), "run_day", "parked_rows"
        )

    arrival_days = {
        "first": 0,
        "third": 2,
        "late": 0,
        "late, on a new day": 1,
        "fourth": 3,
    }
    rows = feed_rows(
        *({"vin": vin, "arrived_at": at(day)} for vin, day in arrival_days.items())
    )
    write_tables(tmp_path, feed_rows=rows[:2])
    initial_counts = resume_replay()
    append_rows(tmp_path, "feed_rows", rows[2:])
    assert (
        resume_replay()
        == resume_replay()
        == initial_counts + Counter([(date(2024, 6, 4), 1)])
    )

    assert to_multiset(read_ledger(store), "vin") == Counter(
        [("first",), ("third",), ("fourth",)]
    )
    [late_feed_dir] = store.head().folders(LATE_FEED)
    late_rows = to_multiset(read_feed(spark, late_feed_dir).screened, "row_id", "vin")
    assert late_rows == Counter([(2, "late"), (3, "late, on a new day")])
