"""Test monitoring reports at date range boundaries against hand-computed results."""

from collections import Counter
from datetime import date

from tests.support import at, to_multiset, feed_rows, write_tables
from vinledger.monitoring import queries


def test_backlog_date_range_matches_feed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_rows=feed_rows(
            {"vin": None, "arrived_at": at(0)},
            {"vin": "waits a day", "delivery_dealer": "1", "arrived_at": at(1)},
            {"vin": "still waits", "delivery_dealer": "1", "arrived_at": at(1)},
            {"vin": "confirmed long ago", "delivery_dealer": "2", "arrived_at": at(3)},
        ),
        deliveries=[
            {"vin": "waits a day", "loaded_at": at(2)},
            {"vin": "still waits", "loaded_at": at(9)},
            {"vin": "confirmed long ago", "loaded_at": at(-50)},
        ],
    )
    days = [date(2024, 6, day) for day in (1, 2, 3, 4)]
    counts_by_dealer = {
        "1": [(0, 0, 0), (2, 0, 2), (0, 1, 1), (0, 0, 1)],
        "2": [(0, 0, 0)] * 4,
    }
    assert to_multiset(queries.dealer_daily_backlog(spark, data_dir)) == Counter(
        (dealer, day, *counts)
        for dealer, daily_counts in counts_by_dealer.items()
        for day, counts in zip(days, daily_counts, strict=True)
    )


def test_spike_requires_four_weeks_of_history_and_volume_above_3x_mean(spark, tmp_path):
    row_counts = {
        ("1", 0): 28,
        ("1", 28): 3,
        ("2", 0): 27,
        ("2", 28): 3,
        ("3", 27): 9,
        ("4", 29): 2,
    }
    rows = (
        {"delivery_dealer": dealer, "arrived_at": at(day)}
        for dealer, day in Counter(row_counts).elements()
    )
    spikes_df = queries.dealer_volume_spikes(
        spark, write_tables(tmp_path, feed_rows=feed_rows(*rows))
    )
    assert to_multiset(spikes_df, "dealer", "arrival_day") == Counter(
        [("2", date(2024, 6, 29))]
    )
