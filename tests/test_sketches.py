"""Test that approximate queries stay within their error bounds of the exact results."""

import math
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from tests.support import to_multiset, run_sql, sample_dir
from vinledger.sketches import bloom, counts, queries
from vinledger.sources.tables import FolderTables
from vinledger.sql_texts import expand_subqueries


@pytest.fixture(params=["sample", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    if request.param == "sample":
        return sample_dir("sf0.1")
    return request.getfixturevalue(request.param)


def _query_exact_rows(statement: str, data_dir: str) -> list[tuple]:
    return list(to_multiset(run_sql(expand_subqueries(statement), data_dir)).elements())


def _get_distinct_vins(table: str, data_dir: str) -> set[str]:
    return {
        vin
        for (vin,) in _query_exact_rows(
            f"SELECT vin FROM {table} WHERE vin IS NOT NULL", data_dir
        )
    }


def test_dealer_reach(spark, data_dir):
    expected = _query_exact_rows(
        """SELECT coalesce(dealer, 'all'), coalesce(arrival_month, 'all'), count(*),
                  count(DISTINCT nullif(vin, '')), count(DISTINCT nullif(codes[3], ''))
           FROM {{coded_feed}} GROUP BY ROLLUP (dealer, arrival_month) HAVING count(*) > 0""",
        data_dir,
    )
    actual = queries.approx_dealer_reach(spark, data_dir).collect()
    for estimate, exact in zip(sorted(actual), sorted(expected), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_reach_summaries_are_mergeable_across_feeds(spark, awkward_dir):
    feed_df = FolderTables(spark, awkward_dir).feed_rows
    old_df, new_df = (
        counts.reach_summaries(feed_df.filter(f"row_id {op} 0")) for op in ("<", ">=")
    )
    expected_df = counts.estimate_reach(counts.reach_summaries(feed_df))
    assert to_multiset(counts.estimate_reach(old_df.union(new_df))) == to_multiset(
        expected_df
    )


def test_load_delay_quantiles(spark, data_dir):
    delays = defaultdict(list)
    for month, hours in _query_exact_rows(
        """SELECT strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m'),
                  (epoch_us(loaded_at) - epoch_us(delivered_on)) / 3600e6
           FROM deliveries WHERE delivered_on IS NOT NULL""",
        data_dir,
    ):
        delays[month].append(hours)

    actual = to_multiset(queries.approx_load_delay_quantiles(spark, data_dir))
    assert sorted(row[0] for row in actual.elements()) == sorted(delays)
    for month, row_count, *estimates in actual:
        sorted_delays = sorted(delays[month])
        assert row_count == len(sorted_delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * row_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row_count), row_count)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_frequent_phones(spark, data_dir):
    expected = _query_exact_rows(
        """SELECT codes[3], count(*) AS hits, sum(count(*)) OVER ()::BIGINT AS total
           FROM {{coded_feed}} WHERE codes[3] <> '' GROUP BY 1 QUALIFY hits * 500 >= total""",
        data_dir,
    )
    assert sorted(
        to_multiset(queries.approx_frequent_phones(spark, data_dir)).elements()
    ) == sorted(expected)


def test_delivery_bloom_filter_has_no_false_negatives_and_bounded_size(
    spark, data_dir, store
):
    feed_vins = _get_distinct_vins("feed_rows", data_dir)
    delivered_vins = _get_distinct_vins("deliveries", data_dir)
    results = queries.approx_delivery_screen(spark, data_dir, store.root).collect()

    assert sorted(vin for vin, _ in results) == sorted(feed_vins)
    positive_vins = {vin for vin, might_contain in results if might_contain}
    assert feed_vins & delivered_vins <= positive_vins
    assert len(positive_vins - delivered_vins) <= max(
        3, 0.02 * len(feed_vins - delivered_vins)
    )
    stored_bytes = sum(
        file.stat().st_size for file in Path(store.root).rglob("*") if file.is_file()
    )
    assert stored_bytes <= 4 * len(delivered_vins) + 65_536


def test_stored_bloom_filter_is_reusable(spark, awkward_dir, store):
    queries.approx_delivery_screen(spark, awkward_dir, store.root)
    filter_df = store.read("delivery_filter", bloom.FILTER_SCHEMA)
    probed_df = bloom.probe_bloom_filter(
        FolderTables(spark, awkward_dir).deliveries, filter_df, "maybe"
    )
    assert all(row.maybe == (row.vin is not None) for row in probed_df.collect())


def test_source_overlap(spark, data_dir):
    table_names = ("deliveries", "feed_ledger", "feed_rows", "vehicles")
    vins_by_table = {
        name: _get_distinct_vins(name, data_dir) - {""} for name in table_names
    }
    actual = queries.approx_source_overlap(spark, data_dir).collect()

    assert sorted(row[:2] for row in actual) == list(combinations(table_names, 2))
    for row in actual:
        left = vins_by_table[row.left_table]
        right = vins_by_table[row.right_table]
        assert (row.left_vins, row.right_vins) == pytest.approx(
            (len(left), len(right)), rel=0.05
        )
        assert abs(row.shared_vins - len(left & right)) <= 0.03 * len(left | right)
        assert 0 <= row.shared_vins <= min(row.left_vins, row.right_vins)
