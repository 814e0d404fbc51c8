"""Tests for consent history and invitation cooldowns under VIN or phone skew, and audit sampling."""

import math
import random
from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    at,
    to_multiset,
    feed_rows,
    run_sql,
    sample_dir,
    write_tables,
)
from vinledger.consent.changes import draw_audit_sample
from vinledger.consent.cooldown import assign_invitations
from vinledger.consent.history import build_consent_versions
from vinledger.consent.queries import consent_audit_sample
from vinledger.operators.ordering import with_range_slices
from vinledger.sources.tables import FolderTables
from vinledger.sql_texts import expand_subqueries, load_sql

ELIGIBLE_ROWS_SQL = expand_subqueries(
    "SELECT dealer, row_id, vin, arrival_month FROM {{coded_feed}} WHERE consent_gap"
)


@pytest.mark.parametrize("change_rate", [0.0, 0.01, 0.5])
def test_history_is_merged_across_range_slices(spark, configure, tmp_path, change_rate):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    rows = (
        {
            "vin": rng.choice(["first", "hot", "hot", "hot", "hot", "last"]),
            "arrived_at": at(rng.randrange(4)),
            "sms_ok": "N" if rng.random() < change_rate else rng.choice([None, ""]),
        }
        for _ in range(600)
    )
    data_dir = write_tables(tmp_path, feed_rows=feed_rows(*rows))
    feed = FolderTables(spark, data_dir).feed_rows

    sliced_df = with_range_slices(feed, ["vin", "arrived_at", "row_id"])
    assert max(to_multiset(sliced_df, "slice").values()) < 150
    assert_same_rows(
        build_consent_versions(feed), run_sql(load_sql("consent_history"), data_dir)
    )


def test_suppressed_invitations_do_not_reset_cooldown(spark, tmp_path):
    timestamps = [
        at(0),
        at(0),
        at(30, microseconds=-1),
        at(30),
        at(59),
        at(61),
        at(90),
        at(91),
    ]
    candidate = {"vehicle_type": "VP", "survey_ok": "Y", "phone1": "0412"}
    rows = feed_rows(
        *({**candidate, "arrived_at": timestamp} for timestamp in timestamps)
    )
    feed = FolderTables(spark, write_tables(tmp_path, feed_rows=rows)).feed_rows
    actual = to_multiset(assign_invitations(feed), "row_id", "invite_row_id")
    assert actual == Counter(enumerate([0, 0, 0, 3, 3, 5, 5, 7]))


@pytest.mark.parametrize("times_per_pass", [1, 7])
def test_hot_phone_key_is_processed_in_multiple_passes(
    spark, awkward_dir, times_per_pass
):
    feed = FolderTables(spark, awkward_dir).feed_rows
    expected = run_sql(load_sql("survey_cooldown"), awkward_dir)
    assert_same_rows(assign_invitations(feed, times_per_pass=times_per_pass), expected)


def test_audit_sample_draws_ten_percent_per_dealer(spark, awkward_dir):
    eligible = run_sql(ELIGIBLE_ROWS_SQL, awkward_dir)
    sample = consent_audit_sample(spark, awkward_dir).toArrow()

    expected_draws = [
        (dealer, draw_no, eligible_count)
        for (dealer,), eligible_count in to_multiset(eligible, "dealer").items()
        for draw_no in range(1, math.ceil(eligible_count / 10) + 1)
    ]
    assert to_multiset(sample, "dealer", "draw_no", "eligible_rows") == Counter(
        expected_draws
    )
    assert to_multiset(sample, "dealer", "row_id", "vin") <= to_multiset(
        eligible, "dealer", "row_id", "vin"
    )


def test_audit_sample_is_deterministic_per_seed_and_unbiased_by_month(spark):
    data_dir = sample_dir("sf0.1")
    feed = FolderTables(spark, data_dir).feed_rows
    sampled_ids = to_multiset(draw_audit_sample(feed, seed=1), "row_id")
    assert sampled_ids == to_multiset(
        draw_audit_sample(feed.repartition(5, "phone2"), seed=1), "row_id"
    )
    assert (
        sampled_ids & to_multiset(draw_audit_sample(feed, seed=2), "row_id")
    ).total() < 0.2 * sampled_ids.total()

    month_by_id = dict(
        to_multiset(
            run_sql(ELIGIBLE_ROWS_SQL, data_dir), "row_id", "arrival_month"
        ).keys()
    )
    sample_counts = Counter(month_by_id[row_id] for (row_id,) in sampled_ids)
    for month, eligible_count in Counter(month_by_id.values()).items():
        assert sample_counts[month] / sampled_ids.total() == pytest.approx(
            eligible_count / len(month_by_id), abs=0.08
        )
