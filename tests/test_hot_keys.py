"""Test that a hot key covering a third of each table causes no task skew or quadratic joins.

The tables are synthetic. Spark's size thresholds are scaled down to match, so that
the queries use the same physical plans as they would on a cluster.
"""

import random
from datetime import date
from string import ascii_uppercase

import pytest

from tests.support import HEADER, append_rows, at, make_feed_line, write_tables
from tests.task_load import SMALL_CLUSTER_CONF, measure_peak_metrics
from vinledger.catalog import all_queries
from vinledger.consent.cooldown import assign_invitations
from vinledger.schema import CONTACT_CONSENTS
from vinledger.sources.tables import FolderTables

ROWS = 9_000
HOT_ROWS = ROWS // 3
FILES = 8
QUERIES = (
    "next_feed",
    "ledger_next",
    "change_report",
    "daily_run_replay",
    "feed_file_ingest",
    "delivery_split",
    "ledger_release",
    "consent_history",
    "consent_audit_sample",
    "report_dropouts",
    "shared_contacts",
    "dealer_scorecard",
    "delivery_conflicts",
    "end_buyer_chains",
    "stream_survey_eligibility",
    "vehicle_report",
    "survey_funnel",
)


def _make_skewed_key(index: int, hot_when: int = 0) -> str:
    return "hot" if index % 3 == hot_when else str(index)


def _rows(index: int) -> dict[str, dict]:
    """Build one row per non-static table. A hot VIN has many deals; a hot document has many VINs."""
    record = {
        "vin": _make_skewed_key(index),
        "vehicle_type": "VP",
        "delivery_dealer": str(index % 3),
        "phone1": str(index),
        **dict.fromkeys(CONTACT_CONSENTS, "Y"),
        "survey_ok": "N" if index % 100 else "Y",
    }
    sale = {
        "model_code": "m",
        "sale_code": "7",
        "sold_on": date(2024, 1, 1),
        "doc_type": "CC",
    }
    return {
        "feed_rows": {**record, "row_id": index, "arrived_at": at(minutes=index)},
        "feed_ledger": {**record, "state": 0},
        "feed_lines": {
            "file_name": str(index % 3),
            "line_no": index // 3 + 1,
            "line_text": make_feed_line(**record) if index >= 3 else HEADER,
            "arrived_at": at(0),
        },
        "deliveries": {
            "vin": _make_skewed_key(index),
            "delivered_on": date(2024, 6, 2),
            "loaded_at": at(2, minutes=index),
        },
        "resend_list": {"vin": _make_skewed_key(index)},
        "vehicles": {
            **sale,
            "vin": _make_skewed_key(index),
            "doc_number": _make_skewed_key(index, hot_when=1) if index % 3 else "0",
            "handed_over_at": at(0),
        },
        "buyers": {
            "buyer_id": index,
            "doc_number": _make_skewed_key(index, hot_when=1),
            "doc_type": "CC",
            "email": None if index % 3 < 2 else f"{index // 30}@mail.test",
            "mobile": f"{index // 30:010d}",
            "city_code": "c",
        },
        "company_deals": {
            "vin": _make_skewed_key(index, 2),
            "contact_id": index,
            "end_buyer_id": index,
        },
        "company_contacts": {"contact_id": index, "email": f"{index}@firm.test"},
    }


def _write_multi_file_tables(folder, **tables: list[dict]) -> str:
    """Write each table as multiple files, along with the static lookup codes."""
    for table, rows in tables.items():
        for file_index in range(FILES):
            append_rows(folder, table, rows[file_index::FILES])
    codes = [("model", "m"), ("city", "c"), ("department", "d")]
    code_rows = [
        {"kind": kind, "code": code, "parent_code": "d"} for kind, code in codes
    ]
    return write_tables(folder, code_lists=code_rows)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    rows = [_rows(index) for index in range(ROWS)]
    tables = {table: [row[table] for row in rows] for table in rows[0]}
    return _write_multi_file_tables(tmp_path_factory.mktemp("hot"), **tables)


def _assert_no_skew_or_row_explosion(spark, query_name: str, data_dir: str) -> None:
    metrics = measure_peak_metrics(
        spark, lambda: all_queries()[query_name](spark, data_dir).toArrow()
    )
    assert 0 < metrics.rows_into_one_task < HOT_ROWS
    assert ROWS <= metrics.rows_out_of_one_operator <= 5 * ROWS


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_task_skew_and_row_explosion(spark, configure, hot_dir, name):
    configure(SMALL_CLUSTER_CONF)
    _assert_no_skew_or_row_explosion(spark, name, hot_dir)


def test_stream_join_distributes_hot_vin_across_tasks(
    spark, configure, hot_dir, tmp_path
):
    # Each distinct delivery load of a VIN joins to all of its feed rows, so use duplicate loads.
    (tmp_path / "feed_rows.parquet").symlink_to(f"{hot_dir}/feed_rows.parquet")
    deliveries = (
        {**_rows(index)["deliveries"], "loaded_at": at(2)} for index in range(ROWS)
    )
    append_rows(tmp_path, "deliveries", deliveries)
    configure(SMALL_CLUSTER_CONF)
    _assert_no_skew_or_row_explosion(spark, "stream_feed_delivery_match", str(tmp_path))


def test_invitation_cooldown_distributes_hot_phone_across_tasks(
    spark, configure, tmp_path
):
    rows = [
        {
            **_rows(n)["feed_rows"],
            "survey_ok": "Y",
            "phone1": f"391{n if n % 3 else 0:07d}",
        }
        for n in range(ROWS)
    ]
    configure(SMALL_CLUSTER_CONF)
    feed_df = FolderTables(
        spark, _write_multi_file_tables(tmp_path, feed_rows=rows)
    ).feed_rows
    # times_per_pass caps the timestamps each task emits per phone; scale it down with task size.
    metrics = measure_peak_metrics(
        spark, lambda: assign_invitations(feed_df, times_per_pass=20).toArrow()
    )
    assert 0 < metrics.rows_into_one_task < HOT_ROWS
    assert metrics.rows_out_of_one_operator == ROWS


@pytest.mark.parametrize("name", ["buyer_duplicate_pairs", "learn_buyer_match"])
def test_unrelated_buyers_sharing_phone_and_document_are_not_cross_joined(
    spark, configure, tmp_path, name
):
    rng = random.Random(1)
    buyers = [
        {
            **_rows(index)["buyers"],
            "surname": "".join(rng.choices(ascii_uppercase, k=12)),
            "phone": f"{0 if index % 3 == 1 else index:07d}",
        }
        for index in range(ROWS)
    ]
    data_dir = _write_multi_file_tables(tmp_path, buyers=buyers)
    configure(SMALL_CLUSTER_CONF)
    metrics = measure_peak_metrics(
        spark, lambda: all_queries()[name](spark, data_dir).toArrow()
    )
    # Each name has 135 signatures, compared with 3,000 potential matches.
    assert ROWS <= metrics.rows_out_of_one_operator <= 2 * 135 * HOT_ROWS
    assert 0 < metrics.rows_into_one_task < metrics.rows_out_of_one_operator / 6


def test_naive_lookup_join_sends_hot_key_to_single_task(spark, configure, hot_dir):
    configure(SMALL_CLUSTER_CONF)
    feed_df = spark.read.parquet(f"{hot_dir}/feed_rows.parquet")
    metrics = measure_peak_metrics(
        spark, feed_df.join(feed_df.groupBy("vin").count(), "vin").toArrow
    )
    assert metrics.rows_into_one_task >= HOT_ROWS
