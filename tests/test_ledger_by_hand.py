"""Test ledger, feed and tracing queries against hand-computed results. All VINs are synthetic."""

from collections import Counter
from datetime import date

import pytest

from tests.support import JUNE, at, to_multiset, feed_rows, write_tables
from vinledger.feed.queries import feed_file_repeats
from vinledger.ledger import queries
from vinledger.plans import queries as plans
from vinledger.schema import CONTACT_CONSENTS

FIRST_DAY = date(2024, 5, 31)
DAY_BEFORE = date(2024, 5, 30)


def parked(vin: str, vehicle_type: str | None = "VP", state: int = 0) -> dict:
    return {"vin": vin, "vehicle_type": vehicle_type, "state": state}


def confirmed(vin: str, day: date | None = None) -> dict:
    return {"vin": vin, "delivered_on": day, "loaded_at": JUNE}


def test_duplicates_do_not_count_toward_public_vehicle_limit(spark, tmp_path):
    vins = [f"V{i:03d}" for i in range(520)]
    data_dir = write_tables(
        tmp_path,
        feed_ledger=[
            *(
                parked(vin, vehicle_type)
                for vin in reversed(vins)
                for vehicle_type in ("VU", "", "VP")
            ),
            parked("A released", "VU"),
            parked("A released"),
            parked("A untyped", None),
            parked("A unconfirmed", "VU"),
        ],
        deliveries=[
            *map(confirmed, [*vins * 2, "A untyped"]),
            confirmed("A released", FIRST_DAY),
        ],
    )
    assert to_multiset(queries.public_pending_top(spark, data_dir)) == {
        (vin, 2): 1 for vin in vins[:500]
    }


def test_resend_request_gets_first_matching_outcome(spark, tmp_path):
    outcomes = ["not_parked", "already_released", "not_private", "released_now"]
    data_dir = write_tables(
        tmp_path,
        resend_list=[{"vin": vin} for vin in [*outcomes, "resent", "resent", None]],
        feed_ledger=[
            parked("already_released", state=1),
            parked("not_private", "vp"),
            parked("released_now"),
            *[parked("resent")] * 3,
            parked("resent", "VU"),
        ],
        deliveries=[
            *(confirmed(v, FIRST_DAY) for v in outcomes),
            confirmed("resent", DAY_BEFORE),
        ],
    )
    expected = [*((vin, 1, vin, 0) for vin in outcomes), ("resent", 2, "resent", 3)]
    assert to_multiset(queries.resend_outcomes(spark, data_dir)) == Counter(expected)


def test_pending_vin_gets_first_matching_cause(spark, tmp_path):
    july = date(2024, 7, 1)
    dates_by_vin = {
        "undelivered": [],
        "not_private": [FIRST_DAY],
        "releasable": [DAY_BEFORE, FIRST_DAY, july],
        "future": [DAY_BEFORE, july],
        "missed_window": [None, DAY_BEFORE],
        "undated": [None],
    }
    data_dir = write_tables(
        tmp_path,
        feed_ledger=[
            parked(vin, "VU" if vin == "not_private" else "VP") for vin in dates_by_vin
        ],
        deliveries=[
            confirmed(vin, day) for vin in dates_by_vin for day in dates_by_vin[vin]
        ],
    )
    expected = Counter(
        (vin, 1, vin, [None, *dates_by_vin[vin]][-1]) for vin in dates_by_vin
    )
    assert to_multiset(queries.ledger_pending_causes(spark, data_dir)) == expected


def test_duplicate_file_detection_ignores_line_endings_but_not_line_order(
    spark, tmp_path
):
    files = {
        "z first": ["h", "1", "2"],
        "from Windows": ["\N{BYTE ORDER MARK}h\r", "", "1\r", "2\r"],
        "reordered": ["h", "2", "1"],
        "header only": ["h", ""],
    }
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "arrived_at": at(day),
        }
        for day, name in enumerate(files)
        for line_no, text in enumerate(files[name], start=1)
    ]
    assert to_multiset(
        feed_file_repeats(spark, write_tables(tmp_path, feed_lines=lines))
    ) == Counter(
        [
            ("z first", 3, "z first", False),
            ("from Windows", 3, "z first", True),
            ("reordered", 3, "reordered", False),
        ]
    )


@pytest.fixture(scope="module")
def one_run(tmp_path_factory) -> str:
    base_row = {
        "vehicle_type": "VP",
        **dict.fromkeys(CONTACT_CONSENTS, "Y"),
        "survey_ok": "N",
    }
    return write_tables(
        tmp_path_factory.mktemp("traced"),
        feed_rows=feed_rows(
            {**base_row, "vin": "twice dated"},
            {**base_row, "vin": "twice dated", "vehicle_type": "VU"},
            {**base_row, "vin": "early"},
            {**base_row, "vin": "requested"},
            {**base_row, "vin": "requested", "phone2": "S/N"},
        ),
        feed_ledger=[
            parked("due"),
            parked("due", "VU"),
            parked("requested"),
            parked("requested"),
        ],
        deliveries=[
            confirmed("due", FIRST_DAY),
            *(confirmed("twice dated", day) for day in (FIRST_DAY, DAY_BEFORE)),
        ],
        resend_list=[{"vin": "requested"}, {"vin": "due"}],
    )


def test_reports_outcome_per_feed_row(spark, one_run):
    assert sorted(plans.feed_row_fates(spark, one_run).drop("vin").collect()) == [
        (0, "sent", True),
        (1, "withheld_as_public", False),
        (2, "parked", False),
        (3, "parked_and_resent", True),
        (4, "quarantined", False),
    ]


def test_resend_includes_existing_and_new_rows_but_excludes_released_rows(
    spark, one_run
):
    actual = to_multiset(
        plans.resend_pending(spark, one_run), "vin", "email_ok", "copies"
    )
    assert actual == Counter([("requested", "", 2), ("requested", "Y", 1)])


def test_reports_ledger_changes_per_vin(spark, one_run):
    expected = [("due", 2, 0, 0, 2), ("early", 0, 1, 0, 0), ("requested", 2, 3, 0, 0)]
    assert to_multiset(plans.ledger_changes(spark, one_run)) == Counter(expected)


def test_two_delivery_dates_produce_two_surveys(spark, one_run):
    date_cols = ("last_update", "valid_from", "delivery_date", "survey_date")
    assert to_multiset(plans.repeated_surveys(spark, one_run)) == {
        ("twice dated", 2, date_cols): 1
    }
