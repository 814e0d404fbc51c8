"""Test the sales queries against hand-computed results. All people and addresses are fictional."""

from collections import Counter
from datetime import date

from tests.support import JUNE, at, to_multiset, feed_rows, write_tables
from vinledger.functions.contacts import PLACEHOLDER_EMAIL
from vinledger.monitoring.queries import survey_funnel
from vinledger.plans.queries import change_report
from vinledger.sales import queries

CODES = [
    {"kind": "model", "code": "m", "label": "LOGAN LIFE"},
    {"kind": "city", "code": "c", "parent_code": "d"},
    {"kind": "city", "code": "nowhere", "parent_code": "unlisted"},
    {"kind": "department", "code": "d"},
    {"kind": "policy", "code": "p", "label": "Flota de Proximidad"},
]
SHOWROOMS = [{"showroom_id": 1, "dealer_code": "412", "showroom_name": "Norte"}]


def sale(vin: str, document: object, **overrides) -> dict:
    defaults = {
        "model_code": "m",
        "sold_on": JUNE.date(),
        "handed_over_at": JUNE,
        "sale_code": "7",
    }
    return {
        "vin": vin,
        "doc_number": str(document),
        "doc_type": "CC",
        **defaults,
        **overrides,
    }


def buyer(number: int, email: str | None = None, **overrides) -> dict:
    defaults = {"doc_number": str(number), "doc_type": "CC", "city_code": "c"}
    return {"buyer_id": number, "email": email, **defaults, **overrides}


def test_email_falls_back_to_contact_then_end_buyer_then_placeholder(spark, tmp_path):
    # VIN -> (buyer document number, [(contact ID, end buyer ID) for each deal]).
    cases = {
        "own": (1, [(10, 4)]),
        "contact": (2, [(10, 4)]),
        "silent contact": (2, [(11, 4)]),
        "one deal without contact": (2, [(10, None), (None, 4)]),
        "only separators": (3, [(10, 4)]),
        "no deal": (2, []),
        "one silent end buyer": (2, [(11, 4), (11, 2), (11, 99)]),
        "no buyer": (99, [(10, 4)]),
    }
    data_dir = write_tables(
        tmp_path,
        vehicles=[sale(vin, document) for vin, (document, _) in cases.items()],
        buyers=[buyer(1, 'a,"b@x;'), buyer(2, " "), buyer(3, ";"), buyer(4, "end@x")],
        company_contacts=[
            {"contact_id": 10, "email": "firm@x"},
            {"contact_id": 11, "email": ""},
        ],
        company_deals=[
            {"vin": vin, "contact_id": contact_id, "end_buyer_id": end_buyer_id}
            for vin, (_, deals) in cases.items()
            for contact_id, end_buyer_id in deals
        ],
    )
    assert to_multiset(queries.vehicle_mail_fallback(spark, data_dir)) == Counter(
        [
            ("own", "a b@x", "own"),
            ("contact", "firm@x", "contact"),
            ("silent contact", "end@x", "end_buyer"),
            ("one deal without contact", "firm@x", "contact"),
            ("one deal without contact", "end@x", "end_buyer"),
            ("only separators", "end@x", "end_buyer"),
            ("no deal", PLACEHOLDER_EMAIL, "placeholder"),
            ("one silent end buyer", "end@x", "end_buyer"),
            ("one silent end buyer", PLACEHOLDER_EMAIL, "placeholder"),
        ]
    )


def test_ineligible_sale_of_reported_vin_is_included_but_contributes_no_email(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        vehicles=[
            sale("A", 1),
            sale("A", 2, sold_on=None),
            sale("A", 2, model_code="unlisted", reason="never shown"),
            sale("A", 3),
            sale("unsold", 2, sold_on=None),
            sale("excluded", 1),
        ],
        buyers=[buyer(1, "1@x"), buyer(2, "2@x"), buyer(3, "3@x", city_code="nowhere")],
        excluded_vins=[{"vin": "excluded"}, {"vin": None}],
        deliveries=[{"vin": "A", "delivered_on": date(2024, 6, 2), "loaded_at": JUNE}]
        * 2,
        code_lists=CODES,
    )
    report_df = queries.vehicle_report(spark, data_dir)
    actual = to_multiset(report_df, "vin", "doc_number", "email", "delivered_on")
    assert actual == Counter(
        ("A", doc, email, "2024-06-02") for doc in "12" for email in ("1@x", "3@x")
    )


def test_change_report_joins_statuses_and_dates_on_reported_vin(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_rows=feed_rows({"vin": "A;"}, {"vin": "B"}),
        vehicles=[
            sale("A;", 1),
            sale("B", 1, handed_over_at=None),
            sale("untouched", 1),
        ],
        buyers=[buyer(1)],
        deliveries=[{"vin": "A", "delivered_on": date(2024, 6, 2), "loaded_at": JUNE}],
        code_lists=CODES,
    )
    actual = to_multiset(
        change_report(spark, data_dir),
        "vin",
        "status",
        "delivered_on",
        "handed_over_on",
    )
    expected = [
        ("A", None, "2024-06-02", JUNE.date()),
        (" ", None, "", date(1900, 1, 1)),
    ]
    assert actual == Counter(expected)


def test_survey_master_extract_builds_expected_record(spark, tmp_path):
    buyer_fields = {
        "first_name": "ANA",
        "surname": "PE£A",
        "person_type": 1,
        "consent": 1,
    }
    data_dir = write_tables(
        tmp_path,
        vehicles=[sale("A", 1, service="par ", showroom_id=1, policy_code="p")] * 2,
        buyers=[
            buyer(1, "ana@x", phone="391 234 5678", mobile="7654321", **buyer_fields)
        ],
        code_lists=CODES,
        showrooms=SHOWROOMS,
    )
    [record] = queries.survey_master_extract(spark, data_dir).collect()
    expected = {
        "surname": "PEÑA",
        "client_type": "Persona Natural",
        "sms_ok": "Y",
        "landline": "7654321",
        "mobile_dial": "+57 3912345678",
        "dealer_code": "412",
        "vehicle_type": "VP",
        "survey_model": "SYMBOL II/LOGAN II",
        "fleet_flag": "N",
    }
    assert {name: record[name] for name in expected} == expected


def test_dropout_reason_is_first_failed_check(spark, tmp_path):
    vehicles = [
        sale("not_sold", 99, sold_on=None),
        sale("blocked_code", 99, sale_code=None),
        sale("no_buyer", 99, model_code=None),
        sale("no_model", 2, model_code="unlisted"),
        sale("excluded", 2),
        sale("no_city", 2),
        sale("reported", 2),
        sale("reported", 1, sold_on=None),
    ]
    vins = {"unknown_vehicle", *(row["vin"] for row in vehicles)}
    data_dir = write_tables(
        tmp_path,
        feed_rows=feed_rows({"vin": None}, *({"vin": vin} for vin in vins)),
        vehicles=vehicles,
        buyers=[buyer(1), buyer(2, city_code="nowhere")],
        excluded_vins=[{"vin": "excluded"}, {"vin": "no_model"}],
        code_lists=CODES,
    )
    assert to_multiset(queries.report_dropouts(spark, data_dir)) == Counter(
        (vin, vin) for vin in vins
    )


def test_shared_contact_requires_five_distinct_documents(spark, tmp_path):
    email_buyers = [buyer(n, " Staff@X;" if n % 2 else "staff@x") for n in range(5)]
    mobile_buyers = [
        buyer(10 + n, mobile="391-234-5678", doc_number=str(n % 4)) for n in range(9)
    ]
    data_dir = write_tables(
        tmp_path,
        buyers=[*email_buyers, buyer(5, "staff@x", doc_number="0"), *mobile_buyers],
        vehicles=[sale("A", 0), sale("A", 1), sale("B", 4), sale("C", 99)],
    )
    assert to_multiset(queries.shared_contacts(spark, data_dir)) == {
        ("email", "staff@x", 5, 6, 2): 1
    }


def test_survey_funnel_drops_one_vehicle_per_stage(spark, tmp_path):
    vins = ["unreported", "garbled", "parked", "taxi", "refusing", "surveyed"]
    private_sale = {"service": "PAR", "showroom_id": 1}
    base_row = {"vehicle_type": "VP", "survey_ok": "Y"}
    data_dir = write_tables(
        tmp_path,
        vehicles=[
            *(sale(vin, 1, **private_sale) for vin in vins),
            sale("surveyed", 1, service="PAR"),
            sale("surveyed", 1, **private_sale, handed_over_at=at(-1)),
            sale("in May", 1, service="PAR", handed_over_at=at(seconds=-1)),
            sale("in July", 1, **private_sale, handed_over_at=at(30)),
            sale("public", 1, service="PUB"),
        ],
        showrooms=SHOWROOMS,
        feed_rows=feed_rows(
            {**base_row, "vin": "garbled", "phone1": "S/N"},
            {**base_row, "vin": "parked"},
            {**base_row, "vin": "taxi", "vehicle_type": "VU"},
            {**base_row, "vin": "refusing", "survey_ok": "N"},
            {**base_row, "vin": "surveyed"},
        ),
        deliveries=[{"vin": vin, "loaded_at": JUNE} for vin in vins if vin != "parked"],
    )
    assert to_multiset(survey_funnel(spark, data_dir)) == Counter(
        [
            ("412", "2024-06", 6, 5, 4, 3, 2, 1, round(1 / 6, 9)),
            ("", "2024-05", 1, *[0] * 6),
        ]
    )
