"""Test row-level rules against hand-computed results. All names and numbers are synthetic."""

import random
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, lit

from vinledger.functions import buyers, contacts, dates, vehicles
from vinledger.functions.codes import parse_code, is_invalid_code
from vinledger.functions.columns import labels_where, explode_variants


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against (*inputs, expected) tuples."""

    def assert_cases(
        expr: Column, columns: str, cases: list[tuple], prepare: dict | None = None
    ) -> None:
        *inputs, _ = zip(*cases, strict=True)
        df = spark.createDataFrame(
            pa.table(dict(zip(columns.split(), inputs, strict=True)))
        )
        actual = df.withColumns(prepare or {}).select(expr).collect()
        assert [
            (*case[:-1], *row) for case, row in zip(cases, actual, strict=True)
        ] == cases

    return assert_cases


def test_labels_where_preserves_order_and_skips_null_conditions(check):
    labels = labels_where({"small": col("n") < 5, "even": col("n") % 2 == 0})
    check(labels, "n", [(2, ["small", "even"]), (6, ["even"]), (7, []), (None, [])])


def test_explode_variants_fills_missing_columns_with_null(spark):
    df = spark.range(7, 8).select(
        explode_variants({"a": col("id"), "b": "x"}, {"c": 1, "b": "y"})
    )
    assert [row.asDict() for row in df.collect()] == [
        {"a": 7, "b": "x", "c": None},
        {"a": None, "b": "y", "c": 1},
    ]


def _reference_code(text: str) -> str | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    number = Decimal(text)
    return str(int(number)) if number.copy_abs() < 10**18 else None


def test_code_parsing_matches_decimal_reference(check):
    rng = random.Random(3)

    def generate_digits() -> str:
        fragments = [
            "",
            "0",
            "1",
            "5",
            "412",
            "0" * rng.randrange(25),
            "9" * rng.randrange(45),
        ]
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    def generate_numeric_string() -> str:
        exponent = f"{rng.choice('eE')}{rng.choice(['', '+', '-'])}{rng.randrange(60)}"
        parts = [
            ["", " "],
            ["", "+", "-"],
            [generate_digits()],
            ["", f".{generate_digits()}"],
            ["", exponent],
        ]
        return "".join(map(rng.choice, parts)) + rng.choice(
            ["", "", "", " ", "\n", "d", "."]
        )

    edge_cases = [
        "9" * 18,
        "9" * 18 + "." + "9" * 30,
        "1" + "0" * 18,
        "1e-999999999",
        "1e999999999",
    ]
    edge_cases += ["0e999999999", "", " ", "412,0", "Infinity"]
    texts = edge_cases + [generate_numeric_string() for _ in range(20_000)]
    check(
        parse_code(col("text")),
        "text",
        [(text, _reference_code(text)) for text in texts],
    )
    validation_cases = [
        (text, text != "" and _reference_code(text) is None) for text in texts
    ]
    check(is_invalid_code(col("text")), "text", validation_cases)


def test_date_parsing_requires_valid_dates_in_exact_format(check):
    valid_cases = [
        ("29/02/2024", date(2024, 2, 29)),
        ("10/10/1582", date(1582, 10, 10)),
    ]
    invalid_inputs = [
        "29/02/2023",
        "1/6/2024",
        "01/06/24",
        "01/06/2024\n",
        "01/01/0000",
        "",
        None,
    ]
    check(
        dates.read_date(col("text")),
        "text",
        valid_cases + [(text, None) for text in invalid_inputs],
    )
    check(
        dates.read_date_of_time(col("text")),
        "text",
        [
            ("10/03/2024 02:30:00", date(2024, 3, 10)),
            ("10/03/2024 24:00:00", None),
            ("10/03/2024 23:59:60", None),
            ("10/03/2024", None),
        ],
    )


@pytest.mark.parametrize(
    "moment", [datetime(2024, 7, 1), datetime(1969, 12, 31, 23, 59, 59, 5)]
)
def test_day_and_month_are_extracted_in_utc(spark, moment):
    timestamp = lit(moment.replace(tzinfo=UTC))
    actual = (
        spark.range(1)
        .select(dates.utc_day(timestamp), dates.utc_month(timestamp))
        .first()
    )
    assert tuple(actual) == (moment.date(), f"{moment:%Y-%m}")


def test_release_window_bounds_are_inclusive(check):
    window = dates.ReleaseWindow(date(2024, 6, 30), days=30)
    days = [date(2024, 5, 30), date(2024, 5, 31), date(2024, 6, 30), date(2024, 7, 1)]
    check(
        window.holds("day"),
        "day",
        list(zip(days, [False, True, True, False], strict=True)),
    )
    with pytest.raises(ValueError):
        dates.ReleaseWindow(date(2024, 6, 30), days=-30)


def test_greeting_name(check):
    cases = [
        ('MU£OZ, "A";\r\n ', "X", 'MUÑOZ  "A" '),
        ("Ana", None, "Ana"),
        (None, "X", " "),
        ("por definir  ", "X", " "),
        ("Pérez ", "PÉREZ", " "),
        ("Perez", "PÉREZ", "Perez"),
        ("Bancolia", "X", " "),
        ("Ana", "Y s.a ", " "),
        ("Y SA", "X", "Y SA"),
        ("Y SAS\n", "X", "Y SAS"),
    ]
    check(buyers.greeting_name(), "first_name surname", cases)


def test_reported_surname(check):
    cases = [
        ("POR DEFINIR", None, " "),
        (None, None, None),
        ("A;B", None, "A;B"),
        ('"Y" LTDA', "X", '"Y" LTDA'),
        ('Ana, "¥£" Paz', "PAZ  ", "Ana, ¥Ñ Paz"),
        ("Ana", "", "Ana"),
        ("Ana Paz", "P_z", "P_z"),
        (None, 'A,"¥£";', "A ÑÑ"),
    ]
    check(buyers.reported_surname(), "first_name surname", cases)


def test_client_type_uses_different_legal_forms_than_name_rules(check):
    cases = [
        ("Y SA", None, 1, "Empresa"),
        ("Y S.A", None, 1, "Persona Natural"),
        ("Ana", "leasing y", None, "Empresa"),
        ("Y", None, 2, "Persona Juridica"),
        (None, None, 0, " "),
    ]
    check(buyers.client_type(), "first_name surname person_type", cases)


def test_phones_are_classified_by_length(check):
    cases = [
        (
            "123-4567",
            "(391) 2345678 ext 9",
            ["1234567", "3912345678", "+57 3912345678"],
        ),
        ("3912345678", "1234567", ["1234567", "3912345678", "+57 3912345678"]),
        ("3912345678", "none", [" ", None, " "]),
        (None, "1234567", [None, " ", " "]),
        (None, "12", [" ", "12", "+57 12"]),
        ("", None, [None, None, " "]),
    ]
    phone_array = array(*buyers.classify_phones().values())
    check(phone_array, "phone mobile", cases, prepare=buyers.phone_digits())


def test_survey_model(check):
    cases = [
        ("Sandero Stepway", "Sandero II"),
        ("KWID ZEN", "KWID MERCOSUR"),
        ("oroch 4x4", "DUSTER oroch "),
        ("NEW KOLEOS", "KOKEOS II"),
        ("LOGAN ", "SYMBOL II/LOGAN II"),
        ("CAPTUR A B", "KAPTUR/CAPTUR"),
        ("CAPTURE A", "CAPTURE "),
        ("LOGAN", ""),
        (" LOGAN", " "),
        (None, None),
    ]
    check(vehicles.survey_model(col("label")), "label", cases)


def test_sale_codes_are_compared_as_strings(check):
    day = date(2024, 1, 1)
    cases = [
        (day, "10", False),
        (day, "010", True),
        (day, None, None),
        (None, "010", False),
    ]
    check(vehicles.is_reportable_sale(), "sold_on sale_code", cases)
    assert len(set(vehicles.UNREPORTED_SALE_CODES)) == 94


def test_match_key_normalization(check):
    names = [
        ("Mu£oz-Ñú", "e\N{COMBINING ACUTE ACCENT} 3", "MUNOZNUE"),
        (None, None, ""),
    ]
    full_name = concat("first_name", "surname")
    check(contacts.extract_name_letters(full_name), "first_name surname", names)
    vins = [("0x-é9 Z\n", "0X9Z"), ("0X9", "0X9"), (None, None)]
    check(contacts.normalize_vin(col("vin")), "vin", vins)
    check(contacts.email_key(), "email", [(' "Ñ@X.test";\n', "ñ@x.test"), ("x", None)])
    documents = [("1", "CC", "2:CC1"), ("C1", "C", "1:CC1"), ("1", None, None)]
    check(contacts.document_key(), "doc_number doc_type", documents)
