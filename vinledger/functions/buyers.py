"""Transform buyer registration data into the format the survey system expects."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, length, lit, rtrim, when

from vinledger.functions.columns import is_true
from vinledger.functions.text import (
    BLANK,
    normalize_for_comparison,
    extract_digits,
    empty_to_null,
    clean_chars,
)

# `person_type` codes.
NATURAL_PERSON = 1
LEGAL_PERSON = 2

# `consent` codes.
REFUSES_CONTACT = 0
ALLOWS_CONTACT = 1

LANDLINE_DIGITS = 7
MOBILE_DIGITS = 10
DIAL_PREFIX = "+57 "

# Placeholder entered as the first name when the buyer is not yet known.
PLACEHOLDER_NAME = "POR DEFINIR"

# Prefixes that identify a company name.
COMPANY_STARTS = (
    "COOPERATIVA",
    "BANCO",
    "BBVA",
    "CONSULTORES",
    "TRANSPORTES",
    "SUPERTIENDAS",
    "DROGUERIAS",
    "LEASING",
    "TECNOLOGIA",
    "INVERSORA",
)
# Legal form suffixes of company names. The name rules match 'S.A' but not 'SA', and the
# classification rules match 'SA' but not 'S.A'; downstream reports rely on the difference.
NAME_LEGAL_FORMS = ("S.A", "S.A.", "SAS", "S.A.S", "S.A.S.", "S A", "LTDA")
CLASS_LEGAL_FORMS = ("SA", "S.A.", "SAS", "S.A.S", "S.A.S.", "S A", "LTDA")

# '£' and '¥' are mojibake for 'Ñ', caused by legacy code pages.
_NAME_REPLACEMENTS = {",": " ", "£": "Ñ", "¥": "Ñ"}


def _is_company_name(column_name: str, legal_forms: Sequence[str]) -> Column:
    prefixes = "|".join(COMPANY_STARTS)
    suffixes = "|".join(map(re.escape, legal_forms))
    return is_true(
        rtrim(column_name).rlike(rf"(?is)\A(?:{prefixes}|.* (?:{suffixes})\z)")
    )


def _has_company_name(legal_forms: Sequence[str]) -> Column:
    return _is_company_name("first_name", legal_forms) | _is_company_name(
        "surname", legal_forms
    )


def _is_placeholder(name: Column) -> Column:
    return name.rlike(rf"(?i)\A{PLACEHOLDER_NAME} *\z")


def is_business() -> Column:
    """Check whether the buyer is a company, based on name or `person_type`. Never null."""
    return _has_company_name(CLASS_LEGAL_FORMS) | col("person_type").eqNullSafe(
        LEGAL_PERSON
    )


def greeting_name() -> Column:
    """Return the first name to use in greetings, or blank for companies and placeholders."""
    first_name = col("first_name")
    is_unusable_name = (
        first_name.isNull()
        | _is_placeholder(first_name)
        | (normalize_for_comparison(first_name) == normalize_for_comparison("surname"))
        | _has_company_name(NAME_LEGAL_FORMS)
    )
    return when(is_unusable_name, BLANK).otherwise(
        clean_chars(first_name, drop="\n\r;", swap=_NAME_REPLACEMENTS)
    )


def reported_surname() -> Column:
    """Return the surname or company name to report, which is sometimes entered in `first_name`."""
    first_name = col("first_name")
    surname = col("surname")
    is_longer = length(rtrim(first_name)) > length(rtrim(surname))
    is_full_name = is_longer & normalize_for_comparison(first_name).contains(
        normalize_for_comparison(surname)
    )
    return (
        when(_is_placeholder(first_name), BLANK)
        .when(
            surname.isNull() | _is_company_name("first_name", NAME_LEGAL_FORMS),
            first_name,
        )
        .when(is_full_name, clean_chars(first_name, drop='\n\r;"', swap={"£": "Ñ"}))
        .otherwise(clean_chars(surname, drop='\n\r;"', swap=_NAME_REPLACEMENTS))
    )


def client_type() -> Column:
    """Return the buyer's client type. A company name takes precedence over `person_type`."""
    person_type = col("person_type")
    return (
        when(_has_company_name(CLASS_LEGAL_FORMS), "Empresa")
        .when(person_type == NATURAL_PERSON, "Persona Natural")
        .when(person_type == LEGAL_PERSON, "Persona Juridica")
        .otherwise(BLANK)
    )


def consent_text() -> Column:
    """Map the buyer's contact consent code to 'Y', 'N' or 'no value'."""
    consent = col("consent")
    return (
        when(consent == REFUSES_CONTACT, "N")
        .when(consent == ALLOWS_CONTACT, "Y")
        .otherwise("no value")
    )


def classify_buyer() -> dict[str, Column]:
    """Return all buyer classification columns used by the survey system."""
    is_person = col("person_type") == NATURAL_PERSON
    return {
        "client_type": client_type(),
        "segment": when(is_business(), "Independent").otherwise(BLANK),
        "order_type": when(is_person, "Persona fisica").otherwise(BLANK),
        "staff_flag": when(is_person, "N").otherwise(BLANK),
        "consent_text": consent_text(),
    }


def phone_digits() -> dict[str, Column]:
    """Extract the digits of `phone` and `mobile`, dropping any mobile extension; null if empty."""
    return {
        "phone": empty_to_null(extract_digits("phone")),
        "mobile": empty_to_null(extract_digits("mobile").substr(1, MOBILE_DIGITS)),
    }


def classify_phones() -> dict[str, Column]:
    """Derive landline, mobile and dialable mobile from the often swapped `phone_digits` columns."""
    input_phone = col("phone")
    input_mobile = col("mobile")
    phone_length = length(input_phone)
    mobile_length = length(input_mobile)
    landline = (
        when(
            (phone_length != LANDLINE_DIGITS) & (mobile_length == LANDLINE_DIGITS),
            input_mobile,
        )
        .when(phone_length == MOBILE_DIGITS, BLANK)
        .when(input_phone.isNull() & (mobile_length != LANDLINE_DIGITS), BLANK)
        .otherwise(input_phone)
    )
    mobile = (
        when(
            (phone_length == MOBILE_DIGITS) & (mobile_length != MOBILE_DIGITS),
            input_phone,
        )
        .when(mobile_length == LANDLINE_DIGITS, BLANK)
        .otherwise(input_mobile)
    )
    mobile_dial = when(mobile != BLANK, concat(lit(DIAL_PREFIX), mobile)).otherwise(
        BLANK
    )
    return {"landline": landline, "mobile": mobile, "mobile_dial": mobile_dial}
