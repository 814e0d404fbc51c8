"""Normalize emails, phone numbers, names and identifiers for export and matching."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    translate,
    when,
)

from vinledger.functions.buyers import MOBILE_DIGITS, PLACEHOLDER_NAME
from vinledger.functions.text import extract_digits, null_to_empty, clean_chars

# Fallback address reported for a vehicle that has no email contact.
PLACEHOLDER_EMAIL = "casaatipico@notiene.com"
PLACEHOLDER_LETTERS = PLACEHOLDER_NAME.replace(" ", "")


def _build_accent_folding_map() -> dict[str, str]:
    """Map each plain or accented Latin letter to its uppercase ASCII base letter."""
    latin_chars = map(chr, (*range(0x41, 0x250), *range(0x1E00, 0x1F00)))
    base_chars = {char: unicodedata.normalize("NFD", char)[0] for char in latin_chars}
    return {
        char: base.upper()
        for char, base in base_chars.items()
        if base in string.ascii_letters
    }


_NAME_LETTERS = {**_build_accent_folding_map(), "£": "N", "¥": "N"}


def document_key() -> Column:
    """Build a unique composite key from `doc_type` and `doc_number`, or null if either is null."""
    return concat(length("doc_type"), lit(":"), "doc_type", "doc_number")


def sanitize_email() -> Column:
    """Remove characters that break a ';'-delimited file from `email`; null if nothing remains."""
    email = col("email")
    return when(
        email.rlike('[^ ,\n\r;"]'), clean_chars(email, drop='\n\r;"', swap={",": " "})
    )


def has_email() -> Column:
    """Check whether `email` contains an '@'."""
    return col("email").contains("@")


def email_key() -> Column:
    """Normalize `email` into a match key, or null if it has no '@'."""
    return when(has_email(), lower(clean_chars(col("email"), drop=' \n\r;"')))


def mobile_key() -> Column:
    """Return the digits of `mobile` if there are exactly `MOBILE_DIGITS`, otherwise null."""
    digits = extract_digits("mobile")
    return when(length(digits) == MOBILE_DIGITS, digits)


def to_unaccented_upper(name: Column) -> Column:
    """Uppercase a name and strip accents; '' for null. Most need neither and skip `translate`."""
    translated = translate(
        name, "".join(_NAME_LETTERS), "".join(_NAME_LETTERS.values())
    )
    return when(name.rlike("[^A-Z .]"), translated).otherwise(null_to_empty(name))


def extract_name_letters(name: Column) -> Column:
    """Normalize a name and keep only the letters A to Z."""
    return regexp_replace(to_unaccented_upper(name), "[^A-Z]+", "")


def normalize_vin(vin: Column) -> Column:
    """Keep only the ASCII letters and digits of a VIN and convert them to uppercase."""
    alphanumeric = regexp_replace(vin, "[^0-9A-Za-z]+", "")
    uppercased = translate(alphanumeric, string.ascii_lowercase, string.ascii_uppercase)
    return when(vin.rlike("[^0-9A-Z]"), uppercased).otherwise(vin)
