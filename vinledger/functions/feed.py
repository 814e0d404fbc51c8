"""Business rules for feed and ledger rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, ifnull, lit, replace, when

from vinledger.functions.codes import parse_code
from vinledger.functions.columns import ColumnOrName, all_of, is_true
from vinledger.functions.dates import format_feed_date
from vinledger.functions.text import null_to_empty
from vinledger.schema import (
    CONTACT_CONSENTS,
    DATE_FIELDS,
    FEED_FIELDS,
    PENDING,
    PRIVATE,
    PUBLIC,
)


def is_private() -> Column:
    """Check whether the vehicle is private. A null type yields null, even when negated."""
    return col("vehicle_type") == PRIVATE


def is_public() -> Column:
    """Check whether the vehicle is public service. A null type yields false, so its row is sent."""
    return col("vehicle_type").eqNullSafe(PUBLIC)


def is_pending() -> Column:
    """Check whether a ledger row is pending."""
    return col("state") == PENDING


def is_open() -> Column:
    """Check whether a ledger row is pending and private, as required to release or resend it."""
    return is_pending() & is_private()


def has_vin() -> Column:
    """Return a filter for rows whose VIN is neither null nor empty."""
    return col("vin") != ""


def is_well_formed_vin() -> Column:
    """Check whether the VIN is 17 digits or uppercase letters, excluding I, O and Q. Never null."""
    return null_to_empty("vin").rlike(r"\A[0-9A-HJ-NPR-Z]{17}\z")


def dealer() -> Column:
    """Return the delivering dealer's normalized code, or '' if it is missing or invalid."""
    return null_to_empty(parse_code(col("delivery_dealer")))


def mobile() -> Column:
    """Return the buyer's normalized mobile number, or null if it is missing or invalid."""
    return parse_code(col("phone1"))


def has_consent_gap() -> Column:
    """Check whether a private buyer accepts all contact channels but is opted out of surveys."""
    accepts_all_channels = all_of(col(consent) == "Y" for consent in CONTACT_CONSENTS)
    return is_true(is_private() & accepts_all_channels & (col("survey_ok") == "N"))


def survey_consent() -> Column:
    """Return `survey_ok`, overridden to 'Y' where `has_consent_gap` is true."""
    return when(has_consent_gap(), "Y").otherwise(col("survey_ok"))


def confirmed_dates(delivered_on: ColumnOrName) -> dict[str, Column]:
    """Set the four date fields to the confirmed date, keeping the dealer's values if it is null."""
    date_text = format_feed_date(delivered_on)
    overrides = {
        "last_update": concat(date_text, lit(" 12:00:00")),
        **dict.fromkeys(DATE_FIELDS, date_text),
    }
    return {
        field: ifnull(value, null_to_empty(field)) for field, value in overrides.items()
    }


def record_text(fields: Sequence[str] = FEED_FIELDS) -> Column:
    """Serialize a row as a ';'-delimited record. The fields must not be null."""
    quote, escaped_quote = lit('"'), lit('""')

    def quote_if_needed(value: Column) -> Column:
        quoted = concat(quote, replace(value, quote, escaped_quote), quote)
        return when(value.rlike('[;"\r\n]'), quoted).otherwise(value)

    return concat_ws(";", *(quote_if_needed(col(field)) for field in fields))
