"""Column names and schemas for the feed and the input tables."""

from pyspark.sql import DataFrame

# Feed fields in file order, mapped to their headers in the semicolon-delimited files.
FEED_HEADERS = {
    "vin": "SDI_VHCL.VIN",
    "vehicle_type": "SDI_VHCL.VHCL_TYP_CD",
    "last_update": "SDI_VHCL.LAST_UPDATE_DATE",
    "valid_from": "SDI_VHCL.VLD_FRM_DT",
    "delivery_date": "SDI_VHCL.DLVRY_DT",
    "delivery_dealer": "SDI_VHCL.DLVRY_DLR_CD",
    "selling_dealer": "SDI_VHCL.SLLNG_DLR_CD",
    "phone1": "SDI_PRTY.PHN_NMBR_1",
    "phone2": "SDI_PRTY.PHN_NMBR_2",
    "email_ok": "SDI_PRTY.CMMNCTN_AGRMNT_EML_REN",
    "post_ok": "SDI_PRTY.CMMNCTN_AGRMNT_PST_REN",
    "phone_ok": "SDI_PRTY.CMMNCTN_AGRMNT_PHN_REN",
    "sms_ok": "SDI_PRTY.CMMNCTN_AGRMNT_SMS_REN",
    "survey_ok": "SDI_PRTY.SRVY_AGRMNT",
    "survey_date": "SDI_PRTY.SRVY_AGRMNT_DATE",
    "remarks": "SDI_VHCL.RMRKS",
}
FEED_FIELDS = tuple(FEED_HEADERS)
REQUIRED_HEADERS = tuple(
    FEED_HEADERS[field] for field in FEED_FIELDS if field != "remarks"
)
PHONE_FIELDS = ("phone1", "phone2")
CODE_FIELDS = ("delivery_dealer", "selling_dealer", *PHONE_FIELDS)
DATE_FIELDS = ("valid_from", "delivery_date", "survey_date")
CONTACT_CONSENTS = ("email_ok", "post_ok", "phone_ok", "sms_ok")
CONSENTS = (*CONTACT_CONSENTS, "survey_ok")

# Composite join key between a vehicle and its buyer registrations.
DOCUMENT = ("doc_number", "doc_type")

# Values of `vehicle_type`.
PRIVATE = "VP"
PUBLIC = "VU"

# States of a ledger row.
PENDING = 0
RELEASED = 1

FEED_SCHEMA = ", ".join(f"{field} STRING" for field in FEED_FIELDS)

# Undeclared file columns are preserved in the optional `extras` column, sorted by name.
# It is null for rows with no extra columns.
EXTRAS_SCHEMA = "extras ARRAY<STRUCT<name: STRING, value: STRING>>"

TABLE_SCHEMAS = {
    "feed_rows": f"row_id BIGINT, arrived_at TIMESTAMP, {FEED_SCHEMA}",
    "feed_lines": "file_name STRING, line_no BIGINT, line_text STRING, arrived_at TIMESTAMP",
    "feed_ledger": f"{FEED_SCHEMA}, state INT",
    "deliveries": "vin STRING, delivered_on DATE, loaded_at TIMESTAMP",
    "resend_list": "vin STRING",
    "excluded_vins": "vin STRING",
    "vehicles": (
        "vin STRING, doc_number STRING, doc_type STRING, model_code STRING, sold_on DATE, "
        "handed_over_at TIMESTAMP, sale_code STRING, service STRING, reason STRING, "
        "showroom_id BIGINT, policy_code STRING"
    ),
    "buyers": (
        "buyer_id BIGINT, doc_number STRING, doc_type STRING, first_name STRING, surname STRING, "
        "phone STRING, mobile STRING, email STRING, person_type INT, consent INT, city_code STRING"
    ),
    "buyer_registrations": "buyer_id BIGINT, registered_at TIMESTAMP",
    "buyer_reviews": (
        "buyer_id BIGINT, other_buyer_id BIGINT, same_buyer BOOLEAN, reviewed_at TIMESTAMP"
    ),
    "company_deals": "vin STRING, contact_id BIGINT, end_buyer_id BIGINT",
    "company_contacts": "contact_id BIGINT, email STRING",
    "showrooms": "showroom_id BIGINT, dealer_code STRING, showroom_name STRING",
    "code_lists": "kind STRING, code STRING, label STRING, parent_code STRING",
}


def record_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns of a feed record: the feed fields, plus `extras` if `df` has it."""
    return (*FEED_FIELDS, "extras") if "extras" in df.columns else FEED_FIELDS
