"""Business rules that map sales records to the survey system's format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    ifnull,
    lit,
    substring_index,
    when,
)

from vinledger.functions.dates import utc_day
from vinledger.functions.text import BLANK, clean_chars
from vinledger.schema import PRIVATE, PUBLIC

# Commercial codes that exclude a sale from the report, matched as exact strings.
UNREPORTED_SALE_CODES = tuple("""
    0 10 11 15 18 19 62 101 104 105 106 107 108 109 136 139 150 158 166 207 260 301 302 310
    402 408 410 501 502 601 801 1101 1201 1202 1401 1501 1601 1701 1801 2101 3101 4001 4002
    5001 5003 7000 9102 9104 9105 9106 9107 9109 9110 9201 9207 9208 9209 9304 9306 9308
    9309 9404 23500 90100 100026 100038 100047 100048 100049 100172 100179 100186 100187
    100204 100209 100210 100217 100221 100252 100253 100255 100256 100257 100269 100281
    100323 100353 86200065 86200089 86200688 86200702 86200707 86200708 86200727
    """.split())

# Survey model name templates, keyed by the first word of the catalogue name, which is
# substituted for '%s'. 'KOKEOS' is the survey system's own spelling.
SURVEY_MODELS = {
    "SANDERO": "%s II",
    "KOLEOS": "%s II",
    "KWID": "%s MERCOSUR",
    "OROCH": "DUSTER %s ",
    "NEW": "KOKEOS II",
    "LOGAN": "SYMBOL II/LOGAN II",
    "CAPTUR": "KAPTUR/CAPTUR",
}


def is_sold() -> Column:
    """Check whether the vehicle has a sale date."""
    return col("sold_on").isNotNull()


def is_reportable_sale() -> Column:
    """Check whether the vehicle was sold under a reportable code; null if the sale has no code."""
    return is_sold() & ~col("sale_code").isin(*UNREPORTED_SALE_CODES)


def is_private_service() -> Column:
    """Check whether the sales system lists the vehicle for private use."""
    return col("service").rlike(r"(?i)\APAR *\z")


def is_public_service() -> Column:
    """Check whether the sales system lists the vehicle for public service."""
    return col("service").rlike(r"(?i)\APUB *\z")


def survey_model(catalogue_name: Column) -> Column:
    """Map a catalogue name to its survey model name, or to '' if it is a single word."""
    first_word = substring_index(catalogue_name, " ", 1)
    model = when(~catalogue_name.contains(" "), "")
    for prefix, template in SURVEY_MODELS.items():
        model = model.when(
            catalogue_name.rlike(rf"(?i)\A{prefix} "),
            format_string(template, first_word),
        )
    return model.otherwise(concat(first_word, lit(" ")))


def _when_handed_over(value: Column | str, default: Column | str | None) -> Column:
    return when(col("handed_over_at").isNotNull(), value).otherwise(default)


def clean_vin() -> Column:
    """Remove line breaks, semicolons and double quotes from the VIN."""
    return clean_chars(col("vin"), drop='\n\r;"')


def report_vin() -> Column:
    """Return the cleaned VIN for reports, or a blank before handover."""
    return _when_handed_over(clean_vin(), BLANK)


def handover_attributes() -> dict[str, Column]:
    """Return the columns populated at handover, for vehicles joined to their showrooms."""
    vehicle_type = (
        when(is_private_service(), PRIVATE)
        .when(is_public_service(), PUBLIC)
        .otherwise(BLANK)
    )
    dealer_code = col("dealer_code")
    return {
        "handed_over_on": utc_day("handed_over_at"),
        "vehicle_type": _when_handed_over(vehicle_type, None),
        "brand": _when_handed_over("REN", BLANK),
        "new_or_used": _when_handed_over("VN", BLANK),
        "dealer_code": _when_handed_over(ifnull(dealer_code, lit(BLANK)), dealer_code),
        "showroom_name": _when_handed_over(col("showroom_name"), "no value"),
    }


def fleet_flag(policy: Column, is_business: Column) -> Column:
    """Return 'N' for a sale under a proximity policy or to a business, otherwise 'Y'."""
    return when(policy.rlike("(?i)proximidad") | is_business, "N").otherwise("Y")
