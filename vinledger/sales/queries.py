"""Queries over the sales tables. See `vinledger.catalog` for their common arguments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vinledger.functions import buyers as buyer_rules
from vinledger.functions.columns import alias_columns
from vinledger.functions.vehicles import (
    handover_attributes,
    is_reportable_sale,
    report_vin,
)
from vinledger.sales import attributes, checks, reach, report
from vinledger.sales.addresses import address_candidates
from vinledger.sources.store import Store
from vinledger.sources.tables import Source, open_tables


def vehicle_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales system's details for each reportable vehicle.

    One row per distinct combination of sale, buyer, email address and confirmed
    delivery date. `vinledger.sales.report` defines which vehicles are reportable.
    """
    return report.vehicle_details(open_tables(spark, source))


def survey_master_extract(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish a complete survey record for each reportable sale to the `survey_master` table.

    It contains the report's details except the confirmed date, plus the buyer's class and
    phone numbers and the vehicle's brand, model, type and fleet flag.
    """
    records = report.survey_records(open_tables(spark, source))
    return Store(spark, out_dir).replace("survey_master", records)


def sale_code_filter(spark: SparkSession, source: Source) -> DataFrame:
    """List the reportable sales: sold vehicles whose sale code is not blocked."""
    vehicles = open_tables(spark, source).vehicles
    return vehicles.filter(is_reportable_sale()).select("vin", "sale_code", "sold_on")


def buyer_first_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's name for the survey greeting; companies and placeholders have none."""
    buyers = open_tables(spark, source).buyers
    return buyers.select("buyer_id", buyer_rules.greeting_name().alias("first_name"))


def buyer_surname(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's surname or company name, from whichever field it was entered in."""
    buyers = open_tables(spark, source).buyers
    return buyers.select("buyer_id", buyer_rules.reported_surname().alias("surname"))


def buyer_classification(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each buyer by the survey system's client type, segment, order and consent."""
    buyers = open_tables(spark, source).buyers
    return buyers.select("buyer_id", *alias_columns(buyer_rules.classify_buyer()))


def buyer_phone_select(spark: SparkSession, source: Source) -> DataFrame:
    """Identify each buyer's landline and mobile numbers, even if the fields were swapped."""
    buyers = attributes.with_phones(open_tables(spark, source).buyers)
    return buyers.select("buyer_id", "landline", "mobile", "mobile_dial")


def vehicle_mail_fallback(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the survey email addresses for each vehicle.

    One row per VIN, address and `origin`. Origins fall back in the order 'own', 'contact',
    'end_buyer' and 'placeholder'.
    """
    tables = open_tables(spark, source)
    return address_candidates(tables.vehicles, tables).distinct()


def vehicle_model_map(spark: SparkSession, source: Source) -> DataFrame:
    """Map each vehicle's model to its survey system name; one row per VIN and known model."""
    tables = open_tables(spark, source)
    vehicles = tables.vehicles.filter(col("vin").isNotNull()).select(
        "vin", "model_code"
    )
    vehicle_models = attributes.with_survey_model(
        vehicles.distinct(), tables.code_lists
    )
    return vehicle_models.select("vin", "model_code", "survey_model")


def vehicle_handover_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the VIN, type, brand and dealer reported for each sale after handover."""
    tables = open_tables(spark, source)
    vehicles = tables.vehicles.join(tables.showrooms, "showroom_id", "left")
    return vehicles.select(
        "vin", report_vin().alias("report_vin"), *alias_columns(handover_attributes())
    )


def vehicle_fleet_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each VIN and buyer 'N' for a business or a proximity policy, and 'Y' otherwise."""
    tables = open_tables(spark, source)
    return attributes.fleet_flags(tables.vehicles, tables.buyers, tables.code_lists)


def report_dropouts(spark: SparkSession, source: Source) -> DataFrame:
    """Explain why a feed VIN is missing from the report.

    One row per feed VIN. Its `outcome` is 'reported', or the first check that none of its
    sales passes.
    """
    tables = open_tables(spark, source)
    return checks.report_outcomes(tables.feed_rows, tables)


def feed_master_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find survey eligibility conflicts between the feed and the sales system.

    One row per feed row and `conflict` over its vehicle type or its buyer's consent.
    """
    tables = open_tables(spark, source)
    return checks.find_sales_conflicts(tables.feed_rows, tables.vehicles, tables.buyers)


def reference_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, orphaned and ambiguous references for each foreign key in the sales tables."""
    return checks.check_referential_integrity(open_tables(spark, source))


def shared_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Find contacts that receive many buyers' surveys, such as those of dealer staff.

    One row per email address or mobile number registered under five or more documents.
    """
    tables = open_tables(spark, source)
    return reach.find_shared_contacts(tables.buyers, tables.vehicles)


def contact_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each department's share of buyers who consent and have an email or mobile number."""
    tables = open_tables(spark, source)
    return reach.contact_coverage_by_department(
        tables.buyers, tables.vehicles, tables.code_lists
    )


def top_fleet_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """List each dealer's top ten buyers by vehicle count, with their share of its sales."""
    tables = open_tables(spark, source)
    return reach.top_buyers_per_dealer(tables.vehicles, tables.showrooms)
