"""Survey contact coverage, and the shared contacts and large buyers that could bias results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    ifnull,
    lit,
    max_by,
    row_number,
    struct,
)

from vinledger.functions.buyers import ALLOWS_CONTACT
from vinledger.functions.columns import alias_columns, explode_variants
from vinledger.functions.contacts import document_key, email_key, has_email, mobile_key
from vinledger.functions.text import null_to_empty
from vinledger.functions.vehicles import is_sold
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join, semi_join
from vinledger.sales.attributes import cities_with_department
from vinledger.schema import DOCUMENT
from vinledger.sources.scratch import materialize
from vinledger.sources.tables import listed

_CONTACT_KEY_COLUMNS = ("channel", "contact")


def _documents_with_shared_contacts(buyers: DataFrame, min_documents: int) -> DataFrame:
    """Return one row per `document` and shared contact, with that contact's totals."""
    contacts = explode_variants(
        {"channel": "email", "contact": email_key()},
        {"channel": "mobile", "contact": mobile_key()},
    )
    registrations = buyers.select(document_key().alias("document"), contacts).dropna()
    contact_docs = registrations.groupBy(*_CONTACT_KEY_COLUMNS, "document").agg(
        count("*").alias("times")
    )
    totals = contact_docs.groupBy(*_CONTACT_KEY_COLUMNS).agg(
        count("*").alias("documents"), F.sum("times").alias("registrations")
    )
    return balanced_join(
        contact_docs,
        totals.filter(col("documents") >= min_documents),
        _CONTACT_KEY_COLUMNS,
    )


def _count_contact_vins(contact_docs: DataFrame, sales: DataFrame) -> DataFrame:
    """Return partial counts (`vins`) that sum to each contact's number of distinct VINs.

    Each VIN is assigned to one `owner`: of its documents, the one with the most contacts.
    VIN counts are pre-aggregated per owner, so a leasing firm's VINs never fan out to one row
    per contact. Only VINs linked to a contact solely through non-owners are counted individually.
    """
    weighted_sales = materialize(
        balanced_join(sales, contact_docs.groupBy("document").count(), "document")
    )
    owner_document = max_by("document", struct("count", "document"))
    owners = weighted_sales.groupBy("vin").agg(owner_document.alias("owner"))
    fleet_sizes = owners.groupBy("owner").agg(count("*").alias("vins"))
    contact_owners = contact_docs.select(
        *_CONTACT_KEY_COLUMNS, col("document").alias("owner")
    )

    non_owner_sales = balanced_join(weighted_sales, owners, "vin").filter(
        col("document") != col("owner")
    )
    contact_vins = balanced_join(non_owner_sales.distinct(), contact_docs, "document")
    uncounted_vins = balanced_join(
        contact_vins, contact_owners, [*_CONTACT_KEY_COLUMNS, "owner"], "left_anti"
    )
    return union_all(
        balanced_join(contact_owners, fleet_sizes, "owner"),
        uncounted_vins.groupBy(*_CONTACT_KEY_COLUMNS).agg(
            count_distinct("vin").alias("vins")
        ),
    )


def find_shared_contacts(
    buyers: DataFrame, vehicles: DataFrame, min_documents: int = 5
) -> DataFrame:
    """Find emails and mobiles shared by at least `min_documents` documents, with VIN counts."""
    contact_docs = materialize(_documents_with_shared_contacts(buyers, min_documents))
    sales = vehicles.select("vin", document_key().alias("document")).dropna()
    return (
        union_all(contact_docs, _count_contact_vins(contact_docs, sales))
        .groupBy(*_CONTACT_KEY_COLUMNS)
        .agg(
            F.max("documents").alias("documents"),
            F.max("registrations").alias("registrations"),
            ifnull(F.sum("vins"), lit(0)).alias("vins"),
        )
    )


def contact_coverage_by_department(
    buyers: DataFrame, vehicles: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Count buyers of sold vehicles per department, and those with consent and contact details."""
    contact_flags = {
        "consenting": col("consent") == ALLOWS_CONTACT,
        "with_email": has_email(),
        "with_mobile": mobile_key().isNotNull(),
    }
    flagged_buyers = buyers.select(
        *DOCUMENT, "city_code", *alias_columns(contact_flags)
    )
    is_reachable = col("consenting") & (col("with_email") | col("with_mobile"))
    return (
        semi_join(flagged_buyers, vehicles.filter(is_sold()), DOCUMENT)
        .join(cities_with_department(code_lists), "city_code", "left")
        .join(listed(code_lists, "department"), "department_code", "left")
        .groupBy(null_to_empty("department_code").alias("department_code"))
        .agg(
            F.max("department").alias("department"),
            count("*").alias("buyer_count"),
            *(count_if(flag).alias(flag) for flag in contact_flags),
            count_if(is_reachable).alias("reachable"),
        )
        .withColumn("reachable_share", col("reachable") / col("buyer_count"))
    )


def top_buyers_per_dealer(
    vehicles: DataFrame, showrooms: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each dealer's top buyer documents by VINs sold, with their share of its sales.

    Spark keeps only the first `top_n` rows per dealer in each task before the final ranking.
    """
    sales = vehicles.filter(is_sold()).join(showrooms, "showroom_id")
    fleet_sizes = (
        sales.select("dealer_code", *DOCUMENT, "vin")
        .dropna()
        .groupBy("dealer_code", *DOCUMENT)
        .agg(count_distinct("vin").alias("vins"))
    )
    dealer_totals = fleet_sizes.groupBy("dealer_code").agg(
        F.sum("vins").alias("dealer_vins")
    )
    rank_window = Window.partitionBy("dealer_code").orderBy(desc("vins"), *DOCUMENT)
    share = col("vins") / col("dealer_vins")
    return (
        fleet_sizes.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(dealer_totals, "dealer_code")
        .select("dealer_code", "place", *DOCUMENT, "vins", share.alias("dealer_share"))
    )
