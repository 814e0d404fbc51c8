"""Checks for sales data issues that drop vehicles from the report or misdirect surveys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, explode, lit, when

from vinledger.functions.buyers import ALLOWS_CONTACT, REFUSES_CONTACT
from vinledger.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    labels_where,
    sum_where,
)
from vinledger.functions.contacts import document_key
from vinledger.functions.feed import is_private, is_public
from vinledger.functions.vehicles import (
    is_private_service,
    is_public_service,
    is_reportable_sale,
    is_sold,
)
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join
from vinledger.sales.attributes import cities_with_department
from vinledger.schema import CONTACT_CONSENTS, DOCUMENT
from vinledger.sources.tables import Tables, listed

_LinkEndpoint = tuple[DataFrame, ColumnOrName]


def _report_foreign_keys(
    tables: Tables,
) -> dict[str, tuple[_LinkEndpoint, _LinkEndpoint]]:
    """Return the foreign keys that the report joins on, as (source, target) endpoints by name."""
    vehicles = tables.vehicles
    buyers = tables.buyers
    deals = tables.company_deals

    def code_list_endpoint(kind: str) -> _LinkEndpoint:
        return listed(tables.code_lists, kind), f"{kind}_code"

    cities = listed(tables.code_lists, "city")
    return {
        "vehicle_buyer": ((vehicles, document_key()), (buyers, document_key())),
        "vehicle_model": ((vehicles, "model_code"), code_list_endpoint("model")),
        "vehicle_policy": ((vehicles, "policy_code"), code_list_endpoint("policy")),
        "vehicle_showroom": (
            (vehicles, "showroom_id"),
            (tables.showrooms, "showroom_id"),
        ),
        "buyer_city": ((buyers, "city_code"), code_list_endpoint("city")),
        "city_department": ((cities, "parent_code"), code_list_endpoint("department")),
        "deal_vehicle": ((deals, "vin"), (vehicles, "vin")),
        "deal_contact": (
            (deals, "contact_id"),
            (tables.company_contacts, "contact_id"),
        ),
        "deal_end_buyer": ((deals, "end_buyer_id"), (buyers, "buyer_id")),
    }


def _select_link_keys(
    link_name: str, endpoint: _LinkEndpoint, is_source: bool
) -> DataFrame:
    df, key = endpoint
    return df.select(
        lit(link_name).alias("link_name"),
        (col(key) if isinstance(key, str) else key).cast("string").alias("key"),
        lit(is_source).alias("is_source"),
    )


def check_referential_integrity(tables: Tables) -> DataFrame:
    """Count the null, orphaned and ambiguous references for each foreign key the report uses.

    Both sides of all foreign keys are counted per key value in one aggregation, avoiding joins.
    """
    foreign_keys = _report_foreign_keys(tables)
    endpoint_keys = union_all(
        *(
            _select_link_keys(name, source, is_source=True)
            for name, (source, _) in foreign_keys.items()
        ),
        *(
            _select_link_keys(name, target, is_source=False)
            for name, (_, target) in foreign_keys.items()
        ),
        # Report every foreign key, even if both of its tables are empty.
        tables.spark.tvf.explode(lit(list(foreign_keys))).toDF("link_name"),
    )
    is_source = col("is_source")
    has_key = col("key").isNotNull()
    target_count = col("targets")
    key_counts = endpoint_keys.groupBy("link_name", "key").agg(
        count_if(is_source).alias("sources"), count_if(~is_source).alias("targets")
    )
    return key_counts.groupBy("link_name").agg(
        F.sum("sources").alias("source_rows"),
        sum_where(~has_key, "sources").alias("null_rows"),
        sum_where(has_key & (target_count == 0), "sources").alias("orphan_rows"),
        sum_where(has_key & (target_count > 1), "sources").alias("ambiguous_rows"),
    )


def _count_passed_checks(tables: Tables) -> DataFrame:
    """Count the rows that pass each report check, per VIN in the sales system."""
    buyers = tables.buyers.join(
        cities_with_department(tables.code_lists), "city_code", "left"
    )
    documents = buyers.groupBy(*DOCUMENT).agg(
        (count("department_code") > 0).alias("placed")
    )
    models = listed(tables.code_lists, "model").select(
        "model_code", lit(True).alias("modelled")
    )
    vehicles = tables.vehicles.join(models, "model_code", "left").withColumns(
        {"sold": is_sold(), "reportable": is_reportable_sale()}
    )
    is_reportable, has_model, has_city = map(col, ("reportable", "modelled", "placed"))
    return (
        balanced_join(vehicles, documents, DOCUMENT, "left")
        .groupBy("vin")
        .agg(
            count_if("sold").alias("sold"),
            count_if(is_reportable).alias("reportable"),
            count_if(is_reportable & has_city.isNotNull()).alias("with_buyer"),
            count_if(is_reportable & has_city.isNotNull() & has_model).alias(
                "with_model"
            ),
            count_if(has_model & has_city).alias("shown"),
        )
    )


def report_outcomes(vins: DataFrame, tables: Tables) -> DataFrame:
    """Label each distinct VIN with 'reported' or the first report check that it fails."""
    excluded = (
        tables.excluded_vins.select("vin").distinct().withColumn("excluded", lit(True))
    )
    outcome = (
        when(col("sold").isNull(), "unknown_vehicle")
        .when(col("sold") == 0, "not_sold")
        .when(col("reportable") == 0, "blocked_code")
        .when(col("with_buyer") == 0, "no_buyer")
        .when(col("with_model") == 0, "no_model")
        .when(col("excluded"), "excluded")
        .when(col("shown") == 0, "no_city")
        .otherwise("reported")
    )
    distinct_vins = vins.select("vin").dropna().distinct()
    joined = distinct_vins.join(_count_passed_checks(tables), "vin", "left").join(
        excluded, "vin", "left"
    )
    return joined.select("vin", outcome.alias("outcome"))


def find_sales_conflicts(
    feed_rows: DataFrame, vehicles: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Find feed rows whose vehicle type or consents contradict all sales data for their VIN."""
    buyer_consents = buyers.filter(col("consent").isin(REFUSES_CONTACT, ALLOWS_CONTACT))
    sales_flags = (
        balanced_join(
            vehicles,
            buyer_consents.select(*DOCUMENT, "consent").distinct(),
            DOCUMENT,
            "left",
        )
        .groupBy("vin")
        .agg(
            (count_if(is_private_service()) > 0).alias("private"),
            (count_if(is_public_service()) > 0).alias("public"),
            bool_and(col("consent") == REFUSES_CONTACT).alias("refuses"),
            bool_and(col("consent") == ALLOWS_CONTACT).alias("allows"),
        )
    )
    has_private_sale = col("private")
    has_public_sale = col("public")
    channels = [col(consent) for consent in CONTACT_CONSENTS]
    conflicts = {
        "public_sent_as_private": is_private() & has_public_sale & ~has_private_sale,
        "private_sent_as_public": is_public() & has_private_sale & ~has_public_sale,
        "consent_refused": any_of(channel == "Y" for channel in channels)
        & col("refuses"),
        "consent_lost": all_of(channel == "N" for channel in channels) & col("allows"),
    }
    conflict = explode(labels_where(conflicts)).alias("conflict")
    return balanced_join(feed_rows, sales_flags, "vin").select(
        "row_id", conflict, "vin"
    )
