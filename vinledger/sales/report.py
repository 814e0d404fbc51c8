"""Build vehicle reports with buyer, email, dealer, consent, policy and delivery details.

A VIN is reportable if it isn't excluded and one of its sales has a reportable sale
code, a buyer and a listed model. The report then includes all its sales of a listed model,
each joined to the buyers in a known city and to every email address found for the VIN.

Each table is projected and deduplicated before it is joined, so duplicates never fan out.
All data keyed by VIN is colocated in one shuffle, while the rows are still narrow. A second
shuffle, by document number, adds the buyer names. Duplicate report rows are then in the same
partition, so the output needs no further shuffle. `operators.gathering` sizes the partitions and
isolates skewed VINs and documents; a fleet's document is salted for the join and deduplication.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    inline,
    inline_outer,
    lit,
    nullif,
    struct,
    when,
)

from vinledger.functions import buyers as buyer_rules
from vinledger.functions.columns import alias_columns
from vinledger.functions.text import BLANK, null_to_empty
from vinledger.functions.vehicles import (
    fleet_flag,
    is_reportable_sale,
    report_vin,
    clean_vin,
)
from vinledger.operators.concurrency import run_concurrently
from vinledger.operators.frames import union_all
from vinledger.operators.gathering import (
    PartitionPlan,
    SaltingPlan,
    Transform,
    count_rows,
    join_gathered,
)
from vinledger.operators.joins import balanced_join, semi_join
from vinledger.sales import attributes
from vinledger.sales.addresses import (
    look_up_addresses,
    collect_addresses,
    spread_addresses,
)
from vinledger.sales.key_counts import SalesKeyCounts, count_sales_keys
from vinledger.schema import CONTACT_CONSENTS, DOCUMENT
from vinledger.sources.scratch import COMPRESSED_WRITE_OPTIONS, materialize
from vinledger.sources.tables import Tables, listed

# Change report columns and their headings, spelled as the report's consumers expect.
REPORT_HEADINGS = {
    "doc_number": "N° Identificación",
    "first_name": "Nombre Cliente",
    "surname": "Apellido Cliente",
    "email": "Correo Extranet",
    "vin": "Vin",
    "service": "Tipo Servicio",
    "dealer_code": "Código BIR",
    "showroom_name": "Concesionario",
    "handed_over_on": "Fecha de entrega Extranet",
    "reason": "Razón",
    "email_ok": "Acuerdo Email",
    "post_ok": "Acuerdo Cod Postal",
    "phone_ok": "Acuerto Telefono",
    "sms_ok": "Acuerto SMS",
    "client_type": "Tipo Persona",
    "policy": "Describción Política",
    "delivered_on": "Fecha de entrega DDA",
    "status": "Entrega_dda",
    "consent_changed": "Cambio HO",
}

# Sale columns shared by the report and the full survey record.
_SALE_COLUMNS = tuple(
    name
    for name in REPORT_HEADINGS
    if name not in ("delivered_on", "status", "consent_changed")
)
# Sentinel date for a vehicle that hasn't been handed over.
_NO_DATE = "1900-01-01"
# Values that the survey system expects on every record.
_SURVEY_CONSTANTS = {"language": "SPA", "fuel_type": "THERM"}
# Pre-filtering the tables pays off when a run affects at most this fraction of the vehicles.
_SMALL_RUN_FRACTION = 0.1


def _with_normalized_vin(rows: DataFrame) -> DataFrame:
    """Drop null VINs and normalize `vin`, keeping the raw value in `typed_vin` if it differs."""
    vin_columns = {"vin": clean_vin(), "typed_vin": nullif("vin", clean_vin())}
    return rows.filter(col("vin").isNotNull()).withColumns(vin_columns)


def _attach_emails_colocated(rows: DataFrame) -> DataFrame:
    """Return one row per distinct sale and `email` for each VIN flagged as `wanted`.

    `rows` is a union of sales and email lookup results.
    """
    grouped = rows.groupBy("vin", "typed_vin").agg(
        when(bool_or("wanted"), collect_set("sale")).alias("sales"),
        collect_addresses().alias("addresses"),
    )
    sales = grouped.select("vin", "addresses", inline("sales"))
    return sales.withColumn("email", explode("addresses.email")).drop("addresses")


def _attach_emails_skewed(rows: DataFrame) -> DataFrame:
    """Attach emails like `_attach_emails_colocated`, for VINs with too many rows for one task."""
    rows = rows.withColumn("vin", coalesce("typed_vin", "vin"))
    sales = rows.filter(col("sale").isNotNull()).select("vin", "sale.*").distinct()
    selected_sales = semi_join(sales, rows.filter("wanted"), "vin")
    addresses = spread_addresses(rows.filter(col("origin").isNotNull())).drop("origin")
    return balanced_join(selected_sales, addresses, "vin").withColumn(
        "vin", clean_vin()
    )


def _reportable_sales(
    tables: Tables,
    key_counts: SalesKeyCounts,
    *extra_columns: str,
    facts: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return one row per distinct sale and `email` for each reportable VIN.

    The output `vin` is the reported VIN. `only` optionally restricts the result to the given raw
    VINs. Each column of `facts` other than `vin` must have low cardinality, such as dates; its
    values are collected into a set per reported VIN and attached to each sale.
    """
    listed_sales = tables.vehicles.join(
        listed(tables.code_lists, "model"), "model_code", "left_semi"
    )
    qualifying = listed_sales.filter(is_reportable_sale())
    email_lookup = look_up_addresses(
        qualifying, tables, tables.excluded_vins, key_counts.people
    )
    sale_fields = (
        "handed_over_at",
        "service",
        "reason",
        "showroom_id",
        "policy_code",
        *extra_columns,
    )
    sales = listed_sales.select("vin", struct(*DOCUMENT, *sale_fields).alias("sale"))
    wanted_flag = lit(True).alias("wanted")
    sales = (
        sales.select("*", wanted_flag)
        if only is None
        else union_all(sales, only.select("vin", wanted_flag))
    )
    rows = _with_normalized_vin(union_all(sales, email_lookup.rows))
    counts = key_counts.vins
    if email_lookup.crowded is not None:
        counts = counts + count_rows([clean_vin()], email_lookup.crowded)
    partition_plan = PartitionPlan.of(["vin"], rows, counts=counts)
    if facts is None:
        return partition_plan.run(
            _attach_emails_colocated, _attach_emails_skewed, rows
        ).withColumn("vin", report_vin())

    fact_sets = {name: collect_set(name) for name in facts.drop("vin").columns}
    facts_agg = struct(*alias_columns(fact_sets)).alias("facts")

    def enrich_sales(
        attach_emails: Transform, join: Transform, rows: DataFrame, facts: DataFrame
    ) -> DataFrame:
        return join(
            attach_emails(rows), facts.groupBy("vin").agg(facts_agg), "vin", "left"
        )

    enriched = partition_plan.run(
        partial(enrich_sales, _attach_emails_colocated, join_gathered),
        partial(enrich_sales, _attach_emails_skewed, balanced_join),
        rows,
        facts,
    )
    # Vehicles not yet handed over are all reported under the blank VIN, so they share its facts.
    blank_vin_facts = facts.filter(col("vin") == BLANK).agg(facts_agg).scalar()
    return (
        enriched.withColumn("vin", report_vin())
        .withColumn(
            "facts", when(col("vin") == BLANK, blank_vin_facts).otherwise(col("facts"))
        )
        .select("*", "facts.*")
        .drop("facts")
    )


def _buyers_with_known_city(
    buyers: DataFrame, code_lists: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Return the document key and details of each buyer who lives in a known city."""
    buyer_columns = {
        "first_name": buyer_rules.greeting_name(),
        "surname": null_to_empty(buyer_rules.reported_surname()),
        "client_type": buyer_rules.client_type(),
        "consent_text": buyer_rules.consent_text(),
        **extra_columns,
    }
    matched_buyers = buyers.join(
        attributes.cities_with_department(code_lists), "city_code", "left_semi"
    )
    return matched_buyers.select(*DOCUMENT, *alias_columns(buyer_columns))


def _with_buyers(
    sales: DataFrame,
    buyers: DataFrame,
    key_counts: SalesKeyCounts,
    enrich: Transform,
    *columns: str,
) -> DataFrame:
    """Join sales to their buyers, apply `enrich`, and return the distinct rows of `columns`."""
    # One consent value covers all channels, so expand it only after deduplication.
    dedup_columns = [
        *(name for name in columns if name not in CONTACT_CONSENTS),
        "consent_text",
    ]

    def join_colocated(sales: DataFrame, buyers: DataFrame) -> DataFrame:
        buyer_struct = struct(*buyers.drop("doc_number").columns)
        grouped_buyers = buyers.groupBy("doc_number").agg(
            collect_set(buyer_struct).alias("buyers")
        )
        matching_buyers = F.filter(
            "buyers", lambda buyer: buyer["doc_type"] == col("doc_type")
        )
        joined = join_gathered(sales, grouped_buyers, "doc_number")
        sales_with_buyers = joined.select(
            *sales.drop("doc_type").columns, inline(matching_buyers)
        )
        return enrich(sales_with_buyers).select(dedup_columns).distinct()

    def join_skewed(sales: DataFrame, buyers: DataFrame) -> DataFrame:
        join_inputs = sales, materialize(
            buyers.distinct(), options=COMPRESSED_WRITE_OPTIONS
        )
        salting_plan = SaltingPlan.of(DOCUMENT, *join_inputs)
        return salting_plan.distinct(
            enrich(salting_plan.join(*join_inputs)).select(dedup_columns)
        )

    def drop_null_doc_numbers(*dfs: DataFrame) -> list[DataFrame]:
        return [df.filter(col("doc_number").isNotNull()) for df in dfs]

    # Partition by `doc_number` alone: rows differing only in `doc_type` can produce duplicates.
    partition_plan = PartitionPlan.of(
        ["doc_number"], sales, buyers, counts=key_counts.numbers
    )
    if partition_plan.crowded:
        # Both join paths read the sales, which are expensive to recompute.
        sales = materialize(sales, options=COMPRESSED_WRITE_OPTIONS)
    rows = partition_plan.run(
        join_colocated, join_skewed, *drop_null_doc_numbers(sales, buyers)
    )
    return rows.withColumns(
        dict.fromkeys(CONTACT_CONSENTS, col("consent_text"))
    ).select(*columns)


def _with_code_labels(sales: DataFrame, tables: Tables) -> DataFrame:
    """Add the labels for each sale's codes, filling missing values with defaults."""
    sales_with_policy = attributes.with_policy(sales, tables.code_lists)
    return (
        attributes.with_handover(sales_with_policy, tables.showrooms)
        .fillna("", ["dealer_code", "showroom_name", "reason", "policy"])
        .fillna({"handed_over_on": _NO_DATE})
    )


def _delivery_days(deliveries: DataFrame) -> DataFrame:
    """Return each confirmed `vin` with a `day` struct, non-null even if `delivered_on` is null."""
    return deliveries.dropna(subset="vin").select(
        "vin", struct("delivered_on").alias("day")
    )


def _build_report(
    sales: DataFrame, tables: Tables, key_counts: SalesKeyCounts, *extra_columns: str
) -> DataFrame:
    sales_with_dates = sales.select("*", inline_outer("day")).drop("day")
    buyers = _buyers_with_known_city(tables.buyers, tables.code_lists)
    enrich = partial(_with_code_labels, tables=tables)
    rows = _with_buyers(
        sales_with_dates,
        buyers,
        key_counts,
        enrich,
        *_SALE_COLUMNS,
        "delivered_on",
        *extra_columns,
    )
    return rows.withColumn(
        "delivered_on", null_to_empty(col("delivered_on").cast("string"))
    )


def vehicle_details(tables: Tables) -> DataFrame:
    """Return the distinct report rows for all vehicles, repeated per confirmed delivery date."""
    delivery_dates = _delivery_days(tables.deliveries)
    key_counts = count_sales_keys(tables, delivery_dates)
    return _build_report(
        _reportable_sales(tables, key_counts, facts=delivery_dates), tables, key_counts
    )


def _filter_to_affected_vins(affected_vins: DataFrame, tables: Tables) -> Tables:
    """Filter the tables to the rows for `affected_vins` and their buyers and contacts."""

    def filter_by_vin(table: DataFrame) -> DataFrame:
        return balanced_join(table, affected_vins, "vin", "left_semi")

    filtered_tables = map(filter_by_vin, (tables.vehicles, tables.company_deals))
    vehicles, deals = run_concurrently(tables.spark, materialize, filtered_tables)
    reported_vins = vehicles.select(report_vin().alias("vin"))
    end_buyers = deals.select(col("end_buyer_id").alias("buyer_id"))
    # A buyer matched by both joins is deduplicated later, like any other duplicate.
    buyers = union_all(
        semi_join(tables.buyers, vehicles, DOCUMENT),
        semi_join(tables.buyers, end_buyers, "buyer_id"),
    )
    return tables.replacing(
        vehicles=vehicles,
        company_deals=deals,
        buyers=materialize(
            buyers.drop("phone", "mobile"), options=COMPRESSED_WRITE_OPTIONS
        ),
        company_contacts=semi_join(tables.company_contacts, deals, "contact_id"),
        excluded_vins=filter_by_vin(tables.excluded_vins),
        deliveries=semi_join(tables.deliveries, reported_vins, "vin"),
    )


def build_change_report(
    affected_vins: DataFrame, tables: Tables, vin_count: int | None = None
) -> DataFrame:
    """Build the report rows for the VINs affected by a run, repeated per status.

    `affected_vins` must be materialized and have one row per VIN, with its `statuses` and
    `consent_changed`. These are joined on the reported VIN, which is blank until the vehicle is
    handed over. `vin_count` is the row count of `affected_vins`, if known.

    For a small run, every large table is pre-filtered to those VINs. As long as there are few
    enough for Spark to broadcast, historical data is only scanned and just the day's rows are
    shuffled. For a large run, pre-filtering would add a shuffle per table, so the VINs are
    filtered during the existing sales aggregation instead.
    """
    if vin_count is None:
        vin_count = affected_vins.count()
    is_small_run = vin_count <= _SMALL_RUN_FRACTION * tables.vehicles.count()
    if is_small_run:
        tables = _filter_to_affected_vins(affected_vins, tables)
    outcomes = affected_vins.select(
        "vin", struct("statuses", "consent_changed").alias("outcome")
    )
    delivery_dates = _delivery_days(tables.deliveries)
    facts = union_all(delivery_dates, outcomes)
    # A large run shuffles each VIN twice: raw with its outcome, and normalized to select its sales.
    vins = (
        affected_vins
        if is_small_run
        else affected_vins.select(explode(array("vin", clean_vin())).alias("vin"))
    )
    key_counts = count_sales_keys(tables, delivery_dates, vins)
    sales_with_status = (
        _reportable_sales(
            tables,
            key_counts,
            facts=facts,
            only=None if is_small_run else affected_vins,
        )
        .select("*", inline_outer("outcome"))
        .withColumn("status", explode_outer("statuses"))
        .withColumn(
            "consent_changed", when(col("consent_changed"), "Si").otherwise("No")
        )
        .drop("outcome", "statuses")
    )
    return _build_report(
        sales_with_status, tables, key_counts, "status", "consent_changed"
    )


def survey_records(tables: Tables) -> DataFrame:
    """Return the distinct full survey records: the shared sale columns plus survey-only fields."""
    phone_columns = ("landline", "mobile", "mobile_dial")
    buyer_columns = {
        **buyer_rules.classify_buyer(),
        **{name: col(name) for name in ("person_type", *phone_columns)},
        "is_business": buyer_rules.is_business(),
    }
    buyers = _buyers_with_known_city(
        attributes.with_phones(tables.buyers), tables.code_lists, **buyer_columns
    )
    fleet_flag_expr = fleet_flag(col("policy"), col("is_business"))

    def add_survey_columns(sales_with_buyers: DataFrame) -> DataFrame:
        sales = attributes.with_survey_model(
            _with_code_labels(sales_with_buyers, tables), tables.code_lists
        )
        return sales.withColumn("fleet_flag", fleet_flag_expr)

    columns = (
        *_SALE_COLUMNS,
        *(
            "doc_type",
            "person_type",
            "segment",
            "order_type",
            "staff_flag",
            *phone_columns,
        ),
        *("brand", "survey_model", "vehicle_type", "new_or_used", "fleet_flag"),
    )
    key_counts = count_sales_keys(tables)
    sales = _reportable_sales(tables, key_counts, "model_code")
    records = _with_buyers(sales, buyers, key_counts, add_survey_columns, *columns)
    return records.withColumns(
        {name: lit(value) for name, value in _SURVEY_CONSTANTS.items()}
    )
