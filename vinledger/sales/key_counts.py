"""Size the report's three shuffles (by person, VIN and document) from one scan of each table.

The counts only affect how rows are partitioned. They mirror the rows that `addresses` and
`report` shuffle, so a filter that is relaxed there must be relaxed here too.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from vinledger.functions.columns import all_of
from vinledger.functions.contacts import document_key
from vinledger.functions.vehicles import is_reportable_sale, clean_vin
from vinledger.operators.gathering import Counts, CountSpec, count_keys, tally
from vinledger.sales.addresses import PersonKey, contact, end_buyer, buyer_key
from vinledger.sources.tables import Tables, listed


@dataclass(frozen=True)
class SalesKeyCounts:
    """Shuffle row counts by person key (`people`), VIN (`vins`) and document number (`numbers`)."""

    people: Counts
    vins: Counts
    numbers: Counts


def _person_count_spec(person_key: PersonKey, *conditions: Column) -> CountSpec:
    origin = person_key["origin"]
    key = person_key["key"]
    return tally("people", [origin, key], all_of([key.isNotNull(), *conditions]))


def count_sales_keys(tables: Tables, *extra_dfs: DataFrame) -> SalesKeyCounts:
    """Count the keys of the sales tables, and the VINs of any `extra_dfs` shuffled with them."""
    models = listed(tables.code_lists, "model").select(
        "model_code", lit(True).alias("listed")
    )
    has_vin = col("vin").isNotNull()
    is_sale = has_vin & col("listed")
    needs_buyer_lookup = is_sale & is_reportable_sale() & document_key().isNotNull()
    needs_end_buyer_lookup = has_vin & col("end_buyer_id").isNotNull()
    doc_number_spec = tally("numbers", ["doc_number"], col("doc_number").isNotNull())

    # The per-VIN counts assume one result row for each address lookup.
    vehicle_specs = (
        _person_count_spec(buyer_key(), needs_buyer_lookup),
        tally("vins", [clean_vin()], is_sale, needs_buyer_lookup),
        doc_number_spec,
    )
    deal_specs = (
        _person_count_spec(contact(), has_vin),
        _person_count_spec(end_buyer("end_buyer_id"), has_vin),
        tally("vins", [clean_vin()], has_vin, needs_end_buyer_lookup),
    )
    fact_counts = count_keys(
        (tables.vehicles.join(models, "model_code", "left"), vehicle_specs),
        (tables.company_deals, deal_specs),
    )
    lookup_counts = count_keys(
        (
            tables.buyers,
            [
                _person_count_spec(buyer_key()),
                _person_count_spec(end_buyer("buyer_id")),
                doc_number_spec,
            ],
        ),
        (tables.company_contacts, [_person_count_spec(contact())]),
        (tables.excluded_vins, [tally("vins", [clean_vin()], has_vin)]),
        *((df, [tally("vins", ["vin"], has_vin)]) for df in extra_dfs),
    )
    return SalesKeyCounts(
        **{name: fact_counts[name] + lookup_counts[name] for name in fact_counts}
    )
