"""Resolve the email addresses to which a vehicle's survey can be sent.

The buyer's own address takes priority. If it is blank, the lookup falls back to the contacts of
the VIN's company deals. If there is no deal, or one has no contact address, the deals' end
buyers are included too, and if those also fail, a placeholder is used. A buyer whose address
contains only separators skips the contact fallback.

Buyers, contacts and end buyers are all looked up in a single join, and the fallback chain is
then resolved by aggregating to one row per VIN.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    col,
    collect_set,
    count_if,
    explode,
    ifnull,
    inline,
    lit,
    struct,
    when,
)

from vinledger.functions.columns import (
    is_true,
    labels_where,
    alias_columns,
    explode_variants,
)
from vinledger.functions.contacts import PLACEHOLDER_EMAIL, document_key, sanitize_email
from vinledger.functions.text import is_blank
from vinledger.operators.frames import union_all
from vinledger.operators.gathering import (
    Counts,
    PartitionPlan,
    Transform,
    join_gathered,
    join_sliced,
)
from vinledger.operators.joins import balanced_join
from vinledger.sources.scratch import COMPRESSED_WRITE_OPTIONS, materialize
from vinledger.sources.tables import Tables

# A person's join key is the `origin` of their address plus a document or ID.
_PERSON_KEY_COLUMNS = ["origin", "key"]

PersonKey = dict[str, Column]


def _person_key(origin: str, key: Column) -> PersonKey:
    return {"origin": lit(origin), "key": key.cast("string")}


def buyer_key() -> PersonKey:
    """Build a buyer's join key from the row's document."""
    return _person_key("own", document_key())


def contact() -> PersonKey:
    """Build a company contact's join key from the row's `contact_id`."""
    return _person_key("contact", col("contact_id"))


def end_buyer(id_column: str) -> PersonKey:
    """Build the join key of an end buyer, who receives a vehicle through a company."""
    return _person_key("end_buyer", col(id_column))


def _build_person_lookups(vehicles: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the buyer, contact and end buyer keys to look up for each VIN."""
    lookup_keys = union_all(
        vehicles.select("vin", explode_variants(buyer_key())),
        deals.select("vin", explode_variants(contact(), end_buyer("end_buyer_id"))),
    )
    return lookup_keys.filter(col("vin").isNotNull())


def _build_email_directory(buyers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return every person's raw `email`, with one row for each of their join keys."""
    return union_all(
        buyers.select("email", explode_variants(buyer_key(), end_buyer("buyer_id"))),
        contacts.select("email", explode_variants(contact())),
    )


def _join_emails(
    join_fn: Transform, lookup_keys: DataFrame, emails: DataFrame
) -> DataFrame:
    """Return each VIN's lookup results: a nullable `email` and a `left_blank` flag."""
    joined = join_fn(
        lookup_keys.distinct(), emails.distinct(), _PERSON_KEY_COLUMNS, "left"
    ).drop("key")
    # Drop unmatched buyers, but keep unmatched contacts: they count as having no address.
    return joined.filter(col("left_blank").isNotNull() | (col("origin") == "contact"))


def _eligible_origins() -> Column:
    """Aggregate a VIN's lookup results into the origins selected by the fallback rules."""
    origin, email, left_blank = map(col, ("origin", "email", "left_blank"))

    def all_have_email(origin_name: str) -> Column:
        return is_true(bool_and(when(origin == origin_name, email.isNotNull())))

    missing_own_email = (origin == "own") & email.isNull()
    use_contacts = count_if(missing_own_email & left_blank) > 0
    skip_contacts = count_if(missing_own_email & ~left_blank) > 0
    use_end_buyers = skip_contacts | (use_contacts & ~all_have_email("contact"))
    origin_conditions = {
        "own": count_if((origin == "own") & email.isNotNull()) > 0,
        "contact": use_contacts,
        "end_buyer": use_end_buyers,
        "placeholder": use_end_buyers & ~all_have_email("end_buyer"),
    }
    return when(count_if(origin == "excluded") == 0, labels_where(origin_conditions))


@dataclass(frozen=True)
class AddressLookup:
    """Email lookup results (`rows`), with `vins` for estimating their row count per VIN.

    `crowded` holds the rows from skewed keys, if any, whose count can't be estimated from the
    source tables.
    """

    rows: DataFrame
    vins: DataFrame
    crowded: DataFrame | None


def look_up_addresses(
    vehicles: DataFrame,
    tables: Tables,
    excluded_vins: DataFrame | None = None,
    key_counts: Counts | None = None,
) -> AddressLookup:
    """Look up the emails of everyone linked to each vehicle; add marker rows for `excluded_vins`.

    Both sides are deduplicated before the join, so duplicates never fan out. `key_counts`
    optionally supplies their precomputed row counts per person key.
    """
    deals = tables.company_deals
    has_key = col("key").isNotNull()
    lookup_keys = _build_person_lookups(vehicles, deals).filter(has_key)
    directory = _build_email_directory(tables.buyers, tables.company_contacts).filter(
        has_key
    )
    emails = directory.select(
        *_PERSON_KEY_COLUMNS,
        sanitize_email().alias("email"),
        is_blank("email").alias("left_blank")
    )
    partition_plan = PartitionPlan.of(
        _PERSON_KEY_COLUMNS, lookup_keys, emails, counts=key_counts
    )
    joined = _join_emails(
        join_gathered, *map(partition_plan.gathered_rows, (lookup_keys, emails))
    )

    without_contact = deals.filter(col("vin").isNotNull() & col("contact_id").isNull())
    extra_dfs = [without_contact.select("vin", lit("contact").alias("origin"))]
    if excluded_vins is not None:
        extra_dfs.append(excluded_vins.select("vin", lit("excluded").alias("origin")))
    skewed = None
    if partition_plan.crowded:
        # A document shared by many buyers fans a single lookup out into as many rows, so
        # these results are included in the per-VIN counts too.
        skew_join = _join_emails(
            join_sliced, *map(partition_plan.crowded_rows, (lookup_keys, emails))
        )
        skewed = materialize(skew_join, options=COMPRESSED_WRITE_OPTIONS)
        extra_dfs.append(skewed)
    return AddressLookup(
        union_all(joined, *extra_dfs),
        union_all(lookup_keys, *extra_dfs).select("vin"),
        skewed,
    )


def _candidate_address() -> dict[str, Column]:
    """Return the address columns that a lookup result contributes if its origin is eligible."""
    email = col("email")
    return {
        "email": ifnull(email, lit(PLACEHOLDER_EMAIL)),
        "origin": when(email.isNull(), "placeholder").otherwise(col("origin")),
    }


def collect_addresses() -> Column:
    """Aggregate a VIN's lookup results into an array of eligible (`email`, `origin`) structs."""
    candidates = collect_set(
        when(col("origin").isNotNull(), struct(*alias_columns(_candidate_address())))
    )
    return F.filter(
        candidates,
        lambda address: array_contains(_eligible_origins(), address["origin"]),
    )


def spread_addresses(answers: DataFrame) -> DataFrame:
    """Return eligible addresses as rows, for skewed VINs too large to collect in one task."""
    answers = answers.select("vin", "origin", "email", "left_blank").distinct()
    # Aggregate per VIN so that skew only occurs on the side of the join that can be split.
    origins = answers.groupBy("vin").agg(explode(_eligible_origins()).alias("origin"))
    # The generator blocks predicate pushdown, so both sides still reuse the `answers` subplan.
    candidates = answers.select("vin", explode_variants(_candidate_address()))
    return balanced_join(candidates, origins, ["vin", "origin"]).select(
        "vin", "email", "origin"
    )


def address_candidates(
    vehicles: DataFrame, tables: Tables, excluded_vins: DataFrame | None = None
) -> DataFrame:
    """Return the `vin`, `email` and `origin` of every vehicle that has a buyer.

    The result omits `excluded_vins` and may contain duplicates.
    """

    def aggregate_addresses(df: DataFrame) -> DataFrame:
        addresses_by_vin = df.groupBy("vin").agg(collect_addresses().alias("addresses"))
        return addresses_by_vin.select("vin", inline("addresses"))

    lookup = look_up_addresses(vehicles, tables, excluded_vins)
    return PartitionPlan.of(["vin"], lookup.vins).run(
        aggregate_addresses, spread_addresses, lookup.rows
    )
