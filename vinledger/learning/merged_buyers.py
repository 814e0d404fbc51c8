"""Merge each buyer's registrations into a single golden record for surveys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, struct, when

from vinledger.functions import buyers as rules
from vinledger.functions.columns import alias_columns, explode_variants
from vinledger.learning import linkage
from vinledger.learning.match_model import count_patterns, fit_match_model
from vinledger.matching.buyers import cluster_buyers
from vinledger.operators.frames import union_all
from vinledger.sources.scratch import (
    COMPRESSED_WRITE_OPTIONS,
    materialize,
    scratch_scope,
)
from vinledger.sources.store import Store

# Fields in the same group are always taken together from one registration.
_FIELD_GROUPS = {
    "document": ("doc_number", "doc_type"),
    "name": ("first_name", "surname"),
    "email": ("email",),
    "mobile": ("mobile",),
    "landline": ("landline",),
    "city": ("city_code",),
    "kind": ("person_type",),
}
_FIELDS = (*(field for fields in _FIELD_GROUPS.values() for field in fields), "consent")
_CLUSTER_COLUMNS = ("cluster_id", "cluster_size")


def _clean_field_values() -> dict[str, Column]:
    """Return expressions that move misplaced values to the right field and null invalid ones."""

    def find_phone_by_length(length: int) -> Column:
        return get(F.filter("numbers", lambda number: F.length(number) == length), 0)

    def null_if_invalid(field: str, *valid_codes: int) -> Column:
        return when(col(field).isin(*valid_codes), col(field))

    return {
        "doc_type": when(col("doc_number").isNotNull(), col("doc_type")),
        "email": col("address"),
        "mobile": find_phone_by_length(rules.MOBILE_DIGITS),
        "landline": find_phone_by_length(rules.LANDLINE_DIGITS),
        "person_type": null_if_invalid(
            "person_type", rules.NATURAL_PERSON, rules.LEGAL_PERSON
        ),
        "consent": null_if_invalid(
            "consent", rules.REFUSES_CONTACT, rules.ALLOWS_CONTACT
        ),
    }


def _apply_survivorship_rules(registrations: DataFrame) -> DataFrame:
    """Return one row per cluster, ranking values by frequency, then completeness, then recency."""

    def build_candidate(group: str) -> dict[str, object]:
        fields = _FIELD_GROUPS[group]
        return {
            "part": group,
            "valid": col("given" if group == "name" else fields[0]).isNotNull(),
            "complete": col(fields[-1]).isNotNull(),
            **{field: col(field) for field in fields},
        }

    def select_best(group: str) -> Column:
        sort_key = struct("votes", "complete", "newest", *_FIELD_GROUPS[group])
        return F.max(when(col("part") == group, sort_key))

    recency = struct("saved_at", "buyer_id").alias("recency")
    consent = F.min("consent").alias("consent")
    best_values = {
        field: select_best(group)[field]
        for group, fields in _FIELD_GROUPS.items()
        for field in fields
    }
    return (
        registrations.select(
            *_CLUSTER_COLUMNS,
            recency,
            "consent",
            explode_variants(*map(build_candidate, _FIELD_GROUPS)),
        )
        .groupBy(*_CLUSTER_COLUMNS, "part", "complete", *best_values)
        .agg(
            count_if("valid").alias("votes"), F.max("recency").alias("newest"), consent
        )
        .groupBy(*_CLUSTER_COLUMNS)
        .agg(*alias_columns(best_values), consent)
    )


def build_golden_records(clustered: DataFrame) -> DataFrame:
    """Build one record per cluster from materialized, normalized buyers with a `saved_at` column.

    Each field group takes its most frequent value, with ties broken by completeness and recency.
    A real first name takes precedence over a placeholder, and any opt-out overrides consent.
    A contact is excluded only if many distinct clusters share it; repeats within one don't count.
    """
    with_contacts = linkage.with_distinctive_contacts(clustered, holder="cluster_id")
    cleaned = with_contacts.withColumns(_clean_field_values())
    is_singleton = col("cluster_size") == 1
    return union_all(
        cleaned.filter(is_singleton),
        _apply_survivorship_rules(cleaned.filter(~is_singleton)),
    ).select(
        col("cluster_id").alias("buyer_id"),
        col("cluster_size").alias("registrations"),
        *_FIELDS,
        rules.client_type().alias("client_type"),
        rules.consent_text().alias("consent_text"),
    )


@scratch_scope()
def merge_buyers(buyers: DataFrame, saves: DataFrame, store: Store) -> DataFrame:
    """Fit the match model and deduplicate buyers; `saves` provides registration timestamps.

    `merged_buyers` is published together with `buyer_clusters`, which maps every
    registration to its golden record, and with the weights in `buyer_match_model`.
    """
    normalized = linkage.normalize_buyers(buyers)
    shared = linkage.find_shared_identifiers(normalized)
    attributes = linkage.build_match_attributes(buyers, shared)
    num_registrations = normalized.count()
    pairs = union_all(
        linkage.generate_candidate_pairs(attributes, shared).withColumn(
            "candidate", lit(True)
        ),
        linkage.sample_random_pairs(attributes, num_registrations).withColumn(
            "candidate", lit(False)
        ),
    )
    comparisons = materialize(linkage.compare_pairs(pairs, attributes))
    candidates = comparisons.filter("candidate")
    random_pairs = comparisons.filter(~col("candidate"))
    model = fit_match_model(
        count_patterns(candidates), count_patterns(random_pairs), num_registrations
    )
    registrations = normalized.drop("family", "email", "phone", "mobile")
    clustered = cluster_buyers(registrations, candidates.filter(model.is_match()))
    latest_saves = saves.groupBy("buyer_id").agg(
        F.max("registered_at").alias("saved_at")
    )
    # Both lookups use `buyer_id` as the join key, so the registrations are shuffled only once.
    clustered = materialize(
        clustered.join(latest_saves, "buyer_id", "left"),
        options=COMPRESSED_WRITE_OPTIONS,
    )
    golden_records = build_golden_records(clustered)
    commit = store.replace_all(
        "merged_buyers",
        merged_buyers=golden_records,
        buyer_clusters=clustered.select("buyer_id", *_CLUSTER_COLUMNS),
        buyer_match_model=model.as_table(store.spark),
    )
    return store.read("merged_buyers", golden_records.schema, commit)
