"""Record linkage: generate candidate pairs of registrations and compare them field by field."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    length,
    levenshtein,
    lit,
    nullif,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from vinledger.functions.buyers import LANDLINE_DIGITS
from vinledger.functions.contacts import (
    PLACEHOLDER_LETTERS,
    email_key,
    extract_name_letters,
)
from vinledger.functions.text import extract_digits, empty_to_null
from vinledger.learning.match_model import CLOSE, DIFFERENT, EQUAL, UNKNOWN
from vinledger.matching.buyers import (
    MAX_BUYERS_PER_IDENTIFIER,
    is_distinctive_name,
    find_similar_names,
)
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join, anti_join
from vinledger.sources.scratch import COMPRESSED_WRITE_OPTIONS, materialize

_MATCH_ATTRIBUTES = (
    "given",
    "family",
    "doc_number",
    "doc_type",
    "address",
    "numbers",
    "city_code",
)


def _normalize_contacts() -> Column:
    """Return an array of the normalized email, phone and mobile, with null for invalid values."""

    def normalize_phone(col_name: str) -> Column:
        return when(
            length(extract_digits(col_name)) >= LANDLINE_DIGITS,
            extract_digits(col_name),
        )

    return array(email_key(), normalize_phone("phone"), normalize_phone("mobile"))


def _full_name() -> Column:
    return concat_ws("", "given", "family").alias("text")


def normalize_buyers(buyers: DataFrame) -> DataFrame:
    """Add normalized `given`, `family` and `contacts` columns and materialize the result."""

    def normalize_name(col_name: str) -> Column:
        return nullif(
            empty_to_null(extract_name_letters(col(col_name))), lit(PLACEHOLDER_LETTERS)
        )

    names = {"given": normalize_name("first_name"), "family": normalize_name("surname")}
    normalized = buyers.withColumns({**names, "contacts": _normalize_contacts()})
    return materialize(normalized, options=COMPRESSED_WRITE_OPTIONS)


def _distinct_contacts() -> Column:
    return array_distinct(array_compact("contacts"))


def _prefilter_frequent_identifiers(
    threshold: int, identifiers: DataFrame
) -> DataFrame:
    """Return a superset of the rows whose `shared` identifier occurs more than `threshold` times.

    Only hashes are counted, so collisions can cause false positives but never false negatives.
    """
    hashed = identifiers.withColumn("hash", xxhash64("shared"))
    frequent_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > threshold).select("hash")
    )
    return hashed.join(materialize(frequent_hashes), "hash", "left_semi").drop("hash")


@dataclass(frozen=True)
class SharedIdentifiers:
    """Contacts and document numbers (prefixed with '#') shared by multiple registrations.

    `holders` has one row per `buyer_id` and `shared` identifier, with the full name in `text`.
    `similar` has each identifier's pairs of distinctive names within edit distance 2, in both
    orders. Both derive from `typed`, the output of `normalize_buyers`. All three are materialized.
    """

    typed: DataFrame
    holders: DataFrame
    similar: DataFrame


def find_shared_identifiers(normalized: DataFrame) -> SharedIdentifiers:
    """Find shared identifiers once, for both generic contact detection and candidate generation."""
    full_name = col("text")
    identifiers = array_append(_distinct_contacts(), concat(lit("#"), "doc_number"))
    # Identify unnamed registrations by document number; without one, each counts separately.
    fallback_key = coalesce(
        concat(lit("#"), "doc_number"), col("buyer_id").cast("string")
    )
    buyer_identifiers = (
        normalized.select(
            "buyer_id", "doc_number", _full_name(), identifiers.alias("identifiers")
        )
        .select("*", posexplode("identifiers").alias("place", "shared"))
        .filter(col("shared").isNotNull())
        .select(
            *("buyer_id", full_name, "shared"),
            when(full_name == "", fallback_key).alias("nameless"),
            (col("place") < size("identifiers") - 1).alias("is_contact"),
        )
    )
    holders = materialize(
        _prefilter_frequent_identifiers(1, buyer_identifiers),
        options=COMPRESSED_WRITE_OPTIONS,
    )
    similar_names = find_similar_names(
        holders.filter(is_distinctive_name(full_name)), ["shared"], by_length=True
    )
    return SharedIdentifiers(
        normalized, holders, materialize(similar_names.filter(col("distance") > 0))
    )


def _find_common_contacts(contacts: DataFrame, holder: str) -> DataFrame:
    """Find and materialize the `shared` contacts with too many distinct `holder` values."""
    holder_counts = contacts.groupBy("shared").agg(
        count_distinct(holder).alias("holders")
    )
    return materialize(
        holder_counts.filter(col("holders") > MAX_BUYERS_PER_IDENTIFIER).select(
            "shared"
        )
    )


def _find_generic_contacts(shared: SharedIdentifiers) -> DataFrame:
    """Find the contacts shared by many dissimilar names, counting each name once.

    A name within edit distance 2 of a more frequent one is a spelling variant and isn't counted.
    """
    full_name = col("text")
    holder = coalesce("nameless", full_name).alias("holder")
    name_counts = (
        shared.holders.filter("is_contact").groupBy("shared", full_name, holder).count()
    )
    common_contact_names = materialize(
        balanced_join(
            name_counts, _find_common_contacts(name_counts, "holder"), "shared"
        )
    )

    distinctive_names = common_contact_names.filter(is_distinctive_name(full_name))
    other_names = distinctive_names.select("shared", full_name, "count").toDF(
        "shared", "other_text", "other_count"
    )
    similar_pairs = balanced_join(shared.similar, distinctive_names, ["shared", "text"])
    count = col("count")
    other_count = col("other_count")
    spelling_variants = balanced_join(
        similar_pairs, other_names, ["shared", "other_text"]
    ).filter(
        (count < other_count)
        | ((count == other_count) & (full_name > col("other_text")))
    )
    return _find_common_contacts(
        anti_join(common_contact_names, spelling_variants, ["shared", "holder"]),
        "holder",
    )


def _remove_common_contacts(buyers: DataFrame, common_contacts: DataFrame) -> DataFrame:
    """Populate `address` and `numbers` from `contacts`, excluding `common_contacts`.

    `common_contacts` is materialized, so Spark can broadcast it when it is small and avoid
    shuffling the buyers.
    """
    contact_columns = ("address", "first_number", "second_number")
    output_columns = dict.fromkeys([*buyers.columns, "address", "numbers"])
    flagged = common_contacts.withColumn("common", lit(True))
    for index, col_name in enumerate(contact_columns):
        keyed_buyers = buyers.withColumn("shared", col("contacts")[index])
        buyers = (
            balanced_join(keyed_buyers, flagged, "shared", "left")
            .withColumn(col_name, when(col("common").isNull(), col("shared")))
            .drop("shared", "common")
        )
    phone_numbers = nullif(array_compact(array(*contact_columns[1:])), array())
    return buyers.withColumn("numbers", phone_numbers).select(*output_columns)


def with_distinctive_contacts(buyers: DataFrame, holder: str) -> DataFrame:
    """Populate `address` and `numbers`, excluding contacts with many distinct `holder` values."""
    contacts = buyers.select(holder, explode(_distinct_contacts()).alias("shared"))
    return _remove_common_contacts(
        buyers,
        _find_common_contacts(
            _prefilter_frequent_identifiers(MAX_BUYERS_PER_IDENTIFIER, contacts), holder
        ),
    )


def build_match_attributes(
    buyers: DataFrame, shared: SharedIdentifiers | None = None
) -> DataFrame:
    """Build the attributes used to compare registrations; pass `shared` if already computed.

    All `contacts` are used for candidate generation. Those shared by many dissimilar names are
    not evidence of a match, so they are excluded from `address` and `numbers`.
    """
    shared = shared or find_shared_identifiers(normalize_buyers(buyers))
    return _remove_common_contacts(shared.typed, _find_generic_contacts(shared))


def generate_candidate_pairs(
    attributes: DataFrame, shared: SharedIdentifiers | None = None
) -> DataFrame:
    """Generate candidate pairs (`a` < `b`) by blocking on document numbers and contacts.

    Within a block, each registration is paired with the lowest ID that has the same name. These
    representatives are paired with the block's lowest ID, and with each other when their names
    are within edit distance 2. This avoids a quadratic number of pairs even if a third of all
    registrations share a document.
    """
    a, b = col("a"), col("b")
    shared = shared or find_shared_identifiers(attributes)
    representatives = materialize(
        shared.holders.groupBy("shared", "text").agg(F.min("buyer_id").alias("a"))
    )
    same_name_pairs = balanced_join(shared.holders, representatives, ["shared", "text"])
    block_min_ids = representatives.groupBy("shared").agg(
        F.min(a).alias("first_holder")
    )

    other_representatives = representatives.toDF("shared", "other_text", "b")
    similar_pairs = balanced_join(shared.similar, representatives, ["shared", "text"])
    pairs = union_all(
        same_name_pairs.select(a, "buyer_id").toDF("a", "b"),
        balanced_join(representatives, block_min_ids, "shared")
        .select("first_holder", a)
        .toDF("a", "b"),
        balanced_join(
            similar_pairs, other_representatives, ["shared", "other_text"]
        ).select(a, b),
    )
    return pairs.filter(a < b).distinct()


def sample_random_pairs(attributes: DataFrame, num_registrations: int) -> DataFrame:
    """Sample presumed non-matches by pairing the lowest and highest ID in each hash bucket."""
    buckets = attributes.groupBy(
        pmod(xxhash64("buyer_id"), lit(num_registrations // 2 + 1))
    )
    pairs = buckets.agg(F.min("buyer_id").alias("a"), F.max("buyer_id").alias("b"))
    return pairs.filter(col("a") < col("b")).select("a", "b")


def _agreement_levels(left: Column, right: Column) -> dict[str, Column]:
    """Return the agreement level of two attribute structs for each comparison field."""

    def compare_field(
        field: str, fuzzy: bool = False, is_equal: Column | None = None
    ) -> Column:
        left_value = left[field]
        right_value = right[field]
        level = when(left_value.isNull() | right_value.isNull(), UNKNOWN)
        level = level.when(
            left_value == right_value if is_equal is None else is_equal, EQUAL
        )
        if fuzzy:
            level = level.when(levenshtein(left_value, right_value, 1) >= 0, CLOSE)
        return level.otherwise(DIFFERENT)

    same_number, same_type = (
        left[field] == right[field] for field in ("doc_number", "doc_type")
    )
    return {
        "given": compare_field("given", fuzzy=True),
        "family": compare_field("family", fuzzy=True),
        "document": compare_field(
            "doc_number", fuzzy=True, is_equal=same_number & same_type
        ),
        "address": compare_field("address"),
        "numbers": compare_field(
            "numbers", is_equal=arrays_overlap(left["numbers"], right["numbers"])
        ),
        "city": compare_field("city_code"),
    }


def compare_pairs(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add an agreement level column for each field in `match_model.COMPARISON_FIELDS`."""
    for side in ("a", "b"):
        side_attributes = attributes.select(
            "buyer_id", struct(*_MATCH_ATTRIBUTES)
        ).toDF(side, f"{side}_traits")
        pairs = balanced_join(pairs, side_attributes, side)
    levels = _agreement_levels(col("a_traits"), col("b_traits"))
    return pairs.withColumns(levels).drop("a_traits", "b_traits")
