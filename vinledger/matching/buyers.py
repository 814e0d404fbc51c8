"""Rule-based entity resolution: find registrations that belong to the same buyer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    length,
    lit,
    posexplode,
)

from vinledger.functions.buyers import LANDLINE_DIGITS
from vinledger.functions.contacts import (
    PLACEHOLDER_LETTERS,
    document_key,
    email_key,
    mobile_key,
    extract_name_letters,
)
from vinledger.functions.text import extract_digits
from vinledger.operators.graph import connected_components
from vinledger.operators.joins import balanced_join, keep_duplicates
from vinledger.operators.similarity import similarity_self_join
from vinledger.sources.scratch import materialize

# Identifiers on more registrations than this are placeholders or dealers', so imply no match.
MAX_BUYERS_PER_IDENTIFIER = 20
# Shorter names are too likely to be within two edits of each other by chance.
_MIN_NAME_LETTERS = 8


def is_distinctive_name(name: Column) -> Column:
    """Check that a name is long enough for fuzzy matching and is not a placeholder."""
    return (length(name) >= _MIN_NAME_LETTERS) & ~name.startswith(PLACEHOLDER_LETTERS)


def find_similar_names(
    names: DataFrame, blocking_keys: Sequence[str], by_length: bool = False
) -> DataFrame:
    """Find `text` pairs at most two edits apart, including both orderings and self-pairs."""
    return similarity_self_join(
        names, max_edits=2, pieces=6, within=blocking_keys, by_length=by_length
    )


def find_duplicate_pairs(buyers: DataFrame) -> DataFrame:
    """Find all buyer pairs with the same city and landline and names at most two edits apart."""
    blocking_keys = ["city_code", "landline"]
    full_name = extract_name_letters(concat_ws("", "first_name", "surname"))
    with_landline = buyers.withColumn("landline", extract_digits("phone")).filter(
        length("landline") >= LANDLINE_DIGITS
    )
    candidates = keep_duplicates(with_landline, blocking_keys).select(
        "buyer_id", *blocking_keys, full_name.alias("text")
    )
    text = col("text")
    other_text = col("other_text")
    names = materialize(candidates).filter(is_distinctive_name(text))
    others = names.withColumnsRenamed(
        {"text": "other_text", "buyer_id": "other_buyer_id"}
    )

    ids = (col("buyer_id"), col("other_buyer_id"))
    pairs = find_similar_names(names, blocking_keys).filter(text <= other_text)
    return (
        balanced_join(
            balanced_join(pairs, names, [*blocking_keys, "text"]),
            others,
            [*blocking_keys, "other_text"],
        )
        .filter((text < other_text) | (ids[0] < ids[1]))
        .select(
            least(*ids).alias("buyer_id"),
            greatest(*ids).alias("other_buyer_id"),
            "distance",
        )
    )


def cluster_buyers(buyers: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `cluster_id` and `cluster_size` from `edges` (a, b); unlinked buyers are singletons."""
    components = connected_components(edges).withColumnRenamed("node", "buyer_id")
    return buyers.join(components, "buyer_id", "left").select(
        *buyers.columns,
        coalesce("component", "buyer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def cluster_by_identity(
    buyers: DataFrame, max_buyers: int = MAX_BUYERS_PER_IDENTIFIER
) -> DataFrame:
    """Cluster registrations transitively by shared document, email address or mobile number.

    Identifiers shared by more than `max_buyers` registrations are ignored as placeholders.
    """
    join_keys = ["kind", "identifier"]
    identifiers = posexplode(array(document_key(), email_key(), mobile_key()))
    buyer_identifiers = buyers.select(
        col("buyer_id").alias("a"), identifiers.alias(*join_keys)
    ).dropna()
    representatives = (
        buyer_identifiers.groupBy(*join_keys)
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_buyers))
    )
    # Linking each buyer to the group's smallest id connects them without generating all pairs.
    edges = balanced_join(buyer_identifiers, representatives, join_keys)
    return cluster_buyers(buyers.select("buyer_id"), edges)
