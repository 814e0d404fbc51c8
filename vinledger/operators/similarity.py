"""Edit-distance similarity joins (distance 1 or 2) that avoid a full cross join.

Each string is split into equal segments. An edit affects one segment, so a string k edits
away still contains all but k of them, at nearly the same offsets. Each way of omitting k
segments yields a signature, used as a blocking key: only strings that share a signature
are compared. There are no false negatives, and because a signature covers most of the
string, a shared prefix or suffix alone does not produce candidate pairs.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, levenshtein, lit, when, xxhash64

from vinledger.functions.columns import explode_variants
from vinledger.operators.joins import balanced_join, semi_join
from vinledger.sources.scratch import materialize

_LENGTH_CHANGES = (-1, 0, 1)
# Up to this group size, pairwise comparison is cheaper than generating signatures.
_SMALL_GROUP_THRESHOLD = 32

_Pairs = Sequence[tuple[int, int]]


def _build_signatures(
    df: DataFrame,
    text_col: str,
    within: Sequence[str],
    pieces: int,
    gaps: _Pairs,
    length_deltas: _Pairs,
    target_lengths: DataFrame | None = None,
) -> DataFrame:
    """Return a signature per string, pair of omitted segments (`gaps`) and their length deltas."""
    text, size, gap1, gap2 = map(col, (text_col, "size", "gap1", "gap2"))
    delta1 = col("growth1")
    delta2 = col("growth2")

    def segment_offset(index: Column) -> Column:
        return (size * index / pieces).cast("int")

    gap1_end = segment_offset(gap1 + 1)
    prefix = F.left(text, segment_offset(gap1))
    middle = text.substr(gap1_end + delta1 + 1, segment_offset(gap2) - gap1_end)
    suffix = F.right(text, size - segment_offset(gap2 + 1))
    signature = xxhash64(*within, size, gap1, gap2, prefix, middle, suffix)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (
        df.select(*within, text)
        .distinct()
        # A small input expands into many signatures, so don't size partitions by input bytes.
        .repartition(num_partitions, xxhash64(text, *within))
        .select(
            "*",
            explode_variants(
                *({"growth1": d1, "growth2": d2} for d1, d2 in length_deltas)
            ),
        )
        .withColumn("size", length(text) - delta1 - delta2)
    )
    if target_lengths is not None:
        length_matches = semi_join(variants, target_lengths, [*within, "size"])
        variants = length_matches.repartition(num_partitions, xxhash64(text, *within))
    exploded_gaps = explode_variants(*({"gap1": i, "gap2": j} for i, j in gaps))
    return variants.select("*", exploded_gaps).select(
        *within, text, signature.alias("signature")
    )


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    pieces: int,
    within: Sequence[str] = (),
    by_length: bool = False,
    longer_first: bool = False,
) -> DataFrame:
    """Return distinct (`left.text`, `right.other_text`) pairs with edit `distance` <= `max_edits`.

    Rows must also match on the `within` columns. `pieces` is the number of segments: more
    segments mean more signatures but fewer false candidates. `left` generates several times
    as many signatures as `right`, so it should be the smaller side. `by_length` adds a semi
    join to prune left signatures for lengths absent from `right`, without changing the result.
    `longer_first` searches only for pairs where `text` is at least as long as `other_text`.
    """
    if max_edits == 1:
        gaps = [(segment, segment) for segment in range(pieces)]
        length_deltas = [(delta, 0) for delta in _LENGTH_CHANGES]
    elif max_edits == 2:
        gaps = list(combinations(range(pieces), 2))
        length_deltas = list(product(_LENGTH_CHANGES, _LENGTH_CHANGES))
    else:
        raise ValueError(f"max_edits must be 1 or 2, not {max_edits}")
    if longer_first:
        length_deltas = [deltas for deltas in length_deltas if sum(deltas) >= 0]
    right_lengths = (
        right.select(*within, length("other_text").alias("size")) if by_length else None
    )
    # Force a sort-merge join: Spark estimates the size of the signatures from the much smaller
    # input and might broadcast them.
    candidates = balanced_join(
        _build_signatures(
            left, "text", within, pieces, gaps, length_deltas, right_lengths
        ).hint("merge"),
        _build_signatures(right, "other_text", within, pieces, gaps, [(0, 0)]),
        [*within, "signature"],
    )
    text, other = col("text"), col("other_text")
    # levenshtein returns -1 when the distance exceeds the threshold.
    distance = when(text == other, 0).otherwise(levenshtein(text, other, max_edits))
    scored_pairs = candidates.select(*within, text, other, distance.alias("distance"))
    return scored_pairs.filter(col("distance") >= 0).distinct()


def similarity_self_join(
    df: DataFrame,
    max_edits: int,
    pieces: int,
    within: Sequence[str],
    by_length: bool = False,
) -> DataFrame:
    """Return the `similarity_join` of `df` with itself, including both orders and self-matches.

    Small groups are compared pairwise. Signatures are generated only for large groups, and
    only for one order of each pair.
    """
    text, other, distance = map(col, ("text", "other_text", "distance"))
    distinct_texts = df.select(*within, text).dropna().distinct()
    with_group_size = materialize(
        balanced_join(distinct_texts, distinct_texts.groupBy(*within).count(), within)
    )

    def get_join_sides(size_filter: Column) -> tuple[DataFrame, DataFrame]:
        side = with_group_size.filter(size_filter).drop("count")
        return side, side.withColumnRenamed("text", "other_text")

    small_groups = get_join_sides(col("count").between(2, _SMALL_GROUP_THRESHOLD))
    large_groups = get_join_sides(col("count") > _SMALL_GROUP_THRESHOLD)
    is_canonical_order = when(length(text) == length(other), text > other).otherwise(
        length(text) > length(other)
    )
    both_orders = {"text": text, "other_text": other}, {
        "text": other,
        "other_text": text,
    }
    return (
        balanced_join(*small_groups, within)
        .withColumn("distance", levenshtein(text, other, max_edits))
        .unionByName(
            similarity_join(
                *large_groups, max_edits, pieces, within, by_length, longer_first=True
            )
        )
        .filter(is_canonical_order & (distance > 0))
        .select(*within, explode_variants(*both_orders), distance)
        .union(with_group_size.select(*within, text, text, lit(0)))
    )
