"""Suggest confirmations for VINs that are pending only because of a typo."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, lit

from vinledger.functions.contacts import normalize_vin
from vinledger.functions.feed import is_pending
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join
from vinledger.operators.similarity import similarity_join
from vinledger.sources.scratch import materialize

_VIN_LENGTH = 17
# Two-character segments: at most 36 * 36 distinct normalized VINs can share a signature.
_VIN_SEGMENTS = 9


def fuzzy_match_confirmations(
    feed_rows: DataFrame, ledger: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Match each unconfirmed VIN to every confirmed VIN within edit distance 1.

    Case and non-alphanumeric characters are ignored.
    """
    occurrences = union_all(
        feed_rows.select("vin"),
        ledger.filter(is_pending()).select("vin"),
        deliveries.select("vin", lit(True).alias("confirmation")),
    )
    normalized = occurrences.groupBy("vin").agg(
        normalize_vin(col("vin")).alias("text"),
        (count("confirmation") > 0).alias("confirmed"),
    )
    vins = materialize(normalized).filter(
        length("text").between(_VIN_LENGTH - 1, _VIN_LENGTH + 1)
    )
    pending = vins.filter(~col("confirmed")).select("vin", "text")
    confirmed = (
        vins.filter("confirmed")
        .select("vin", "text")
        .toDF("confirmed_vin", "other_text")
    )
    text_pairs = similarity_join(pending, confirmed, max_edits=1, pieces=_VIN_SEGMENTS)
    matches = balanced_join(
        balanced_join(text_pairs, pending, "text"), confirmed, "other_text"
    )
    return matches.select("vin", "confirmed_vin", "distance")
