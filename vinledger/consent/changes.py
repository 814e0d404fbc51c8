"""Apply the rule that enables survey consent and sample its changes for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from vinledger.functions.feed import dealer, has_consent_gap, survey_consent
from vinledger.operators.joins import flag_matching
from vinledger.operators.ordering import number_rows

# Number of leading hash bits used to split each dealer's rows into 16,384 blocks.
_BLOCK_BITS = 14


def get_changed_vins(feed_df: DataFrame) -> DataFrame:
    """Return the distinct VINs for which the rule enables survey consent on at least one row."""
    return feed_df.filter(has_consent_gap()).select("vin").dropna().distinct()


def apply_consent_rule(feed_df: DataFrame, changed_vins_df: DataFrame) -> DataFrame:
    """Return each row's resulting `survey_ok` with row-level and VIN-level change flags."""
    updated_df = feed_df.select(
        "row_id",
        "vin",
        survey_consent().alias("survey_ok"),
        has_consent_gap().alias("changed"),
    )
    vin_changed = (col("changed") | col("listed")).alias("vin_changed")
    return flag_matching(updated_df, changed_vins_df, "vin", "listed").select(
        *updated_df.columns, vin_changed
    )


def draw_audit_sample(
    feed_df: DataFrame, seed: int = 0, rate_denominator: int = 10
) -> DataFrame:
    """Draw a stratified sample of 1/`rate_denominator` of each dealer's changed rows, rounded up.

    Rows are ranked by a hash of the seed and row ID, and the lowest hashes are selected.
    The sample is therefore deterministic regardless of row order or task retries.
    """
    sample_hash = xxhash64(lit(seed).cast("bigint"), "row_id")
    hashed_df = feed_df.filter(has_consent_gap()).select(
        dealer().alias("dealer"), "row_id", "vin", sample_hash.alias("ticket")
    )
    block = shiftright("ticket", 64 - _BLOCK_BITS)
    return (
        number_rows(hashed_df, "dealer", block, ["ticket", "row_id"])
        .withColumnsRenamed({"position": "draw_no", "group_size": "eligible_rows"})
        .filter((col("draw_no") - 1) * rate_denominator < col("eligible_rows"))
        .select("dealer", "draw_no", "row_id", "vin", "eligible_rows")
    )
