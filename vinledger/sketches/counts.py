"""Distinct counts, overlaps, quantiles and frequent items from fixed-size sketches."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    when,
)

from vinledger.functions.columns import explode_variants
from vinledger.functions.dates import MICROS_PER_DAY, utc_midnight, utc_month
from vinledger.functions.feed import has_vin, mobile
from vinledger.functions.text import empty_to_null
from vinledger.monitoring.dealers import (
    DEALER_AND_MONTH,
    with_dealer_and_month,
    with_subtotals,
)
from vinledger.operators.frames import union_all

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
# 2^15 retained hashes: a standard error of 0.55% of the union in at most 512 KB.
_THETA_PRECISION = 15
# Pre-merge per-partition sketches into this many groups so that no single task reads them all.
_MERGE_GROUPS = 1_000
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
_MICROS_PER_HOUR = MICROS_PER_DAY // 24


def reach_summaries(feed_rows: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of VINs and phones per dealer and month."""
    return (
        with_dealer_and_month(feed_rows)
        .groupBy(*DEALER_AND_MONTH)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(empty_to_null("vin"), _HLL_PRECISION).alias("vin_sketch"),
            hll_sketch_agg(mobile(), _HLL_PRECISION).alias("phone_sketch"),
        )
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct VINs and phones, with subtotals, from any number of `reach_summaries`."""
    return with_subtotals(
        summaries,
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("vin_sketch")).alias("vins"),
        hll_sketch_estimate(hll_union_agg("phone_sketch")).alias("phones"),
    )


def estimate_load_delay_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate load delay quantiles per load month, in hours from the start of the delivery day."""
    delay_micros = unix_micros("loaded_at") - unix_micros(utc_midnight("delivered_on"))
    quantiles = percentile_approx(
        delay_micros / _MICROS_PER_HOUR, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deliveries.filter(col("delivered_on").isNotNull())
        .groupBy(utc_month("loaded_at").alias("load_month"))
        .agg(
            count("*").alias("confirmations"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_phones(feed_rows: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find phone numbers that appear in at least `1 / inverse_support` of the rows with a phone.

    A Misra-Gries summary with `2 * inverse_support` counters finds the candidates, with no
    false negatives. A second pass counts only the candidates, so their counts are exact.
    """
    phone = col("phone")
    row_count = col("estimated_rows")
    phones = feed_rows.select(mobile().alias("phone")).dropna()
    [candidates] = phones.freqItems(
        ["phone"], support=1 / (2 * inverse_support)
    ).first()
    # Group all non-candidates under null to get the total in the same pass.
    candidate = when(phone.isin(candidates), phone).alias("phone")
    return (
        phones.groupBy(candidate)
        .agg(count("*").alias("estimated_rows"))
        .select(
            inline(collect_list(struct(phone, row_count))),
            F.sum(row_count).alias("total_rows"),
        )
        .filter(phone.isNotNull() & (row_count * inverse_support >= col("total_rows")))
    )


def estimate_vin_overlaps(**sources: DataFrame) -> DataFrame:
    """Estimate distinct and shared VIN counts for each pair of sources using theta sketches."""
    sketches = (
        df.filter(has_vin())
        .select("vin", (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(theta_sketch_agg("vin", _THETA_PRECISION).alias(name))
        for name, df in sources.items()
    )
    union_aggs = (
        theta_union_agg(name, _THETA_PRECISION).alias(name) for name in sources
    )
    merged_sketches = union_all(*sketches).agg(*union_aggs)

    def estimate_overlap(left: str, right: str) -> dict[str, object]:
        left_vins = theta_sketch_estimate(left)
        right_vins = theta_sketch_estimate(right)
        shared_vins = theta_sketch_estimate(theta_intersection(left, right))
        return {
            "left_table": left,
            "right_table": right,
            "left_vins": left_vins,
            "right_vins": right_vins,
            "shared_vins": least(left_vins, right_vins, shared_vins),
        }

    return merged_sketches.select(
        explode_variants(
            *(estimate_overlap(*pair) for pair in combinations(sources, 2))
        )
    )
