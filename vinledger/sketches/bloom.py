"""A distributed Bloom filter of VINs, stored as a table so it can scale beyond one machine.

It is a split-block filter: a VIN hashes to one row of four 64-bit words and sets two
bits in each. It is built with an aggregation and probed with a join. At 16 VINs per row it
uses about 2.5 bytes per VIN and has a false positive rate of about 0.15%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from vinledger.functions.columns import all_of, is_true
from vinledger.operators.joins import balanced_join

_VINS_PER_BLOCK = 16
_WORDS = tuple(f"word{index}" for index in range(4))

FILTER_SCHEMA = ", ".join(f"{name} BIGINT" for name in ("blocks", "block", *_WORDS))


def _with_block_hashes(vins: DataFrame, num_blocks: int) -> DataFrame:
    block_index = pmod(xxhash64("vin"), lit(num_blocks))
    return vins.withColumns(
        {"block": block_index, "bits": xxhash64(lit("bits"), "vin")}
    )


def _bit_masks() -> dict[str, Column]:
    """Return the VIN's two-bit mask for each word, using six separate hash bits per position."""

    def single_bit_mask(hash_index: int) -> Column:
        position = shiftright("bits", 6 * hash_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: single_bit_mask(2 * i).bitwiseOR(single_bit_mask(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }


def build_bloom_filter(df: DataFrame) -> DataFrame:
    """Build a Bloom filter of the VINs in `df`, sized by their approximate distinct count."""
    vins = df.select("vin").dropna()
    [approx_vin_count] = vins.agg(approx_count_distinct("vin")).first()
    num_blocks = approx_vin_count // _VINS_PER_BLOCK + 1
    word_aggs = (bit_or(mask).alias(word) for word, mask in _bit_masks().items())
    bloom_filter = _with_block_hashes(vins, num_blocks).groupBy("block").agg(*word_aggs)
    return bloom_filter.withColumn("blocks", lit(num_blocks).cast("bigint"))


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`: false if the VIN is definitely not in the filter, true if it may be."""
    first_block = bloom_filter.select("blocks").first()
    hashed = _with_block_hashes(df, first_block.blocks if first_block else 1)
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks().items()
    )
    return balanced_join(hashed, bloom_filter, "block", "left").select(
        *df.columns, is_true(col("vin").isNotNull() & all_bits_set).alias(flag_column)
    )
