"""Prefix sums within an array, and over a DataFrame without moving it to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    get,
    ifnull,
    lit,
    log2,
    sequence,
    transform,
)

from vinledger.operators.ordering import with_range_slices
from vinledger.sources.scratch import materialize


def running_totals(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    Appending one total at a time would copy the array per element. This scan instead takes log n
    rounds, doubling the stride each time (Hillis and Steele, "Data Parallel Algorithms", 1986).
    """

    def apply_scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            totals,
            lambda total, index: total + ifnull(get(totals, index - stride), lit(0)),
        )

    steps = sequence(lit(0), log2(F.size(values)).cast("int"))
    return aggregate(steps, values, apply_scan_step)


def with_partition_offsets(
    df: DataFrame, partition_col: str, size: Column
) -> DataFrame:
    """Add `partition_offset`, the total `size` of all rows with a smaller `partition_col`.

    `df` is read twice, so it should be materialized. `partition_col` should identify a Spark
    partition or file split: the totals, one row per value, are summed in one task and broadcast.
    """
    totals = df.groupBy(partition_col).agg(F.sum(size).alias("total"))
    prefix_sum = F.sum("total").over(Window.orderBy(partition_col)) - col("total")
    offsets = totals.select(partition_col, prefix_sum.alias("partition_offset"))
    return df.join(broadcast(offsets), partition_col)


def with_total_before(
    df: DataFrame, order_by: Sequence[str], size: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `size` over rows sorted by `order_by`."""
    sliced = with_partition_offsets(
        materialize(with_range_slices(df, order_by)), "slice", size
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("partition_offset") + F.sum(size).over(running_window) - size
    return sliced.withColumn(output_col, prefix_sum).drop("slice", "partition_offset")
