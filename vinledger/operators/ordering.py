"""Order-dependent operations that avoid shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id


def number_rows(
    df: DataFrame, group_col: str, block: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    `block` splits the sort order into ranges and must be non-decreasing in `order_by`. Rows
    are numbered within their block and then offset by the sizes of the preceding blocks, so a
    task holds either one block or one row per block of a group.
    """
    with_blocks = df.withColumn("_block", block)
    group_window = Window.partitionBy(group_col)
    block_size = col("count")
    block_sizes = with_blocks.groupBy(group_col, "_block").count()
    offsets = block_sizes.select(
        group_col,
        "_block",
        (F.sum(block_size).over(group_window.orderBy("_block")) - block_size).alias(
            "_before"
        ),
        F.sum(block_size).over(group_window).alias("group_size"),
    )
    block_position = row_number().over(
        Window.partitionBy(group_col, "_block").orderBy(*order_by)
    )
    return (
        with_blocks.join(offsets, [group_col, "_block"])
        .withColumn("position", col("_before") + block_position)
        .drop("_block", "_before")
    )


def with_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` into similarly sized partitions and add their ID as `slice`.

    Range boundaries are sampled and vary between jobs, so anything derived from them
    must be materialized before it is read twice.
    """
    return df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
