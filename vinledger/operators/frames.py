"""Helpers for unioning DataFrames and replicating rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

_COPIES_PER_BATCH = 10_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times (at least 1), replacing `copies` with a `copy` number."""
    # Explode in two steps to keep array sizes bounded regardless of the number of copies.
    batch_starts = sequence(lit(1), "copies", lit(_COPIES_PER_BATCH))
    copy_numbers = sequence(
        "copy", least(col("copy") + _COPIES_PER_BATCH - 1, "copies")
    )
    batches = df.withColumn("copy", explode(batch_starts))
    return batches.withColumn("copy", explode(copy_numbers)).drop("copies")
