"""Equi-joins that let adaptive query execution (AQE) split a hot key across tasks.

Spark splits a skewed join partition only if both inputs come directly from a
shuffle and no downstream step relies on the join's partitioning. A typical lookup, rows
joined to an aggregate on the same key, meets neither condition: the aggregate's
partitioning is reused, and a placeholder VIN ends up in a single task. Adding a hash
of the key to the join keys gives the join its own partitioning. That costs one
extra shuffle of the aggregated side, or nothing if Spark finds a side small enough
to broadcast. Broadcasts are never forced.

If both sides have one row per key, there is no skew and a plain join is cheaper.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

Keys = str | Sequence[str]


def _key_names(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def balanced_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """`left.join(right, on, how)`; for outer, semi and anti joins only `left` may be skewed."""
    keys = _key_names(on)
    # Cast to string so that equal numbers hash the same regardless of type width.
    key_hash = F.hash(*(col(key).cast("string") for key in keys))
    left = left.withColumn("_route", key_hash)
    right = right.withColumn("_route", key_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def _distinct_keys(df: DataFrame, on: Keys) -> DataFrame:
    return df.select(*_key_names(on)).distinct()


def semi_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    return balanced_join(left, _distinct_keys(right, on), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of `left` whose key is null or missing from `right`."""
    return balanced_join(left, _distinct_keys(right, on), on, "left_anti")


def flag_matching(
    left: DataFrame, right: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` to `left` indicating whether each row's key exists in `right`."""
    right_keys = _distinct_keys(right, on).withColumn(flag_col, lit(True))
    return balanced_join(left, right_keys, on, "left").fillna(False, [flag_col])


def keep_duplicates(df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = df.groupBy(*_key_names(on)).count().filter(col("count") > 1)
    return balanced_join(df, duplicate_keys, on, "left_semi")
