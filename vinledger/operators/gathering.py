"""Co-partition rows by key in a single shuffle while keeping task sizes bounded.

Once rows are partitioned by a key, Spark can deduplicate, group and join on it without another
shuffle. That is safe only for keys that fit in one task, so keys are first counted in a fixed
number of hash buckets, reading only the key columns. The counts determine the number of tasks and
identify skewed buckets, whose rows take a slower path that splits keys, e.g. with `SaltingPlan`.
For tables partitioned by several keys in turn, `count_keys` computes all counts in one pass.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    greatest,
    ifnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from vinledger.functions.columns import ColumnOrName, is_true, explode_variants
from vinledger.operators.frames import union_all
from vinledger.sources.scratch import materialize

_NUM_BUCKETS = 8_192
# Approximate in-memory size of a feed record or report row.
_BYTES_PER_ROW = 512
_MIN_ROWS_PER_TASK = 1_000

Transform = Callable[..., DataFrame]
# Row count per hash bucket.
Counts = Counter[int]
CountSpec = Mapping[str, Column]


def _bucket(keys: Sequence[ColumnOrName]) -> Column:
    return pmod(xxhash64(*keys), lit(_NUM_BUCKETS))


def count_rows(keys: Sequence[ColumnOrName], *dfs: DataFrame) -> Counts:
    """Count the rows of all `dfs` per hash bucket of `keys`."""
    buckets = union_all(*(df.select(_bucket(keys).alias("bucket")) for df in dfs))
    return Counter(dict(buckets.groupBy("bucket").count().collect()))


def tally(name: str, keys: Sequence[ColumnOrName], *conditions: Column) -> CountSpec:
    """Build the count spec `name`: each row adds 1 per true condition to its `keys` bucket."""
    increment = sum(is_true(condition).cast("int") for condition in conditions)
    return {"bucket": _bucket(keys), name: increment}


def count_keys(*tables: tuple[DataFrame, Sequence[CountSpec]]) -> dict[str, Counts]:
    """Return bucket counts by spec name, scanning each table once for all of its specs."""
    increments = union_all(
        *(df.select(explode_variants(*specs)) for df, specs in tables)
    )
    names = increments.drop("bucket").columns
    sums = (
        increments.groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in names))
        .collect()
    )
    return {
        name: Counter({row.bucket: row[name] for row in sums if row[name]})
        for name in names
    }


def _rows_per_task(spark: SparkSession) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return max(
        java_utils.byteStringAsBytes(advisory_size) // _BYTES_PER_ROW,
        _MIN_ROWS_PER_TASK,
    )


@dataclass(frozen=True)
class PartitionPlan:
    """Hash partitioning by `keys` into `tasks` partitions, excluding skewed (`crowded`) buckets."""

    keys: Sequence[str]
    tasks: int
    crowded: Sequence[int]

    @classmethod
    def of(
        cls, keys: Sequence[str], *dfs: DataFrame, counts: Counts | None = None
    ) -> Self:
        """Build a plan from the key counts of `dfs`, which may be cheaper proxies for the data.

        The DataFrames are not scanned if `counts` is provided.
        """
        spark = dfs[0].sparkSession
        if counts is None:
            counts = count_rows(keys, *dfs)
        total_rows = sum(counts.values())
        rows_per_task = _rows_per_task(spark)
        parallelism = min(
            spark.sparkContext.defaultParallelism, total_rows // _MIN_ROWS_PER_TASK
        )
        skew_threshold = rows_per_task + 2 * total_rows // _NUM_BUCKETS
        skewed = sorted(
            bucket for bucket, count in counts.items() if count > skew_threshold
        )
        return cls(keys, max(total_rows // rows_per_task + 1, parallelism, 2), skewed)

    def gathered_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows in non-skewed buckets, repartitioned by key."""
        not_skewed = ~_bucket(self.keys).isin(list(self.crowded))
        return df.filter(not_skewed).repartition(self.tasks, *self.keys)

    def crowded_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows in skewed buckets."""
        return df.filter(_bucket(self.keys).isin(list(self.crowded)))

    def run(
        self, partitioned_fn: Transform, skewed_fn: Transform, *dfs: DataFrame
    ) -> DataFrame:
        """Apply a per-key transform, given as two equivalent implementations.

        `partitioned_fn` receives the co-partitioned inputs and may hold all rows of a key at once.
        `skewed_fn` receives the rows in skewed buckets, if there are any, and must not.
        """
        df = partitioned_fn(*map(self.gathered_rows, dfs))
        return (
            df.unionByName(skewed_fn(*map(self.crowded_rows, dfs)))
            if self.crowded
            else df
        )


def join_gathered(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Hash join inputs co-partitioned by `on`; each partition of `right` must fit in memory."""
    return left.join(right.hint("shuffle_hash"), on, how)


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that equal numbers hash the same regardless of type width.
    return xxhash64(*(col(key).cast("string") for key in keys))


@dataclass(frozen=True)
class SaltingPlan:
    """A salted join on skewed `keys` over `tasks` partitions, with hot keys split into slices.

    Adaptive query execution splits a key only above a threshold in compressed bytes, which
    millions of rows may not reach. Slices are sized by row count instead, and each is joined
    to every slice of the same key on the other side.
    """

    keys: Sequence[str]
    tasks: int
    left_slices: Mapping[int, int]
    right_slices: Mapping[int, int]

    @classmethod
    def of(cls, keys: Sequence[str], left: DataFrame, right: DataFrame) -> Self:
        """Count input and output rows, recording by hash only the keys too large for one task."""
        rows_per_task = _rows_per_task(left.sparkSession)
        key, one = _key_hash(keys).alias("key"), lit(1)
        tagged = union_all(
            left.select(key, one.alias("l")), right.select(key, one.alias("r"))
        )
        sizes = tagged.groupBy("key").agg(
            F.count("l").alias("l"), F.count("r").alias("r")
        )
        hot_key = when(greatest("l", "r") > rows_per_task, col("key")).alias("key")
        num_rows = F.sum(col("l") + col("r") + col("l") * col("r")).alias("rows")
        stats = (
            sizes.groupBy(hot_key)
            .agg(num_rows, *(F.max(c).alias(c) for c in "lr"))
            .collect()
        )
        salt_counts = (
            {
                row.key: row[side] // rows_per_task + 1
                for row in stats
                if row.key is not None
            }
            for side in "lr"
        )
        return cls(
            keys, sum(row.rows for row in stats) // rows_per_task + 2, *salt_counts
        )

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted inner or left join. Left rows are deduplicated within each slice."""
        # A left join can only detect unmatched rows if all right rows of a key are co-located.
        salts = {
            "_left": self.left_slices,
            "_right": self.right_slices if how == "inner" else {},
        }

        def num_salts(side: str) -> Column:
            entries = (
                lit(n).cast("bigint") for entry in salts[side].items() for n in entry
            )
            lookup = create_map(*entries).cast("map<bigint, bigint>")
            return ifnull(try_element_at(lookup, _key_hash(self.keys)), lit(1))

        def salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
            # Hash the partition ID too, so that duplicate rows don't all get the same salt.
            row_hash = xxhash64(spark_partition_id(), *df.columns)
            return (
                df.withColumn(side, pmod(row_hash, num_salts(side)))
                .withColumn(
                    other_side, explode(sequence(lit(0), num_salts(other_side) - 1))
                )
                .repartition(self.tasks, *self.keys, *salts)
            )

        left = salt(left, "_left", "_right").distinct()
        right = salt(right, "_right", "_left")
        return left.join(right.hint("merge"), [*self.keys, *salts], how).drop(*salts)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df`, which should be about the size of the join output."""
        return df.repartition(self.tasks, *df.columns).distinct()


def join_sliced(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join DataFrames whose keys may be too large for one task; see `SaltingPlan.join`."""
    # Both sides are read twice (count, then join), and computing them takes full table scans.
    left = materialize(left)
    right = materialize(right)
    return SaltingPlan.of(on, left, right).join(left, right, how)
