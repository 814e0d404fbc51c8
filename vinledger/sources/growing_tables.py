"""Incremental tables that ingest batches without a full rewrite, using tiered compaction.

Each batch is written as a separate part. Whenever the latest `PARTS_PER_COMPACTION` parts
are at the same compaction level, they are compacted into one. A table of n batches thus
has O(log n) parts, and each row is rewritten O(log n) times rather than n times.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, xxhash64

from vinledger.sources.store import Commit, Outputs, Store

PARTS_PER_COMPACTION = 8
_COMPACTION_MARKER = ".fold"


def _compaction_level(part: str) -> int:
    return part.rpartition("/")[2].count(_COMPACTION_MARKER)


class AppendTable:
    """An append-only table in `store`."""

    def __init__(self, store: Store, name: str, schema: str) -> None:
        self.store = store
        self.name = name
        self.schema = schema

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of `commit`, which defaults to the latest commit."""
        return self._read_parts((commit or self.store.head()).folders(self.name))

    def with_part(self, base: Commit, part: str) -> Outputs:
        """Append the folder `part`, compact if needed, and return outputs to publish on `base`."""
        parts = [*base.folders(self.name), part]
        while (
            len(latest_parts := parts[-PARTS_PER_COMPACTION:]) == PARTS_PER_COMPACTION
        ):
            level = _compaction_level(latest_parts[-1])
            if _compaction_level(latest_parts[0]) != level:
                break
            compacted_part = self.store.new_folder(
                self.name, _COMPACTION_MARKER * (level + 1)
            )
            self._read_parts(latest_parts).write.parquet(compacted_part)
            parts[-PARTS_PER_COMPACTION:] = [compacted_part]
        return {self.name: parts}

    def with_rows(self, base: Commit, df: DataFrame) -> Outputs:
        """Write `df` as a new part and return the outputs to publish on `base`."""
        return self.with_part(base, self.store.write(self.name, df))

    def _read_parts(self, parts: Sequence[str]) -> DataFrame:
        return self.store.spark.read.schema(self.schema).parquet(*parts)


class KeyedTable(AppendTable):
    """A table in `store` with one row per key.

    `merges` maps each non-key column to the aggregate (min, max or sum) that
    combines a stored value with a new one. These are commutative and associative,
    so the result doesn't depend on how the rows were batched.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        merges: Mapping[str, Callable[[str], Column]],
    ) -> None:
        super().__init__(store, name, schema)
        self.keys = keys
        self.merges = merges

    def upsert(
        self,
        batch: str,
        df: DataFrame,
        build_extra_outputs: Callable[[Commit], Outputs] = lambda _: {},
    ) -> None:
        """Merge `df` into the table, unless a batch with this name has already been committed.

        `build_extra_outputs` receives the post-merge state and returns additional outputs to
        publish in the same commit.
        """
        base = self.store.head()
        if not self.has_batch(batch):
            table_outputs = self.with_rows(base, self._merge(df))
            extra_outputs = build_extra_outputs(
                replace(base, outputs={**base.outputs, **table_outputs})
            )
            self.store.publish(
                base, self._label(batch), {**table_outputs, **extra_outputs}
            )

    def read_keys(self, commit: Commit, keys: DataFrame) -> DataFrame:
        """Read and merge only the rows matching `keys`, which must be materialized and distinct."""
        return self._merge(
            self.unmerged(commit).join(keys, list(self.keys), "left_semi")
        )

    def unmerged(self, commit: Commit) -> DataFrame:
        """Read all parts without merging, so the result may contain duplicate keys."""
        return super()._read_parts(commit.folders(self.name))

    def mirror(self, df: DataFrame) -> None:
        """Sync the table to the merged rows of `df`, processing only new or changed batches.

        The `batch` column must have low cardinality, such as months, and hold valid folder names.
        Each batch is kept as a separate part, named with a checksum of its rows and published in
        its own commit. Batches missing from `df` are removed. Don't combine this with `upsert`.
        """
        checksum = F.sum(xxhash64(*df.columns).cast("decimal(20, 0)"))
        batch_checksums = df.groupBy("batch").agg(
            concat_ws("_", "batch", count("*"), checksum)
        )
        source_versions, head = dict(batch_checksums.collect()), self.store.head()
        stored_versions = {
            part: part.rpartition("batch=")[2] for part in head.folders(self.name)
        }
        parts = {
            version.rsplit("_", 2)[0]: part for part, version in stored_versions.items()
        }
        changed = {
            batch: name
            for batch, name in source_versions.items()
            if name not in stored_versions.values()
        }

        folder = self.store.new_folder(self.name)
        if changed:
            merged = self._merge(df.filter(col("batch").isin(*changed)), "batch")
            versioned = merged.replace(changed, subset=["batch"])
            versioned.hint("rebalance", "batch").write.partitionBy("batch").parquet(
                folder
            )
        for batch in sorted(changed.keys() | (parts.keys() - source_versions.keys())):
            parts.pop(batch, None)
            if batch in changed:
                parts[batch] = f"{folder}/batch={changed[batch]}"
            head = self.store.publish(
                head, self._label(batch), {self.name: list(parts.values())}
            )

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been merged and published."""
        return self.store.find(self._label(batch)) is not None

    def _label(self, batch: str) -> str:
        return f"{self.name}-{batch}"

    def _merge(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        aggregates = (
            agg_func(column).alias(column) for column, agg_func in self.merges.items()
        )
        return df.groupBy(*self.keys, *extra_keys).agg(*aggregates)

    def _read_parts(self, parts: Sequence[str]) -> DataFrame:
        df = super()._read_parts(parts)
        return self._merge(df) if len(parts) > 1 else df
