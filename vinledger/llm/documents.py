"""Document keys for narrow tables, and helpers to join per-document decisions back to full rows.

Operators make decisions on keys and hashes, never on full rows. The `document` key distinguishes
rows even if their `doc_id` is null or duplicated; rows with the same `doc_id` and `text` are
`copies` of one document. Deduplication produces *groups*: one row per document with its `copies`,
its group's representative (`keeper`), and the `group_size` in rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, struct, xxhash64

from vinledger.functions.text import null_to_empty
from vinledger.operators.frames import expand_copies
from vinledger.operators.joins import balanced_join
from vinledger.sources.scratch import materialize_and_count

# Decision rows take up to about 210 bytes each, so this caps a broadcast at roughly 100 MB.
_MAX_BROADCAST_ROWS = 500_000


def document_key() -> Column:
    """Build the `document` key for a row. Keys sort by `doc_id`, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("version"),
    ).alias("document")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


class DecisionTable:
    """A materialized narrow lookup table, broadcast when small to avoid shuffling wide rows."""

    def __init__(self, df: DataFrame) -> None:
        self.rows, self.count = materialize_and_count(df)

    def attach_to(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        if self.count <= _MAX_BROADCAST_ROWS:
            return df.join(broadcast(self.rows), key, how)
        return balanced_join(df, self.rows, key, how)


def select_representatives(members: DataFrame, group_col: str) -> DataFrame:
    """Add `keeper` (the smallest document key) and `group_size` for each `group_col` group."""
    representatives = members.groupBy(group_col).agg(
        F.min("document").alias("keeper"),
        F.sum("copies").alias("group_size"),
        count("*").alias("documents"),
    )
    # Most groups contain a single document, so omit those from the lookup side of the join.
    duplicate_groups = representatives.filter(col("documents") > 1).drop("documents")
    return balanced_join(members, duplicate_groups, group_col, "left").withColumns(
        {
            "keeper": coalesce("keeper", "document"),
            "group_size": coalesce("group_size", "copies"),
        }
    )


def expand_group_rows(groups: DataFrame) -> DataFrame:
    """Expand groups to one row per input row, adding `doc_id`, `keep_id` and a `kept` flag."""
    return expand_copies(groups).withColumns(
        {
            "doc_id": col("document.doc_id"),
            "keep_id": col("keeper.doc_id"),
            "kept": (col("document") == col("keeper")) & (col("copy") == 1),
        }
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each group's representative."""
    is_representative = (col("document") == col("keeper")).alias("stays")
    duplicates = groups.filter(~is_representative | (col("copies") > 1))
    decisions = DecisionTable(duplicates.select("document", is_representative))
    keyed_docs = docs.select(document_key(), row_struct())
    deduplicated = decisions.attach_to(keyed_docs, "document", "left_anti")

    duplicated_representatives = DecisionTable(decisions.rows.filter("stays"))
    if duplicated_representatives.count:
        copies = duplicated_representatives.attach_to(
            keyed_docs, "document", "left_semi"
        )
        deduplicated = deduplicated.unionByName(copies.dropDuplicates(["document"]))
    return deduplicated.select("row.*")
