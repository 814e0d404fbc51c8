"""Batch and streaming readers for the input tables."""

from abc import ABC, abstractmethod
from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from vinledger.schema import TABLE_SCHEMAS, record_columns

# Limit micro-batches to 256 GiB when a stream has a large backlog.
_BYTES_PER_BATCH = 1 << 38


def with_copies(ledger: DataFrame) -> DataFrame:
    """Return ledger rows with their `copies` count, which is 1 unless the ledger is compacted."""
    copies = (
        "copies"
        if "copies" in ledger.columns
        else lit(1).cast("bigint").alias("copies")
    )
    return ledger.select(*record_columns(ledger), "state", copies)


def listed(code_lists: DataFrame, kind: str) -> DataFrame:
    """Return one code list with columns `<kind>_code`, `<kind>` (the label) and `parent_code`."""
    entries = code_lists.filter(col("kind") == kind).select(
        "code", "label", "parent_code"
    )
    return entries.withColumnsRenamed({"code": f"{kind}_code", "label": kind})


def _cached_table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables(ABC):
    """Base class for accessing the tables in `TABLE_SCHEMAS`.

    Each DataFrame is created on first access and reused, so all steps of a job see the same files.
    """

    feed_rows = _cached_table_property("feed_rows")
    feed_lines = _cached_table_property("feed_lines")
    feed_ledger = _cached_table_property("feed_ledger")
    deliveries = _cached_table_property("deliveries")
    resend_list = _cached_table_property("resend_list")
    excluded_vins = _cached_table_property("excluded_vins")
    vehicles = _cached_table_property("vehicles")
    buyers = _cached_table_property("buyers")
    buyer_registrations = _cached_table_property("buyer_registrations")
    buyer_reviews = _cached_table_property("buyer_reviews")
    company_deals = _cached_table_property("company_deals")
    company_contacts = _cached_table_property("company_contacts")
    showrooms = _cached_table_property("showrooms")
    code_lists = _cached_table_property("code_lists")

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""

    @abstractmethod
    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of appended rows, oldest first."""

    @cached_property
    def ledger(self) -> DataFrame:
        """The input ledger for jobs, including `copies`. Defaults to `feed_ledger`."""
        return with_copies(self.feed_ledger)

    def with_ledger(self, ledger: DataFrame) -> Self:
        """Return a copy that uses another ledger, such as the one published by the last run."""
        return self.replacing(ledger=with_copies(ledger))

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables overridden."""
        tables = copy(self)
        vars(tables).update(overrides)
        return tables


class FolderTables(Tables):
    """Tables stored as `<location>/<name>.parquet`, each a file or a folder of files."""

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        return reader.parquet(f"{self.location}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The streaming file source accepts a single file as a glob, but not as a plain path.
        path_glob = f"{self.location}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH).parquet(path_glob)


def _cast_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    return df.select([col(field.name).cast(field.dataType) for field in schema])


class CatalogTables(Tables):
    """Tables or views `<location>.<name>`, such as JDBC tables, cast to the declared types."""

    def read(self, name: str) -> DataFrame:
        return _cast_to_schema(self.spark.read.table(f"{self.location}.{name}"), name)

    def stream(self, name: str) -> DataFrame:
        return _cast_to_schema(
            self.spark.readStream.table(f"{self.location}.{name}"), name
        )


Source = Tables | str


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in the folder `source`, or return `source` if it is already a `Tables`."""
    return source if isinstance(source, Tables) else FolderTables(spark, source)
