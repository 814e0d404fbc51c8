"""The corpus tables, each stored as `<folder>/<name>.parquet`.

documents      doc_id, text, source, and any other columns
labels         doc_id, quality (1 good, 0 bad), for a subset of the documents
pages          page_id, url
conversations  conv_id, turn, role, text
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the third of documents held out from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, folder, "labels").filter(~is_held_out())
