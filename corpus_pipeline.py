"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the
corpus tables. Every stage except the last returns input rows with the schema unchanged. See the
operators in `vinledger.llm` for how null, empty and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from vinledger.llm.exact_dedup import drop_exact_duplicates
from vinledger.llm.queries import quality_model, training_sequences, weighted_mix
from vinledger.llm.simhash import drop_near_duplicates
from vinledger.llm.tables import read_table
from vinledger.session import build_session
from vinledger.sources.scratch import materialize, release, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in `sf_dir`."""
    return quality_model(spark, sf_dir).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of SimHashes (Hamming distance <= 4)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their weights and return documents in training order."""
    return weighted_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids, in file order, into sequences with document boundary metadata."""
    sequences = training_sequences(docs)
    return sequences.withColumn("doc_ids", sequences.pieces.doc_id)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            result = materialize(stage(spark, docs, sf_dir), scoped=False)
        release(docs)
        docs = result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into training sequences."
    )
    parser.add_argument("corpus", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.out)


if __name__ == "__main__":
    main()
