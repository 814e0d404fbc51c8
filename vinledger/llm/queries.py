"""Corpus operators configured with production settings, each applied to a full table.

`source` is the directory containing the tables described in the `tables` module.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    inline,
    length,
    sha2,
    substring,
)

from vinledger.functions.columns import explode_variants
from vinledger.llm.documents import document_key, expand_group_rows
from vinledger.llm.exact_dedup import find_exact_duplicate_groups
from vinledger.llm.lm_scoring import cross_entropy_difference
from vinledger.llm.mixing import Mix, plan_mix, sharpening_schedule
from vinledger.llm.packing import file_order, pack_sequences
from vinledger.llm.quality import THRESHOLD, QualityModel, fit_quality
from vinledger.llm.simhash import find_near_duplicate_groups
from vinledger.llm.tables import is_held_out, read_table, training_labels
from vinledger.llm.texts import normalize_whitespace
from vinledger.llm.token_files import read_token_files, write_token_files
from vinledger.llm.tokenizing import ID_TYPE, Vocabulary
from vinledger.llm.url_filter import apply_url_rules
from vinledger.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
PACKING_END_ID = 1
FILES_END_ID = 2
URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)


def as_hex(value: Column) -> Column:
    """Format a bigint as 16 lowercase hexadecimal digits."""
    return format_string("%016x", value)


def quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality classifier on the corpus labels, excluding the held-out set."""
    return fit_quality(
        read_table(spark, source, "documents"), training_labels(spark, source)
    )


def weighted_mix(docs: DataFrame) -> Mix:
    """Plan a mix the size of `docs`; source weights diverge over time and average `SOURCE_WEIGHTS`."""
    return plan_mix(docs, sharpening_schedule(docs, SOURCE_WEIGHTS))


def training_sequences(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 token ids, preserving file order."""
    return pack_sequences(
        docs, Vocabulary.load(tokenizer_file), PACKING_END_ID, order=file_order()
    )


def lm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score documents by cross-entropy difference between high-quality and corpus-wide models."""
    positive_labels = training_labels(spark, source).filter(col("quality") == 1)
    return cross_entropy_difference(
        read_table(spark, source, "documents"), positive_labels
    )


def curriculum_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, and when."""
    return weighted_mix(read_table(spark, source, "documents")).report()


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """List the document segments in the packed sequences, each with a CRC32 of its token ids."""
    sequences = training_sequences(
        read_table(spark, source, "documents"), tokenizer_file
    )
    byte_start = col("offset") * ID_TYPE.itemsize + 1
    byte_length = col("length") * ID_TYPE.itemsize
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(substring("ids", byte_start, byte_length)).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group."""
    docs = read_table(spark, source, "documents")
    digests = docs.select(
        document_key(), sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    )
    groups = find_exact_duplicate_groups(docs).join(
        digests.dropDuplicates(["document"]), "document"
    )
    return expand_group_rows(groups).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def url_verdicts(
    spark: SparkSession, source: str, rules: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule; `rules` defaults to `URL_RULES`."""
    if rules is None:
        rules = spark.range(1).select(explode_variants(*URL_RULES))
    verdicts = apply_url_rules(
        read_table(spark, source, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("row.page_id", "host", "path", "rule", "verdict")


def token_file_contents(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and summarize each document."""
    folder = out_dir or create_scratch_folder(spark)
    docs = read_table(spark, source, "documents")
    write_token_files(docs, folder, Vocabulary.load(tokenizer_file), FILES_END_ID)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest `doc_id` in its near-duplicate group."""
    return expand_group_rows(
        find_near_duplicate_groups(read_table(spark, source, "documents"))
    ).select(
        "doc_id",
        as_hex(col("fingerprint")).alias("fingerprint"),
        col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    score = quality_model(spark, source).score("text").alias("score")
    docs = read_table(spark, source, "documents")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
