"""Queries over the incoming feed. See `vinledger.catalog` for their common arguments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vinledger.feed import confirmations, parsing, quality
from vinledger.feed.cleaning import (
    get_exportable_rows,
    get_rejected_rows,
    flag_rejected_rows,
)
from vinledger.feed.repair import repair_rejects
from vinledger.feed.repeats import find_duplicate_files
from vinledger.functions.feed import record_text
from vinledger.operators.frames import union_all
from vinledger.schema import PENDING
from vinledger.sources.feed_files import read_written_feed, write_feed
from vinledger.sources.store import Store
from vinledger.sources.tables import Source, open_tables


def feed_file_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each feed file is empty, has an invalid header or can be parsed.

    Returns one row per file. Its `verdict` is 'empty', 'missing_columns', 'repeated_columns',
    'header_only' or 'ok'; the missing and extra column names show the dealer what to fix.
    """
    return parsing.check_files(open_tables(spark, source).feed_lines)


def feed_file_ingest(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest feed files with differing headers into one table and quarantine malformed input.

    Returns one row per valid line, with all fields as strings. Publishes `feed_records`,
    `file_quarantine` and `line_quarantine` in a single commit.
    """
    lines = open_tables(spark, source).feed_lines
    store = Store(spark, out_dir)
    files = parsing.inspect_files(lines)
    validated_lines = parsing.validate_lines(lines, files)
    records = parsing.parse_records(validated_lines).withColumns(
        {"extras": parsing.extras_as_text(), "state": lit(PENDING)}
    )
    commit = store.replace_all(
        "feed_file_ingest",
        feed_records=records,
        file_quarantine=parsing.get_unusable_files(files),
        line_quarantine=parsing.get_malformed_lines(validated_lines),
    )
    return store.read("feed_records", records.schema, commit)


def feed_line_quarantine(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed feed lines so that they neither get lost nor fail a run.

    Returns one row per malformed line, with its `reason`: 'bad_header', 'bad_quotes',
    'too_few_fields' or 'too_many_fields'. Publishes `line_quarantine`.
    """
    lines = open_tables(spark, source).feed_lines
    validated_lines = parsing.validate_lines(lines, parsing.inspect_files(lines))
    return Store(spark, out_dir).replace(
        "line_quarantine", parsing.get_malformed_lines(validated_lines)
    )


def feed_file_repeats(spark: SparkSession, source: Source) -> DataFrame:
    """Detect duplicate feed files whose content already arrived under another name.

    Returns one row per file that has a header and data, with the `first_file` of that content.
    """
    return find_duplicate_files(open_tables(spark, source).feed_lines)


def feed_format_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Report VINs, vehicle types, dates and flags that don't match the expected format.

    Returns one row per feed row and invalid field. The run accepts such values, but a
    malformed VIN matches no confirmation and a flag like 'y' is treated as no consent.
    """
    return quality.find_format_errors(open_tables(spark, source).feed_rows)


def feed_reject_repair(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Repair quarantined rows where possible and write them as a feed for a later run.

    Returns one row per repaired feed row, with the names of its `repaired_fields`. Publishes
    that table as `repaired_rows`, together with the ';'-delimited files `repaired_feed`.
    """
    store = Store(spark, out_dir)
    repaired_rows = repair_rejects(
        get_rejected_rows(flag_rejected_rows(open_tables(spark, source).feed_rows))
    )
    table_path = store.write("repaired_rows", repaired_rows)
    feed_path = store.new_folder("repaired_feed")
    stored_rows = spark.read.schema(repaired_rows.schema).parquet(table_path)
    write_feed(stored_rows, feed_path)
    store.publish(
        store.head(),
        "repair",
        {"repaired_rows": [table_path], "repaired_feed": [feed_path]},
    )
    return stored_rows


def feed_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each feed field's completeness and cardinality to detect drift in dealer data.

    Returns one row per UTC arrival day and field, computed on the raw values.
    """
    return quality.profile_fields(open_tables(spark, source).feed_rows)


def feed_export_lines(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export the feed in the survey system's format and return the text of each record.

    Public vehicles and duplicates are excluded; no other cleaning is applied. The files are
    published as `feed_export` once fully written.
    """
    store = Store(spark, out_dir)
    export_path = store.new_folder("feed_export")
    write_feed(get_exportable_rows(open_tables(spark, source).feed_rows), export_path)
    store.publish(store.head(), "feed_export", {"feed_export": [export_path]})
    return read_written_feed(spark, export_path).select(
        record_text().alias("record_text")
    )


def delivery_split(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Split the feed rows by whether their VIN has a delivery confirmation.

    Publishes the full rows as `delivered_rows` and `waiting_rows`, written in one pass,
    and returns each row's ID, VIN and `delivered` flag.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    flagged_rows = confirmations.mark_delivered(tables.feed_rows, tables.deliveries)
    delivered_paths, waiting_paths = store.write_split(
        "delivery_split", flagged_rows, "delivered"
    )
    outputs = {"delivered_rows": delivered_paths, "waiting_rows": waiting_paths}
    commit = store.publish(store.head(), "delivery_split", outputs)

    def read_output(output_name: str, is_delivered: bool) -> DataFrame:
        df = store.read(output_name, "row_id BIGINT, vin STRING", commit)
        return df.withColumn("delivered", lit(is_delivered))

    return union_all(
        read_output("delivered_rows", True), read_output("waiting_rows", False)
    )


def delivery_date_rewrite(spark: SparkSession, source: Source) -> DataFrame:
    """Apply confirmed delivery dates to each feed row and flag whether the date changed.

    Returns one row per feed row and distinct confirmed date of its VIN. Without a dated
    confirmation, the dealer's original values are kept.
    """
    tables = open_tables(spark, source)
    return confirmations.rewrite_dates(tables.feed_rows, tables.deliveries)
