"""Export the change report as ';'-delimited files that business users can open in a spreadsheet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace

from vinledger.functions.feed import record_text
from vinledger.sales.report import REPORT_HEADINGS
from vinledger.sources.feed_files import read_delimited, write_delimited
from vinledger.sources.store import Commit, Outputs, Store

REPORT_FILES = "report_files"
# Without a BOM, spreadsheets decode the accented headings with the wrong encoding.
_UTF8_BOM = "\N{BYTE ORDER MARK}"


def write_report_files(store: Store, report: DataFrame) -> Outputs:
    """Write the report files, each with a header row, without publishing them."""
    first_heading, *other_headings = REPORT_HEADINGS.values()
    folder = store.new_folder(REPORT_FILES)
    write_delimited(report.toDF(_UTF8_BOM + first_heading, *other_headings), folder)
    return {REPORT_FILES: [folder]}


def read_report_lines(store: Store, commit: Commit) -> DataFrame:
    """Read each exported row as `record_text`, plus a single header line flagged `is_header`."""
    columns = list(REPORT_HEADINGS)
    df = read_delimited(
        store.spark, commit.folders(REPORT_FILES), columns, skip_header=False
    )
    is_header = col("handed_over_on") == REPORT_HEADINGS["handed_over_on"]
    lines = df.select(
        is_header.alias("is_header"), record_text(columns).alias("record_text")
    )
    text_without_bom = replace("record_text", lit(_UTF8_BOM))
    header = (
        lines.filter("is_header").limit(1).withColumn("record_text", text_without_bom)
    )
    return header.union(lines.filter(~col("is_header")))
