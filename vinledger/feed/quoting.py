"""Quote handling for ';'-delimited files: split records into cells and merge multiline records.

A parser that scans from an opening quote to its closing quote must read the file sequentially,
and one unmatched quote consumes the rest of it. Here, lines are merged only if they form a valid
record with the file's column count. All other lines stay separate, so an unmatched quote affects
only its own line, regardless of how the file is partitioned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lead,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from vinledger.functions.text import strip_carriage_return
from vinledger.operators.joins import balanced_join
from vinledger.sources.scratch import materialize, materialize_and_count

# A quote that is not closed within this many lines is treated as unmatched.
MAX_LINES_PER_RECORD = 100_000

# Possessive quantifiers avoid backtracking and stack overflows on very long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"|[^";]*+)'
_LENIENT_CELL = rf'(?:"{_INSIDE_QUOTES}"|(?!")[^;]*+)'
_ENDS_INSIDE_QUOTES = rf'(?:\A|;)"{_INSIDE_QUOTES}\z'
_STARTS_INSIDE_QUOTES = rf'\A{_INSIDE_QUOTES}"(?:;|\r?\z)'


def split_cells(record: Column, lenient: bool = False) -> Column:
    """Split a record into cells, preserving quotes. Return null if the quoting is malformed.

    With `lenient`, a quote inside an unquoted cell, as in `5" rims`, is a literal character.
    """
    cell_pattern = _LENIENT_CELL if lenient else _CELL
    has_valid_quoting = record.rlike(rf"\A{cell_pattern}(?:;{cell_pattern})*+\z")
    cells = regexp_extract_all(concat(record, lit(";")), lit(f"({cell_pattern});"))
    return when(~record.contains('"'), split(record, ";")).when(
        has_valid_quoting, cells
    )


def unquoted(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes."""
    unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unescaped).otherwise(cell)


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Find spans where `first_line` leaves a quote open and `last_line` can close it.

    In a multiline record, only the first and last lines have an odd number of quotes.
    """
    text = col("line_text")
    line_no = col("line_no")
    has_odd_quotes = text.contains('"') & (regexp_count(text, lit('"')) % 2 == 1)
    # Replicate each line to the previous block so that no window partition needs a whole file.
    block_id = floor(line_no / MAX_LINES_PER_RECORD)
    boundaries = lines.filter((line_no > 1) & has_odd_quotes).select(
        "file_name",
        line_no,
        text.rlike(_ENDS_INSIDE_QUOTES).alias("opens"),
        when(text.rlike(_STARTS_INSIDE_QUOTES), line_no).alias("closes_at"),
        explode(array(block_id - 1, block_id)).alias("block"),
    )
    closing_line_no = lead("closes_at").over(
        Window.partitionBy("file_name", "block").orderBy(line_no)
    )
    within_limit = col("last_line") - line_no < MAX_LINES_PER_RECORD
    return (
        boundaries.withColumn("last_line", closing_line_no)
        .filter(col("opens") & (col("block") == block_id) & within_limit)
        .select("file_name", line_no.alias("first_line"), "last_line")
    )


def merge_multiline_records(lines: DataFrame, column_counts: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping the first line's number.

    `column_counts` holds each file's `width`. A line with a full record's worth of delimiters
    before its closing quote is treated as a standalone record that happens to end in a quote.
    """
    join_keys = ["file_name", "line_no"]
    span_columns = ["first_line", "last_line"]
    span_line_no = explode(sequence(*span_columns))
    span_lines, span_line_count = materialize_and_count(
        _find_multiline_spans(lines).withColumn("line_no", span_line_no)
    )
    if not span_line_count:
        return lines

    text = col("line_text")
    column_count = col("width")
    sorted_lines = sort_array(collect_list(struct("line_no", text)))
    merged = (
        lines.join(span_lines, join_keys)
        .groupBy(*lines.drop("line_no", "line_text").columns, *span_columns)
        .agg(array_join(sorted_lines["line_text"], "\n").alias("line_text"))
    )
    matches_column_count = (
        size(split_cells(strip_carriage_return(text))) == column_count
    )
    last_line_prefix = regexp_extract(
        substring_index(text, "\n", -1), _INSIDE_QUOTES, 0
    )
    is_valid_record = matches_column_count & (
        size(split(last_line_prefix, ";")) != column_count
    )
    candidates = materialize(
        balanced_join(merged, column_counts, "file_name").filter(is_valid_record)
    )

    # The line that ends one record can't start another.
    closing_lines = candidates.select("file_name", col("last_line").alias("line_no"))
    records = candidates.withColumn("line_no", col("first_line")).join(
        closing_lines, join_keys, "left_anti"
    )
    unmerged_lines = lines.join(
        records.withColumn("line_no", span_line_no), join_keys, "left_anti"
    )
    return unmerged_lines.unionByName(records.select(lines.columns))
