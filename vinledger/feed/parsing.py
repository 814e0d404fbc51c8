"""Parse raw feed lines into records using each file's own header.

Dealers reorder, add and drop columns, and some lines are malformed. An invalid file or line
is quarantined with a reason and never blocks the others. Lines are parsed independently
after a join with their file's header, so a large file is processed in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    ifnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from vinledger.feed.quoting import split_cells, unquoted, merge_multiline_records
from vinledger.functions.columns import alias_columns
from vinledger.functions.text import strip_carriage_return
from vinledger.operators.joins import balanced_join
from vinledger.schema import FEED_FIELDS, FEED_HEADERS, REQUIRED_HEADERS
from vinledger.sources.scratch import materialize

# Null markers written by export tools.
MISSING_VALUE_WORDS = ("NA", "N/A", "null", "NULL", "NaN", "nan", "None")
# Maximum columns beyond the feed fields, to stay within Spark's limit for delimited files.
MAX_EXTRA_COLUMNS = 20_000


@dataclass(frozen=True)
class FeedFormat:
    """Parsing options for feed files.

    With `full_quoting`, column names may be quoted, quoted fields may span lines, and a quote
    inside an unquoted field is literal. Otherwise each record is one line, and such a quote makes
    it malformed. `missing_words` treats `MISSING_VALUE_WORDS` as empty fields. The column named
    by `id_column` supplies record IDs instead of passing through as an extra column.
    """

    full_quoting: bool = True
    missing_words: bool = False
    id_column: str | None = "row_id"


STANDARD_FORMAT = FeedFormat()
# The format produced by the dealers' export tools.
RAW_FORMAT = FeedFormat(full_quoting=False, missing_words=True, id_column=None)

CHECK_COLUMNS = ("file_name", "verdict", "data_lines", "missing_names", "extra_names")


def _is_header() -> Column:
    return col("line_no") == 1


def _is_data() -> Column:
    return col("line_no") > 1


def with_stripped_text(lines: DataFrame) -> DataFrame:
    """Add `text`: the line without its trailing CR and, on line 1, without a byte order mark."""
    line = strip_carriage_return(col("line_text"))
    header = regexp_replace(line, r"\A\x{FEFF}", "")
    return lines.withColumn("text", when(_is_header(), header).otherwise(line))


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Add the stripped `text` column and drop lines where it is empty."""
    return with_stripped_text(lines).filter(col("text") != "")


def extras_as_text() -> Column:
    """Format a record's extra columns as 'name=value' strings, sorted by code point."""
    pairs = transform(
        "extras", lambda extra: concat_ws("=", extra["name"], extra["value"])
    )
    return ifnull(sort_array(pairs), array())


def _missing_names(column_names: Column) -> Column:
    return sort_array(array_except(lit(list(REQUIRED_HEADERS)), column_names))


def _extra_names(column_names: Column, form: FeedFormat) -> Column:
    return sort_array(
        array_except(column_names, lit([*FEED_HEADERS.values(), form.id_column]))
    )


def _parse_header_names(header: Column, form: FeedFormat) -> Column:
    raw_names = split(header, ";")
    if not form.full_quoting:
        return raw_names
    return ifnull(transform(split_cells(header, lenient=True), unquoted), raw_names)


def _header_error(column_names: Column) -> Column:
    return (
        when(column_names.isNull(), "empty")
        .when(size(_missing_names(column_names)) > 0, "missing_columns")
        .when(
            size(array_distinct(column_names)) < size(column_names), "repeated_columns"
        )
        .when(
            size(column_names) > len(FEED_FIELDS) + MAX_EXTRA_COLUMNS,
            "too_many_columns",
        )
    )


def _header_layout(column_names: Column, form: FeedFormat) -> Column:
    """Build a struct of the column count (`width`) and the field, extra and ID column indexes."""

    def get_index(name: Column) -> Column:
        return array_position(column_names, name).cast("int") - 1

    def pair_with_index(name: Column) -> Column:
        return struct(name.alias("name"), get_index(name).alias("place"))

    return struct(
        size(column_names).alias("width"),
        transform(lit(list(FEED_HEADERS.values())), get_index).alias("field_places"),
        transform(_extra_names(column_names, form), pair_with_index).alias(
            "extra_places"
        ),
        get_index(lit(form.id_column).cast("string")).alias("id_place"),
    )


def _summarize_files(lines: DataFrame, form: FeedFormat) -> DataFrame:
    text, column_names = col("text"), col("names")
    files = (
        with_stripped_text(lines)
        .groupBy("file_name")
        .agg(
            F.max(when(_is_header() & (text != ""), text)).alias("header"),
            count_if(_is_data() & (text != "")).alias("data_lines"),
        )
        .withColumn("names", _parse_header_names(col("header"), form))
    )
    usable_verdict = when(col("data_lines") == 0, "header_only").otherwise("ok")
    return files.select(
        "file_name",
        ifnull(_header_error(column_names), usable_verdict).alias("verdict"),
        "data_lines",
        ifnull(_missing_names(column_names), array()).alias("missing_names"),
        ifnull(_extra_names(column_names, form), array()).alias("extra_names"),
        when(
            _header_error(column_names).isNull(), _header_layout(column_names, form)
        ).alias("layout"),
    )


def check_files(lines: DataFrame, form: FeedFormat = RAW_FORMAT) -> DataFrame:
    """Return each file's `verdict`, `data_lines` count, and missing and extra column names."""
    return _summarize_files(lines, form).select(*CHECK_COLUMNS)


def inspect_files(lines: DataFrame, form: FeedFormat = RAW_FORMAT) -> DataFrame:
    """Materialize the `check_files` results along with the `layout` of each usable file."""
    return materialize(_summarize_files(lines, form))


def is_usable() -> Column:
    """Check whether a file's `verdict` allows it to be parsed."""
    return col("verdict").isin("ok", "header_only")


def get_unusable_files(files: DataFrame) -> DataFrame:
    """Return the check results for inspected files that failed header validation."""
    return files.filter(~is_usable()).select(*CHECK_COLUMNS)


def validate_lines(
    lines: DataFrame, files: DataFrame, form: FeedFormat = RAW_FORMAT
) -> DataFrame:
    """Return the data lines of inspected `files` with layout, `cells` and any error `reason`."""
    cells = col("cells")
    column_count = col("width")
    cells_expr = split_cells(col("text"), lenient=form.full_quoting)
    reason = (
        when(column_count.isNull(), "bad_header")
        .when(cells.isNull(), "bad_quotes")
        .when(size(cells) < column_count, "too_few_fields")
        .when(size(cells) > column_count, "too_many_fields")
    )
    layouts = files.filter(is_usable()).select("file_name", "layout.*")
    if form.full_quoting:
        lines = merge_multiline_records(
            lines, layouts.select("file_name", column_count)
        )
    return (
        balanced_join(
            drop_empty_lines(lines.filter(_is_data())), layouts, "file_name", "left"
        )
        # The generator blocks predicate pushdown, which would split each line again.
        .withColumn("cells", explode(array(cells_expr))).withColumn("reason", reason)
    )


def get_malformed_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and `reason`."""
    malformed_lines = validated_lines.filter(col("reason").isNotNull())
    return malformed_lines.select("file_name", "line_no", "reason", "line_text")


def source_row_id() -> Column:
    """Parse a validated line's ID column as a bigint, or null if it is missing or invalid."""
    return unquoted(get("cells", col("id_place"))).try_cast("bigint")


def parse_lines(
    validated_lines: DataFrame, form: FeedFormat, *passthrough_columns: Column
) -> DataFrame:
    """Parse validated lines into feed fields and `extras`, both meaningless if `reason` is set."""
    cells = col("cells")
    field_indexes = col("field_places")
    null_markers = MISSING_VALUE_WORDS if form.missing_words else ()

    def parse_cell(cell: Column) -> Column:
        is_missing = cell.isNull() | cell.isin(
            [*null_markers, *(f'"{marker}"' for marker in null_markers)]
        )
        return when(is_missing, "").otherwise(unquoted(cell))

    def parse_extra(extra: Column) -> Column:
        value = parse_cell(get(cells, extra["place"]))
        return struct(extra["name"].alias("name"), value.alias("value"))

    fields = {
        field: get(cells, field_indexes[index])
        for index, field in enumerate(FEED_FIELDS)
    }
    has_extras = col("reason").isNull() & (size("extra_places") > 0)
    extras = when(has_extras, transform("extra_places", parse_extra))
    projected = validated_lines.select(
        "file_name",
        "line_no",
        *alias_columns(fields),
        extras.alias("extras"),
        *passthrough_columns,
    )
    return projected.withColumns(
        {field: parse_cell(col(field)) for field in FEED_FIELDS}
    )


def parse_records(
    validated_lines: DataFrame, form: FeedFormat = RAW_FORMAT
) -> DataFrame:
    """Parse the well-formed lines into feed fields and `extras`, an array of name/value structs."""
    return parse_lines(validated_lines.filter(col("reason").isNull()), form)
