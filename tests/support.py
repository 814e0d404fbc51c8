"""Helpers for writing small test tables and comparing results against reference SQL."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from vinledger.schema import FEED_FIELDS, FEED_HEADERS, TABLE_SCHEMAS
from vinledger.sources.scratch import get_checkpoint_folder

HEADER = ";".join(FEED_HEADERS.values())
JUNE = datetime(2024, 6, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def list_scratch_dirs(spark: SparkSession) -> set[Path]:
    """Return the existing scratch directories used for intermediate results."""
    return set(
        Path(get_checkpoint_folder(spark).removeprefix("file:")).glob("vinledger-*")
    )


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-06-01 00:00 UTC."""
    return JUNE + timedelta(days=days, **timedelta_kwargs)


def append_rows(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table as one Parquet file, filling omitted columns with nulls."""
    columns = map(str.split, TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_rows(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def feed_rows(*rows: Mapping) -> list[dict]:
    """Build feed rows, defaulting to sequential IDs from 0 and a shared arrival timestamp."""
    return [
        {"row_id": row_id, "arrived_at": JUNE, **row} for row_id, row in enumerate(rows)
    ]


def make_feed_line(**fields: str) -> str:
    """Build one feed file line, writing values verbatim and leaving omitted fields empty."""
    return ";".join(fields.get(field, "") for field in FEED_FIELDS)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(statement))


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples over the given columns (all by default)."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return Counter(zip(*values, strict=True))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, including duplicate counts but ignoring row order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.column_names == expected.column_names, (
        table.column_names,
        expected.column_names,
    )
    actual_rows = to_multiset(table)
    expected_rows = to_multiset(expected)
    missing = expected_rows - actual_rows
    unexpected = actual_rows - expected_rows
    assert not missing and not unexpected, (
        f"{missing.total()} rows missing, such as {missing.most_common(3)}; "
        f"{unexpected.total()} too many, such as {unexpected.most_common(3)}"
    )
