"""Helpers for writing, reading and comparing small tables without Spark."""

import math
import os
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.schemas import MONEY_TYPE, TABLES, TOTAL_TYPE

BASE_TIMESTAMP = datetime(2026, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(20, 6),
    TOTAL_TYPE: pa.decimal128(20, 6),
}


def sample_shop_dir(scale: str) -> str:
    """Return the directory of the generated shop dataset for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def append_rows(folder, table: str, rows: list[tuple]) -> Path:
    """Append rows to a table as one Parquet file and return its path. Values must be in schema order."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[table].items()
    )
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        file_path := table_dir / f"{uuid.uuid4().hex}.parquet",
    )
    return file_path


def write_shop(folder, **tables: list[tuple]) -> str:
    """Write all shop tables; any table not provided is written empty."""
    for table in TABLES:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def read_rows(folder, table: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()
    ]


def run_sql(folder, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in (path for path in Path(folder).iterdir() if path.stem in TABLES):
            connection.register(path.stem, pq.read_table(path))
        return pa.table(connection.sql(sql))


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or any iterable of rows to a list of tuples."""
    rows = rows.toArrow() if hasattr(rows, "toArrow") else rows
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, comparing floats and decimals with a small tolerance."""
    actual, expected = (
        sorted(map(_normalize_row, to_tuples(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_row(row: tuple) -> tuple:
    return tuple(float(value) if isinstance(value, Decimal) else value for value in row)


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
