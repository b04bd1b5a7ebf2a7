"""Helpers for comparing Spark results with the reference queries in the library's sql folders."""

from __future__ import annotations

import hashlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from moundmart import expected
from moundmart.sources.lookups import LOOKUPS
from moundmart.sources.schemas import FILE_ARCHIVE, SOURCE_TABLES
from moundmart.sources.warehouse import Warehouse

TABLES = (*SOURCE_TABLES, FILE_ARCHIVE, *(lookup.name for lookup in LOOKUPS))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def expected_table(name: str, data_dir: str | Path) -> pa.Table:
    return run_sql(expected.load_reference_sql(name), data_dir)


def expected_rows(name: str, data_dir: str | Path) -> list[dict]:
    return expected_table(name, data_dir).to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, reference = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, reference)
    )
    assert actual.schema.names == reference.schema.names
    assert actual.schema.types == reference.schema.types
    for row, reference_row in zip(_sorted_rows(actual), _sorted_rows(reference)):
        assert all(
            map(_values_match, row, reference_row)
        ), f"{row} is not {reference_row}"
    assert actual.num_rows == reference.num_rows


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_layer_tag(warehouse: Warehouse, name: str) -> str:
    """Return the layer tag of a table or view in the catalog."""
    tag = warehouse.spark.sql(
        f"SHOW TBLPROPERTIES {warehouse.qualified(name)} ('layer')"
    )
    return tag.first().value


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()
