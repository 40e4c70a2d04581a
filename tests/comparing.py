"""Helpers to compare results as multisets of rows, ignoring order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from skyledger.schema import TABLES
from skyledger.sources.warehouse import Warehouse


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(folder: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            ).fetchall()
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"extra {actual[len(expected) :][:3]}, missing {expected[len(actual) :][:3]}"


def published(spark, folder) -> dict[str, list[tuple]]:
    warehouse = Warehouse(spark, folder)
    return {
        name: collect_rows(warehouse.read(name))
        for name in warehouse.db
        if name in warehouse
    }


def assert_same_tables(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)


def _row_sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        f"{value:.6e}" if isinstance(value, float) else str(value)
        for value in floats_last
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
