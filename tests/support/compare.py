"""Helpers to compare tables, ignoring row order and allowing for floating-point error."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from downfield.definitions import sql_definition


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with a view for every table in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{pattern}'")
        return pa.table(connection.sql(statement))


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run a job's SQL definition to get its expected output."""
    return run_sql(data_dir, sql_definition(name))


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by the `order_by` columns if given."""
    return [
        row[column] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same schema and rows, including duplicate counts."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: (actual_value, expected_value)
            for name, actual_value, expected_value in zip(
                actual.column_names, actual_row, expected_row, strict=True
            )
            if actual_value != expected_value
            and not _values_match(actual_value, expected_value, tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return False
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )
