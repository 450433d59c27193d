"""Helpers for comparing a Spark result with a DuckDB result or another Spark result."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                *pair
            ), f"{name}: {pair} in {actual.slice(index, 1).to_pylist()}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) of a small DataFrame as sorted tuples, nulls first."""
    collected = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_in_load_order(bookings: DataFrame, column: Column | str) -> list:
    """Collect one column of a small bookings DataFrame, ordered by row id."""
    pairs = bookings.select("row_id", column).collect()
    return [value for _, value in sorted(pairs, key=lambda pair: pair[0])]
