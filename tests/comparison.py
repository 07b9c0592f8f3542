"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skysieve.schema import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the local time zone."""
    return _cast_timestamps_to_utc(df.toArrow()).to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return _cast_timestamps_to_utc(conn.sql(query).to_arrow_table())


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a SQL query's result."""
    actual = _cast_timestamps_to_utc(df.toArrow())
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    rounded_avg_sql = "round(avg(battery_voltage), 3)"
    if rounded_avg_sql in query:
        unrounded = run_sql(
            query.replace(rounded_avg_sql, "avg(battery_voltage)"), data_dir
        )
        actual, expected = _check_millivolts(
            _sort_table(actual), _sort_table(unrounded)
        )
    _assert_tables_equal(actual, expected)


def assert_rows(df: DataFrame, expected: Iterable[tuple | dict]) -> None:
    """Assert that a DataFrame matches the expected rows (tuples or dicts), ignoring row order."""
    actual = _cast_timestamps_to_utc(df.toArrow())
    column_names = actual.schema.names
    expected_rows = [
        (
            {name: row[name] for name in column_names}
            if isinstance(row, dict)
            else dict(zip(column_names, row, strict=True))
        )
        for row in expected
    ]
    _assert_tables_equal(actual, pa.Table.from_pylist(expected_rows, actual.schema))


def _check_millivolts(
    actual: pa.Table, unrounded: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Check the rounded average voltage and return both tables without that column.

    A mean halfway between two millivolts may round either way, depending on summation order.
    """
    column = "avg_battery_voltage"
    actual_avg = actual[column].to_numpy()
    unrounded_avg = unrounded[column].to_numpy()
    assert (actual_avg == actual_avg.round(3)).all() and (
        abs(actual_avg - unrounded_avg) <= 0.0005 + 1e-9
    ).all()
    return actual.drop_columns(column), unrounded.drop_columns(column)


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        matches = pc.equal(actual_col, expected_col)
        if pa.types.is_floating(actual_col.type):
            tolerance = pc.add(pc.multiply(pc.abs(expected_col), 1e-9), 1e-9)
            matches = pc.or_(
                matches,
                pc.less(pc.abs(pc.subtract(actual_col, expected_col)), tolerance),
            )
        matches = pc.coalesce(
            matches, pc.and_(actual_col.is_null(), expected_col.is_null())
        )
        mismatch_indices = np.flatnonzero(~matches.to_numpy().astype(bool))
        first_mismatch = mismatch_indices[:1]
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, first in\n"
            f"{actual.take(first_mismatch).to_pylist()} instead of\n{expected.take(first_mismatch).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        (c.name, utc_type if pa.types.is_timestamp(c.type) else c.type)
        for c in table.schema
    ]
    return table.cast(pa.schema(columns))
