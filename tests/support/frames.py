"""Helpers for building and comparing small test tables."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def create_df(spark, spec, rows, **defaults):
    """Create a DataFrame for `spec` from dicts, filling missing columns with `defaults` or null."""
    return spec.from_rows(
        spark,
        [tuple((defaults | row).get(name) for name in spec.columns) for row in rows],
    )


def rows_to_dicts(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def query_duckdb(folder, sql):
    """Run a DuckDB query on the Parquet tables in `folder` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        return repr(sorted((name, row[name]) for name in row if name not in float_cols))

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_matches = {
            name: expected_row[name]
            for name in float_cols
            if None not in (actual_row[name], expected_row[name])
            and math.isclose(
                actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-9
            )
        }
        assert actual_row | approx_matches == expected_row
