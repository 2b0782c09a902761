"""Helpers for comparing a job's output rows and schema with a reference SQL query."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    actual_rows = _to_row_counter(actual)
    expected_rows = _to_row_counter(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} rows too many, such as {unexpected[:3]}; "
        f"{len(missing)} too few, such as {missing[:3]}"
    )


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _to_row_counter(table: pa.Table) -> Counter:
    columns = (map(_normalise_nan, column.to_pylist()) for column in table.columns)
    return Counter(zip(*columns))


def _normalise_nan(value: object) -> object:
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
