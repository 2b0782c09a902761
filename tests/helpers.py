"""Test helpers for building small tables, inspecting results and injecting failures."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablesync.plans.configuration import CONTROL_SCHEMA, FULL, INCREMENTAL
from tablesync.session import create_small_df
from tablesync.sources.base import FrameTable, Source, Table
from tablesync.storage import StoragePath

# Wallet test datasets. Each has a matching ``<name>_dir`` fixture.
TABLE_SETS = ("sample", "odd", "empty")


class SimulatedCrash(BaseException):
    """Simulates a killed job: nothing in the library catches this exception."""


class FakeSource(Source):
    """A source backed by DataFrames. Pass an exception to simulate an unreachable table."""

    def __init__(self, **tables: DataFrame | Exception):
        self.tables = tables

    def find(self, table_name: str, schema_name: str | None = None) -> Table | None:
        entry = self.tables.get(table_name)
        if isinstance(entry, Exception):
            raise entry
        return None if entry is None else FrameTable(entry)


def march(day: int, time_of_day: str = "00:00") -> datetime:
    """Return a datetime in March 2024. New York's DST gap is 02:00 to 03:00 on the 10th."""
    return datetime.fromisoformat(f"2024-03-{day:02} {time_of_day}")


def make_frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema)
    return create_small_df(
        spark,
        (dict(zip(parsed_schema.names, row, strict=True)) for row in rows),
        parsed_schema,
    )


def make_full_load(load_id: int, table: str, **overrides: object) -> dict:
    destination = {"dest_location": "lake/", "file_name": f"load_{load_id}"}
    return {
        "id": load_id,
        "table_name": table,
        "is_incremental": FULL,
        **destination,
    } | overrides


def make_window_load(load_id: int, table: str, **overrides: object) -> dict:
    """Return a control row whose next window is 9 March, on the column ``at``."""
    window = {"window_column": "at", "window_start": march(9), "window_end": march(10)}
    return (
        make_full_load(load_id, table, is_incremental=INCREMENTAL, **window) | overrides
    )


def make_control_table(spark: SparkSession, *loads: dict) -> DataFrame:
    return create_small_df(spark, loads, CONTROL_SCHEMA)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual_rows = Counter(map(tuple, df.collect()))
    expected_rows = Counter(map(tuple, expected))
    assert (
        actual_rows == expected_rows
    ), f"too many: {list(actual_rows - expected_rows)}; too few: {list(expected_rows - actual_rows)}"


def values(df: DataFrame, column: str) -> list:
    return sorted(row[column] for row in df.collect())


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*part-*.parquet"))


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free query and return the number of rows that its scan decoded."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def with_read_counter(rows: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema)


def failing(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail on execution."""
    return rows.repartition(2).where(
        "assert_true(spark_partition_id() < 0, 'unreadable') IS NULL"
    )


@contextmanager
def stopped_at(
    target_class: type, method: str, calls_before: int = 0
) -> Iterator[None]:
    """Patch a method to crash after ``calls_before`` calls, and assert that the block crashes."""
    original = getattr(target_class, method)
    allowed_calls = iter(range(calls_before))

    def call_or_crash(*args, **kwargs):
        if next(allowed_calls, None) is None:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target_class, method, call_or_crash)
        yield


@contextmanager
def after_each_rename(callback: Callable[[], object]) -> Iterator[list]:
    """Call ``callback`` after every rename in the block, and yield the list of its results."""
    original_move, results = StoragePath.move_to, []

    def move_and_record(source: StoragePath, target: StoragePath) -> None:
        original_move(source, target)
        results.append(callback())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoragePath, "move_to", move_and_record)
        yield results


def crash_after_renames(count: int):
    return stopped_at(StoragePath, "move_to", calls_before=count)
