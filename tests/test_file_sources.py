"""Tests for file-based sources, including column pruning, predicate pushdown and partition pruning."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tablesync.errors import TableSyncError
from tablesync.functions.times import DAY, EPOCH, HOUR
from tablesync.functions.windows import TimeWindow
from tablesync.operators.mapping import map_columns
from tablesync.sources.base import Table
from tablesync.sources.files import FileLayout, FileSource
from tests.helpers import (
    assert_rows_equal,
    march,
    get_query_plan,
    count_scanned_rows,
    values,
)

SCHEMA = "id int, note string, at timestamp_ntz"
ROWS = [(day, f"day {day}", march(day, "02:30")) for day in (8, 9, 10, 11)]
MARCH_10_WINDOW = TimeWindow(march(10), march(11), closed=False)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_read_window_supports_each_file_format(spark, frame, tmp_path, file_format):
    frame(SCHEMA, ROWS).write.save(f"{tmp_path}/events.{file_format}", file_format)
    source = FileSource(
        spark, str(tmp_path), default_layout=FileLayout(file_format, SCHEMA)
    )
    assert_rows_equal(
        source.find("events").read_window("at", MARCH_10_WINDOW), [ROWS[2]]
    )


def test_scan_prunes_unused_columns(spark, frame, tmp_path):
    frame(SCHEMA, ROWS).write.parquet(f"{tmp_path}/events.parquet")
    df = (
        FileSource(spark, str(tmp_path))
        .find("events")
        .read_window("at", MARCH_10_WINDOW)
    )
    plan = get_query_plan(map_columns(df, [("id", "event_id")]))
    assert "ReadSchema: struct<id:int,at:timestamp_ntz>" in plan
    assert "Exchange" not in plan


@pytest.fixture(params=["us", "ms"])
def hundred_days_from(request, spark, tmp_path):
    """Return a factory for a 100-day table with one row per hour and one row group per day."""

    def create_table(start: datetime) -> Table:
        timestamps = [start + HOUR * hour for hour in range(100 * 24)]
        arrow_table = pa.table(
            {"at": pa.array(timestamps, pa.timestamp(request.param))}
        )
        pq.write_table(arrow_table, tmp_path / "events.parquet", row_group_size=24)
        return FileSource(spark, str(tmp_path)).find("events")

    return create_table


def test_read_window_scans_only_overlapping_row_groups(hundred_days_from):
    df = hundred_days_from(march(1)).read_window("AT", TimeWindow(march(10), march(11)))
    assert (df.count(), count_scanned_rows(df)) == (25, 2 * 24)


def test_row_group_skipping_loses_no_rows_near_epoch(hundred_days_from):
    table = hundred_days_from(EPOCH - 9 * DAY)
    for start in (EPOCH - DAY, EPOCH, EPOCH + DAY):
        assert table.read_window("at", TimeWindow(start, start + DAY)).count() == 25


def test_read_window_prunes_declared_day_partitions(spark, frame, tmp_path):
    dated_df = frame(SCHEMA, ROWS).selectExpr("*", "to_date(at) AS day")
    dated_df.write.partitionBy("day").parquet(f"{tmp_path}/events.parquet")
    # Add a deliberately corrupt file so that any scan of this partition fails.
    (tmp_path / "events.parquet" / "day=2024-03-11" / "part-9.parquet").write_text(
        "not Parquet"
    )
    layouts = {"events": FileLayout(day_partitions={"at": "day"})}
    table = FileSource(spark, str(tmp_path), layouts=layouts).find("events")
    assert values(table.read_window("AT", MARCH_10_WINDOW), "id") == [10]


def test_distinguishes_unknown_from_unreachable_tables(spark, frame, tmp_path):
    frame(SCHEMA, ROWS).write.parquet(f"{tmp_path}/outside.parquet")
    discovery_source = FileSource(spark, f"{tmp_path}/tables")
    with pytest.raises(TableSyncError, match="no folder"):
        discovery_source.find("events")

    (tmp_path / "tables").mkdir()
    assert discovery_source.find("events") is None
    assert discovery_source.find("../outside") is None
    with pytest.raises(AnalysisException):
        FileSource(spark, f"{tmp_path}/tables", tables=["events"]).find("events").read()
