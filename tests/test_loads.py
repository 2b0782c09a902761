"""Tests for single loads and backfills."""

from datetime import date, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from tablesync.errors import MappingError
from tablesync.functions.windows import RunTimes, TimeWindow, WindowSeries
from tablesync.operators.backfill import (
    MonthlyBackfill,
    backfill,
    load_by_day,
    load_history,
    reload_days,
)
from tablesync.operators.incremental import (
    HighWaterMarkLoad,
    append_windows_by_key,
    load_with_lookback,
)
from tablesync.operators.loads import load_full, load_window
from tablesync.operators.mapping import Shape, map_columns
from tablesync.operators.quarantine import load_by_text_time, load_complete_rows
from tablesync.operators.records import (
    LoadedWindows,
    LoadMetrics,
    get_windows_for_run,
    get_loaded_windows,
)
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import DailyDestination, WindowedDestination
from tablesync.sources.base import FrameTable
from tests.helpers import (
    assert_rows_equal,
    with_read_counter,
    list_data_files,
    march,
    stopped_at,
    values,
)

EVENT_SCHEMA = "id int, at timestamp_ntz"
EVENTS = [
    (1, march(9)),
    (2, march(9, "23:59:59.5")),
    (3, march(10)),
    (3, march(10)),
    (4, march(10, "02:30")),
    (5, march(13, "06:00")),
    (6, None),
]
MARCH_9_WINDOW = TimeWindow(march(9), march(10))


@pytest.fixture
def events(frame):
    return FrameTable(frame(EVENT_SCHEMA, EVENTS))


@pytest.fixture
def windows(spark, tmp_path):
    return WindowedDestination(spark, f"{tmp_path}/windows")


def test_column_mappings_apply_simultaneously(frame):
    df = frame("a int, b int, `c.d` int", [(1, 2, 3)])
    mapped_df = map_columns(
        df, [("A", "b"), ("b", "a"), ("c.d", "select"), ("a", "x `y`.é")]
    )
    assert mapped_df.first().asDict() == {"b": 1, "a": 2, "select": 3, "x `y`.é": 1}


@pytest.mark.parametrize(
    "mapping",
    [
        [("nothing", "x")],
        [(None, "x")],
        [("id", "")],
        [("id", None)],
        [("id", "x"), ("at", "X")],
    ],
    ids=str,
)
def test_invalid_mapping_is_rejected_before_writing(spark, events, tmp_path, mapping):
    with pytest.raises(MappingError):
        load_full(events, Destination(spark, f"{tmp_path}/copy"), Shape(mapping))
    assert not list_data_files(tmp_path)


@pytest.mark.parametrize("column", ["id", "nothing"])
def test_load_window_requires_time_column(events, windows, column):
    with pytest.raises(MappingError):
        load_window(events, column, MARCH_9_WINDOW, windows)


def test_load_window_is_idempotent(events, windows):
    shape = Shape([("at", "happened_at"), ("id", "event_id")])
    for _ in range(2):
        metrics = load_window(
            events, "at", MARCH_9_WINDOW, windows, shape, run_time=march(11)
        )
    assert values(windows.rows(), "event_id") == [1, 2, 3, 3]
    assert metrics == LoadMetrics(4, march(9), march(10), run_time=march(11))
    assert get_windows_for_run(windows, march(11)).receipt == metrics


def test_empty_first_window_creates_readable_destination(spark, events, windows):
    assert load_window(
        events, "at", TimeWindow(march(1), march(2)), windows
    ) == LoadMetrics(0)
    assert spark.read.parquet(windows.path).columns == ["id", "at", windows.LABEL]
    assert windows.rows().isEmpty()


def _run_full_load(spark, table, output_dir):
    assert load_full(table, Destination(spark, f"{output_dir}/rows")).rows == len(
        EVENTS
    )


def _run_high_water_mark_load(spark, table, output_dir):
    load = HighWaterMarkLoad(spark, f"{output_dir}/rows", f"{output_dir}/log")
    load.run(table, "id", "at", "at", RunTimes(march(10), march(14)))


def _run_lookback_load(spark, table, output_dir):
    destination = Destination(spark, f"{output_dir}/rows")
    destination.create(StructType.fromDDL(f"{EVENT_SCHEMA}, run_day date"))
    load_with_lookback(
        table, "id", "at", "at", 3, RunTimes(march(10), march(14)), destination
    )


def _run_cutover_load(spark, table, output_dir):
    destination = WindowedDestination(spark, f"{output_dir}/rows")
    append_windows_by_key(
        table, "id", "at", WindowSeries(MARCH_9_WINDOW, 5), destination
    )


def _run_complete_rows_load(spark, table, output_dir):
    destinations = (
        Destination(spark, f"{output_dir}/{name}") for name in ("good", "bad")
    )
    load_complete_rows(table.read(), ["at"], lambda df: df, *destinations)


def _run_text_time_load(spark, table, output_dir):
    destinations = DailyDestination(spark, f"{output_dir}/good"), Destination(
        spark, f"{output_dir}/bad"
    )
    load_by_text_time(
        table.read().selectExpr("string(at) AS text"), "text", "at", *destinations
    )


@pytest.mark.parametrize(
    "load",
    [
        _run_full_load,
        _run_high_water_mark_load,
        _run_lookback_load,
        _run_cutover_load,
        _run_complete_rows_load,
        _run_text_time_load,
    ],
)
def test_load_reads_each_source_row_once(spark, events, tmp_path, load):
    read_counter = spark.sparkContext.accumulator(0)
    load(spark, FrameTable(with_read_counter(events.read(), read_counter)), tmp_path)
    assert read_counter.value == len(EVENTS)


def test_retried_tasks_count_and_write_rows_exactly_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    destination = Destination(spark, f"{tmp_path}/copy")
    assert load_full(FrameTable(df), destination).rows == 50_000
    assert values(destination.read(), "id") == list(range(50_000))


@pytest.mark.parametrize(("gather_files", "files"), [(False, 20), (True, 1)])
def test_gather_files_reduces_output_file_count(spark, tmp_path, gather_files, files):
    table = FrameTable(spark.range(100, numPartitions=20))
    shape = Shape(gather_files=gather_files)
    assert load_full(table, Destination(spark, f"{tmp_path}/copy"), shape).rows == 100
    assert len(list_data_files(tmp_path)) == files


@pytest.mark.parametrize(
    "shape",
    [Shape(), Shape([("id", "at")]), Shape(transform=lambda df: df.groupBy().count())],
    ids=["plain", "mapped", "aggregated"],
)
def test_backfill_matches_sequential_window_loads(
    spark, events, windows, tmp_path, shape
):
    series = WindowSeries(MARCH_9_WINDOW, 3)
    sequential_destination = WindowedDestination(spark, f"{tmp_path}/single")
    window_metrics = [
        load_window(events, "at", window, sequential_destination, shape)
        for window in series
    ]
    assert backfill(events, "at", series, windows, shape) == sum(
        window_metrics, LoadMetrics(0)
    )
    assert_rows_equal(windows.read(), sequential_destination.read().collect())
    expected_windows = [LoadedWindows(series, "at", tuple(shape.mapping))]
    assert (
        get_loaded_windows(windows)
        == get_loaded_windows(sequential_destination)
        == expected_windows
    )


def test_backfill_overwrites_only_requested_windows(events, windows):
    backfill(events, "at", WindowSeries(MARCH_9_WINDOW, 5), windows)
    backfill(
        FrameTable(events.read().where("id = 1")),
        "at",
        WindowSeries(MARCH_9_WINDOW, 2),
        windows,
    )
    assert values(windows.rows(), "id") == [1, 5]


def test_half_open_history_load_writes_each_row_once_across_reruns(events, windows):
    for _ in range(2):
        load_history(events, "at", march(20, "06:00"), windows)
    assert_rows_equal(windows.rows(), EVENTS[:-1])
    assert windows.window_starts() == [
        march(8, "06:00"),
        march(9, "06:00"),
        march(13, "06:00"),
    ]


def test_local_day_partitions_handle_dst_transitions(spark, frame, tmp_path):
    expected = [
        (1, march(10, "04:59:59"), date(2024, 3, 9)),
        (2, march(10, "05:00"), date(2024, 3, 10)),
        (3, march(11, "04:00"), date(2024, 3, 11)),
        (4, datetime(2024, 11, 4, 4, 30), date(2024, 11, 3)),
        (5, None, None),
    ]
    table = FrameTable(frame(EVENT_SCHEMA, [row[:2] for row in expected]))
    destination = DailyDestination(spark, f"{tmp_path}/days")
    load_by_day(table, "at", destination, zone="America/New_York")
    assert_rows_equal(destination.read(), expected)


def test_reloaded_days_match_current_source(spark, frame, events, tmp_path):
    destination = DailyDestination(spark, f"{tmp_path}/days")
    load_by_day(events, "at", destination)
    updated_table = FrameTable(
        frame(EVENT_SCHEMA, [(7, march(9, "12:00")), (8, march(13))])
    )
    for _ in range(2):
        reload_days(
            updated_table, "at", date(2024, 3, 9), date(2024, 3, 12), destination
        )
    assert values(destination.read(), "id") == [5, 6, 7]


def test_monthly_backfill_resumes_from_checkpoint_without_duplicates(
    spark, frame, tmp_path
):
    rows = [
        (month, datetime(2024, month, day))
        for month in (1, 2, 4)
        for day in (1, 29, 29)
    ]
    table = FrameTable(frame(EVENT_SCHEMA, rows))
    paths = (f"{tmp_path}/data", f"{tmp_path}/progress")
    with stopped_at(MonthlyBackfill, "record", calls_before=1):
        MonthlyBackfill(spark, *paths).run(table, "at")
    january_files = list_data_files(tmp_path / "data" / "window_month=2024-01-01")

    resumed = MonthlyBackfill(spark, *paths)
    assert values(resumed.destination.read(), "id") == [1, 1, 1, 2, 2, 2]
    resumed.run(table, "at")
    assert_rows_equal(resumed.destination.read().select("id", "at"), rows)
    assert_rows_equal(
        resumed.finished(), [(date(2024, m, 1), n) for m, n in [(1, 1), (2, 2), (4, 2)]]
    )
    assert (
        list_data_files(tmp_path / "data" / "window_month=2024-01-01") == january_files
    )


def test_monthly_backfill_handles_min_and_max_timestamps(spark, frame, tmp_path):
    rows = [(1, datetime.min), (2, datetime.max)]
    monthly_backfill = MonthlyBackfill(
        spark, f"{tmp_path}/data", f"{tmp_path}/progress"
    )
    monthly_backfill.run(FrameTable(frame(EVENT_SCHEMA, rows)), "at")
    assert_rows_equal(monthly_backfill.destination.read().select("id", "at"), rows)
