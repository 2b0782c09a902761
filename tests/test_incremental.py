"""Tests for incremental loads of late and changed rows: batched runs must match sequential runs."""

import pytest

from tablesync.errors import LayoutConflict, TableSyncError
from tablesync.functions.windows import RunTimes, TimeWindow, WindowSeries
from tablesync.operators.incremental import (
    HighWaterMarkLoad,
    append_new_keys,
    append_windows_by_key,
    load_with_lookback,
)
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import WindowedDestination
from tablesync.sources.base import FrameTable
from tests.helpers import assert_rows_equal, march, stopped_at, values

SCHEMA = "id int, at timestamp_ntz, arrived timestamp_ntz"
ROWS = [
    (1, march(8, "10:00"), march(8, "10:00")),
    (2, march(8, "09:00"), march(10, "02:00")),
    (3, march(8, "09:00"), march(10, "02:00:00.000001")),
    (4, march(10), march(7)),
    (5, march(10, "23:00"), march(10, "23:00")),
    (6, march(11, "23:00"), march(20)),
]
NIGHTLY_RUNS = RunTimes(march(9, "02:00"), march(12, "02:00"))
SCHEDULES = {
    "at once": [NIGHTLY_RUNS],
    "one by one": list(map(RunTimes.once, NIGHTLY_RUNS.to_list())),
}
parametrize_schedules = pytest.mark.parametrize(
    "schedule", SCHEDULES.values(), ids=SCHEDULES
)


@pytest.fixture
def marked(spark, tmp_path):
    return HighWaterMarkLoad(spark, f"{tmp_path}/rows", f"{tmp_path}/log")


@parametrize_schedules
def test_lookback_loads_each_row_in_first_eligible_run(
    spark, frame, tmp_path, schedule
):
    table = FrameTable(frame(SCHEMA, [*ROWS, (7, None, march(9))]))
    destination = Destination(spark, f"{tmp_path}/rows")
    for runs in [*schedule, NIGHTLY_RUNS]:
        load_with_lookback(table, "id", "at", "arrived", 2, runs, destination)
    run_days_df = destination.read().selectExpr("id", "day(run_day)")
    assert_rows_equal(run_days_df, [(1, 9), (2, 10), (4, 11), (5, 11)])


@parametrize_schedules
def test_high_water_mark_loads_newer_rows_and_counts_missed_rows(
    frame, marked, schedule
):
    table = FrameTable(frame(SCHEMA, ROWS * 2))
    for runs in [*schedule, NIGHTLY_RUNS]:
        marked.run(table, "id", "at", "arrived", runs)
    assert values(marked.destination.read(), "id") == [1, 4, 5]
    assert_rows_equal(
        marked.log.read().selectExpr(
            "day(run_at)", "mark", "rows_loaded", "rows_missed"
        ),
        [
            (9, march(10), 2, 0),
            (10, march(10), 0, 1),
            (11, march(10, "23:00"), 1, 1),
            (12, march(10, "23:00"), 0, 0),
        ],
    )


def test_high_water_mark_does_not_require_commit_time(frame, marked):
    first_run, second_run = map(RunTimes.once, NIGHTLY_RUNS.to_list()[:2])
    marked.run(FrameTable(frame(SCHEMA, ROWS[:1])), "id", "at", "at", first_run)
    late_row = (8, march(8, "11:00"), None)
    marked.run(
        FrameTable(frame(SCHEMA, [*ROWS[:2], late_row])), "id", "at", "at", second_run
    )
    assert values(marked.destination.read(), "id") == [1, 8]


def test_crash_before_saving_high_water_mark_causes_no_duplicates(frame, marked):
    table = FrameTable(frame(SCHEMA, ROWS))
    with stopped_at(Destination, "append"):
        marked.run(table, "id", "at", "arrived", NIGHTLY_RUNS)
    assert marked.destination.exists() and not marked.log.exists()
    marked.run(table, "id", "at", "arrived", NIGHTLY_RUNS)
    assert values(marked.destination.read(), "id") == [1, 4, 5]


def test_append_new_keys_rejects_null_keys(spark, frame, tmp_path):
    with pytest.raises(TableSyncError, match="no id"):
        append_new_keys(
            frame("id int", [(1,), (None,)]), "id", Destination(spark, str(tmp_path))
        )


def test_cutover_requires_opt_in_and_appends_only_new_keys(spark, frame, tmp_path):
    Destination(spark, f"{tmp_path}/rows").replace(frame(SCHEMA, ROWS[:4]))
    destination = WindowedDestination(spark, f"{tmp_path}/rows")
    table = FrameTable(frame(SCHEMA, ROWS))
    series = WindowSeries(TimeWindow(march(9), march(11)), 2)
    with pytest.raises(LayoutConflict):
        append_windows_by_key(table, "id", "at", series, destination)
    for _ in range(2):
        append_windows_by_key(table, "id", "at", series, destination, allow_switch=True)
    assert_rows_equal(destination.rows(), ROWS)
