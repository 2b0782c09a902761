"""Tests for time window arithmetic, using Python datetime comparisons as the reference."""

from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablesync.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    ceil_steps,
    floor_steps,
    timestamp,
)
from tablesync.functions.windows import RunTimes, TimeWindow, WindowSeries
from tablesync.sources.base import FrameTable
from tests.helpers import assert_rows_equal, march, values

SAMPLE_TIMESTAMPS = [
    march(day, time_of_day)
    for day in range(7, 15)
    for time_of_day in (
        "00:00",
        "00:00:00.000001",
        "02:30",
        "12:00",
        "23:59:59",
        "23:59:59.999999",
    )
] + [datetime(1969, 12, 31, 23, 59, 59), datetime(2099, 12, 31)]

WINDOWS = {
    "closed": TimeWindow(march(9), march(10)),
    "half-open": TimeWindow(march(9), march(10), closed=False),
    "to the last second": TimeWindow(march(9), march(9, "23:59:59")),
    "in the skipped hour": TimeWindow(march(9, "02:30"), march(10, "02:30")),
    "three days": TimeWindow(march(8, "12:00"), march(11, "12:00")),
    "an instant": TimeWindow(march(9), march(9)),
    "reversed": TimeWindow(march(10), march(9)),
}
parametrize_windows = pytest.mark.parametrize("window", WINDOWS.values(), ids=WINDOWS)

timestamp_strategy = st.datetimes(march(1), march(31))
steps = st.timedeltas(HOUR, 9 * DAY)


def window_contains(window: TimeWindow, ts: datetime) -> bool:
    if window.closed:
        return window.start <= ts <= window.end
    return window.start <= ts < window.end


@pytest.fixture
def moments(frame):
    return frame("at timestamp_ntz", [(ts,) for ts in [*SAMPLE_TIMESTAMPS, None]])


@parametrize_windows
def test_read_window_filters_timestamp_ntz_date_and_timestamp_columns(frame, window):
    rows = [
        (n, ts, ts.date(), ts.replace(tzinfo=UTC))
        for n, ts in enumerate(SAMPLE_TIMESTAMPS)
    ]
    schema = "n int, local timestamp_ntz, day date, instant timestamp"
    table = FrameTable(frame(schema, [*rows, (-1, None, None, None)]))
    expected_ids = [
        n for n, ts in enumerate(SAMPLE_TIMESTAMPS) if window_contains(window, ts)
    ]
    midnights = [datetime(ts.year, ts.month, ts.day) for ts in SAMPLE_TIMESTAMPS]

    assert values(table.read_window("LOCAL", window), "n") == expected_ids
    assert values(table.read_window("instant", window), "n") == expected_ids
    assert values(table.read_window("day", window), "n") == [
        n for n, midnight in enumerate(midnights) if window_contains(window, midnight)
    ]


@parametrize_windows
@pytest.mark.parametrize("step", [DAY, 7 * HOUR], ids=str)
def test_series_assigns_row_to_every_containing_window(moments, window, step):
    series = WindowSeries(window, 4, step)
    starts_by_ts = {
        ts: [w.start for w in series if window_contains(w, ts)]
        for ts in SAMPLE_TIMESTAMPS
    }

    labelled_df = series.label(moments, col("at"), "start")
    assert_rows_equal(
        labelled_df,
        [(ts, start) for ts, starts in starts_by_ts.items() for start in starts],
    )
    first_start_df = moments.select("at", series.first_start_holding(col("at")))
    assert_rows_equal(
        first_start_df,
        [
            (ts, min(starts_by_ts.get(ts, []), default=None))
            for ts in [*SAMPLE_TIMESTAMPS, None]
        ],
    )


def test_finds_first_run_at_or_after_timestamp(moments):
    runs = RunTimes(march(9, "02:30"), march(12, "12:00"))
    expected = [
        (ts, next((run for run in runs.to_list() if run >= ts), None))
        for ts in SAMPLE_TIMESTAMPS
    ]
    result_df = moments.select("at", runs.first_at_or_after(col("at")))
    assert_rows_equal(result_df, [*expected, (None, None)])


def test_floor_and_ceil_steps_are_exact_for_positive_and_negative_intervals(moments):
    origin = march(10, "02:30")
    elapsed = col("at") - timestamp(origin)
    result_df = moments.dropna().select(
        "at", floor_steps(elapsed, DAY), ceil_steps(elapsed, DAY)
    )
    assert_rows_equal(
        result_df,
        [
            (ts, (ts - origin) // DAY, -((origin - ts) // DAY))
            for ts in SAMPLE_TIMESTAMPS
        ],
    )


@given(timestamp_strategy, timestamp_strategy, st.booleans(), steps)
def test_slices_cover_window_without_gaps_or_overlap(start, end, closed, width):
    window = TimeWindow(start, end, closed)
    slices = window.slices(width)
    bounds = {start, end, slices[-1].start, slices[0].end}
    for ts in {
        bound + offset * MICROSECOND for bound in bounds for offset in (-1, 0, 1)
    }:
        assert sum(
            window_contains(subwindow, ts) for subwindow in slices
        ) == window_contains(window, ts)


@given(timestamp_strategy, timestamp_strategy, steps)
def test_due_windows_are_exactly_those_that_have_ended(end, until, step):
    first_window = TimeWindow(end - DAY, end)
    due_windows = WindowSeries.due(first_window, until, step)
    assert all(window.end <= until for window in due_windows)
    assert first_window.shifted(step * due_windows.count).end > until


@given(timestamp_strategy, timestamp_strategy, timestamp_strategy)
def test_window_and_its_complement_cover_each_timestamp_once(start, end, sample_ts):
    for window in (TimeWindow(start, end), TimeWindow(start, end, closed=False)):
        intervals = (window, *window.surroundings())
        for ts in (start, end, sample_ts):
            assert (
                sum(interval.start <= ts <= interval.last for interval in intervals)
                == 1
            )


@given(timestamp_strategy, timestamp_strategy, timestamp_strategy, steps)
def test_after_returns_runs_strictly_later_than_cutoff(
    first, last, cutoff, step: timedelta
):
    runs = RunTimes(first, last, step)
    assert runs.after(cutoff).to_list() == [
        run for run in runs.to_list() if run > cutoff
    ]
