"""Tests for audit reports on non-wallet schemas, with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from tablesync.audits.loads import (
    summarize_late_arrivals,
    measure_lookback_gains,
    summarize_loads,
    audit_window_boundaries,
)
from tablesync.audits.profile import profile_columns
from tablesync.audits.reconcile import Reconciliation
from tablesync.plans.slicing import split_skewed_days
from tests.helpers import assert_rows_equal, march

EVENT_SCHEMA = "id int, at timestamp_ntz"
TWO_HOURS = timedelta(hours=2)


def test_profile_counts_distinct_values_exactly(frame):
    long_prefix, nan = "é" * 500, float("nan")
    rows = [
        (1, f"{long_prefix}a", 0.0, date(2024, 3, 9), None),
        (2, f"{long_prefix}b", -0.0, date(2024, 3, 1), None),
        (3, f"{long_prefix}b", nan, None, None),
        (4, "", nan, None, None),
    ]
    assert_rows_equal(
        profile_columns(
            frame("id int, `a.b` string, ratio double, day date, raw binary", rows)
        ),
        [
            ("id", 4, 0, 4, None, None, None, True),
            ("a.b", 4, 0, 3, 1001, None, None, False),
            ("ratio", 4, 0, 2, None, None, None, False),
            ("day", 4, 2, 2, None, march(1), march(9), False),
            ("raw", 4, 4, 0, None, None, None, False),
        ],
    )


def test_load_summary_attributes_new_keys_to_their_first_load(frame):
    first_load = [(1, march(1), 5), (1, march(1), 5)]
    second_load = [(1, march(1), None), (2, march(2), None)]
    rows = [
        (*row, load_index)
        for load_index, load in enumerate([first_load, second_load])
        for row in load
    ]
    target_df = frame(f"{EVENT_SCHEMA}, size int, night int", rows)
    assert_rows_equal(
        summarize_loads(target_df, "id", "night", "at", "size"),
        [
            (0, 2, 1, 1, march(1), march(1), 10, 2),
            (1, 2, 2, 1, march(1), march(2), 0, 4),
        ],
    )


def test_boundary_audit_double_counts_only_next_midnight(frame):
    timestamps = [
        march(9, "23:59:59"),
        march(9, "23:59:59.000001"),
        march(10),
        march(12),
        None,
    ]
    assert_rows_equal(
        audit_window_boundaries(frame(EVENT_SCHEMA, enumerate(timestamps)), "at"),
        [
            (date(2024, 3, 9), 2, 3, 1, 1, 1),
            (date(2024, 3, 10), 1, 1, 1, 0, 0),
            (date(2024, 3, 12), 1, 1, 1, 0, 0),
        ],
    )


def test_row_arriving_one_microsecond_after_load_is_late(frame):
    arrival_times = [
        march(10, "02:00"),
        march(10, "02:00:00.000001"),
        march(12, "02:00"),
    ]
    schema = "owner int, at timestamp_ntz, arrived timestamp_ntz, size int"
    df = frame(schema, [(7, march(9), arrived_at, 10) for arrived_at in arrival_times])
    late_df = summarize_late_arrivals(
        df, "at", "arrived", TWO_HOURS, amount="size", owner="owner"
    )
    assert_rows_equal(late_df, [(date(2024, 3, 9), 3, 2, 20, 1, 2)])
    gains_df = measure_lookback_gains(df, "at", "arrived", TWO_HOURS)
    assert_rows_equal(gains_df, [(1, 1, 1, 2), (2, 1, 2, 1), (3, 1, 3, 0)])


def test_coverage_gap_ends_at_half_loaded_or_empty_day(frame):
    source_df = frame(EVENT_SCHEMA, enumerate(march(day) for day in (1, 2, 3, 3, 4, 6)))
    target_df = frame(EVENT_SCHEMA, [(2, march(20))] * 2)
    gaps_df = Reconciliation(source_df, target_df, "id", "at").coverage_gaps()
    assert_rows_equal(
        gaps_df.selectExpr("day(first_day)", "day(last_day)"), [(1, 2), (4, 4), (6, 6)]
    )


def test_values_are_compared_with_latest_target_record(frame):
    target_values = ["abc", "ab", "", None, "ABC"]
    source_df = frame(
        f"{EVENT_SCHEMA}, text string",
        [(key, march(key + 1), "abc") for key in range(5)],
    )
    older_rows = [(key, march(1), "older") for key in range(5)]
    newer_rows = [(key, march(3), text) for key, text in enumerate(target_values)]
    target_df = frame(
        "id int, loaded_at timestamp_ntz, text string", older_rows + newer_rows
    )
    reconciliation = Reconciliation(source_df, target_df, "id", "at")
    assert_rows_equal(
        reconciliation.value_differences(["text"], "loaded_at", updated_at="at"),
        [
            (1, "text", march(3), "cut_short", False),
            (2, "text", march(3), "other", False),
            (3, "text", march(3), "null_landed", True),
            (4, "text", march(3), "other", True),
        ],
    )


def test_skewed_days_are_bisected_up_to_max_depth(frame):
    timestamps = [march(9, "13:00")] * 3 + [march(9, "18:00"), march(11), None]
    df = frame(EVENT_SCHEMA, enumerate(timestamps))
    assert_rows_equal(
        split_skewed_days(df, "at", parts=3, max_depth=2),
        [
            (march(9), march(9, "12:00"), 1, 0, False),
            (march(9, "12:00"), march(9, "18:00"), 2, 3, True),
            (march(9, "18:00"), march(10), 2, 1, False),
            (march(11), march(12), 0, 1, False),
        ],
    )
    with pytest.raises(ValueError):
        split_skewed_days(df, "at", parts=3, max_depth=14)
