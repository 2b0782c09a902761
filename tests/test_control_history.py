"""Tests for versioned control table state."""

import pytest
from pyspark.errors import PySparkException

from tablesync.errors import ConcurrentUpdate, TableSyncError
from tablesync.functions.windows import TimeWindow, WindowSeries
from tablesync.runs.state import ControlHistory
from tests.helpers import (
    assert_rows_equal,
    make_control_table,
    list_data_files,
    failing,
    march,
    make_window_load,
)

MARCH_9_LOADED_WINDOWS = {1: WindowSeries(TimeWindow(march(9), march(10)), 1)}
NIGHTLY_RUN_TIME = march(10, "02:00")


@pytest.fixture
def history(spark, tmp_path):
    history = ControlHistory(spark, f"{tmp_path}/control")
    control_df = make_control_table(
        spark, make_window_load(1, "events"), make_window_load(2, "events")
    )
    history.initialize(control_df.selectExpr("*", "'billing' AS team"))
    return history


def read_positions(history: ControlHistory):
    return history.read().select("id", "window_start", "executed_at")


def test_advance_is_idempotent(history):
    for _ in range(2):
        history.advance(MARCH_9_LOADED_WINDOWS, NIGHTLY_RUN_TIME)
    assert_rows_equal(
        read_positions(history), [(1, march(10), NIGHTLY_RUN_TIME), (2, march(9), None)]
    )


def test_updates_preserve_other_values(history):
    original_rows = history.read().drop("last_modified").collect()
    history.set_last_modified({2: NIGHTLY_RUN_TIME})
    assert_rows_equal(history.read().drop("last_modified"), original_rows)
    updated_df = history.read().select("id", "last_modified", "team")
    assert_rows_equal(
        updated_df, [(1, None, "billing"), (2, NIGHTLY_RUN_TIME, "billing")]
    )


def test_existing_state_is_not_reinitialized(spark, history):
    history.initialize(make_control_table(spark))
    assert history.read().count() == 2


def test_failed_update_does_not_create_version(history):
    with pytest.raises(PySparkException):
        history.update(failing)
    assert history.current_version() == 0
    assert history.history().count() == 2


def test_rollback_creates_new_version_and_preserves_history(history, tmp_path):
    history.advance(MARCH_9_LOADED_WINDOWS, NIGHTLY_RUN_TIME)
    original_files = list_data_files(tmp_path)
    history.roll_back(0)
    assert original_files < list_data_files(tmp_path)
    assert_rows_equal(
        history.history()
        .where("id = 1")
        .select("version_no", "window_start", "is_current"),
        [(0, march(9), False), (1, march(10), False), (2, march(9), True)],
    )
    with pytest.raises(TableSyncError, match="no version 7"):
        history.roll_back(7)


def test_update_fails_on_concurrent_commit(spark, history, tmp_path):
    def transform_with_concurrent_commit(df):
        ControlHistory(spark, f"{tmp_path}/control").advance(
            MARCH_9_LOADED_WINDOWS, NIGHTLY_RUN_TIME
        )
        return df.limit(1)

    with pytest.raises(ConcurrentUpdate):
        history.update(transform_with_concurrent_commit)
    assert_rows_equal(
        read_positions(history), [(1, march(10), NIGHTLY_RUN_TIME), (2, march(9), None)]
    )


def test_reconfigure_preserves_window_position_of_executed_loads(spark, history):
    history.advance(MARCH_9_LOADED_WINDOWS, NIGHTLY_RUN_TIME)
    updated_loads = [
        make_window_load(load_id, "clicks", window_start=march(1))
        for load_id in (1, 2, 3)
    ]
    history.reconfigure(make_control_table(spark, *updated_loads))
    assert_rows_equal(
        history.read().select("id", "table_name", "window_start"),
        [(1, "clicks", march(10)), (2, "clicks", march(1)), (3, "clicks", march(1))],
    )
