"""Tests for upserts by key and for current-state tables maintained from a change feed."""

from datetime import date
from functools import partial
from itertools import permutations

import pytest

from tablesync.errors import SchemaMismatch
from tablesync.operators.merge import (
    ChangeFeed,
    CurrentCopy,
    diff_snapshots,
    merge_by_key,
)
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import DailyDestination, KeyRangeDestination
from tests.helpers import (
    after_each_rename,
    assert_rows_equal,
    list_data_files,
    march,
    crash_after_renames,
    values,
)

FEED = ChangeFeed(key="id", changed_at="at", sequence="no", operation="op")
ROW_SCHEMA = "id int, tier string, at timestamp_ntz"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, no int, op string"
INITIAL_SNAPSHOT = [(1, "old", march(30)), (2, "old", None), (3, "old", march(1))]
CHANGE_BATCHES = [
    [(1, "first", march(2), 1, "U"), (2, None, march(5), 2, "D")],
    [(2, "stale", march(4), 3, "U"), (4, None, march(2), 4, "D")],
    [
        (1, None, march(2), 5, "U"),
        (4, "back", march(3), 6, "I"),
        (4, "back", march(3), 6, "I"),
    ],
]
EXPECTED_CURRENT_ROWS = [
    (1, None, march(2)),
    (3, "old", march(1)),
    (4, "back", march(3)),
]


@pytest.fixture(params=[None, 2], ids=["undivided", "by key range"])
def copy(request, spark, frame, tmp_path):
    copy = CurrentCopy(spark, f"{tmp_path}/copy", FEED, keys_per_folder=request.param)
    copy.start_from(frame(ROW_SCHEMA, INITIAL_SNAPSHOT))
    return copy


def test_merge_upserts_rows_and_rewrites_only_affected_partitions(
    spark, frame, tmp_path
):
    schema = "id int, tier string, outcome string"
    destination = KeyRangeDestination(spark, f"{tmp_path}/rows", "id", width=100)
    rows = [(-100, "far", None), (1, "a", None), (2, None, None), (3, "c", None)]
    destination.replace(destination.placed(frame(schema, rows)))
    unaffected_files = list_data_files(tmp_path / "rows" / "key_div_100_mod_512=511")
    updates_df = frame("tier string, id int", [(None, 1), (None, 2), ("d", 4)])

    merge_by_key(destination, updates_df, "id", outcome_as="outcome")
    merged_rows = [(1, None, "updated"), (2, None, "unchanged"), (4, "d", "inserted")]
    assert_rows_equal(
        destination.read().drop(destination.column), [rows[0], rows[3], *merged_rows]
    )
    merge_by_key(destination, updates_df, "id")
    assert_rows_equal(
        destination.read().drop(destination.column), [rows[0], rows[3], *merged_rows]
    )
    assert unaffected_files and unaffected_files < list_data_files(tmp_path / "rows")


@pytest.mark.parametrize(
    "layout",
    [Destination, DailyDestination, partial(KeyRangeDestination, key="id", width=2)],
)
def test_parquet_reader_never_sees_duplicate_keys_during_merge(
    spark, frame, tmp_path, layout
):
    schema = "id int, tier string, window_day date"
    days = [date(2024, 3, 1), date(2024, 3, 2)]
    destination = layout(spark, f"{tmp_path}/rows")
    existing_df = frame(schema, [(n, "old", days[n % 2]) for n in range(8)])
    destination.replace(destination.placed(existing_df))
    updates = [(0, "new", days[1]), (5, "new", days[0]), (8, "new", days[0])]

    def read_parquet_ids() -> list[int]:
        data_files = list_data_files(tmp_path / "rows")
        return values(spark.read.parquet(destination.path), "id") if data_files else []

    with after_each_rename(read_parquet_ids) as id_snapshots:
        merge_by_key(destination, frame(schema, updates), "id")
    assert all(len(ids) == len(set(ids)) for ids in id_snapshots)
    assert id_snapshots[-1] == list(range(9))


def test_restore_previous_rolls_back_only_last_merge(spark, frame, tmp_path):
    destination = Destination(spark, f"{tmp_path}/rows")
    for version in ("v0", "v1"):
        destination.replace(
            frame("id int, tier string", [(n, version) for n in range(8)])
        )
    merge_by_key(destination, frame("id int, tier string", [(0, "merged")]), "id")
    destination.restore_previous()
    assert values(destination.read(), "tier") == ["v1"] * 8


def test_merge_moves_row_across_partitions_without_data_loss(spark, frame, tmp_path):
    schema, (day1, day2, day3) = "id int, window_day date", (
        date(2024, 3, n) for n in (1, 2, 3)
    )
    destination = DailyDestination(spark, f"{tmp_path}/rows")
    destination.replace(frame(schema, [(1, day1), (2, day2)]))
    merge_by_key(destination, frame(schema, [(1, day2), (3, day3)]), "id")
    assert_rows_equal(destination.read(), [(1, day2), (2, day2), (3, day3)])


def test_merge_rejects_column_type_change(spark, frame, tmp_path):
    destination = Destination(spark, f"{tmp_path}/rows")
    destination.replace(frame("id int, size int", [(1, 1)]))
    with pytest.raises(SchemaMismatch):
        merge_by_key(destination, frame("id int, size bigint", [(2, 2)]), "id")


@pytest.mark.parametrize("order", list(permutations(range(3))), ids=str)
def test_merge_handles_out_of_order_and_replayed_batches(copy, frame, order):
    for batch_index in [*order, order[0]]:
        copy.merge(frame(CHANGE_SCHEMA, CHANGE_BATCHES[batch_index]))
    assert_rows_equal(copy.read(), EXPECTED_CURRENT_ROWS)


@pytest.mark.parametrize("renames", range(4))
def test_merge_retry_recovers_from_interrupted_commit(copy, frame, renames):
    batch_df = frame(CHANGE_SCHEMA, sum(CHANGE_BATCHES, []))
    with crash_after_renames(renames):
        copy.merge(batch_df)
    copy.merge(batch_df)
    assert_rows_equal(copy.read(), EXPECTED_CURRENT_ROWS)


@pytest.mark.parametrize("keys_per_folder", [None, 100])
def test_batch_retention_removes_old_batches(spark, frame, tmp_path, keys_per_folder):
    copy = CurrentCopy(spark, f"{tmp_path}/copy", FEED, keys_per_folder, keep_batches=1)
    copy.start_from(frame(ROW_SCHEMA, INITIAL_SNAPSHOT))
    for batch in CHANGE_BATCHES:
        copy.merge(frame(CHANGE_SCHEMA, batch))
    assert_rows_equal(copy.read(), EXPECTED_CURRENT_ROWS)
    assert len({file.parent for file in list_data_files(tmp_path / "_changes")}) == 1


def test_empty_batch_writes_nothing(copy, frame, tmp_path):
    files = list_data_files(tmp_path)
    copy.merge(frame(CHANGE_SCHEMA, []))
    assert list_data_files(tmp_path) == files


def test_change_feed_applies_to_in_memory_dataframe(frame):
    assert_rows_equal(
        FEED.apply(
            frame(ROW_SCHEMA, INITIAL_SNAPSHOT),
            frame(CHANGE_SCHEMA, sum(CHANGE_BATCHES, [])),
        ),
        EXPECTED_CURRENT_ROWS,
    )


def test_diff_snapshots_uses_exact_null_safe_equality(frame):
    schema = "id int, a string, b string"
    old_df = frame(
        schema, [(1, None, None), (2, None, None), (3, None, "x"), (4, "x", "x")]
    )
    new_df = frame(
        schema, [(2, None, None), (3, "", "X"), (4, "x", "x "), (5, None, None)]
    )
    assert_rows_equal(
        diff_snapshots(old_df, new_df, "id", ["b", "a"]),
        [
            (1, "removed", None),
            (3, "changed", "b,a"),
            (4, "changed", "b"),
            (5, "added", None),
        ],
    )
