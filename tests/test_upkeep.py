"""Tests that table maintenance jobs are idempotent and rewrite only the affected data."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tablesync.audits.checksums import collect_checksums, verify_checksums
from tablesync.errors import LayoutConflict, VerificationFailed
from tablesync.operators import dedup
from tablesync.operators.backfill import load_by_day
from tablesync.operators.compaction import compact
from tablesync.operators.repair import repair
from tablesync.operators.upkeep import (
    deduplicate,
    fill_added_columns,
    propagate_deletes,
    roll_back_loads,
    undo_window_overlap,
)
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import (
    DailyDestination,
    PartitionedDestination,
    WindowedDestination,
)
from tablesync.sources.base import FrameTable
from tests.helpers import assert_rows_equal, list_data_files, march, stopped_at, values

EVENT_SCHEMA = "id int, at timestamp_ntz"
LOADED_EVENT_SCHEMA = f"{EVENT_SCHEMA}, loaded_at timestamp_ntz"
LOAD_BATCHES = [
    [(1, march(1, "08:00"), march(2)), (2, march(1, "09:00"), march(2))],
    [
        (2, None, march(3)),
        (3, march(2, "08:00"), march(3)),
        (3, march(2, "08:00"), march(3)),
    ],
]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landed"


@pytest.fixture
def destination(spark, folder):
    return Destination(spark, str(folder))


@pytest.fixture
def first_load_files(destination, frame, folder):
    """Write one file per load to the destination and return the first load's files."""
    destination.append(frame(LOADED_EVENT_SCHEMA, LOAD_BATCHES[0]).coalesce(1))
    files = list_data_files(folder)
    destination.append(frame(LOADED_EVENT_SCHEMA, LOAD_BATCHES[1]).coalesce(1))
    return files


@pytest.fixture(params=["undivided", "by load"])
def loaded(request, spark, frame, folder):
    """Return a destination with both loads, and the files that must survive rewriting the second."""
    if request.param == "undivided":
        destination = Destination(spark, str(folder))
    else:
        destination = WindowedDestination(spark, str(folder), label="loaded_at")
    destination.append(frame(LOADED_EVENT_SCHEMA, LOAD_BATCHES[0]))
    preserved_files = list_data_files(folder) if request.param == "by load" else set()
    destination.append(frame(LOADED_EVENT_SCHEMA, LOAD_BATCHES[1]))
    return destination, preserved_files


@pytest.fixture
def lossy_writes(monkeypatch):
    """Return a function that patches subsequent partitioned writes to drop the row with id 1."""
    original_writer = PartitionedDestination._writer

    def lossy_writer(destination, df, *args):
        return original_writer(destination, df.where("id != 1"), *args)

    return lambda: monkeypatch.setattr(PartitionedDestination, "_writer", lossy_writer)


def test_deduplicate_keeps_latest_record_intact(destination, first_load_files):
    latest_rows = [LOAD_BATCHES[0][0], *LOAD_BATCHES[1][:2]]
    for counts in ([1, 2, 2], [1, 1, 1]):
        deduplicate(destination, "id", "loaded_at", count_as="copies")
        assert_rows_equal(
            destination.read(),
            [(*row, count) for row, count in zip(latest_rows, counts)],
        )


def test_window_overlap_is_removed_once_per_boundary(destination, frame):
    day1_row = (1, march(1))
    noon_row = (2, march(1, "12:00"))
    day2_row = (3, march(2))
    day3_row = (4, march(3))
    destination.append(
        frame(EVENT_SCHEMA, [day1_row, noon_row, day2_row, day2_row, day3_row] * 2)
    )
    for _ in range(2):
        undo_window_overlap(
            destination, "at", march(9), first_start=march(1), last_end=march(3)
        )
        assert_rows_equal(
            destination.read(), [day1_row, noon_row, day2_row, day3_row] * 2
        )

    destination.append(frame(EVENT_SCHEMA, [day3_row] * 2))
    undo_window_overlap(
        destination, "at", march(9), first_start=march(1), last_end=march(4)
    )
    assert_rows_equal(destination.read(), [day1_row, noon_row, day2_row, day3_row] * 2)


def test_second_overlap_repair_processes_only_new_boundaries(destination, frame):
    duplicate_row = (1, march(1))
    far_future_row = (2, datetime(2099, 1, 1))
    new_row = (3, march(2))
    destination.append(
        frame(EVENT_SCHEMA, [duplicate_row, duplicate_row, far_future_row] * 2)
    )
    undo_window_overlap(destination, "at", march(9))
    destination.append(frame(EVENT_SCHEMA, [new_row] * 2))
    undo_window_overlap(destination, "at", march(9))
    assert_rows_equal(
        destination.read(), [duplicate_row, duplicate_row, far_future_row, new_row]
    )


def test_added_columns_are_backfilled_by_key_without_changing_existing_data(
    destination, frame
):
    destination.append(
        frame("id int, size int", [(1, 10), (1, 10), (2, 20), (None, 30)])
    )
    source_df = frame(
        "id int, size int, color string", [(1, 99, "red"), (3, 99, "blue")]
    )
    for _ in range(2):
        fill_added_columns(destination, source_df, "id", ["color"])
        expected = [(1, 10, "red"), (1, 10, "red"), (2, 20, None), (None, 30, None)]
        assert_rows_equal(destination.read(), expected)
    with pytest.raises(VerificationFailed):
        fill_added_columns(destination, source_df.union(source_df), "id", ["color"])
    assert_rows_equal(destination.read(), expected)


def test_halve_duplicates_is_exact_when_split_across_tasks(frame, monkeypatch):
    monkeypatch.setattr(dedup, "COPIES_PER_SHARE", 3)
    df = frame(
        "id int, doubled boolean", [(None, True)] * 20 + [(1, False), (2, None)] * 2
    )
    halved_df = dedup.halve_duplicates(df, col("doubled"))
    assert_rows_equal(halved_df, [(None, True)] * 10 + [(1, False), (2, None)] * 2)


def test_except_all_distributes_skewed_duplicates_across_partitions(spark):
    duplicates_df = spark.range(1_000_000).selectExpr("0 AS id")
    remaining_df = dedup.except_all(duplicates_df, duplicates_df.limit(1))
    rows_per_partition = values(
        remaining_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_partition) == 999_999
    assert len(rows_per_partition) == min(100, spark.sparkContext.defaultParallelism)


def test_deletes_are_archived_exactly_once_after_crash(spark, loaded, folder):
    destination, preserved_files = loaded
    source_df = spark.range(1, 3)
    archive = Destination(spark, f"{folder.parent}/archive")
    with stopped_at(type(destination), "rewrite_parts"):
        propagate_deletes(destination, source_df, "id", archive)
    for _ in range(2):
        propagate_deletes(destination, source_df, "id", archive)
        assert values(destination.read(), "id") == [1, 2, 2]
        assert_rows_equal(archive.read(), LOAD_BATCHES[1][1:])
    assert preserved_files < list_data_files(folder)


def test_rollback_is_logged_exactly_once_after_crash(spark, loaded, folder):
    destination, preserved_files = loaded
    rollback_log = Destination(spark, f"{folder.parent}/undone")
    with stopped_at(type(destination), "rewrite_parts"):
        roll_back_loads(destination, "loaded_at", march(2), "at", rollback_log)
    for _ in range(2):
        roll_back_loads(destination, "loaded_at", march(2), "at", rollback_log)
        assert_rows_equal(destination.read(), LOAD_BATCHES[0])
        assert_rows_equal(
            rollback_log.read(), [(march(3), 3, march(2, "08:00"), march(2, "08:00"))]
        )
    assert preserved_files <= list_data_files(folder)


def test_repair_rewrites_only_mismatched_daily_partitions(spark, frame, folder):
    destination = DailyDestination(spark, str(folder))
    matching_row = (1, march(1))
    loaded_rows = [
        matching_row,
        (2, march(2)),
        (2, march(2)),
        (3, march(2)),
        (9, march(3)),
    ]
    source_rows = [matching_row, (2, march(2)), (3, march(2, "10:00")), (4, march(4))]
    load_by_day(FrameTable(frame(EVENT_SCHEMA, loaded_rows)), "at", destination)
    preserved_files = list_data_files(folder / "window_day=2024-03-01")

    report_df = repair(destination, frame(EVENT_SCHEMA, source_rows), "at")
    counts = [(1, 0, 0, 1), (3, 2, 1, 2), (1, 1, 0, 0), (0, 0, 1, 1)]
    assert_rows_equal(
        report_df,
        [(date(2024, 3, day), *row) for day, row in enumerate(counts, start=1)],
    )
    assert_rows_equal(destination.read().drop("window_day"), source_rows)
    files_after_repair = list_data_files(folder)
    assert preserved_files < files_after_repair

    repair(destination, frame(EVENT_SCHEMA, source_rows), "at")
    assert list_data_files(folder) == files_after_repair


def test_repair_is_not_committed_when_verification_fails(
    spark, frame, folder, lossy_writes
):
    destination = DailyDestination(spark, str(folder))
    load_by_day(FrameTable(frame(EVENT_SCHEMA, [(9, march(1))])), "at", destination)
    lossy_writes()
    with pytest.raises(VerificationFailed):
        repair(destination, frame(EVENT_SCHEMA, [(1, march(1)), (2, march(1))]), "at")
    assert values(destination.read(), "id") == [9]


def test_compaction_sizes_files_per_partition_and_preserves_rows_and_metadata(
    destination, frame, folder
):
    rows = [(1, march(1))] * 700 + [(2, march(2))] * 50 + [(3, None)] * 50
    destination.replace(frame(EVENT_SCHEMA, rows).repartition(20))
    destination.write_note("origin", "nightly")
    compacted = compact(destination, "at", "day", file_bytes=destination.size() // 4)

    assert_rows_equal(compacted.read().drop("day"), rows)
    assert len(list_data_files(folder / "day=2024-03-01")) == 4
    assert len(list_data_files(folder)) == 6
    assert compacted.read_note("origin") == "nightly"


def test_compaction_rejects_changing_existing_partition_layout(
    spark, destination, frame
):
    WindowedDestination(spark, destination.path).write_partition(
        march(1), frame(EVENT_SCHEMA, [])
    )
    with pytest.raises(LayoutConflict):
        compact(destination, "at", "day")


def test_compaction_is_not_committed_when_verification_fails(
    destination, first_load_files, lossy_writes
):
    lossy_writes()
    with pytest.raises(VerificationFailed):
        compact(destination, "at", "day")
    assert_rows_equal(destination.read(), sum(LOAD_BATCHES, []))


@pytest.mark.parametrize(
    "other",
    [
        [(0, None, "x"), (0, "y", "y")],
        [(0, "x", ""), (0, "y", "y")],
        [(0, "y", "y")] * 2,
    ],
    ids=["moved value", "empty for null", "repeated row"],
)
def test_checksums_ignore_order_but_detect_data_changes(frame, other):
    schema = "part int, a string, b string"
    rows = [(0, "x", None), (0, "y", "y")]
    expected = collect_checksums(frame(schema, rows), "part")
    verify_checksums(
        frame(schema, rows[::-1]).select("b", "a", "part"), "part", expected
    )
    with pytest.raises(VerificationFailed):
        verify_checksums(frame(schema, other), "part", expected)


def test_checksums_include_map_values(spark):
    df, changed_df = (
        spark.range(1).selectExpr("id", f"array(map('a', {n})) AS tags") for n in (1, 2)
    )
    assert (
        collect_checksums(df, "id")
        == collect_checksums(df, "id")
        != collect_checksums(changed_df, "id")
    )
