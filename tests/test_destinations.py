"""Destinations stay readable and whole through refused, failed and stopped writes."""

import time
from datetime import date
from threading import Event

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, when

from tablesync.errors import (
    LayoutConflict,
    SchemaMismatch,
    SwitchUnfinished,
    TableSyncError,
)
from tablesync.session import started_concurrently
from tablesync.sinks.destination import Destination
from tablesync.sinks.flat_windows import FlatWindowedDestination
from tablesync.sinks.partitioned import DailyDestination, WindowedDestination
from tablesync.storage import StoragePath
from tests.helpers import (
    after_each_rename,
    assert_rows_equal,
    list_data_files,
    failing,
    march,
    crash_after_renames,
    values,
)

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
WEDNESDAY = date(2024, 3, 6)
DAILY_SCHEMA = "id int, window_day date"
DAILY_ROWS = [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY), (4, None)]


@pytest.fixture
def folder(tmp_path):
    """A name with wildcard characters, which Spark's readers would otherwise expand."""
    return tmp_path / "lake" / "table [1] {a,b} 100%"


@pytest.fixture
def plain(spark, frame, folder):
    destination = Destination(spark, str(folder))
    destination.append(frame("id int, name string", [(1, "a")]))
    return destination


@pytest.fixture
def daily(spark, frame, folder):
    destination = DailyDestination(spark, str(folder))
    destination.replace(frame(DAILY_SCHEMA, DAILY_ROWS))
    return destination


def test_append_matches_columns_by_name_and_keeps_earlier_files(plain, frame, folder):
    before = list_data_files(folder)
    plain.append(frame("name string, id int", [("b", 2)]))
    assert_rows_equal(plain.read(), [(1, "a"), (2, "b")])
    assert before < list_data_files(folder)


@pytest.mark.parametrize(
    ("offer", "differing"),
    [
        ("id int, label string", ["label", "name"]),
        ("id bigint, name string", ["id"]),
        ("id int, Name string", ["Name", "name"]),
        ("id int, name string, more int", ["more"]),
        ("id int", ["name"]),
    ],
)
def test_append_refuses_other_columns_before_writing(
    plain, frame, tmp_path, offer, differing
):
    before = list_data_files(tmp_path)
    with pytest.raises(SchemaMismatch) as refusal:
        plain.append(frame(offer, []))
    assert refusal.value.columns == differing
    assert list_data_files(tmp_path) == before


def test_allowed_column_changes_show_to_a_plain_reader(spark, frame, tmp_path):
    destination = Destination(spark, f"{tmp_path}/table", allow_column_changes=True)
    destination.append(frame("id int, name string", [(1, "a")]))
    destination.append(frame("id int, size int", [(2, 20)]))
    destination.append(frame("id int, color string", [(3, "red")]))

    expected = [(1, "a", None, None), (2, None, 20, None), (3, None, None, "red")]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/table"), expected)
    with pytest.raises(SchemaMismatch):
        destination.append(frame("id int, size string", [(4, "large")]))


def test_replace_may_read_what_it_replaces(plain):
    plain.replace(plain.read().selectExpr("id + 1 AS next_id"))
    assert plain.read().columns == ["next_id"]
    assert_rows_equal(plain.read(), [(2,)])


def test_failed_replace_leaves_the_old_content(plain):
    with pytest.raises(PySparkException, match="unreadable"):
        plain.replace(failing(plain.read()))
    assert_rows_equal(plain.read(), [(1, "a")])


def test_replaced_content_can_be_listed_and_restored(plain, frame):
    with pytest.raises(TableSyncError, match="no previous content"):
        plain.restore_previous()
    old_bytes = plain.size()
    plain.replace(frame("other int", [(7,)]))
    assert plain.leftovers()[-1].size >= old_bytes

    plain.restore_previous()
    assert_rows_equal(plain.read(), [(1, "a")])
    assert_rows_equal(plain.previous().read(), [(7,)])


@pytest.mark.parametrize("renames", range(4))
def test_replace_that_stops_while_switching_is_all_or_nothing(
    spark, plain, frame, renames
):
    with crash_after_renames(renames):
        plain.replace(frame("other int", [(7,)]))
    next_writer = Destination(spark, plain.path).recover()
    assert_rows_equal(next_writer.read(), [(7,)] if renames else [(1, "a")])


def test_a_reader_never_finishes_a_switch_however_long_it_takes(
    spark, plain, frame, tmp_path
):
    with crash_after_renames(2):
        plain.replace(frame("other int", [(7,)]))
    half_done = list_data_files(tmp_path)
    with pytest.raises(SwitchUnfinished):
        Destination(spark, plain.path).read()
    assert list_data_files(tmp_path) == half_done

    Destination(spark, plain.path).append(frame("other int", [(8,)]))
    assert values(plain.read(), "other") == [7, 8]


def test_restoring_is_refused_after_a_change_that_it_would_not_undo(
    spark, frame, tmp_path
):
    def replaced_twice(kind: type) -> Destination:
        destination = kind(spark, f"{tmp_path}/{kind.__name__}")
        for version in (0, 1):
            destination.replace(frame(DAILY_SCHEMA, [(version, MONDAY)]))
        return destination

    flat = replaced_twice(Destination)
    by_day = replaced_twice(DailyDestination)
    more = [(2, TUESDAY)]
    flat.append(frame(DAILY_SCHEMA, more))
    by_day.replace_partitions(frame(DAILY_SCHEMA, more))
    for destination in (flat, by_day):
        with pytest.raises(TableSyncError, match="changed in part"):
            destination.restore_previous()
        assert values(destination.read(), "id") == [1, 2]


def test_ten_copies_with_a_retention_of_two_leave_two_old_ones(spark, frame, folder):
    destination = Destination(spark, str(folder)).keeping(2)
    for number in range(1, 11):
        destination.replace(frame("id int", [(number,)]))
    assert [values(copy.read(), "id") for copy in destination.earlier_copies()] == [
        [8],
        [9],
    ]
    assert len(list_data_files(folder.parent)) == 3
    destination.restore_previous()
    assert values(destination.read(), "id") == [9]


def test_retention_spares_copies_that_hold_files_of_another_writer(spark, plain, frame):
    destination = Destination(spark, plain.path).keeping(1)
    destination.replace(frame("id int", [(2,)]))
    plain.append(frame("id int", [(20,)]))
    for number in (3, 4, 5):
        destination.replace(frame("id int", [(number,)]))
    assert [values(c.read(), "id") for c in destination.earlier_copies()] == [
        [1],
        [2, 20],
        [4],
    ]


def test_a_reader_waits_for_a_switch_that_is_under_way(
    spark, plain, frame, monkeypatch
):
    move, under_way = StoragePath.move_to, Event()

    def slow_move(source, target):
        move(source, target)
        under_way.set()
        time.sleep(0.2)

    monkeypatch.setattr(StoragePath, "move_to", slow_move)
    monkeypatch.setattr("tablesync.sinks.switch.PATIENCE_SECONDS", 60)
    with started_concurrently(spark, plain.replace, [frame("other int", [(7,)])]) as (
        writer,
    ):
        under_way.wait(timeout=60)
        assert_rows_equal(Destination(spark, plain.path).read(), [(7,)])
        assert writer.exception() is None


def test_only_the_given_partitions_are_replaced_or_cleared(daily, frame, folder):
    untouched = list_data_files(folder / f"window_day={WEDNESDAY}")
    daily.replace_partitions(
        frame(DAILY_SCHEMA, [(10, MONDAY), (40, None)]), clear=[MONDAY, TUESDAY]
    )
    assert_rows_equal(daily.read(), [(10, MONDAY), (3, WEDNESDAY), (40, None)])
    assert daily.partitions() == [MONDAY, WEDNESDAY]
    assert list_data_files(folder / f"window_day={WEDNESDAY}") == untouched


@pytest.mark.parametrize("renames", range(5))
def test_partition_switch_that_stops_is_all_or_nothing(spark, daily, frame, renames):
    with crash_after_renames(renames):
        daily.replace_partitions(frame(DAILY_SCHEMA, [(10, MONDAY)]), clear=[TUESDAY])
    switched = [(10, MONDAY), (3, WEDNESDAY), (4, None)]
    next_writer = DailyDestination(spark, daily.path).recover()
    assert_rows_equal(next_writer.read(), switched if renames else DAILY_ROWS)


def test_rows_that_leave_a_rewritten_partition_are_added_to_their_new_one(daily):
    daily.rewrite_parts(
        [MONDAY], lambda rows: rows.withColumn("window_day", lit(TUESDAY))
    )
    assert_rows_equal(daily.read(), [(1, TUESDAY), *DAILY_ROWS[1:]])


def test_destination_stays_readable_without_its_last_partition(daily, frame):
    daily.replace_partitions(
        frame(DAILY_SCHEMA, []), clear=[MONDAY, TUESDAY, WEDNESDAY, None]
    )
    assert daily.read().dtypes == [("id", "int"), ("window_day", "date")]
    assert daily.read().isEmpty()
    daily.append(frame(DAILY_SCHEMA, [(5, MONDAY)]))
    assert_rows_equal(daily.read(), [(5, MONDAY)])


@pytest.mark.parametrize(
    "value", ["id", "0"], ids=["different rows", "copies of one row"]
)
def test_a_heavy_partition_is_written_by_several_tasks(spark, tmp_path, value):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    day = when(col("id") >= 10, lit(MONDAY)).otherwise(lit(TUESDAY)).alias("window_day")
    rows = session.range(400_000, numPartitions=8).select(
        expr(f"{value} AS value"), day
    )
    DailyDestination(session, f"{tmp_path}/table").replace(rows)
    assert len(list_data_files(tmp_path / "table" / f"window_day={MONDAY}")) == 8
    assert len(list_data_files(tmp_path / "table" / f"window_day={TUESDAY}")) == 1


@pytest.mark.parametrize("clock", ["00:00", "02:30", "23:59:59.5", "00:00:00.000001"])
def test_a_window_has_one_folder_however_it_is_written(spark, frame, folder, clock):
    destination = WindowedDestination(spark, str(folder))
    start = march(10, clock)
    destination.replace_partitions(
        frame("id int, load_window timestamp_ntz", [(1, start)])
    )
    destination.write_partition(start, frame("id int", [(2,)]))
    assert_rows_equal(destination.read(), [(2, start)])
    assert destination.window_starts() == [start]


def test_windows_join_a_full_copy_only_once_it_is_taken_over(
    spark, plain, frame, folder
):
    names = {path.name for path in list_data_files(folder)}
    destination = WindowedDestination(spark, plain.path)
    rows = plain.read().limit(0)
    with pytest.raises(LayoutConflict):
        destination.write_partition(march(9), rows)

    destination.take_over_full_copy()
    assert {path.name for path in list_data_files(folder)} == names
    destination.write_partition(march(9), frame("id int, name string", [(2, "b")]))
    assert values(destination.rows(), "id") == [1, 2]
    assert values(destination.latest(), "id") == [2]
    assert destination.window_starts() == [march(9)]


def test_taking_over_needs_the_same_renames_for_any_number_of_files(spark, tmp_path):
    def renames(files: int) -> int:
        spark.range(files, numPartitions=files).write.parquet(f"{tmp_path}/{files}")
        with after_each_rename(lambda: None) as seen:
            WindowedDestination(spark, f"{tmp_path}/{files}").take_over_full_copy()
        return len(seen)

    assert renames(1) == renames(30)


@pytest.mark.parametrize("renames", range(4))
def test_take_over_that_stops_is_completed_once(spark, plain, renames):
    with crash_after_renames(renames):
        WindowedDestination(spark, plain.path).take_over_full_copy()
    destination = WindowedDestination(spark, plain.path)
    destination.take_over_full_copy()
    assert_rows_equal(destination.read(), [(1, "a", destination.FULL_COPY)])


@pytest.mark.parametrize("clock", ["00:00", "02:30:00.000001"])
def test_flat_windows_are_replaced_alone_and_show_no_label(
    spark, frame, tmp_path, clock
):
    path, start = f"{tmp_path}/flat", march(10, clock)
    labelled = "id int, load_window timestamp_ntz"
    destination = FlatWindowedDestination(spark, path)
    destination.replace_partitions(frame(labelled, []))
    assert spark.read.parquet(path).columns == ["id"]

    destination.write_partition(march(9), frame("id int", [(1,)]))
    untouched = list_data_files(tmp_path / "flat")
    destination.replace_partitions(frame(labelled, [(2, start), (3, march(11))]))
    destination.write_partition(start, frame("id int", [(4,), (5,)]))
    destination.replace_partitions(frame(labelled, []), clear=[march(11)])
    destination.append(frame(labelled, [(6, start)]))
    assert_rows_equal(spark.read.parquet(path), [(1,), (4,), (5,), (6,)])
    assert_rows_equal(
        destination.read_partitions([start]), [(4, start), (5, start), (6, start)]
    )
    assert destination.window_starts() == [march(9), start]
    assert untouched < list_data_files(tmp_path / "flat")


@pytest.mark.parametrize("renames", range(6))
def test_a_flat_window_that_stops_while_switching_is_never_doubled(
    spark, tmp_path, renames
):
    path = f"{tmp_path}/flat"
    rows = spark.range(2, numPartitions=2)
    for day in (8, 9):
        FlatWindowedDestination(spark, path).write_partition(march(day), rows)
    with crash_after_renames(renames):
        FlatWindowedDestination(spark, path).write_partition(march(9), rows)
    assert spark.read.parquet(path).count() <= 4
    FlatWindowedDestination(spark, path).write_partition(march(9), rows)
    assert values(spark.read.parquet(path), "id") == [0, 0, 1, 1]


def test_flat_windows_join_other_files_without_renaming_them(
    spark, plain, frame, folder
):
    destination = FlatWindowedDestination(spark, plain.path)
    files = list_data_files(folder)
    rows = frame("id int, name string", [(2, "b")])
    with pytest.raises(LayoutConflict):
        destination.write_partition(march(9), rows)
    destination.take_over_full_copy()
    destination.write_partition(march(9), rows)
    assert_rows_equal(
        destination.read(), [(1, "a", destination.FULL_COPY), (2, "b", march(9))]
    )
    assert files < list_data_files(folder)
    with pytest.raises(LayoutConflict):
        WindowedDestination(spark, plain.path).take_over_full_copy()


def test_a_folder_divided_by_day_takes_neither_plain_files_nor_windows(spark, daily):
    with pytest.raises(LayoutConflict):
        Destination(spark, daily.path).append(daily.read())
    with pytest.raises(LayoutConflict):
        WindowedDestination(spark, daily.path).take_over_full_copy()
    assert_rows_equal(daily.read(), DAILY_ROWS)
