"""End-to-end runner tests for loading, validation, reporting, state and failure recovery."""

import pytest
from pyspark.sql.functions import col, expr, lit, to_date

from tablesync.errors import LoadHistoryConflict, TableSyncError
from tablesync.functions.times import DAY, HOUR
from tablesync.operators.compaction import compact
from tablesync.runs.layout import OutputLayout
from tablesync.runs.report import LoadsFailed
from tablesync.runs.runner import Runner, RunOptions
from tablesync.runs.state import ControlHistory
from tablesync.runs.verification import verify_loads
from tablesync.sources.files import FileSource, FileTable
from tests.helpers import (
    FakeSource,
    assert_rows_equal,
    make_control_table,
    with_read_counter,
    list_data_files,
    failing,
    make_full_load,
    march,
    stopped_at,
    values,
    make_window_load,
)

EVENT_SCHEMA = "id int, at timestamp_ntz"
EVENTS = [
    (1, march(9, "08:00")),
    (2, march(10)),
    (3, march(10, "02:30")),
    (4, march(11, "09:00")),
]
FIELD_MAP_SCHEMA = (
    "table_id int, pos int, source_field string, destination_field string"
)
FIRST_NIGHT, SECOND_NIGHT, THIRD_NIGHT = (march(day, "02:00") for day in (10, 11, 12))


@pytest.fixture
def source(frame):
    return FakeSource(
        events=frame(EVENT_SCHEMA, EVENTS), offices=frame("id int", [(7,), (8,)])
    )


@pytest.fixture
def runner_for(spark, source, tmp_path):
    """Return a factory that builds a Runner from control rows, or from stored state if none."""

    def make_runner(*loads: dict, **options) -> Runner:
        control_df = make_control_table(spark, *loads) if loads else None
        return Runner(
            spark, source, str(tmp_path), control_df, options=RunOptions(**options)
        )

    return make_runner


@pytest.fixture
def landed(spark, tmp_path):
    """Return a function that lists the IDs in a load's destination, read as plain Parquet."""
    return lambda load_id: values(
        spark.read.parquet(f"{tmp_path}/lake/load_{load_id}"), "id"
    )


def get_window_starts(runner: Runner) -> dict:
    return {row.id: row.window_start for row in runner.control.read().collect()}


def get_statuses(report) -> list[str]:
    return [outcome.status for outcome in report.outcomes]


def test_run_writes_report_row_for_each_control_row(spark, frame, source, tmp_path):
    control_df = make_control_table(
        spark,
        make_window_load(1, "events", schema_name="shop"),
        make_full_load(2, "offices"),
        make_full_load(3, "nothing"),
        make_full_load(4, "nothing", is_incremental=None),
        make_window_load(5, "events", window_column="id", window_end=None),
        make_full_load(6, "offices"),
    )
    field_map = frame(FIELD_MAP_SCHEMA, [(6, 1, "name", "name")])
    connections = frame("id int, jdbc_url string", [(1, "jdbc:one/"), (2, "jdbc:two/")])
    runner = Runner(
        spark,
        source,
        str(tmp_path),
        control_df,
        field_map,
        connections,
        connection_id=2,
    )
    runner.run(FIRST_NIGHT)

    assert_rows_equal(
        runner.reports.read().select(
            "id", "status", "source_url", "rows_loaded", "problem"
        ),
        [
            (1, "loaded", "jdbc:two/shop", 2, None),
            (2, "loaded", None, 2, None),
            (3, "invalid", None, None, "unknown_table"),
            (4, "skipped", None, None, None),
            (5, "invalid", None, None, "bad_window_column, null_bound"),
            (6, "invalid", None, None, "mapping: unknown_source"),
        ],
    )
    executed_df = runner.control.read().where("executed_at IS NOT NULL")
    assert_rows_equal(
        executed_df.select("id", "window_start", "window_end", "executed_at"),
        [(1, march(10), march(11), FIRST_NIGHT)],
    )


def test_control_table_accepts_boolean_flag_and_date_bounds(
    spark, source, landed, tmp_path
):
    control_df = make_control_table(
        spark, make_window_load(1, "events"), make_full_load(2, "offices")
    ).withColumns(
        {
            "is_incremental": expr("is_incremental = 1"),
            "window_end": to_date("window_end"),
        }
    )
    Runner(spark, source, str(tmp_path), control_df.drop("last_modified")).run(
        FIRST_NIGHT
    )
    assert (landed(1), landed(2)) == ([1, 2], [7, 8])


@pytest.mark.parametrize(("closed", "ids"), [(True, [1, 2, 2, 3]), (False, [1, 2, 3])])
def test_only_closed_windows_duplicate_boundary_rows(runner_for, landed, closed, ids):
    runner_for(make_window_load(1, "events"), closed_windows=closed).run(FIRST_NIGHT)
    runner_for(closed_windows=closed).run(SECOND_NIGHT)
    assert landed(1) == ids


def test_restart_after_crash_before_state_commit_is_idempotent(runner_for, landed):
    runner_for(make_window_load(1, "events")).run(FIRST_NIGHT)
    with stopped_at(ControlHistory, "advance"):
        runner_for().run(SECOND_NIGHT)
    assert (landed(1), get_window_starts(runner_for())) == (
        [1, 2, 2, 3],
        {1: march(10)},
    )

    runner_for().run(SECOND_NIGHT)
    assert (landed(1), get_window_starts(runner_for())) == (
        [1, 2, 2, 3],
        {1: march(11)},
    )


def test_restart_does_not_rerun_completed_loads(runner_for, tmp_path):
    first_report = runner_for(
        make_window_load(1, "events"), make_full_load(2, "offices")
    ).run(FIRST_NIGHT)
    files_before = list_data_files(tmp_path / "lake")
    restart_report = runner_for().run(FIRST_NIGHT)
    assert [(o.window, o.receipt) for o in restart_report.outcomes] == [
        (o.window, o.receipt) for o in first_report.outcomes
    ]
    assert list_data_files(tmp_path / "lake") == files_before
    assert get_window_starts(runner_for())[1] == march(10)


@pytest.mark.parametrize("break_table", [lambda _: OSError("unreadable"), failing])
def test_failed_loads_preserve_data_and_window_without_blocking_others(
    runner_for, source, landed, break_table
):
    source.tables["clicks"] = events_df = source.tables["events"]
    runner = runner_for(
        make_window_load(1, "events"),
        make_full_load(2, "events"),
        make_window_load(3, "clicks"),
    )
    runner.run(FIRST_NIGHT)

    source.tables["events"] = break_table(events_df)
    with pytest.raises(LoadsFailed) as exc_info:
        runner.run(SECOND_NIGHT)
    assert get_statuses(exc_info.value.report) == ["failed", "failed", "loaded"]
    assert values(runner.reports.read().where("problem LIKE '%unreadable%'"), "id") == [
        1,
        2,
    ]
    assert (landed(1), landed(2)) == ([1, 2], [1, 2, 3, 4])

    source.tables["events"] = events_df
    runner.run(THIRD_NIGHT)
    assert landed(1) == [1, 2, 2, 3]
    assert get_window_starts(runner) == {1: march(11), 2: None, 3: march(12)}


def test_waiting_gated_loads_do_not_read_or_write_data(runner_for, source, tmp_path):
    source.tables["events"] = failing(source.tables["events"])
    late_load = make_window_load(
        1, "events", last_modified=march(10, "00:00:00.000001")
    )
    runner = runner_for(late_load, make_window_load(2, "events"), gated=True)
    assert get_statuses(runner.run(FIRST_NIGHT)) == ["waiting", "waiting"]
    assert not (tmp_path / "lake").exists()
    assert get_window_starts(runner) == {1: march(9), 2: march(9)}


def test_replay_overwrites_own_snapshot_and_preserves_newer_one(
    runner_for, source, frame
):
    runner = runner_for(
        make_window_load(1, "offices", last_modified=march(10)), gated=True
    )
    runner.run(FIRST_NIGHT)
    runner.run(SECOND_NIGHT)
    runner.control.roll_back(0)
    source.tables["offices"] = frame("id int", [(9,)])
    snapshots = runner.destinations(runner.run(FIRST_NIGHT))[1]
    assert_rows_equal(snapshots.read(), [(9, march(9)), (7, march(10)), (8, march(10))])
    assert values(snapshots.latest(), "id") == [7, 8]


def test_catch_up_is_idempotent(runner_for, landed, tmp_path):
    runner = runner_for(make_window_load(1, "events"), make_full_load(2, "offices"))
    assert get_statuses(runner.catch_up(march(12), THIRD_NIGHT)) == [
        "loaded",
        "skipped",
    ]
    files_before = list_data_files(tmp_path / "lake")
    assert get_statuses(runner_for().catch_up(march(12), THIRD_NIGHT)) == [
        "waiting",
        "skipped",
    ]
    assert list_data_files(tmp_path / "lake") == files_before
    assert (landed(1), get_window_starts(runner)[1]) == ([1, 2, 2, 3, 4], march(12))


def test_ended_only_waits_for_window_end(runner_for, landed):
    runner = runner_for(make_window_load(1, "events"), ended_only=True)
    assert get_statuses(runner.run(march(10))) == ["loaded"]
    assert get_statuses(runner.run(march(10, "23:59"))) == ["waiting"]
    assert (landed(1), get_window_starts(runner)) == ([1, 2], {1: march(10)})


def test_windows_advance_by_configured_step(runner_for):
    runner = runner_for(make_window_load(1, "events"), step=6 * HOUR)
    runner.run(FIRST_NIGHT)
    assert get_window_starts(runner) == {1: march(9, "06:00")}
    with pytest.raises(TableSyncError):
        RunOptions(step=0 * HOUR)


def test_advance_all_advances_every_window_once_per_active_load(runner_for):
    active_loads = [make_window_load(1, "events"), make_window_load(2, "events")]
    runner = runner_for(
        *active_loads, make_window_load(3, "events", is_incremental=2), advance_all=True
    )
    for _ in range(2):
        runner.run(FIRST_NIGHT)
        assert get_window_starts(runner) == dict.fromkeys([1, 2, 3], march(11))


def test_switch_from_full_to_incremental_requires_allow_switch(
    spark, runner_for, landed
):
    runner = runner_for(make_full_load(1, "events"))
    runner.run(FIRST_NIGHT)
    runner.control.reconfigure(make_control_table(spark, make_window_load(1, "events")))
    with pytest.raises(LoadsFailed, match="full copy"):
        runner.run(SECOND_NIGHT)
    runner_for(allow_switch=True).run(SECOND_NIGHT)
    assert landed(1) == [1, 1, 2, 2, 3, 4]


def test_new_source_column_is_loaded_only_if_allowed(
    spark, runner_for, source, tmp_path
):
    runner_for(make_window_load(1, "events")).run(FIRST_NIGHT)
    source.tables["events"] = source.tables["events"].withColumn("size", lit(5))
    with pytest.raises(LoadsFailed, match="size"):
        runner_for().run(SECOND_NIGHT)
    runner_for(allow_column_changes=True).run(SECOND_NIGHT)
    result_df = spark.read.parquet(f"{tmp_path}/lake/load_1")
    assert_rows_equal(
        result_df.select("id", "size"), [(1, None), (2, None), (2, 5), (3, 5)]
    )


@pytest.mark.parametrize("transforms", [{}, {1: lambda df: df.withColumn("n", lit(0))}])
def test_verify_detects_stale_windows_and_reload_repairs_them(
    runner_for, source, frame, transforms
):
    runner = runner_for(
        make_window_load(1, "events"),
        make_full_load(2, "offices"),
        transforms=transforms,
    )
    runner.run(FIRST_NIGHT)
    runner.catch_up(march(12), THIRD_NIGHT)
    late_row = (5, march(9, "20:00"))
    updated_row = (4, march(11, "10:00"))
    source.tables["events"] = frame(EVENT_SCHEMA, [*EVENTS[:3], late_row, updated_row])
    unchanged_results = [
        (1, march(9), 3, 2, False),
        (1, march(10), 2, 2, True),
        (2, None, 2, 2, True),
    ]
    assert_rows_equal(
        verify_loads(runner), [*unchanged_results, (1, march(11), 1, 1, False)]
    )

    runner.reload(since=march(10), run_time=march(13))
    assert_rows_equal(
        verify_loads(runner), [*unchanged_results, (1, march(11), 1, 1, True)]
    )
    assert get_window_starts(runner)[1] == march(12)


def test_late_rows_in_empty_windows_are_detected_and_reloaded(
    runner_for, source, frame, landed
):
    rows = [(day, march(day, "12:00")) for day in (1, 2, 3)]
    source.tables["events"] = frame(EVENT_SCHEMA, rows[2:])
    runner = runner_for(
        make_window_load(1, "events", window_start=march(1), window_end=march(2))
    )
    runner.catch_up(march(4), FIRST_NIGHT)
    source.tables["events"] = frame(EVENT_SCHEMA, rows)
    mismatches = [(1, march(1), 1, 0, False), (1, march(2), 1, 0, False)]
    assert_rows_equal(
        verify_loads(runner, since=march(1)), [*mismatches, (1, march(3), 1, 1, True)]
    )
    runner.reload(march(1), SECOND_NIGHT)
    assert landed(1) == [1, 2, 3]


def test_historical_windows_keep_original_width(runner_for, source, frame, landed):
    source.tables["events"] = frame(
        EVENT_SCHEMA, [(day, march(day, "12:00")) for day in range(1, 9)]
    )
    weekly_load = make_window_load(
        1, "events", window_start=march(1), window_end=march(8)
    )
    runner_for(weekly_load, step=7 * DAY).run(FIRST_NIGHT)
    daily_runner = runner_for()
    daily_runner.control.update(
        lambda df: df.withColumn("window_end", col("window_start") + DAY)
    )
    daily_runner.run(SECOND_NIGHT)
    assert_rows_equal(
        verify_loads(daily_runner),
        [(1, march(1), 7, 7, True), (1, march(8), 1, 1, True)],
    )
    daily_runner.reload(march(1), THIRD_NIGHT)
    assert landed(1) == list(range(1, 9))


def test_rejects_options_that_conflict_with_load_history(
    spark, runner_for, source, frame, tmp_path
):
    runner_for(make_window_load(1, "events"), closed_windows=False).catch_up(
        march(12), FIRST_NIGHT
    )
    files_before = list_data_files(tmp_path / "lake")
    with pytest.raises(LoadsFailed, match="half-open"):
        runner_for().reload(march(1), SECOND_NIGHT)
    with pytest.raises(LoadHistoryConflict, match="half-open"):
        verify_loads(runner_for())
    field_map = frame(FIELD_MAP_SCHEMA, [(1, 1, "id", "id")])
    options = RunOptions(closed_windows=False)
    with pytest.raises(LoadHistoryConflict, match="mapping"):
        verify_loads(
            Runner(spark, source, str(tmp_path), field_map=field_map, options=options)
        )
    assert list_data_files(tmp_path / "lake") == files_before


def test_verify_rejects_windows_missing_from_load_history(runner_for, frame):
    runner = runner_for(make_window_load(1, "events"))
    runner.destinations(runner.run(FIRST_NIGHT))[1].write_partition(
        march(2), frame(EVENT_SCHEMA, [])
    )
    with pytest.raises(LoadHistoryConflict, match="not on record"):
        verify_loads(runner)
    assert verify_loads(runner, since=march(3)).count() == 1


@pytest.mark.parametrize("plain_folders", [False, True])
def test_run_and_reload_succeed_after_compaction(
    runner_for, landed, tmp_path, plain_folders
):
    runner = runner_for(
        make_window_load(1, "events"), rows_per_file=1, plain_folders=plain_folders
    )
    destination = runner.destinations(runner.catch_up(march(11), SECOND_NIGHT))[1]
    assert len(list_data_files(tmp_path / "lake" / "load_1")) == 4
    compact(destination)
    compacted_files = list_data_files(tmp_path / "lake" / "load_1")
    assert len(compacted_files) == 2

    compact(destination)
    runner.run(THIRD_NIGHT)
    assert compacted_files < list_data_files(tmp_path / "lake" / "load_1")
    runner.reload(march(9), march(13), until=march(10))
    assert landed(1) == [1, 2, 2, 3, 4]
    assert values(verify_loads(runner), "identical") == [True] * 3


@pytest.mark.parametrize(
    ("plain_folders", "labels"), [(False, ["load_window_"]), (True, [])]
)
def test_mapped_column_can_use_partition_column_name(
    spark, source, frame, tmp_path, plain_folders, labels
):
    field_map = frame(FIELD_MAP_SCHEMA, [(1, 1, "id", "load_window")])
    config_tables = make_control_table(spark, make_window_load(1, "events")), field_map
    options = RunOptions(plain_folders=plain_folders)
    runner = Runner(spark, source, str(tmp_path), *config_tables, options=options)
    runner.run(FIRST_NIGHT)
    runner.catch_up(march(12), THIRD_NIGHT)
    result_df = spark.read.parquet(f"{tmp_path}/lake/load_1")
    assert result_df.columns == ["load_window", *labels]
    assert values(result_df, "load_window") == [1, 2, 2, 3, 4]
    assert values(verify_loads(runner), "identical") == [True] * 3


@pytest.mark.parametrize(("share_scans", "scans"), [(True, 1), (False, 3)])
def test_window_loads_on_same_file_table_share_one_scan(
    spark, frame, landed, tmp_path, monkeypatch, share_scans, scans
):
    frame(EVENT_SCHEMA, EVENTS).coalesce(1).write.parquet(
        f"{tmp_path}/in/events.parquet"
    )
    original_load = FileTable._load
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        FileTable,
        "_load",
        lambda *a, **k: with_read_counter(original_load(*a, **k), rows_read),
    )
    windows = [
        {"window_start": march(9 + n), "window_end": march(10 + n)} for n in range(3)
    ]
    control_df = make_control_table(
        spark, *(make_window_load(n, "events", **w) for n, w in enumerate(windows))
    )
    source = FileSource(spark, f"{tmp_path}/in")
    options = RunOptions(share_scans=share_scans)
    Runner(spark, source, str(tmp_path), control_df, options=options).run(THIRD_NIGHT)
    assert [landed(n) for n in range(3)] == [[1, 2], [2, 3], [4]]
    assert rows_read.value == scans * len(EVENTS)


def test_gated_loads_reject_catch_up_reload_and_verify(runner_for):
    runner = runner_for(make_window_load(1, "events"), gated=True)
    for action in (runner.catch_up, runner.reload, lambda *_: verify_loads(runner)):
        with pytest.raises(TableSyncError):
            action(march(12), THIRD_NIGHT)


@pytest.mark.parametrize(
    "unsafe",
    [
        {"/"},
        {"../elsewhere"},
        {"hdfs://other/lake/t"},
        {"_state/control"},
        {"lake/_changes/t"},
        {"lake/t", "lake//t/", "/output/lake/./t"},
        {"lake/t", "lake/t/inner"},
    ],
    ids=str,
)
def test_external_reserved_and_overlapping_destinations_are_unsafe(unsafe):
    assert (
        OutputLayout("/output").unsafe({"lake/fine", "/output/lake/t2", *unsafe})
        == unsafe
    )


def test_destination_can_be_under_another_root_but_cannot_contain_one():
    layout = OutputLayout("hdfs://one/out", ["s3a://two/", "hdfs://one/out/a/inner"])
    safe = {"t", "s3a://two/t", "hdfs://one/out/a/inner/t"}
    unsafe = {"a", "s3a://three/t"}
    assert layout.unsafe(safe | {"s3a://three/t"}) | layout.unsafe({"a"}) == unsafe
    assert [layout.path("t"), layout.path("s3a://two//t")] == [
        "hdfs://one/out/t",
        "s3a://two/t",
    ]


def test_writes_to_another_root_only_if_allowed(spark, runner_for, tmp_path_factory):
    other_root = tmp_path_factory.mktemp("elsewhere").as_uri()
    runner = runner_for(make_full_load(1, "offices", dest_location=f"{other_root}/"))
    assert get_statuses(runner.run(FIRST_NIGHT)) == ["invalid"]
    assert get_statuses(runner_for(other_roots=[other_root]).run(FIRST_NIGHT)) == [
        "loaded"
    ]
    assert values(spark.read.parquet(f"{other_root}/load_1"), "id") == [7, 8]


def test_load_with_an_unsafe_destination_is_invalid(runner_for):
    report = runner_for(make_full_load(1, "offices", dest_location="../")).run(
        FIRST_NIGHT
    )
    assert [(o.status, o.problem) for o in report.outcomes] == [
        ("invalid", "unsafe_destination")
    ]


def test_planning_job_count_is_independent_of_load_count(spark, source, tmp_path):
    def count_planning_jobs(num_loads: int) -> int:
        control_df = make_control_table(
            spark, *(make_full_load(n, "offices") for n in range(num_loads))
        )
        runner = Runner(
            spark, source, f"{tmp_path}/{num_loads}", control_df.coalesce(1)
        )
        spark.sparkContext.setJobGroup(f"planning {num_loads}", "")
        assert len(runner.runnable_loads()) == num_loads
        spark.sparkContext.setJobGroup("other", "")
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"planning {num_loads}"
            )
        )

    assert count_planning_jobs(2) == count_planning_jobs(200)
