"""End-to-end CLI tests covering operator workflows."""

import pytest

from tablesync.cli.main import main
from tablesync.settings import TableSettings
from tests.helpers import (
    make_control_table,
    make_full_load,
    march,
    values,
    make_window_load,
)

EVENT_SCHEMA = "id int, at timestamp_ntz"
EVENTS = [(1, march(9, "08:00")), (2, march(10, "08:00")), (3, march(11, "08:00"))]
FIELD_MAP_SCHEMA = (
    "table_id int, pos int, source_field string, destination_field string"
)


@pytest.fixture
def store(tmp_path):
    """Return a helper that writes a configuration or source table."""
    return lambda name, df: df.write.mode("overwrite").parquet(
        f"{tmp_path}/in/{name}.parquet"
    )


@pytest.fixture
def call(spark, frame, store, tmp_path, capsys):
    """Return a helper that runs a command, asserts its exit ``status`` and returns its output."""
    store("events", frame(EVENT_SCHEMA, EVENTS))
    store(
        "load_control",
        make_control_table(
            spark, make_window_load(1, "events"), make_full_load(2, "events")
        ),
    )
    store("field_map", frame(FIELD_MAP_SCHEMA, [(1, 1, "id", "event_id")]))
    path_args = [
        f"--config={tmp_path}/in",
        f"--source={tmp_path}/in",
        f"--output={tmp_path}/out",
    ]

    def run_command(command: str, status: int = 0) -> str:
        assert main([*command.split(), *path_args]) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def landed(spark, tmp_path):
    def read_first_column(load_id: int) -> list:
        df = spark.read.parquet(f"{tmp_path}/out/lake/load_{load_id}")
        return values(df, df.columns[0])

    return read_first_column


def test_read_only_commands_write_nothing(call, tmp_path):
    assert "lake/load_1" in call("plan")
    assert "windows_overlap" in call("validate")
    assert "2024-03-11 08:00:00" in call("backlog")
    assert "event_id" in call("preview 1")
    assert "not 9" in call("preview 9", status=1)
    assert not (tmp_path / "out").exists()


def test_validate_reports_unsafe_destinations(spark, call, store):
    external_load = make_full_load(1, "events", dest_location="hdfs://other/lake/")
    store("load_control", make_control_table(spark, external_load))
    assert "unsafe_destination" in call("validate")
    assert "unsafe_destination" not in call("validate --other-root hdfs://other/lake")


def test_plain_folders_are_compacted_between_runs(call, store, frame, tmp_path, landed):
    store("events", frame(EVENT_SCHEMA, EVENTS * 3))
    call("run --plain-folders --rows-per-file 1 --run-time 2024-03-10T02:00")
    call("compact --plain-folders")
    assert len(list((tmp_path / "out" / "lake" / "load_1").glob("*.parquet"))) == 1
    call("run --plain-folders")
    assert landed(1) == [1, 1, 1, 2, 2, 2]


def test_nightly_runs_catch_up_and_roll_back(call, landed):
    call("run --run-time 2024-03-10T02:00")
    assert (landed(1), landed(2)) == ([1], [1, 2, 3])
    call("catch-up --until 2024-03-12")
    assert "2024-03-13 00:00:00" in call("history")

    call("roll-back 0")
    assert "2024-03-09 00:00:00" in call("plan")
    call("run")
    assert landed(1) == [1, 2, 3]


def test_only_selected_loads_run(call, tmp_path, landed):
    assert "skipped" in call("run --only 2")
    assert landed(2) == [1, 2, 3]
    assert not (tmp_path / "out" / "lake" / "load_1").exists()


def test_late_arriving_rows_are_detected_and_reloaded(call, store, frame, landed):
    call("run")
    assert "false" not in call("verify")
    store("events", frame(EVENT_SCHEMA, [*EVENTS, (4, march(9, "09:00"))]))
    assert "false" in call("verify")
    call("reload --since 2024-03-01")
    assert landed(1) == [1, 4]


def test_restore_reverts_full_load_of_truncated_table(call, store, frame, landed):
    call("run --run-time 2024-03-10T02:00")
    store("events", frame(EVENT_SCHEMA, []))
    call("run --run-time 2024-03-11T02:00")
    assert landed(2) == []
    assert "_changes/load_2/" in call("leftovers")
    call("restore 2")
    assert landed(2) == [1, 2, 3]


def test_failed_load_is_reported_and_exits_nonzero(
    spark, call, store, tmp_path, landed
):
    call("run --run-time 2024-03-10T02:00")
    # Simulate an unreadable table with an invalid Parquet file.
    (tmp_path / "in" / "broken.parquet").write_text("not Parquet")
    store(
        "load_control",
        make_control_table(
            spark, make_window_load(1, "events"), make_full_load(3, "broken")
        ),
    )
    call("reconfigure")
    assert "tablesync: load 3" in call("run", status=1)
    assert landed(1) == [1, 2]


def test_settings_override_names_and_formats(
    spark, frame, call, store, tmp_path, landed
):
    store(
        "jobs",
        make_control_table(spark, make_full_load(5, "visits")).withColumnRenamed(
            "id", "job_no"
        ),
    )
    frame(EVENT_SCHEMA, EVENTS).write.orc(f"{tmp_path}/in/visits.orc")
    (tmp_path / "settings.toml").write_text("""
        names.load_control = { table = "jobs", columns = { id = "job_no" } }
        files.visits.format = "orc"
        """)
    call(f"run --settings {tmp_path}/settings.toml")
    assert landed(5) == [1, 2, 3]


def test_gated_load_runs_after_last_modified_is_refreshed_from_source(
    call, tmp_path, landed
):
    assert "waiting" in call("run --gated")
    (tmp_path / "settings.toml").write_text('change_columns.events = ["at"]')
    call(f"refresh-gates --settings {tmp_path}/settings.toml")
    call("run --gated")
    assert landed(1) == [1, 2, 3]


@pytest.mark.parametrize(
    "toml", ["slices.t.key = 'id'", "slicing.t.keys = 'id'", "[files"]
)
def test_invalid_settings_are_rejected(toml):
    with pytest.raises(ValueError):
        TableSettings.parse(toml)
