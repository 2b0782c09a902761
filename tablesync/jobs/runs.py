"""End-to-end load jobs driven by the control table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablesync.functions.columns import union_all
from tablesync.functions.windows import RunTimes
from tablesync.jobs import wallet
from tablesync.jobs.wallet import CONTROL_SQL
from tablesync.runs.readback import (
    after_run,
    columns_by_load,
    plain_columns_by_load,
    rows_by_window,
)
from tablesync.runs.report import Status
from tablesync.runs.runner import Runner, RunOptions
from tablesync.session import new_scratch_path, create_small_df

NIGHTLY_RUN_TIMES = RunTimes(datetime(2024, 5, 1, 2), datetime(2024, 5, 3, 2)).to_list()


def run_mapped_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each configured table using its column mapping and advance the loaded windows."""
    runner = Runner(
        spark,
        wallet.source(spark, data_dir),
        new_scratch_path(spark, "mapped-run"),
        control=wallet.read(spark, data_dir, "load_control"),
        field_map=wallet.read(spark, data_dir, "field_map"),
        connections=wallet.read(spark, data_dir, "source_conn"),
    )
    report = runner.run(NIGHTLY_RUN_TIMES[0])
    destinations = runner.destinations(report)
    return (
        after_run(runner, report, destinations)
        .join(columns_by_load(spark, destinations), "id", "left")
        .selectExpr(
            "id",
            "status",
            "destination",
            "column_list",
            "destination_rows AS rows_loaded",
            "next_start",
            "next_end",
        )
    )


MAPPED_RUN_SQL = f"""
WITH {CONTROL_SQL},
mappings AS (
    SELECT id, string_agg(destination_field, ',' ORDER BY m.pos) AS names,
           count(col) = count(*)
               AND count(DISTINCT nullif(lower(destination_field), '')) = count(*) AS sound
    FROM control JOIN field_map m ON table_id = id
    LEFT JOIN cols ON tbl = table_name AND col = lower(source_field)
    GROUP BY id
),
loaded AS (
    SELECT id, is_incremental AS moved,
           coalesce(names, (SELECT string_agg(col, ',' ORDER BY pos) FROM cols
                            WHERE tbl = table_name)) AS column_list,
           if(is_incremental = 0, table_rows, (SELECT count(*) FROM window_values v
               WHERE v.id = u.id AND t BETWEEN window_start AND window_end)) AS rows_loaded
    FROM usable u LEFT JOIN mappings USING (id) WHERE coalesce(sound, true)
)
SELECT id, CASE WHEN moved IS NOT NULL THEN 'loaded' WHEN is_incremental IN (0, 1) THEN 'invalid'
                ELSE 'skipped' END AS status,
       destination, column_list, rows_loaded,
       window_start + to_days(coalesce(moved, 0)) AS next_start,
       window_end + to_days(coalesce(moved, 0)) AS next_end
FROM control LEFT JOIN loaded USING (id)
"""


def run_windowed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all columns of each configured table, record the run time and advance the windows."""
    runner = _build_runner(spark, data_dir)
    report = runner.run(NIGHTLY_RUN_TIMES[0])
    return after_run(runner, report, runner.destinations(report)).selectExpr(
        "id",
        "status",
        "destination_rows AS rows_loaded",
        "first_time",
        "last_time",
        "next_start",
        "next_end",
        "executed_at",
    )


WINDOWED_RUN_SQL = f"""
WITH {CONTROL_SQL},
loaded AS (
    SELECT u.id, is_incremental AS moved, min(t) AS first_time, max(t) AS last_time,
           if(is_incremental = 0, table_rows, count(t)) AS rows_loaded
    FROM usable u LEFT JOIN window_values v
        ON v.id = u.id AND is_incremental = 1 AND t BETWEEN window_start AND window_end
    GROUP BY u.id, is_incremental, table_rows
)
SELECT id, CASE WHEN moved IS NOT NULL THEN 'loaded' WHEN is_incremental IN (0, 1) THEN 'invalid'
                ELSE 'skipped' END AS status,
       rows_loaded, first_time, last_time,
       window_start + to_days(coalesce(moved, 0)) AS next_start,
       window_end + to_days(coalesce(moved, 0)) AS next_end,
       if(moved = 1, TIMESTAMP '2024-05-01 02:00:00', executed_at) AS executed_at
FROM control LEFT JOIN loaded USING (id)
"""


def run_gated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a snapshot of each table last modified within its window, and run the full loads."""
    runner = _build_runner(spark, data_dir, RunOptions(gated=True))
    report = runner.run(NIGHTLY_RUN_TIMES[0])
    return after_run(runner, report, runner.destinations(report)).selectExpr(
        "id",
        "status",
        "destination_rows AS rows_loaded",
        "next_start",
        "next_end",
        "executed_at",
    )


GATED_RUN_SQL = f"""
WITH {CONTROL_SQL},
judged AS (
    SELECT *, CASE WHEN coalesce(is_incremental, 2) NOT IN (0, 1) THEN 'skipped'
                   WHEN NOT known OR uses != 1 THEN 'invalid'
                   WHEN is_incremental = 0 OR last_modified BETWEEN window_start AND window_end
                   THEN 'loaded' ELSE 'waiting' END AS status,
           if(status = 'loaded', is_incremental, 0) AS moved
    FROM control
)
SELECT id, status, if(status = 'loaded', table_rows, NULL) AS rows_loaded,
       window_start + to_days(moved) AS next_start, window_end + to_days(moved) AS next_end,
       if(moved = 1, TIMESTAMP '2024-05-01 02:00:00', executed_at) AS executed_at
FROM judged
"""


def run_daily_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental and full loads for three consecutive nights, advancing the windows."""
    runs_df = _run_nightly(_build_runner(spark, data_dir))
    return runs_df.where("status = 'loaded'").select(
        "id", "run_no", "window_start", "window_end", "rows_loaded", "destination_rows"
    )


DAILY_SEQUENCE_SQL = f"""
WITH {CONTROL_SQL},
runs AS (
    SELECT id, run_no, is_incremental, table_rows,
           if(is_incremental = 1, window_start + to_days(run_no - 1), NULL) AS low,
           if(is_incremental = 1, window_end + to_days(run_no - 1), NULL) AS high
    FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM usable)
),
loaded AS (
    SELECT *, if(is_incremental = 0, table_rows, (SELECT count(*) FROM window_values v
                 WHERE v.id = r.id AND t BETWEEN low AND high)) AS rows_loaded
    FROM runs r
)
SELECT id, run_no, low AS window_start, high AS window_end, rows_loaded,
       if(is_incremental = 0, rows_loaded,
          sum(rows_loaded) OVER (PARTITION BY id ORDER BY run_no))::BIGINT AS destination_rows
FROM loaded
"""


def run_gated_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gated loads for three consecutive nights, appending a snapshot when a gate is open."""
    runs_df = _run_nightly(
        _build_runner(spark, data_dir, RunOptions(gated=True, full_loads=False))
    )
    return runs_df.where("status IN ('loaded', 'waiting')").selectExpr(
        "id",
        "run_no",
        "status = 'loaded' AS gate_open",
        "coalesce(destination_rows, 0) AS destination_rows",
        "next_start",
        "next_end",
    )


_OPEN_GATES_SQL = """
gates AS (
    SELECT *, unnest([1, 2, 3]) AS run_no,
           if(last_modified BETWEEN window_start AND window_end,
              epoch_us(last_modified - window_start) // 86400000000 + 1, 0)::INT AS open_runs
    FROM control WHERE is_incremental = 1 AND known AND uses = 1
)"""

GATED_SEQUENCE_SQL = f"""
WITH {CONTROL_SQL}, {_OPEN_GATES_SQL}
SELECT id, run_no, run_no <= open_runs AS gate_open,
       table_rows * least(run_no, open_runs) AS destination_rows,
       window_start + to_days(least(run_no, open_runs)) AS next_start,
       window_end + to_days(least(run_no, open_runs)) AS next_end
FROM gates
"""


def run_gated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store three nights of gated loads as snapshot partitions, then replay the first night.

    The replay overwrites that night's snapshots, and the newer snapshots remain current.
    """
    runner = _build_runner(spark, data_dir, RunOptions(gated=True, full_loads=False))
    for run_time in NIGHTLY_RUN_TIMES:
        runner.run(run_time)
    runner.control.roll_back(0)
    destinations = runner.destinations(runner.run(NIGHTLY_RUN_TIMES[0]))
    snapshots = []
    for load_id, destination in destinations.items():
        partitions = destination.partitions()
        snapshots += [
            {
                "id": load_id,
                "window_start": partition,
                "is_current": partition == partitions[-1],
            }
            for partition in partitions
        ]
    return (
        create_small_df(
            spark,
            snapshots,
            "id bigint, window_start timestamp_ntz, is_current boolean",
        )
        .join(rows_by_window(spark, destinations), ["id", "window_start"], "left")
        .selectExpr(
            "id",
            "window_start AS snapshot_start",
            "coalesce(rows, 0) AS snapshot_rows",
            "is_current",
        )
    )


GATED_SNAPSHOTS_SQL = f"""
WITH {CONTROL_SQL}, {_OPEN_GATES_SQL}
SELECT id, window_start + to_days(run_no - 1) AS snapshot_start, table_rows AS snapshot_rows,
       run_no = least(open_runs, 3) AS is_current
FROM gates WHERE run_no <= open_runs
"""


def run_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up each incremental load from its stored window to the start of April."""
    runner = _build_runner(spark, data_dir)
    report = runner.catch_up(until=wallet.APRIL, run_time=NIGHTLY_RUN_TIMES[0])
    schema = "id bigint, window_start timestamp_ntz, window_end timestamp_ntz"
    window_dfs = [create_small_df(spark, [], schema)]
    for outcome in report.having(Status.LOADED):
        window_dfs.append(
            outcome.passed.to_frame(spark).withColumn("id", lit(outcome.load.id))
        )
    return (
        union_all(window_dfs)
        .join(
            rows_by_window(spark, runner.destinations(report)),
            ["id", "window_start"],
            "left",
        )
        .selectExpr(
            "id", "window_start", "window_end", "coalesce(rows, 0) AS rows_loaded"
        )
    )


CATCH_UP_SQL = f"""
WITH {CONTROL_SQL},
due AS (
    SELECT id, window_end - window_start AS width,
           unnest(generate_series(window_end, TIMESTAMP '2024-04-01', INTERVAL 1 DAY)) AS high
    FROM usable WHERE is_incremental = 1
)
SELECT d.id, high - width AS window_start, high AS window_end, count(t) AS rows_loaded
FROM due d LEFT JOIN window_values v ON v.id = d.id AND t BETWEEN high - width AND high
GROUP BY ALL
"""


def run_plain_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two nightly windows into unpartitioned directories and replay the second.

    Return each column visible to a standard reader, with its total and non-null row counts.
    """
    options = RunOptions(full_loads=False, plain_folders=True)
    runner = _build_runner(
        spark, data_dir, options, wallet.read(spark, data_dir, "field_map")
    )
    runner.run(NIGHTLY_RUN_TIMES[0])
    rollback_version = runner.control.current_version()
    runner.run(NIGHTLY_RUN_TIMES[1])
    runner.control.roll_back(rollback_version)
    destinations = runner.destinations(runner.run(NIGHTLY_RUN_TIMES[1]))
    return plain_columns_by_load(
        spark, {key: dest.path for key, dest in destinations.items()}
    )


_NON_NULL_COUNTS_BY_TIME_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, '{column}' AS col, *
        FROM (UNPIVOT (SELECT {column}::TIMESTAMP AS t, COLUMNS(*) IS NOT NULL FROM {table})
              ON COLUMNS(* EXCLUDE t))"""
    for table, columns in wallet.TIME_COLUMNS.items()
    for column in columns
)

PLAIN_COLUMNS_SQL = f"""
WITH {CONTROL_SQL}, filled AS ({_NON_NULL_COUNTS_BY_TIME_SQL}),
loaded AS (
    SELECT * FROM usable WHERE is_incremental = 1
    AND id IN (SELECT id FROM ({MAPPED_RUN_SQL}) WHERE status = 'loaded')
),
delivered AS (
    SELECT id, pos, lower(source_field) AS name, destination_field AS column_name
    FROM loaded JOIN field_map ON table_id = id
    UNION ALL
    SELECT id, pos, col, col FROM loaded JOIN cols ON tbl = table_name
    WHERE id NOT IN (SELECT table_id FROM field_map)
),
landed AS (
    SELECT id, name, count(*) AS row_count, count(*) FILTER (value) AS filled_rows
    FROM (SELECT *, to_days(unnest([0, 1])) AS shift FROM loaded)
    JOIN filled ON tbl = table_name AND col = lower(window_column)
        AND t BETWEEN window_start + shift AND window_end + shift
    GROUP BY ALL
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY pos))::INT AS column_no, column_name,
       coalesce(row_count, 0) AS row_count, coalesce(filled_rows, 0) AS filled_rows
FROM delivered LEFT JOIN landed USING (id, name)
"""


def _build_runner(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    field_map: DataFrame | None = None,
) -> Runner:
    source = wallet.source(spark, data_dir)
    control = wallet.read(spark, data_dir, "load_control")
    return Runner(
        spark,
        source,
        new_scratch_path(spark, "run"),
        control,
        field_map,
        options=options,
    )


def _run_nightly(runner: Runner) -> DataFrame:
    destinations, run_dfs = {}, []
    for run_no, run_time in enumerate(NIGHTLY_RUN_TIMES, start=1):
        report = runner.run(run_time)
        destinations |= runner.destinations(report)
        run_dfs.append(
            after_run(runner, report, destinations).withColumn("run_no", lit(run_no))
        )
    return union_all(run_dfs)
