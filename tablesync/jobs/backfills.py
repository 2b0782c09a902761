"""Jobs that backfill or reload historical data."""

from collections import Counter
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, nullif, to_date

from tablesync.errors import VerificationFailed
from tablesync.functions.times import DAY, local_midnight_in_utc, timestamp
from tablesync.jobs import wallet
from tablesync.jobs.wallet import (
    APRIL,
    FEBRUARY,
    LANDED_COLUMNS,
    MARCH,
    NIGHTLY_LOAD_DELAY,
)
from tablesync.operators.backfill import load_by_day, load_history, reload_days
from tablesync.operators.compaction import compact, get_partition_file_stats
from tablesync.operators.records import get_loaded_windows
from tablesync.plans.configuration import CONTROL_SCHEMA, INCREMENTAL
from tablesync.plans.slicing import split_skewed_days
from tablesync.runs.runner import Runner, RunOptions
from tablesync.runs.verification import verify_loads
from tablesync.session import collect_small, new_scratch_path, create_small_df
from tablesync.sinks.partitioned import DailyDestination, WindowedDestination

LOCAL_ZONE = "America/New_York"
TRANSFERS_LOAD_ID = 1

# Approximate file count for the whole table when simulating the small files problem.
SMALL_FILES = 250


def backfill_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill February and March transfers, simulating 60 nightly runs with closed windows."""
    source = wallet.source(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    runner = Runner(
        spark, source, output_dir, _build_nightly_control_table(spark, FEBRUARY)
    )
    report = runner.catch_up(until=APRIL, run_time=APRIL + NIGHTLY_LOAD_DELAY)
    window_day = to_date(WindowedDestination.LABEL).alias("window_day")
    landed_df = runner.destinations(report)[TRANSFERS_LOAD_ID].read()
    return landed_df.select(
        window_day, "transfer_id", "account_id", "amount", "booked_at"
    )


CLOSED_DAILY_WINDOWS_SQL = """
SELECT start::DATE AS window_day, transfer_id, account_id, amount, booked_at
FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) w(start)
JOIN transfers ON booked_at BETWEEN start AND start + INTERVAL 1 DAY
"""


def run_after_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load February's windows as small files, compact them, load March, and reload one day.

    Every window is verified against the source at the end.
    """
    source = wallet.source(spark, data_dir)
    output_dir = new_scratch_path(spark, "compacted-run")
    total_rows = wallet.read(spark, data_dir, "transfers").count()
    options = RunOptions(rows_per_file=1 + total_rows // SMALL_FILES)
    runner = Runner(
        spark,
        source,
        output_dir,
        _build_nightly_control_table(spark, FEBRUARY),
        options=options,
    )
    destination = runner.destinations(
        runner.catch_up(MARCH, MARCH + NIGHTLY_LOAD_DELAY)
    )[TRANSFERS_LOAD_ID]

    def count_files() -> Counter:
        file_counts_df = get_partition_file_stats(destination).drop("bytes")
        return Counter(dict(collect_small(file_counts_df, "windows")))

    files_before = count_files()
    compact(destination)
    files_after = count_files()

    runner = Runner(spark, source, output_dir, options=options)
    runner.catch_up(APRIL, APRIL + NIGHTLY_LOAD_DELAY)
    runner.reload(MARCH - DAY, APRIL + DAY, until=MARCH)
    if mismatch_count := verify_loads(runner).where("NOT identical").count():
        raise VerificationFailed(f"{mismatch_count} windows differ from the source")

    window_starts = [
        window.start
        for loaded in get_loaded_windows(destination)
        for window in loaded.windows
    ]
    file_count_rows = (
        {"start": start}
        | (
            {"files_before": files_before[start], "files_after": files_after[start]}
            if start < MARCH
            else {}
        )
        for start in window_starts
    )
    windows_df = create_small_df(
        spark,
        file_count_rows,
        "start timestamp_ntz, files_before long, files_after long",
    )
    grouped_by_window = destination.read().groupBy(destination.part.alias("start"))
    totals_df = grouped_by_window.agg(
        count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    return windows_df.join(totals_df, "start", "left").selectExpr(
        "date(start) AS window_day",
        "coalesce(rows, 0) AS row_count",
        "coalesce(amount, 0) AS amount_total",
        "files_before",
        "files_after",
    )


# The file counts assume each day is written by a single task and is below the target file size.
COMPACTED_WINDOWS_SQL = f"""
SELECT start::DATE AS window_day, count(transfer_id) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount_total,
       if(month(start) = 2, ceil(row_count / (SELECT 1 + count(*) // {SMALL_FILES} FROM transfers)),
          NULL)::BIGINT AS files_before,
       if(month(start) = 2, sign(row_count), NULL)::BIGINT AS files_after
FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) w(start)
LEFT JOIN transfers ON booked_at BETWEEN start AND start + INTERVAL 1 DAY
GROUP BY start
"""


def take_over_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume loading into a directory populated by another loader, without rewriting its files.

    The last two days of March are still pending. Their rows get a ``window_start``, which is null
    for the existing rows.
    """
    output_dir = new_scratch_path(spark, "take-over")
    wallet.create_destination(
        wallet.read(spark, data_dir, "landed_transfers"),
        f"{output_dir}/ledger/transfers",
    )
    run_time = APRIL + NIGHTLY_LOAD_DELAY

    def to_landed_schema(df: DataFrame) -> DataFrame:
        return df.select(*LANDED_COLUMNS, timestamp(run_time).alias("loaded_at"))

    options = RunOptions(
        allow_switch=True, transforms={TRANSFERS_LOAD_ID: to_landed_schema}
    )
    control_df = _build_nightly_control_table(spark, wallet.LOADED_THROUGH)
    runner = Runner(
        spark, wallet.source(spark, data_dir), output_dir, control_df, options=options
    )
    destination = runner.destinations(runner.catch_up(APRIL, run_time))[
        TRANSFERS_LOAD_ID
    ]
    window_start = nullif(destination.LABEL, timestamp(destination.FULL_COPY))
    return destination.read().select(
        window_start.alias("window_start"), *LANDED_COLUMNS, "loaded_at"
    )


CONTINUED_DESTINATION_SQL = """
SELECT NULL::TIMESTAMP AS window_start, * FROM landed_transfers
UNION ALL
SELECT start, transfer_id, account_id, status, amount, memo, booked_at, TIMESTAMP '2024-04-01 02:00'
FROM (VALUES (TIMESTAMP '2024-03-30'), (TIMESTAMP '2024-03-31')) w(start)
JOIN transfers ON booked_at BETWEEN start AND start + INTERVAL 1 DAY
"""


def backfill_half_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every access log row exactly once, in half-open daily windows starting at 06:00."""
    destination = WindowedDestination(
        spark, f"{new_scratch_path(spark, 'backfill')}/access_log"
    )
    access_log = wallet.table(spark, data_dir, "access_log")
    load_history(access_log, "received_at", datetime(2024, 2, 1, 6), destination)
    return destination.read().selectExpr(
        f"{destination.LABEL} AS window_start", *access_log.schema.names
    )


HALF_OPEN_WINDOWS_SQL = """
SELECT (received_at - INTERVAL 6 HOUR)::DATE + INTERVAL 6 HOUR AS window_start, * FROM access_log
"""


def local_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the UTC access log partitioned by New York date, and report each day's bounds."""
    path = f"{new_scratch_path(spark, 'local-days')}/access_log"
    destination = DailyDestination(spark, path, "local_day")
    load_by_day(
        wallet.table(spark, data_dir, "access_log"),
        "received_at",
        destination,
        LOCAL_ZONE,
    )
    local_day = col("local_day")
    return (
        destination.read()
        .groupBy(local_day)
        .agg(
            local_midnight_in_utc(local_day, LOCAL_ZONE).alias("utc_start"),
            local_midnight_in_utc(date_add(local_day, 1), LOCAL_ZONE).alias("utc_end"),
            count("*").alias("rows_loaded"),
            F.min("received_at").alias("first_time"),
            F.max("received_at").alias("last_time"),
        )
    )


LOCAL_DAYS_SQL = f"""
SELECT local_day, timezone('UTC', timezone('{LOCAL_ZONE}', local_day::TIMESTAMP)) AS utc_start,
       timezone('UTC', timezone('{LOCAL_ZONE}', (local_day + 1)::TIMESTAMP)) AS utc_end,
       count(*) AS rows_loaded, min(received_at) AS first_time, max(received_at) AS last_time
FROM (
    SELECT *, timezone('{LOCAL_ZONE}', timezone('UTC', received_at))::DATE AS local_day
    FROM access_log
)
GROUP BY local_day
"""


def replace_window_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the daily partitions from 31 January through the end of February."""
    destination = wallet.create_daily_destination(spark, data_dir, "window_day")
    transfers = wallet.table(spark, data_dir, "transfers")
    mapping = [(name, name) for name in LANDED_COLUMNS]
    reload_days(
        transfers,
        "booked_at",
        date(2024, 1, 31),
        date(2024, 2, 29),
        destination,
        mapping,
    )
    return destination.read().select("window_day", *LANDED_COLUMNS)


RELOADED_DAYS_SQL = """
SELECT booked_at::DATE AS window_day, transfer_id, account_id, status, amount, memo, booked_at
FROM transfers WHERE window_day BETWEEN '2024-01-31' AND '2024-02-29'
UNION ALL
SELECT booked_at::DATE AS window_day, * EXCLUDE (loaded_at)
FROM landed_transfers WHERE window_day NOT BETWEEN '2024-01-31' AND '2024-02-29'
"""


def split_oversized_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively bisect daily transfer windows, targeting at most 0.1% of the rows per slice."""
    return split_skewed_days(
        wallet.read(spark, data_dir, "transfers"), "booked_at", parts=1000
    )


TIME_SLICES_SQL = """
WITH RECURSIVE booked AS (SELECT booked_at AS t FROM transfers WHERE booked_at IS NOT NULL),
most AS (SELECT ceil(count(*) / 1000) FROM booked),
slices AS (
    SELECT t::DATE::TIMESTAMP AS start, 86400000000 AS width, 0 AS depth, count(*) AS n
    FROM booked GROUP BY ALL
    UNION ALL
    SELECT h.start, h.width, h.depth, count(t)
    FROM (
        SELECT s.start + to_microseconds(unnest([0, s.width // 2])) AS start,
               s.width // 2 AS width, s.depth + 1 AS depth
        FROM slices s WHERE s.n > (FROM most) AND s.depth < 10
    ) h
    LEFT JOIN booked
        ON t::DATE = h.start::DATE AND t >= h.start AND t < h.start + to_microseconds(h.width)
    GROUP BY ALL
)
SELECT start AS slice_start, start + to_microseconds(width) AS slice_end, depth, n AS row_count,
       n > (FROM most) AS oversized
FROM slices WHERE n <= (FROM most) OR depth = 10
"""


def _build_nightly_control_table(
    spark: SparkSession, window_start: datetime
) -> DataFrame:
    """Build a control table with one incremental transfers load that uses closed daily windows."""
    control_row = {
        "id": TRANSFERS_LOAD_ID,
        "table_name": "transfers",
        "dest_location": "ledger/",
        "file_name": "transfers",
        "is_incremental": INCREMENTAL,
        "window_column": "booked_at",
        "window_start": window_start,
        "window_end": window_start + DAY,
    }
    return create_small_df(spark, [control_row], CONTROL_SCHEMA)
