"""Table metadata and shared helpers for the wallet service jobs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablesync.audits.reconcile import Reconciliation
from tablesync.functions.times import timestamp
from tablesync.operators.backfill import load_by_day
from tablesync.operators.merge import ChangeFeed
from tablesync.plans.configuration import Configuration
from tablesync.plans.loads import Load, plan_loads
from tablesync.session import new_scratch_path
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import DailyDestination
from tablesync.sources.base import FrameTable
from tablesync.sources.files import FileSource, FileTable

SOURCE_TABLES = (
    "branches",
    "accounts",
    "account_edits",
    "transfers",
    "access_log",
    "case_notes",
)

TIME_COLUMNS = {
    "branches": ["opened_on", "updated_at"],
    "accounts": ["updated_at"],
    "account_edits": ["updated_at", "committed_at"],
    "transfers": ["value_date", "booked_at", "inserted_at", "updated_at"],
    "access_log": ["received_at"],
    "case_notes": ["created_at"],
}

# Change-tracking timestamp columns for each source table.
CHANGE_COLUMNS = {
    "branches": ["updated_at"],
    "accounts": ["updated_at"],
    "account_edits": ["committed_at"],
    "transfers": ["inserted_at", "updated_at"],
    "access_log": ["received_at"],
    "case_notes": ["created_at"],
}

ACCOUNT_EDITS = ChangeFeed(
    key="account_id", changed_at="updated_at", sequence="edit_id", operation="op"
)

# Size of the ID range covered by each partition of the accounts replica.
ACCOUNTS_PER_PARTITION = 4_000_000

# Columns, schedule delay and high-water mark of the nightly transfers load.
LANDED_VALUE_COLUMNS = ("account_id", "status", "amount", "memo", "booked_at")
LANDED_COLUMNS = ("transfer_id", *LANDED_VALUE_COLUMNS)
NIGHTLY_LOAD_DELAY = timedelta(hours=2)
LOADED_THROUGH = datetime(2024, 3, 30)

FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 1)
APRIL = datetime(2024, 4, 1)


def source(spark: SparkSession, data_dir: str) -> FileSource:
    """Return a source for the six tables that the control table can reference."""
    return FileSource(spark, data_dir, SOURCE_TABLES)


def table(spark: SparkSession, data_dir: str, name: str) -> FileTable:
    return FileTable(spark, f"{data_dir}/{name}.parquet")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table(spark, data_dir, name).read()


def get_table_loads(spark: SparkSession, data_dir: str, name: str) -> list[Load]:
    """Return the loads configured for a source table."""
    control = read(spark, data_dir, "load_control").where(col("table_name") == name)
    return plan_loads(Configuration(control), source(spark, data_dir))


def landed_transfers(spark: SparkSession, data_dir: str) -> Reconciliation:
    """Build a reconciliation of source transfers against those landed by the nightly loads."""
    transfers, landed = (
        read(spark, data_dir, name) for name in ("transfers", "landed_transfers")
    )
    return Reconciliation(
        transfers, landed, key="transfer_id", window_column="booked_at"
    )


def create_daily_destination(
    spark: SparkSession, data_dir: str, day_column: str
) -> DailyDestination:
    """Create a destination of landed transfers partitioned by booking date, without load times."""
    landed = FrameTable(
        read(spark, data_dir, "landed_transfers").select(*LANDED_COLUMNS)
    )
    destination = DailyDestination(
        spark, f"{new_scratch_path(spark, 'days')}/transfers", day_column
    )
    load_by_day(landed, "booked_at", destination)
    return destination


def create_destination(df: DataFrame, path: str) -> Destination:
    """Create a destination at ``path`` populated with ``df``."""
    destination = Destination(df.sparkSession, path)
    destination.replace(df)
    return destination


def split_by_arrival(df: DataFrame, arrival_column: str) -> list[DataFrame]:
    """Split rows into three batches by arrival time, with cutoffs at 15 February and 15 March."""
    is_early = col(arrival_column) < timestamp(datetime(2024, 2, 15))
    is_late = col(arrival_column) >= timestamp(datetime(2024, 3, 15))
    return [
        df.where(condition) for condition in (is_early, ~is_early & ~is_late, is_late)
    ]


# Shared CTEs for jobs driven by the control table: the values of every time column, each table's
# row count and columns, and the control rows with their validation flags.
CONTROL_SQL = f"""
times AS (
    SELECT 'branches' AS tbl, unnest(['opened_on', 'updated_at']) AS col,
           unnest([opened_on::TIMESTAMP, updated_at]) AS t FROM branches
    UNION ALL SELECT 'accounts', 'updated_at', updated_at FROM accounts
    UNION ALL SELECT 'account_edits', unnest(['updated_at', 'committed_at']),
           unnest([updated_at, committed_at]) FROM account_edits
    UNION ALL SELECT 'transfers', unnest(['value_date', 'booked_at', 'inserted_at', 'updated_at']),
           unnest([value_date::TIMESTAMP, booked_at, inserted_at, updated_at]) FROM transfers
    UNION ALL SELECT 'access_log', 'received_at', received_at FROM access_log
    UNION ALL SELECT 'case_notes', 'created_at', created_at FROM case_notes
),
sizes AS (
    {" UNION ALL ".join(f"SELECT '{t}' AS tbl, count(*) AS n FROM {t}" for t in SOURCE_TABLES)}
),
cols AS (
    SELECT table_name AS tbl, column_name AS col, ordinal_position AS pos,
           data_type IN ('DATE', 'TIMESTAMP') AS is_time
    FROM information_schema.columns WHERE table_name IN {SOURCE_TABLES}
),
control AS (
    SELECT c.*, s.n AS table_rows, dest_location || file_name AS destination,
           s.tbl IS NOT NULL AS known,
           count(dest_location || file_name) OVER (PARTITION BY dest_location || file_name) AS uses,
           w.col IS NOT NULL AS timed,
           window_start IS NOT NULL AND window_end IS NOT NULL AS bounded
    FROM load_control c
    LEFT JOIN sizes s ON s.tbl = c.table_name
    LEFT JOIN cols w ON w.tbl = c.table_name AND w.col = lower(c.window_column) AND w.is_time
),
usable AS (
    SELECT * FROM control
    WHERE known AND uses = 1 AND (is_incremental = 0 OR is_incremental = 1 AND timed AND bounded)
),
window_values AS (
    SELECT id, t FROM control JOIN times ON tbl = table_name AND col = lower(window_column)
)"""
