"""Jobs for configuring and maintaining the control table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablesync.jobs import wallet
from tablesync.jobs.loads import TRANSFERS_IN_WINDOWS_SQL
from tablesync.jobs.runs import NIGHTLY_RUN_TIMES
from tablesync.jobs.wallet import CONTROL_SQL, SOURCE_TABLES
from tablesync.plans import inspection
from tablesync.plans.configuration import INCREMENTAL, Configuration
from tablesync.plans.loads import Load, plan_loads
from tablesync.plans.statements import build_extract_statements
from tablesync.plans.validation import validate_control_table, mapping_findings
from tablesync.runs.gates import refresh_update_times
from tablesync.runs.state import ControlHistory
from tablesync.session import new_scratch_path


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the source, columns, window and destination of each load without running it."""
    table_names = ("load_control", "field_map", "source_conn")
    return Configuration(
        *(wallet.read(spark, data_dir, name) for name in table_names)
    ).describe()


PLAN_SQL = """
SELECT id, if(is_incremental = 1, 'window', 'full') AS load_mode,
       (SELECT jdbc_url FROM source_conn WHERE id = 1) || schema_name AS source_url,
       schema_name || '.' || table_name AS source_name, dest_location || file_name AS destination,
       coalesce(sources, '*') AS source_columns, coalesce(targets, '*') AS destination_columns,
       if(is_incremental = 1, window_column, NULL) AS window_column,
       if(is_incremental = 1, window_start, NULL) AS window_start,
       if(is_incremental = 1, window_end, NULL) AS window_end
FROM load_control LEFT JOIN (
    SELECT table_id AS id, string_agg(coalesce(source_field, ''), ', ' ORDER BY pos) AS sources,
           string_agg(coalesce(destination_field, ''), ', ' ORDER BY pos) AS targets
    FROM field_map GROUP BY table_id
) USING (id)
WHERE is_incremental IN (0, 1)
"""


def mysql_extract_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MySQL queries and connection settings for each load, without connecting."""
    loads = _plan_wallet_loads(
        spark, data_dir, "load_control", "field_map", "source_conn"
    )
    return build_extract_statements(spark, loads)


def validate_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find control rows that cannot run, or whose daily windows would overlap or leave gaps."""
    control_df = wallet.read(spark, data_dir, "load_control")
    return validate_control_table(control_df, wallet.source(spark, data_dir))


CONTROL_FINDINGS_SQL = f"""
WITH {CONTROL_SQL},
windowed AS (
    SELECT *, epoch_us(window_end - window_start) AS width FROM control WHERE is_incremental = 1
)
SELECT id, 'unknown_flag' AS finding FROM control WHERE coalesce(is_incremental, 2) NOT IN (0, 1)
UNION ALL SELECT id, 'unknown_table' FROM control WHERE NOT known
UNION ALL SELECT id, 'no_destination' FROM control WHERE uses = 0
UNION ALL SELECT id, 'shared_destination' FROM control WHERE uses > 1
UNION ALL SELECT id, 'bad_window_column' FROM windowed WHERE known AND NOT timed
UNION ALL SELECT id, 'null_bound' FROM windowed WHERE NOT bounded
UNION ALL SELECT id, 'reversed_window' FROM windowed WHERE width < 0
UNION ALL SELECT id, 'windows_overlap' FROM windowed WHERE width >= 86400000000
UNION ALL SELECT id, 'windows_leave_gap' FROM windowed WHERE width BETWEEN 0 AND 86399999998
"""


def validate_field_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column mappings that are invalid or depend on the rename order."""
    control_df, field_map_df = (
        wallet.read(spark, data_dir, name) for name in ("load_control", "field_map")
    )
    return mapping_findings(control_df, field_map_df, wallet.source(spark, data_dir))


MAPPING_FINDINGS_SQL = f"""
WITH {CONTROL_SQL},
entries AS (
    SELECT table_id, pos, lower(source_field) AS old, lower(destination_field) AS new,
           id, known, table_name
    FROM field_map LEFT JOIN control ON id = table_id
)
SELECT table_id, pos, 'no_load' AS finding FROM entries WHERE id IS NULL
UNION ALL SELECT table_id, pos, 'unknown_source' FROM entries
    WHERE known AND NOT EXISTS (FROM cols WHERE tbl = table_name AND col = old)
UNION ALL SELECT table_id, pos, 'no_destination' FROM entries WHERE coalesce(new, '') = ''
UNION ALL SELECT table_id, pos, 'repeated_destination' FROM entries WHERE new != ''
    QUALIFY count(*) OVER (PARTITION BY table_id, new) > 1
UNION ALL SELECT table_id, pos, 'shadows_later_source' FROM entries e
    WHERE new IS DISTINCT FROM old
      AND EXISTS (FROM entries o WHERE o.table_id = e.table_id AND o.pos > e.pos AND o.old = e.new)
"""


def unmapped_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source columns each mapped load omits, with their non-null counts."""
    return inspection.find_unmapped_columns(
        spark, _plan_wallet_loads(spark, data_dir, "load_control", "field_map")
    )


_NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS tbl, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name}) ON COLUMNS(*))"
    for name in SOURCE_TABLES
)

UNMAPPED_COLUMNS_SQL = f"""
WITH {CONTROL_SQL}, filled AS ({_NON_NULL_COUNTS_SQL})
SELECT id, table_name, name AS column_name, table_rows, value AS filled_rows
FROM control JOIN filled ON tbl = table_name
WHERE is_incremental IN (0, 1) AND id IN (SELECT table_id FROM field_map)
  AND NOT EXISTS (FROM field_map WHERE table_id = id AND lower(source_field) = name)
"""


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each incremental load's backlog and count the source rows it will never load."""
    return inspection.count_backlog(
        spark, _plan_wallet_loads(spark, data_dir, "load_control")
    )


BACKLOG_SQL = f"""
WITH {CONTROL_SQL}
SELECT c.id, count(v.id) - count(t) AS rows_null,
       count(t) FILTER (t < window_start) AS rows_before,
       count(t) FILTER (t BETWEEN window_start AND window_end) AS rows_within,
       count(t) FILTER (t >= window_start AND t > window_end) AS rows_after,
       min(t) FILTER (t >= window_start AND t > window_end) AS next_time,
       max(t) FILTER (t >= window_start AND t > window_end) AS newest_time
FROM control c LEFT JOIN window_values v ON v.id = c.id
WHERE is_incremental = 1 AND timed AND bounded
GROUP BY c.id
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first rows each transfers load would extract, without writing anything."""
    loads = wallet.get_table_loads(spark, data_dir, "transfers")
    previews_df = inspection.preview_loads(
        wallet.table(spark, data_dir, "transfers"), loads, "transfer_id"
    )
    return previews_df.select(
        "load_id",
        "row_no",
        "transfer_id",
        "account_id",
        "amount",
        "value_date",
        "booked_at",
    )


PREVIEWS_SQL = f"""
SELECT load_id, (row_number() OVER (PARTITION BY load_id ORDER BY transfer_id))::INT AS row_no,
       transfer_id, account_id, amount, value_date, booked_at
FROM (
    SELECT *, 5 AS shown FROM ({TRANSFERS_IN_WINDOWS_SQL})
    UNION ALL SELECT id, t.*, 20 FROM transfers t
    JOIN load_control ON is_incremental = 0 AND table_name = 'transfers'
)
QUALIFY row_no <= shown
"""


def refresh_gate_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each table's actual last-modified time so that unchanged tables are skipped."""
    history = _build_control_history(spark, data_dir)
    return refresh_update_times(
        history, wallet.source(spark, data_dir), wallet.CHANGE_COLUMNS
    )


UPDATE_TIMES_SQL = f"""
WITH {CONTROL_SQL},
changes AS (
    SELECT tbl, t FROM times
    WHERE col IN ('committed_at', 'inserted_at', 'received_at', 'created_at')
       OR col = 'updated_at' AND tbl != 'account_edits'
)
SELECT id, table_name, max(t) AS last_modified, coalesce(max(t) >= window_start, false) AS gate_open
FROM control LEFT JOIN changes ON tbl = table_name AND t <= window_end
WHERE is_incremental = 1 AND known AND bounded
GROUP BY id, table_name, window_start
"""


def advance_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance all windows one day per incremental load, as loaders with shared window state do."""
    history = _build_control_history(spark, data_dir)
    history.advance_all(col("is_incremental") == INCREMENTAL, NIGHTLY_RUN_TIMES[0])
    return history.read().select("id", "window_start", "window_end", "executed_at")


ALL_WINDOWS_ADVANCED_SQL = """
SELECT id, window_start + shift AS window_start, window_end + shift AS window_end,
       if(is_incremental = 1, TIMESTAMP '2024-05-01 02:00:00', executed_at) AS executed_at
FROM (
    SELECT *, to_days((count(*) FILTER (is_incremental = 1) OVER ())::INT) AS shift
    FROM load_control
)
"""


def _plan_wallet_loads(
    spark: SparkSession, data_dir: str, *config_table_names: str
) -> list[Load]:
    config_dfs = (wallet.read(spark, data_dir, name) for name in config_table_names)
    return plan_loads(Configuration(*config_dfs), wallet.source(spark, data_dir))


def _build_control_history(spark: SparkSession, data_dir: str) -> ControlHistory:
    history = ControlHistory(spark, f"{new_scratch_path(spark, 'state')}/control")
    history.initialize(wallet.read(spark, data_dir, "load_control"))
    return history
