"""Exact audit reports on the wallet source tables and the output of the nightly loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablesync.audits.loads import (
    summarize_late_arrivals,
    measure_lookback_gains,
    summarize_loads,
    audit_window_boundaries,
)
from tablesync.audits.orphans import find_orphans
from tablesync.audits.profile import profile_columns
from tablesync.functions.columns import union_all
from tablesync.jobs import wallet
from tablesync.jobs.upkeep import DEDUPLICATED_TRANSFERS_SQL
from tablesync.jobs.wallet import (
    ACCOUNT_EDITS,
    LANDED_VALUE_COLUMNS,
    NIGHTLY_LOAD_DELAY,
    SOURCE_TABLES,
)
from tablesync.session import map_concurrently, new_scratch_path


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every source table to help choose keys and window columns."""

    def profile_table(table_name: str) -> DataFrame:
        profile_df = profile_columns(wallet.read(spark, data_dir, table_name))
        return profile_df.select(lit(table_name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, profile_table, SOURCE_TABLES))


_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {name})
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))"""
    for name in SOURCE_TABLES
)

COLUMN_PROFILES_SQL = f"""
SELECT table_name, column_name, count(cell) AS row_count, count(cell) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count,
       max(CASE data_type WHEN 'VARCHAR' THEN strlen(v) WHEN 'BLOB' THEN octet_length(v::BLOB) END)
           AS max_bytes,
       min(if(data_type IN ('DATE', 'TIMESTAMP'), try_cast(v AS TIMESTAMP), NULL)) AS min_time,
       max(if(data_type IN ('DATE', 'TIMESTAMP'), try_cast(v AS TIMESTAMP), NULL)) AS max_time,
       count(DISTINCT v) = count(cell) AS is_key
FROM information_schema.columns
LEFT JOIN (SELECT *, 1 AS cell FROM ({_CELLS_SQL})) USING (table_name, column_name)
WHERE table_name IN {SOURCE_TABLES}
GROUP BY table_name, column_name
"""


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of each past transfer load, including how many transfers were new."""
    landed_df = wallet.read(spark, data_dir, "landed_transfers")
    summary_df = summarize_loads(
        landed_df,
        key="transfer_id",
        loaded_at="loaded_at",
        window_column="booked_at",
        amount="amount",
    )
    report_df = summary_df.withColumnsRenamed(
        {"key_count": "transfer_count", "new_keys": "new_transfers"}
    )
    return wallet.create_destination(
        report_df, f"{new_scratch_path(spark, 'report')}/loads"
    ).read()


PAST_LOADS_SQL = """
SELECT loaded_at, count(*) AS rows_loaded, count(DISTINCT transfer_id) AS transfer_count,
       count(DISTINCT transfer_id) FILTER (loaded_at = first_load) AS new_transfers,
       min(booked_at) AS first_time, max(booked_at) AS last_time,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount_total,
       (sum(count(*)) OVER (ORDER BY loaded_at))::BIGINT AS destination_rows
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY transfer_id) AS first_load FROM landed_transfers)
GROUP BY loaded_at
"""


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transfers that are missing or duplicated in the destination, or not in the source."""
    return wallet.landed_transfers(spark, data_dir).key_issues(wallet.LOADED_THROUGH)


KEY_ISSUES_SQL = """
SELECT transfer_id, coalesce(copies, 0) AS landed_copies,
       CASE WHEN inserted_at IS NULL THEN 'extra' WHEN copies > 1 THEN 'repeated'
            WHEN copies = 1 THEN NULL WHEN booked_at IS NULL THEN 'no_window_value'
            WHEN booked_at > '2024-03-30' THEN 'not_due' ELSE 'missing' END AS issue
FROM transfers
FULL JOIN (SELECT transfer_id, count(*) AS copies FROM landed_transfers GROUP BY ALL)
    USING (transfer_id)
WHERE issue IS NOT NULL
"""


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts and amount totals between the source and the destination."""
    totals_df = wallet.landed_transfers(spark, data_dir).daily_totals("amount")
    return totals_df.withColumnRenamed("day", "booked_day")


DAILY_TOTALS_SQL = """
SELECT booked_at::DATE AS booked_day, count(*) FILTER (NOT landed) AS source_rows,
       count(*) FILTER (landed) AS landed_rows,
       coalesce(sum(amount) FILTER (NOT landed), 0)::DECIMAL(24, 2) AS source_amount,
       coalesce(sum(amount) FILTER (landed), 0)::DECIMAL(24, 2) AS landed_amount,
       landed_rows - source_rows AS row_gap, landed_amount - source_amount AS amount_gap,
       row_gap = 0 AND amount_gap = 0 AS balanced
FROM (
    SELECT booked_at, amount, false AS landed FROM transfers WHERE booked_at IS NOT NULL
    UNION ALL SELECT booked_at, amount, true FROM landed_transfers
)
GROUP BY booked_day
"""


def reconcile_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily checksums to check whether landed transfers match the source in every value."""
    checksums_df = wallet.landed_transfers(spark, data_dir).daily_checksums(
        LANDED_VALUE_COLUMNS
    )
    return checksums_df.withColumnRenamed("day", "booked_day")


IDENTICAL_DAYS_SQL = """
SELECT booked_at::DATE AS booked_day, sum(in_source)::BIGINT AS source_rows,
       sum(landed)::BIGINT AS landed_rows, bool_and(in_source = landed) AS identical
FROM (
    SELECT transfer_id, account_id, status, amount, memo, booked_at,
           count(inserted_at) AS in_source, count(loaded_at) AS landed
    FROM (FROM transfers UNION ALL BY NAME FROM landed_transfers) GROUP BY ALL
)
WHERE booked_at IS NOT NULL
GROUP BY booked_day
"""


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed values that no longer match the source or were truncated during loading."""
    reconciliation = wallet.landed_transfers(spark, data_dir)
    return reconciliation.value_differences(
        LANDED_VALUE_COLUMNS, "loaded_at", "updated_at"
    )


VALUE_DIFFERENCES_SQL = f"""
SELECT transfer_id, column_name, loaded_at,
       CASE WHEN landed IS NULL THEN 'null_landed' WHEN now IS NULL THEN 'null_source'
            WHEN column_name IN ('status', 'memo') AND landed != '' AND starts_with(now, landed)
            THEN 'cut_short' ELSE 'other' END AS difference,
       coalesce(updated_at > loaded_at, false) AS changed_since
FROM (
    SELECT transfer_id, loaded_at, updated_at, unnest({list(LANDED_VALUE_COLUMNS)}) AS column_name,
           unnest([{", ".join(f"l.{name}::VARCHAR" for name in LANDED_VALUE_COLUMNS)}]) AS landed,
           unnest([{", ".join(f"t.{name}::VARCHAR" for name in LANDED_VALUE_COLUMNS)}]) AS now
    FROM ({DEDUPLICATED_TRANSFERS_SQL}) l JOIN transfers t USING (transfer_id)
)
WHERE landed IS DISTINCT FROM now
"""


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where skipped or failed runs left most rows unloaded."""
    return wallet.landed_transfers(spark, data_dir).coverage_gaps()


LOAD_GAPS_SQL = """
WITH gaps AS (
    SELECT booked_at::DATE AS day, count(*) AS n,
           count(*) FILTER (transfer_id NOT IN (SELECT transfer_id FROM landed_transfers))
               AS missing
    FROM transfers WHERE booked_at IS NOT NULL GROUP BY day HAVING 2 * missing > n
)
SELECT min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
       sum(n)::BIGINT AS source_rows, sum(missing)::BIGINT AS missing_rows
FROM (SELECT *, day - (row_number() OVER (ORDER BY day))::INT AS stretch FROM gaps)
GROUP BY stretch
"""


def window_boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers that daily windows duplicate at midnight or miss after 23:59:59."""
    return audit_window_boundaries(
        wallet.read(spark, data_dir, "transfers"), "booked_at"
    )


BOUNDARY_ROWS_SQL = """
SELECT window_day, count(*) FILTER (booked_at < window_day + 1) AS rows_half_open,
       count(*) AS rows_closed,
       count(*) FILTER (booked_at <= window_day + TIME '23:59:59') AS rows_to_last_second,
       rows_closed - rows_half_open AS rows_doubled,
       rows_half_open - rows_to_last_second AS rows_lost
FROM (SELECT DISTINCT booked_at::DATE AS window_day FROM transfers)
JOIN transfers ON booked_at BETWEEN window_day AND window_day + 1
GROUP BY window_day
"""


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of transfers that reach the source after their day was loaded."""
    transfers_df = wallet.read(spark, data_dir, "transfers")
    late_arrivals_df = summarize_late_arrivals(
        transfers_df,
        column="booked_at",
        arrival="inserted_at",
        wait=NIGHTLY_LOAD_DELAY,
        amount="amount",
        owner="account_id",
    )
    return late_arrivals_df.withColumnsRenamed(
        {"day": "booked_day", "late_owners": "late_accounts"}
    )


LATE_ROWS_SQL = """
SELECT booked_day, count(*) AS source_rows, count(*) FILTER (overdue > 0) AS late_rows,
       coalesce(sum(amount) FILTER (overdue > 0), 0)::DECIMAL(24, 2) AS late_amount,
       count(DISTINCT account_id) FILTER (overdue > 0) AS late_accounts,
       ((greatest(max(overdue), 0) + 86399999999) // 86400000000)::INT AS extra_days
FROM (
    SELECT *, booked_at::DATE AS booked_day,
           epoch_us(inserted_at) - epoch_us(booked_day + INTERVAL 26 HOUR) AS overdue
    FROM transfers WHERE booked_at IS NOT NULL
)
GROUP BY booked_day
"""


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers that nightly loads capture for each lookback period, in days."""
    transfers_df = wallet.read(spark, data_dir, "transfers")
    return measure_lookback_gains(
        transfers_df, "booked_at", "inserted_at", NIGHTLY_LOAD_DELAY
    )


LOOKBACK_GAINS_SQL = """
SELECT lookback_days, count(*) AS rows_gained,
       (sum(count(*)) OVER (ORDER BY lookback_days))::BIGINT AS rows_caught,
       (sum(count(*)) OVER ())::BIGINT - rows_caught AS rows_missed
FROM (
    SELECT inserted_at::DATE + (inserted_at::TIME > '02:00:00')::INT AS first_night,
           greatest(first_night - booked_at::DATE, 1)::INT AS lookback_days
    FROM transfers WHERE booked_at IS NOT NULL
)
GROUP BY lookback_days
"""


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose paying account did not exist when they were inserted."""
    table_names = ("transfers", "accounts", "account_edits")
    transfers_df, accounts_df, edits_df = (
        wallet.read(spark, data_dir, name) for name in table_names
    )
    payments_df = transfers_df.select("transfer_id", "account_id", "inserted_at")
    return find_orphans(
        payments_df, "inserted_at", accounts_df, edits_df, ACCOUNT_EDITS
    )


ORPHANS_SQL = """
SELECT transfer_id, t.account_id, inserted_at,
       CASE WHEN op = 'D' THEN 'deleted'
            WHEN t.account_id IN (SELECT account_id FROM account_edits) THEN 'not_yet'
            ELSE 'unknown' END AS reason
FROM transfers t ASOF LEFT JOIN (
    SELECT account_id, updated_at, arg_max(op, edit_id) AS op FROM account_edits GROUP BY ALL
) e ON e.account_id = t.account_id AND e.updated_at <= t.inserted_at
WHERE op = 'D' OR op IS NULL AND t.account_id NOT IN (SELECT account_id FROM accounts)
"""
