"""Jobs that capture late-arriving, updated and deleted rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablesync.functions.times import DAY, timestamp
from tablesync.functions.windows import RunTimes, TimeWindow, WindowSeries
from tablesync.jobs import wallet
from tablesync.jobs.wallet import ACCOUNT_EDITS, APRIL, LANDED_COLUMNS, MARCH
from tablesync.operators.dedup import get_latest_per_key
from tablesync.operators.history import build_validity_intervals
from tablesync.operators.incremental import (
    HighWaterMarkLoad,
    append_windows_by_key,
    load_with_lookback,
    read_modified_rows,
)
from tablesync.operators.loads import load_full
from tablesync.operators.merge import CurrentCopy, merge_by_key
from tablesync.session import new_scratch_path
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import WindowedDestination
from tablesync.sources.base import FrameTable


def last_modified_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the transfers inserted or updated in March, regardless of booking time."""
    transfers = wallet.table(spark, data_dir, "transfers")
    destination = Destination(spark, f"{new_scratch_path(spark, 'modified')}/transfers")
    march_window = TimeWindow(MARCH, APRIL)
    destination.append(
        read_modified_rows(transfers, "inserted_at", "updated_at", march_window)
    )
    return destination.read().select(
        "transfer_id", "modified_at", "change_kind", "status", "amount", "booked_at"
    )


MODIFIED_IN_MARCH_SQL = """
SELECT transfer_id, coalesce(updated_at, inserted_at) AS modified_at,
       if(inserted_at < '2024-03-01', 'changed', 'new') AS change_kind, status, amount, booked_at
FROM transfers WHERE modified_at BETWEEN '2024-03-01' AND '2024-04-01'
"""


def lookback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture late-arriving transfers with a nightly three-day lookback, February into April."""
    transfers = wallet.table(spark, data_dir, "transfers")
    destination = Destination(spark, f"{new_scratch_path(spark, 'lookback')}/transfers")
    run_times = RunTimes(datetime(2024, 2, 2, 2), datetime(2024, 4, 3, 2))
    load_with_lookback(
        transfers,
        key="transfer_id",
        column="booked_at",
        arrival="inserted_at",
        days=3,
        runs=run_times,
        destination=destination,
    )
    return destination.read().select(
        "transfer_id", "run_day", "booked_at", "inserted_at", "amount"
    )


FIRST_SEEN_RUN_SQL = """
SELECT transfer_id, min(run_at)::DATE AS run_day, booked_at, inserted_at, amount
FROM generate_series(TIMESTAMP '2024-02-02 02:00', TIMESTAMP '2024-04-03 02:00', INTERVAL 1 DAY)
    runs(run_at)
JOIN transfers
    ON inserted_at <= run_at AND booked_at >= run_at::DATE - 3 AND booked_at < run_at::DATE
GROUP BY ALL
"""


def high_water_mark_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account edits every midnight using a stored high-water mark, and count missed edits."""
    output_dir = new_scratch_path(spark, "high-water-mark")
    load = HighWaterMarkLoad(
        spark, f"{output_dir}/account_edits", f"{output_dir}/marks"
    )
    run_times = RunTimes(datetime(2024, 2, 2), datetime(2024, 4, 15))
    edits = wallet.table(spark, data_dir, "account_edits")
    load.run(
        edits,
        key="edit_id",
        modified="updated_at",
        visible="committed_at",
        runs=run_times,
    )
    return load.log.read().selectExpr(
        "run_at", "mark", "rows_loaded AS edits_loaded", "rows_missed AS edits_missed"
    )


WATERMARKS_BY_RUN_SQL = """
WITH RECURSIVE edits AS (SELECT DISTINCT edit_id, updated_at, committed_at FROM account_edits),
runs AS (
    SELECT TIMESTAMP '2024-02-01' AS run_at, NULL::TIMESTAMP AS mark,
           0::BIGINT AS edits_loaded, 0::BIGINT AS edits_missed
    UNION ALL
    SELECT r.run_at + INTERVAL 1 DAY, greatest(r.mark, max(updated_at)),
           count(edit_id) FILTER (r.mark IS NULL OR updated_at > r.mark),
           count(edit_id) FILTER (updated_at <= r.mark AND committed_at > r.run_at)
    FROM runs r LEFT JOIN edits ON committed_at <= r.run_at + INTERVAL 1 DAY
    WHERE r.run_at < '2024-04-15'
    GROUP BY r.run_at, r.mark
)
SELECT * FROM runs WHERE run_at > '2024-02-01'
"""


def full_to_window_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the transfers at noon on 1 March, then load March in daily windows."""
    transfers = wallet.table(spark, data_dir, "transfers")
    path = f"{new_scratch_path(spark, 'cutover')}/transfers"
    snapshot_df = transfers.read().where(
        col("inserted_at") <= timestamp(datetime(2024, 3, 1, 12))
    )
    load_full(FrameTable(snapshot_df), Destination(spark, path))

    destination = WindowedDestination(spark, path)
    daily_windows = WindowSeries.due(
        TimeWindow(MARCH, MARCH + DAY, closed=False), until=APRIL
    )
    append_windows_by_key(
        transfers,
        "transfer_id",
        "booked_at",
        daily_windows,
        destination,
        allow_switch=True,
    )
    is_full_load = col(destination.LABEL) == timestamp(destination.FULL_COPY)
    origin = when(is_full_load, "full").otherwise("window").alias("origin")
    return destination.read().select(
        "transfer_id", origin, "amount", "booked_at", "inserted_at"
    )


FULL_THEN_INCREMENTAL_SQL = """
SELECT transfer_id, if(inserted_at <= '2024-03-01 12:00:00', 'full', 'window') AS origin,
       amount, booked_at, inserted_at
FROM transfers WHERE origin = 'full' OR booked_at::DATE BETWEEN '2024-03-01' AND '2024-03-31'
"""


def merge_changed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the transfers inserted or updated since 1 March into the landed transfers.

    The merge requires unique keys, so the landed rows are deduplicated first, keeping the latest.
    """
    landed_df = wallet.read(spark, data_dir, "landed_transfers")
    latest_df = get_latest_per_key(landed_df, ["transfer_id"], ["loaded_at"]).select(
        *LANDED_COLUMNS
    )
    target_df = latest_df.withColumn("outcome", lit(None).cast("string"))
    destination = wallet.create_destination(
        target_df, f"{new_scratch_path(spark, 'merge')}/transfers"
    )
    transfers = wallet.table(spark, data_dir, "transfers")
    change_window = TimeWindow(MARCH, datetime.max)
    changes_df = read_modified_rows(
        transfers, "inserted_at", "updated_at", change_window
    )
    merge_by_key(
        destination,
        changes_df.select(*LANDED_COLUMNS),
        "transfer_id",
        outcome_as="outcome",
    )
    return destination.read().fillna({"outcome": "kept"})


MERGED_TRANSFERS_SQL = """
WITH old AS (
    SELECT DISTINCT ON (transfer_id) * EXCLUDE (loaded_at)
    FROM landed_transfers ORDER BY transfer_id, loaded_at DESC
),
new AS (
    SELECT transfer_id, account_id, status, amount, memo, booked_at
    FROM transfers WHERE coalesce(updated_at, inserted_at) >= '2024-03-01'
)
SELECT *, 'kept' AS outcome FROM old ANTI JOIN new USING (transfer_id)
UNION ALL SELECT *, 'inserted' FROM new ANTI JOIN old USING (transfer_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM new INTERSECT FROM old)
UNION ALL SELECT *, 'updated' FROM (FROM new EXCEPT FROM old) SEMI JOIN old USING (transfer_id)
"""


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a current-state accounts table by merging three batches of edits."""
    path = f"{new_scratch_path(spark, 'upsert')}/accounts"
    current_accounts = CurrentCopy(
        spark, path, ACCOUNT_EDITS, wallet.ACCOUNTS_PER_PARTITION
    )
    current_accounts.start_from(wallet.read(spark, data_dir, "accounts"))
    for batch_df in wallet.split_by_arrival(
        wallet.read(spark, data_dir, "account_edits"), "committed_at"
    ):
        current_accounts.merge(batch_df)
    return current_accounts.read()


CURRENT_ACCOUNTS_SQL = """
SELECT account_id, holder_name, email, branch_id, tier, balance, is_active, updated_at
FROM account_edits
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, edit_id DESC) = 1
    AND op != 'D'
UNION ALL SELECT * FROM accounts ANTI JOIN account_edits USING (account_id)
"""


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each account's branch, tier and active status."""
    accounts_df, edits_df = (
        wallet.read(spark, data_dir, name) for name in ("accounts", "account_edits")
    )
    history_df = build_validity_intervals(
        accounts_df, edits_df, ACCOUNT_EDITS, ["branch_id", "tier", "is_active"]
    )
    return wallet.create_destination(
        history_df, f"{new_scratch_path(spark, 'history')}/accounts"
    ).read()


VALIDITY_INTERVALS_SQL = """
WITH states AS (
    SELECT account_id, NULL::TIMESTAMP AS t, struct_pack(branch_id, tier, is_active) AS state
    FROM accounts
    UNION ALL
    SELECT account_id, updated_at, if(op = 'D', NULL, struct_pack(branch_id, tier, is_active))
    FROM account_edits
    QUALIFY row_number() OVER (PARTITION BY account_id, updated_at ORDER BY edit_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY t NULLS FIRST)
)
SELECT account_id, count(state) OVER in_order AS version_no, state.branch_id, state.tier,
       state.is_active, t AS valid_from, lead(t) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY account_id ORDER BY t NULLS FIRST)
QUALIFY state IS NOT NULL
"""
