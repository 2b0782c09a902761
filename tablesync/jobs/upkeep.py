"""Maintenance jobs that clean up, roll back and repair a working copy of the landed transfers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tablesync.functions.times import timestamp
from tablesync.jobs import wallet
from tablesync.jobs.wallet import LANDED_COLUMNS, LOADED_THROUGH
from tablesync.operators.dedup import get_latest_per_key
from tablesync.operators.repair import repair
from tablesync.operators.upkeep import (
    deduplicate,
    fill_added_columns,
    propagate_deletes,
    roll_back_loads,
)
from tablesync.session import new_scratch_path
from tablesync.sinks.destination import Destination


def dedup_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest landed record for each transfer, with its row count before deduplication."""
    landed = wallet.read(spark, data_dir, "landed_transfers")
    destination = wallet.create_destination(
        landed, f"{new_scratch_path(spark, 'dedup')}/transfers"
    )
    deduplicate(destination, "transfer_id", "loaded_at", count_as="copies")
    return destination.read()


DEDUPLICATED_TRANSFERS_SQL = """
SELECT *, count(*) OVER (PARTITION BY transfer_id) AS copies FROM landed_transfers
QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY loaded_at DESC) = 1
"""


def backfill_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``channel`` and ``value_date`` for transfers that were loaded without them."""
    landed = wallet.read(spark, data_dir, "landed_transfers")
    destination = wallet.create_destination(
        landed, f"{new_scratch_path(spark, 'added-columns')}/transfers"
    )
    transfers = wallet.read(spark, data_dir, "transfers")
    fill_added_columns(destination, transfers, "transfer_id", ["channel", "value_date"])
    return destination.read()


WIDENED_TRANSFERS_SQL = """
SELECT l.*, channel, value_date FROM landed_transfers l LEFT JOIN transfers USING (transfer_id)
"""


def propagate_source_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move landed transfers that were deleted from the source to an archive."""
    output = new_scratch_path(spark, "deletes")
    landed = wallet.read(spark, data_dir, "landed_transfers")
    destination = wallet.create_destination(landed, f"{output}/transfers")
    archive = Destination(spark, f"{output}/archive")
    transfers = wallet.read(spark, data_dir, "transfers")
    propagate_deletes(destination, transfers, "transfer_id", archive)
    archive.create(landed.schema)
    retained = destination.read().withColumn("found_in", lit("destination"))
    combined = retained.unionByName(
        archive.read().withColumn("found_in", lit("archive"))
    )
    return combined.select(
        "transfer_id", "amount", "booked_at", "loaded_at", "found_in"
    )


RETENTION_SQL = """
SELECT transfer_id, amount, booked_at, loaded_at,
       if(transfer_id IN (SELECT transfer_id FROM transfers), 'destination', 'archive') AS found_in
FROM landed_transfers
"""


def rollback_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back loads after 2024-03-15 00:00 and return the resulting state of each transfer."""
    output = new_scratch_path(spark, "rollback")
    landed = wallet.read(spark, data_dir, "landed_transfers")
    destination = wallet.create_destination(landed, f"{output}/transfers")
    rollback_log = Destination(spark, f"{output}/undone_loads")
    roll_back_loads(
        destination, "loaded_at", datetime(2024, 3, 15), "booked_at", rollback_log
    )

    remaining = destination.read().select(
        "transfer_id", "status", "amount", "loaded_at"
    )
    latest = get_latest_per_key(
        remaining, ["transfer_id"], ["loaded_at"], count_as="rows_kept"
    )
    counts_before = landed.groupBy("transfer_id").agg(count("*").alias("rows_before"))
    return (
        counts_before.join(latest, "transfer_id", "left")
        .fillna(0, ["rows_kept"])
        .selectExpr(
            "transfer_id",
            "rows_kept",
            "rows_before - rows_kept AS rows_removed",
            "status",
            "amount",
            "loaded_at",
        )
    )


ROWS_AFTER_ROLLBACK_SQL = """
SELECT transfer_id, count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_removed,
       arg_max_null(status, loaded_at) FILTER (kept) AS status,
       arg_max_null(amount, loaded_at) FILTER (kept) AS amount,
       max(loaded_at) FILTER (kept) AS loaded_at
FROM (SELECT *, loaded_at <= '2024-03-15' AS kept FROM landed_transfers)
GROUP BY transfer_id
"""


def repair_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the daily partitions to hold one current row per transfer up to the load cutoff."""
    destination = wallet.create_daily_destination(spark, data_dir, "booked_day")
    transfers = wallet.read(spark, data_dir, "transfers").select(*LANDED_COLUMNS)
    expected = transfers.where(col("booked_at") <= timestamp(LOADED_THROUGH))
    return repair(destination, expected, "booked_at")


REPAIRS_BY_DAY_SQL = """
WITH landed AS (SELECT * EXCLUDE (loaded_at) FROM landed_transfers),
wanted AS (
    SELECT transfer_id, account_id, status, amount, memo, booked_at
    FROM transfers WHERE booked_at <= '2024-03-30'
)
SELECT booked_at::DATE AS booked_day, count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'removed') AS rows_removed,
       count(*) FILTER (kind = 'added') AS rows_added,
       count(*) FILTER (kind = 'after') AS rows_after
FROM (
    SELECT booked_at, 'before' AS kind FROM landed
    UNION ALL SELECT booked_at, 'removed' FROM (FROM landed EXCEPT ALL FROM wanted)
    UNION ALL SELECT booked_at, 'added' FROM (FROM wanted EXCEPT ALL FROM landed)
    UNION ALL SELECT booked_at, 'after' FROM wanted
)
GROUP BY booked_day
"""
