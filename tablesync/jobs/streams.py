"""Streaming load jobs. Each table arrives in three batches, and the stream stops after each."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.jobs import wallet
from tablesync.jobs.wallet import ACCOUNT_EDITS
from tablesync.operators.merge import LAST_CHANGE, CurrentCopy
from tablesync.session import new_scratch_path
from tablesync.sinks.destination import Destination
from tablesync.streaming.feed import FileFeed
from tablesync.streaming.loads import (
    DailyTotals,
    DedupAppend,
    MappedAppend,
    StreamLoad,
    Upsert,
)

TRANSFER_SCHEMA = """
    transfer_id bigint, account_id bigint, peer_account_id bigint, branch_id bigint, channel string,
    status string, amount decimal(14,2), memo string, value_date date, booked_at timestamp_ntz,
    inserted_at timestamp_ntz, updated_at timestamp_ntz
"""

EDIT_SCHEMA = """
    edit_id bigint, account_id bigint, op string, holder_name string, email string,
    branch_id bigint, tier string, balance decimal(14,2), is_active boolean,
    updated_at timestamp_ntz, committed_at timestamp_ntz
"""


def stream_mapped_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each transfer exactly once to its booking date partition, with renamed columns."""
    mapping = [
        ("transfer_id", "txn_id"),
        ("account_id", "payer_id"),
        ("amount", "txn_amount"),
        ("status", "txn_state"),
        ("booked_at", "txn_time"),
    ]
    output = new_scratch_path(spark, "stream-append")
    feed = FileFeed(spark, f"{output}/feed", TRANSFER_SCHEMA)
    load = MappedAppend(
        feed, f"{output}/progress", f"{output}/transfers", "booked_at", mapping
    )
    _stream_in_batches(load, wallet.read(spark, data_dir, "transfers"), "inserted_at")
    return load.read()


MAPPED_BY_DAY_SQL = """
SELECT transfer_id AS txn_id, account_id AS payer_id, amount AS txn_amount, status AS txn_state,
       booked_at AS txn_time, booked_at::DATE AS window_day
FROM transfers
"""


def stream_dedup_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stream of account edits, deduplicating on ``edit_id``."""
    output = new_scratch_path(spark, "stream-dedup")
    feed = FileFeed(spark, f"{output}/feed", EDIT_SCHEMA)
    destination = Destination(spark, f"{output}/account_edits")
    load = DedupAppend(feed, f"{output}/progress", destination, "edit_id")
    _stream_in_batches(
        load, wallet.read(spark, data_dir, "account_edits"), "committed_at"
    )
    destination.create(feed.schema)
    return destination.read().select(
        "edit_id", "account_id", "op", "balance", "updated_at", "committed_at"
    )


DISTINCT_EDITS_SQL = """
SELECT DISTINCT edit_id, account_id, op, balance, updated_at, committed_at FROM account_edits
"""


def stream_upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a change feed into a replica of the accounts table, using soft deletes."""
    output = new_scratch_path(spark, "stream-upsert")
    path = f"{output}/accounts"
    replica = CurrentCopy(
        spark, path, ACCOUNT_EDITS, wallet.ACCOUNTS_PER_PARTITION, keep_batches=2
    )
    replica.start_from(wallet.read(spark, data_dir, "accounts"))
    load = Upsert(
        FileFeed(spark, f"{output}/feed", EDIT_SCHEMA), f"{output}/progress", replica
    )
    _stream_in_batches(
        load, wallet.read(spark, data_dir, "account_edits"), "committed_at"
    )
    return replica.read_with_markers().withColumnRenamed(LAST_CHANGE, "last_edit_id")


ACCOUNTS_WITH_MARKERS_SQL = """
SELECT account_id, holder_name, email, branch_id, tier, balance, is_active, updated_at,
       edit_id AS last_edit_id, op = 'D' AS is_deleted
FROM account_edits
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, edit_id DESC) = 1
UNION ALL SELECT *, NULL, false FROM accounts ANTI JOIN account_edits USING (account_id)
"""


def stream_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain control totals per booking date, with no cutoff for late-arriving transfers."""
    output = new_scratch_path(spark, "stream-report")
    report = Destination(spark, f"{output}/daily_totals")
    load = DailyTotals(
        FileFeed(spark, f"{output}/feed", TRANSFER_SCHEMA),
        f"{output}/progress",
        report,
        column="booked_at",
        arrival="inserted_at",
        amount="amount",
        wait=wallet.NIGHTLY_LOAD_DELAY,
    )
    _stream_in_batches(load, wallet.read(spark, data_dir, "transfers"), "inserted_at")
    return report.read()


CONTROL_TOTALS_SQL = """
SELECT booked_at::DATE AS window_day, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount_total, min(booked_at) AS first_time,
       max(booked_at) AS last_time, max(inserted_at) AS last_arrival,
       last_arrival > window_day + INTERVAL 26 HOUR AS needs_reload
FROM transfers WHERE booked_at IS NOT NULL
GROUP BY window_day
"""


def _stream_in_batches(load: StreamLoad, rows: DataFrame, arrival: str) -> None:
    for batch_df in wallet.split_by_arrival(rows, arrival):
        load.feed.deliver(batch_df)
        load.drain()
