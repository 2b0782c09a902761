"""Single-table full and incremental loads, with optional column mapping or data cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tablesync.functions.columns import union_all
from tablesync.functions.text import tidy_code
from tablesync.functions.times import timestamp
from tablesync.functions.windows import TimeWindow
from tablesync.jobs import wallet
from tablesync.jobs.wallet import APRIL, FEBRUARY, MARCH
from tablesync.operators.loads import load_full, load_window
from tablesync.operators.mapping import Shape, map_columns
from tablesync.operators.quarantine import (
    load_by_text_time,
    load_complete_rows,
    read_with_outcomes,
)
from tablesync.plans.loads import Load
from tablesync.session import map_concurrently, new_scratch_path
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import DailyDestination, WindowedDestination
from tablesync.sources.shared import ScanRequest, shared_scans


def full_load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the output of the nightly loads with a full load of the transfers."""
    landed_df = wallet.read(spark, data_dir, "landed_transfers")
    destination = wallet.create_destination(
        landed_df, f"{new_scratch_path(spark, 'full-load')}/transfers"
    )
    load_full(wallet.table(spark, data_dir, "transfers"), destination)
    return destination.read()


ALL_TRANSFERS_SQL = "SELECT * FROM transfers"


def mapped_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of five mapped account columns, then refresh the destination once."""
    projection = Shape(
        [
            ("account_id", "wallet_id"),
            ("tier", "plan_code"),
            ("Holder_Name", "holder"),
            ("balance", "balance"),
            ("is_active", "active"),
        ]
    )
    destination = _run_full_load(spark, data_dir, "accounts", projection)
    load_full(wallet.table(spark, data_dir, "accounts"), destination, projection)
    return destination.read()


MAPPED_ACCOUNTS_SQL = """
SELECT account_id AS wallet_id, tier AS plan_code, holder_name AS holder, balance,
       is_active AS active
FROM accounts
"""


def rename_swap_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transfers with swapped and chained column renames, and one column mapped twice."""
    projection = Shape(
        [
            ("transfer_id", "transfer_id"),
            ("account_id", "peer_account_id"),
            ("peer_account_id", "account_id"),
            ("booked_at", "inserted_at"),
            ("inserted_at", "updated_at"),
            ("updated_at", "touched_at"),
            ("amount", "amount"),
            ("amount", "original_amount"),
        ]
    )
    return _run_full_load(spark, data_dir, "transfers", projection).read()


SWAPPED_NAMES_SQL = """
SELECT t.transfer_id, t.account_id AS peer_account_id, t.peer_account_id AS account_id,
       t.booked_at AS inserted_at, t.inserted_at AS updated_at, t.updated_at AS touched_at,
       t.amount, t.amount AS original_amount
FROM transfers t
"""


def wide_value_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load case notes with large text and binary values; report attachments by size and SHA-256."""
    return (
        _run_full_load(spark, data_dir, "case_notes")
        .read()
        .selectExpr(
            "* EXCEPT (attachment)",
            "bigint(length(attachment)) AS attachment_bytes",
            "sha2(attachment, 256) AS attachment_sha256",
        )
    )


NOTES_WITH_DIGESTS_SQL = """
SELECT * EXCLUDE (attachment), octet_length(attachment) AS attachment_bytes,
       sha256(attachment) AS attachment_sha256
FROM case_notes
"""


def nested_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table with an array column and explode the result to one row per element."""
    landed_df = _run_full_load(spark, data_dir, "embeddings").read()
    with_dims_df = landed_df.withColumn("dims", array_size("embedding"))
    return with_dims_df.selectExpr(
        "vec_id", "label", "dims", "posexplode_outer(embedding)"
    ).selectExpr(
        "vec_id", "label", "dims", "coalesce(pos + 1, 0) AS pos", "col AS element"
    )


LIST_ELEMENTS_SQL = """
SELECT vec_id, label, len(embedding)::INT AS dims,
       generate_subscripts(embedding, 1)::INT AS pos, unnest(embedding) AS element
FROM embeddings
UNION ALL
SELECT vec_id, label, len(embedding)::INT, 0, NULL
FROM embeddings WHERE coalesce(len(embedding), 0) = 0
"""


def window_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each configured transfers window into its own destination, using one shared scan."""
    loads = wallet.get_table_loads(spark, data_dir, "transfers")
    output_dir = new_scratch_path(spark, "window-loads")

    def run_load(load: Load) -> DataFrame:
        destination = WindowedDestination(spark, f"{output_dir}/load-{load.id}")
        if load.window:
            load_window(
                shared_tables.get(load.id, load.table), *load.selection, destination
            )
        else:
            destination.create(load.table.schema)
        return destination.rows().selectExpr(f"{load.id}L AS load_id", "*")

    windowed_loads = [load for load in loads if load.has_window_column]
    if not windowed_loads:
        return (
            wallet.read(spark, data_dir, "transfers")
            .selectExpr("0L AS load_id", "*")
            .limit(0)
        )
    scan_requests = {
        load.id: ScanRequest(load.table, load.selection)
        for load in windowed_loads
        if load.window
    }
    with shared_scans(scan_requests) as shared_tables:
        return union_all(map_concurrently(spark, run_load, windowed_loads))


TRANSFERS_IN_WINDOWS_SQL = """
SELECT c.id AS load_id, t.*
FROM load_control c JOIN transfers t
    ON CASE lower(window_column) WHEN 'value_date' THEN value_date::TIMESTAMP
            WHEN 'booked_at' THEN booked_at WHEN 'inserted_at' THEN inserted_at
            WHEN 'updated_at' THEN updated_at END BETWEEN window_start AND window_end
WHERE is_incremental = 1 AND table_name = 'transfers'
"""


def mapped_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append February and March transfers with renamed columns; both windows are end-inclusive."""
    projection = Shape(
        [
            ("transfer_id", "txn_id"),
            ("account_id", "payer_id"),
            ("amount", "txn_amount"),
            ("memo", "remark"),
            ("value_date", "value_day"),
        ]
    )
    transfers = wallet.table(spark, data_dir, "transfers")
    destination = WindowedDestination(
        spark, f"{new_scratch_path(spark, 'window-load')}/transfers"
    )
    for window in (TimeWindow(FEBRUARY, MARCH), TimeWindow(MARCH, APRIL)):
        load_window(transfers, "booked_at", window, destination, projection)
    return destination.rows()


TWO_MAPPED_WINDOWS_SQL = """
SELECT transfer_id AS txn_id, account_id AS payer_id, amount AS txn_amount, memo AS remark,
       value_date AS value_day
FROM (
    SELECT * FROM transfers WHERE booked_at BETWEEN '2024-02-01' AND '2024-03-01'
    UNION ALL SELECT * FROM transfers WHERE booked_at BETWEEN '2024-03-01' AND '2024-04-01'
)
"""


def mapping_change_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append transfers with schema evolution: the March mapping drops channel and adds status."""
    transfers_df = wallet.read(spark, data_dir, "transfers")
    common_mapping = [("transfer_id", "txn_id"), ("amount", "txn_amount")]
    is_before_march = col("inserted_at") < timestamp(MARCH)
    old_schema_df = map_columns(
        transfers_df.where(is_before_march),
        [*common_mapping, ("channel", "txn_channel")],
    )
    new_schema_df = map_columns(
        transfers_df.where(~is_before_march), [*common_mapping, ("status", "txn_state")]
    )
    path = f"{new_scratch_path(spark, 'mapping-change')}/transfers"
    Destination(spark, path).append(old_schema_df)
    destination = Destination(spark, path, allow_column_changes=True)
    destination.append(new_schema_df)
    return destination.read()


BOTH_MAPPINGS_SQL = """
SELECT transfer_id AS txn_id, amount AS txn_amount,
       if(inserted_at < '2024-03-01', channel, NULL) AS txn_channel,
       if(inserted_at < '2024-03-01', NULL, status) AS txn_state
FROM transfers
"""


def text_time_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access log by device timestamp, quarantining rows where it cannot be parsed."""
    output_dir = new_scratch_path(spark, "text-time-load")
    destination = DailyDestination(spark, f"{output_dir}/access_log")
    quarantine = Destination(spark, f"{output_dir}/quarantine")
    access_log_df = wallet.read(spark, data_dir, "access_log")
    load_by_text_time(
        access_log_df, "logged_at", "logged_time", destination, quarantine
    )
    return read_with_outcomes(destination, quarantine).select(
        "account_id", "received_at", "logged_at", "logged_time", "outcome"
    )


DEVICE_TIMES_SQL = r"""
SELECT account_id, received_at, logged_at,
       if(text >= '1900' AND regexp_full_match(
              text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'),
          try_cast(text AS TIMESTAMP), NULL) AS logged_time,
       CASE WHEN logged_time IS NOT NULL THEN 'loaded' WHEN coalesce(text, '') = '' THEN 'missing'
            WHEN text LIKE '0000-00-00%' THEN 'zero_date' ELSE 'malformed' END AS outcome
FROM (SELECT *, trim(logged_at, ' ') AS text FROM access_log)
"""


def transform_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transfers with normalized codes, quarantining rows missing a booking time or amount."""

    def normalize_codes(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: tidy_code(col(name)) for name in ("channel", "status")}
        )

    output_dir = new_scratch_path(spark, "transform-load")
    destination = Destination(spark, f"{output_dir}/transfers")
    quarantine = Destination(spark, f"{output_dir}/quarantine")
    transfers_df = wallet.read(spark, data_dir, "transfers")
    load_complete_rows(
        transfers_df, ["booked_at", "amount"], normalize_codes, destination, quarantine
    )
    return read_with_outcomes(destination, quarantine).select(
        "transfer_id", "outcome", "channel", "status", "amount", "booked_at"
    )


CLEANED_TRANSFERS_SQL = """
SELECT transfer_id, outcome,
       if(outcome = 'loaded', nullif(translate(trim(channel, ' '), abc, lower(abc)), ''), channel)
           AS channel,
       if(outcome = 'loaded', nullif(translate(trim(status, ' '), abc, lower(abc)), ''), status)
           AS status,
       amount, booked_at
FROM (
    SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS abc,
           CASE WHEN booked_at IS NULL THEN 'no_booked_at' WHEN amount IS NULL THEN 'no_amount'
                ELSE 'loaded' END AS outcome
    FROM transfers
)
"""


def _run_full_load(
    spark: SparkSession, data_dir: str, name: str, projection: Shape = Shape()
) -> Destination:
    destination = Destination(spark, f"{new_scratch_path(spark, 'full-load')}/{name}")
    load_full(wallet.table(spark, data_dir, name), destination, projection)
    return destination
