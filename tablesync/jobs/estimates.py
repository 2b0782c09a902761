"""Jobs that estimate statistics for transfers and their loads. Tests verify the error bounds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, to_date

from tablesync.estimates.anomalies import LoadBaseline, compute_load_metrics
from tablesync.estimates.distinct import DistinctKeySketches
from tablesync.estimates.forecast import VolumeModel, hourly_counts
from tablesync.estimates.membership import BloomFilter
from tablesync.estimates.quantiles import arrival_delays, range_cuts
from tablesync.estimates.sampling import spot_check
from tablesync.jobs import wallet
from tablesync.session import new_scratch_path
from tablesync.sinks.destination import Destination


def approx_extract_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate boundaries for 16 balanced ranges of transfers, by transfer ID and by account ID."""
    transfers_df = wallet.read(spark, data_dir, "transfers")
    return range_cuts(transfers_df, ["transfer_id", "account_id"], ranges=16)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transfer arrival delay percentiles per channel, for sizing a lookback window."""
    transfers_df = wallet.read(spark, data_dir, "transfers").fillna({"channel": ""})
    return arrival_delays(
        transfers_df, "booked_at", "inserted_at", "channel", (50, 90, 95, 99)
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of landed transfers and accounts after each load."""
    path = f"{new_scratch_path(spark, 'key-counts')}/sketches"
    sketches = DistinctKeySketches(
        spark, path, "loaded_at", ["transfer_id", "account_id"]
    )
    sketches.update(wallet.read(spark, data_dir, "landed_transfers"))
    return sketches.estimates().selectExpr(
        "loaded_at",
        "rows_so_far",
        "transfer_id_so_far AS transfers_so_far",
        "account_id_so_far AS accounts_so_far",
        "account_id_in_load AS accounts_in_load",
    )


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transfers a Bloom filter identifies as never loaded, and count them by day."""
    output_dir = new_scratch_path(spark, "missing-keys")
    bloom_filter = BloomFilter(spark, f"{output_dir}/landed_ids")
    bloom_filter.build(wallet.read(spark, data_dir, "landed_transfers"), "transfer_id")
    transfers_df = wallet.read(spark, data_dir, "transfers").select(
        "transfer_id", to_date("inserted_at").alias("inserted_day")
    )
    missing_df = bloom_filter.certainly_absent(transfers_df, "transfer_id")
    destination = wallet.create_destination(missing_df, f"{output_dir}/missing")
    source_counts_df = transfers_df.groupBy("inserted_day").agg(
        count("*").alias("source_rows")
    )
    missing_counts_df = (
        destination.read().groupBy("inserted_day").agg(count("*").alias("missing_rows"))
    )
    return source_counts_df.join(missing_counts_df, "inserted_day", "left").fillna(0)


def sampled_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many transfers are missing or stale in the destination from a 10% sample."""
    results_destination = Destination(
        spark, f"{new_scratch_path(spark, 'spot-check')}/verdicts"
    )
    reconciliation = wallet.landed_transfers(spark, data_dir)
    return spot_check(
        reconciliation,
        wallet.LANDED_VALUE_COLUMNS,
        "loaded_at",
        one_in=10,
        verdicts=results_destination,
    )


def forecast_window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on transfers through 17 March and forecast the next two weeks' hourly volume."""
    transfers = wallet.table(spark, data_dir, "transfers")
    model = VolumeModel(spark, f"{new_scratch_path(spark, 'forecast')}/model")
    model.fit(transfers, "inserted_at", date(2024, 2, 1), date(2024, 3, 17))
    hourly_counts_df = hourly_counts(
        transfers, "inserted_at", date(2024, 3, 18), date(2024, 3, 31)
    )
    return model.predict(hourly_counts_df.withColumnRenamed("rows", "actual_rows"))


def flag_abnormal_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline on transfer load metrics and flag anomalous loads."""
    output_dir = new_scratch_path(spark, "load-norms")
    metrics_df = compute_load_metrics(
        wallet.read(spark, data_dir, "landed_transfers"),
        key="transfer_id",
        loaded_at="loaded_at",
        window_column="booked_at",
        amount="amount",
        watched=["status", "amount", "memo"],
    )
    stored_metrics_df = wallet.create_destination(
        metrics_df, f"{output_dir}/measures"
    ).read()
    baseline = LoadBaseline(spark, f"{output_dir}/norms")
    baseline.fit(stored_metrics_df)
    return baseline.judge(stored_metrics_df)
