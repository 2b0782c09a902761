"""Tests that estimates are within their error bounds of exact results from SQL or plain Python."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tablesync.audits.reconcile import Reconciliation
from tablesync.estimates.anomalies import LoadBaseline, compute_load_metrics
from tablesync.estimates.distinct import DistinctKeySketches
from tablesync.estimates.forecast import VolumeModel, hourly_counts
from tablesync.estimates.membership import BloomFilter
from tablesync.estimates.sampling import spot_check
from tablesync.functions.times import DAY, HOUR
from tablesync.jobs import estimates, wallet
from tablesync.sinks.destination import Destination
from tablesync.sources.base import FrameTable
from tests.comparison import run_sql
from tests.helpers import assert_rows_equal, march, values


def exact(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_quantile(
    value: int, sorted_values: list[int], quantile: float, tolerance: float
) -> None:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank, f"{value} does not occur"
    assert lower_rank <= (quantile + tolerance) * len(sorted_values) + 1
    assert upper_rank >= (quantile - tolerance) * len(sorted_values) - 1


def test_extract_ranges_are_balanced(spark, data_dir):
    boundaries = sorted(estimates.approx_extract_ranges(spark, data_dir).collect())
    for column in ("transfer_id", "account_id"):
        sorted_values = sorted(
            value for (value,) in exact(f"SELECT {column} FROM transfers", data_dir)
        )
        column_boundaries = [row for row in boundaries if row.column_name == column]
        assert [row.cut_no for row in column_boundaries] == list(
            range(1, 16) if sorted_values else []
        )
        assert column_boundaries == sorted(
            column_boundaries, key=lambda row: row.cut_value
        )
        for row in column_boundaries:
            assert_quantile(
                row.cut_value, sorted_values, row.cut_no / 16, tolerance=0.005
            )


def test_arrival_delay_percentiles_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT coalesce(channel, ''), list_sort(list(epoch_us(inserted_at) - epoch_us(booked_at)))
        FROM transfers WHERE booked_at IS NOT NULL GROUP BY ALL
    """
    delays_by_channel = dict(exact(sql, data_dir))
    actual = estimates.approx_arrival_delay(spark, data_dir).collect()
    expected = [
        (channel, p, len(delays))
        for channel, delays in delays_by_channel.items()
        for p in (50, 90, 95, 99)
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        assert_quantile(
            row.delay_us,
            delays_by_channel[row.channel],
            row.percentile / 100,
            tolerance=0.002,
        )


def test_distinct_key_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT load, count(*), count(DISTINCT transfer_id), count(DISTINCT account_id),
               count(DISTINCT account_id) FILTER (loaded_at = load)
        FROM (SELECT DISTINCT loaded_at AS load FROM landed_transfers)
        JOIN landed_transfers ON loaded_at <= load GROUP BY load ORDER BY load
    """
    actual = sorted(estimates.approx_distinct_keys(spark, data_dir).collect())
    for row, expected in zip(actual, exact(sql, data_dir), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_cumulative_counts_update_incrementally(spark, frame, tmp_path):
    sketches = DistinctKeySketches(spark, f"{tmp_path}/sketches", "loaded_at", ["id"])
    second_load = [(2, march(2)), (3, march(2)), (3, march(2))]
    for rows in ([(1, march(1)), (2, march(1))], second_load, second_load):
        sketches.update(frame("id bigint, loaded_at timestamp_ntz", rows))
    assert_rows_equal(sketches.estimates(), [(march(1), 2, 2, 2), (march(2), 5, 3, 2)])


def test_missing_key_estimate_is_a_tight_lower_bound(spark, data_dir):
    sql = """
        SELECT inserted_at::DATE, count(*),
               count(*) FILTER (transfer_id NOT IN (SELECT transfer_id FROM landed_transfers))
        FROM transfers GROUP BY ALL ORDER BY ALL
    """
    expected = exact(sql, data_dir)
    actual = sorted(estimates.approx_missing_keys(spark, data_dir).collect())
    for row, (day, row_count, missing_count) in zip(actual, expected, strict=True):
        assert row[:2] == (day, row_count) and 0 <= row.missing_rows <= missing_count
    total_missing = sum(missing_count for *_, missing_count in expected)
    assert sum(row.missing_rows for row in actual) == pytest.approx(
        total_missing, rel=0.03, abs=8
    )


def test_bloom_filter_at_capacity_has_low_false_positive_rate(spark, tmp_path):
    bloom_filter = BloomFilter(spark, f"{tmp_path}/filter")
    bloom_filter.build(spark.range(50_000).selectExpr("int(id) AS id"), "id")
    absent_df = bloom_filter.certainly_absent(spark.range(100_000), "id")
    min_id, count = absent_df.select(F.min("id"), F.count("*")).first()
    assert min_id >= 50_000 and count > 49_850


def test_spot_check_is_within_its_sampling_error(spark, data_dir):
    sql = """
        SELECT CASE WHEN l.transfer_id IS NULL THEN 'missing'
                    WHEN (l.account_id, l.status, l.amount, l.memo, l.booked_at) IS DISTINCT FROM
                         (t.account_id, t.status, t.amount, t.memo, t.booked_at) THEN 'different'
                    ELSE 'same' END, count(*)
        FROM transfers t LEFT JOIN (
            SELECT DISTINCT ON (transfer_id) * FROM landed_transfers ORDER BY loaded_at DESC
        ) l ON l.transfer_id = t.transfer_id GROUP BY ALL
    """
    exact_counts = defaultdict(int, exact(sql, data_dir))
    actual = estimates.sampled_spot_check(spark, data_dir).collect()
    assert sorted(row.verdict for row in actual) == ["different", "missing", "same"]
    for status, sample_count, estimated_count, source_count in actual:
        assert (estimated_count, source_count) == (
            10 * sample_count,
            sum(exact_counts.values()),
        )
        tolerance = (
            15 * math.sqrt(exact_counts[status]) + 30 if exact_counts[status] else 0
        )
        assert abs(estimated_count - exact_counts[status]) <= tolerance


def test_spot_check_samples_same_keys_regardless_of_row_order(spark, tmp_path):
    df = spark.range(2_000).selectExpr("id", "0 AS value", "DATE '2024-03-01' AS at")
    samples = []
    for i, source_df in enumerate(
        [df, df.repartition(3).sortWithinPartitions(desc("id"))]
    ):
        destination = Destination(spark, f"{tmp_path}/{i}")
        spot_check(
            Reconciliation(source_df, df, "id", "at"), ["value"], "at", 10, destination
        )
        samples.append(values(destination.read(), "id"))
    assert samples[0] == samples[1] and 150 < len(samples[0]) < 250


def test_forecast_error_is_at_most_ten_percent_above_weekly_mean_baseline(
    spark, data_dir
):
    sql = "SELECT date_trunc('hour', inserted_at), count(*) FROM transfers GROUP BY ALL"
    counts = defaultdict(int, exact(sql, data_dir))
    history = defaultdict(list)
    for hour in (datetime(2024, 2, 1) + n * HOUR for n in range(46 * 24)):
        history[hour.weekday(), hour.hour].append(counts[hour])
    forecast_hours = [march(18) + n * HOUR for n in range(14 * 24)]

    forecast = sorted(estimates.forecast_window_volume(spark, data_dir).collect())
    assert [row[:2] for row in forecast] == [
        (hour, counts[hour]) for hour in forecast_hours
    ]
    assert all(0 <= row.predicted_rows < math.inf for row in forecast)
    squared_error = sum((row.actual_rows - row.predicted_rows) ** 2 for row in forecast)
    assert squared_error <= 1.1 * sum(
        (counts[t] - mean(history[t.weekday(), t.hour])) ** 2 for t in forecast_hours
    )


def test_persisted_model_ignores_rows_outside_training_range(
    spark, sample_dir, tmp_path
):
    full_table = wallet.table(spark, sample_dir, "transfers")
    february_table = FrameTable(
        full_table.read().where("month(inserted_at) = 2").repartition(5)
    )
    hours_df = hourly_counts(
        full_table, "inserted_at", date(2024, 3, 1), date(2024, 3, 7)
    )
    for name, table in {"all": full_table, "part": february_table}.items():
        model = VolumeModel(spark, f"{tmp_path}/{name}")
        model.fit(table, "inserted_at", date(2024, 2, 1), date(2024, 2, 29))
    full_model, february_model = (
        VolumeModel(spark, f"{tmp_path}/{name}") for name in ("all", "part")
    )
    assert_rows_equal(
        full_model.predict(hours_df), february_model.predict(hours_df).collect()
    )


def forecast_daily_volumes(spark, frame, path: str, volumes: list[int]) -> list[float]:
    """Fit a model on daily row counts for March 1-28 and predict the next three days."""
    rows = [
        (march(day, "12:00"),)
        for day, count in enumerate(volumes, 1)
        for _ in range(count)
    ]
    table = FrameTable(frame("at timestamp_ntz", rows))
    model = VolumeModel(spark, path)
    model.fit(table, "at", date(2024, 3, 1), date(2024, 3, 28))
    hours_df = frame(
        "hour_start timestamp_ntz", [(march(day, "12:00"),) for day in (29, 30, 31)]
    )
    return [row.predicted_rows for row in sorted(model.predict(hours_df).collect())]


def test_forecast_follows_trend_and_ignores_single_outlier(spark, frame, tmp_path):
    volumes = [500 + 10 * day + (3000 if day == 22 else 0) for day in range(1, 29)]
    predicted = forecast_daily_volumes(spark, frame, f"{tmp_path}/model", volumes)
    assert predicted == pytest.approx([790, 800, 810], rel=0.02)


def test_forecast_stays_bounded_on_sparse_data(spark, frame, tmp_path):
    predicted = forecast_daily_volumes(
        spark, frame, f"{tmp_path}/model", [1] + [0] * 13 + [1, 0] * 7
    )
    assert all(0 <= row_count < 2 for row_count in predicted)


def test_baseline_flags_only_anomalous_loads(spark, frame, tmp_path):
    # Synthetic data: eight weeks of loads with lower weekend volume and five injected anomalies.
    rng, loads = random.Random(3), {}
    for load_index in range(56):
        day = march(4) + load_index * DAY
        row_count = round(rng.gauss(1, 0.03) * (150 if day.weekday() > 4 else 400))
        amounts = [rng.lognormvariate(3, 1) for _ in range(row_count)]
        loads[load_index] = [
            (1000 * load_index + n, day, amount, "x")
            for n, amount in enumerate(amounts)
        ]
    loads[9] = loads[9][:150]
    loads[17] *= 2
    loads[25] = [(key, day, amount, None) for key, day, amount, _ in loads[25]]
    loads[50] = [(key, day, 100 * amount, memo) for key, day, amount, memo in loads[50]]
    loads[56] = loads[3]
    rows = [(load_index, *row) for load_index, load in loads.items() for row in load]
    target_df = frame(
        "night int, id int, at timestamp_ntz, amount double, memo string", rows
    )

    metrics_df = compute_load_metrics(
        target_df, "id", "night", "at", "amount", ["memo"]
    )
    baseline = LoadBaseline(spark, f"{tmp_path}/norms")
    baseline.fit(metrics_df.where("loaded_at < 42"))
    assert_rows_equal(
        baseline.judge(metrics_df).where("is_abnormal").select("loaded_at", "reasons"),
        [
            (9, "low_volume"),
            (17, "high_repeated_keys,high_volume"),
            (25, "high_null_memo"),
            (50, "high_amount"),
            (56, "high_known_keys"),
        ],
    )


def test_every_load_has_an_anomaly_score(spark, data_dir):
    scored_df = estimates.flag_abnormal_loads(spark, data_dir).where(
        "score >= 0 AND NOT isnan(score)"
    )
    expected = exact(
        "SELECT loaded_at, count(*) FROM landed_transfers GROUP BY ALL", data_dir
    )
    assert_rows_equal(scored_df.select("loaded_at", "rows_loaded"), expected)


def test_duplicated_load_in_sample_data_is_flagged(spark, sample_dir):
    sql = """
        SELECT loaded_at FROM landed_transfers
        GROUP BY ALL HAVING count(*) = 2 * count(DISTINCT transfer_id)
    """
    scored_loads = estimates.flag_abnormal_loads(spark, sample_dir).collect()
    duplicated_loads = [
        (row.loaded_at,) for row in scored_loads if "high_repeated_keys" in row.reasons
    ]
    assert duplicated_loads and duplicated_loads == exact(sql, sample_dir)
    assert mean(row.is_abnormal for row in scored_loads) < 0.25
