"""Hourly row volume forecasting for a source table.

The model is weekly seasonality multiplied by a linear trend. Spark aggregates the table to hourly
counts and the fit runs on those, so its input size depends only on the length of the history.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tablesync.errors import TableSyncError
from tablesync.functions.times import (
    HOUR,
    floor_steps,
    add_steps,
    as_timestamp_ntz,
    timestamp,
)
from tablesync.functions.windows import TimeWindow
from tablesync.session import collect_small, create_small_df
from tablesync.sinks.destination import Destination
from tablesync.sources.base import Table

DAYS_PER_WEEK = 7

# Days more than this many robust standard deviations from their expected volume, such as paydays,
# are excluded from the fit.
OUTLIER_Z_THRESHOLD = 4.0

# Scale factor from median absolute deviation to standard deviation for a normal distribution.
MAD_TO_STDDEV = 1.4826

_MODEL_SCHEMA = (
    "weekday int, hour int, origin date, rows_at_origin double, rows_per_day double"
)


def hourly_counts(
    table: Table, column: str, first_day: date, last_day: date
) -> DataFrame:
    """Return ``hour_start`` and ``rows`` for every hour in a date range, including empty hours."""
    window = TimeWindow.of_days(first_day, last_day)
    df = table.read_window(column, window)
    hour_index = floor_steps(
        as_timestamp_ntz(df.schema, column) - timestamp(window.start), HOUR
    )
    counts_df = df.groupBy(hour_index.alias("id")).count()
    hours_df = df.sparkSession.range(
        (window.end - window.start) // HOUR, numPartitions=1
    )
    return hours_df.join(counts_df, "id", "left").select(
        add_steps(window.start, col("id"), HOUR).alias("hour_start"),
        coalesce("count", lit(0)).alias("rows"),
    )


class VolumeModel:
    """A persisted model with one linear trend per hour of the week."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._lines = Destination(spark, path)

    def fit(self, table: Table, column: str, first_day: date, last_day: date) -> None:
        """Fit on rows whose ``column`` is in the date range, which must span at least a week."""
        if (last_day - first_day).days + 1 < DAYS_PER_WEEK:
            raise TableSyncError(
                "a weekly rhythm cannot be learned from less than a week"
            )
        hourly_rows = sorted(
            collect_small(hourly_counts(table, column, first_day, last_day), "hours")
        )
        counts = np.array([row.rows for row in hourly_rows], dtype=float).reshape(
            -1, 24
        )
        days = np.arange(len(counts))
        weekdays = (first_day.weekday() + days) % DAYS_PER_WEEK
        is_inlier = _inlier_day_mask(counts.sum(axis=1), weekdays)
        counts = counts[is_inlier]
        days = days[is_inlier]
        weekdays = weekdays[is_inlier]
        growth = _fit_growth(counts.sum(axis=1), days, weekdays)
        intercept = 1 - growth * days.mean()
        mean_trend = _weekday_means(intercept + growth * days, weekdays)
        seasonality = _fit_seasonality(counts, weekdays) / mean_trend[:, None]
        coefficients = (
            {
                "weekday": weekday,
                "hour": hour,
                "origin": first_day,
                "rows_at_origin": volume * intercept,
                "rows_per_day": volume * growth,
            }
            for (weekday, hour), volume in np.ndenumerate(seasonality)
        )
        self._lines.replace(
            create_small_df(self._spark, coefficients, _MODEL_SCHEMA).coalesce(1)
        )

    def predict(self, hours_df: DataFrame) -> DataFrame:
        """Add ``predicted_rows`` to a DataFrame of ``hour_start`` timestamps."""
        model_df = self._lines.read()
        join_condition = expr(
            "weekday(hour_start) = weekday AND hour(hour_start) = hour"
        )
        prediction = expr(
            "greatest(rows_at_origin + rows_per_day * datediff(hour_start, origin), 0D)"
        )
        return (
            hours_df.join(model_df, join_condition)
            .withColumn("predicted_rows", prediction)
            .drop(*model_df.columns)
        )


def _weekday_means(values: np.ndarray, weekdays: np.ndarray) -> np.ndarray:
    return np.array(
        [values[weekdays == weekday].mean(axis=0) for weekday in range(DAYS_PER_WEEK)]
    )


def _inlier_day_mask(daily_counts: np.ndarray, weekdays: np.ndarray) -> np.ndarray:
    """Return a mask of the days close to a median-based trend, which is robust to outliers."""
    days = np.arange(len(daily_counts))
    half = len(daily_counts) // 2
    medians = np.array(
        [
            np.median(daily_counts[weekdays == weekday])
            for weekday in range(DAYS_PER_WEEK)
        ]
    )[weekdays]
    ratios = daily_counts / np.maximum(medians, 1)
    slope = (np.median(ratios[-half:]) - np.median(ratios[:half])) / (
        len(daily_counts) - half
    )
    expected = medians * (np.median(ratios - slope * days) + slope * days)
    residuals = np.abs(daily_counts - expected) / np.sqrt(np.maximum(expected, 1))
    is_inlier = residuals <= OUTLIER_Z_THRESHOLD * max(
        1, MAD_TO_STDDEV * np.median(residuals)
    )
    # If a weekday has no inliers, keep all of its days.
    return is_inlier | ~np.isin(weekdays, weekdays[is_inlier])


def _fit_growth(
    daily_counts: np.ndarray, days: np.ndarray, weekdays: np.ndarray
) -> float:
    """Estimate daily growth as a fraction of mean volume, controlling for weekday.

    The slope is shrunk towards zero to discount noise, and clipped to keep the trend positive.
    """
    centered_days = days - _weekday_means(days, weekdays)[weekdays]
    trend_score = (daily_counts * centered_days).sum()
    variance = (
        _weekday_means(daily_counts, weekdays)[weekdays] * centered_days**2
    ).sum()
    if trend_score**2 <= variance:
        return 0.0
    max_slope = 1 / np.ptp(days)
    return float(
        np.clip(
            trend_score / variance * (1 - variance / trend_score**2),
            -max_slope,
            max_slope,
        )
    )


def _fit_seasonality(counts: np.ndarray, weekdays: np.ndarray) -> np.ndarray:
    """Estimate the mean row count for each weekday and hour.

    Means are shrunk towards an hourly profile pooled across all days, to the extent that noise
    explains their deviation from it. This smooths sparse data but preserves real weekend patterns.
    """
    means = _weekday_means(counts, weekdays)
    if not means.any():
        return means
    pooled = np.outer(means.sum(axis=1), means.sum(axis=0)) / means.sum()
    total_variance = ((means - pooled) ** 2).sum()
    noise_variance = (pooled / np.bincount(weekdays)[:, None]).sum()
    weekday_weight = (
        1 - noise_variance / total_variance if total_variance > noise_variance else 0
    )
    return pooled + weekday_weight * (means - pooled)
