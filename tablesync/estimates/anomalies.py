"""Anomaly detection for loads, using a baseline fitted on historical load metrics.

Each load is summarized by a few metrics. A metric's baseline is its median and median absolute
deviation (MAD) over past loads, so outliers in the history cannot mask themselves by skewing it.
Small loads get a wider tolerance to account for sampling noise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asin,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    expr,
    inline,
    lit,
    log,
    log1p,
    median,
    rint,
    signum,
    size,
    sort_array,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
)

from tablesync.estimates.forecast import MAD_TO_STDDEV
from tablesync.functions.columns import quoted_col
from tablesync.functions.times import as_timestamp_ntz
from tablesync.sinks.destination import Destination

ANOMALY_Z_THRESHOLD = 4.0

# Very large loads have almost no variance; this floor avoids flagging negligible differences.
MIN_SPREAD = 0.02

_UPPER_TAIL_METRICS = ("repeated_keys", "known_keys")


def compute_load_metrics(
    landed_df: DataFrame,
    key: str,
    loaded_at: str,
    window_column: str,
    amount: str,
    watched: Sequence[str],
) -> DataFrame:
    """Aggregate a destination to one row per load and metric (``measure``).

    The metrics are the ``volume``, the duplicate key rate within the load (``repeated_keys``), the
    fraction of keys seen in earlier loads (``known_keys``), the null rate of each ``watched``
    column, and the mean signed log of ``amount``. Each ``value`` is variance-stabilized, with an
    approximate standard error of ``noise``. Only the volume has a ``season``: the weekday of the
    load's earliest row.
    """
    load_time = quoted_col(loaded_at).alias("loaded_at")
    log_amount = signum(quoted_col(amount)) * log1p(F.abs(quoted_col(amount)))
    row_count = F.count("*")
    weekday = F.weekday(F.min(as_timestamp_ntz(landed_df.schema, window_column)))
    value_metrics = array(
        _metric_struct("volume", log(row_count), F.pow(row_count, -0.5), weekday),
        _metric_struct(
            amount,
            avg(log_amount),
            try_divide(stddev(log_amount), sqrt(F.count(log_amount))),
        ),
        *(
            _proportion_metric(
                f"null_{name}", count_if(quoted_col(name).isNull()), row_count
            )
            for name in watched
        ),
    )
    value_metrics_df = landed_df.groupBy(load_time).agg(
        row_count.alias("rows_loaded"), value_metrics.alias("of_values")
    )

    is_known = col("loaded_at") > F.min("loaded_at").over(
        Window.partitionBy(quoted_col(key))
    )
    load_keys_df = (
        landed_df.select(load_time, quoted_col(key))
        .distinct()
        .withColumn("_is_known", is_known)
    )
    key_counts_df = load_keys_df.groupBy("loaded_at").agg(
        row_count.alias("keys"), expr("count_if(_is_known) known")
    )
    key_metrics = array(
        _proportion_metric(
            "repeated_keys", expr("rows_loaded - keys"), col("rows_loaded")
        ),
        _proportion_metric("known_keys", col("known"), col("keys")),
    )
    metrics = inline(concat("of_values", key_metrics))
    return value_metrics_df.join(key_counts_df, "loaded_at").select(
        "loaded_at", "rows_loaded", metrics
    )


class LoadBaseline:
    """The persisted ``center`` and ``spread`` of each metric from ``compute_load_metrics``."""

    def __init__(self, spark: SparkSession, path: str):
        self._norms = Destination(spark, path)

    def fit(self, metrics_df: DataFrame) -> None:
        """Fit the baseline on several weeks of recent loads, which may include anomalies."""
        metric_window = Window.partitionBy("measure")
        season_window = Window.partitionBy("measure", "season")
        with_center_df = metrics_df.withColumn(
            "center", median("value").over(season_window)
        )
        spread = median(expr("abs(value - center)")).over(metric_window) * MAD_TO_STDDEV
        baseline_df = with_center_df.select(
            "measure", "season", "center", spread.alias("spread")
        )
        self._norms.replace(baseline_df.distinct())

    def judge(
        self, metrics_df: DataFrame, threshold: float = ANOMALY_Z_THRESHOLD
    ) -> DataFrame:
        """Return each load with its ``expected_rows``, anomaly ``score`` and ``is_abnormal`` flag.

        The score is the largest absolute z-score among the load's metrics. ``reasons`` lists those
        above ``threshold``, e.g. ``low_volume`` for a partial load, ``high_repeated_keys`` for a
        load written twice, or ``high_known_keys`` for a reloaded day.
        """
        raw_z_score = expr(f"(value - center) / greatest(spread, noise, {MIN_SPREAD})")
        is_benign = col("measure").isin(*_UPPER_TAIL_METRICS) & (raw_z_score < 0)
        z_score = when(is_benign, 0.0).otherwise(raw_z_score)
        baseline_log_volume = F.max(when(col("measure") == "volume", col("center")))
        joined_df = metrics_df.join(self._norms.read(), ["measure", "season"], "left")
        reason = concat(when(z_score < 0, "low_").otherwise("high_"), "measure")
        reasons = sort_array(collect_list(when(F.abs(z_score) > threshold, reason)))
        return joined_df.groupBy("loaded_at", "rows_loaded").agg(
            rint(exp(baseline_log_volume)).cast("bigint").alias("expected_rows"),
            coalesce(F.max(F.abs(z_score)), lit(0.0)).alias("score"),
            (size(reasons) > 0).alias("is_abnormal"),
            array_join(reasons, ",").alias("reasons"),
        )


def _metric_struct(
    name: str, value: Column, std_error: Column, season: Column | int = 0
) -> Column:
    return struct(
        lit(name).alias("measure"),
        lit(season).alias("season"),
        value.alias("value"),
        std_error.alias("noise"),
    )


def _proportion_metric(name: str, count: Column, total: Column) -> Column:
    """Apply the arcsine square root transform, whose variance is independent of the proportion."""
    return _metric_struct(name, asin(sqrt(count / total)), 0.5 / sqrt(total))
