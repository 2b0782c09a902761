"""Audits of load history, daily window boundaries and late-arriving data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    to_date,
    unix_date,
    when,
)

from tablesync.functions.columns import quoted_col, exact_sum
from tablesync.functions.times import (
    DAY,
    ceil_steps,
    day_of,
    midnight,
    as_timestamp_ntz,
)

LAST_WHOLE_SECOND = DAY - timedelta(seconds=1)


def summarize_loads(
    landed_df: DataFrame, key: str, loaded_at: str, window_column: str, amount: str
) -> DataFrame:
    """Return the row count, key count, time range and total amount of each load.

    ``new_keys`` counts keys not seen in any earlier load. ``destination_rows`` is the cumulative
    row count up to and including the load.
    """
    load_time = quoted_col(loaded_at)
    event_time = as_timestamp_ntz(landed_df.schema, window_column)
    sum_type = landed_df.select(F.sum(quoted_col(amount))).schema[0].dataType
    # Pre-aggregate to one row per key and load, regardless of how many duplicates landed.
    by_key = landed_df.groupBy(quoted_col(key), load_time).agg(
        count("*").alias("_rows"),
        F.min(event_time).alias("_first"),
        F.max(event_time).alias("_last"),
        F.sum(quoted_col(amount)).alias("_amount"),
    )
    is_new = load_time == F.min(load_time).over(Window.partitionBy(quoted_col(key)))
    by_load = (
        by_key.withColumn("_is_new", is_new)
        .groupBy(load_time)
        .agg(
            expr("sum(_rows) AS rows_loaded"),
            expr("count(*) AS key_count"),
            expr("count_if(_is_new) AS new_keys"),
            expr("min(_first) AS first_time"),
            expr("max(_last) AS last_time"),
            exact_sum(col("_amount")).cast(sum_type).alias("amount_total"),
        )
    )
    # Only one row per load remains, so an unpartitioned window is safe for the running total.
    return by_load.withColumn(
        "destination_rows", F.sum("rows_loaded").over(Window.orderBy(load_time))
    )


def audit_window_boundaries(df: DataFrame, column: str) -> DataFrame:
    """Compare row counts under different end boundaries for each non-empty ``window_day``.

    ``rows_doubled`` counts rows loaded twice if the window includes the next midnight.
    ``rows_lost`` counts rows missed in the final second if the window ends at 23:59:59.
    """
    event_time = as_timestamp_ntz(df.schema, column)
    time_of_day = event_time - midnight(to_date(event_time))
    by_day = (
        df.where(event_time.isNotNull())
        .groupBy(to_date(event_time).alias("window_day"))
        .agg(
            count("*").alias("rows_half_open"),
            count_if(time_of_day == timedelta(0)).alias("_at_midnight"),
            count_if(time_of_day > LAST_WHOLE_SECOND).alias("rows_lost"),
        )
    )
    # Only one row per day remains, so an unpartitioned window is safe for the next-day lookup.
    next_day_window = Window.orderBy(unix_date("window_day")).rangeBetween(1, 1)
    duplicate_count = coalesce(F.sum("_at_midnight").over(next_day_window), lit(0))
    return by_day.withColumn("rows_doubled", duplicate_count).selectExpr(
        "window_day",
        "rows_half_open",
        "rows_half_open + rows_doubled AS rows_closed",
        "rows_half_open - rows_lost AS rows_to_last_second",
        "rows_doubled",
        "rows_lost",
    )


def scheduled_load_time(day: Column, wait: timedelta) -> Column:
    """Return the load time for a calendar day: the end of the day plus ``wait``."""
    return midnight(day) + lit(DAY + wait)


def summarize_late_arrivals(
    df: DataFrame, column: str, arrival: str, wait: timedelta, amount: str, owner: str
) -> DataFrame:
    """Summarize rows that arrived after their scheduled load, for each ``day`` of ``column``.

    Reports the number of late rows, their total ``amount``, their distinct ``owner`` count,
    and the ``extra_days`` the load would have had to wait to include them all.
    """
    day = day_of(df.schema, column)
    lateness = as_timestamp_ntz(df.schema, arrival) - scheduled_load_time(day, wait)
    is_late = lateness > timedelta(0)
    return (
        df.where(day.isNotNull())
        .groupBy(day.alias("day"))
        .agg(
            count("*").alias("source_rows"),
            count_if(is_late).alias("late_rows"),
            exact_sum(when(is_late, quoted_col(amount))).alias("late_amount"),
            count_distinct(when(is_late, quoted_col(owner))).alias("late_owners"),
            _required_lookback_days(F.max(lateness)).alias("extra_days"),
        )
    )


def measure_lookback_gains(
    df: DataFrame, column: str, arrival: str, wait: timedelta
) -> DataFrame:
    """Measure how many more rows a nightly load would capture with a longer lookback window.

    Returns one row per ``lookback_days`` value that captures rows a shorter lookback misses,
    with the incremental ``rows_gained`` and the total ``rows_caught`` and ``rows_missed``.
    """
    lateness = as_timestamp_ntz(df.schema, arrival) - scheduled_load_time(
        day_of(df.schema, column), wait
    )
    lookback_days = (_required_lookback_days(lateness) + 1).alias("lookback_days")
    gains_df = (
        df.where(lateness.isNotNull())
        .groupBy(lookback_days)
        .agg(count("*").alias("rows_gained"))
    )
    # Only one row per lookback value remains, so unpartitioned windows are safe for the totals.
    return gains_df.selectExpr(
        "*",
        "sum(rows_gained) OVER (ORDER BY lookback_days) AS rows_caught",
        "sum(rows_gained) OVER (ORDER BY lookback_days DESC) - rows_gained AS rows_missed",
    )


def _required_lookback_days(lateness: Column) -> Column:
    return greatest(ceil_steps(lateness, DAY), lit(0)).cast("int")
