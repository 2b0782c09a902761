"""Reconcile a destination with its source."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tablesync.audits.checksums import (
    collect_checksums,
    find_mismatched_groups,
    verify_checksums,
)
from tablesync.errors import SchemaMismatch
from tablesync.functions.columns import quoted_col, row_hash, with_new_column
from tablesync.functions.times import day_of
from tablesync.operators.dedup import COPY_COUNT, diff_row_counts
from tablesync.session import collect_small, map_concurrently, create_small_df
from tablesync.sinks.partitioned import DailyDestination
from tablesync.sinks.schemas import differing_columns

_REPORT_SCHEMA = """
    day date, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint
"""


def repair(
    destination: DailyDestination, expected_df: DataFrame, time_column: str
) -> DataFrame:
    """Make the destination match ``expected_df``, rewriting only the daily partitions that differ.

    Checksums identify those partitions without shuffling rows, and verify the replacements before
    readers see them. Returns ``rows_before``, ``rows_removed``, ``rows_added`` and ``rows_after``
    for each day of ``time_column``; a stale row counts as both removed and added.
    """
    spark = destination.spark
    day_column = destination.column
    actual_df = destination.read()
    expected_df = with_new_column(
        expected_df, day_column, day_of(expected_df.schema, time_column)
    )
    if mismatched_columns := differing_columns(actual_df.schema, expected_df.schema):
        raise SchemaMismatch(destination.path, mismatched_columns)
    actual, expected = map_concurrently(
        spark, lambda df: collect_checksums(df, day_column), (actual_df, expected_df)
    )
    rows_before = Counter({day: checksum.rows for day, checksum in actual.items()})
    rows_removed, rows_added = Counter(), Counter()

    if mismatched_days := find_mismatched_groups(actual, expected):
        days_df = create_small_df(
            spark, ({"_day": day} for day in mismatched_days), "_day date"
        )
        repair_df = expected_df.join(
            broadcast(days_df),
            quoted_col(day_column).eqNullSafe(col("_day")),
            "left_semi",
        )
        rows_removed, rows_added = _count_extra_and_missing_rows(
            destination.read_partitions(mismatched_days), repair_df, day_column
        )
        repair_checksums = {
            day: expected[day] for day in mismatched_days & expected.keys()
        }
        destination.replace_partitions(
            repair_df,
            mismatched_days,
            lambda staged: verify_checksums(
                staged.read(), day_column, repair_checksums
            ),
        )

    daily_counts_df = (
        destination.read_without_values().groupBy(quoted_col(day_column)).count()
    )
    rows_after = Counter(dict(collect_small(daily_counts_df, "days")))
    report = (
        {
            "day": day,
            "rows_before": rows_before[day],
            "rows_removed": rows_removed[day],
            "rows_added": rows_added[day],
            "rows_after": rows_after[day],
        }
        for day in rows_before.keys() | rows_after.keys()
    )
    return create_small_df(spark, report, _REPORT_SCHEMA).withColumnRenamed(
        "day", day_column
    )


def _count_extra_and_missing_rows(
    actual_df: DataFrame, expected_df: DataFrame, day_column: str
) -> tuple[Counter, Counter]:
    """Count the extra and missing rows per day in ``actual_df`` relative to ``expected_df``.

    Rows are compared by a 128-bit hash to avoid shuffling their values.
    """
    hashes = [
        row_hash(actual_df.schema, seed).alias(f"_hash_{seed}") for seed in (1, 2)
    ]
    daily_diff_df = (
        diff_row_counts(
            actual_df.select(quoted_col(day_column), *hashes),
            expected_df.select(quoted_col(day_column), *hashes),
        )
        .groupBy(quoted_col(day_column).alias("day"))
        .agg(
            expr(f"sum(greatest({COPY_COUNT}, 0)) AS surplus"),
            expr(f"sum(greatest(-{COPY_COUNT}, 0)) AS lack"),
        )
    )
    diffs = collect_small(daily_diff_df, "days")
    return Counter({row.day: row.surplus for row in diffs}), Counter(
        {row.day: row.lack for row in diffs}
    )
