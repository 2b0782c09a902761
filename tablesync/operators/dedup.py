"""Remove duplicates caused by overlapping windows and repeated runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by

from tablesync.functions.columns import pack_columns, quoted

# Name of the column that holds the number of copies of a row.
COPY_COUNT = "_copies"

# Maximum number of copies generated per chunk when replicating a row.
COPIES_PER_SHARE = 10_000


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest full row for each key, ordered by ``order_by`` with nulls first.

    Partial aggregation reduces each task's rows before the shuffle, so a key with millions of
    duplicates causes no skew. ``count_as`` names an optional column for the row count per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    count_exprs = [count("*").alias(count_as)] if count_as else []
    latest_df = rows.groupBy(*map(quoted, keys)).agg(
        max_by(pack_columns(value_cols), pack_columns(order_by)).alias("_latest"),
        *count_exprs,
    )
    select_exprs = [
        quoted(n) if n in keys else f"_latest.{quoted(n)}" for n in rows.columns
    ]
    return latest_df.selectExpr(
        *select_exprs, *([quoted(count_as)] if count_as else [])
    )


def diff_row_counts(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``rows`` minus its count in ``other_df``."""
    signed_df = rows.withColumn(COPY_COUNT, lit(1)).unionByName(
        other_df.withColumn(COPY_COUNT, lit(-1))
    )
    return signed_df.groupBy(*map(quoted, rows.columns)).agg(
        F.sum(COPY_COUNT).alias(COPY_COUNT)
    )


def except_all(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Compute ``exceptAll`` without holding all copies of a row in a single task's memory."""
    return _replicate_rows(diff_row_counts(rows, other_df).where(col(COPY_COUNT) > 0))


def halve_duplicates(rows: DataFrame, condition: Column) -> DataFrame:
    """Undo a double load of the rows matching ``condition`` in a table without a key.

    Each matching row keeps half of its copies, rounded up, which preserves duplicates that exist
    in the source. All other rows pass through without a shuffle.
    """
    half_count = expr("(count(*) + 1) div 2").alias(COPY_COUNT)
    halved_df = (
        rows.where(condition).groupBy(*map(quoted, rows.columns)).agg(half_count)
    )
    return rows.where(~condition | condition.isNull()).unionByName(
        _replicate_rows(halved_df)
    )


def _replicate_rows(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``COPY_COUNT`` times, splitting large counts across tasks."""
    chunk_offset = expr(f"explode(sequence(0L, {COPY_COUNT} - 1, {COPIES_PER_SHARE}L))")
    # Without an explicit partition count, Spark would coalesce the chunks because they look tiny.
    num_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    chunks_df = counts_df.withColumn("_done", chunk_offset).repartition(num_partitions)
    copy_index = expr(
        f"explode(sequence(1L, least({COPY_COUNT} - _done, {COPIES_PER_SHARE}L)))"
    )
    return chunks_df.withColumn("_copy", copy_index).drop(COPY_COUNT, "_done", "_copy")
