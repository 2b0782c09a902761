"""Split skewed days into time slices small enough to extract in a single batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date

from tablesync.functions.times import DAY, floor_steps, midnight, as_timestamp_ntz

# The maximum number of times a day can be halved into a whole number of microseconds.
MAX_SPLIT_DEPTH = 13


def split_skewed_days(
    df: DataFrame, time_column: str, parts: int, max_depth: int = 10
) -> DataFrame:
    """Bisect each day until every slice has at most ``1 / parts`` of all rows with a timestamp.

    Returns ``slice_start``, ``slice_end``, ``depth`` and ``row_count`` for the leaf slices,
    including empty ones. A slice still over the limit at ``max_depth`` is flagged ``oversized``.

    Rows are counted once at the finest granularity and rolled up to coarser levels. A slice is a
    leaf exactly when its parent exceeds the limit and it does not, so no iteration is needed.
    """
    if not 0 <= max_depth <= MAX_SPLIT_DEPTH:
        raise ValueError(f"max_depth must be between 0 and {MAX_SPLIT_DEPTH}")
    event_time = as_timestamp_ntz(df.schema, time_column)
    min_width = DAY / 2**max_depth
    day_start = midnight(to_date(event_time))
    histogram_df = (
        df.where(event_time.isNotNull())
        .groupBy(
            day_start.alias("day"),
            floor_steps(event_time - day_start, min_width).alias("cell"),
        )
        .agg(count("*").alias("n"))
    )
    max_slice_rows = histogram_df.selectExpr(
        f"(sum(n) + {parts - 1}) div {parts}"
    ).scalar()

    # At each depth, roll up the counts into pairs of sibling slices. A whole day has no sibling.
    exploded_df = histogram_df.selectExpr(
        "*", f"explode(sequence(0, {max_depth})) AS depth"
    ).selectExpr("*", f"shiftright(cell, {max_depth} - depth) AS slice_no")
    pairs_df = exploded_df.groupBy(
        "day", "depth", expr("slice_no div 2 AS pair_no")
    ).agg(F.sum("n").alias("pair_rows"), expr("sum(n * (slice_no & 1)) AS second_rows"))
    candidate_pairs_df = pairs_df.withColumn("most", max_slice_rows).where(
        "depth = 0 OR pair_rows > most"
    )
    slices_df = candidate_pairs_df.selectExpr(
        "*",
        "posexplode(array(pair_rows - second_rows, second_rows)) AS (half, row_count)",
    )
    leaf_slices_df = slices_df.where(
        f"(depth > 0 OR half = 0) AND (row_count <= most OR depth = {max_depth})"
    )
    width = lit(min_width) * expr(f"shiftleft(1, {max_depth} - depth)")
    start = col("day") + width * expr("2 * pair_no + half")
    return leaf_slices_df.select(
        start.alias("slice_start"),
        (start + width).alias("slice_end"),
        "depth",
        "row_count",
        expr("row_count > most AS oversized"),
    )
