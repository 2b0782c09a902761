"""Per-group row numbering and aggregation for skewed data, where one key may hold most rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tablesync.session import materialize

NUM_SALTS = 1024


def deterministic_salt(*columns: str) -> Column:
    """Hash ``columns`` uniformly into ``NUM_SALTS`` salts that are stable across task retries."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("short")


def with_group_min(
    df: DataFrame, group_col: str, value_col: str, spread_by: str
) -> DataFrame:
    """Add ``minimum``, the smallest ``value_col`` in each group. ``group_col`` must not be null.

    The minimum is aggregated on the map side and joined back on a salted key, replicated once per
    salt that the group uses. This avoids shuffling all rows of a large group to one task.
    """
    salted = df.withColumn("salt", deterministic_salt(spread_by))
    group_mins = (
        salted.groupBy(group_col)
        .agg(F.min(value_col).alias("minimum"), collect_set("salt").alias("salts"))
        .select(group_col, "minimum", explode("salts").alias("salt"))
    )
    return salted.join(group_mins, [group_col, "salt"]).drop("salt")


def with_group_position(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group. Ties get consecutive numbers.

    The data is evenly range-partitioned and sorted, so large groups and ties can span partitions.
    A row's position is its group-relative index in its partition plus the group's row count in
    earlier partitions. Both steps are materialized, so retried tasks see the same row IDs.
    """
    sort_keys = [group_col, *order_cols, "serial"]
    row_id = monotonically_increasing_id()
    with_ids = materialize(df.withColumn("serial", row_id))
    sorted_df = with_ids.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned = materialize(
        sorted_df.withColumns({"serial": row_id, "range": spark_partition_id()})
    )

    running_count = F.sum("size").over(Window.partitionBy("owner").orderBy("run_range"))
    offsets = (
        partitioned.groupBy(
            col(group_col).alias("owner"), col("range").alias("run_range")
        )
        .agg(count("*").alias("size"), F.max("serial").alias("last"))
        .select("owner", "run_range", (running_count - 1 - col("last")).alias("shift"))
    )
    join_condition = col(group_col).eqNullSafe(col("owner")) & (
        col("range") == col("run_range")
    )
    position = (col("serial") + col("shift")).alias("position")
    return partitioned.join(offsets, join_condition).select(*df.columns, position)
