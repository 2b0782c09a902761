"""Compact many small files into fewer large ones.

Each output file is written by its own task, so a large partition is spread across many tasks. The
rewrite is committed only if the checksum of every day or window is unchanged.
"""

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr

from tablesync.audits.checksums import collect_checksums, verify_checksums
from tablesync.errors import TableSyncError
from tablesync.functions.columns import quoted_col
from tablesync.functions.times import day_of
from tablesync.session import collect_small, create_small_df
from tablesync.sinks.destination import FILE_BYTES, Destination
from tablesync.sinks.partitioned import DailyDestination, PartitionedDestination


def compact(
    destination: Destination,
    column: str | None = None,
    day_column: str = "window_day",
    file_bytes: int = FILE_BYTES,
) -> PartitionedDestination:
    """Compact a destination in place into files of about ``file_bytes``.

    A destination partitioned by window or day keeps its layout and load history, so loads can
    continue. Only partitions whose file count would drop are rewritten. An unpartitioned
    destination is partitioned by the date of ``column``, exposed to readers as ``day_column``.
    """
    destination.recover().require_own_layout()
    if isinstance(destination, PartitionedDestination):
        _compact_partitions(destination, file_bytes)
        return destination
    if column is None:
        raise TableSyncError(
            f"name the time column by whose days to arrange {destination.path}"
        )
    return _compact_by_day(destination, column, day_column, file_bytes)


def get_partition_file_stats(destination: PartitionedDestination) -> DataFrame:
    """Return the number of non-empty ``files`` and their total ``bytes`` for each partition."""
    files_df = destination.read_without_values().select(
        destination.part, "_metadata.file_name", "_metadata.file_size"
    )
    by_partition = files_df.distinct().groupBy(destination.part)
    return by_partition.agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def _compact_partitions(destination: PartitionedDestination, file_bytes: int) -> None:
    target_files = ceil(col("bytes") / file_bytes)
    fragmented_df = get_partition_file_stats(destination).where(
        col("files") > target_files
    )
    file_counts = dict(
        collect_small(
            fragmented_df.select(destination.part, target_files), "partitions"
        )
    )
    if not file_counts:
        return
    df = destination.read_partitions(file_counts)
    column = destination.column
    checksums = collect_checksums(df, column)
    destination.replace_partitions(
        _repartition_by_file_count(df, column, file_counts),
        before_switch=lambda staged: verify_checksums(staged.read(), column, checksums),
        arranged=True,
    )


def _compact_by_day(
    destination: Destination, column: str, day_column: str, file_bytes: int
) -> DailyDestination:
    df = destination.read()
    dated_df = df.withColumn(day_column, day_of(df.schema, column))
    checksums = collect_checksums(dated_df, day_column)
    total_files = destination.size() / file_bytes
    total_rows = sum(c.rows for c in checksums.values())
    file_counts = {
        day: math.ceil(total_files * c.rows / total_rows)
        for day, c in checksums.items()
    }

    def verify_and_copy_metadata(staged: Destination) -> None:
        verify_checksums(staged.read(), day_column, checksums)
        destination.copy_notes_to(staged)

    compacted = DailyDestination(destination.spark, destination.path, day_column)
    compacted.replace(
        _repartition_by_file_count(dated_df, day_column, file_counts),
        verify_and_copy_metadata,
        arranged=True,
    )
    return compacted


def _repartition_by_file_count(
    df: DataFrame, column: str, file_counts: Mapping[Any, int]
) -> DataFrame:
    """Repartition so that each value of ``column`` gets one task per target output file."""
    allocations, file_offset = [], 0
    for value, count in file_counts.items():
        allocations.append(
            {"_value": value, "_first_file": file_offset, "_files": count}
        )
        file_offset += count
    schema = f"_value {df.schema[column].dataType.simpleString()}, _first_file int, _files int"
    allocations_df = create_small_df(df.sparkSession, allocations, schema)
    # Salting by file path and row index spreads even identical rows and is stable on task retries.
    salt = expr("xxhash64(_metadata.file_path, _metadata.row_index)")
    return (
        df.withColumn("_place", salt)
        .join(broadcast(allocations_df), quoted_col(column).eqNullSafe(col("_value")))
        .repartitionById(
            max(1, file_offset), expr("int(_first_file + pmod(_place, _files))")
        )
        .drop("_place", *allocations_df.columns)
    )
