"""Approximate cumulative distinct key counts for a destination, from one small sketch per load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tablesync.functions.columns import quoted_col
from tablesync.functions.times import as_timestamp_ntz, timestamp
from tablesync.sinks.destination import Destination

# A HyperLogLog sketch with 2**14 registers takes 8 KB and has a standard error of 0.8%.
REGISTER_BITS = 14


class DistinctKeySketches:
    """Persisted HyperLogLog sketches of ``columns``, one per ``loaded_at`` value."""

    def __init__(
        self, spark: SparkSession, path: str, loaded_at: str, columns: Sequence[str]
    ):
        self._sketches = Destination(spark, path)
        self._loaded_at = loaded_at
        self._columns = columns

    def update(self, landed_df: DataFrame) -> None:
        """Append sketches for loads newer than the latest stored sketch."""
        load_time = as_timestamp_ntz(landed_df.schema, self._loaded_at)
        if self._sketches.exists():
            (watermark,) = (
                self._sketches.read().select(F.max(quoted_col(self._loaded_at))).first()
            )
            landed_df = (
                landed_df.where(load_time > timestamp(watermark))
                if watermark
                else landed_df
            )
        sketches = [
            hll_sketch_agg(quoted_col(name), REGISTER_BITS).alias(name)
            for name in self._columns
        ]
        self._sketches.append(
            landed_df.groupBy(load_time.alias(self._loaded_at)).agg(
                count("*").alias("rows"), *sketches
            )
        )

    def estimates(self) -> DataFrame:
        """Estimate per-load and cumulative distinct counts from the stored sketches alone.

        Returns ``rows_so_far`` (exact), ``<column>_so_far`` and ``<column>_in_load``.
        """
        # There is only one row per load, so an unpartitioned window (a single task) is fine.
        cumulative_window = Window.orderBy(quoted_col(self._loaded_at))
        counts = [F.sum("rows").over(cumulative_window).alias("rows_so_far")]
        for name in self._columns:
            merged_sketch = hll_union_agg(quoted_col(name)).over(cumulative_window)
            counts.append(hll_sketch_estimate(merged_sketch).alias(f"{name}_so_far"))
            counts.append(
                hll_sketch_estimate(quoted_col(name)).alias(f"{name}_in_load")
            )
        return self._sketches.read().select(quoted_col(self._loaded_at), *counts)
