"""Source-to-destination reconciliation by key, day and column value."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tablesync.audits.checksums import compute_group_checksums
from tablesync.functions.columns import quoted_col, pack_columns, quoted, exact_sum
from tablesync.functions.times import day_of, as_timestamp_ntz, timestamp
from tablesync.operators.dedup import get_latest_per_key


@dataclass(frozen=True)
class Reconciliation:
    """Compares a source that is unique on ``key`` with the rows landed by its incremental loads.

    ``window_column`` is the time column that defines the load windows. The landed data may have
    duplicate keys, so it is always aggregated before being compared with the source.
    """

    source: DataFrame
    landed: DataFrame
    key: str
    window_column: str

    def key_issues(self, high_watermark: datetime) -> DataFrame:
        """Return the keys that did not land exactly once, with ``landed_copies`` and ``issue``.

        A landed key is ``extra`` if absent from the source, otherwise ``repeated``. An unloaded key
        is ``no_window_value`` (null time), ``not_due`` (after ``high_watermark``) or ``missing``.
        """
        key = quoted_col(self.key)
        event_time = as_timestamp_ntz(self.source.schema, self.window_column)
        source_df = self.source.select(
            key, event_time.alias("_time"), lit(False).alias("_landed")
        )
        landed_df = self.landed.select(key, lit(True).alias("_landed"))
        combined_df = source_df.unionByName(landed_df, allowMissingColumns=True)
        by_key = combined_df.groupBy(key).agg(
            expr("count_if(_landed) AS landed_copies"),
            expr("every(_landed) AS _extra"),
            expr("max(_time) AS _time"),
        )
        issue = (
            when(col("_extra"), "extra")
            .when(col("landed_copies") > 1, "repeated")
            .when(col("_time").isNull(), "no_window_value")
            .when(col("_time") > timestamp(high_watermark), "not_due")
            .otherwise("missing")
        )
        return by_key.where("_extra OR landed_copies != 1").select(
            key, "landed_copies", issue.alias("issue")
        )

    def daily_totals(self, amount: str) -> DataFrame:
        """Compare source and landed row counts and ``amount`` totals for each ``day``."""

        def select_measures(df: DataFrame, prefix: str) -> DataFrame:
            day = day_of(df.schema, self.window_column)
            return df.where(day.isNotNull()).select(
                day.alias("day"),
                lit(1).alias(f"{prefix}_row"),
                quoted_col(amount).alias(f"{prefix}_amount"),
            )

        source_df = select_measures(self.source, "source")
        landed_df = select_measures(self.landed, "landed")
        combined_df = source_df.unionByName(landed_df, allowMissingColumns=True)
        totals_df = combined_df.groupBy("day").agg(
            count("source_row").alias("source_rows"),
            count("landed_row").alias("landed_rows"),
            exact_sum(col("source_amount")).alias("source_amount"),
            exact_sum(col("landed_amount")).alias("landed_amount"),
        )
        return totals_df.selectExpr(
            "*",
            "landed_rows - source_rows AS row_gap",
            "landed_amount - source_amount AS amount_gap",
            "landed_rows = source_rows AND landed_amount = source_amount AS balanced",
        )

    def daily_checksums(self, columns: Sequence[str]) -> DataFrame:
        """Check whether both sides are ``identical`` on the key and ``columns`` for each ``day``.

        Unlike totals, checksums detect any changed value, and unlike a join they shuffle no rows.
        """

        def checksum_by_day(df: DataFrame, prefix: str) -> DataFrame:
            day = day_of(df.schema, self.window_column)
            quoted_names = map(quoted, [self.key, *columns])
            dated_df = df.where(day.isNotNull()).select(day.alias("day"), *quoted_names)
            return compute_group_checksums(dated_df, "day").toDF(
                "day", f"{prefix}_rows", f"{prefix}_sum"
            )

        joined_df = checksum_by_day(self.source, "source").join(
            checksum_by_day(self.landed, "landed"), "day", "full"
        )
        return joined_df.selectExpr(
            "day",
            "coalesce(source_rows, 0) AS source_rows",
            "coalesce(landed_rows, 0) AS landed_rows",
            "source_rows <=> landed_rows AND source_sum <=> landed_sum AS identical",
        )

    def value_differences(
        self, columns: Sequence[str], loaded_at: str, updated_at: str
    ) -> DataFrame:
        """Return column-level mismatches between each key's latest landed record and the source.

        ``difference`` is ``null_landed``, ``null_source``, ``cut_short`` (truncated) or ``other``.
        ``changed_since`` is true if the source row was updated after the load.
        """
        key = quoted_col(self.key)
        source_df = self.source.select(
            key,
            pack_columns(columns).alias("_source"),
            quoted_col(updated_at).alias("_updated_at"),
        )
        joined_df = self.newest_copies(columns, loaded_at).join(source_df, self.key)
        differences = inline(array(*map(self._difference, columns)))
        changed_since = coalesce(col("_updated_at") > quoted_col(loaded_at), lit(False))
        return (
            joined_df.where("_landed != _source")
            .select(
                key,
                quoted_col(loaded_at),
                changed_since.alias("changed_since"),
                differences,
            )
            .where("difference IS NOT NULL")
            .select(
                key, "column_name", quoted_col(loaded_at), "difference", "changed_since"
            )
        )

    def coverage_gaps(self, min_coverage: float = 0.5) -> DataFrame:
        """Find ranges of consecutive days whose landed row fraction is below ``min_coverage``."""
        landed_keys = self.landed.select(
            quoted_col(self.key), lit(True).alias("_landed")
        ).distinct()
        day = day_of(self.source.schema, self.window_column)
        by_day = (
            self.source.where(day.isNotNull())
            .select(quoted_col(self.key), day.alias("_day"))
            .join(landed_keys, self.key, "left")
            .groupBy("_day")
            .agg(count("*").alias("_rows"), count("_landed").alias("_landed_rows"))
        )
        gaps_df = by_day.where(col("_landed_rows") < col("_rows") * min_coverage)
        # Gaps and islands: only one row per day remains, so an unpartitioned window is safe.
        island_id = date_sub("_day", row_number().over(Window.orderBy("_day")))
        return (
            gaps_df.withColumn("_stretch", island_id)
            .groupBy("_stretch")
            .agg(
                expr("min(_day) AS first_day"),
                expr("max(_day) AS last_day"),
                expr("int(count(*)) AS day_count"),
                expr("sum(_rows) AS source_rows"),
                expr("sum(_rows - _landed_rows) AS missing_rows"),
            )
            .drop("_stretch")
        )

    def newest_copies(self, columns: Sequence[str], loaded_at: str) -> DataFrame:
        """Return the latest landed record per key, with its load time and values in ``_landed``."""
        values = pack_columns(columns).alias("_landed")
        landed_df = self.landed.select(
            quoted_col(self.key), quoted_col(loaded_at), values
        )
        return get_latest_per_key(landed_df, [self.key], [loaded_at])

    def _difference(self, column: str) -> Column:
        source = col(f"_source.{quoted(column)}")
        landed = col(f"_landed.{quoted(column)}")
        difference = (
            when(source.eqNullSafe(landed), None)
            .when(landed.isNull(), "null_landed")
            .when(source.isNull(), "null_source")
        )
        if isinstance(self.source.schema[column].dataType, StringType):
            difference = difference.when(
                (landed != "") & source.startswith(landed), "cut_short"
            )
        difference_type = difference.otherwise("other")
        return struct(
            lit(column).alias("column_name"), difference_type.alias("difference")
        )
