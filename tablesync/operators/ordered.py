"""Per-key ordered window operations that stay parallel under data skew.

A window partitioned by key sorts all rows of a key in one task. This module splits the rows of a
hot key into consecutive slices of roughly equal size. Window functions run within each slice, and
state from neighbouring slices comes from a per-slice summary table, which stays small regardless
of the input size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    when,
)

from tablesync.functions.columns import quoted_col
from tablesync.session import collect_small, create_small_df

MIN_SLICE_ROWS = 10_000
MAX_SLICES = 50_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 64

_IS_HOT_KEY = "_hot"
_SLICE = "_slice"
_SUMMARY = "_summary"
_CARRY_IN = "_carried"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order_by``; neither column may contain nulls.

    Start from the ``rows`` attribute, which is the input plus two helper columns. It is safe to
    filter rows or add columns between method calls. Only rows with hot keys are shuffled more than
    once. The input is scanned several times, so it should be materialized. Rows that tie on
    ``order_by`` stay in the same slice.
    """

    def __init__(
        self, rows: DataFrame, key: str, order_by: str, slice_rows: int | None = None
    ):
        self._key = key
        self._order = order_by
        # Partitioning by ``_IS_HOT_KEY`` does not change the windows, but lets the summaries
        # filter out non-hot keys before the sort.
        self._within_slice = Window.partitionBy(
            quoted_col(key), _SLICE, _IS_HOT_KEY
        ).orderBy(quoted_col(order_by))
        cuts_df = self._find_cuts(rows, slice_rows)
        hot_keys = (
            []
            if cuts_df is None
            else collect_small(cuts_df, "hot keys", 2 * MAX_SLICES)
        )
        if hot_keys:
            records = (row.asDict(recursive=True) for row in hot_keys)
            self._cuts = create_small_df(rows.sparkSession, records, cuts_df.schema)
            self.rows = self._assign_slices(
                rows, max(len(row["_cuts"]) for row in hot_keys)
            )
        else:
            self._cuts = None
            self.rows = rows.withColumns({_IS_HOT_KEY: lit(False), _SLICE: lit(0)})

    def previous(self, rows: DataFrame, value: Column, output_column: str) -> DataFrame:
        """Add the previous row's ``value`` (lag). ``value`` must not be null."""
        return self._combine(
            rows,
            output_column,
            in_slice=lag(value).over(self._within_slice),
            summary=max_by(value, quoted_col(self._order)),
            carry=lambda window_spec: last(_SUMMARY, True).over(
                window_spec.orderBy(_SLICE)
            ),
        )

    def following(
        self, rows: DataFrame, value: Column, output_column: str
    ) -> DataFrame:
        """Add the next row's ``value`` (lead). ``value`` must not be null."""
        return self._combine(
            rows,
            output_column,
            in_slice=lead(value).over(self._within_slice),
            summary=min_by(value, quoted_col(self._order)),
            carry=lambda window_spec: last(_SUMMARY, True).over(
                window_spec.orderBy(desc(_SLICE))
            ),
        )

    def last_known(
        self, rows: DataFrame, value: Column, output_column: str
    ) -> DataFrame:
        """Add the last non-null ``value`` up to and including each row (forward fill)."""
        return self._combine(
            rows,
            output_column,
            in_slice=last(value, True).over(
                self._within_slice.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            summary=max_by(value, when(value.isNotNull(), quoted_col(self._order))),
            carry=lambda window_spec: last(_SUMMARY, True).over(
                window_spec.orderBy(_SLICE)
            ),
        )

    def running_count(
        self, rows: DataFrame, condition: Column, output_column: str
    ) -> DataFrame:
        """Add a running count of rows matching ``condition``, including the current row."""
        return self._combine(
            rows,
            output_column,
            in_slice=count_if(condition).over(
                self._within_slice.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            summary=count_if(condition),
            carry=lambda window_spec: F.sum(_SUMMARY).over(window_spec.orderBy(_SLICE)),
            merge=lambda in_slice, carry_in: in_slice + coalesce(carry_in, lit(0)),
        )

    def _find_cuts(self, rows: DataFrame, slice_rows: int | None) -> DataFrame | None:
        """Return the sorted cut points of each hot key, or None if all rows fit in one slice.

        Every nth sampled row of a key becomes a cut point. Sampling affects only how the work is
        partitioned, never the results, and the sample size does not grow with the data.
        """
        row_count = rows.count()
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        default_slice_rows = max(
            MIN_SLICE_ROWS, row_count // (shuffle_partitions * SLICES_PER_TASK)
        )
        slice_rows = max(slice_rows or default_slice_rows, row_count // MAX_SLICES + 1)
        if row_count <= slice_rows:
            return None
        stride = min(SAMPLES_PER_SLICE, slice_rows)
        key = quoted_col(self._key)
        order_by = quoted_col(self._order)
        sample_df = rows.select(key, order_by).sample(stride / slice_rows, seed=0)
        position = row_number().over(Window.partitionBy(key).orderBy(order_by))
        cuts_df = sample_df.withColumn("_position", position).where(
            col("_position") % stride == 0
        )
        return cuts_df.groupBy(key).agg(
            sort_array(collect_set(order_by)).alias("_cuts")
        )

    def _assign_slices(self, rows: DataFrame, max_cuts: int) -> DataFrame:
        """Assign slice numbers by binary search over the cut points; non-hot keys get one slice.

        Do not filter on the slice number: predicate pushdown would inline each search step into
        the next, making the expression grow exponentially.
        """
        rows = rows.join(broadcast(self._cuts), self._key, "left")
        rows = rows.withColumns({_IS_HOT_KEY: col("_cuts").isNotNull(), _SLICE: lit(0)})
        for bit in reversed(range(max_cuts.bit_length())):
            candidate_slice = col(_SLICE) + 2**bit
            reaches_cut = get("_cuts", candidate_slice - 1) <= quoted_col(self._order)
            rows = rows.withColumn(
                _SLICE, when(reaches_cut, candidate_slice).otherwise(col(_SLICE))
            )
        return rows.drop("_cuts")

    def _combine(
        self,
        rows: DataFrame,
        output_column: str,
        in_slice: Column,
        summary: Column,
        carry: Callable[[WindowSpec], Column],
        merge: Callable[[Column, Column], Column] = coalesce,
    ) -> DataFrame:
        if self._cuts is None:
            return rows.withColumn(output_column, in_slice)
        key = quoted_col(self._key)
        join_keys = [self._key, _SLICE]
        summary_df = (
            rows.where(_IS_HOT_KEY).groupBy(key, _SLICE).agg(summary.alias(_SUMMARY))
        )
        carry_in_df = summary_df.select(
            key,
            _SLICE,
            carry(Window.partitionBy(key).rowsBetween(*_PRECEDING_FRAME)).alias(
                _CARRY_IN
            ),
        )
        joined_df = rows.withColumn(output_column, in_slice).join(
            broadcast(carry_in_df), join_keys, "left"
        )
        return joined_df.withColumn(
            output_column, merge(quoted_col(output_column), col(_CARRY_IN))
        ).drop(_CARRY_IN)
