"""Load windows, window series and run schedules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DateType, StructField, TimestampType

from tablesync.functions.columns import quoted_col, with_new_column
from tablesync.functions.times import (
    DAY,
    EPOCH,
    MICROSECOND,
    calendar_day,
    ceil_steps,
    floor_div,
    to_microseconds,
    add_steps,
    timestamp,
)


@dataclass(frozen=True)
class TimeWindow:
    """A time interval that includes its start and, if ``closed``, also its end.

    Adjacent closed windows both include rows on their shared boundary; adjacent half-open windows
    have no gaps or overlap. A window that ends before it starts is empty.
    """

    start: datetime
    end: datetime
    closed: bool = True

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> TimeWindow:
        """Return the window covering ``first_day`` through ``last_day``, inclusive."""
        start = datetime.combine(first_day, time())
        end = datetime.combine(last_day, time()) + DAY
        return cls(start, end, closed=False)

    @property
    def last(self) -> datetime:
        """The last microsecond inside the window."""
        return self.end if self.closed else self.end - MICROSECOND

    @property
    def date_bounds(self) -> tuple[date, date]:
        """The first and last dates whose midnight is inside the window."""
        starts_at_midnight = self.start.time() == time()
        return (
            self.start if starts_at_midnight else self.start + DAY
        ).date(), self.last.date()

    def shifted(self, offset: timedelta) -> TimeWindow:
        return replace(self, start=self.start + offset, end=self.end + offset)

    def surroundings(self) -> tuple[TimeWindow, TimeWindow]:
        """Return the window's complement as two disjoint windows, one before and one after."""
        empty = TimeWindow(EPOCH + DAY, EPOCH)
        before = TimeWindow(datetime.min, self.start, closed=False)
        if self.last == datetime.max:
            after = empty
        else:
            after = TimeWindow(max(self.start, self.last + MICROSECOND), datetime.max)
        return empty if self.start == datetime.min else before, after

    def contains(self, ts: Column) -> Column:
        """Return whether a ``timestamp_ntz`` expression is in the window; nulls never match."""
        return ts.between(timestamp(self.start), timestamp(self.last))

    def selects(self, field: StructField) -> Column:
        """Build a range filter with bounds in the column's own type, allowing predicate pushdown.

        Dates are treated as midnight, and zone-aware timestamps are compared in UTC.
        """
        column = quoted_col(field.name)
        if isinstance(field.dataType, DateType):
            return column.between(*map(calendar_day, self.date_bounds))
        if isinstance(field.dataType, TimestampType):
            return column.between(
                expr(f"TIMESTAMP_LTZ '{self.start}Z'"),
                expr(f"TIMESTAMP_LTZ '{self.last}Z'"),
            )
        return self.contains(column)

    def slices(self, width: timedelta) -> list[TimeWindow]:
        """Split the window into consecutive slices with no gaps or overlap."""
        count = max(1, -((self.start - self.end) // width))
        starts = [self.start + width * index for index in range(count)]
        leading_slices = [
            TimeWindow(start, start + width, closed=False) for start in starts[:-1]
        ]
        return [*leading_slices, replace(self, start=starts[-1])]


@dataclass(frozen=True)
class WindowSeries:
    """A sequence of ``count`` windows, each offset by ``step`` from the previous one."""

    first: TimeWindow
    count: int
    step: timedelta = DAY

    @classmethod
    def due(
        cls, first: TimeWindow, until: datetime, step: timedelta = DAY
    ) -> WindowSeries:
        """Return the windows, starting with ``first``, that end at or before ``until``."""
        return cls(first, max(0, (until - first.end) // step + 1), step)

    def __iter__(self) -> Iterator[TimeWindow]:
        return (self.first.shifted(self.step * index) for index in range(self.count))

    @property
    def span(self) -> TimeWindow:
        """The interval from the start of the first window to the end of the last."""
        return replace(self.first, end=self.first.end + self.step * (self.count - 1))

    def label(self, df: DataFrame, ts: Column, output_col: str) -> DataFrame:
        """Emit each row once per window containing ``ts``, with the window start in ``output_col``.

        Windows are assigned arithmetically from the timestamp, so any number of windows requires
        only one scan and no join.
        """
        first_index, last_index = self._indexes_holding(quoted_col(output_col))
        return (
            with_new_column(df, output_col, self._offset(ts))
            .withColumn(
                output_col,
                explode(
                    when(first_index <= last_index, sequence(first_index, last_index))
                ),
            )
            .withColumn(
                output_col,
                add_steps(self.first.start, quoted_col(output_col), self.step),
            )
        )

    def first_start_holding(self, ts: Column) -> Column:
        """Return the start of the earliest window containing ``ts``, or null if there is none."""
        first_index, last_index = self._indexes_holding(self._offset(ts))
        return when(
            first_index <= last_index,
            add_steps(self.first.start, first_index, self.step),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the windows as a DataFrame of ``window_start`` and ``window_end``."""
        return spark.range(self.count, numPartitions=1).select(
            add_steps(self.first.start, col("id"), self.step).alias("window_start"),
            add_steps(self.first.end, col("id"), self.step).alias("window_end"),
        )

    def _offset(self, ts: Column) -> Column:
        return to_microseconds(ts - timestamp(self.first.start))

    def _indexes_holding(self, offset: Column) -> tuple[Column, Column]:
        """Return the indexes of the first window not ended and the last started at ``offset``."""
        max_offset = (self.first.last - self.first.start) // MICROSECOND
        first_index = greatest(-floor_div(max_offset - offset, self.step), lit(0))
        last_index = least(floor_div(offset, self.step), lit(self.count - 1))
        return first_index, when(offset.isNotNull(), last_index)


@dataclass(frozen=True)
class RunTimes:
    """A fixed-interval run schedule from ``first`` through ``last``."""

    first: datetime
    last: datetime
    step: timedelta = DAY

    @classmethod
    def once(cls, run_time: datetime) -> RunTimes:
        return cls(run_time, run_time)

    @property
    def count(self) -> int:
        return max(0, (self.last - self.first) // self.step + 1)

    def after(self, cutoff: datetime) -> RunTimes:
        """Return the runs scheduled strictly after ``cutoff``."""
        elapsed_runs = max(0, (cutoff - self.first) // self.step + 1)
        return replace(self, first=self.first + self.step * elapsed_runs)

    def first_at_or_after(self, ts: Column) -> Column:
        """Return the first run time at or after ``ts``, or null if there is none."""
        index = greatest(ceil_steps(ts - timestamp(self.first), self.step), lit(0))
        return when(
            ts.isNotNull() & (index < self.count),
            add_steps(self.first, index, self.step),
        )

    def to_list(self) -> list[datetime]:
        return [self.first + self.step * index for index in range(self.count)]
