"""Backfill many windows with a single scan and write instead of one job per window."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc
from pyspark.sql.types import DateType, StructField

from tablesync.functions.columns import quoted_col, make_unique_name, with_new_column
from tablesync.functions.times import (
    DAY,
    calendar_day,
    day_of,
    floor_steps,
    local_day,
    add_steps,
    as_timestamp_ntz,
    timestamp,
)
from tablesync.functions.windows import TimeWindow, WindowSeries
from tablesync.operators.loads import load_window, build_load_metrics
from tablesync.operators.mapping import ColumnMapping, Shape, map_columns
from tablesync.operators.records import LoadedWindows, LoadMetrics
from tablesync.session import collect_small, create_small_df
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import (
    DailyDestination,
    PartitionedDestination,
    WindowedDestination,
)
from tablesync.sources.base import WindowFilter, Table


def backfill(
    table: Table,
    column: str,
    windows: WindowSeries,
    destination: WindowedDestination,
    shape: Shape = Shape(),
    run_time: datetime | None = None,
) -> LoadMetrics:
    """Load a series of windows, producing the same rows and load history as per-window loads."""
    if shape.transform:
        # A transform may combine rows, so it must be applied to one window at a time.
        loads = (
            load_window(table, column, w, destination, shape, run_time) for w in windows
        )
        return sum(loads, LoadMetrics(0))
    extract = table.extract(shape.sources, WindowFilter(column, windows.span))
    windowed_df = assign_windows(
        extract.rows, column, windows, shape.mapping, destination.column
    )

    def collect_metrics(staged: Destination) -> LoadMetrics:
        staged_df = staged.read(windowed_df.drop(destination.column).schema)
        stats = staged_df.select(
            *build_load_metrics(staged_df, shape.name_of(column))
        ).first()
        return LoadMetrics(
            **stats.asDict(), run_time=run_time, zero_dates=extract.zero_dates()
        )

    metrics = destination.replace_partitions(
        windowed_df, (w.start for w in windows), collect_metrics
    )
    LoadedWindows(windows, column, shape.mapping, metrics).record_in(destination)
    return metrics


def assign_windows(
    df: DataFrame,
    column: str,
    windows: WindowSeries,
    mapping: ColumnMapping,
    output_col: str,
) -> DataFrame:
    """Return the mapped rows of all windows, with each row's window start in ``output_col``."""
    start_col = make_unique_name(
        output_col, [*df.columns, *(target or "" for _, target in mapping)]
    )
    windowed_df = windows.label(df, as_timestamp_ntz(df.schema, column), start_col)
    mapped_df = map_columns(windowed_df, mapping, keep=[start_col])
    return (
        mapped_df
        if start_col == output_col
        else with_new_column(mapped_df, output_col, quoted_col(start_col)).drop(
            start_col
        )
    )


def load_history(
    table: Table,
    column: str,
    origin: datetime,
    destination: WindowedDestination,
    width: timedelta = DAY,
) -> None:
    """Load a full table into half-open tumbling windows aligned to ``origin``.

    Each row with a non-null timestamp is written exactly once, so the table needs no key.
    """
    event_time = as_timestamp_ntz(table.schema, column)
    window_start = add_steps(
        origin, floor_steps(event_time - timestamp(origin), width), width
    )
    df = table.read().where(event_time.isNotNull())
    destination.replace_partitions(
        with_new_column(df, destination.column, window_start)
    )


def load_by_day(
    table: Table, column: str, destination: DailyDestination, zone: str | None = None
) -> None:
    """Load a full table partitioned by the date of ``column``; nulls go to the null partition.

    If ``zone`` is set, the column is treated as UTC and partitioned by local date in that time
    zone, accounting for clock changes such as daylight saving time.
    """
    event_time = as_timestamp_ntz(table.schema, column)
    day = local_day(event_time, zone) if zone else to_date(event_time)
    destination.replace_partitions(
        with_new_column(table.read(), destination.column, day)
    )


def reload_days(
    table: Table,
    column: str,
    first_day: date,
    last_day: date,
    destination: DailyDestination,
    mapping: ColumnMapping = (),
) -> None:
    """Overwrite a date range from the source, clearing days that no longer have source rows."""
    df = table.read_window(column, TimeWindow.of_days(first_day, last_day))
    dated_df = with_new_column(df, destination.column, day_of(df.schema, column))
    existing_days = destination.recover().partitions()
    days_to_clear = [day for day in existing_days if first_day <= day <= last_day]
    mapped_df = map_columns(dated_df, mapping, keep=[destination.column])
    destination.replace_partitions(mapped_df, clear=days_to_clear)


class MonthlyBackfill:
    """A resumable backfill partitioned by calendar month.

    Each month is committed and then checkpointed before the next one is committed. A retry skips
    checkpointed months and overwrites anything an interrupted attempt wrote for the others.
    """

    MONTH = "window_month"

    def __init__(self, spark: SparkSession, path: str, checkpoint_path: str):
        self.destination = PartitionedDestination(
            spark, path, StructField(self.MONTH, DateType())
        )
        self._spark = spark
        self._progress = Destination(spark, checkpoint_path)

    def finished(self) -> DataFrame:
        """Return each completed month with the number of the attempt that completed it."""
        records = (
            {self.MONTH: month, "attempt": n} for month, n in self._finished().items()
        )
        return create_small_df(self._spark, records, f"{self.MONTH} date, attempt int")

    def run(
        self,
        table: Table,
        column: str,
        end_date: date = date.max,
        months_per_batch: int = 24,
    ) -> None:
        """Load pending months that have data, up to and including the month of ``end_date``.

        The months in a batch share one scan, so an interruption loses at most one batch of work.
        """
        completed = self._finished()
        attempt = len(self._progress.entries("attempts")) + 1
        self._progress.add_entry("attempts", attempt)
        pending = [
            m
            for m in list_months_with_data(table, column)
            if m not in completed and m <= end_date
        ]
        for months in batched(pending, months_per_batch):
            batch_df = self._rows_of(table, column, months)
            for month in self.destination.replace_partitions_in_turn(batch_df):
                self.record(month, attempt)
        self.destination.create(table.schema)

    def record(self, month: date, attempt: int) -> None:
        """Checkpoint a month as completed."""
        self._progress.add_entry("months", [str(month), attempt])

    def _finished(self) -> dict[date, int]:
        return {
            date.fromisoformat(month): n
            for month, n in self._progress.entries("months")
        }

    def _rows_of(self, table: Table, column: str, months: Sequence[date]) -> DataFrame:
        _, last_day = monthrange(months[-1].year, months[-1].month)
        start = datetime.combine(months[0], time.min)
        end = datetime.combine(months[-1].replace(day=last_day), time.max)
        df = table.read_window(column, TimeWindow(start, end))
        dated_df = with_new_column(
            df, self.MONTH, trunc(day_of(df.schema, column), "month")
        )
        return dated_df.where(quoted_col(self.MONTH).isin(*map(calendar_day, months)))


def list_months_with_data(table: Table, column: str) -> list[date]:
    """Return the first day of each month present in ``column``, in ascending order."""
    months_df = (
        table.read()
        .select(trunc(day_of(table.schema, column), "month"))
        .dropna()
        .distinct()
    )
    return sorted(month for (month,) in collect_small(months_df, "months"))
