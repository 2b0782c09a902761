"""Incremental loads that handle late-arriving rows and updates to previously loaded rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    expr,
    greatest,
    lit,
    to_date,
    when,
)

from tablesync.errors import LayoutConflict, TableSyncError
from tablesync.functions.columns import quoted_col, with_new_column
from tablesync.functions.times import DAY, day_of, midnight, as_timestamp_ntz, timestamp
from tablesync.functions.windows import RunTimes, TimeWindow, WindowSeries
from tablesync.session import collect_small, materialized, create_small_df
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import WindowedDestination
from tablesync.sources.base import Table


def read_modified_rows(
    table: Table, inserted_col: str, updated_col: str, window: TimeWindow
) -> DataFrame:
    """Read the rows last modified in ``window``, adding ``modified_at`` and ``change_kind``.

    The modification time is ``updated_col``, or ``inserted_col`` if the row was never updated.
    A row is marked ``changed`` if it was inserted before the window, and ``new`` otherwise.
    """
    df = table.read_modified(updated_col, inserted_col, window)
    inserted_at = as_timestamp_ntz(df.schema, inserted_col)
    existed_before = inserted_at < timestamp(window.start)
    return df.withColumns(
        {
            "modified_at": coalesce(
                as_timestamp_ntz(df.schema, updated_col), inserted_at
            ),
            "change_kind": when(existed_before, "changed").otherwise("new"),
        }
    )


def append_new_keys(df: DataFrame, key: str, destination: Destination) -> None:
    """Append the rows whose ``key`` is not yet in the destination. Keys must not be null.

    The call is idempotent, even after a partial failure. Only the destination's key column is
    read, and Parquet statistics are used to skip data outside the incoming key range.
    The source rows are fetched once.
    """
    key_col = quoted_col(key)
    with materialized(df) as source_df:
        agg_exprs = F.min(key_col), F.max(key_col), count_if(key_col.isNull())
        min_key, max_key, null_count = source_df.agg(*agg_exprs).first()
        if null_count:
            raise TableSyncError(
                f"{null_count} rows have no {key}, so they would land every time"
            )
        if not destination.recover().exists():
            destination.append(source_df)
        elif min_key is not None:
            target_df = destination.read().where(key_col.between(min_key, max_key))
            destination.append(source_df.join(target_df, key, "left_anti"))


def load_with_lookback(
    table: Table,
    key: str,
    column: str,
    arrival: str,
    days: int,
    runs: RunTimes,
    destination: Destination,
) -> None:
    """For each run, read the preceding ``days`` calendar days and append the missing keys.

    A run sees rows whose ``arrival`` time is at or before the run time, and tags those it appends
    with its ``run_day``. Pass ``RunTimes.once`` for a single run. A full schedule needs only one
    scan, because the first run to load a row can be derived from its event and arrival times.
    """
    scan_window = TimeWindow.of_days(
        runs.first.date() - days * DAY, runs.last.date() - DAY
    )
    df = table.read_window(column, scan_window)
    day = day_of(df.schema, column)
    arrived_at = as_timestamp_ntz(df.schema, arrival)
    first_run_at = runs.first_at_or_after(
        greatest(arrived_at, midnight(date_add(day, 1)))
    )
    eligible_df = with_new_column(df, "run_day", to_date(first_run_at)).where(
        arrived_at.isNotNull() & (col("run_day") <= date_add(day, days))
    )
    append_new_keys(eligible_df, key, destination)


def append_windows_by_key(
    table: Table,
    key: str,
    column: str,
    windows: WindowSeries,
    destination: WindowedDestination,
    allow_switch: bool = False,
) -> None:
    """Append a series of windows, skipping keys that already exist in the destination.

    Use this to migrate from full loads to windowed loads. The migration changes the destination's
    layout, so it requires ``allow_switch``.
    """
    if allow_switch:
        destination.take_over_full_copy()
    elif destination.recover().holds_plain_files():
        raise LayoutConflict(
            f"{destination.path} holds a full copy; pass allow_switch=True"
        )
    df = table.read_window(column, windows.span)
    window_start = windows.first_start_holding(as_timestamp_ntz(df.schema, column))
    windowed_df = with_new_column(df, destination.column, window_start).dropna(
        subset=[destination.column]
    )
    append_new_keys(windowed_df, key, destination)


class HighWaterMarkLoad:
    """An incremental load that uses the latest modification time loaded as its watermark.

    The log has one row per run: ``run_at``, the resulting watermark ``mark``, ``rows_loaded``, and
    ``rows_missed``, which counts rows that became visible only after the watermark passed them.
    """

    _MARKS_SCHEMA = (
        "run_at timestamp_ntz, mark_before timestamp_ntz, mark timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str, log_path: str):
        self.destination = WindowedDestination(spark, path)
        self.log = Destination(spark, log_path)
        self._spark = spark

    def run(
        self, table: Table, key: str, modified: str, visible: str, runs: RunTimes
    ) -> None:
        """Execute the ``runs`` that are not yet logged, deduplicating their rows by ``key``.

        A run sees rows whose ``visible`` time is at or before the run time; if the table has no
        such column, pass ``modified`` for both. The watermark never decreases, so a row is loaded
        by the first run that sees it or not at all, and a full schedule needs only one extract.
        The log is written last, and retrying an unlogged run overwrites its earlier output.
        """
        last_run, watermark = self._position()
        runs = runs.after(last_run) if last_run else runs
        if runs.count == 0:
            return
        modified_at = as_timestamp_ntz(table.schema, modified)
        visible_at = as_timestamp_ntz(table.schema, visible)
        if watermark is None:
            df = table.read()
        else:
            is_new = (visible_at > timestamp(last_run)) | (
                modified_at > timestamp(watermark)
            )
            scan_window = TimeWindow(min(watermark, last_run), runs.last)
            df = table.read_window(visible, scan_window).where(is_new)
        run_col = self.destination.column
        with_run_df = with_new_column(df, run_col, runs.first_at_or_after(visible_at))
        eligible_df = with_run_df.where(
            quoted_col(run_col).isNotNull() & modified_at.isNotNull()
        )
        with materialized(eligible_df) as source_df:
            max_modified_by_run = dict(
                collect_small(
                    source_df.groupBy(run_col).agg(F.max(modified_at)), "runs"
                )
            )
            watermarks_df = self._marks(runs, watermark, max_modified_by_run)
            prev_watermarks_df = broadcast(
                watermarks_df.select(col("run_at").alias(run_col), "mark_before")
            )
            is_missed = coalesce(
                modified_at <= prev_watermarks_df["mark_before"], lit(False)
            )
            flagged_df = source_df.join(prev_watermarks_df, run_col).select(
                source_df["*"], is_missed.alias("_missed")
            )
            output_df = (
                flagged_df.where("NOT _missed").drop("_missed").dropDuplicates([key])
            )
            self.destination.replace_partitions(output_df, clear=runs.to_list())
            self._record(
                watermarks_df,
                flagged_df.select(
                    col(run_col).alias("run_at"), quoted_col(key), "_missed"
                ),
            )

    def _record(self, watermarks_df: DataFrame, flagged_df: DataFrame) -> None:
        loaded_count = expr("count_if(NOT _missed) AS rows_loaded")
        missed_count = expr("count_if(_missed) AS rows_missed")
        counts_df = (
            flagged_df.distinct().groupBy("run_at").agg(loaded_count, missed_count)
        )
        self.log.append(
            watermarks_df.join(counts_df, "run_at", "left").fillna(0).coalesce(1)
        )

    def _position(self) -> tuple[datetime | None, datetime | None]:
        if not self.log.recover().exists():
            return None, None
        return self.log.read().select(F.max("run_at"), F.max("mark")).first()

    def _marks(
        self, runs: RunTimes, watermark: datetime | None, max_modified_by_run: dict
    ) -> DataFrame:
        records = []
        for run_at in runs.to_list():
            next_watermark = max(
                filter(None, (watermark, max_modified_by_run.get(run_at))), default=None
            )
            records.append(
                {"run_at": run_at, "mark_before": watermark, "mark": next_watermark}
            )
            watermark = next_watermark
        return create_small_df(self._spark, records, self._MARKS_SCHEMA)
