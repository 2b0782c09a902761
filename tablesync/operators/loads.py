"""Full, window and snapshot loads. Each is one scan, filter, projection and write; no shuffle."""

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablesync.functions.columns import find_field
from tablesync.functions.times import is_time_field, as_timestamp_ntz
from tablesync.functions.windows import TimeWindow, WindowSeries
from tablesync.operators.mapping import Shape
from tablesync.operators.records import LoadedWindows, LoadMetrics
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import WindowedDestination
from tablesync.sources.base import Extract, WindowFilter, Table


def load_full(
    table: Table,
    destination: Destination,
    shape: Shape = Shape(),
    run_time: datetime | None = None,
) -> LoadMetrics:
    """Overwrite the destination with the full table. Existing data is preserved on failure."""
    df, get_metrics = _observe_load_metrics(
        table.extract(shape.sources), shape, run_time
    )
    destination.replace(df, before_switch=lambda staged: get_metrics().store_in(staged))
    return get_metrics()


def load_window(
    table: Table,
    column: str,
    window: TimeWindow,
    destination: WindowedDestination,
    shape: Shape = Shape(),
    run_time: datetime | None = None,
) -> LoadMetrics:
    """Load the rows whose ``column`` falls within ``window``, creating the destination if needed.

    The column does not have to be mapped. An empty window is valid and produces a readable
    directory. The window is added to the destination's load history once its rows are committed.
    """
    extract = table.extract(shape.sources, WindowFilter(column, window))
    return _write_window(extract, column, window, destination, shape, run_time)


def load_snapshot(
    table: Table,
    window: TimeWindow,
    destination: WindowedDestination,
    shape: Shape = Shape(),
    run_time: datetime | None = None,
) -> LoadMetrics:
    """Write a full table snapshot to the partition for the start of the triggering ``window``."""
    return _write_window(
        table.extract(shape.sources), None, window, destination, shape, run_time
    )


def build_load_metrics(df: DataFrame, time_column: str | None) -> list[Column]:
    """Return aggregate expressions for the row count and, if available, the time range."""
    agg_exprs = [expr("count(*) AS rows")]
    field = find_field(df.schema, time_column)
    if field and is_time_field(field):
        event_time = as_timestamp_ntz(df.schema, field.name)
        agg_exprs += [
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        ]
    return agg_exprs


def _write_window(
    extract: Extract,
    column: str | None,
    window: TimeWindow,
    destination: WindowedDestination,
    shape: Shape,
    run_time: datetime | None,
) -> LoadMetrics:
    df, get_metrics = _observe_load_metrics(
        extract, shape, run_time, column and shape.name_of(column)
    )
    destination.write_partition(window.start, df)
    LoadedWindows(
        WindowSeries(window, 1), column, shape.mapping, get_metrics()
    ).record_in(destination)
    return get_metrics()


def _observe_load_metrics(
    extract: Extract,
    shape: Shape,
    run_time: datetime | None,
    time_column: str | None = None,
) -> tuple[DataFrame, Callable[[], LoadMetrics]]:
    """Attach an observation that collects load metrics during the write, avoiding a second scan."""
    df = shape.apply(extract.rows)
    observation = Observation()

    @cache
    def get_metrics() -> LoadMetrics:
        return LoadMetrics(
            **observation.get, run_time=run_time, zero_dates=extract.zero_dates()
        )

    return df.observe(observation, *build_load_metrics(df, time_column)), get_metrics
