"""Reconcile loaded destination data against the current source data."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from tablesync.audits.checksums import EMPTY_CHECKSUM, collect_checksums
from tablesync.errors import TableSyncError
from tablesync.functions.columns import quoted, make_unique_name, with_new_column
from tablesync.functions.times import timestamp
from tablesync.operators.backfill import assign_windows
from tablesync.plans.loads import Load
from tablesync.runs.runner import Runner
from tablesync.session import map_concurrently, create_small_df
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import WindowedDestination

_VERIFICATION_SCHEMA = """
    id bigint, window_start timestamp_ntz, source_rows bigint, landed_rows bigint, identical boolean
"""

# Window start times. A full copy is treated as a single window whose start is None.
WindowStarts = list[datetime | None]


def verify_loads(runner: Runner, since: datetime = datetime.min) -> DataFrame:
    """Check whether each full copy and each recorded window from ``since`` onward is up to date.

    Returns the load's ``id``, the ``window_start`` (null for a full copy), ``source_rows``,
    ``landed_rows`` and whether reloading with the recorded bounds and mapping would produce
    ``identical`` rows. Both sides are aggregated to checksums as they are read, so no rows are
    shuffled and nothing is written.
    """
    if runner.options.gated:
        raise TableSyncError(
            "past snapshots cannot be compared with the present source"
        )

    def verify_load(load: Load) -> list[dict]:
        results = []
        for starts, expected_df in _iter_expected_extracts(runner, load, since):
            source_checksums = collect_checksums(expected_df, expected_df.columns[-1])
            dest_checksums = _compute_destination_checksums(
                runner.destination(load), starts, expected_df.columns
            )
            for start in starts:
                source = source_checksums.get(start, EMPTY_CHECKSUM)
                dest = dest_checksums.get(start, EMPTY_CHECKSUM)
                counts = {"source_rows": source.rows, "landed_rows": dest.rows}
                results.append(
                    {
                        "id": load.id,
                        "window_start": start,
                        **counts,
                        "identical": source == dest,
                    }
                )
        return results

    spark = runner.spark
    max_workers = runner.options.concurrent_loads
    results_by_load = map_concurrently(
        spark, verify_load, runner.runnable_loads(), max_workers
    )
    return create_small_df(
        spark,
        (row for results in results_by_load for row in results),
        _VERIFICATION_SCHEMA,
    )


def _iter_expected_extracts(
    runner: Runner, load: Load, since: datetime
) -> Iterator[tuple[WindowStarts, DataFrame]]:
    """Yield window starts and the rows a reload would write, with the start as the last column."""
    shape = runner.shape(load)
    if load.is_full:
        df = shape.apply(load.table.read())
        yield [None], df.withColumn(
            make_unique_name("start", df.columns), timestamp(None)
        )
        return
    start_column = runner.destination(load).column
    for entry in runner.past_windows(load, since):
        if shape.transform:
            recorded_shape = replace(shape, mapping=entry.mapping)
            for window in entry.windows:
                df = recorded_shape.apply(load.table.read_window(entry.column, window))
                yield [window.start], with_new_column(
                    df, start_column, timestamp(window.start)
                )
        else:
            starts = [window.start for window in entry.windows]
            df = load.table.read_window(entry.column, entry.windows.span)
            yield starts, assign_windows(
                df, entry.column, entry.windows, entry.mapping, start_column
            )


def _compute_destination_checksums(
    destination: Destination, starts: WindowStarts, columns: list[str]
) -> dict:
    """Return checksums keyed by window start, ignoring columns not loaded for these windows."""
    if not destination.exists():
        return {}
    start_column = columns[-1]
    if isinstance(destination, WindowedDestination):
        destination.require_own_layout()
        dest_df = destination.read_partitions(starts)
    else:
        dest_df = destination.read().withColumn(start_column, timestamp(None))
    return collect_checksums(
        dest_df.select(*(quoted(n) for n in dest_df.columns if n in columns)),
        start_column,
    )
