"""The main job: run every configured load, then advance the windows."""

import logging
import time
from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablesync.errors import LoadHistoryConflict, TableSyncError
from tablesync.functions.columns import make_unique_name
from tablesync.functions.times import DAY
from tablesync.functions.windows import TimeWindow, WindowSeries
from tablesync.operators.backfill import backfill
from tablesync.operators.loads import load_full, load_snapshot, load_window
from tablesync.operators.mapping import Shape, Transform
from tablesync.operators.records import (
    LoadedWindows,
    LoadMetrics,
    get_windows_for_run,
    get_loaded_windows,
)
from tablesync.plans.configuration import Configuration
from tablesync.plans.loads import Load, plan_loads
from tablesync.runs.layout import UNSAFE_DESTINATION, OutputLayout
from tablesync.runs.report import LoadsFailed, LoadOutcome, RunReport, Status
from tablesync.runs.state import ControlHistory, ControlStore
from tablesync.session import CONCURRENT_JOBS, started_concurrently
from tablesync.sinks.destination import Destination
from tablesync.sinks.flat_windows import FlatWindowedDestination
from tablesync.sinks.partitioned import WindowedDestination
from tablesync.sources.base import WindowFilter, Source
from tablesync.sources.shared import ScanRequest, shared_scans

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Options that control how a run executes its loads.

    Attributes:
        gated: Make an incremental load copy its whole table if the table's update time falls
            within the window, instead of filtering rows by the window.
        full_loads: Also run full loads; otherwise they are skipped.
        only: IDs of the loads to run, or None for all. Other loads are skipped.
        step: Interval by which a window advances after it is loaded.
        closed_windows: Make the window end inclusive. If false, adjacent windows do not overlap.
        ended_only: Defer windows that have not ended by the run time.
        advance_all: Advance windows using ``ControlStore.advance_all``.
        allow_switch: Allow an incremental load to append to a destination holding a full copy.
        allow_column_changes: Allow a window to add or omit destination columns.
        transforms: Cleanup transforms applied after column mapping, keyed by load ID.
        gather_files: Shuffle the rows of each load into well-sized files; see ``Shape``.
        rows_per_file: Maximum number of rows per output file.
        plain_folders: Store all windows of a load in one flat directory, with no partition column.
        label: Name of the partition column that otherwise holds each row's window start.
            Underscores are added if it collides with one of the load's output columns.
        other_roots: Directories besides the output root that may contain destinations.
        share_scans: Share one extract between window loads that read the same file-based table.
        concurrent_loads: Maximum number of loads to run concurrently.
    """

    gated: bool = False
    full_loads: bool = True
    only: Collection[int] | None = None
    step: timedelta = DAY
    closed_windows: bool = True
    ended_only: bool = False
    advance_all: bool = False
    allow_switch: bool = False
    allow_column_changes: bool = False
    transforms: Mapping[int, Transform] = field(default_factory=dict)
    gather_files: bool = False
    rows_per_file: int | None = None
    plain_folders: bool = False
    label: str = WindowedDestination.LABEL
    other_roots: Sequence[str] = ()
    share_scans: bool = True
    concurrent_loads: int = CONCURRENT_JOBS

    def __post_init__(self) -> None:
        if self.step <= timedelta(0):
            raise TableSyncError("windows have to move forward")
        if not self.label.isidentifier() or self.label.startswith("_"):
            raise TableSyncError(
                "the label has to be a plain name that starts with a letter"
            )

    def include(self, load: Load) -> bool:
        """Return whether the load is included in the run."""
        is_selected = self.only is None or load.id in self.only
        return is_selected and (
            load.is_incremental or (load.is_full and self.full_loads)
        )


class Runner:
    """Loads source tables into Parquet destinations under an output root.

    ``control`` is a ``ControlStore``, or a control table that initializes the runner's state under
    the output root and is ignored once that state exists. See ``Configuration`` for the other
    configuration arguments.

    Each load writes its data to a location that a retry overwrites, and only then advances its
    window. An interrupted run can therefore be retried idempotently with the same run time:
    completed loads are not repeated, and no window is duplicated or skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output_root: str,
        control: ControlStore | DataFrame | None = None,
        field_map: DataFrame | None = None,
        connections: DataFrame | None = None,
        connection_id: int = 1,
        options: RunOptions = RunOptions(),
    ):
        self.spark = spark
        self._source = source
        self._layout = OutputLayout(output_root, options.other_roots)
        self._settings = (field_map, connections, connection_id)
        self.options = options
        self.reports = Destination(spark, self._layout.reports)
        if isinstance(control, ControlStore):
            self.control = control
        else:
            self.control = ControlHistory(spark, self._layout.control)
            if control is not None:
                self.control.initialize(control)

    def run(self, run_time: datetime) -> RunReport:
        """Refresh every full copy and load the next window of every incremental load.

        Raises:
            LoadsFailed: At the end of the run, if any loads failed. Their destinations and
                windows are unchanged, so the next run resumes from the same position.
        """

        def get_scan_range(load: Load) -> TimeWindow | None:
            skip_scan = (
                self._has_to_wait(load, run_time) or load.executed_at == run_time
            )
            return None if skip_scan or self.options.gated else load.window

        return self._run_each(
            lambda load: self._load_once(load, run_time), get_scan_range, run_time
        )

    def catch_up(self, until: datetime, run_time: datetime) -> RunReport:
        """Backfill all windows that end at or before ``until``, with at most one scan per load."""
        if self.options.gated or self.options.advance_all:
            raise TableSyncError(
                "only loads that select rows by their own window can catch up"
            )

        def get_due_windows(load: Load) -> WindowSeries:
            return WindowSeries.due(load.window, until, self.options.step)

        def run_load(load: Load) -> LoadOutcome:
            if load.is_full:
                return LoadOutcome(load, Status.SKIPPED)
            windows = get_due_windows(load)
            series = [(load.window_column, windows)] if windows.count else []
            outcome = self._load_series(load, series, run_time)
            return replace(outcome, passed=windows if windows.count else None)

        def get_scan_range(load: Load) -> TimeWindow | None:
            return get_due_windows(load).span if get_due_windows(load).count else None

        return self._run_each(run_load, get_scan_range, run_time)

    def reload(
        self, since: datetime, run_time: datetime, until: datetime = datetime.max
    ) -> RunReport:
        """Reload recorded windows to pick up late-arriving or updated rows.

        Windows starting at or after ``since`` and before ``until`` are reloaded with their original
        bounds. An evenly spaced series takes one scan, and the control state is not modified.
        """
        if self.options.gated:
            raise TableSyncError("a past snapshot cannot be loaded again")

        def run_load(load: Load) -> LoadOutcome:
            if load.is_full:
                return LoadOutcome(load, Status.SKIPPED)
            history = self.past_windows(load, since, until)
            return self._load_series(
                load, [(entry.column, entry.windows) for entry in history], run_time
            )

        def get_scan_range(load: Load) -> TimeWindow:
            next_window = load.window.shifted(
                min(until, load.window.start) - load.window.start
            )
            return replace(next_window, start=since)

        return self._run_each(run_load, get_scan_range, run_time)

    def runnable_loads(self) -> list[Load]:
        """Return the loads that are valid and would not be skipped."""
        loads, exclusions = self._plan()
        return [load for load in loads if not exclusions[load.id]]

    def past_windows(
        self, load: Load, since: datetime, until: datetime = datetime.max
    ) -> list[LoadedWindows]:
        """Return a load's recorded windows starting at or after ``since`` and before ``until``.

        Raises:
            LoadHistoryConflict: If this runner's settings conflict with how the latest window was
                loaded, or if the destination contains past windows missing from the load history.
        """
        destination = self.destination(load)
        history = get_loaded_windows(destination, since, until)
        recorded_starts = {
            window.start for entry in history for window in entry.windows
        }
        for start in sorted(
            set(destination.window_starts()) - recorded_starts, reverse=True
        ):
            if since <= start < min(until, load.window.start):
                raise LoadHistoryConflict(
                    f"the window from {start} of load {load.id} is not on record; "
                    "begin after it, or move the load back and catch up"
                )
        if history and (conflict := self._contradiction(load, history)):
            raise LoadHistoryConflict(f"load {load.id} was last carried out {conflict}")
        return history

    def shape(self, load: Load) -> Shape:
        """Return the column mapping, transform and file sizing settings for a load."""
        return Shape(
            load.mapping,
            self.options.transforms.get(load.id),
            self.options.gather_files,
        )

    def destination(self, load: Load) -> Destination:
        """Return a windowed destination for an incremental load, otherwise an unpartitioned one."""
        options = self.options
        path = self._layout.path(load.destination)
        destination_args = (
            self.spark,
            path,
            options.allow_column_changes,
            options.rows_per_file,
        )
        if not load.is_incremental:
            return Destination(*destination_args)
        destination_cls = (
            FlatWindowedDestination if options.plain_folders else WindowedDestination
        )
        return destination_cls(
            *destination_args,
            label=make_unique_name(options.label, load.delivered_columns),
        )

    def destinations(self, report: RunReport) -> dict[int, Destination]:
        """Return the destinations loaded by a run, keyed by load ID."""
        return {
            o.load.id: self.destination(o.load) for o in report.having(Status.LOADED)
        }

    def _run_each(
        self,
        run_load: Callable[[Load], LoadOutcome],
        get_scan_range: Callable[[Load], TimeWindow | None],
        run_time: datetime,
    ) -> RunReport:
        """Run all loads. ``get_scan_range`` returns the time range a window load will read."""
        log.info("run of %s begins", run_time.isoformat())
        loads, exclusions = self._plan()
        scan_requests = self._demands(
            [load for load in loads if not exclusions[load.id]], get_scan_range
        )

        def recover_and_run(load: Load) -> LoadOutcome:
            self.destination(load).recover()
            lookup = replace(
                load.lookup, table=shared_tables.get(load.id, load.lookup.table)
            )
            return replace(run_load(replace(load, lookup=lookup)), load=load)

        def attempt_load(load: Load) -> LoadOutcome:
            return exclusions[load.id] or _try_run_load(recover_and_run, load)

        max_workers = self.options.concurrent_loads
        with (
            shared_scans(scan_requests) as shared_tables,
            started_concurrently(
                self.spark, attempt_load, loads, max_workers
            ) as futures,
        ):
            incremental_futures = [
                future for load, future in zip(loads, futures) if load.is_incremental
            ]
            for outcomes in _iter_completed_in_order(incremental_futures):
                self._advance(outcomes, run_time)
            report = RunReport(run_time, [future.result() for future in futures])
        self.reports.append(report.to_frame(self.spark).coalesce(1))
        if report.having(Status.FAILED):
            raise LoadsFailed(report)
        return report

    def _demands(
        self, loads: Sequence[Load], get_scan_range: Callable[[Load], TimeWindow | None]
    ) -> dict[int, ScanRequest]:
        return {
            load.id: ScanRequest(
                load.table,
                WindowFilter(load.window_column, scan_range),
                self.shape(load).sources,
            )
            for load in (loads if self.options.share_scans else ())
            if load.selects_by_window
            and load.lookup.table
            and (scan_range := get_scan_range(load))
        }

    def _plan(self) -> tuple[list[Load], dict[int, LoadOutcome | None]]:
        """Return all loads and their skipped or invalid outcomes by load ID (None if runnable)."""
        configuration = Configuration(self.control.read(), *self._settings)
        loads = plan_loads(configuration, self._source, self.options.closed_windows)
        unsafe_destinations = self._layout.unsafe(
            {load.destination for load in loads} - {None}
        )
        return loads, {
            load.id: self._refusal(load, unsafe_destinations) for load in loads
        }

    def _refusal(self, load: Load, unsafe_destinations: set[str]) -> LoadOutcome | None:
        if not self.options.include(load):
            return LoadOutcome(load, Status.SKIPPED)
        problems = load.problems(self.options.gated)
        if load.destination in unsafe_destinations:
            problems.append(UNSAFE_DESTINATION)
        if not problems:
            return None
        log.warning(
            "load %s of %s is invalid: %s",
            load.id,
            load.table_name,
            ", ".join(problems),
        )
        return LoadOutcome(load, Status.INVALID, problem=", ".join(problems))

    def _load_once(self, load: Load, run_time: datetime) -> LoadOutcome:
        if previous_outcome := self._finished_earlier(load, run_time):
            return previous_outcome
        shape = self.shape(load)
        if load.is_full:
            metrics = load_full(load.table, self.destination(load), shape, run_time)
            return LoadOutcome(load, Status.LOADED, receipt=metrics)
        window = load.window
        if self._has_to_wait(load, run_time):
            return LoadOutcome(load, Status.WAITING, window)
        table = load.table
        destination = self._windows(load)
        if self.options.gated:
            metrics = load_snapshot(table, window, destination, shape, run_time)
        else:
            metrics = load_window(
                table, load.window_column, window, destination, shape, run_time
            )
        completed_windows = WindowSeries(window, 1, self.options.step)
        return LoadOutcome(
            load, Status.LOADED, window, metrics, passed=completed_windows
        )

    def _has_to_wait(self, load: Load, run_time: datetime) -> bool:
        if self.options.gated and not load.gate_open:
            return True
        return self.options.ended_only and load.window.end > run_time

    def _load_series(
        self, load: Load, series: Sequence[tuple[str, WindowSeries]], run_time: datetime
    ) -> LoadOutcome:
        """Backfill each window series using its own window column."""
        if not series:
            return LoadOutcome(load, Status.WAITING, load.window)
        backfill_args = (self._windows(load), self.shape(load), run_time)
        metrics = [
            backfill(load.table, column, windows, *backfill_args)
            for column, windows in series
        ]
        (_, first), (_, last) = series[0], series[-1]
        span = replace(last.span, start=first.span.start)
        return LoadOutcome(load, Status.LOADED, span, sum(metrics, LoadMetrics(0)))

    def _contradiction(
        self, load: Load, history: Sequence[LoadedWindows]
    ) -> str | None:
        latest = history[-1]
        if any(entry.column is None for entry in history):
            return "as a gated copy of the whole table"
        if latest.windows.first.closed != self.options.closed_windows:
            return f"with {'closed' if latest.windows.first.closed else 'half-open'} windows"
        if latest.mapping != load.mapping and not self.options.allow_column_changes:
            return "with another column mapping"
        return None

    def _finished_earlier(self, load: Load, run_time: datetime) -> LoadOutcome | None:
        """Return the outcome if stored metrics show an earlier attempt of this run completed the load."""
        if load.is_full:
            metrics = LoadMetrics.stored_in(self.destination(load))
            is_done = metrics is not None and metrics.run_time == run_time
            return (
                LoadOutcome(load, Status.LOADED, receipt=metrics) if is_done else None
            )
        if load.executed_at != run_time or load.window is None:
            return None
        entry = get_windows_for_run(self.destination(load), run_time)
        if entry is None or entry.windows.first.start >= load.window.start:
            return None
        return LoadOutcome(load, Status.LOADED, entry.windows.span, entry.receipt)

    def _advance(self, outcomes: Sequence[LoadOutcome], run_time: datetime) -> None:
        completed_windows = {
            outcome.load.id: outcome.passed for outcome in outcomes if outcome.passed
        }
        if not completed_windows:
            return
        if self.options.advance_all:
            self.control.advance_all(
                col("id").isin(*completed_windows), run_time, self.options.step
            )
        else:
            self.control.advance(completed_windows, run_time)

    def _windows(self, load: Load) -> WindowedDestination:
        destination = self.destination(load)
        if self.options.allow_switch:
            destination.take_over_full_copy()
        return destination


def _try_run_load(run_load: Callable[[Load], LoadOutcome], load: Load) -> LoadOutcome:
    """Run a load, converting exceptions to a ``FAILED`` outcome so that other loads can continue."""
    start_time = time.monotonic()
    try:
        outcome = run_load(load)
    except Exception as error:
        log.exception("load %s of %s failed", load.id, load.table_name)
        error_message = " ".join(f"{type(error).__name__}: {error}".splitlines()[:2])
        window = load.window if load.is_incremental else None
        return LoadOutcome(load, Status.FAILED, window, problem=error_message)
    if outcome.receipt and outcome.receipt.zero_dates:
        log.warning(
            "load %s turned %d zero dates into null",
            load.id,
            outcome.receipt.zero_dates,
        )
    elapsed = time.monotonic() - start_time
    log.info(
        "load %s of %s: %s after %.1f s",
        load.id,
        load.table_name,
        outcome.status,
        elapsed,
    )
    return outcome


def _iter_completed_in_order(futures: Sequence[Future]) -> Iterator[list[LoadOutcome]]:
    """Yield outcomes in order, batching those that are ready so they can share a state update."""
    pending = deque(futures)
    while pending:
        batch = [pending.popleft().result()]
        while pending and pending[0].done():
            batch.append(pending.popleft().result())
        yield batch
