"""Load metadata stored with the data: metrics for full loads and a journal of loaded windows."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import datetime

from tablesync.functions.times import MICROSECOND
from tablesync.functions.windows import TimeWindow, WindowSeries
from tablesync.operators.mapping import ColumnMapping
from tablesync.sinks.destination import Destination

_METRICS_METADATA_KEY = "receipt"
_METRICS_TIME_FIELDS = ("first_time", "last_time", "run_time")
_WINDOW_JOURNAL = "windows"


@dataclass(frozen=True)
class LoadMetrics:
    """The written row count, window column range and run time of a load.

    ``zero_dates`` counts the 0000-00-00 values in the source database that were loaded as null.
    """

    rows: int
    first_time: datetime | None = None
    last_time: datetime | None = None
    run_time: datetime | None = None
    zero_dates: int = 0

    @classmethod
    def stored_in(cls, destination: Destination) -> LoadMetrics | None:
        """Read the metrics stored with a full load, if any."""
        metadata = destination.read_note(_METRICS_METADATA_KEY)
        return metadata and cls.from_json(metadata)

    @classmethod
    def from_json(cls, metadata: dict) -> LoadMetrics:
        times = {
            name: datetime.fromisoformat(metadata[name])
            for name in _METRICS_TIME_FIELDS
            if metadata[name]
        }
        return cls(**metadata | times)

    def store_in(self, destination: Destination) -> None:
        destination.write_note(_METRICS_METADATA_KEY, self.to_json())

    def to_json(self) -> dict:
        values = asdict(self)
        return values | {
            name: values[name] and str(values[name]) for name in _METRICS_TIME_FIELDS
        }

    def __add__(self, other: LoadMetrics) -> LoadMetrics:
        bounds = (self.first_time, self.last_time, other.first_time, other.last_time)
        times = [time for time in bounds if time]
        return LoadMetrics(
            self.rows + other.rows,
            min(times, default=None),
            max(times, default=None),
            other.run_time,
            self.zero_dates + other.zero_dates,
        )


@dataclass(frozen=True)
class LoadedWindows:
    """A series of loaded windows, including empty ones, with its window column and column mapping.

    If ``column`` is None, the windows only label full-table snapshots.
    """

    windows: WindowSeries
    column: str | None
    mapping: ColumnMapping
    receipt: LoadMetrics | None = None

    def record_in(self, destination: Destination) -> None:
        """Append the series to the destination's journal in one write, regardless of its length."""
        first_window = self.windows.first
        entry = {
            "start": str(first_window.start),
            "end": str(first_window.end),
            "closed": first_window.closed,
            "count": self.windows.count,
            "step_us": self.windows.step // MICROSECOND,
            "column": self.column,
            "mapping": list(self.mapping),
            "receipt": self.receipt.to_json(),
        }
        destination.add_entry(_WINDOW_JOURNAL, entry)


def get_windows_for_run(
    destination: Destination, run_time: datetime
) -> LoadedWindows | None:
    """Return a run's latest entry in the destination's journal, including its metrics."""
    entries = map(_parse_journal_entry, reversed(destination.entries(_WINDOW_JOURNAL)))
    return next(
        (entry for entry in entries if entry.receipt.run_time == run_time), None
    )


def get_loaded_windows(
    destination: Destination,
    since: datetime = datetime.min,
    until: datetime = datetime.max,
) -> list[LoadedWindows]:
    """Return the latest load of each window starting in ``[since, until)``, merged into series."""
    latest_by_start = {
        window.start: LoadedWindows(
            WindowSeries(window, 1), entry.column, entry.mapping
        )
        for entry in map(_parse_journal_entry, destination.entries(_WINDOW_JOURNAL))
        for window in entry.windows
        if since <= window.start < until
    }
    merged = []
    for _, current in sorted(latest_by_start.items()):
        if merged and (extended := _try_extend_series(merged[-1], current)):
            merged[-1] = extended
        else:
            merged.append(current)
    return merged


def _try_extend_series(
    previous: LoadedWindows, current: LoadedWindows
) -> LoadedWindows | None:
    """Extend ``previous`` with the single window in ``current``, or return None if incompatible."""
    series = previous.windows
    window = current.windows.first
    step = series.step if series.count > 1 else window.start - series.first.start
    has_same_config = (current.column, current.mapping) == (
        previous.column,
        previous.mapping,
    )
    if not has_same_config or window != series.first.shifted(step * series.count):
        return None
    return replace(previous, windows=WindowSeries(series.first, series.count + 1, step))


def _parse_journal_entry(entry: dict) -> LoadedWindows:
    start, end = (datetime.fromisoformat(entry[bound]) for bound in ("start", "end"))
    first_window = TimeWindow(start, end, entry["closed"])
    return LoadedWindows(
        WindowSeries(first_window, entry["count"], entry["step_us"] * MICROSECOND),
        entry["column"],
        tuple(map(tuple, entry["mapping"])),
        LoadMetrics.from_json(entry["receipt"]),
    )
