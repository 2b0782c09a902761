"""Share one scan across windowed loads that would otherwise each scan the same table."""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablesync.functions.columns import quoted
from tablesync.functions.windows import TimeWindow
from tablesync.session import materialized
from tablesync.sources.base import FrameTable, WindowFilter, Table


class ScanRequest(NamedTuple):
    """The table, window filter and ``columns`` (None for all) that a load will read."""

    table: Table
    selection: WindowFilter
    columns: Sequence[str] | None = None


class SharedScan(Table):
    """A table that serves multiple scan requests from one lazily materialized extract."""

    def __init__(self, requests: Sequence[ScanRequest]):
        self._table = requests[0].table
        self._demands = requests
        self._extract: Table | None = None
        self._scratch, self._lock = ExitStack(), Lock()

    def read(self) -> DataFrame:
        return self._table.read()

    def read_window(self, column: str, window: TimeWindow) -> DataFrame:
        if not any(
            _covers(request.selection, column, window) for request in self._demands
        ):
            return self._table.read_window(column, window)
        with self._lock:
            if self._extract is None:
                materialized_df = self._scratch.enter_context(
                    materialized(self._wanted())
                )
                self._extract = FrameTable(materialized_df)
        return self._extract.read_window(column, window)

    def close(self) -> None:
        self._scratch.close()

    def _wanted(self) -> DataFrame:
        df = self._table.read_any([request.selection for request in self._demands])
        required_columns = {
            name.lower()
            for request in self._demands
            for name in (request.selection.column, *(request.columns or df.columns))
        }
        return df.select(
            *(quoted(name) for name in df.columns if name.lower() in required_columns)
        )


@contextmanager
def shared_scans[Key: Hashable](
    requests: Mapping[Key, ScanRequest],
) -> Iterator[dict[Key, Table]]:
    """Yield replacement tables by request key, omitting requests that cannot share a scan."""
    keys_by_scan = defaultdict(list)
    for key, request in requests.items():
        keys_by_scan[request.table.scan_for(request.selection.column)].append(key)
    with ExitStack() as stack:
        tables = {}
        for scan_key, keys in keys_by_scan.items():
            if scan_key is not None and len(keys) > 1:
                shared_scan = stack.enter_context(
                    closing(SharedScan([requests[key] for key in keys]))
                )
                tables |= dict.fromkeys(keys, shared_scan)
        yield tables


def _covers(window_filter: WindowFilter, column: str, window: TimeWindow) -> bool:
    outer = window_filter.window
    return (
        window_filter.column == column
        and outer.start <= window.start
        and window.last <= outer.last
    )
