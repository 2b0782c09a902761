"""Base interfaces for sources and source tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Sequence
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, count, when
from pyspark.sql.types import StructType

from tablesync.functions.columns import quoted_col
from tablesync.functions.times import require_time_field, as_timestamp_ntz
from tablesync.functions.windows import TimeWindow


class WindowFilter(NamedTuple):
    """A filter matching rows whose ``column`` (case-insensitive) falls within ``window``."""

    column: str
    window: TimeWindow


class Measure(NamedTuple):
    """An aggregate: a row count, a non-null count, or the min or max of a time column.

    If ``window`` is set, only values within it are aggregated.
    """

    function: Literal["count", "min", "max"]
    column: str | None = None
    window: TimeWindow | None = None


class Extract(NamedTuple):
    """Extracted rows and a callback that returns the zero-date count once they are written."""

    rows: DataFrame
    zero_dates: Callable[[], int]


class Table(ABC):
    """A source table. Subclasses optimize full and windowed reads for their storage."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows."""

    @property
    def schema(self) -> StructType:
        return self.read().schema

    def read_window(self, column: str, window: TimeWindow) -> DataFrame:
        """Return the rows whose ``column`` (case-insensitive) falls within ``window``."""
        return self.read_any([WindowFilter(column, window)])

    def extract(
        self, columns: Sequence[str] | None, window_filter: WindowFilter | None = None
    ) -> Extract:
        """Extract rows, optionally filtered, for a load that needs ``columns`` (None for all)."""
        return Extract(
            self.read_window(*window_filter) if window_filter else self.read(),
            lambda: 0,
        )

    def read_any(self, filters: Sequence[WindowFilter]) -> DataFrame:
        """Return the rows matching any filter, without duplicating those that match several."""
        predicates = (
            window.selects(require_time_field(self.schema, column))
            for column, window in filters
        )
        return self._read_around(filters).where(reduce(or_, predicates))

    def read_modified(
        self, updated_column: str, inserted_column: str, window: TimeWindow
    ) -> DataFrame:
        """Return the rows whose update time, or insert time if that is null, is in ``window``."""
        updated_field = require_time_field(self.schema, updated_column)
        inserted_field = require_time_field(self.schema, inserted_column)
        df = self._read_around(
            [
                WindowFilter(updated_column, window),
                WindowFilter(inserted_column, window),
            ]
        )
        # Unlike a predicate on the coalesced time, this form can be pushed down to the scan.
        never_updated = quoted_col(updated_field.name).isNull()
        return df.where(
            window.selects(updated_field)
            | never_updated & window.selects(inserted_field)
        )

    def read_first(
        self, order_by: str, limit: int, window_filter: WindowFilter | None = None
    ) -> DataFrame:
        """Return the first ``limit`` rows sorted by ``order_by`` ascending, nulls first."""
        return (
            self.extract(None, window_filter)
            .rows.orderBy(quoted_col(order_by))
            .limit(limit)
        )

    def measure(self, measures: Sequence[Measure]) -> DataFrame:
        """Return a single row with one column per measure; times are ``timestamp_ntz``."""
        return self.read().agg(*map(self._aggregate, measures))

    def scan_for(self, column: str) -> Hashable | None:
        """Return a shared scan key for windows on ``column``, or None if sharing would not help."""
        return None

    def _read_around(self, filters: Sequence[WindowFilter]) -> DataFrame:
        """Return a superset of the matching rows, pruning others where it is cheap to do so."""
        return self.read()

    def _aggregate(self, measure: Measure) -> Column:
        function, column, window = measure
        if function == "count" and window is None:
            return count(quoted_col(column) if column else "*")
        event_time = as_timestamp_ntz(self.schema, column)
        agg_input = (
            when(window.contains(event_time), event_time) if window else event_time
        )
        return call_function(function, agg_input)


class FrameTable(Table):
    """A source table backed by a DataFrame."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def read(self) -> DataFrame:
        return self._rows


class Source(ABC):
    """A catalog of the tables that control rows can reference."""

    @abstractmethod
    def find(self, table_name: str, schema_name: str | None = None) -> Table | None:
        """Look up a table by exact name, returning None if it does not exist.

        An unreachable source raises instead, either here or when the table is read. The
        distinction matters: a load of an unknown table is invalid, whereas a load of an
        unreachable table has failed and is retried on the next run.
        """
