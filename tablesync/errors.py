"""Exceptions raised by tablesync."""

from collections.abc import Sequence


class TableSyncError(Exception):
    """Base class for all tablesync exceptions."""


class MappingError(TableSyncError):
    """A column mapping or window column is incompatible with the source table."""


class SchemaMismatch(TableSyncError):
    """The incoming columns or data types do not match the destination schema."""

    def __init__(self, path: str, columns: Sequence[str]):
        super().__init__(f"columns differ from those of {path}: {', '.join(columns)}")
        self.columns = list(columns)


class LayoutConflict(TableSyncError):
    """A write would mix partitioned and unpartitioned data in one destination."""


class SwitchUnfinished(TableSyncError):
    """A reader timed out waiting for a destination's new data to be swapped in."""


class LoadHistoryConflict(TableSyncError):
    """An operation on past windows conflicts with their recorded load history."""


class VerificationFailed(TableSyncError):
    """Rewritten data failed verification and was not published."""


class ConcurrentUpdate(TableSyncError):
    """Another writer modified the control state between a read and the update based on it."""


class TooManyRows(TableSyncError):
    """A table that must be small, such as a configuration table, exceeds the row limit."""
