"""Retention of old versions that a long-running job wrote and later replaced."""

from collections.abc import Iterable

from tablesync.errors import TableSyncError
from tablesync.storage import StoragePath


class RetentionPolicy:
    """Retains data replaced by the last ``keep`` changes and deletes this job's older versions.

    A directory is deleted only if this instance recorded it as written and later as replaced, with
    the same data files. Data from an earlier process or another writer remains as a leftover.
    """

    def __init__(self, keep: int):
        if keep < 1:
            raise TableSyncError(
                "keep at least one earlier copy, so that a change can be undone"
            )
        self._keep = keep
        self._written: set[tuple[int, str]] = set()
        self._own: set[StoragePath] = set()
        self._retired: list[list[StoragePath]] = []

    def note_written(self, paths: Iterable[StoragePath]) -> None:
        """Record the fingerprints of newly written directories and their partitions."""
        for path in paths:
            self._written.update(
                filter(None, map(_fingerprint_folder, [path, *path.find("*=*")]))
            )

    def note_retired(self, paths: list[StoragePath]) -> None:
        """Record the directories replaced by one change and expire versions beyond the limit."""
        fingerprints = {path: fp for path in paths if (fp := _fingerprint_folder(path))}
        self._own.update(
            path for path, fp in fingerprints.items() if fp in self._written
        )
        # A restored version no longer counts toward the retention limit.
        history = [
            dirs
            for dirs in [*self._retired, list(fingerprints)]
            if dirs and dirs[0].exists()
        ]
        expired, self._retired = history[: -self._keep], history[-self._keep :]
        for path in self._own.intersection(path for dirs in expired for path in dirs):
            path.delete()
            self._own.remove(path)


def _fingerprint_folder(path: StoragePath) -> tuple[int, str] | None:
    """Identify a directory by its size in bytes and the unique name of one of its data files."""
    file_name = path.first_name("*.parquet") or path.first_name("*=*/*.parquet")
    return file_name and (path.size(), file_name)
