"""Rename-based commit protocol that swaps staged data into a destination.

Spark's overwrite mode deletes before it writes, so a failed job leaves nothing to read. Here, new
data is fully staged before it is renamed into place, and the replaced data is retained:

    lake/accounts                               the destination
    lake/_changes/accounts/<change>/staged      new data, until the swap
    lake/_changes/accounts/<change>/previous    the previous version, after a full overwrite
    lake/_changes/accounts/<change>/parts       the old partitions, after a partial overwrite

A swap that takes multiple renames is first recorded in a manifest. Readers wait for it to finish
and never rename anything. If the writer is interrupted, the next writer completes the swap.
"""

import time
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from tablesync.errors import SwitchUnfinished
from tablesync.sinks.retention import RetentionPolicy
from tablesync.storage import StoragePath

CHANGES_FOLDER = "_changes"

# Timeout and polling interval for readers waiting for a swap to finish.
PATIENCE_SECONDS = 60
POLL_SECONDS = 0.2

_PREVIOUS = "previous"
_AMENDED = "amended.json"
_UNFINISHED = "_unfinished.json"
_TIME_FORMAT = "%Y%m%dT%H%M%S%f"

Move = tuple[StoragePath, StoragePath]


class LeftoverFolder(NamedTuple):
    """The directory left by one change, containing replaced or unpublished data."""

    path: str
    begun_at: datetime
    size: int


class StagedChange:
    """A change to ``live_dir`` whose staged and replaced data are stored in ``change_dir``."""

    def __init__(
        self,
        live_dir: StoragePath,
        change_dir: StoragePath,
        retention: RetentionPolicy | None,
    ):
        self.staged = change_dir / "staged"
        self._retention = retention
        self._live = live_dir
        self._home = change_dir

    def switch_whole(self, source_dir: StoragePath | None = None) -> None:
        """Replace the live directory with ``source_dir``, or the staging directory by default."""
        backup_moves = (
            [(self._live, self._home / _PREVIOUS)] if self._live.exists() else []
        )
        with self._expiring([] if source_dir else [self.staged], backup_moves):
            self._carry_out([*backup_moves, (source_dir or self.staged, self._live)])

    def switch_children(
        self,
        incoming: Mapping[str, StoragePath],
        removed: Collection[str] = (),
        one_by_one: bool = False,
    ) -> None:
        """Move ``incoming`` paths into the live directory by name and move ``removed`` ones out.

        All old entries are moved out before any new one is moved in, so a row that changes
        partition is never read twice. If rows cannot move, entries may be swapped ``one_by_one``.
        """
        existing = [
            name
            for name in sorted({*incoming, *removed})
            if (self._live / name).exists()
        ]
        backup_moves = [
            (self._live / name, self._home / "parts" / name) for name in existing
        ]
        moves = [
            *backup_moves,
            *((source, self._live / name) for name, source in incoming.items()),
        ]
        with self._expiring(incoming.values(), backup_moves):
            self._carry_out(
                sorted(moves, key=lambda move: move[1].name) if one_by_one else moves
            )

    def nest(self, name: str, staying: Collection[str] = ()) -> None:
        """Move the live directory's contents, except ``staying``, into subdirectory ``name``."""
        nested_dir = self.staged / name
        self.staged.create()
        restore_moves = [
            (nested_dir / file_name, self.staged / file_name) for file_name in staying
        ]
        self._carry_out(
            [(self._live, nested_dir), *restore_moves, (self.staged, self._live)]
        )

    @contextmanager
    def _expiring(
        self, written: Iterable[StoragePath], backup_moves: list[Move]
    ) -> Iterator[None]:
        if self._retention:
            self._retention.note_written(written)
        yield
        if self._retention:
            self._retention.note_retired(
                [backup_path for _, backup_path in backup_moves]
            )

    def _carry_out(self, moves: Sequence[Move]) -> None:
        """Run the renames in order. The source of the last move must exist from the start."""
        manifest = self._home / "moves.json"
        marker = self._home.parent / _UNFINISHED
        if len(moves) > 1:
            manifest.write_json(
                {
                    "note": manifest.uri,
                    "moves": [(src.uri, dst.uri) for src, dst in moves],
                }
            )
            moves = [(manifest, marker), *moves, (marker, manifest)]
        for source, target in moves:
            source.move_to(target)


class ChangeLog:
    """The history of changes to ``live_dir``."""

    def __init__(self, live_dir: StoragePath):
        self._live = live_dir
        self._folder = live_dir.parent / CHANGES_FOLDER / live_dir.name
        self._marker = self._folder / _UNFINISHED

    def begin(self, retention: RetentionPolicy | None = None) -> StagedChange:
        change_id = f"{datetime.now(UTC):{_TIME_FORMAT}}-{uuid.uuid4().hex[:8]}"
        return StagedChange(self._live, self._folder / change_id, retention)

    def previous_contents(self) -> list[StoragePath]:
        """List the retained versions replaced by full overwrites, oldest first."""
        return self._folder.find(f"*/{_PREVIOUS}")

    def note_amendment(self) -> None:
        """Record that the live data has been modified since the last full overwrite."""
        versions = self.previous_contents()
        if versions and not self.was_amended(versions[-1]):
            (versions[-1].parent / _AMENDED).write_json(True)

    def was_amended(self, previous_dir: StoragePath) -> bool:
        """Tell whether what replaced some earlier content was changed in part afterwards."""
        return (previous_dir.parent / _AMENDED).exists()

    def leftovers(self) -> list[LeftoverFolder]:
        """List all change directories, oldest first, or none while a swap is unfinished."""
        if self._marker.exists():
            return []
        paths = (self._folder / name for name in self._folder.names())
        return [
            LeftoverFolder(path.uri, _parse_start_time(path), path.size())
            for path in paths
        ]

    def await_switch(self) -> None:
        """Block a reader until no swap is in progress; raise ``SwitchUnfinished`` on timeout."""
        deadline = time.monotonic() + PATIENCE_SECONDS
        while self._marker.exists():
            if time.monotonic() >= deadline:
                raise SwitchUnfinished(
                    f"{self._live.uri} is being switched, or needs recover()"
                )
            time.sleep(POLL_SECONDS)

    def recover(self) -> None:
        """Complete the previous writer's interrupted swap. The caller must be the only writer."""
        marker = self._marker
        manifest = self._marker.read_json()
        if manifest is None:
            return
        moves = [(marker.at(src), marker.at(dst)) for src, dst in manifest["moves"]]
        last_source, _ = moves[-1]
        for source, target in moves if last_source.exists() else []:
            if source.exists() and not target.exists():
                source.move_to(target)
        marker.move_to(marker.at(manifest["note"]))


def _parse_start_time(change_dir: StoragePath) -> datetime:
    return datetime.strptime(change_dir.name.partition("-")[0], _TIME_FORMAT)
