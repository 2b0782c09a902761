"""Load windows stored in a flat directory, for readers that must see only the loaded columns."""

from collections.abc import Iterable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substring, to_timestamp_ntz, when
from pyspark.sql.types import StructType

from tablesync.errors import LayoutConflict
from tablesync.functions.times import timestamp
from tablesync.session import create_small_df
from tablesync.sinks.destination import (
    WINDOW_FILE_PREFIX,
    BeforeSwitchHook,
    Destination,
)
from tablesync.sinks.partitioned import WindowedDestination
from tablesync.sinks.switch import StagedChange
from tablesync.storage import VISIBLE_FILES_GLOB, StoragePath

_TAKEN_OVER = "taken_over"
_WINDOW_START_FORMAT = "yyyy-MM-dd'T'HH_mm_ss.SSSSSS"
_WINDOW_START_LENGTH = len(datetime.min.isoformat(timespec="microseconds"))


class FlatWindowedDestination(WindowedDestination):
    """A windowed destination that encodes windows in file names instead of partition directories.

    Plain Parquet readers see no window column; ``read`` derives it from the file name. Windows can
    still be replaced individually, at the cost of one rename per file. Files without the window
    prefix belong to the ``FULL_COPY`` partition.
    """

    def partitions(self) -> list[datetime]:
        return sorted({self._start_of(name) for name in self._folder().names()})

    def partition(self, value: datetime) -> Destination:
        raise LayoutConflict(
            f"the windows of {self.path} have no folders; use read_partitions"
        )

    def append(self, df: DataFrame) -> None:
        if not self.recover().exists():
            self.replace(df)
            return
        change, _ = self._stage_partitions(df)
        self._log.note_amendment()
        change.switch_children(self._renamed(change.staged.find(VISIBLE_FILES_GLOB)))

    def replace(
        self,
        df: DataFrame,
        before_switch: BeforeSwitchHook | None = None,
        arranged: bool = False,
    ) -> Any:
        change = self._begin_change()
        partitioned_dir = change.staged.parent / "by_folder"
        result = self._stage(df, partitioned_dir, before_switch, arranged)
        if partitioned_dir.count(VISIBLE_FILES_GLOB) == 0:
            # Not every reader supports the schema file, so write an empty data file.
            empty_df = create_small_df(self.spark, [], df.drop(self.column).schema)
            empty_df.write.parquet(
                (partitioned_dir / self._name_of(self.FULL_COPY)).uri
            )
        for name, file in self._renamed(
            partitioned_dir.find(VISIBLE_FILES_GLOB)
        ).items():
            file.move_to(change.staged / name)
        self._at(partitioned_dir).copy_notes_to(self._at(change.staged))
        change.switch_whole()
        return result

    def earlier_copies(self) -> list[Destination]:
        versions = super().earlier_copies()
        return [
            type(self)(self.spark, version.path, label=self.column)
            for version in versions
        ]

    def holds_plain_files(self) -> bool:
        root = self._folder()
        has_non_window_files = root.count(VISIBLE_FILES_GLOB) > root.count(
            f"{WINDOW_FILE_PREFIX}*"
        )
        return has_non_window_files and not self.read_note(_TAKEN_OVER)

    def adopt_plain_files(self, value: datetime) -> None:
        if self.recover()._folder().count("*=*"):
            raise LayoutConflict(f"{self.path} is already divided into folders")
        self.write_note(_TAKEN_OVER, True)

    def _at(self, root: StoragePath) -> WindowedDestination:
        return WindowedDestination(self.spark, root, label=self.column)

    def _publish(
        self, change: StagedChange, staged: list[StoragePath], clear: Iterable = ()
    ) -> None:
        self._log.note_amendment()
        replaced_windows = {
            *clear,
            *(self._value_of(window_dir.name) for window_dir in staged),
        }
        change.switch_children(
            self._renamed(staged), self._stored_names(replaced_windows)
        )

    def _read_paths(
        self, paths: list[StoragePath], file_schema: StructType | None = None
    ) -> DataFrame:
        schema = self.file_schema() if file_schema is None else file_schema
        df = self.spark.read.schema(schema).parquet(*(path.pattern for path in paths))
        name = df.metadataColumn("_metadata")["file_name"]
        start_str = substring(name, len(WINDOW_FILE_PREFIX) + 1, _WINDOW_START_LENGTH)
        start = to_timestamp_ntz(start_str, lit(_WINDOW_START_FORMAT))
        label = when(name.startswith(WINDOW_FILE_PREFIX), start).otherwise(
            timestamp(self.FULL_COPY)
        )
        return df.withColumn(self.column, label)

    def _stage_schema_file(self, schema: StructType, staging_dir: StoragePath) -> None:
        file_schema = StructType(
            [field for field in schema if field.name != self.column]
        )
        super()._stage_schema_file(file_schema, staging_dir)

    def _stored_names(self, values: Iterable) -> set[str]:
        root, starts = self._folder(), set(values)
        patterns = (
            [VISIBLE_FILES_GLOB]
            if self.FULL_COPY in starts
            else [f"{_window_file_prefix(s)}*" for s in starts]
        )
        names = (name for pattern in patterns for name in root.names(pattern))
        return {name for name in names if self._start_of(name) in starts}

    def _renamed(self, staged: list[StoragePath]) -> dict[str, StoragePath]:
        """Return the files in the staged window directories, keyed by their flat-layout names."""
        return {
            _window_file_prefix(self._value_of(window_dir.name)) + file.name: file
            for window_dir in staged
            for file in window_dir.find(VISIBLE_FILES_GLOB)
        }

    def _start_of(self, file_name: str) -> datetime:
        if not file_name.startswith(WINDOW_FILE_PREFIX):
            return self.FULL_COPY
        start_str = file_name.removeprefix(WINDOW_FILE_PREFIX)[:_WINDOW_START_LENGTH]
        return datetime.fromisoformat(start_str.replace("_", ":"))


def _window_file_prefix(start: datetime) -> str:
    return f"{WINDOW_FILE_PREFIX}{start.isoformat(timespec='microseconds').replace(':', '_')}-"
