"""A Parquet destination: a plain directory that any engine can read.

A directory supports one writer at a time. Updating rows in an unpartitioned destination swaps the
entire directory, regardless of size; to rewrite less, use a layout from ``sinks.partitioned``.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Collection
from typing import Any, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablesync.errors import LayoutConflict, SchemaMismatch, TableSyncError
from tablesync.functions.columns import quoted
from tablesync.session import collect_small, create_small_df
from tablesync.sinks.retention import RetentionPolicy
from tablesync.sinks.schemas import clashing_columns, differing_columns, merge_schemas
from tablesync.sinks.switch import StagedChange, ChangeLog, LeftoverFolder
from tablesync.storage import VISIBLE_FILES_GLOB, StoragePath

# Parquet readers prefer this file over the data files when inferring a directory's schema.
SCHEMA_FILE = "_common_metadata"

# Target size of a data file.
FILE_BYTES = 128 * 2**20

# Helper column in which jobs store each row's ``Destination.part`` value.
PARTITION_COLUMN = "_part"

# File name prefix that identifies window files in a flat directory.
WINDOW_FILE_PREFIX = "window-"

# Called with the staged data once it is fully written. If the hook raises, the data is never
# published; otherwise the write method returns the hook's result.
BeforeSwitchHook = Callable[["Destination"], Any]

Rewrite = Callable[[DataFrame], DataFrame]


class Destination:
    """A directory of Parquet files, optionally limited to ``rows_per_file`` rows each.

    Appended rows must match the existing column names and types, in any order, or
    ``SchemaMismatch`` is raised before anything is written. ``allow_column_changes`` enables schema
    evolution: columns may be added or omitted, but cannot change type. Missing columns are read as
    null, and existing files are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | StoragePath,
        allow_column_changes: bool = False,
        rows_per_file: int | None = None,
    ):
        self.spark = spark
        self._root = StoragePath.of(spark, path) if isinstance(path, str) else path
        self._allow_column_changes = allow_column_changes
        self._rows_per_file = rows_per_file
        self._retention: RetentionPolicy | None = None

    @property
    def path(self) -> str:
        return self._root.uri

    def exists(self) -> bool:
        """Return whether the destination has been created, even if it has no rows."""
        root = self._folder()
        return root.count(VISIBLE_FILES_GLOB) > 0 or (root / SCHEMA_FILE).exists()

    def size(self) -> int:
        """Return the total size in bytes."""
        return self._folder().size()

    def file_schema(self) -> StructType:
        """Return the schema of the Parquet files."""
        return self.spark.read.parquet(self._folder().pattern).schema

    def schema(self) -> StructType:
        """Return the schema of the DataFrame returned by ``read``."""
        return self.file_schema()

    def read(self, file_schema: StructType | None = None) -> DataFrame:
        """Read all rows. Pass ``file_schema`` to skip the schema inference job."""
        reader = (
            self.spark.read
            if file_schema is None
            else self.spark.read.schema(file_schema)
        )
        return reader.parquet(self._folder().pattern)

    def read_without_values(self) -> DataFrame:
        """Read with an empty file schema, which is the cheapest way to count rows."""
        return self.read(StructType())

    def keeping(self, num_versions: int) -> Self:
        """Retain only ``num_versions`` old versions of what this instance writes from now on."""
        self._retention = RetentionPolicy(num_versions)
        return self

    def recover(self) -> Self:
        """Take over as the sole writer, completing any swap the previous writer left unfinished.

        Every write calls this. A read-modify-write job must call it before reading.
        """
        self._log.recover()
        return self

    def create(self, schema: StructType) -> None:
        """Create an empty, readable destination with ``schema`` if it does not exist."""
        if not self.recover().exists():
            self._declare_schema(schema)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the destination if it does not exist."""
        if not self.recover().exists():
            self.replace(df)
            return
        ordered_cols = [
            quoted(name) for name in self._admit(df.schema).names if name in df.columns
        ]
        self._log.note_amendment()
        self._writer(df.selectExpr(*ordered_cols)).mode("append").parquet(self.path)

    def replace(
        self,
        df: DataFrame,
        before_switch: BeforeSwitchHook | None = None,
        arranged: bool = False,
    ) -> Any:
        """Overwrite the destination with ``df``, which may be derived from the current data.

        The current data stays readable until the new data is fully written. Set ``arranged`` if
        ``df`` is already partitioned to match the desired output files.
        """
        change = self._begin_change()
        result = self._stage(df, change.staged, before_switch, arranged)
        change.switch_whole()
        return result

    @property
    def part(self) -> Column:
        """The partition to rewrite when a row from ``read`` changes; constant if unpartitioned."""
        return lit(0)

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the layout's derived partition column to ``df``, if there is one."""
        return df

    def parts_with_keys(self, df: DataFrame, key: str) -> list:
        """List the partitions that contain, or would receive, any key in ``df``."""
        return [] if df.isEmpty() else [0]

    def read_parts(self, partitions: Collection) -> DataFrame:
        """Read the given partitions without listing the others."""
        return self.read()

    def rewrite(self, transform: Rewrite) -> None:
        """Overwrite all rows with the result of ``transform``, preserving columns and metadata."""
        existing_df = self.recover().read()
        transformed_df = transform(existing_df)
        self._admit(transformed_df.schema, existing_df.schema)
        self.replace(transformed_df, self.copy_notes_to)

    def rewrite_parts(self, partitions: Collection, transform: Rewrite) -> None:
        """Like ``rewrite``, for a transform that only affects rows in ``partitions``."""
        self.rewrite(transform)

    def earlier_copies(self) -> list[Destination]:
        """Return the retained versions superseded by ``replace``, oldest first."""
        self._log.await_switch()
        return [self._at(path) for path in self._log.previous_contents()]

    def previous(self) -> Destination | None:
        """Return the version superseded by the latest ``replace``, if any."""
        return next(reversed(self.earlier_copies()), None)

    def restore_previous(self) -> None:
        """Roll back the last change, which must be a ``replace``; its data becomes ``previous``."""
        previous = self.recover().previous()
        if previous is None:
            raise TableSyncError(f"{self.path} has no previous content")
        if self._log.was_amended(previous._root):
            raise TableSyncError(
                f"{self.path} was changed in part since it was last replaced"
            )
        self._begin_change().switch_whole(previous._root)

    def leftovers(self) -> list[LeftoverFolder]:
        """List the directories left behind by past changes. Readers do not depend on them."""
        return self._log.leftovers()

    def write_note(self, name: str, value: Any) -> None:
        """Write a small metadata value to a JSON sidecar file that Parquet readers ignore."""
        temp_file = self._folder() / f"_{uuid.uuid4().hex}.draft"
        temp_file.write_json(value)
        temp_file.move_to(self._root / f"_{name}.json")

    def read_note(self, name: str) -> Any:
        return (self._folder() / f"_{name}.json").read_json()

    def add_entry(self, journal: str, value: Any) -> None:
        """Append a small metadata value to ``journal`` as a numbered sidecar file."""
        self.write_note(
            f"{journal}-{self._folder().count(f'_{journal}-*.json'):08}", value
        )

    def entries(self, journal: str) -> list:
        """Return the entries in ``journal``, oldest first."""
        return [file.read_json() for file in self._folder().find(f"_{journal}-*.json")]

    def copy_notes_to(self, target: Destination) -> None:
        for file_name in self._folder().names("_*.json"):
            (target._root / file_name).write_json((self._root / file_name).read_json())

    def require_own_layout(self) -> None:
        """Raise ``LayoutConflict`` if writing here would corrupt the existing directory layout."""
        if self._folder().count(f"{{*=*,{WINDOW_FILE_PREFIX}*}}"):
            raise LayoutConflict(
                f"{self.path} is divided into parts and cannot take plain files"
            )

    @property
    def _log(self) -> ChangeLog:
        return ChangeLog(self._root)

    def _at(self, root: StoragePath) -> Destination:
        """Return a destination for data that this instance wrote to another directory."""
        clone = copy.copy(self)
        clone._root = root
        return clone

    def _folder(self) -> StoragePath:
        self._log.await_switch()
        return self._root

    def _begin_change(self) -> StagedChange:
        return self.recover()._log.begin(self._retention)

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        if arranged or not self._rows_per_file:
            return df.write
        return df.write.option("maxRecordsPerFile", self._rows_per_file)

    def _stage(
        self,
        df: DataFrame,
        staging_dir: StoragePath,
        before_switch: BeforeSwitchHook | None = None,
        arranged: bool = False,
    ) -> Any:
        self._writer(df, arranged).parquet(staging_dir.uri)
        if staging_dir.count(VISIBLE_FILES_GLOB) == 0:
            self._stage_schema_file(df.schema, staging_dir)
        return before_switch(self._at(staging_dir)) if before_switch else None

    def _admit(
        self, incoming: StructType, stored: StructType | None = None
    ) -> StructType:
        """Validate the incoming schema, persist any allowed changes and return the merged one."""
        self.require_own_layout()
        stored = stored or self.schema()
        find_mismatches = (
            clashing_columns if self._allow_column_changes else differing_columns
        )
        if mismatched_cols := find_mismatches(stored, incoming):
            raise SchemaMismatch(self.path, mismatched_cols)
        merged_schema = merge_schemas(stored, incoming)
        if differing_columns(stored, incoming):
            self._declare_schema(merged_schema)
        return merged_schema

    def _declare_schema(self, schema: StructType) -> None:
        change = self._begin_change()
        self._stage_schema_file(schema, change.staged)
        change.switch_children({SCHEMA_FILE: change.staged / SCHEMA_FILE})

    def _stage_schema_file(self, schema: StructType, staging_dir: StoragePath) -> None:
        temp_dir = staging_dir / "_schema"
        create_small_df(self.spark, [], schema).write.parquet(temp_dir.uri)
        (temp_dir / temp_dir.names()[0]).move_to(staging_dir / SCHEMA_FILE)


def list_distinct_partitions(df: DataFrame) -> list:
    """List the distinct values of ``PARTITION_COLUMN`` in ``df``."""
    return [
        value
        for (value,) in collect_small(df.select(PARTITION_COLUMN).distinct(), "folders")
    ]
