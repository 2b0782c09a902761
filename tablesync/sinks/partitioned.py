"""Destinations partitioned by day, load window or integer, with per-partition overwrites."""

from collections.abc import Collection, Iterable, Iterator
from datetime import date, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import call_function, lit, pmod
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablesync.errors import LayoutConflict
from tablesync.functions.columns import find_field, quoted_col
from tablesync.session import create_small_df
from tablesync.sinks.destination import (
    PARTITION_COLUMN,
    SCHEMA_FILE,
    WINDOW_FILE_PREFIX,
    BeforeSwitchHook,
    Destination,
    Rewrite,
    list_distinct_partitions,
)
from tablesync.sinks.switch import StagedChange
from tablesync.storage import VISIBLE_FILES_GLOB, StoragePath

# The placeholder Spark uses in directory names for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PARTITION_VALUE_PARSERS = {
    DateType(): date.fromisoformat,
    TimestampNTZType(): datetime.fromisoformat,
    IntegerType(): int,
    LongType(): int,
}


class PartitionedDestination(Destination):
    """A destination partitioned by a date, timestamp or integer ``partition_field``.

    Changes rewrite only the affected partitions and swap each partition directory as a whole.
    """

    # Whether an update can move a row to a different partition.
    _ROWS_MOVE = True

    def __init__(
        self,
        spark: SparkSession,
        path: str | StoragePath,
        partition_field: StructField,
        allow_column_changes: bool = False,
        rows_per_file: int | None = None,
    ):
        super().__init__(spark, path, allow_column_changes, rows_per_file)
        self.column = partition_field.name
        self._field = partition_field

    def partitions(self) -> list:
        """List the existing non-null partition values in ascending order."""
        return sorted(
            {self._value_of(name) for name in self._partition_names()} - {None}
        )

    def partition(self, value: Any) -> Destination:
        """Return a destination for reading a single partition, without the partition column."""
        return Destination(self.spark, self._folder() / self._name_of(value))

    def file_schema(self) -> StructType:
        # Infer the schema from one partition to avoid listing the files of every partition.
        root = self._folder()
        name = None if (root / SCHEMA_FILE).exists() else root.first_name()
        sample_df = self.spark.read.parquet((root / name if name else root).pattern)
        return StructType(
            [field for field in sample_df.schema if field.name != self.column]
        )

    def schema(self) -> StructType:
        return StructType([*self.file_schema(), self._field])

    def read(self, file_schema: StructType | None = None) -> DataFrame:
        return self._read_paths([self._folder()], file_schema)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions without listing the files of the others."""
        paths = [self._root / name for name in sorted(self._stored_names(values))]
        return (
            self._read_paths(paths)
            if paths
            else create_small_df(self.spark, [], self.schema())
        )

    def write_partition(
        self, value: Any, df: DataFrame, before_switch: BeforeSwitchHook | None = None
    ) -> Any:
        """Create or overwrite one partition without a shuffle.

        ``df`` must not contain the partition column.
        """
        if find_field(df.schema, self.column):
            raise LayoutConflict(
                f"column {self.column} is kept for the partitions of {self.path}"
            )
        if self.recover().exists():
            self._admit(StructType([*df.schema, self._field]))
        change = self._begin_change()
        partition_dir = change.staged / self._name_of(value)
        partition = Destination(
            self.spark, partition_dir, rows_per_file=self._rows_per_file
        )
        result = partition._stage(df, partition_dir, before_switch)
        self._publish(change, [partition_dir])
        return result

    def replace_partitions(
        self,
        df: DataFrame,
        clear: Iterable = (),
        before_switch: BeforeSwitchHook | None = None,
        arranged: bool = False,
    ) -> Any:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        Partitions listed in ``clear`` are emptied if ``df`` has no rows for them, which Spark's
        dynamic partition overwrite cannot do.
        """
        if not self.recover().exists():
            return self.replace(df, before_switch, arranged)
        change, result = self._stage_partitions(df, before_switch, arranged)
        self._publish(change, change.staged.find(VISIBLE_FILES_GLOB), clear)
        return result

    def replace_partitions_in_turn(self, df: DataFrame) -> Iterator:
        """Stage ``df`` once, then publish its partitions in order, yielding each value."""
        self.create(df.schema)
        change, _ = self._stage_partitions(df)
        for value in self._at(change.staged).partitions():
            self._publish(self._begin_change(), [change.staged / self._name_of(value)])
            yield value

    @property
    def part(self) -> Column:
        """The partition to rewrite when a row from ``read`` changes."""
        return quoted_col(self.column)

    def parts_with_keys(self, df: DataFrame, key: str) -> list:
        existing_df = self.read().select(
            quoted_col(key), self.part.alias(PARTITION_COLUMN)
        )
        matched_df = existing_df.join(df, key, "left_semi").select(PARTITION_COLUMN)
        target_partition = (
            self.part if find_field(df.schema, self.column) else lit(None)
        )
        return list_distinct_partitions(matched_df.union(df.select(target_partition)))

    def read_parts(self, partitions: Collection) -> DataFrame:
        return self.read_partitions(partitions)

    def rewrite_parts(self, partitions: Collection, transform: Rewrite) -> None:
        """Rewrite ``partitions`` and any other partitions that the transformed rows move into."""
        existing_df = self.recover().read_partitions(partitions)
        change, _ = self._stage_partitions(
            transform(existing_df), stored=existing_df.schema
        )
        extra_partitions = {
            self._value_of(name) for name in change.staged.names()
        } - set(partitions)
        if self._stored_names(extra_partitions):
            self._writer(self.read_partitions(extra_partitions)).mode("append").parquet(
                change.staged.uri
            )
        self._publish(change, change.staged.find(VISIBLE_FILES_GLOB), partitions)

    def holds_plain_files(self) -> bool:
        """Return whether data exists outside the partition directories, e.g. from a full load."""
        root = self._folder()
        return root.count(VISIBLE_FILES_GLOB) > root.count(f"{self.column}=*")

    def adopt_plain_files(self, value: Any) -> None:
        """Move unpartitioned files into partition ``value`` by renaming only their directory."""
        root = self.recover()._folder()
        if root.count(f"{{*=*,{WINDOW_FILE_PREFIX}*}}"):
            raise LayoutConflict(f"{self.path} is already divided in another way")
        self._log.note_amendment()
        self._begin_change().nest(self._name_of(value), staying=root.names(SCHEMA_FILE))

    def require_own_layout(self) -> None:
        if self.holds_plain_files():
            raise LayoutConflict(
                f"{self.path} has another layout; if it holds a full copy, allow the switch"
            )

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        # Rebalancing yields few files per partition while splitting skewed ones across tasks.
        balanced_df = df if arranged else df.hint("rebalance", quoted_col(self.column))
        return super()._writer(balanced_df, arranged).partitionBy(self.column)

    def _stage_partitions(
        self,
        df: DataFrame,
        before_switch: BeforeSwitchHook | None = None,
        arranged: bool = False,
        stored: StructType | None = None,
    ) -> tuple[StagedChange, Any]:
        schema = self._admit(df.schema, stored)
        change = self._begin_change()
        result = self._stage(df, change.staged, before_switch, arranged)
        if change.staged.count(VISIBLE_FILES_GLOB) == 0:
            # The destination must stay readable even if its last partition is removed.
            self._declare_schema(schema)
        return change, result

    def _publish(
        self, change: StagedChange, staged: list[StoragePath], clear: Iterable = ()
    ) -> None:
        """Swap in the staged partitions and remove the existing ones listed in ``clear``."""
        self._log.note_amendment()
        incoming = {partition_dir.name: partition_dir for partition_dir in staged}
        change.switch_children(
            incoming, set(map(self._name_of, clear)), not self._ROWS_MOVE
        )

    def _read_paths(
        self, paths: list[StoragePath], file_schema: StructType | None = None
    ) -> DataFrame:
        schema = self.file_schema() if file_schema is None else file_schema
        reader = self.spark.read.schema(StructType([*schema, self._field]))
        return reader.option("basePath", self.path).parquet(
            *(path.pattern for path in paths)
        )

    def _partition_names(self) -> list[str]:
        return self._folder().names(f"{self.column}=*")

    def _stored_names(self, values: Iterable) -> set[str]:
        root = self._folder()
        return {name for name in map(self._name_of, values) if (root / name).exists()}

    def _name_of(self, value: Any) -> str:
        """Return the directory name that Spark writes for a partition value."""
        text = NULL_PARTITION if value is None else str(value)
        if isinstance(value, datetime) and value.microsecond:
            text = text.rstrip("0")
        return f"{self.column}={text.replace(':', '%3A')}"

    def _value_of(self, dir_name: str) -> Any:
        text = unquote(dir_name.partition("=")[2])
        return (
            None
            if text == NULL_PARTITION
            else _PARTITION_VALUE_PARSERS[self._field.dataType](text)
        )


class DailyDestination(PartitionedDestination):
    """A destination partitioned by calendar day."""

    def __init__(self, spark: SparkSession, path: str, column: str = "window_day"):
        super().__init__(spark, path, StructField(column, DateType()))


class KeyRangeDestination(PartitionedDestination):
    """A destination partitioned by ranges of ``width`` consecutive values of an integer key.

    A merge derives the partitions to rewrite from the incoming keys and reads no others. Ranges
    wrap around modulo ``max_partitions``, which caps the partition count when keys are sparse.
    """

    _ROWS_MOVE = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        width: int,
        max_partitions: int = 512,
    ):
        field = StructField(f"key_div_{width:d}_mod_{max_partitions:d}", LongType())
        super().__init__(spark, path, field)
        self._key = key
        self._range = pmod(
            call_function("div", quoted_col(key).cast("long"), lit(width)),
            max_partitions,
        )

    def placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self._range)

    def parts_with_keys(self, df: DataFrame, key: str) -> list:
        if key != self._key:
            raise LayoutConflict(f"{self.path} is divided by {self._key}, not by {key}")
        return list_distinct_partitions(df.select(self._range.alias(PARTITION_COLUMN)))


class WindowedDestination(PartitionedDestination):
    """A destination partitioned by the start time of each load window.

    Reloading a window overwrites its partition instead of duplicating its rows.
    Readers see the window start as an extra column, whose name is set by ``label``.
    """

    LABEL = "load_window"

    # Sentinel partition value for data written before the first window: a time at which no
    # schedule starts, but recent enough to avoid reader problems with ancient timestamps.
    FULL_COPY = datetime(1901, 1, 1, 1, 1, 1)

    def __init__(
        self,
        spark: SparkSession,
        path: str | StoragePath,
        allow_column_changes: bool = False,
        rows_per_file: int | None = None,
        label: str = LABEL,
    ):
        field = StructField(label, TimestampNTZType())
        super().__init__(spark, path, field, allow_column_changes, rows_per_file)

    def window_starts(self) -> list[datetime]:
        """List the start times of the windows that have files, in ascending order."""
        return [start for start in self.partitions() if start != self.FULL_COPY]

    def rows(self) -> DataFrame:
        """Read all windows as one DataFrame, without the window column."""
        return self.read().drop(self.column)

    def latest(self) -> DataFrame:
        """Read only the latest window, which is the current snapshot for a gated load."""
        return self.read_partitions(self.partitions()[-1:]).drop(self.column)

    def take_over_full_copy(self) -> None:
        """Assign any unpartitioned data to ``FULL_COPY`` so that windows can be added.

        Such data comes from an earlier full load or from plain appends.
        """
        if self.recover().holds_plain_files():
            self.adopt_plain_files(self.FULL_COPY)
