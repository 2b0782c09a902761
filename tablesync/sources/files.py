"""File-based source tables: Parquet, ORC, or any other format that Spark reads."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType, TimestampNTZType

from tablesync.errors import TableSyncError
from tablesync.functions.columns import quoted_col
from tablesync.functions.times import require_time_field, timestamp
from tablesync.functions.windows import TimeWindow
from tablesync.sources.base import WindowFilter, Source, Table
from tablesync.sources.row_groups import build_data_skipping_options
from tablesync.storage import StoragePath


@dataclass(frozen=True)
class FileLayout:
    """Reader settings for a table's files.

    Text formats should specify a ``schema``. ``day_partitions`` maps a time column to the
    partition column that holds its date, which enables partition pruning for windowed reads.
    """

    format: str = "parquet"
    schema: StructType | str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    day_partitions: Mapping[str, str] = field(default_factory=dict)


class FileTable(Table):
    """A table backed by a file or a directory of files.

    Windowed reads prune date partitions and, for Parquet, skip row groups and pages whose
    statistics fall outside the window.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: FileLayout = FileLayout()
    ):
        self._spark = spark
        self._path = path
        self._layout = layout

    @cached_property
    def _rows(self) -> DataFrame:
        return self._load(self._layout.schema)

    def read(self) -> DataFrame:
        return self._rows

    def scan_for(self, column: str) -> str | None:
        is_partitioned = column.lower() in map(str.lower, self._layout.day_partitions)
        return None if is_partitioned else self._path

    def _read_around(self, filters: Sequence[WindowFilter]) -> DataFrame:
        resolved_filters = [
            WindowFilter(require_time_field(self.schema, name).name, window)
            for name, window in filters
        ]
        df = self._rows
        day_columns = self._layout.day_partitions
        if all(self._needs_own_filter(name) for name, _ in resolved_filters):
            df = self._load(
                self.schema,
                **build_data_skipping_options(self._spark, resolved_filters),
            )
        if all(name in day_columns for name, _ in resolved_filters):
            df = df.where(
                reduce(
                    or_,
                    (
                        _build_day_filter(day_columns[name], window)
                        for name, window in resolved_filters
                    ),
                )
            )
        return df

    def _needs_own_filter(self, column: str) -> bool:
        """Return whether the Parquet file schema declares the column as ``timestamp_ntz``."""
        if self._layout.format != "parquet" or self._layout.schema or "." in column:
            return False
        # Only with this setting could a partition column also be inferred as timestamp_ntz.
        if self._spark.conf.get("spark.sql.timestampType").upper() == "TIMESTAMP_NTZ":
            return False
        return isinstance(self.schema[column].dataType, TimestampNTZType)

    def _load(self, schema: StructType | str | None, **options: str) -> DataFrame:
        layout = self._layout
        return self._spark.read.load(
            self._path, layout.format, schema, **layout.options, **options
        )


class FileSource(Source):
    """A directory that stores table ``NAME`` as the file or subdirectory ``NAME.<format>``.

    Schema names are ignored. If ``tables`` is given, it defines the known tables, and a listed
    table with missing files is treated as unreachable. Otherwise tables are discovered by path.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        tables: Collection[str] | None = None,
        layouts: Mapping[str, FileLayout] | None = None,
        default_layout: FileLayout = FileLayout(),
    ):
        self._spark = spark
        self._folder = StoragePath.of(spark, base_dir)
        self._tables = tables
        self._layouts = layouts or {}
        self._default_layout = default_layout

    def find(self, table_name: str, schema_name: str | None = None) -> FileTable | None:
        layout = self._layouts.get(table_name, self._default_layout)
        path = self._folder / f"{table_name}.{layout.format}"
        if self._tables is not None:
            is_known = table_name in self._tables
        elif self._folder.exists():
            is_known = "/" not in table_name and path.exists()
        else:
            raise TableSyncError(f"there is no folder {self._folder.uri}")
        return FileTable(self._spark, path.pattern, layout) if is_known else None


def _build_day_filter(day_column: str, window: TimeWindow) -> Column:
    first_day = to_date(timestamp(window.start))
    last_day = to_date(timestamp(window.last))
    return quoted_col(day_column).between(first_day, last_day)
