"""Control state stores that persist and advance each load's next window."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from tablesync.errors import ConcurrentUpdate, TableSyncError
from tablesync.functions.columns import find_field
from tablesync.functions.times import DAY, timestamp
from tablesync.functions.windows import WindowSeries
from tablesync.plans.configuration import (
    CONTROL_COLUMNS,
    NameOverrides,
    cast_to_control_schema,
)
from tablesync.session import collect_small, create_small_df
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import PartitionedDestination
from tablesync.sources.database import Database, Transaction
from tablesync.sources.slices import UNSLICED

POSITION_COLUMNS = ("window_start", "window_end", "executed_at")
VERSION_FIELD = StructField("version_no", IntegerType())

StateChange = Callable[[DataFrame], DataFrame]


class ControlStore(ABC):
    """Persists the control table. Every update is atomic."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current control rows."""

    @abstractmethod
    def update(self, apply_change: StateChange) -> None:
        """Call ``apply_change`` on the current rows and persist the result."""

    def advance(
        self, completed_windows: Mapping[int, WindowSeries], run_time: datetime
    ) -> None:
        """Advance each load, keyed by ID, past its completed windows and set ``executed_at``.

        A load whose window start no longer matches the first completed window is left unchanged.
        Another writer has moved it in the meantime, and advancing it again would skip a window.
        """
        first_start = _look_up_by_id(
            {
                key: timestamp(series.first.start)
                for key, series in completed_windows.items()
            }
        )
        offset = _look_up_by_id(
            {
                key: lit(series.step * series.count)
                for key, series in completed_windows.items()
            }
        )
        is_at_first_window = col("window_start") == first_start
        shift = when(is_at_first_window, offset).otherwise(timedelta(0))
        self.update(lambda df: _shift_windows(df, shift, is_at_first_window, run_time))

    def advance_all(
        self, is_loaded: Column, run_time: datetime, step: timedelta = DAY
    ) -> None:
        """Advance all windows one step per ``is_loaded`` row, and set ``executed_at`` on those rows.

        This mimics loaders whose state update has no row filter. It skips days when there are
        multiple incremental loads, so use it only for compatibility with such a loader.
        """

        def apply_change(df: DataFrame) -> DataFrame:
            loaded_count = df.select(count_if(is_loaded)).scalar()
            return _shift_windows(df, lit(step) * loaded_count, is_loaded, run_time)

        self.update(apply_change)

    def set_last_modified(self, update_times: Mapping[int, datetime | None]) -> None:
        """Store the source table update times for the given load IDs."""
        update_time = _look_up_by_id(
            {load_id: timestamp(time) for load_id, time in update_times.items()}
        )
        last_modified = when(col("id").isin(*update_times), update_time).otherwise(
            col("last_modified")
        )
        self.update(lambda df: df.withColumn("last_modified", last_modified))


class ControlHistory(ControlStore):
    """Control state stored as immutable, numbered Parquet versions.

    Each version is published with a single rename once it is fully written, so readers never see
    a partial update.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = PartitionedDestination(spark, path, VERSION_FIELD)
        self._known_schemas: dict[int, StructType] = {}

    def exists(self) -> bool:
        return self._versions.exists()

    def initialize(self, control_df: DataFrame) -> None:
        """Store ``control_df`` as version 0, unless state already exists."""
        if not self.exists():
            self._publish(0, cast_to_control_schema(control_df))

    def current_version(self) -> int:
        versions = self._versions.partitions()
        if not versions:
            raise TableSyncError(f"there is no control state in {self._versions.path}")
        return versions[-1]

    def read(self) -> DataFrame:
        return self.read_version(self.current_version())

    def read_version(self, version: int) -> DataFrame:
        partition = self._versions.partition(version)
        if not partition.exists():
            raise TableSyncError(
                f"there is no version {version} in {self._versions.path}"
            )
        df = partition.read(self._known_schemas.get(version))
        self._known_schemas[version] = df.schema
        return df

    def history(self) -> DataFrame:
        """Return the rows of all versions, with ``version_no`` and ``is_current``."""
        is_current = col("version_no") == self.current_version()
        return self._versions.read().withColumn("is_current", is_current)

    def update(self, apply_change: StateChange) -> None:
        version = self.current_version()
        self._publish(version + 1, apply_change(self.read_version(version)))

    def roll_back(self, version: int) -> None:
        """Republish an earlier version so that the windows loaded since then are reprocessed."""
        self.update(lambda _: self.read_version(version))

    def reconfigure(self, control_df: DataFrame) -> None:
        """Publish an edited control table. Loads that have run keep their window and ``executed_at``."""

        def apply_change(current_df: DataFrame) -> DataFrame:
            executed_df = current_df.where("executed_at IS NOT NULL")
            positions_df = executed_df.select(
                "id", struct(*POSITION_COLUMNS).alias("position")
            )
            position = coalesce("position", struct(*POSITION_COLUMNS))
            merged_df = cast_to_control_schema(control_df).join(
                positions_df, "id", "left"
            )
            return merged_df.withColumns(
                {n: position[n] for n in POSITION_COLUMNS}
            ).drop("position")

        self.update(apply_change)

    def _publish(self, version: int, df: DataFrame) -> None:
        partition = self._versions.partition(version)

        def require_unpublished(_: Destination) -> None:
            if partition.exists():
                raise ConcurrentUpdate(
                    f"version {version} was published by someone else"
                )

        partition.replace(df.coalesce(1), require_unpublished)
        self._known_schemas[version] = df.schema


class DatabaseControl(ControlStore):
    """Control state stored in a database table and modified in place, one transaction per update."""

    def __init__(
        self,
        database: Database,
        table: str | NameOverrides,
        schema_name: str | None = None,
    ):
        self._database = database
        self._names = NameOverrides(table) if isinstance(table, str) else table
        self._table = database.table(self._names.table, schema_name, UNSLICED)

    def read(self) -> DataFrame:
        return cast_to_control_schema(self._names.standardize(self._table.read()))

    def update(self, apply_change: StateChange) -> None:
        current_df = self.read()
        old_rows_by_id = {row.id: row for row in collect_small(current_df, "loads")}
        records = map(Row.asDict, old_rows_by_id.values())
        new_rows = apply_change(
            create_small_df(current_df.sparkSession, records, current_df.schema)
        ).collect()
        with self._database.transaction() as transaction:
            for row in new_rows:
                self._update_row(transaction, old_rows_by_id[row.id], row)

    def _update_row(self, transaction: Transaction, old_row: Row, new_row: Row) -> None:
        """Update the changed columns only if they still hold the values read (optimistic locking)."""
        changed_columns = [
            name for name in CONTROL_COLUMNS if old_row[name] != new_row[name]
        ]
        if not changed_columns:
            return
        assignments, new_values = self._terms(
            new_row, changed_columns, if_null="= NULL"
        )
        conditions, old_values = self._terms(
            old_row, ["id", *changed_columns], if_null="IS NULL"
        )
        statement = (
            f"UPDATE {self._table.sql_name} SET {', '.join(assignments)} "
            f"WHERE {' AND '.join(conditions)}"
        )
        if transaction.execute(statement, new_values + old_values) != 1:
            raise ConcurrentUpdate(
                f"control row {old_row.id} was changed by someone else"
            )

    def _terms(
        self, row: Row, names: Sequence[str], if_null: str
    ) -> tuple[list[str], list]:
        """Return ``column = ?`` fragments and their bind parameters, using ``if_null`` for nulls."""
        fragments = [
            f"{self._column(n)} {if_null if row[n] is None else '= ?'}" for n in names
        ]
        return fragments, [row[name] for name in names if row[name] is not None]

    def _column(self, name: str) -> str:
        field = find_field(self._table.schema, self._names.of(name))
        if field is None:
            raise TableSyncError(f"{self._table.sql_name} has no column for {name}")
        return self._database.quote(field.name)


def _shift_windows(
    df: DataFrame, shift: Column, is_executed: Column, run_time: datetime
) -> DataFrame:
    return df.withColumns(
        {
            "window_start": col("window_start") + shift,
            "window_end": col("window_end") + shift,
            "executed_at": when(is_executed, timestamp(run_time)).otherwise(
                col("executed_at")
            ),
        }
    )


def _look_up_by_id(values: Mapping[int, Column]) -> Column:
    """Return the value mapped to each control row's ID, or null if there is none."""
    ids = expr(f"array({', '.join(f'{load_id:d}L' for load_id in values)})")
    return try_element_at(map_from_arrays(ids, array(*values.values())), col("id"))
