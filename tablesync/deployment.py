"""Configuration, source and output locations for a deployment of the loader."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablesync.errors import TableSyncError
from tablesync.plans.configuration import Configuration, NameOverrides
from tablesync.runs.layout import UNSAFE_DESTINATION, OutputLayout
from tablesync.runs.runner import Runner, RunOptions
from tablesync.runs.state import ControlHistory, DatabaseControl
from tablesync.session import collect_small, create_small_df
from tablesync.settings import TableSettings
from tablesync.sinks.destination import Destination
from tablesync.sources.base import Source
from tablesync.sources.database import Database, DatabaseSource
from tablesync.sources.files import FileSource
from tablesync.sources.slices import UNSLICED, Slicing

CONTROL_TABLE = "load_control"
FIELD_MAP_TABLE = "field_map"
CONNECTION_TABLE = "source_conn"


@dataclass(frozen=True)
class Deployment:
    """Builds the objects a run needs from directory paths and JDBC URLs.

    Attributes:
        config: Location of ``load_control`` and the optional ``field_map`` and ``source_conn``
            tables. In a database, windows are advanced in place in ``load_control``. A directory
            is treated as read-only, and the state is stored under ``output_root``.
        source: Location of the source tables. If unset, each table is read from the ``jdbc_url``
            of connection ``connection_id`` with the table's schema name appended.
        login: JDBC connection properties for all databases.
        slicing: Default read partitioning for tables without an override in ``tables``.
        other_roots: Allowed destination directories in addition to ``output_root``.
    """

    spark: SparkSession
    config: str
    output_root: str
    source: str | None = None
    connection_id: int = 1
    login: Mapping[str, str] = field(default_factory=dict, repr=False)
    slicing: Slicing = Slicing()
    tables: TableSettings = TableSettings()
    other_roots: Sequence[str] = ()

    def runner(self, options: RunOptions = RunOptions(), mapped: bool = True) -> Runner:
        """Build a runner. If ``mapped`` is false, it ignores mappings and loads all columns."""
        if _is_jdbc_url(self.config):
            control = DatabaseControl(
                self._database(self.config), self._names_of(CONTROL_TABLE)
            )
        else:
            control = self.configured_control()
        return Runner(
            self.spark,
            self.open_source(),
            self.output_root,
            control,
            self._config_table(FIELD_MAP_TABLE) if mapped else None,
            self._config_table(CONNECTION_TABLE),
            self.connection_id,
            replace(options, other_roots=[*options.other_roots, *self.other_roots]),
        )

    def configuration(self) -> Configuration:
        """Return the effective configuration for the next run without writing anything."""
        has_saved_state = not _is_jdbc_url(self.config) and self.history().exists()
        return Configuration(
            self.history().read() if has_saved_state else self.configured_control(),
            self._config_table(FIELD_MAP_TABLE),
            self._config_table(CONNECTION_TABLE),
            self.connection_id,
        )

    def configured_control(self) -> DataFrame:
        """Read the control table directly from ``config``."""
        control_df = self._config_table(CONTROL_TABLE)
        if control_df is None:
            raise TableSyncError(f"the configuration has no table {CONTROL_TABLE}")
        return control_df

    def history(self) -> ControlHistory:
        """Return the versioned control state stored under the output root."""
        if _is_jdbc_url(self.config):
            raise TableSyncError(
                "a control table in a database has no versions; edit it there"
            )
        return ControlHistory(self.spark, self._layout().control)

    def destinations(self) -> list[Destination]:
        """Return the safe destinations in the control table, whether or not their loads can run."""
        layout = self._layout()
        names = set(self._destination_names().values())
        safe_names = sorted(names - layout.unsafe(names))
        return [Destination(self.spark, layout.path(name)) for name in safe_names]

    def unsafe_destinations(self) -> DataFrame:
        """Return ``id`` and ``finding`` for control rows whose destination a run would reject."""
        names = self._destination_names()
        unsafe_names = self._layout().unsafe(set(names.values()))
        findings = (
            {"id": load_id, "finding": UNSAFE_DESTINATION}
            for load_id, name in names.items()
            if name in unsafe_names
        )
        return create_small_df(self.spark, findings, "id bigint, finding string")

    def open_source(self) -> Source:
        """Return the file or database source for the tables referenced by the control table."""
        if self.source and not _is_jdbc_url(self.source):
            return FileSource(self.spark, self.source, layouts=self.tables.files)
        database = self._database(self.source or self._connection_url())
        by_schema = self.source is None
        return DatabaseSource(database, self.tables.slicing, self.slicing, by_schema)

    def _layout(self) -> OutputLayout:
        return OutputLayout(self.output_root, self.other_roots)

    def _destination_names(self) -> dict[int, str]:
        destinations_df = (
            self.configuration().loads().select("id", "destination").dropna()
        )
        return dict(collect_small(destinations_df, "loads"))

    def _connection_url(self) -> str:
        connections_df = self._config_table(CONNECTION_TABLE)
        if connections_df is not None:
            row = (
                connections_df.where(col("id") == self.connection_id)
                .select("jdbc_url")
                .first()
            )
            if row and row.jdbc_url:
                return row.jdbc_url
        raise TableSyncError(
            f"name a source, or add id {self.connection_id} to {CONNECTION_TABLE}"
        )

    def _config_table(self, name: str) -> DataFrame | None:
        if _is_jdbc_url(self.config):
            config_source = DatabaseSource(
                self._database(self.config), default_slicing=UNSLICED
            )
        else:
            config_source = FileSource(self.spark, self.config)
        overrides = self._names_of(name)
        table = config_source.find(overrides.table)
        if table is None and name in self.tables.names:
            raise TableSyncError(f"the configuration has no table {overrides.table}")
        return overrides.standardize(table.read()) if table else None

    def _names_of(self, name: str) -> NameOverrides:
        return self.tables.names.get(name, NameOverrides(name))

    def _database(self, url: str) -> Database:
        return Database(self.spark, url, self.login)


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")
