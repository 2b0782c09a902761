"""The load plan for a run: the configuration read once, validated and sorted by id."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Row

from tablesync.functions.windows import TimeWindow
from tablesync.plans.catalog import TableLookup
from tablesync.plans.configuration import FULL, INCREMENTAL, Configuration
from tablesync.plans.validation import validate_configuration
from tablesync.sources.base import WindowFilter, Source, Table

# Validation findings that prevent a load from running. All others are warnings.
_FATAL = {"unknown_table", "no_destination", "shared_destination"}
_FATAL_FOR_WINDOWS = {"bad_window_column", "null_bound"}
_FATAL_IN_MAPPING = {"unknown_source", "no_destination", "repeated_destination"}


@dataclass(frozen=True)
class Load:
    """A control row with its column mapping, source table and validation findings."""

    id: int
    schema_name: str | None
    table_name: str | None
    source_name: str | None
    source_url: str | None
    destination: str | None
    flag: int | None
    window_column: str | None
    window: TimeWindow | None
    last_modified: datetime | None
    executed_at: datetime | None
    mapping: tuple[tuple[str, str], ...]
    findings: frozenset[str]
    mapping_findings: frozenset[str]
    lookup: TableLookup

    @property
    def is_full(self) -> bool:
        return self.flag == FULL

    @property
    def is_incremental(self) -> bool:
        return self.flag == INCREMENTAL

    @property
    def has_table(self) -> bool:
        return "unknown_table" not in self.findings

    @property
    def has_window_column(self) -> bool:
        """Whether this is an incremental load whose window column is a time column of its table."""
        return (
            self.is_incremental
            and self.has_table
            and "bad_window_column" not in self.findings
        )

    @property
    def selects_by_window(self) -> bool:
        """Whether the load has both a valid window column and a window to filter by."""
        return self.has_window_column and self.window is not None

    @property
    def selection(self) -> WindowFilter | None:
        """The filter for the next window, or None if the load does not filter by window."""
        return (
            WindowFilter(self.window_column, self.window)
            if self.selects_by_window
            else None
        )

    @property
    def delivered_columns(self) -> list[str]:
        """The output column names after applying the mapping, where known."""
        if self.mapping:
            return [target for _, target in self.mapping if target]
        return self.lookup.schema.names if self.lookup.schema else []

    def problems(self, gated: bool = False) -> list[str]:
        """List the fatal findings. A load gated on its update time needs no window column."""
        fatal_findings = self.findings & (
            _FATAL if gated else _FATAL | _FATAL_FOR_WINDOWS
        )
        fatal_mapping_findings = (
            f"mapping: {name}" for name in self.mapping_findings & _FATAL_IN_MAPPING
        )
        return sorted(fatal_findings) + sorted(fatal_mapping_findings)

    @property
    def gate_open(self) -> bool:
        """Whether the table's last modified time falls within the window."""
        if self.window is None or self.last_modified is None:
            return False
        return self.window.start <= self.last_modified <= self.window.last

    @property
    def table(self) -> Table:
        """The source table. Raises the original error if the lookup failed."""
        if self.lookup.error:
            raise self.lookup.error
        return self.lookup.table


def plan_loads(
    configuration: Configuration, source: Source, closed: bool = True
) -> list[Load]:
    """Read and validate the configuration. ``closed`` makes window end bounds inclusive."""
    validated_df, catalog = validate_configuration(configuration, source)
    rows = sorted(validated_df.collect(), key=lambda row: row.id)
    return [_to_load(row, catalog.lookup(row), closed) for row in rows]


def _to_load(row: Row, lookup: TableLookup, closed: bool) -> Load:
    has_bounds = row.window_start is not None and row.window_end is not None
    return Load(
        id=row.id,
        schema_name=row.schema_name,
        table_name=row.table_name,
        source_name=row.source_name,
        source_url=row.source_url,
        destination=row.destination,
        flag=row.is_incremental,
        window_column=row.window_column,
        window=(
            TimeWindow(row.window_start, row.window_end, closed) if has_bounds else None
        ),
        last_modified=row.last_modified,
        executed_at=row.executed_at,
        mapping=tuple((entry.source, entry.destination) for entry in row.fields),
        findings=frozenset(row.findings),
        mapping_findings=frozenset(
            name for entry in row.field_findings for name in entry.findings
        ),
        lookup=lookup,
    )
