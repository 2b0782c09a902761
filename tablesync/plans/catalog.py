"""Schema lookup for the source tables referenced by a configuration."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession
from pyspark.sql.types import StructType

from tablesync.session import map_concurrently
from tablesync.sources.base import Source, Table


@dataclass(frozen=True)
class TableLookup:
    """A lookup result: the table and its schema, an error, or neither if the table is unknown."""

    table: Table | None = None
    schema: StructType | None = None
    error: Exception | None = None


class Catalog:
    """Looks up each table referenced by the control rows once, reading only its schema."""

    def __init__(
        self, spark: SparkSession, source: Source, control_rows: Iterable[Row]
    ):
        table_keys = list(
            {_get_table_key(row) for row in control_rows if row.table_name is not None}
        )
        lookups = map_concurrently(
            spark, lambda table_key: _look_up_table(source, *table_key), table_keys
        )
        self._lookups = dict(zip(table_keys, lookups))

    def lookup(self, control_row: Row) -> TableLookup:
        return self._lookups.get(_get_table_key(control_row), TableLookup())

    def require_reachable(self) -> None:
        """Raise the first table lookup error, if any."""
        for lookup in self._lookups.values():
            if lookup.error:
                raise lookup.error


def _get_table_key(control_row: Row) -> tuple[str | None, str | None]:
    return control_row.schema_name, control_row.table_name


def _look_up_table(
    source: Source, schema_name: str | None, table_name: str
) -> TableLookup:
    try:
        table = source.find(table_name, schema_name)
        return TableLookup(table, table.schema) if table else TableLookup()
    except Exception as error:
        return TableLookup(error=error)
