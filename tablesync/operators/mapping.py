"""Select, rename and transform the columns of a load."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablesync.errors import MappingError
from tablesync.functions.columns import find_field, quoted

ColumnMapping = Sequence[tuple[str, str]]
Transform = Callable[[DataFrame], DataFrame]


def map_columns(
    df: DataFrame, mapping: ColumnMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and rename each (source, target) column pair in order, followed by ``keep``.

    An empty mapping keeps all columns. Source names are case-insensitive. All entries are applied
    in one projection, so names may be swapped or chained and a column may be selected twice.
    """
    if not mapping:
        return df
    entries = _resolve(df.schema, [*mapping, *((name, name) for name in keep)])
    return df.selectExpr(
        *(f"{quoted(source)} AS {quoted(target)}" for source, target in entries)
    )


@dataclass(frozen=True)
class Shape:
    """The transformations a load applies: first the column mapping, then the caller's transform.

    Each scan task writes its own file. When a window's rows are scattered across a large table,
    ``gather_files`` rebalances them into a few well-sized files at the cost of a shuffle.
    """

    mapping: ColumnMapping = ()
    transform: Transform | None = None
    gather_files: bool = False

    @property
    def sources(self) -> list[str] | None:
        """The source columns to read, or None for all columns."""
        return [source for source, _ in self.mapping] or None

    def apply(self, df: DataFrame) -> DataFrame:
        df = map_columns(df, self.mapping)
        if self.transform:
            df = self.transform(df)
        return df.hint("rebalance") if self.gather_files else df

    def name_of(self, source_column: str) -> str | None:
        """Return the target name of a source column, or None if the mapping omits it."""
        if not self.mapping:
            return source_column
        matches = (
            target
            for source, target in self.mapping
            if source.lower() == source_column.lower()
        )
        return next(matches, None)


def _resolve(schema: StructType, mapping: ColumnMapping) -> ColumnMapping:
    resolved, seen_targets = [], set()
    for source, target in mapping:
        field = find_field(schema, source)
        if field is None:
            raise MappingError(f"the source has no column {source!r}")
        if not target:
            raise MappingError(f"column {source!r} has no destination name")
        if target.lower() in seen_targets:
            raise MappingError(f"destination name {target!r} is used twice")
        seen_targets.add(target.lower())
        resolved.append((field.name, target))
    return resolved
