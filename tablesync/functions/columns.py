"""Helpers for column names, null-safe comparison and shared report aggregations."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructField, StructType

from tablesync.errors import MappingError


def quoted(name: str) -> str:
    """Quote a column name so Spark treats dots, spaces and keywords in it literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted(name))


def find_field(schema: StructType, name: str | None) -> StructField | None:
    """Look up a schema field by name, case-insensitively as a database would."""
    if name is None:
        return None
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def make_unique_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``base_name`` until it matches no existing name, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while base_name.lower() in lowercase_names:
        base_name += "_"
    return base_name


def with_new_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column, raising ``MappingError`` if one with the same name already exists."""
    if find_field(df.schema, name):
        raise MappingError(f"the rows already have a column named {name}")
    return df.withColumn(name, value)


def pack_columns(names: Iterable[str]) -> Column:
    """Pack columns into a struct for null-safe, field-by-field comparison."""
    return expr(f"struct({', '.join(map(quoted, names))})")


def row_hash(schema: StructType, seed: int = 0) -> Column:
    """Return a 64-bit row hash that is independent of column order."""
    hash_inputs = []
    for field in sorted(schema, key=lambda field: field.name):
        name = quoted(field.name)
        # Spark's hash rejects maps and skips nulls, so cast maps to strings and add null flags.
        value = f"string({name})" if "map<" in field.dataType.simpleString() else name
        hash_inputs += [f"{name} IS NULL", value]
    return expr(f"xxhash64({seed}, {', '.join(hash_inputs)})")


def exact_sum(amount: Column) -> Column:
    """Return the exact sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, as a balanced tree to keep plan analysis fast."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
