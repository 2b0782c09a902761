"""Schema compatibility checks between incoming data and a destination.

Spark appends Parquet files without validating them against the existing schema. Readers then miss
renamed columns and fail on type changes, so every append is checked first.
"""

from pyspark.sql.types import StructType


def differing_columns(stored: StructType, incoming: StructType) -> list[str]:
    """Return the sorted names of columns that are in only one schema or differ in type."""
    left = _get_column_types(stored)
    right = _get_column_types(incoming)
    return sorted(name for name in left | right if left.get(name) != right.get(name))


def clashing_columns(stored: StructType, incoming: StructType) -> list[str]:
    """Return the sorted names of columns that are in both schemas but differ in type or case."""
    common_names = set(map(str.lower, stored.names)) & set(
        map(str.lower, incoming.names)
    )
    return [
        name
        for name in differing_columns(stored, incoming)
        if name.lower() in common_names
    ]


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Return the stored schema with any new columns from ``incoming`` appended."""
    return StructType(
        [*stored, *(field for field in incoming if field.name not in stored.names)]
    )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
