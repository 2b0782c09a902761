"""The control, field map and connection tables, and the loads they define."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, count, expr, lit, row_number, when

from tablesync.functions.columns import find_field, quoted_col, quoted

FULL = 0
INCREMENTAL = 1

CONTROL_COLUMNS = {
    "id": "bigint",
    "schema_name": "string",
    "table_name": "string",
    "dest_location": "string",
    "file_name": "string",
    "is_incremental": "int",
    "window_column": "string",
    "last_modified": "timestamp_ntz",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "executed_at": "timestamp_ntz",
}
CONTROL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CONTROL_COLUMNS.items()
)

# A control table may omit these columns if none of its loads needs them.
OPTIONAL_COLUMNS = ("schema_name", "window_column", "last_modified")

_EMPTY_FIELDS_SQL = (
    "CAST(array() AS array<struct<pos: int, source: string, destination: string>>)"
)


def cast_to_control_schema(df: DataFrame) -> DataFrame:
    """Cast control columns to their standard types, accepting a boolean flag and date bounds."""
    missing_columns = [
        name for name in OPTIONAL_COLUMNS if not find_field(df.schema, name)
    ]
    casts = [
        f"CAST({'NULL' if name in missing_columns else name} AS {data_type}) AS {name}"
        for name, data_type in CONTROL_COLUMNS.items()
    ]
    extra_columns = [
        quoted(name) for name in df.columns if name.lower() not in CONTROL_COLUMNS
    ]
    return df.selectExpr(*casts, *extra_columns)


@dataclass(frozen=True)
class NameOverrides:
    """The table and column names that an existing installation uses for a configuration table.

    ``columns`` maps standard column names to their stored names, where they differ.
    """

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)

    def of(self, standard_name: str) -> str:
        return self.columns.get(standard_name, standard_name)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Rename stored columns to their standard names."""
        mapped_names = {name.lower() for pair in self.columns.items() for name in pair}
        other_columns = [
            quoted(name) for name in df.columns if name.lower() not in mapped_names
        ]
        return df.select(
            *(quoted_col(old).alias(new) for new, old in self.columns.items()),
            *other_columns,
        )


@dataclass(frozen=True)
class Configuration:
    """The configuration tables that define what to load.

    ``control`` has one row per load, with the columns in ``CONTROL_COLUMNS``. ``field_map``
    (table_id, pos, source_field, destination_field) selects and renames columns; a load without
    entries keeps all columns, and entries are ordered by name if there is no ``pos`` column.
    ``connections`` (id, jdbc_url) holds the source connection URLs.
    """

    control: DataFrame
    field_map: DataFrame | None = None
    connections: DataFrame | None = None
    connection_id: int = 1

    def loads(self) -> DataFrame:
        """Return each control row with its source, destination and ordered field mappings."""
        destination = concat("dest_location", "file_name")
        loads_df = cast_to_control_schema(self.control).withColumns(
            {
                "source_url": concat(self._connection_url(), "schema_name"),
                "source_name": concat("schema_name", lit("."), "table_name"),
                "destination": destination,
                "destination_uses": count(destination).over(
                    Window.partitionBy(destination)
                ),
            }
        )
        if self.field_map is None:
            return loads_df.withColumn("fields", expr(_EMPTY_FIELDS_SQL))
        entry_sql = "struct(int(pos) AS pos, source_field AS source, destination_field AS destination)"
        fields_df = (
            _with_positions(self.field_map)
            .groupBy(col("table_id").alias("id"))
            .agg(expr(f"sort_array(collect_list({entry_sql})) AS fields"))
        )
        return loads_df.join(fields_df, "id", "left").withColumn(
            "fields", expr(f"coalesce(fields, {_EMPTY_FIELDS_SQL})")
        )

    def describe(self) -> DataFrame:
        """Summarize the loads that the next run would attempt, without accessing any source."""
        loads_df = self.loads().where(col("is_incremental").isin(FULL, INCREMENTAL))
        is_incremental = col("is_incremental") == INCREMENTAL
        return loads_df.select(
            "id",
            when(is_incremental, "window").otherwise("full").alias("load_mode"),
            "source_url",
            "source_name",
            "destination",
            _format_field_list("source").alias("source_columns"),
            _format_field_list("destination").alias("destination_columns"),
            *(
                when(is_incremental, col(name)).alias(name)
                for name in ("window_column", "window_start", "window_end")
            ),
        )

    def _connection_url(self) -> Column:
        if self.connections is None:
            return lit(None).cast("string")
        return (
            self.connections.where(col("id") == self.connection_id)
            .select("jdbc_url")
            .scalar()
        )


def _with_positions(field_map_df: DataFrame) -> DataFrame:
    if find_field(field_map_df.schema, "pos"):
        return field_map_df
    window_spec = Window.partitionBy("table_id").orderBy(
        "destination_field", "source_field"
    )
    return field_map_df.withColumn("pos", row_number().over(window_spec))


def _format_field_list(side: str) -> Column:
    return expr(f"if(size(fields) = 0, '*', array_join(fields.{side}, ', ', ''))")
