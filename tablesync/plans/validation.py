"""Configuration validation rules, used both for reporting and before every run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablesync.functions.times import is_time_field
from tablesync.plans.catalog import Catalog, TableLookup
from tablesync.plans.configuration import FULL, INCREMENTAL, Configuration
from tablesync.session import collect_small, create_small_df
from tablesync.sources.base import Source

_IS_INCREMENTAL_SQL = f"is_incremental = {INCREMENTAL}"
_WINDOW_WIDTH_SQL = "window_end - window_start"

# Source table metadata used by the rules. The lowercased column lists are null if the table is unreadable.
_TABLE_METADATA_SCHEMA = (
    "table_known boolean, source_columns array<string>, time_columns array<string>"
)

# Violation conditions for a control row. The last two assume closed windows that advance daily.
CONTROL_RULES = {
    "unknown_flag": f"is_incremental IS NULL OR is_incremental NOT IN ({FULL}, {INCREMENTAL})",
    "unknown_table": "NOT table_known",
    "no_destination": "destination IS NULL",
    "shared_destination": "destination_uses > 1",
    "bad_window_column": f"""{_IS_INCREMENTAL_SQL} AND table_known
        AND (window_column IS NULL OR NOT array_contains(time_columns, lower(window_column)))""",
    "null_bound": f"{_IS_INCREMENTAL_SQL} AND (window_start IS NULL OR window_end IS NULL)",
    "reversed_window": f"{_IS_INCREMENTAL_SQL} AND window_end < window_start",
    "windows_overlap": f"{_IS_INCREMENTAL_SQL} AND {_WINDOW_WIDTH_SQL} >= INTERVAL 24 HOURS",
    "windows_leave_gap": f"""{_IS_INCREMENTAL_SQL} AND window_end >= window_start
        AND {_WINDOW_WIDTH_SQL} < INTERVAL '23:59:59.999999' HOUR TO SECOND""",
}

# Violation conditions for each ``entry`` in a load's ``fields``. The last is harmless here,
# but produces incorrect columns in tools that apply renames sequentially.
MAPPING_RULES = {
    "unknown_source": """source_columns IS NOT NULL
        AND (entry.source IS NULL OR NOT array_contains(source_columns, lower(entry.source)))""",
    "no_destination": "entry.destination IS NULL OR entry.destination = ''",
    "repeated_destination": """entry.destination != '' AND exists(fields, other ->
        other.pos != entry.pos AND lower(other.destination) = lower(entry.destination))""",
    "shadows_later_source": """NOT lower(entry.source) <=> lower(entry.destination)
        AND exists(fields, other ->
            other.pos > entry.pos AND lower(other.source) = lower(entry.destination))""",
}


def validate_configuration(
    configuration: Configuration, source: Source
) -> tuple[DataFrame, Catalog]:
    """Collect the configuration in one Spark action, regardless of load count, and validate it.

    Returns the loads with their ``findings`` and per-entry ``field_findings``, and the table catalog.
    """
    spark = configuration.control.sparkSession
    loads_df = configuration.loads()
    rows = collect_small(loads_df, "loads")
    catalog = Catalog(spark, source, rows)
    records = (
        row.asDict(recursive=True) | _get_table_metadata(catalog.lookup(row))
        for row in rows
    )
    schema = StructType([*loads_df.schema, *StructType.fromDDL(_TABLE_METADATA_SCHEMA)])
    entry_findings_sql = (
        f"struct(entry.pos AS pos, {_build_violations_sql(MAPPING_RULES)} AS findings)"
    )
    results_df = create_small_df(spark, records, schema).selectExpr(
        "*",
        f"{_build_violations_sql(CONTROL_RULES)} AS findings",
        f"transform(fields, entry -> {entry_findings_sql}) AS field_findings",
    )
    return results_df, catalog


def validate_control_table(control_df: DataFrame, source: Source) -> DataFrame:
    """Return ``id`` and ``finding`` for each violation of ``CONTROL_RULES``."""
    return _get_validation_results(Configuration(control_df), source).selectExpr(
        "id", "explode(findings) AS finding"
    )


def mapping_findings(
    control_df: DataFrame, field_map_df: DataFrame, source: Source
) -> DataFrame:
    """Return ``table_id``, ``pos`` and ``finding`` for each rule a mapping entry violates.

    In addition to ``MAPPING_RULES``, entries with no matching control row are flagged ``no_load``.
    """
    unmatched_df = (
        field_map_df.selectExpr("table_id AS id")
        .distinct()
        .join(control_df, "id", "left_anti")
    )
    all_ids_df = control_df.unionByName(
        unmatched_df.selectExpr("id", "true stray"), allowMissingColumns=True
    )
    return (
        _get_validation_results(Configuration(all_ids_df, field_map_df), source)
        .selectExpr("id AS table_id", "stray", "inline(field_findings)")
        .selectExpr(
            "table_id",
            "pos",
            "explode(if(stray, array_prepend(findings, 'no_load'), findings)) AS finding",
        )
    )


def _get_validation_results(configuration: Configuration, source: Source) -> DataFrame:
    results_df, catalog = validate_configuration(configuration, source)
    catalog.require_reachable()
    return results_df


def _get_table_metadata(lookup: TableLookup) -> dict:
    if lookup.schema is None:
        return {"table_known": lookup.error is not None}
    return {
        "table_known": True,
        "source_columns": [field.name.lower() for field in lookup.schema],
        "time_columns": [
            field.name.lower() for field in lookup.schema if is_time_field(field)
        ],
    }


def _build_violations_sql(rules: Mapping[str, str]) -> str:
    checks = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return f"array_compact(array({checks}))"
