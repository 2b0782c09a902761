"""Profile and preview the source data of configured loads without running them.

Measures for all loads that share a table are computed in a single scan. For database sources, the
aggregation is pushed down and only the results are fetched.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from tablesync.functions.columns import quoted_col, union_all
from tablesync.functions.times import timestamp
from tablesync.functions.windows import TimeWindow
from tablesync.plans.loads import Load
from tablesync.session import create_small_df
from tablesync.sources.base import Measure, Table

FULL_PREVIEW_ROWS = 20
WINDOW_PREVIEW_ROWS = 5

_BACKLOG_SCHEMA = """
    id bigint, rows_null bigint, rows_before bigint, rows_within bigint, rows_after bigint,
    next_time timestamp_ntz, newest_time timestamp_ntz
"""
_UPDATE_TIMES_SCHEMA = (
    "id bigint, table_name string, last_modified timestamp_ntz, gate_open boolean"
)
_UNMAPPED_COLUMNS_SCHEMA = """
    id bigint, table_name string, column_name string, table_rows bigint, filled_rows bigint
"""

# Resolves a measure to the column that will hold its value.
MeasureResolver = Callable[[Measure], Column]

# Builds the column expressions for each result row of a load.
ResultRowBuilder = Callable[[Load, MeasureResolver], Iterable[Sequence[Column]]]


def count_backlog(spark: SparkSession, loads: Iterable[Load]) -> DataFrame:
    """Count the source rows before, within and after the window of each windowed load.

    Rows before the window or with a null timestamp will never be loaded. Rows after it are the
    backlog, which spans ``next_time`` to ``newest_time``.
    """

    def build_rows(load: Load, resolve: MeasureResolver) -> Iterable[Sequence[Column]]:
        column, window = load.window_column, load.window
        before, after = window.surroundings()
        counts = [
            resolve(Measure("count", column, period))
            for period in (before, window, after)
        ]
        backlog_range = (
            resolve(Measure(aggregate, column, after)) for aggregate in ("min", "max")
        )
        yield lit(load.id), resolve(Measure("count")) - sum(
            counts
        ), *counts, *backlog_range

    return _compute_measures(
        spark,
        (load for load in loads if load.selects_by_window),
        build_rows,
        _BACKLOG_SCHEMA,
    )


def get_update_times(
    spark: SparkSession,
    loads: Iterable[Load],
    change_columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return each incremental load's latest source update time, up to the end of its window.

    ``gate_open`` indicates whether that time falls within the window. ``change_columns`` maps each
    table name to the columns that record when a row changed.
    """

    def build_rows(load: Load, resolve: MeasureResolver) -> Iterable[Sequence[Column]]:
        up_to_window_end = TimeWindow(datetime.min, load.window.last)
        max_times = (
            resolve(Measure("max", name, up_to_window_end))
            for name in change_columns[load.table_name]
        )
        last_modified = greatest(*max_times, timestamp(None))
        modified_in_window = coalesce(
            last_modified >= timestamp(load.window.start), lit(False)
        )
        yield lit(load.id), lit(load.table_name), last_modified, modified_in_window

    incremental_loads = (
        load for load in loads if load.is_incremental and load.window and load.has_table
    )
    tracked_loads = (
        load for load in incremental_loads if load.table_name in change_columns
    )
    return _compute_measures(spark, tracked_loads, build_rows, _UPDATE_TIMES_SCHEMA)


def find_unmapped_columns(spark: SparkSession, loads: Iterable[Load]) -> DataFrame:
    """List the source columns that each load's mapping omits, with total and non-null counts."""

    def build_rows(load: Load, resolve: MeasureResolver) -> Iterable[Sequence[Column]]:
        mapped_columns = {
            source.lower() for source, _ in load.mapping if source is not None
        }
        for name in load.table.schema.names:
            if name.lower() not in mapped_columns:
                counts = resolve(Measure("count")), resolve(Measure("count", name))
                yield lit(load.id), lit(load.table_name), lit(name), *counts

    active_loads = (load for load in loads if load.is_full or load.is_incremental)
    mapped_loads = (load for load in active_loads if load.has_table and load.mapping)
    return _compute_measures(spark, mapped_loads, build_rows, _UNMAPPED_COLUMNS_SCHEMA)


def preview_loads(table: Table, loads: Iterable[Load], order_by: str) -> DataFrame:
    """Return the first source rows that each of a table's loads would extract.

    Rows are ordered by ``order_by`` to make the preview reproducible, and tagged with ``load_id``
    and ``row_no``. Each task keeps only its top N rows, which avoids sorting the whole table.
    """

    def add_preview_columns(load_id: int | None, df: DataFrame) -> DataFrame:
        row_no = row_number().over(Window.orderBy(quoted_col(order_by)))
        load_id_col = lit(load_id).cast("bigint")
        return df.select(load_id_col.alias("load_id"), row_no.alias("row_no"), "*")

    previews = []
    for load in loads:
        if load.is_full:
            previews.append(
                add_preview_columns(
                    load.id, table.read_first(order_by, FULL_PREVIEW_ROWS)
                )
            )
        elif load.selects_by_window:
            preview_df = table.read_first(order_by, WINDOW_PREVIEW_ROWS, load.selection)
            previews.append(add_preview_columns(load.id, preview_df))
    return union_all(
        previews or [add_preview_columns(None, table.read_first(order_by, 1).limit(0))]
    )


def count_load_rows(spark: SparkSession, loads: Iterable[Load]) -> DataFrame:
    """Count the source rows each load would extract as ``load_rows``. Loads must be runnable."""

    def build_rows(load: Load, resolve: MeasureResolver) -> Iterable[Sequence[Column]]:
        yield lit(load.id), resolve(Measure("count", *(load.selection or ())))

    return _compute_measures(spark, loads, build_rows, "id bigint, load_rows bigint")


def _compute_measures(
    spark: SparkSession,
    loads: Iterable[Load],
    build_rows: ResultRowBuilder,
    schema: str,
) -> DataFrame:
    row_type = StructType.fromDDL(schema)
    loads_by_table = defaultdict(list)
    for load in loads:
        loads_by_table[load.table].append(load)
    results = [create_small_df(spark, [], row_type)]
    for table, table_loads in loads_by_table.items():
        names: dict[Measure, str] = {}
        resolve = partial(_get_measure_column, names)
        row_structs = [
            struct(*row).cast(row_type)
            for load in table_loads
            for row in build_rows(load, resolve)
        ]
        if row_structs:
            measures_df = table.measure(list(names)).toDF(*names.values())
            results.append(measures_df.select(inline(array(*row_structs))))
    return union_all(results)


def _get_measure_column(names: dict[Measure, str], measure: Measure) -> Column:
    return col(names.setdefault(measure, f"figure_{len(names)}"))
