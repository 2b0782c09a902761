"""Generate the extract queries for configured loads without connecting to the database.

Copies of the source tables provide the schemas, the key ranges for full loads and the expected row
counts. An actual run may further split a large time slice by key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from tablesync.estimates.quantiles import range_cuts
from tablesync.operators.mapping import Shape
from tablesync.plans.inspection import count_load_rows
from tablesync.plans.loads import Load
from tablesync.session import collect_small, create_small_df
from tablesync.sources.base import Table
from tablesync.sources.database import Database, DatabaseTable
from tablesync.sources.slices import UNSLICED, Slicing

_STATEMENTS_SCHEMA = """
    id bigint, load_mode string, problem string, source_url string, connection_properties string,
    slice_no int, statement string
"""


def build_extract_statements(
    spark: SparkSession, loads: Iterable[Load], slicing: Slicing = Slicing()
) -> DataFrame:
    """Return one row per slice of each full or windowed load, with its SQL ``statement``.

    ``connection_properties`` excludes credentials, which the caller supplies at run time.
    ``load_rows`` is the row count of the whole load. A load that cannot run produces a single row
    describing its ``problem``.
    """

    @cache
    def get_key_slicing(table_copy: Table) -> Slicing:
        integer_columns = [
            field.name
            for field in table_copy.schema
            if isinstance(field.dataType, IntegralType)
        ]
        if not integer_columns or slicing.connections == 1:
            return UNSLICED
        cuts = collect_small(
            range_cuts(table_copy.read(), integer_columns[:1], slicing.connections),
            "cuts",
        )
        return replace(
            slicing, key=integer_columns[0], cuts=[cut.cut_value for cut in cuts]
        )

    def build_slice_records(load: Load) -> Iterator[dict]:
        database = Database(spark, load.source_url)
        load_slicing = (
            get_key_slicing(load.table)
            if load.is_full
            else replace(slicing, balanced=False)
        )
        table = DatabaseTable(
            database, load.table_name, load.schema_name, load_slicing, load.table.schema
        )
        properties = ", ".join(map("=".join, sorted(database.read_properties.items())))
        statements = table.statements(Shape(load.mapping).sources, load.selection)
        for slice_no, statement in enumerate(statements, start=1):
            yield {
                "connection_properties": properties,
                "slice_no": slice_no,
                "statement": statement,
            }

    records, runnable_loads = [], []
    for load in loads:
        if load.is_full or load.is_incremental:
            mode = "full" if load.is_full else "window"
            base_record = {
                "id": load.id,
                "load_mode": mode,
                "source_url": load.source_url,
            }
            if problems := load.problems() + ["no_source_address"] * (
                load.source_url is None
            ):
                records.append(base_record | {"problem": ", ".join(problems)})
            else:
                records += [
                    base_record | slice_record
                    for slice_record in build_slice_records(load)
                ]
                runnable_loads.append(load)
    return create_small_df(spark, records, _STATEMENTS_SCHEMA).join(
        count_load_rows(spark, runnable_loads), "id", "left"
    )
