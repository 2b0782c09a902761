"""Refresh the update times that gated runs use to decide whether to copy a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablesync.plans.configuration import Configuration
from tablesync.plans.inspection import get_update_times
from tablesync.plans.loads import plan_loads
from tablesync.runs.state import ControlStore
from tablesync.session import collect_small, create_small_df
from tablesync.sources.base import Source


def refresh_update_times(
    control_store: ControlStore,
    source: Source,
    change_columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Store the source update times from ``get_update_times`` as ``last_modified`` and return them."""
    control_df = control_store.read()
    spark = control_df.sparkSession
    update_times_df = get_update_times(
        spark, plan_loads(Configuration(control_df), source), change_columns
    )
    rows = collect_small(update_times_df, "loads")
    control_store.set_last_modified({row.id: row.last_modified for row in rows})
    return create_small_df(
        spark, (row.asDict() for row in rows), update_times_df.schema
    )
