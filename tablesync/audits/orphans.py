"""Referential integrity checks for independently loaded tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, when

from tablesync.functions.columns import quoted_col
from tablesync.functions.times import as_timestamp_ntz
from tablesync.operators.history import join_as_of
from tablesync.operators.merge import ChangeFeed


def find_orphans(
    child_df: DataFrame,
    written_at: str,
    parent_df: DataFrame,
    parent_changes: DataFrame,
    feed: ChangeFeed,
    slice_rows: int | None = None,
) -> DataFrame:
    """Return child rows whose parent, matched on the feed's key, did not exist at ``written_at``.

    ``parent_df`` is a full snapshot taken before any changes. The added ``reason`` column is
    ``deleted``, ``not_yet`` if the parent only appears later, or ``unknown`` if it never appears.
    """
    key = quoted_col(feed.key)
    parent_keys = parent_df.select(key, lit(True).alias("_copied")).unionByName(
        parent_changes.select(key, lit(False).alias("_copied"))
    )
    initial_states = parent_keys.groupBy(key).agg(
        expr("if(any(_copied), 'exists', 'not_yet') AS reason")
    )
    valid_from = as_timestamp_ntz(parent_changes.schema, feed.changed_at).alias(
        "_since"
    )
    is_deleted = max_by(feed.is_delete, quoted_col(feed.sequence))
    state_changes = parent_changes.groupBy(key, valid_from).agg(
        when(is_deleted, "deleted").otherwise("exists").alias("reason")
    )
    state_history = state_changes.unionByName(initial_states, allowMissingColumns=True)
    joined_df = join_as_of(
        child_df, state_history, feed.key, written_at, "_since", slice_rows
    )
    return joined_df.fillna({"reason": "unknown"}).where(col("reason") != "exists")
