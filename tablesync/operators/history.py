"""Reconstruct point-in-time row state from an initial snapshot and subsequent changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tablesync.functions.columns import quoted_col, pack_columns, quoted, row_hash
from tablesync.functions.times import as_timestamp_ntz
from tablesync.operators.dedup import get_latest_per_key
from tablesync.operators.merge import ChangeFeed
from tablesync.operators.ordered import OrderedGroups
from tablesync.session import materialize


def build_validity_intervals(
    snapshot_df: DataFrame,
    changes_df: DataFrame,
    feed: ChangeFeed,
    tracked_cols: Sequence[str],
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Build SCD Type 2 history, with one row per key and interval of unchanged ``tracked_cols``.

    The output has the key, ``version_no``, the tracked columns, ``valid_from`` (null for rows from
    the initial snapshot) and ``valid_to`` (exclusive, null while open). A delete closes an interval
    without opening a new one. If changes to a key share a timestamp, the highest sequence wins.
    """
    key = quoted_col(feed.key)
    events_df = changes_df.select(
        key,
        as_timestamp_ntz(changes_df.schema, feed.changed_at).alias("valid_from"),
        quoted_col(feed.sequence).alias("_sequence"),
        when(~feed.is_delete, pack_columns(tracked_cols)).alias("_values"),
    )
    deduped_df = get_latest_per_key(
        events_df, [feed.key, "valid_from"], ["_sequence"]
    ).drop("_sequence")
    initial_df = snapshot_df.select(key, pack_columns(tracked_cols).alias("_values"))
    states_df = materialize(
        deduped_df.unionByName(initial_df, allowMissingColumns=True)
    )

    # Wrap in structs so that a null timestamp sorts first and a deleted state is a non-null value.
    state = struct("_values")
    event_time = col("_time")
    timeline_df = states_df.withColumn("_time", struct("valid_from"))
    groups = OrderedGroups(timeline_df, feed.key, "_time", rows_per_slice)
    transitions_df = groups.previous(groups.rows, state, "_before").where(
        "NOT _values <=> _before._values"
    )
    transitions_df = groups.following(transitions_df, event_time, "_next")
    transitions_df = groups.running_count(
        transitions_df, col("_values").isNotNull(), "version_no"
    )
    return transitions_df.where("_values IS NOT NULL").selectExpr(
        quoted(feed.key),
        "version_no",
        "_values.*",
        "valid_from",
        "_next.valid_from AS valid_to",
    )


def join_as_of(
    df: DataFrame,
    states_df: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Join each row to the value columns of its key's latest state as of ``time_col``.

    A state is valid from ``valid_from_col``, or from the beginning if that is null. State
    timestamps must be unique per key. Unmatched rows get nulls. Both sides are unioned and sorted
    into one timeline, which avoids a join explosion on keys with many rows and many states.
    """
    value_cols = [
        name for name in states_df.columns if name not in (key, valid_from_col)
    ]
    # States sort before rows with the same timestamp; the hash lets such rows split across slices.
    state_events_df = materialize(states_df).select(
        quoted_col(key),
        _position(
            as_timestamp_ntz(states_df.schema, valid_from_col), lit(None).cast("bigint")
        ),
        pack_columns(value_cols).alias("_state"),
    )
    row_events_df = df.select(
        quoted_col(key),
        _position(as_timestamp_ntz(df.schema, time_col), row_hash(df.schema)),
        pack_columns(df.columns).alias("_row"),
    )
    timeline_df = state_events_df.unionByName(row_events_df, allowMissingColumns=True)
    groups = OrderedGroups(timeline_df, key, "_time", rows_per_slice)
    matched_df = groups.last_known(groups.rows, col("_state"), "_latest")
    return matched_df.where("_row IS NOT NULL").select("_row.*", "_latest.*")


def _position(event_time: Column, tiebreaker: Column) -> Column:
    return struct(event_time.alias("time"), tiebreaker.alias("tie_break")).alias(
        "_time"
    )
