"""Maintain one current row per key: upserts, change data capture (CDC) and snapshot diffs.

A merge follows the same steps at any scale. It materializes the batch so that Spark can decide
whether to broadcast it, which avoids shuffling or sorting the target by key. An unpartitioned
destination is replaced in full; otherwise only the partitions affected by the batch's keys are.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from tablesync.functions.columns import quoted_col, pack_columns, quoted
from tablesync.operators.dedup import get_latest_per_key
from tablesync.session import materialized
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import KeyRangeDestination

LAST_CHANGE = "last_change"
IS_DELETED = "is_deleted"


def merge_by_key(
    destination: Destination, df: DataFrame, key: str, outcome_as: str | None = None
) -> None:
    """Upsert ``df`` into the destination by ``key``.

    Keys must be unique on both sides. ``outcome_as`` names a string column of the destination in
    which each incoming row is marked ``inserted``, ``updated`` or ``unchanged``.
    """
    df = destination.placed(df)
    value_cols = [name for name in df.columns if name != key]
    new_values = col("_new")
    updates = {name: new_values[name] for name in value_cols}
    if outcome_as:
        updates[outcome_as] = (
            when(col("_is_stored").isNull(), "inserted")
            .when(pack_columns(value_cols) == new_values, "unchanged")
            .otherwise("updated")
        )
    merge_exprs = {
        name: when(new_values.isNull(), quoted_col(name)).otherwise(value)
        for name, value in updates.items()
    }

    def upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        packed_df = source_df.select(
            quoted_col(key), pack_columns(value_cols).alias("_new")
        )
        existing_df = target_df.withColumn("_is_stored", lit(True)).join(
            packed_df, key, "left"
        )
        inserts_df = packed_df.join(
            target_df.join(packed_df, key, "left_semi"), key, "left_anti"
        )
        combined_df = existing_df.unionByName(inserts_df, allowMissingColumns=True)
        return combined_df.withColumns(merge_exprs).select(
            *map(quoted, target_df.columns)
        )

    _rewrite_matching_partitions(destination, df, key, upsert)


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed`` between two table snapshots.

    For a changed key, ``changed_columns`` lists the ``compare_cols`` that differ.
    """
    before, after = col("_old"), col("_new")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = (
        when(~before[name].eqNullSafe(after[name]), name) for name in compare_cols
    )
    return (
        old_df.select(quoted_col(key), pack_columns(compare_cols).alias("_old"))
        .join(
            new_df.select(quoted_col(key), pack_columns(compare_cols).alias("_new")),
            key,
            "full",
        )
        .where(~before.eqNullSafe(after))
        .select(
            quoted_col(key),
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for a CDC feed in which each change carries the row's full after-image.

    For each ``key``, the change with the greatest ``changed_at`` wins, with ties broken by the
    greatest ``sequence``; neither may be null. A change whose ``operation`` equals ``delete``
    removes the row.
    """

    key: str
    changed_at: str
    sequence: str
    operation: str
    delete: str = "D"

    @property
    def is_delete(self) -> Column:
        return quoted_col(self.operation).eqNullSafe(self.delete)

    def winners(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key."""
        return get_latest_per_key(
            changes_df, [self.key], [self.changed_at, self.sequence]
        )

    def apply(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return ``df`` with all changes in ``changes_df`` applied."""
        latest_df = self.winners(changes_df)
        unchanged_df = df.join(latest_df, self.key, "left_anti")
        upserts_df = latest_df.where(~self.is_delete).select(*map(quoted, df.columns))
        return upserts_df.unionByName(unchanged_df)


class CurrentCopy:
    """A table replica that is kept up to date by merging CDC batches.

    Each row records its last change, and deleted rows remain as tombstones. Batches may therefore
    arrive late, out of order or more than once, and a stale change never restores a deleted row.

    With ``keys_per_folder``, the replica is range-partitioned by its integer key, and a batch
    rewrites only the affected ranges. With ``keep_batches``, data written by this instance is
    deleted once that many later batches have replaced data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: ChangeFeed,
        keys_per_folder: int | None = None,
        keep_batches: int | None = None,
    ):
        if keys_per_folder:
            self._stored = KeyRangeDestination(spark, path, feed.key, keys_per_folder)
        else:
            self._stored = Destination(spark, path)
        if keep_batches is not None:
            self._stored.keeping(keep_batches)
        self._feed = feed

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Initialize from a full snapshot with unique keys and the feed's ``changed_at`` column."""
        cdc_cols = {LAST_CHANGE: lit(None).cast("bigint"), IS_DELETED: lit(False)}
        self._stored.replace(self._stored.placed(snapshot_df.withColumns(cdc_cols)))

    def merge(self, changes_df: DataFrame) -> None:
        """Apply a batch of changes. After a partial failure, retry the batch to complete it."""
        feed = self._feed
        cdc_cols = {
            LAST_CHANGE: quoted_col(feed.sequence).cast("bigint"),
            IS_DELETED: feed.is_delete,
        }
        latest_df = self._stored.placed(feed.winners(changes_df).withColumns(cdc_cols))
        _rewrite_matching_partitions(self._stored, latest_df, feed.key, self._newest)

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return (
            self.read_with_markers()
            .where(~col(IS_DELETED))
            .drop(LAST_CHANGE, IS_DELETED)
        )

    def read_with_markers(self) -> DataFrame:
        """Return all rows, including tombstones, with ``last_change`` and ``is_deleted``."""
        schema = self._stored.file_schema()
        return self._stored.read(schema).select(*map(quoted, schema.names))

    def _newest(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        key = self._feed.key
        # Any change takes precedence over the initial snapshot, regardless of timestamps.
        is_change = col(LAST_CHANGE).isNotNull().alias("is_change")
        version = struct(is_change, quoted_col(self._feed.changed_at), LAST_CHANGE)
        source_versions_df = source_df.select(
            quoted_col(key).alias("_key"), version.alias("_age")
        )
        same_key = quoted_col(key).eqNullSafe(col("_key"))
        is_outdated = version < col("_age")
        unchanged_df = target_df.join(
            source_versions_df, same_key & is_outdated, "left_anti"
        )
        stale_keys_df = target_df.join(
            source_versions_df, same_key & ~is_outdated
        ).select("_key")
        upserts_df = source_df.join(stale_keys_df, same_key, "left_anti")
        return unchanged_df.unionByName(
            upserts_df.select(*map(quoted, target_df.columns))
        )


def _rewrite_matching_partitions(
    destination: Destination,
    df: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions affected by the keys in ``df``, merging it in with ``merge_fn``."""
    with materialized(df) as source_df:
        if partitions := destination.recover().parts_with_keys(source_df, key):
            destination.rewrite_parts(
                partitions, lambda target_df: merge_fn(target_df, source_df)
            )
