"""Maintenance jobs that rewrite a destination. Readers see the old data until a job completes."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from tablesync.errors import VerificationFailed
from tablesync.functions.columns import quoted_col, quoted
from tablesync.functions.times import (
    DAY,
    EPOCH,
    MICROSECOND,
    to_microseconds,
    as_timestamp_ntz,
    timestamp,
)
from tablesync.functions.windows import TimeWindow
from tablesync.operators.dedup import halve_duplicates, get_latest_per_key, except_all
from tablesync.session import collect_small, materialized
from tablesync.sinks.destination import (
    PARTITION_COLUMN,
    Destination,
    list_distinct_partitions,
)

_OVERLAP_JOURNAL = "bounds_undoubled"


def deduplicate(
    destination: Destination,
    key: str,
    loaded_at_column: str,
    count_as: str | None = None,
) -> None:
    """Keep only the latest row per key, optionally adding the key's row count as ``count_as``."""
    existing_df = destination.recover().read()
    input_df = existing_df.drop(count_as) if count_as else existing_df
    latest_df = get_latest_per_key(input_df, [key], [loaded_at_column], count_as)
    destination.replace(latest_df, destination.copy_notes_to)


def undo_window_overlap(
    destination: Destination,
    window_column: str,
    reference_bound: datetime,
    step: timedelta = DAY,
    first_start: datetime | None = None,
    last_end: datetime = datetime.max,
) -> None:
    """Remove the duplicates that closed windows create at shared bounds in a table without a key.

    Bounds fall at multiples of ``step`` from ``reference_bound``. Rows at ``first_start`` and
    ``last_end``, the outer bounds of the loaded windows, were loaded only once and are unchanged.
    Halving duplicates twice would lose rows, so repaired bounds are recorded in the destination's
    journal and skipped by later calls.
    """
    existing_df = destination.recover().read()
    event_time = as_timestamp_ntz(existing_df.schema, window_column)
    is_on_bound = (
        pmod(
            to_microseconds(event_time - timestamp(reference_bound)),
            lit(step // MICROSECOND),
        )
        == 0
    )
    since = first_start + MICROSECOND if first_start else datetime.min
    is_on_inner_bound = is_on_bound & TimeWindow(
        since, last_end, closed=False
    ).contains(event_time)
    epoch_micros = to_microseconds(event_time - timestamp(EPOCH))
    bounds = collect_small(
        existing_df.where(is_on_inner_bound).select(epoch_micros).distinct(), "bounds"
    )
    pending_bounds = sorted(
        {bound for (bound,) in bounds}.difference(
            *destination.entries(_OVERLAP_JOURNAL)
        )
    )
    if not pending_bounds:
        return

    def record_repaired_bounds(staged: Destination) -> None:
        destination.copy_notes_to(staged)
        staged.add_entry(_OVERLAP_JOURNAL, pending_bounds)

    destination.replace(
        halve_duplicates(existing_df, epoch_micros.isin(pending_bounds)),
        record_repaired_bounds,
    )


def fill_added_columns(
    destination: Destination, source_df: DataFrame, key: str, columns: Sequence[str]
) -> None:
    """Backfill ``columns`` from the source by joining on ``key``; unmatched rows get nulls.

    Source keys must be unique, and only the key and these columns are read. No rows are added or
    dropped and no other values change, so the backfill is idempotent.
    """
    existing_df = destination.recover().read().drop(*columns)
    lookup_df = source_df.select(*map(quoted, [key, *columns]))
    backfilled_df = existing_df.join(lookup_df, key, "left").select(
        *map(quoted, [*existing_df.columns, *columns])
    )

    def verify_count_and_copy_metadata(staged: Destination) -> None:
        if staged.read_without_values().count() != existing_df.count():
            raise VerificationFailed(
                f"the source holds a value of {key} more than once"
            )
        destination.copy_notes_to(staged)

    destination.replace(backfilled_df, verify_count_and_copy_metadata)


def propagate_deletes(
    destination: Destination, source_df: DataFrame, key: str, archive: Destination
) -> None:
    """Move destination rows whose key no longer exists in the source to the archive.

    Only keys are compared, and in a partitioned destination only the affected partitions are
    rewritten. The archive is written first, so an interruption loses no data, and a retry does not
    archive the same rows again.
    """
    existing_df = destination.recover().read()
    keys_df = existing_df.select(
        quoted_col(key), destination.part.alias(PARTITION_COLUMN)
    )
    unmatched_df = (
        keys_df.where(quoted_col(key).isNotNull())
        .distinct()
        .join(source_df, key, "left_anti")
    )
    # Materialize the deleted keys so Spark knows their size: it can broadcast a small set, or
    # split skewed partitions when joining against a large one.
    with materialized(unmatched_df) as deleted_keys_df:
        partitions = list_distinct_partitions(deleted_keys_df)
        if not partitions:
            return

        def join_deleted_keys(df: DataFrame, how: str) -> DataFrame:
            return df.join(deleted_keys_df, key, how).select(
                *map(quoted, existing_df.columns)
            )

        to_archive_df = join_deleted_keys(
            destination.read_parts(partitions), "left_semi"
        )
        if archive.recover().exists():
            to_archive_df = except_all(
                to_archive_df, join_deleted_keys(archive.read(), "left_semi")
            )
        archive.append(to_archive_df)
        destination.rewrite_parts(
            partitions, lambda df: join_deleted_keys(df, "left_anti")
        )


def roll_back_loads(
    destination: Destination,
    loaded_at_column: str,
    cutoff: datetime,
    window_column: str,
    rollback_log: Destination,
) -> None:
    """Delete rows loaded after ``cutoff``, rewriting only the affected partitions, if any.

    Each rolled-back load is first recorded in ``rollback_log`` with its row count and the
    ``window_column`` range that needs to be reloaded.
    """
    existing_df = destination.recover().read()
    is_after_cutoff = as_timestamp_ntz(
        existing_df.schema, loaded_at_column
    ) > timestamp(cutoff)
    event_time = as_timestamp_ntz(existing_df.schema, window_column)
    partition_stats_df = (
        existing_df.where(is_after_cutoff)
        .groupBy(quoted_col(loaded_at_column), destination.part.alias(PARTITION_COLUMN))
        .agg(
            count("*").alias("rows"),
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
        )
    )
    with materialized(partition_stats_df) as stats_df:
        partitions = list_distinct_partitions(stats_df)
        if not partitions:
            return
        loads_df = stats_df.groupBy(quoted_col(loaded_at_column)).agg(
            F.sum("rows").alias("rows_removed"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
        rollback_log.append(
            loads_df.subtract(rollback_log.read())
            if rollback_log.recover().exists()
            else loads_df
        )
    destination.rewrite_parts(
        partitions, lambda df: df.where(~is_after_cutoff | is_after_cutoff.isNull())
    )
