"""Spot checks of a destination using a deterministic, hash-based sample of keys."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tablesync.audits.reconcile import Reconciliation
from tablesync.functions.columns import quoted_col, pack_columns
from tablesync.sinks.destination import Destination

MATCH_STATUSES = ("same", "different", "missing")


def spot_check(
    reconciliation: Reconciliation,
    compare_columns: Sequence[str],
    loaded_at: str,
    one_in: int,
    verdicts: Destination,
    seed: int = 0,
) -> DataFrame:
    """Estimate how many source rows are ``same``, ``different`` or ``missing`` in the destination.

    Rows are sampled by key hash with probability ``1 / one_in``, so the sample is independent of
    row order and consistent across both sides, which are filtered before the shuffle. The match
    status of each sampled key is written to ``verdicts``; the result has one row per status.
    """
    key = quoted_col(reconciliation.key)
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key.cast("string")), 1)
    is_sampled = key_hash <= (2**63 - 1) // one_in
    latest_df = replace(
        reconciliation, landed=reconciliation.landed.where(is_sampled)
    ).newest_copies(compare_columns, loaded_at)
    sample_df = reconciliation.source.where(is_sampled).select(
        key, pack_columns(compare_columns).alias("_source")
    )
    match_status = expr(
        "if(_landed IS NULL, 'missing', if(_landed = _source, 'same', 'different'))"
    )
    verdicts.replace(
        sample_df.join(latest_df, reconciliation.key, "left").select(
            key, match_status.alias("verdict")
        )
    )

    counts_df = verdicts.read().agg(
        *(count_if(col("verdict") == status).alias(status) for status in MATCH_STATUSES)
    )
    return counts_df.unpivot(
        [], list(MATCH_STATUSES), "verdict", "sampled_rows"
    ).withColumns(
        {
            "estimated_rows": col("sampled_rows") * one_in,
            "source_rows": reconciliation.source.select(count("*")).scalar(),
        }
    )
