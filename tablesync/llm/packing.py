"""Pack documents into padded batches, using length buckets that minimize padding.

Sequences are padded to the upper bound of their bucket. The bounds come from dynamic programming
over the length histogram, and each bucket is split into batches with a fixed token budget.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from tablesync.functions.columns import quoted_col
from tablesync.llm.segments import lengths_to_offsets
from tablesync.llm.skew import with_group_position
from tablesync.session import collect_small, materialized


@dataclass(frozen=True)
class BatchShape:
    """Training batch limits: the maximum sequence length and tokens per batch, including padding.

    ``buckets`` caps the number of distinct padded lengths, and ``seed`` randomizes the order
    within each bucket.
    """

    max_length: int = 2048
    token_budget: int = 65536
    buckets: int = 16
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "a batch must hold the longest sequence, in at least one bucket"
            )


def pack_documents(
    docs: DataFrame,
    shape: BatchShape = BatchShape(),
    key: str = "doc_id",
    length: str = "n_tokens",
) -> DataFrame:
    """Split documents into sequences and assign them to batches, returning one row per sequence.

    A sequence is ``n_tokens`` tokens of ``doc_id`` starting at ``token_start``. It is padded to
    ``padded_length``, the bound of its ``bucket``, and fills row ``slot`` of batch ``batch_id``.
    Batch ids are consecutive from 0, and only the last batch of a bucket can be partial.

    A document longer than ``max_length`` becomes several sequences. One whose length is null, 0
    or negative gets a row with no tokens and a null batch assignment. Null keys and duplicate rows
    are packed normally, and sequences of equal length share a bucket. Other columns are ignored,
    and empty input produces no rows. The result does not depend on how the input is partitioned.
    """
    doc_length = greatest(quoted_col(length).cast("long"), lit(0))
    with materialized(
        docs.select(quoted_col(key).alias("doc_id"), doc_length.alias("size"))
    ) as doc_lengths_df:
        sequences = _split_into_sequences(doc_lengths_df, shape.max_length)
        histogram_df = sequences.where("n_tokens > 0").groupBy("n_tokens").count()
        histogram = sorted(collect_small(histogram_df, "lengths", shape.max_length))
        lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
        bounds = optimal_bounds(lengths, counts, shape.buckets)

        n_smaller_bounds = size(
            F.filter(_long_array_literal(bounds), lambda bound: bound < col("n_tokens"))
        )
        bucket = when(col("n_tokens") > 0, n_smaller_bounds)
        sort_key = xxhash64(lit(shape.seed), "doc_id", "token_start")
        bucketed_df = sequences.withColumns({"bucket": bucket, "draw": sort_key})
        positioned_df = with_group_position(
            bucketed_df, "bucket", ["draw", *sequences.columns]
        )

    batch_sizes = shape.token_budget // bounds
    bucket_sizes = np.diff(
        np.cumsum(counts)[np.searchsorted(lengths, bounds)], prepend=0
    )
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))
    batch_size = get(_long_array_literal(batch_sizes), "bucket")
    batch_in_bucket = call_function("div", col("position"), batch_size)
    return positioned_df.select(
        *sequences.columns,
        "bucket",
        get(_long_array_literal(bounds), "bucket").alias("padded_length"),
        (get(_long_array_literal(batch_offsets), "bucket") + batch_in_bucket).alias(
            "batch_id"
        ),
        (col("position") % batch_size).cast("int").alias("slot"),
    )


def optimal_bounds(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Choose up to ``n_buckets`` of the ascending ``lengths`` as bounds that minimize padding.

    ``min_cost[k, j]`` is the minimum number of tokens, including padding, needed to fit the
    sequences of the first ``j`` lengths into ``k`` buckets. Ties go to the smaller bounds.
    """
    n_buckets = min(n_buckets, len(lengths))
    prefix_sums = lengths_to_offsets(counts)
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    best_split = np.zeros_like(min_cost)
    for end in range(1, len(lengths) + 1):
        split_costs = (
            min_cost[:-1, :end]
            + (prefix_sums[end] - prefix_sums[:end]) * lengths[end - 1]
        )
        best_split[1:, end], min_cost[1:, end] = split_costs.argmin(
            axis=1
        ), split_costs.min(axis=1)

    bounds, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = best_split[bucket, end]
    return np.array(bounds[::-1], np.int64)


def _split_into_sequences(doc_lengths_df: DataFrame, max_length: int) -> DataFrame:
    last_token = greatest(col("size") - 1, lit(0))
    starts = explode(sequence(lit(0), last_token, lit(max_length)))
    remaining_tokens = col("size") - col("token_start")
    return doc_lengths_df.withColumn("token_start", starts).select(
        "doc_id",
        "token_start",
        least(remaining_tokens, lit(max_length)).alias("n_tokens"),
    )


def _long_array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<long>")
