"""Check length bucketing against brute force, and batch assignment within each bucket."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tablesync.llm.packing import BatchShape, optimal_bounds, pack_documents
from tablesync.llm.skew import with_group_position
from tests.helpers import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

TOKEN_COUNTS_SCHEMA = "doc_id bigint, n_tokens int"
BATCH_SHAPE = BatchShape(max_length=50, token_budget=200, buckets=3)


def total_padding(histogram: dict[int, int], bounds) -> int:
    return sum(
        n * (min(b for b in bounds if b >= length) - length)
        for length, n in histogram.items()
    )


def brute_force_min_padding(histogram: dict[int, int], buckets: int) -> int:
    *shorter_lengths, max_length = sorted(histogram)
    candidate_bounds = combinations(
        shorter_lengths, min(buckets - 1, len(shorter_lengths))
    )
    return min(
        total_padding(histogram, (*bounds, max_length)) for bounds in candidate_bounds
    )


@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9
    ),
    buckets=st.integers(1, 5),
)
def test_optimal_bounds_minimise_padding(histogram, buckets):
    bounds = optimal_bounds(*np.array(sorted(histogram.items())).T, buckets).tolist()
    assert len(bounds) <= buckets
    assert total_padding(histogram, bounds) == brute_force_min_padding(
        histogram, buckets
    )


def test_packs_each_token_once_into_full_batches_within_token_budget(frame):
    rng = random.Random(1)
    doc_lengths = {n: 7 if n % 3 == 0 else rng.randint(1, 170) for n in range(600)}
    docs = frame(TOKEN_COUNTS_SCHEMA, doc_lengths.items())
    rows = pack_documents(docs, BATCH_SHAPE).collect()

    token_offsets = defaultdict(list)
    batches = defaultdict(list)
    for row in rows:
        token_offsets[row.doc_id] += range(
            row.token_start, row.token_start + row.n_tokens
        )
        batches[row.batch_id, row.bucket, row.padded_length].append(row.slot)
    assert all(
        sorted(token_offsets[doc_id]) == list(range(length))
        for doc_id, length in doc_lengths.items()
    )
    assert sorted(batch_id for batch_id, _, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    free_slots = {
        key: BATCH_SHAPE.token_budget // key[2] - len(slots)
        for key, slots in batches.items()
    }
    assert min(free_slots.values()) == 0
    assert (
        max(
            Counter(
                bucket for (_, bucket, _), n_free in free_slots.items() if n_free
            ).values()
        )
        == 1
    )

    histogram = Counter(row.n_tokens for row in rows)
    assert sum(
        row.padded_length - row.n_tokens for row in rows
    ) == brute_force_min_padding(histogram, 3)
    assert_rows_equal(pack_documents(docs.repartition(7), BATCH_SHAPE), rows)


def test_handles_nulls_duplicates_and_conflicting_columns(frame):
    docs = frame(
        TOKEN_COUNTS_SCHEMA, [(1, None), (2, 0), (3, -4), (None, 5), (None, 5)]
    )
    packed = pack_documents(
        with_conflicting_columns(docs, "bucket", "size", "position", "serial"),
        BATCH_SHAPE,
    )
    unbatched_rows = [(doc_id, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)]
    assert_rows_equal(
        packed, [*unbatched_rows, (None, 0, 5, 0, 5, 0, 0), (None, 0, 5, 0, 5, 0, 1)]
    )


def test_splits_long_document_without_losing_tokens(frame):
    packed = pack_documents(frame(TOKEN_COUNTS_SCHEMA, [(1, 1_000_001)]), BATCH_SHAPE)
    assert_rows_equal(
        packed.agg(F.sum("n_tokens"), count_distinct("batch_id")), [(1_000_001, 5001)]
    )


def test_empty_input_produces_no_batches(frame):
    assert_rows_equal(pack_documents(frame(TOKEN_COUNTS_SCHEMA, []), BATCH_SHAPE), [])


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError):
        BatchShape(max_length=10, token_budget=9)


def test_skewed_group_with_ties_is_numbered_across_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(4000).selectExpr(
        "nullif(int(id < 10), 0) AS kind", "id div 3000 AS age"
    )
    numbered_df = with_group_position(df, "kind", ["age"])
    expected = [(1, 0, n) for n in range(10)] + [
        (None, int(n >= 2990), n) for n in range(3990)
    ]
    assert_rows_equal(numbered_df, expected)
    assert len(numbered_df.inputFiles()) == 8
