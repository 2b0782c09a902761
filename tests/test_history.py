"""Test per-key history operators against Python reference implementations, with and without slicing."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablesync.audits.orphans import find_orphans
from tablesync.functions.times import HOUR
from tablesync.operators.history import build_validity_intervals
from tablesync.operators.merge import ChangeFeed
from tablesync.operators.ordered import OrderedGroups
from tests.helpers import assert_rows_equal, march

FEED = ChangeFeed(key="id", changed_at="at", sequence="no", operation="op")
CHANGE_SCHEMA = "id int, at timestamp_ntz, no int, op string, tier string"
INITIAL_SNAPSHOT = [(0, "a"), (1, None), (2, "b"), (20, "a")]

# Small slices put a slice boundary next to almost every row of the hot key.
parametrize_slice_rows = pytest.mark.parametrize("slice_rows", [None, 4, 40])


def generate_skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 0.6 else rng.randrange(25)


def generate_changes() -> list[tuple]:
    rng = random.Random(1)
    changes = [
        (
            generate_skewed_key(rng) % 12,
            march(9) + rng.randrange(150) * HOUR,
            sequence,
            rng.choice("UUUUUUID"),
            rng.choice(["a"] * 8 + ["A", None]),
        )
        for sequence in range(400)
    ]
    return changes + changes[:40]


def reference_intervals(changes: list[tuple]) -> list[list]:
    deduplicated = {(key, at): (op, tier) for key, at, _, op, tier in sorted(changes)}
    intervals = defaultdict(
        list, {key: [[key, 1, tier, None, None]] for key, tier in INITIAL_SNAPSHOT}
    )
    for (key, at), (op, tier) in deduplicated.items():
        key_intervals = intervals[key]
        is_open = bool(key_intervals) and key_intervals[-1][-1] is None
        if is_open and op != "D" and key_intervals[-1][2] == tier:
            continue
        if is_open:
            key_intervals[-1][-1] = at
        if op != "D":
            key_intervals.append([key, len(key_intervals) + 1, tier, at, None])
    return sum(intervals.values(), [])


def reference_unmatched_reason(
    changes: list[tuple], key: int, written_at
) -> str | None:
    key_changes = sorted(change for change in changes if change[0] == key)
    prior_ops = [op for _, at, _, op, _ in key_changes if at <= written_at]
    if prior_ops:
        return "deleted" if prior_ops[-1] == "D" else None
    if key in dict(INITIAL_SNAPSHOT):
        return None
    return "not_yet" if key_changes else "unknown"


@parametrize_slice_rows
def test_validity_intervals_match_reference(frame, slice_rows):
    changes = generate_changes()
    snapshot_df = frame("id int, tier string", INITIAL_SNAPSHOT)
    intervals_df = build_validity_intervals(
        snapshot_df, frame(CHANGE_SCHEMA, changes), FEED, ["tier"], slice_rows
    )
    assert_rows_equal(intervals_df, reference_intervals(changes))


@parametrize_slice_rows
def test_orphans_match_reference(frame, slice_rows):
    rng = random.Random(2)
    changes = generate_changes()
    rows = [
        (n, generate_skewed_key(rng), march(8) + rng.randrange(200) * HOUR)
        for n in range(600)
    ]
    payments_df = frame("n int, id int, written timestamp_ntz", rows)
    parents_df = frame("id int, tier string", INITIAL_SNAPSHOT)

    orphans_df = find_orphans(
        payments_df,
        "written",
        parents_df,
        frame(CHANGE_SCHEMA, changes),
        FEED,
        slice_rows,
    )
    classified_rows = [
        (*row, reference_unmatched_reason(changes, *row[1:])) for row in rows
    ]
    assert {row[-1] for row in classified_rows} == {
        None,
        "deleted",
        "not_yet",
        "unknown",
    }
    assert_rows_equal(orphans_df, [row for row in classified_rows if row[-1]])


def test_hot_key_is_split_into_balanced_slices(spark):
    skewed_df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    sliced_df = OrderedGroups(skewed_df, "key", "id", slice_rows=2_000).rows
    (max_slice_size,) = (
        sliced_df.groupBy("key", "_slice").count().select(F.max("count")).first()
    )
    assert 1_000 < max_slice_size < 4_000
