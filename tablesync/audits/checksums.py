"""Checksums for comparing the contents of two tables without shuffling their rows."""

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.errors import VerificationFailed
from tablesync.functions.columns import quoted_col, row_hash
from tablesync.session import collect_small


class Checksum(NamedTuple):
    """A group's row count and the sum of its 64-bit row hashes.

    The sum is independent of row order and, unlike XOR, duplicate rows do not cancel out.
    """

    rows: int
    hash_sum: int


EMPTY_CHECKSUM = Checksum(0, 0)


def compute_group_checksums(df: DataFrame, group_column: str) -> DataFrame:
    """Return ``rows`` and ``hash_sum`` per ``group_column`` value, independent of column order."""
    hash_col = row_hash(df.schema).cast("decimal(28,0)")
    agg_exprs = F.count("*").alias("rows"), F.sum(hash_col).alias("hash_sum")
    return df.groupBy(quoted_col(group_column)).agg(*agg_exprs)


def collect_checksums(df: DataFrame, group_column: str) -> dict[Any, Checksum]:
    """Collect the checksum for each value of a low-cardinality column, such as a date."""
    groups = collect_small(compute_group_checksums(df, group_column), "groups")
    return {value: Checksum(count, int(hash_sum)) for value, count, hash_sum in groups}


def find_mismatched_groups(
    left: Mapping[Any, Checksum], right: Mapping[Any, Checksum]
) -> set:
    """Return the groups that are missing from either side or whose checksums differ."""
    return {group for group in {*left, *right} if left.get(group) != right.get(group)}


def verify_checksums(
    df: DataFrame, group_column: str, expected: Mapping[Any, Checksum]
) -> None:
    """Raise ``VerificationFailed`` unless the checksums of ``df`` exactly match ``expected``."""
    if mismatched := find_mismatched_groups(
        collect_checksums(df, group_column), expected
    ):
        example = min(map(str, mismatched))
        raise VerificationFailed(
            f"{len(mismatched)} values of {group_column} differ, such as {example}"
        )
