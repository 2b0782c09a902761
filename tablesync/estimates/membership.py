"""A Bloom filter of landed keys, stored as a table so it need not fit on a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to one block, a
row of eight 64-bit words, and sets one bit in each word. Building is an aggregation and lookup is
a join, which Spark runs as a broadcast join for small filters and a shuffle join otherwise.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tablesync.functions.columns import quoted_col, quoted
from tablesync.sinks.destination import Destination

WORDS_PER_BLOCK = 8

# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

_BLOCKS_METADATA_KEY = "blocks"


class BloomFilter:
    """A probabilistic set of keys that allows false positives but never false negatives."""

    def __init__(self, spark: SparkSession, path: str):
        self._blocks = Destination(spark, path)

    def build(self, df: DataFrame, key: str) -> None:
        """Rebuild the filter from the keys in ``df``, sizing it by the row count."""
        block_count = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
        word_aggs = (
            expr(f"bit_or({_bit_mask_sql(i)}) AS _word_{i}")
            for i in range(WORDS_PER_BLOCK)
        )
        blocks_df = (
            df.select(*_hash_key(key, block_count)).groupBy("_block").agg(*word_aggs)
        )
        self._blocks.replace(
            blocks_df,
            lambda staged: staged.write_note(_BLOCKS_METADATA_KEY, block_count),
        )

    def certainly_absent(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        hashed_df = df.select(
            "*", *_hash_key(key, self._blocks.read_note(_BLOCKS_METADATA_KEY))
        )
        any_bit_unset = " OR ".join(
            f"(coalesce(_word_{i}, 0) & {_bit_mask_sql(i)}) = 0"
            for i in range(WORDS_PER_BLOCK)
        )
        absent_df = hashed_df.join(self._blocks.read(), "_block", "left").where(
            any_bit_unset
        )
        return absent_df.select(*map(quoted, df.columns))


def _hash_key(key: str, block_count: int) -> tuple[Column, Column]:
    # Cast to string so a key has the same hash regardless of its integer type.
    key_hash = xxhash64(quoted_col(key).cast("string"))
    return pmod(xxhash64(key_hash), lit(block_count)).alias("_block"), key_hash.alias(
        "_bits"
    )


def _bit_mask_sql(word_index: int) -> str:
    """Return SQL for a key's single-bit mask in a word, selected by six bits of its hash."""
    return f"shiftleft(1L, int(shiftrightunsigned(_bits, {6 * word_index}) & 63))"
