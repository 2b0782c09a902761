"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table with the token counts of the corpus's frequent
pre-tokens. The second is a per-worker cache. Pre-tokens that miss both are encoded. The tiers
affect only performance, never the counts, and no data is shuffled by pre-token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id

from tablesync.llm.bpe import encode_words
from tablesync.llm.execution import (
    broadcast_with_code,
    make_batched_udf,
    slices,
    sanitize_text,
    expand_struct,
)
from tablesync.llm.pretokens import flat_bytes
from tablesync.llm.segments import DictionaryEncoded, segment_sums, to_lists
from tablesync.llm.vocabulary import Vocabulary

MAX_TABLE_ENTRIES = 1 << 16
CACHE_ENTRIES = 1 << 19
MAX_CACHED_LENGTH = 64
MERGED_AT_ONCE = 32

# A key packs a pre-token's bytes and length into two 64-bit words, so it is unique to that pre-token.
KEY_BYTES = 15

_SUMMARY_SCHEMA = "words array<binary>, counts array<long>"
_FILES_PER_SUMMARY = 16
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    table: TokenCountTable | None = None,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` (matching ``encode``) for each full text.

    Null and empty texts count as 0, duplicate rows are preserved, and an empty input returns no
    rows. If ``table`` is omitted, it is built from ``docs`` first. Any table built with the same
    vocabulary gives the same counts, so reusing one avoids that extra scan.
    """
    counter = TokenCounter(
        vocabulary, table or build_token_count_table(docs, vocabulary, text)
    )
    return_type = "struct<n_bytes: long, n_tokens: long>"
    return expand_struct(
        docs,
        make_batched_udf(docs.sparkSession, counter, return_type)(sanitize_text(text)),
    )


def build_token_count_table(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    entries: int = MAX_TABLE_ENTRIES,
) -> TokenCountTable:
    """Scan all of ``docs`` and precompute token counts for up to ``entries`` frequent pre-tokens.

    Each task aggregates many files into one summary row of bounded size. At most ``MERGED_AT_ONCE``
    summaries are collected to the driver; above that, they are first merged by tree aggregation.
    """
    spark = docs.sparkSession
    splitter = broadcast_with_code(spark, vocabulary.splitter)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in slices(batch.column(0)))
        return _summary(
            (_count_short_pretokens(splitter.value.split(chunk)) for chunk in chunks),
            entries,
        )

    def merge_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        return _summary(map(_unpack_summary, rows), entries)

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        len(docs.inputFiles()) // _FILES_PER_SUMMARY,
    )
    summaries = (
        docs.select(sanitize_text(text))
        .coalesce(num_partitions)
        .mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
    )
    while num_partitions > MERGED_AT_ONCE:
        num_partitions = -(-num_partitions // MERGED_AT_ONCE)
        partition_id = pmod(spark_partition_id(), lit(num_partitions))
        summaries = summaries.repartitionById(num_partitions, partition_id).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    words = [
        _unpack_summary(row)["word"]
        for row in merge_summaries(summaries.toArrow().to_batches())
    ]
    top_words = words[0].combine_chunks() if words else pa.array([], pa.binary())
    return TokenCountTable.of(
        top_words, encode_words(vocabulary, top_words).value_lengths().to_numpy()
    )


@dataclass(frozen=True)
class TokenCountTable:
    """An open-addressing hash table from short pre-tokens to token counts (17 bytes per slot)."""

    keys: np.ndarray
    lengths: np.ndarray  # 0 marks an empty slot

    @classmethod
    def of(cls, words: pa.BinaryArray, token_counts: np.ndarray) -> TokenCountTable:
        """Build a table of distinct words of up to ``KEY_BYTES``, with a load factor of at most 0.5."""
        capacity = 2 << max(len(words) - 1, 0).bit_length()
        table = cls(np.zeros((capacity, 2), np.uint64), np.zeros(capacity, np.uint8))
        pending, keys = _pack_short_keys(words)
        slots = table._home(keys)
        while len(pending):
            inserted = np.zeros(len(pending), bool)
            inserted[np.unique(slots, return_index=True)[1]] = True
            inserted &= table.lengths[slots] == 0
            table.keys[slots[inserted]] = keys[inserted]
            table.lengths[slots[inserted]] = token_counts[pending[inserted]]
            pending = pending[~inserted]
            keys = keys[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return table

    def look_up(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the token count of each word, or 0 if it is not in the table."""
        token_counts = np.zeros(len(words), np.int64)
        pending, keys = _pack_short_keys(words)
        slots = self._home(keys)
        while len(pending):
            stored_counts = self.lengths[slots]
            key_matches = self.keys[slots] == keys
            hit = key_matches[:, 0] & key_matches[:, 1]
            token_counts[pending[hit]] = stored_counts[hit]
            collisions = np.flatnonzero(~hit & (stored_counts > 0))
            pending = pending[collisions]
            keys = keys[collisions]
            slots = (slots[collisions] + 1) % len(self.lengths)
        return token_counts

    def _home(self, keys: np.ndarray) -> np.ndarray:
        shift = np.uint64(65 - len(self.lengths).bit_length())
        hashes = (
            keys[:, 0] * _HASH_MULTIPLIERS[0] >> np.uint64(7) ^ keys[:, 1]
        ) * _HASH_MULTIPLIERS[1]
        return (hashes >> shift).astype(np.int64)


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens per text. Each worker reuses its instance, so the cache persists across tasks."""

    vocabulary: Vocabulary
    table: TokenCountTable
    cache: dict[bytes, int] = field(default_factory=dict)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        pieces = self.vocabulary.splitter.split(texts)
        token_counts = self.table.look_up(pieces.distinct)
        misses = np.flatnonzero(token_counts == 0)
        token_counts[misses] = self._through_cache(pieces.distinct.take(misses))
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        n_tokens = segment_sums(token_counts[pieces.indices], pieces.offsets)
        return pa.StructArray.from_arrays([n_bytes, n_tokens], ["n_bytes", "n_tokens"])

    def _through_cache(self, words: pa.BinaryArray) -> np.ndarray:
        keys = words.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(self.cache.get, keys, repeat(0)), np.int64, len(keys)
        )
        misses = np.flatnonzero(token_counts == 0)
        token_counts[misses] = (
            encode_words(self.vocabulary, words.take(misses)).value_lengths().to_numpy()
        )
        cacheable = misses[
            pc.binary_length(words).to_numpy()[misses] <= MAX_CACHED_LENGTH
        ][:CACHE_ENTRIES]
        if len(self.cache) + len(cacheable) > CACHE_ENTRIES:
            self.cache.clear()
        self.cache.update(zip(keys[cacheable], token_counts[cacheable].tolist()))
        return token_counts


def _pack_short_keys(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and packed keys of the words that fit in ``KEY_BYTES``."""
    short_indices = np.flatnonzero(pc.binary_length(words).to_numpy() <= KEY_BYTES)
    data, offsets = flat_bytes(words.take(short_indices))
    byte_lengths = np.diff(offsets).astype(np.uint8)
    keys = np.zeros((len(short_indices), KEY_BYTES + 1), np.uint8)
    keys[np.arange(KEY_BYTES + 1, dtype=np.uint8) < byte_lengths[:, None]] = data
    keys[:, KEY_BYTES] = byte_lengths
    return short_indices, keys.view(np.uint64)


def _count_short_pretokens(pieces: DictionaryEncoded) -> pa.Table:
    counts = np.bincount(pieces.indices, minlength=len(pieces.distinct))
    word_counts = pa.table({"word": pieces.distinct, "count": counts})
    return word_counts.filter(
        pc.less_equal(pc.binary_length(pieces.distinct), KEY_BYTES)
    )


def _summary(
    count_tables: Iterable[pa.Table], entries: int
) -> Iterator[pa.RecordBatch]:
    """Merge word counts into one summary row, keeping the top ``entries`` after each merge."""
    acc = []
    for word_counts in count_tables:
        groups = pa.concat_tables([*acc, word_counts]).group_by(
            "word", use_threads=False
        )
        totals = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        if len(totals) > entries:
            totals = totals.take(
                np.argpartition(-totals["count"].to_numpy(), entries)[:entries]
            )
        acc = [totals]
    for totals in acc:
        list_arrays = [
            to_lists(column.combine_chunks(), [0, len(totals)])
            for column in totals.columns
        ]
        yield pa.record_batch(list_arrays, ["words", "counts"])


def _unpack_summary(summary: pa.RecordBatch) -> pa.Table:
    return pa.table(
        {"word": summary["words"].flatten(), "count": summary["counts"].flatten()}
    )
