"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a vector of Hamming distances to ``PIVOTS``. By the triangle
inequality, the largest coordinate difference between two vectors is a lower bound on the distance
between their fingerprints. Pairs whose bound exceeds the limit are pruned; the rest are verified.

Pivot distances cluster around 32, which makes them poor partition keys. The table is instead
sharded by blocks of bits, such that fingerprints within the limit share at least one shard. An
oversized shard is resharded by its remaining bits, then split into chunks if it is still too large.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tablesync.functions.columns import quoted_col, row_hash
from tablesync.llm.components import union_find_roots, connected_components
from tablesync.llm.execution import ship_library, make_batched_udf, sanitize_text
from tablesync.llm.skew import deterministic_salt, with_group_min
from tablesync.session import collect_small, materialize, materialized

BITS = 64
HASH_SEED = 42

# Pivot fingerprints are the Walsh functions, any two of which differ in half of their bits.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(BITS))
        for row in range(BITS)
    ],
    np.uint64,
)

# Target number of fingerprints per shard, and the limit on each fingerprint's initial replication.
SHARD_ROWS = 64
MAX_SHARDS_PER_FINGERPRINT = 256

# A shard with more than MAX_CHUNKS chunks is resharded, up to MAX_REFINEMENTS times.
MAX_CHUNKS = 12
MAX_REFINEMENTS = 2

_SHINGLES_PER_BATCH = 1 << 15
_PIVOTS_PER_BATCH = 8


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate settings. ``piece_rows`` sets the chunk size and does not affect results."""

    shingle_words: int = 4
    max_distance: int = 4
    piece_rows: int = 1024

    def __post_init__(self):
        if (
            min(self.shingle_words, self.piece_rows) < 1
            or not 0 <= self.max_distance < BITS
        ):
            raise ValueError(
                f"sizes must be positive, and the distance from 0 to {BITS - 1}"
            )


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest
    key in the connected component. It is null only if all keys in the component are null. Null,
    empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, other columns are ignored, and an empty input returns no rows.
    """
    df = docs.select(quoted_col(key).alias("doc_id"), sanitize_text(text).alias("text"))
    return _assign_components(df, config)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row from each of the ``near_duplicate_groups``, with all its columns.

    The row with the smallest key is kept, with null keys sorted last. Ties are broken by row
    hash, and exact duplicates are reduced to one row.
    """
    temp_cols = [f"column_{i}" for i in range(len(docs.columns))]
    df = docs.select("*", quoted_col(key), sanitize_text(text)).toDF(
        *temp_cols, "key", "text"
    )
    row_id = struct(isnull("key"), "key", row_hash(df.select(temp_cols).schema))
    df = df.withColumn("doc_id", row_id)
    groups = _assign_components(df.select("doc_id", "text"), config)
    retained_ids = materialize(
        groups.where("doc_id = component_id").groupBy("doc_id").count()
    )

    deduped = df.join(retained_ids.where("count = 1"), "doc_id", "left_semi")
    duplicate_ids = retained_ids.where("count > 1")
    if not duplicate_ids.isEmpty():
        deduped = deduped.union(
            df.dropDuplicates(["doc_id"]).join(duplicate_ids, "doc_id", "left_semi")
        )
    return deduped.select(temp_cols).toDF(*docs.columns)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a text's signed 64-bit SimHash: the bitwise strict majority of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    majority = np.packbits(2 * bit_counts > num_shingles, bitorder="little")
    return int.from_bytes(majority, "little", signed=True)


def build_fingerprint_edges(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return edges connecting the values of a materialized, distinct ``fingerprint`` column.

    Two fingerprints are connected if and only if a path of near-duplicate pairs joins them.
    Each shard yields a spanning forest, so there are never more edges than sharded rows.
    """
    ship_library(fingerprints.sparkSession)
    masks = shard_masks(fingerprints.count(), config.max_distance)
    masked = fingerprints.select(
        explode(_long_array_literal(masks)).alias("mask"), "fingerprint"
    )
    return (
        _assign_bounded_shards(masked, config)
        .repartition("shard")
        .sortWithinPartitions("shard", bit_count("fingerprint"))
        .mapInArrow(partial(_link_shards, config.max_distance), "one long, other long")
    )


def shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    Bits are assigned to blocks round-robin, and each mask omits ``max_distance`` blocks. More
    blocks give wider masks and smaller shards, so the block count grows with the corpus.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > SHARD_ROWS * 2 ** (BITS * (num_blocks - max_distance) / num_blocks)
        and num_blocks < BITS
        and comb(num_blocks + 1, max_distance) <= MAX_SHARDS_PER_FINGERPRINT
    ):
        num_blocks += 1
    return [
        sum(blocks)
        for blocks in combinations(_blocks(-1, num_blocks), num_blocks - max_distance)
    ]


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per pivot and one column per fingerprint."""
    return np.stack([np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]).view(
        np.int8
    )


def iter_candidate_pairs(
    distances: np.ndarray, shards: np.ndarray, roots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-shard index pairs whose pivot distances all differ by at most ``max_distance``.

    Columns must be sorted by shard and distance to the first pivot. Each is compared with later
    columns only until that distance alone rules them out. Pairs with equal ``roots`` at the time
    of comparison are already connected and are skipped.
    """
    left, offset = np.arange(len(shards)), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(shards)]
        in_range = distances[0, left + offset] - distances[0, left] <= max_distance
        left = left[in_range & (shards[left + offset] == shards[left])]
        candidates = left[roots[left] != roots[left + offset]]
        for start in range(0, len(distances), _PIVOTS_PER_BATCH):
            batch = distances[start : start + _PIVOTS_PER_BATCH]
            diffs = np.abs(
                batch.take(candidates, axis=1) - batch.take(candidates + offset, axis=1)
            )
            candidates = candidates[diffs.max(axis=0) <= max_distance]
        yield candidates, candidates + offset


def _assign_components(df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign each row a fingerprint and component ID, deduplicating fingerprints before matching."""
    simhash_udf = make_batched_udf(
        df.sparkSession, partial(_compute_fingerprints, config), "long"
    )
    fingerprints = materialize(
        df.select("doc_id", simhash_udf(col("text")).alias("fingerprint"))
    )
    fingerprints = fingerprints.withColumn(
        "salt", deterministic_salt("doc_id", "_metadata.row_index")
    )
    summaries = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), collect_set("salt").alias("salts")
    )
    with materialized(summaries) as distinct:
        roots = connected_components(build_fingerprint_edges(distinct, config))
        with_roots = distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
        components = materialize(
            with_group_min(
                with_roots, "root", "first_id", spread_by="fingerprint"
            ).select(
                "fingerprint",
                explode("salts").alias("salt"),
                col("minimum").alias("component_id"),
            )
        )
    labelled = fingerprints.join(components, ["fingerprint", "salt"])
    return labelled.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprints(config: SimHashConfig, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [compute_simhash(text, config.shingle_words) for text in encoded], pa.int64()
    )


def _blocks(mask: int, num_blocks: int) -> list[int]:
    """Split the set bits of a signed mask round-robin into ``num_blocks`` masks."""
    bits = [bit for bit in np.left_shift(1, np.arange(BITS)).tolist() if mask & bit]
    return [sum(bits[start::num_blocks]) for start in range(num_blocks)]


def _long_array_literal(masks: list[int]) -> Column:
    return lit(masks).cast("array<long>")


def _assign_bounded_shards(
    masked: DataFrame, config: SimHashConfig, refinements_left: int = MAX_REFINEMENTS
) -> DataFrame:
    """Return ``shard`` and ``fingerprint``, limiting shard size to about twice ``piece_rows``."""
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    sharded = masked.withColumn("shard", xxhash64("mask", masked_bits))
    num_chunks = ceil(count("*") / config.piece_rows).alias("pieces")
    oversized = materialize(
        sharded.groupBy("shard", "mask").agg(num_chunks).where("pieces > 2")
    )
    with_sizes = sharded.join(oversized, ["shard", "mask"], "left")
    needs_reshard = col("pieces") > MAX_CHUNKS
    coarse_masks = collect_small(
        oversized.where(needs_reshard).select("mask").distinct(), "masks"
    )
    if not coarse_masks or not refinements_left:
        return _split_oversized_shards(with_sizes)

    # Near duplicates that match under a mask also match in at least one block of the other bits.
    masks = [mask for (mask,) in coarse_masks]
    num_blocks = config.max_distance + 1
    wider_masks = array(
        *(
            _long_array_literal([mask | bits for bits in _blocks(~mask, num_blocks)])
            for mask in masks
        )
    )
    new_masks = when(
        needs_reshard,
        map_from_arrays(_long_array_literal(masks), wider_masks)[col("mask")],
    )
    refined = with_sizes.select(
        explode(new_masks.otherwise(array("mask"))).alias("mask"), "fingerprint"
    )
    return _assign_bounded_shards(refined, config, refinements_left - 1)


def _split_oversized_shards(df: DataFrame) -> DataFrame:
    """Split each oversized shard into one shard per pair of chunks, leaving other shards intact."""
    chunk_id = pmod(xxhash64("fingerprint"), "pieces")
    other_chunks = array_remove(sequence(lit(0), col("pieces") - 1), chunk_id)
    pair_id = xxhash64(
        "shard", least(chunk_id, "partner"), greatest(chunk_id, "partner")
    )
    paired = df.withColumn("partner", explode_outer(other_chunks))
    return paired.select(pair_id.alias("shard"), "fingerprint")


def _link_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shards, signed in _rebatch_by_shard(batches):
        unsigned = signed.view(np.uint64)
        roots = np.arange(len(signed))
        for left, right in iter_candidate_pairs(
            pivot_distances(unsigned), shards, roots, max_distance
        ):
            is_match = (
                np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
            )
            roots[:] = union_find_roots(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            [signed[non_roots], signed[roots[non_roots]]], ["one", "other"]
        )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Realign sorted batches on shard boundaries, so that no shard spans two batches."""
    remainder = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([remainder, [column.to_numpy() for column in batch.columns]])
        complete, remainder = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield remainder
