"""Check SimHash fingerprints, pivot filtering and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tablesync.llm import jobs
from tablesync.llm.components import union_find_roots, connected_components
from tablesync.llm.simhash import (
    SimHashConfig,
    _assign_bounded_shards,
    drop_near_duplicates,
    build_fingerprint_edges,
    compute_simhash,
    near_duplicate_groups,
    pivot_distances,
    shard_masks,
    iter_candidate_pairs,
)
from tests.helpers import assert_rows_equal, values
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(edges) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(fingerprints, max_distance: int = 4):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Return signed fingerprints in chains and clusters, many near the Hamming distance limit."""
    rng, fingerprints = random.Random(seed), [0]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 4, 4, 5, 6, 30]))
        )
        fingerprints.append(
            rng.choice(fingerprints[:3] + fingerprints[-3:]) ^ flip_mask
        )
    return sorted(set(np.array(fingerprints, np.uint64).view(np.int64).tolist()))


@given(st.text("aAÉé \n\x0b\x1c\xa0") | st.sampled_from(EDGE_CASE_TEXTS[1:]))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_simhash_does_not_truncate_long_texts():
    text = "the same four words " * 17_000 + prose(1, 3000)
    assert compute_simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_pivot_filter_prunes_distant_pairs_and_keeps_all_near_pairs():
    fingerprints = np.array(make_clustered_fingerprints(1, 500)).view(np.uint64)
    fingerprints = fingerprints[np.argsort(np.bitwise_count(fingerprints))]
    batches = iter_candidate_pairs(
        pivot_distances(fingerprints),
        np.zeros(len(fingerprints)),
        np.arange(len(fingerprints)),
        4,
    )
    candidates = {
        pair
        for batch in batches
        for pair in zip(*(fingerprints[indices].tolist() for indices in batch))
    }
    assert (
        set(find_near_pairs(fingerprints.tolist()))
        <= candidates
        <= set(find_near_pairs(fingerprints.tolist(), 16))
    )


@pytest.mark.parametrize("corpus", [10, 10**7, 10**11])
@given(flipped=st.sets(st.integers(0, 63), max_size=4))
def test_near_fingerprints_share_a_shard_at_every_corpus_size(corpus, flipped):
    assert any(
        not mask & sum(1 << bit for bit in flipped) for mask in shard_masks(corpus, 4)
    )


def test_expected_shard_size_stays_bounded_as_corpus_grows():
    for corpus_size in (10**5, 10**8, 10**11):
        min_mask_bits = min(
            (mask % 2**64).bit_count() for mask in shard_masks(corpus_size, 4)
        )
        assert corpus_size / 2**min_mask_bits < 128


@pytest.mark.parametrize(
    ("distance", "piece_rows"), [(4, 1024), (4, 30), (4, 2), (1, 2)]
)
def test_fingerprint_edges_give_same_components_as_brute_force(
    frame, distance, piece_rows
):
    fingerprints = make_clustered_fingerprints(2, 700)
    fingerprints_df = frame(
        "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = build_fingerprint_edges(
        fingerprints_df, SimHashConfig(max_distance=distance, piece_rows=piece_rows)
    )
    assert reference_connected_components(
        edges.collect()
    ) == reference_connected_components(find_near_pairs(fingerprints, distance))


def test_splits_skewed_shard_with_bounded_row_replication(spark):
    skewed_fingerprint = (
        xxhash64("id").bitwiseAND(~shard_masks(3000, 4)[0]).alias("fingerprint")
    )
    masked = spark.range(3000).select(
        lit(shard_masks(3000, 4)[0]).alias("mask"), skewed_fingerprint
    )
    sharded = _assign_bounded_shards(masked, SimHashConfig(piece_rows=10))
    shard_sizes = values(sharded.groupBy("shard").count(), "count")
    assert sum(shard_sizes) == 5 * 3000 and max(shard_sizes) <= 20


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20))))
def test_union_find_roots_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    expected = reference_connected_components(edges)
    roots = union_find_roots(np.arange(21), left, right)
    assert roots.tolist() == [expected.get(node, node) for node in range(21)]


def test_connected_components_handles_long_chain_hub_self_loop_and_nulls(frame):
    chain = random.Random(3).sample(range(-30, 30), 60)
    hub_edges = [(5000, spoke) for spoke in range(100, 3000)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (7000, 7001), (7001, 7000)]
    actual = connected_components(
        frame("a long, b long", [*edges, (9000, 9000), (None, 1)])
    )
    assert_rows_equal(
        actual,
        [
            (node, root)
            for node, root in reference_connected_components(edges).items()
            if node != root
        ],
    )


@pytest.fixture
def odd_docs(frame):
    text = prose(1, 900)
    rows = [
        (5, None),
        (4, ""),
        (None, " \n"),
        (3, text),
        (3, text),
        (9, f"{text.upper()} end"),
    ]
    rows += [(3, prose(2)), (None, "alone")]
    return with_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "fingerprint", "component_id", "key", "count", "salt"
    )


def test_grouping_handles_nulls_near_duplicates_and_duplicate_rows(odd_docs):
    groups = near_duplicate_groups(odd_docs).select("doc_id", "component_id")
    assert_rows_equal(
        groups,
        [(5, 4), (4, 4), (None, 4), (3, 3), (3, 3), (9, 3), (3, 3), (None, None)],
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    expected = [(4, ""), (3, prose(1, 900)), (3, prose(2)), (None, "alone")]
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_deduplication_handles_empty_input(frame):
    assert_rows_equal(drop_near_duplicates(frame(DOCS_SCHEMA, [])), [])


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = jobs.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    near_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if any(find_near_pairs(map(fingerprints.get, pair)))
    )
    roots = reference_connected_components(near_pairs)
    assert roots
    expected = [
        (doc_id, f"{fingerprint:016x}", roots.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows_equal(jobs.near_duplicates(spark, sample_dir), expected)
