"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast, and every vector is assigned to a leaf. Exact
neighbours are computed by brute force for a random sample of the queries, and the number of probed
leaves is increased until the target recall is met. Every query then probes that many leaves.

For the search, consecutive leaves are grouped into cells. To handle skew, a cell's vectors are
salted by ``piece`` and its queries by ``lane``, which bounds the vectors and queries per task.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from tablesync.functions.columns import quoted_col
from tablesync.llm.execution import broadcast_with_code, make_batched_udf
from tablesync.llm.kmeans_tree import KMeansTree
from tablesync.llm.segments import (
    from_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    to_lists,
)
from tablesync.session import collect_small, materialize, create_small_df

_HITS_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_PROBES_SCHEMA = "array<struct<cell: int, leaves: array<int>>>"
_SCORES_PER_BATCH = 1 << 21
_ELEMENTS_PER_BATCH = 1 << 16

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for building and searching the index.

    The tree is fitted on up to ``sample_values`` vector components and targets ``leaf_rows``
    vectors per leaf, sample size permitting. ``block_rows`` affects partitioning, not results.
    """

    neighbours: int = 20
    recall: float = 0.95
    calibration_queries: int = 256
    sample_values: int = 1 << 22
    branching: int = 16
    leaf_rows: int = 32
    least_sampled_leaf_rows: int = 8
    block_rows: int = 4096


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and its measured recall against exact search."""

    visits: int
    recall: float


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    config: SearchConfig = SearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest vectors.

    Both inputs need an integer ``key`` and a ``vector``; a query never matches its own key. The
    score is the double-precision inner product, summed in component order, and ties go to the
    smaller key. Each query gets ``config.neighbours`` rows unless there are fewer candidates.

    Rows are dropped if their key is null, or their vector is null, empty, all zeros or contains a
    null or non-finite value. Short vectors are zero-padded. Rows are deduplicated by key, keeping
    the smallest vector. Other columns are ignored, and empty input produces no rows.
    """
    index = VectorIndex.build(_filter_valid_vectors(vectors, key, vector), config)
    # Routing is CPU-heavy relative to the data size, so repartition the queries across all cores.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    valid_queries = materialize(
        _deduplicate_by_id(_filter_valid_vectors(queries, key, vector)).repartition(
            parallelism
        )
    )
    calibration = index.calibrate(valid_queries)
    _log.info("searching %d leaves with %s", index.tree.leaves, calibration)
    return index.find(valid_queries, calibration.visits)


@dataclass(frozen=True)
class VectorIndex:
    """A materialized DataFrame of ``id``, ``vector`` and ``leaf``, with its tree and leaf sizes."""

    rows: DataFrame
    tree: KMeansTree
    leaf_sizes: np.ndarray
    dimensions: int
    search: SearchConfig

    @classmethod
    def build(cls, vectors: DataFrame, config: SearchConfig) -> VectorIndex:
        """Build an index from ``id`` and ``vector`` columns. The vectors must be finite."""
        row_count, dimensions = vectors.agg(F.count("*"), F.max(size("vector"))).first()
        dimensions = dimensions or 1
        sample = _collect_sample(
            vectors, row_count, max(config.sample_values // dimensions, 1)
        )
        leaf_rows = config.leaf_rows * len(sample) / max(row_count, 1)
        leaf_rows = max(
            leaf_rows, min(config.least_sampled_leaf_rows, config.leaf_rows)
        )
        tree = KMeansTree.fit(
            _to_matrix(sample["vector"], dimensions), config.branching, leaf_rows
        )

        assign_leaf_udf = make_batched_udf(
            vectors.sparkSession, partial(_assign_leaves, tree, dimensions), "int"
        )
        indexed_df = materialize(
            _deduplicate_by_id(vectors).withColumn(
                "leaf", assign_leaf_udf(col("vector"))
            )
        )
        return cls(
            indexed_df,
            tree,
            _collect_counts(indexed_df, "leaf", tree.leaves),
            dimensions,
            config,
        )

    def calibrate(self, queries: DataFrame) -> Calibration:
        """Find the fewest probes for which recall minus two standard errors meets the target."""
        sample = _collect_sample(
            queries, queries.count(), self.search.calibration_queries
        )
        ground_truth = self.exact(sample).select("query_id", "leaf").toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()
        recall_curves = []
        for query_id, query in zip(
            sample["id"], _to_matrix(sample["vector"], self.dimensions)
        ):
            hits_per_leaf = np.bincount(
                true_leaves[query_ids == query_id.as_py()], minlength=self.tree.leaves
            )
            if hits_per_leaf.any():
                recall_curves.append(
                    hits_per_leaf[list(self.tree.best_bins(query))].cumsum()
                    / hits_per_leaf.sum()
                )
        if not recall_curves:
            return Calibration(self.tree.leaves, 1.0)
        recall = np.mean(recall_curves, axis=0)
        meets_target = (
            recall - 2 * np.std(recall_curves, axis=0) / np.sqrt(len(recall_curves))
            >= self.search.recall
        )
        n_probes = (
            int(meets_target.argmax()) + 1 if meets_target.any() else self.tree.leaves
        )
        return Calibration(n_probes, float(recall[n_probes - 1]))

    def exact(self, queries: pa.Table) -> DataFrame:
        """Find the exact neighbours of a small set of queries with a brute-force scan."""
        broadcast_queries = broadcast_with_code(self.rows.sparkSession, queries)
        top_k = partial(_top_k_in_block, self.search.neighbours, self.dimensions)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from top_k(
                    broadcast_queries.value, pa.Table.from_batches([batch])
                ).to_batches()

        return self._ranked(self.rows.mapInArrow(scan_partition, _HITS_SCHEMA))

    def find(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Search each query's best ``n_probes`` leaves, and more if they contain too few rows."""
        spark = self.rows.sparkSession
        block_rows = self.search.block_rows
        leaf_offsets = lengths_to_offsets(self.leaf_sizes)
        rows_per_cell = (leaf_offsets[-1] + 1) / np.ceil(
            (leaf_offsets[-1] + 1) / block_rows
        )
        leaf_to_cell = np.unique(
            leaf_offsets[:-1] // rows_per_cell, return_inverse=True
        )[1]
        router = _QueryRouter(
            self.tree,
            self.leaf_sizes,
            leaf_to_cell,
            self.dimensions,
            n_probes,
            self.search,
        )
        route_udf = make_batched_udf(spark, router, _PROBES_SCHEMA, _ELEMENTS_PER_BATCH)
        probes_df = materialize(
            queries.select("id", "vector", inline(route_udf(col("vector"))))
        )

        cell_counts = np.bincount(leaf_to_cell, self.leaf_sizes), _collect_counts(
            probes_df, "cell", leaf_to_cell[-1] + 1
        )
        n_vector_salts, n_query_salts = (
            np.maximum(np.round(counts / block_rows), 1).astype(int)
            for counts in cell_counts
        )
        layout_df = create_small_df(
            spark,
            (
                {
                    "leaf": leaf,
                    "cell": cell,
                    "pieces": n_vector_salts[cell],
                    "lanes": n_query_salts[cell],
                }
                for leaf, cell in enumerate(leaf_to_cell)
            ),
            "leaf int, cell int, pieces long, lanes long",
        )
        salted_vectors = self.rows.join(broadcast(layout_df), "leaf").select(
            "cell",
            _hash_bucket("pieces", "piece"),
            _explode_buckets("lanes", "lane"),
            "id",
            "vector",
            "leaf",
        )
        salted_queries = probes_df.join(
            broadcast(layout_df.drop("leaf").distinct()), "cell"
        ).select(
            "cell",
            _explode_buckets("pieces", "piece"),
            _hash_bucket("lanes", "lane"),
            "id",
            "vector",
            "leaves",
        )
        top_k = partial(_top_k_in_block, self.search.neighbours, self.dimensions)
        group_keys = ["cell", "piece", "lane"]
        cogrouped = salted_queries.groupBy(group_keys).cogroup(
            salted_vectors.groupBy(group_keys)
        )
        hits = cogrouped.applyInArrow(
            lambda query_block, vector_block: top_k(query_block, vector_block),
            _HITS_SCHEMA,
        )
        return self._ranked(hits).drop("leaf")

    def _ranked(self, hits: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        ranked_df = hits.select("query_id", rank, "vec_id", "score", "leaf")
        return ranked_df.where(col("rank") <= self.search.neighbours)


@dataclass(frozen=True)
class _QueryRouter:
    """Maps each query to the leaves it probes, grouped by cell."""

    tree: KMeansTree
    leaf_sizes: np.ndarray
    cell_of: np.ndarray
    dimensions: int
    visits: int
    search: SearchConfig

    def __call__(self, vectors: pa.Array) -> pa.ListArray:
        probes = [
            sorted(self._visited(query))
            for query in _to_matrix(vectors, self.dimensions)
        ]
        leaves = np.concatenate(probes)
        query_offsets = lengths_to_offsets(
            [len(query_leaves) for query_leaves in probes]
        )
        run_offsets = np.union1d(find_run_offsets(self.cell_of[leaves]), query_offsets)
        cells = self.cell_of[leaves[run_offsets[:-1]]].astype(np.int32)
        field_arrays = [cells, to_lists(leaves.astype(np.int32), run_offsets)]
        entries = pa.StructArray.from_arrays(field_arrays, ["cell", "leaves"])
        return to_lists(entries, np.searchsorted(run_offsets, query_offsets))

    def _visited(self, query: np.ndarray) -> list[int]:
        ranked_leaves = self.tree.best_bins(query)
        probed_leaves = list(islice(ranked_leaves, max(self.visits, 1)))
        n_candidates = self.leaf_sizes[probed_leaves].sum()
        while (
            n_candidates <= self.search.neighbours
            and (leaf := next(ranked_leaves, None)) is not None
        ):
            probed_leaves.append(leaf)
            n_candidates += self.leaf_sizes[leaf]
        return probed_leaves


def _top_k_in_block(
    neighbours: int, dimensions: int, queries: pa.Table, stored: pa.Table
) -> pa.Table:
    """Return each query's top-k rows in a block, limited to its ``leaves`` if the column exists."""
    stored = stored.sort_by([("leaf", "ascending"), ("id", "ascending")])
    vector_ids = stored["id"].to_numpy()
    leaves = stored["leaf"].to_numpy()
    vectors = _to_matrix(stored["vector"], dimensions)
    hits = []
    batch_size = max(_SCORES_PER_BATCH // max(len(vector_ids), 1), 1)
    for start in range(0, max(len(queries), 1), batch_size):
        batch = queries.slice(start, batch_size)
        query_ids = batch["id"].to_numpy()
        query_matrix = _to_matrix(batch["vector"], dimensions)
        if "leaves" in batch.column_names:
            scores = _score_probed_leaves(
                query_matrix, batch["leaves"].combine_chunks(), vectors, leaves
            )
        else:
            scores = query_matrix @ vectors.T
        scores[query_ids[:, None] == vector_ids] = -np.inf
        rows, columns = _select_candidates(scores, query_matrix, vectors, neighbours)

        exact_scores = np.zeros(len(rows))
        for query_values, stored_values in zip(query_matrix.T, vectors.T):
            exact_scores += query_values[rows] * stored_values[columns]
        order = np.lexsort((vector_ids[columns], -exact_scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < neighbours]
        hits.append(
            [
                query_ids[rows[top_k]],
                vector_ids[columns[top_k]],
                exact_scores[top_k],
                leaves[columns[top_k]],
            ]
        )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score", "leaf"]
    )


def _score_probed_leaves(
    query_matrix: np.ndarray,
    probes: pa.ListArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Score each leaf's vectors against the queries that probe it; other scores are ``-inf``."""
    probed_leaves, offsets = from_lists(probes)
    order = np.argsort(probed_leaves, kind="stable")
    probed_leaves = probed_leaves[order]
    query_indices = offsets_to_segment_ids(offsets)[order]
    scores = np.full((len(query_matrix), len(vectors)), -np.inf)
    leaf_offsets = find_run_offsets(leaves)
    for start, stop in zip(leaf_offsets, leaf_offsets[1:]):
        rows = query_indices[
            slice(*np.searchsorted(probed_leaves, [leaves[start], leaves[start] + 1]))
        ]
        scores[rows, start:stop] = query_matrix[rows] @ vectors[start:stop].T
    return scores


def _select_candidates(
    scores: np.ndarray, query_matrix: np.ndarray, vectors: np.ndarray, neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top-k candidates, allowing for summation-order error."""
    if scores.shape[1] <= neighbours:
        return np.nonzero(scores > -np.inf)
    magnitude_bounds = np.abs(query_matrix) @ np.abs(vectors).max(axis=0)
    tolerance = 4 * query_matrix.shape[1] * np.finfo(float).eps * magnitude_bounds
    cutoff = np.partition(scores, -neighbours, axis=1)[:, -neighbours] - tolerance
    return np.nonzero((scores >= cutoff[:, None]) & (scores > -np.inf))


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    values = col("vector")
    is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    projected_df = df.select(
        quoted_col(key).cast("long").alias("id"), quoted_col(vector).alias("vector")
    )
    is_nonzero = exists(values, lambda value: value != 0)
    return projected_df.where(col("id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _collect_sample(df: DataFrame, row_count: int, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` of ``row_count`` rows, sampled deterministically by id hash."""
    uniform = shiftrightunsigned(xxhash64("id"), 11) / 2**53
    oversampled_df = df.where(uniform * row_count < 1.1 * max_rows + 100)
    return oversampled_df.orderBy(uniform, "id").limit(max_rows).toArrow()


def _to_matrix(lists: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix of the vectors, zero-padded or truncated to ``dimensions``.

    Truncation is safe because components beyond the indexed dimensions do not affect scores.
    """
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values, offsets = from_lists(combined)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _assign_leaves(tree: KMeansTree, dimensions: int, vectors: pa.Array) -> pa.Array:
    return pa.array(tree.leaves_of(_to_matrix(vectors, dimensions)))


def _collect_counts(df: DataFrame, group_col: str, n_groups: int) -> np.ndarray:
    counts = np.zeros(n_groups, np.int64)
    for group_id, count in collect_small(
        df.groupBy(group_col).count(), "leaves", int(n_groups)
    ):
        counts[group_id] = count
    return counts


def _hash_bucket(bucket_count_col: str, alias: str) -> Column:
    return pmod(xxhash64("id"), bucket_count_col).alias(alias)


def _explode_buckets(bucket_count_col: str, alias: str) -> Column:
    return explode(sequence(lit(0), col(bucket_count_col) - 1)).alias(alias)
