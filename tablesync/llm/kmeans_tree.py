"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2014)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class Branch:
    """An internal node. Each child is either another branch or a leaf ID.

    ``reach`` estimates how far a child's vectors extend from its centroid in any given direction:
    their standard deviation times the expected maximum of that many standard normal samples.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[Branch | int]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with leaves numbered depth-first, so nearby IDs are close in vector space."""

    root: Branch | int
    leaves: int

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_rows: float) -> KMeansTree:
        """Split a sample until each cluster has about ``leaf_rows`` vectors, or only duplicates."""
        rng, n_leaves = np.random.default_rng(0), 0

        def build_subtree(vectors: np.ndarray, remaining_depth: int) -> Branch | int:
            nonlocal n_leaves
            n_clusters = (
                min(branching, round(len(vectors) / leaf_rows))
                if remaining_depth
                else 1
            )
            centroids = _kmeans(vectors, n_clusters, rng) if n_clusters > 1 else []
            if len(centroids) < 2:
                n_leaves += 1
                return n_leaves - 1
            assignments = _nearest_centroid(vectors, centroids)
            clusters = [vectors[assignments == i] for i in range(len(centroids))]
            std_devs = np.sqrt(
                [np.mean((cluster - c) ** 2) for cluster, c in zip(clusters, centroids)]
            )
            reach = std_devs * np.sqrt(2 * np.log(np.bincount(assignments) + 1))
            return Branch(
                centroids,
                reach,
                [build_subtree(cluster, remaining_depth - 1) for cluster in clusters],
            )

        return cls(build_subtree(sample, 2 * len(sample).bit_length()), n_leaves)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID by following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if not isinstance(node, Branch):
                leaf_ids[indices] = node
            elif len(indices):
                assignments = _nearest_centroid(vectors[indices], node.centres)
                stack += [
                    (child, indices[assignments == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield every leaf ID, visiting the node with the highest estimated dot product first."""
        query_norm = np.linalg.norm(query)
        heap = [(0.0, 0, self.root)]
        push_count = 0
        while heap:
            node = heapq.heappop(heap)[2]
            if not isinstance(node, Branch):
                yield node
                continue
            scores = node.centres @ query + query_norm * node.reach
            for score, child in zip(scores.tolist(), node.children):
                push_count += 1
                heapq.heappush(heap, (-score, push_count, child))


def _kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to ``n_clusters`` centroids, dropping empty clusters."""
    distinct = np.unique(vectors, axis=0)
    centroids = distinct[rng.permutation(len(distinct))[:n_clusters]]
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroid(vectors, centroids)
        membership = assignments == np.unique(assignments)[:, None]
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids[np.unique(_nearest_centroid(vectors, centroids))]


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
