"""A KD-tree for batched maximum inner product search over one shard of vectors."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from tickloom.llm.batches import run_bounds

_MAX_EXACT_DOUBLE_INT = 2**53


class KdTree(NamedTuple):
    """A complete binary tree in heap order: node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    ``low`` and ``high`` are the corners of each node's minimum bounding box. Leaf ``i`` holds the rows
    ``leaf_starts[i]`` to ``leaf_starts[i + 1]`` of ``ids`` and ``points``.
    """

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    leaf_starts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> Self:
        """Split every node at the median of its widest dimension, until the leaves hold at most ``leaf_rows``."""
        level, low, high = [np.arange(len(ids))], [], []
        while True:
            low += [points[rows].min(axis=0) for rows in level]
            high += [points[rows].max(axis=0) for rows in level]
            if max(map(len, level)) <= max(leaf_rows, 2):
                order = np.concatenate(level)
                starts = np.cumsum([0, *map(len, level)])
                return cls(
                    ids[order], points[order], np.array(low), np.array(high), starts
                )
            next_level = []
            for node, rows in enumerate(level, len(level) - 1):
                split_dim = np.argmax(high[node] - low[node])
                mid = len(rows) // 2
                next_level += np.split(
                    rows[np.argpartition(points[rows, split_dim], mid)], [mid]
                )
            level = next_level

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top_k: "Best") -> int:
        """Update ``top_k`` using best-first branch-and-bound search, and return the number of leaf visits.

        Each query has a priority queue of nodes, keyed by the upper bound on scores in their bounding box. It pops the
        best node and stops when that bound is below its kth score. Queries advance in lockstep, so that those at the
        same leaf share one matrix multiplication.
        """
        first_leaf, leaves_read = len(self.low) // 2, 0
        compute_dtype = self._working_type(queries)
        queries, points, low, high = (
            array.astype(compute_dtype)
            for array in (queries, self.points, self.low, self.high)
        )
        # Rounding error can push a floating-point score slightly above its node's upper bound.
        rel_tolerance = (
            0
            if self.points.dtype.kind == "i"
            else queries.shape[1] * 2 * np.finfo(float).eps
        )
        margin = (
            np.abs(queries)
            @ np.maximum(np.abs(low[0]), np.abs(high[0]))
            * rel_tolerance
        ).astype(self.points.dtype)

        sentinel = lowest(self.points.dtype)
        queues = np.full((len(queries), len(low)), sentinel)

        def push(query_indices: np.ndarray, nodes: np.ndarray) -> None:
            corners = np.where(queries[query_indices] > 0, high[nodes], low[nodes])
            queues[query_indices, nodes] = (
                np.einsum("ij,ij->i", queries[query_indices], corners)
                + margin[query_indices]
            )

        active = np.arange(len(queries))
        push(active, np.zeros_like(active))
        while len(active):
            nodes = queues[active].argmax(axis=1)
            bounds = queues[active, nodes]
            can_improve = (bounds > sentinel) & (bounds >= top_k.scores[active, -1])
            active, nodes = active[can_improve], nodes[can_improve]
            queues[active, nodes] = sentinel

            is_internal = nodes < first_leaf
            for child_offset in (1, 2):
                push(active[is_internal], 2 * nodes[is_internal] + child_offset)
            if not is_internal.all():
                self._read_leaves(
                    active[~is_internal],
                    nodes[~is_internal] - first_leaf,
                    query_ids,
                    queries,
                    points,
                    top_k,
                )
                leaves_read += int((~is_internal).sum())
        return leaves_read

    def _working_type(self, queries: np.ndarray) -> np.dtype:
        """Choose the compute dtype. Doubles are much faster than integers, so use them when no precision is lost."""
        score_bound = (
            np.abs(self.points.astype(float)).max()
            * np.abs(queries.astype(float)).sum(axis=1).max()
        )
        return (
            np.dtype(float)
            if score_bound < _MAX_EXACT_DOUBLE_INT
            else self.points.dtype
        )

    def _read_leaves(
        self,
        active: np.ndarray,
        leaves: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        points: np.ndarray,
        top_k: "Best",
    ) -> None:
        order, candidates = np.argsort(leaves), []
        for start, end in pairwise(run_bounds(leaves[order])):
            query_indices = active[order[start:end]]
            leaf = leaves[order[start]]
            rows = slice(*self.leaf_starts[leaf : leaf + 2])
            scores = (queries[query_indices] @ points[rows].T).astype(self.points.dtype)
            query_offsets, row_offsets = np.nonzero(
                scores >= top_k.scores[query_indices, -1:]
            )
            candidates.append(
                (
                    query_indices[query_offsets],
                    self.ids[rows][row_offsets],
                    scores[query_offsets, row_offsets],
                )
            )
        query_indices, ids, scores = map(np.concatenate, zip(*candidates))
        not_self = ids != query_ids[query_indices]
        top_k.offer(query_indices[not_self], ids[not_self], scores[not_self])


class Best:
    """The running top ``k`` points for each query, ordered by score descending and then id ascending.

    Every slot is initialised with the previously known kth result, and ``found`` marks the entries added since.
    """

    def __init__(self, kth_scores: np.ndarray, kth_ids: np.ndarray, k: int):
        self.scores = np.repeat(kth_scores[:, None], k, axis=1)
        self.ids = np.repeat(kth_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Insert each candidate into its query's top k if it outranks the current kth entry."""
        kth_scores = self.scores[query_indices, -1]
        k = self.ids.shape[1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_indices, -1])
        )
        updated_queries = np.unique(query_indices[is_better])
        query_indices = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[is_better]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[is_better]])
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[is_better]]
        )
        found = np.concatenate(
            [self.found[updated_queries].ravel(), is_better[is_better]]
        )

        worst_first = np.lexsort((~ids, scores, query_indices))
        top_indices = worst_first[
            run_bounds(query_indices[worst_first])[1:, None] - 1 - np.arange(k)
        ]
        (
            self.ids[updated_queries],
            self.scores[updated_queries],
            self.found[updated_queries],
        ) = (ids[top_indices], scores[top_indices], found[top_indices])


def lowest(dtype: np.dtype) -> np.generic:
    """Return a sentinel of this dtype that is lower than any score."""
    return dtype.type(np.iinfo(dtype).min if dtype.kind == "i" else -np.inf)
