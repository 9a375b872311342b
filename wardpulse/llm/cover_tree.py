"""Exact inner-product search between two cover trees (Curtin and Ram, "Dual-tree fast exact max-kernel search").

Each node has a *centre*, which is one of its points, and a radius that covers its whole subtree. Its children cover
the same points with balls whose radius is smaller by a fixed factor, and whose centres are at least that radius
apart. For nodes with centres q and r and radii a and b, the score of any pair of their points is bounded above by

    q . r + a |r| + b |q| + a b

so a node pair is pruned if the lowest k-th best score among its queries exceeds this bound.
"""

from __future__ import annotations

from itertools import product
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# The factor by which radii shrink from a node to its children.
BASE = 1.3

# A node becomes a leaf if it has few points, or if they are so scattered that it would have too many children.
LEAF_POINTS = 128
MAX_CHILDREN = 256

# Leaves are scored in tiles of up to TILE x TILE point pairs.
TILE = 512

NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance added to the bounds, well above any floating-point rounding error.
_MARGIN = 1e-9


class Node(NamedTuple):
    """A node covering the points ``[start, stop)`` in tree order. The first point is the centre."""

    start: int
    stop: int
    radius: float
    children: list[Node]


class CoverTree:
    """A cover tree of integer vectors, reordered so that each node's points are contiguous."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.order = np.arange(len(vectors))
        self.points = vectors.astype(np.float64)
        self.root = self._build(0, len(vectors))
        self.vectors = vectors[self.order]
        self.norms = np.linalg.norm(self.points, axis=1)

    def _build(self, start: int, stop: int) -> Node:
        offsets = self.points[start:stop] - self.points[start]
        sq_dists = np.einsum("ij,ij->i", offsets, offsets)
        node = Node(start, stop, float(np.sqrt(sq_dists.max())), [])
        if stop - start <= LEAF_POINTS or node.radius == 0:
            return node

        # Select child centres by farthest-first traversal, starting from the node's own centre.
        centres = [0]
        labels = np.zeros(stop - start, np.int64)
        min_sq_dists = sq_dists.copy()
        while (
            min_sq_dists[farthest := int(min_sq_dists.argmax())]
            > (node.radius / BASE) ** 2
        ):
            if len(centres) == MAX_CHILDREN:
                return node
            new_sq_dists = (
                sq_dists - 2 * (offsets @ offsets[farthest]) + sq_dists[farthest]
            )
            labels[new_sq_dists < min_sq_dists] = len(centres)
            np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
            centres.append(farthest)

        min_sq_dists[centres] = -np.inf
        permutation = start + np.lexsort((min_sq_dists, labels))
        self.order[start:stop], self.points[start:stop] = (
            self.order[permutation],
            self.points[permutation],
        )
        ends = (start + np.cumsum(np.bincount(labels))).tolist()
        node.children.extend(
            self._build(child_start, child_end)
            for child_start, child_end in zip([start, *ends], ends)
        )
        return node


class DualTreeSearch:
    """Finds the top ``k`` rows per query by descending score, then ascending ID, excluding the query's own ID.

    Attributes:
        scores, ids: One row per query, in input order. Unfilled slots have the score ``NO_SCORE``.
        n_scored: The number of point pairs that were not pruned.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        rows: np.ndarray,
        row_ids: np.ndarray,
        k: int,
    ) -> None:
        self._queries = CoverTree(queries)
        self._rows = CoverTree(rows)
        self._query_ids, self._row_ids = (
            query_ids[self._queries.order],
            row_ids[self._rows.order],
        )
        self._doubles_are_exact = (
            self._queries.norms.max() * self._rows.norms.max() < 2.0**52
        )
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_scored = 0
        self._descend(self._queries.root, self._rows.root)
        inverse_order = np.argsort(self._queries.order)
        self.scores, self.ids = self.scores[inverse_order], self.ids[inverse_order]

    def _descend(self, query_node: Node, row_node: Node) -> None:
        """Compute upper bounds for all child node pairs and visit them. A leaf is treated as its own only child."""
        row_children = row_node.children or [row_node]
        centres = [child.start for child in row_children]
        radii = np.array([child.radius for child in row_children])
        points = self._rows.points[centres]
        norms = self._rows.norms[centres]
        for query_child in query_node.children or [query_node]:
            query_norm = self._queries.norms[query_child.start]
            slack = (query_norm + query_child.radius) * (norms + radii) * (
                1 + _MARGIN
            ) - query_norm * norms
            bounds = points @ self._queries.points[query_child.start] + slack
            self._visit(
                query_child,
                sorted(
                    zip(bounds.tolist(), row_children), key=itemgetter(0), reverse=True
                ),
            )

    def _visit(self, query_node: Node, candidates: list[tuple[float, Node]]) -> None:
        """Search row nodes best-first until the rest can be pruned. Small leaves are batched into tiles for scoring."""
        pending_rows = []
        threshold = self._worst(query_node)
        for bound, row_node in candidates:
            if bound < threshold:
                break
            if query_node.children or row_node.children:
                self._descend(query_node, row_node)
            else:
                pending_rows += range(row_node.start, row_node.stop)
                if len(pending_rows) < TILE and threshold != NO_SCORE:
                    continue
                self._score_leaves(query_node, pending_rows)
                pending_rows = []
            threshold = self._worst(query_node)
        self._score_leaves(query_node, pending_rows)

    def _worst(self, query_node: Node) -> int:
        return int(self.scores[query_node.start : query_node.stop, -1].min())

    def _score_leaves(self, query_node: Node, rows: list[int]) -> None:
        for row_start, query_start in product(
            range(0, len(rows), TILE), range(query_node.start, query_node.stop, TILE)
        ):
            queries = slice(query_start, min(query_start + TILE, query_node.stop))
            self._score(queries, np.array(rows[row_start : row_start + TILE]))

    def _score(self, queries: slice, rows: np.ndarray) -> None:
        if self._doubles_are_exact:
            products = (
                self._queries.points[queries] @ self._rows.points[rows].T
            ).astype(np.int64)
        else:
            products = self._queries.vectors[queries] @ self._rows.vectors[rows].T
        self.n_scored += products.size
        top_scores = self.scores[queries]
        top_ids = self.ids[queries]
        row_ids = self._row_ids[rows]
        query_idx, row_idx = np.nonzero(
            (products >= top_scores[:, -1:])
            & (self._query_ids[queries, None] != row_ids)
        )
        if not len(query_idx):
            return
        affected_queries = np.flatnonzero(np.bincount(query_idx))
        k = top_scores.shape[1]
        query_keys = np.concatenate([np.repeat(affected_queries, k), query_idx])
        scores = np.concatenate(
            [top_scores[affected_queries].ravel(), products[query_idx, row_idx]]
        )
        ids = np.concatenate([top_ids[affected_queries].ravel(), row_ids[row_idx]])
        order = np.lexsort((ids, ~scores, query_keys))
        top_k = order[
            np.searchsorted(query_keys[order], affected_queries)[:, None] + np.arange(k)
        ]
        top_scores[affected_queries], top_ids[affected_queries] = (
            scores[top_k],
            ids[top_k],
        )
