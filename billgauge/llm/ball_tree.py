"""A ball tree for maximum inner product search over one shard of integer vectors.

No vector within radius r of a centre c scores more than q.c + |q| r against a query q (Ram and
Gray, 2012). Nodes are visited best-first by that upper bound, and a branch is pruned for a query
once the bound falls below its k-th best score. Bounds are rounded up, and scores are exact.
"""

import heapq
import io
from typing import NamedTuple

import numpy as np

MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)


class BallTree(NamedTuple):
    """An array-backed ball tree with vectors stored in tree order.

    Each node covers a contiguous range of vectors. ``children`` holds the index of the first of
    its two consecutive children, or 0 for a leaf.
    """

    ids: np.ndarray
    vectors: np.ndarray
    ranges: np.ndarray
    children: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "BallTree":
        """Build a tree, splitting each node at the median along the axis of two distant pivots."""
        order = np.argsort(ids)
        ranges = [(0, len(ids))]
        nodes = []
        for start, end in ranges:
            members = order[start:end]
            points = vectors[members].astype(float)
            centre = points.mean(axis=0)
            distances = np.linalg.norm(points - centre, axis=1)
            if end - start <= leaf_size:
                nodes.append((0, centre, distances.max()))
                order[start:end] = members[np.argsort(ids[members])]
                continue
            nodes.append((len(ranges), centre, distances.max()))
            pivot_a = points[distances.argmax()]
            pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
            order[start:end] = members[
                np.argsort(points @ (pivot_a - pivot_b), kind="stable")
            ]
            ranges += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order], vectors[order], np.array(ranges), *map(np.array, zip(*nodes))
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        stream = io.BytesIO()
        storage_dtype = np.int16 if _max_abs(self.vectors) < 2**15 else np.int64
        np.savez(
            stream,
            **self._replace(vectors=self.vectors.astype(storage_dtype))._asdict(),
        )
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))


class TopKSearch:
    """Top-``k`` search of a tree for a batch of queries, breaking ties by the smaller id.

    ``min_scores`` are previously known k-th best scores; vectors scoring lower may be missed.
    ``excluded_ids``, if given, holds one vector id per query to exclude from its results.
    """

    def __init__(
        self,
        tree: BallTree,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ):
        self.tree = tree
        self.queries = queries
        self.k = k
        self.own_ids = excluded_ids
        self.floors = min_scores.copy()
        self.points = queries.astype(float)
        self.norms = np.linalg.norm(self.points, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.fits_doubles = (
            _max_abs(tree.vectors) * _max_abs(queries) * queries.shape[1] < 2**53
        )
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query index, vector id and score of each match."""
        all_indices = np.arange(len(self.queries))
        first_leaves = self._descend(all_indices)
        heap = [(0.0, 0, all_indices, self._bounds(0, all_indices))]
        while heap:
            _, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[
                (bounds >= self.floors[query_indices])
                & (first_leaves[query_indices] != node)
            ]
            if not len(query_indices):
                continue
            if not (left_child := self.tree.children[node]):
                self._scan(node, query_indices)
                continue
            for child in (left_child, left_child + 1):
                bounds = self._bounds(child, query_indices)
                heapq.heappush(heap, (-bounds.mean(), child, query_indices, bounds))
        rows, ranks = np.nonzero(
            (self.scores > NO_SCORE) & (self.scores >= self.floors[:, None])
        )
        return rows, self.ids[rows, ranks], self.scores[rows, ranks]

    def _descend(self, all_indices: np.ndarray) -> np.ndarray:
        """Descend greedily by upper bound to one leaf per query to seed its k-th best score."""
        leaves = np.zeros(len(all_indices), np.int64)
        stack = [(0, all_indices)]
        while stack:
            node, query_indices = stack.pop()
            if left_child := self.tree.children[node]:
                go_left = self._bounds(left_child, query_indices) >= self._bounds(
                    left_child + 1, query_indices
                )
                branches = [
                    (left_child, query_indices[go_left]),
                    (left_child + 1, query_indices[~go_left]),
                ]
                stack += [branch for branch in branches if len(branch[1])]
            else:
                leaves[query_indices] = node
                self._scan(node, query_indices)
        return leaves

    def _bounds(self, node: int, query_indices: np.ndarray) -> np.ndarray:
        centre = self.tree.centres[node]
        radius = self.tree.radii[node]
        padded_radius = radius + 1e-9 * (radius + np.linalg.norm(centre))
        return np.maximum(
            self.points[query_indices] @ centre
            + self.norms[query_indices] * padded_radius,
            NO_SCORE,
        )

    def _scan(self, leaf: int, query_indices: np.ndarray) -> None:
        members = slice(*self.tree.ranges[leaf])
        ids = self.tree.ids[members]
        vectors = self.tree.vectors[members]
        if self.fits_doubles:
            scores = (self.points[query_indices] @ vectors.T.astype(float)).astype(
                np.int64
            )
        else:
            exact_scores = self.queries[query_indices].astype(
                object
            ) @ vectors.T.astype(object)
            scores = np.clip(exact_scores, -MAX_SCORE, MAX_SCORE).astype(np.int64)
        self.pairs_scored += scores.size
        if self.own_ids is not None:
            scores[self.own_ids[query_indices, None] == ids] = NO_SCORE
        has_candidate = scores.max(axis=1) >= self.floors[query_indices]
        query_indices = query_indices[has_candidate]
        scores = scores[has_candidate]
        top_k = np.argsort(~scores, axis=1, kind="stable")[:, : self.k]
        ids = np.hstack([self.ids[query_indices], ids[top_k]])
        scores = np.hstack(
            [self.scores[query_indices], np.take_along_axis(scores, top_k, 1)]
        )
        top_k = np.lexsort((ids, ~scores))[:, : self.k]
        self.ids[query_indices] = np.take_along_axis(ids, top_k, 1)
        self.scores[query_indices] = np.take_along_axis(scores, top_k, 1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))
