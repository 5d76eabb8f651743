"""A hierarchical spherical k-means tree, small enough to send to every task."""

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree of cluster centroids. Node 0 is the root, and a node without children is a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Recursively split unit vectors into up to `branching` clusters until each has at most `leaf_size` members.

        Duplicate vectors cannot be split, so they stay in one leaf even if it exceeds `leaf_size`.
        """
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(unit_vectors.shape[1])]
        children = []
        queue = deque([np.arange(len(unit_vectors))])
        while queue:
            members = queue.popleft()
            k = min(branching, -(-len(members) // leaf_size))
            clusters = _spherical_kmeans(unit_vectors[members], k, rng) if k > 1 else []
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centroids), len(centroids) + len(clusters)))
            for centroid, mask in clusters:
                centroids.append(centroid)
                queue.append(members[mask])
        return cls(np.array(centroids), children)

    def leaves(self) -> list[int]:
        """Return all leaves in depth-first order, so that the leaves of each subtree are contiguous."""
        leaf_ids, stack = [], [0]
        while stack:
            node = stack.pop()
            stack.extend(self.children[node])
            if not self.children[node]:
                leaf_ids.append(node)
        return leaf_ids

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, members = stack.pop()
            leaf_ids[members] = node
            if (children := self.children[node]) and len(members):
                nearest = (
                    vectors[members] @ self.centres[children.start : children.stop].T
                ).argmax(axis=1)
                stack.extend(
                    (child, members[nearest == i]) for i, child in enumerate(children)
                )
        return leaf_ids

    def best_bins(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue. The next descent starts
        at the nearest unexplored branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = -(self.centres[children.start : children.stop] @ vector)
                (_, node), *siblings = sorted(zip(distances.tolist(), children))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node


def _spherical_kmeans(
    unit_vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return up to `k` clusters as (unit centroid, membership mask) pairs, using k-means++ initialisation."""
    seeds = [unit_vectors[rng.integers(len(unit_vectors))]]
    distances = np.ones(len(unit_vectors)) * 2
    for _ in range(k - 1):
        distances = np.minimum(
            distances, np.round(1 - unit_vectors @ seeds[-1], 12).clip(0)
        )
        if distances.any():
            seeds.append(
                unit_vectors[
                    rng.choice(len(unit_vectors), p=distances / distances.sum())
                ]
            )
    centroids = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS):
        masks = (unit_vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        sums = masks @ unit_vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-300)
    return [(centroid, mask) for centroid, mask in zip(centroids, masks) if mask.any()]
