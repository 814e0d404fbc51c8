"""A vantage-point tree over 64-bit fingerprints, with batched search.

Each node splits its fingerprints by whether their Hamming distance to its vantage point is within
its radius. By the triangle inequality, a query at distance d from the vantage point is at least
|d - radius| from every point across the boundary, plus one if the query is inside.

Measured over all 64 bits, most fingerprints lie close to every boundary and little is pruned.
Each level therefore uses a disjoint slice of the bits. This makes the lower bounds of the
boundaries crossed along a path additive, and a branch is pruned as soon as their sum exceeds
the query's distance *budget*. The number of leaves visited is polynomial in the depth rather
than in the number of fingerprints, and the search has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

import numpy as np

_CANDIDATES_PER_NODE = 3
_MAX_FRONTIER = 1 << 16


def bit_slices(bits: range, num_levels: int) -> list[np.uint64]:
    """Split `bits` into one disjoint mask per level. Odd widths allow balanced splits."""
    bit_pairs = (len(bits) - num_levels) // 2
    widths = (
        1 + 2 * (bit_pairs // num_levels + (level < bit_pairs % num_levels))
        for level in range(num_levels)
    )
    boundaries = accumulate(widths, initial=bits.start)
    return [np.uint64((1 << high) - (1 << low)) for low, high in pairwise(boundaries)]


@dataclass(frozen=True)
class _Level:
    """All nodes at one depth. Node n has children 2n (inside its radius) and 2n + 1 (outside)."""

    mask: np.uint64
    vantage: np.ndarray
    radius: np.ndarray

    def beyond_radius(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distance = np.bitwise_count((points ^ self.vantage[nodes]) & self.mask)
        return distance.view(np.int8) - self.radius[nodes]


def _fit_level(
    points: np.ndarray, nodes: np.ndarray, num_nodes: int, mask: np.uint64
) -> _Level:
    """Sample vantage points from each node and pick the one with the most balanced median split."""
    rng = np.random.default_rng(num_nodes)
    num_bins = int(mask).bit_count() + 1
    best = _Level(mask, np.zeros(num_nodes, np.uint64), np.zeros(num_nodes, np.int8))
    min_imbalance = np.full(num_nodes, len(points) + 1)
    for _ in range(_CANDIDATES_PER_NODE):
        vantage = np.zeros(num_nodes, np.uint64)
        order = rng.permutation(len(points))
        vantage[nodes[order]] = points[order]
        bins = nodes * num_bins + np.bitwise_count((points ^ vantage[nodes]) & mask)
        cumulative_counts = (
            np.bincount(bins, minlength=num_nodes * num_bins)
            .reshape(num_nodes, -1)
            .cumsum(axis=1)
        )
        imbalance = np.abs(2 * cumulative_counts - cumulative_counts[:, -1:])
        improved = imbalance.min(axis=1) < min_imbalance
        min_imbalance[improved] = imbalance.min(axis=1)[improved]
        best.vantage[improved], best.radius[improved] = (
            vantage[improved],
            imbalance.argmin(axis=1)[improved],
        )
    return best


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree stored by level. It also routes fingerprints it was not fit on."""

    levels: list[_Level]

    @classmethod
    def fit(cls, points: np.ndarray, masks: Sequence[np.uint64]) -> Self:
        """Build a tree with one level per mask, balancing unsigned `points` across its leaves."""
        levels = []
        nodes = np.zeros(len(points), np.int64)
        for depth, mask in enumerate(masks):
            levels.append(_fit_level(points, nodes, 1 << depth, mask))
            nodes = 2 * nodes + (levels[-1].beyond_radius(points, nodes) > 0)
        return cls(levels)

    @property
    def leaf_count(self) -> int:
        return 1 << len(self.levels)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        nodes = np.zeros(len(points), np.int64)
        for level in self.levels:
            nodes = 2 * nodes + (level.beyond_radius(points, nodes) > 0)
        return nodes

    def search(
        self, points: np.ndarray, budgets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield every leaf that may hold a match within a point's budget, in bounded batches.

        Each batch holds point indices, leaf indices and the remaining budgets for the other bits.
        """
        stack = [(0, np.arange(len(points)), np.zeros(len(points), np.int64), budgets)]
        while stack:
            depth, queries, nodes, remaining = stack.pop()
            if len(queries) > _MAX_FRONTIER:
                for half in (slice(len(queries) // 2), slice(len(queries) // 2, None)):
                    stack.append((depth, queries[half], nodes[half], remaining[half]))
            elif depth == len(self.levels):
                yield queries, nodes, remaining
            else:
                margins = self.levels[depth].beyond_radius(points[queries], nodes)
                near_nodes = 2 * nodes + (margins > 0)
                far_budgets = remaining - np.maximum(margins, 1 - margins)
                far_indices = np.flatnonzero(far_budgets >= 0)
                queries = np.concatenate([queries, queries[far_indices]])
                nodes = np.concatenate([near_nodes, near_nodes[far_indices] ^ 1])
                stack.append(
                    (
                        depth + 1,
                        queries,
                        nodes,
                        np.concatenate([remaining, far_budgets[far_indices]]),
                    )
                )
