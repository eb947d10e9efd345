"""Vantage-point trees (Yianilos, 1993) for finding all pairs of 64-bit fingerprints within a Hamming distance.

Each node partitions fingerprints by their distance to a vantage point. By the triangle inequality, two close
fingerprints are nearly the same distance from it. Extending the inner branch past the boundary by the search radius
therefore guarantees that every close pair shares a branch, so all cross-branch pairs can be pruned.

Distances over 64 bits concentrate around 32, where an overlap of 4 would include most fingerprints. The bits are
therefore divided among several trees: a pair that differs in at most 4 bits differs in at most 1 bit in one of
three disjoint subsets, and so shares a leaf in that subset's tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from bankmart.operators.partition_graph import merge_components

LEAF_SIZE = 384

_VANTAGE_CANDIDATES = 4
_COMPARISON_BATCH_SIZE = 1 << 20

# `inner` is the index of the inner child, or `_LEAF` for a leaf. The outer child is at `inner + 1`.
_NODE = np.dtype(
    [
        ("mask", "u8"),
        ("vantage", "u8"),
        ("boundary", "i8"),
        ("inner", "i8"),
        ("size", "i8"),
    ]
)
_LEAF = -1


@dataclass(frozen=True)
class VantageTrees:
    """A forest stored in a flat `nodes` array, whose first `roots` entries are the root nodes."""

    nodes: np.ndarray
    roots: int
    overlap: int

    @classmethod
    def grow(
        cls, points: np.ndarray, masks: list[int], overlap: int, leaf_size: int
    ) -> "VantageTrees":
        """Build one tree per bit mask. A leaf exceeds `leaf_size` only if no candidate vantage point splits it."""
        rng = np.random.default_rng(0)
        nodes = [(mask, 0, 0, _LEAF, len(points)) for mask in masks]
        stack = [(node_id, points) for node_id in range(len(masks))]
        while stack:
            node_id, members = stack.pop()
            mask = nodes[node_id][0]
            if len(members) > leaf_size and (
                split := _best_split(members & np.uint64(mask), overlap, rng)
            ):
                vantage, boundary, distances = split
                nodes[node_id] = (mask, vantage, boundary, len(nodes), len(members))
                for branch in (
                    members[distances <= boundary + overlap],
                    members[distances > boundary],
                ):
                    stack.append((len(nodes), branch))
                    nodes.append((mask, 0, 0, _LEAF, len(branch)))
        return cls(np.array(nodes, _NODE), len(masks), overlap)

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route each point to all of its leaves, returning parallel arrays of point indices and leaf indices."""
        rows = np.tile(np.arange(len(points)), self.roots)
        node_ids = np.repeat(np.arange(self.roots), len(points))
        assignments = [np.empty((2, 0), np.int64)]
        while rows.size:
            is_leaf = self.nodes["inner"][node_ids] == _LEAF
            assignments.append(np.stack([rows[is_leaf], node_ids[is_leaf]]))
            rows = rows[~is_leaf]
            nodes = self.nodes.take(node_ids[~is_leaf])
            margins = (
                np.bitwise_count((points[rows] ^ nodes["vantage"]) & nodes["mask"])
                - nodes["boundary"]
            )
            is_inner = margins <= self.overlap
            is_outer = margins > 0
            rows = np.concatenate([rows[is_inner], rows[is_outer]])
            node_ids = np.concatenate(
                [nodes["inner"][is_inner], nodes["inner"][is_outer] + 1]
            )
        return tuple(np.concatenate(assignments, axis=1))


def plan_bit_masks(max_distance: int) -> tuple[list[int], int]:
    """Return per-tree bit masks and the overlap needed for every pair within `max_distance` to share a leaf."""
    num_trees = min(64, max_distance // 2 + 1)
    return [
        sum(1 << bit for bit in range(tree, 64, num_trees)) for tree in range(num_trees)
    ], max_distance // num_trees


def find_spanning_edges(
    points: np.ndarray, mask: int, overlap: int, max_distance: int
) -> np.ndarray:
    """Build a shard's subtree and return a spanning forest of the close pairs in its leaves.

    Edges are returned as two rows of point indices. There are fewer edges than points, however many pairs are close.
    """
    rows, leaves = VantageTrees.grow(points, [mask], overlap, LEAF_SIZE).route(points)
    order = np.argsort(leaves)
    edges = [
        members[
            np.stack(
                [
                    np.arange(len(members)),
                    _leaf_components(points[members], max_distance),
                ]
            )
        ]
        for members in np.split(rows[order], np.flatnonzero(np.diff(leaves[order])) + 1)
    ]
    indices = np.arange(len(points))
    roots = merge_components(
        indices,
        np.concatenate([pairs[:, pairs[0] != pairs[1]] for pairs in edges], axis=1),
    )
    return np.stack([indices, roots])[:, roots != indices]


def _leaf_components(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the lowest index in each point's connected component, comparing all 64 bits in batches of rows."""
    roots = np.arange(len(points))
    batch_rows = max(1, _COMPARISON_BATCH_SIZE // len(points))
    for start in range(0, len(points), batch_rows):
        is_close = (
            np.bitwise_count(points[start : start + batch_rows, None] ^ points[start:])
            <= max_distance
        )
        pairs = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
        roots = merge_components(roots, start + np.stack(pairs))
    return roots


def _best_split(
    points: np.ndarray, overlap: int, rng: np.random.Generator
) -> tuple[int, int, np.ndarray] | None:
    """Choose the vantage point and boundary that minimize comparisons, or return None if too few pairs are pruned."""

    def generate_candidates() -> Iterator[tuple[int, int, int, np.ndarray]]:
        for vantage in rng.choice(points, _VANTAGE_CANDIDATES):
            distances = np.bitwise_count(points ^ vantage)
            cumulative_counts = np.cumsum(
                np.bincount(distances, minlength=65 + overlap)
            )
            remaining_pairs = (
                cumulative_counts[overlap:] ** 2
                + (len(points) - cumulative_counts[:65]) ** 2
            )
            yield remaining_pairs.min(), int(vantage), int(
                remaining_pairs.argmin()
            ), distances

    remaining_pairs, *split = min(
        generate_candidates(), key=lambda candidate: candidate[0]
    )
    return tuple(split) if remaining_pairs < 0.9 * len(points) ** 2 else None
