"""Executor-side steps of `bankmart.operators.graph` that process a single partition of a graph."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def relax_distances(memberships: pa.Table) -> pa.Table:
    """Relax each member's `distance` and `source` (null if unreached) until they converge within the partition.

    Each iteration expands the whole frontier and reads only the memberships adjacent to it.
    """
    members, groups = (
        memberships[name].combine_chunks().dictionary_encode()
        for name in ("member", "group")
    )
    member_ids = members.indices.to_numpy()
    group_ids = groups.indices.to_numpy()
    rows_by_member = _build_inverted_index(member_ids)
    rows_by_group = _build_inverted_index(group_ids)

    # Encode each path as a single integer cost that sorts by distance, then by source.
    reached = np.flatnonzero(memberships["distance"].is_valid())
    sources, ranks = np.unique(
        memberships["source"].take(reached).to_numpy(), return_inverse=True
    )
    if not reached.size:
        return memberships
    hop_cost = len(sources)
    unreached_cost = np.iinfo(np.int64).max
    costs = np.full(len(rows_by_member), unreached_cost)
    group_costs = np.full(len(rows_by_group), unreached_cost)

    frontier = _update_minimums(
        costs,
        member_ids[reached],
        memberships["distance"].take(reached).to_numpy() * np.int64(hop_cost) + ranks,
    )
    while frontier.size:
        rows = rows_by_member.take(frontier).flatten().to_numpy()
        rows = (
            rows_by_group.take(
                _update_minimums(group_costs, group_ids[rows], costs[member_ids[rows]])
            )
            .flatten()
            .to_numpy()
        )
        frontier = _update_minimums(
            costs, member_ids[rows], group_costs[group_ids[rows]] + hop_cost
        )

    distances, ranks = np.divmod(costs[member_ids], hop_cost)
    is_unreached = costs[member_ids] == unreached_cost
    return (
        memberships.drop_columns(["distance", "source"])
        .append_column(
            "distance", pa.array(distances.astype(np.int32), mask=is_unreached)
        )
        .append_column("source", pa.array(sources[ranks], mask=is_unreached))
    )


def merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components along a 2 x N array of edges and return each node's new root (its lowest connected node)."""
    roots, endpoints = roots.copy(), roots[edges]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each connected component in a partition as a star graph rooted at its lowest node."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    roots = merge_components(np.arange(len(nodes)), node_indices.reshape(2, -1))
    is_leaf = nodes != nodes[roots]
    yield pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})


def _build_inverted_index(values: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(np.bincount(values))), np.argsort(values)
    )


def _update_minimums(
    minimums: np.ndarray, indices: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Update `minimums` in place wherever a candidate is smaller, and return the changed indices."""
    changed_indices = np.unique(indices[candidates < minimums[indices]])
    np.minimum.at(minimums, indices, candidates)
    return changed_indices
