"""Louvain community detection (Blondel et al., "Fast unfolding of communities", 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then contracted
into one node and the process repeats on the smaller graph until no moves remain. Unlike plain label
propagation, modularity penalizes large communities, so a hub connected to every node does not merge the whole
graph into one community.

In a large graph that penalty is too weak to keep small rings separate (the resolution limit). A community whose
edge weight is already mostly internal therefore joins another only if the link is significant for both.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bankmart.functions.draws import DeterministicRandom
from bankmart.operators.lookup import join_lookups
from bankmart.sources.scratch import Scratch, materialize, temporary_scratch


def find_communities(
    edges: DataFrame, min_link_share: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return each `node` and its `community`, given a two-column edge list with one row per unit of weight.

    A link is significant if its weight is at least `min_link_share` of the heavier side's total weight.
    """
    src_col, dst_col = edges.columns
    symmetric_edges = edges.selectExpr(
        f"stack(2, `{src_col}`, `{dst_col}`, `{dst_col}`, `{src_col}`) AS (node, neighbour)"
    )
    arcs = symmetric_edges.withColumn("weight", F.lit(1))
    levels = []
    with temporary_scratch(edges.sparkSession) as scratch:
        while True:
            aggregated = arcs.groupBy("node", "neighbour").agg(
                F.sum("weight").alias("weight")
            )
            arcs = scratch.materialize(aggregated).withColumn(
                "arc", F.xxhash64("node", "neighbour")
            )
            assignments = _optimize_modularity(
                arcs,
                min_link_share,
                DeterministicRandom(F.col("node"), seed + len(levels)),
                scratch,
            )
            if assignments is None:
                break
            levels.append(assignments)
            endpoint_lookups = {
                end: assignments.toDF(end, f"{end}_community")
                for end in ("node", "neighbour")
            }
            arcs = join_lookups(arcs, endpoint_lookups, row_id="arc").selectExpr(
                "node_community AS node", "neighbour_community AS neighbour", "weight"
            )

        membership = arcs.selectExpr("node", "node AS community").distinct()
        for assignments in reversed(levels):
            parent_lookup = {"above": membership.toDF("above", "community")}
            membership = join_lookups(
                assignments.toDF("node", "above"), parent_lookup, row_id="node"
            ).select("node", "community")
        return materialize(membership)


def _optimize_modularity(
    arcs: DataFrame, min_link_share: float, rng: DeterministicRandom, scratch: Scratch
) -> DataFrame | None:
    """Move nodes until modularity stops improving and return their communities, or None if no node can move.

    All nodes move simultaneously, which can overshoot. An iteration that does not improve modularity is discarded. If
    none has succeeded yet, it is retried with a random half of the moves, and so on; a single move always improves it.
    """
    is_self_loop = F.col("node") == F.col("neighbour")
    is_mostly_internal = (
        F.sum(F.when(is_self_loop, F.col("weight")).otherwise(-F.col("weight"))) > 0
    )
    nodes = arcs.groupBy("node").agg(
        F.sum("weight").alias("degree"), is_mostly_internal.alias("is_closed")
    )
    nodes, (total_weight,) = _materialize_with_sums(scratch, nodes, "degree")
    # A zero-weight self-loop makes each node's current community one of its candidates.
    self_loops = nodes.withColumns(
        {"neighbour": F.col("node"), "weight": F.lit(0), "arc": F.xxhash64("node")}
    )
    candidates = scratch.materialize(
        join_lookups(
            arcs.filter(~is_self_loop), {"node": nodes}, row_id="arc"
        ).unionByName(self_loops)
    )

    def evaluate_membership(membership: DataFrame) -> tuple[DataFrame, int, int]:
        """Return each node's proposal, the modularity times the squared total weight, and the number of moves."""
        proposals = _propose_moves(candidates, membership, total_weight, min_link_share)
        exprs = (
            "inside",
            "CAST(degree AS decimal(19,0)) * volume",
            "int(wish != community)",
        )
        proposals, (internal_weight, squared_volume_sum, num_moves) = (
            _materialize_with_sums(scratch, proposals, *exprs)
        )
        return proposals, internal_weight * total_weight - squared_volume_sum, num_moves

    proposals, modularity, num_moves = evaluate_membership(
        nodes.selectExpr("node", "node AS community", "degree AS volume")
    )
    assignments, move_prob = None, 1.0
    for iteration in count():
        if not num_moves:
            break
        community = F.when(
            rng.chance(f"turn {iteration}", move_prob), F.col("wish")
        ).otherwise(F.col("community"))
        reassigned = proposals.select("node", "degree", community.alias("community"))
        volumes = reassigned.groupBy("community").agg(F.sum("degree").alias("volume"))
        trial = evaluate_membership(
            join_lookups(reassigned, {"community": volumes}, row_id="node")
        )
        if trial[1] > modularity:
            proposals, modularity, num_moves = trial
            assignments = proposals.select("node", "community")
        elif assignments is None:
            move_prob = max(move_prob / 2, 1 / num_moves)
        else:
            break
    return assignments


def _propose_moves(
    candidates: DataFrame,
    membership: DataFrame,
    total_weight: int,
    min_link_share: float,
) -> DataFrame:
    """Return each node's `community`, its `volume`, the node's weight in it (`inside`) and the proposed one (`wish`)."""
    is_own, weight, degree, volume = (
        F.col(name) for name in ("is_own", "weight", "degree", "volume")
    )
    exact_type = "decimal(19,0)"
    gain = weight.cast(exact_type) * total_weight - degree.cast(exact_type) * (
        volume - F.when(is_own, degree).otherwise(0)
    )
    community_key = F.struct("volume", "community")
    neighbours = membership.selectExpr("node AS neighbour", "community", "volume")
    # A singleton only joins a heavier community, which prevents swaps and stops a hub from joining a small ring.
    should_stay = (F.col("own.volume") == degree) & (F.col("best") < F.col("own"))
    return (
        join_lookups(candidates, {"neighbour": neighbours}, row_id="arc")
        .groupBy("node", "degree", "is_closed", "community", "volume")
        .agg(
            F.sum(weight).alias("weight"),
            F.bool_or(F.col("node") == F.col("neighbour")).alias("is_own"),
        )
        .filter(
            is_own
            | ~F.col("is_closed")
            | (weight >= min_link_share * F.greatest(degree, volume))
        )
        .groupBy("node", "degree")
        .agg(
            F.max(F.when(is_own, community_key)).alias("own"),
            F.max(F.when(is_own, weight)).alias("inside"),
            F.max_by(community_key, F.struct(gain, is_own, "community")).alias("best"),
        )
        .select(
            "node",
            "degree",
            "own.*",
            "inside",
            F.when(should_stay, F.col("own"))
            .otherwise(F.col("best"))["community"]
            .alias("wish"),
        )
    )


def _materialize_with_sums(
    scratch: Scratch, df: DataFrame, *exprs: str
) -> tuple[DataFrame, list[int]]:
    """Materialize `df` and sum the integer expressions in the same pass, avoiding a second scan."""
    observation = Observation()
    sums = {expr: F.sum(F.expr(expr)).alias(expr) for expr in exprs}
    materialized = scratch.materialize(df.observe(observation, *sums.values()))
    return materialized, [int(observation.get[expr] or 0) for expr in sums]
