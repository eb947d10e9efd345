"""Connected components and shortest distances, for graphs with both high-degree hubs and long chains.

Every iteration is materialized to scratch space, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators import partition_graph
from bankmart.operators.lookup import join_lookups
from bankmart.operators.ordered import RANGE_ID, range_partition
from bankmart.sources.scratch import materialize, temporary_scratch

_LINKS_SCHEMA = "node bigint, parent bigint"
_PATHS_SCHEMA = (
    f"member bigint, group string, {RANGE_ID} int, distance int, source bigint"
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (the lowest connected node id), given a two-column edge list.

    The lowest node itself has no row. Each iteration rewrites the edges within a partition as stars and then
    points every node at its grandparent (pointer jumping), so a chain of length n takes O(log n) iterations (based on
    Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Edges are partitioned by their
    higher endpoint, never by the centre of a star.
    """
    links = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    with temporary_scratch(edges.sparkSession) as scratch:
        while True:
            local_stars = links.mapInArrow(
                partition_graph.stars, _LINKS_SCHEMA
            ).repartition("node")
            links = scratch.materialize(
                local_stars.mapInArrow(partition_graph.stars, _LINKS_SCHEMA)
            )
            parents = scratch.materialize(
                links.groupBy("node").agg(
                    F.min("parent").alias("lowest"), F.max("parent").alias("highest")
                )
            )
            grandparents = parents.selectExpr("node AS parent", "lowest AS grandparent")
            multi_parent_nodes = parents.filter("lowest < highest").select("node")
            non_root_parents = (
                links.select("parent")
                .distinct()
                .join(grandparents, "parent", "left_semi")
            )
            if multi_parent_nodes.union(non_root_parents).isEmpty():
                return materialize(parents.selectExpr("node", "lowest AS component"))
            links = join_lookups(
                links, {"parent": grandparents}, "left", row_id="node"
            ).select("node", F.coalesce("grandparent", "parent").alias("parent"))


def find_linked_memberships(memberships: DataFrame) -> DataFrame:
    """Return the (`member`, `group`) rows with a `group_size` above one, along with each member's `component`.

    Members are connected through shared groups. Each group is modelled as a star centred on its lowest member, so
    it needs one edge per member rather than one per pair.
    """
    centres = (
        memberships.groupBy("group")
        .agg(F.min("member").alias("centre"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    linked = materialize(
        join_lookups(memberships, {"group": materialize(centres)}, row_id="member")
    )
    components = connected_components(
        linked.filter("member != centre").select("member", "centre")
    )
    return linked.join(
        components.withColumnRenamed("node", "member"), "member", "left"
    ).select(
        "member",
        "group",
        "group_size",
        F.coalesce("component", "member").alias("component"),
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `member`, its nearest `source` (lowest id on ties) and the `distance` in group hops.

    `sources` has one column of distinct members. Memberships are split into equal range partitions that co-locate
    each component where it fits and separate its large groups from its small ones. Each iteration relaxes distances
    within the partitions and then takes the minimum across them, until convergence. The iteration count therefore
    depends on how often paths cross partitions, not on path length.
    """
    source_paths = sources.toDF("member").selectExpr(
        "member", "0 AS distance", "member AS source"
    )
    path = F.when(F.col("distance").isNotNull(), F.struct("distance", "source"))
    extended_path = F.min(path).withField("distance", F.min("distance") + 1)
    with temporary_scratch(memberships.sparkSession) as scratch:
        linked = scratch.materialize(
            find_linked_memberships(memberships).join(source_paths, "member", "left")
        )
        paths = range_partition(
            linked, ["component", "group_size", "group", "member"]
        ).drop("component", "group_size")
        while True:
            relaxed = scratch.materialize(
                paths.groupBy(RANGE_ID).applyInArrow(
                    partition_graph.relax_distances, _PATHS_SCHEMA
                )
            )
            candidates = {
                "member": relaxed.groupBy("member").agg(F.min(path).alias("own")),
                "group": relaxed.groupBy("group").agg(extended_path.alias("offered")),
            }
            best_path = F.least("own", "offered")
            merged = scratch.materialize(
                join_lookups(relaxed, candidates, row_id="member").select(
                    "member",
                    "group",
                    RANGE_ID,
                    best_path.alias("best"),
                    (~best_path.eqNullSafe(path)).alias("is_better"),
                )
            )
            paths = merged.select("member", "group", RANGE_ID, "best.*")
            if merged.filter("is_better").isEmpty():
                return materialize(
                    source_paths.union(
                        paths.filter("distance > 0")
                        .select(source_paths.columns)
                        .distinct()
                    )
                )
