"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., "iDistance", 2005).

The inner product is not a distance metric, so vectors are first mapped onto a unit sphere by adding one dimension
(Bachrach et al., 2014). On the sphere, a higher inner product with a query means a smaller distance. Each vector is
keyed by its nearest pivot and its distance to that pivot, then range-partitioned into rings of bounded size.

By the triangle inequality, |d(vector, pivot) - d(query, pivot)| is a lower bound on d(vector, query). A search scans
annuli outwards from the query's pivot distance and stops when this bound exceeds the distance to the k-th best result.
The same bound prunes whole rings: each query searches its home ring first, then only rings within its search radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.draws import DeterministicRandom
from bankmart.llm.vectors import (
    QUERIES_PER_BLOCK,
    TopK,
    as_matrix,
    top_k_per_query,
    replicate_per_block,
    merge_top_k,
    assign_query_blocks,
    search_parts,
    filter_valid_vectors,
)
from bankmart.sources.scratch import materialize

# Widen bounds by more than the rounding error of a distance on the unit sphere, so ties are never pruned.
_TOLERANCE = 1e-5
_FIRST_ANNULUS_ROWS = 128
_LOWEST_SCORE = -(2**63)
_HIGHEST_SCORE = 2**63 - 1


@dataclass(frozen=True)
class SphereTransform:
    """Maps vectors with a norm of at most `radius` onto the unit sphere by adding one dimension."""

    dimensions: int
    radius: float

    def lift(self, vectors: pa.Array) -> np.ndarray:
        scaled = as_matrix(vectors, self.dimensions) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))]
        )

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        """Zero-pad and normalize queries. A zero vector stays at the origin, equidistant from all candidates."""
        queries = as_matrix(vectors, self.dimensions + 1)
        return queries / np.maximum(1, np.linalg.norm(queries, axis=1, keepdims=True))

    def reach(self, min_score: int, query_norm: float) -> float:
        """Return the maximum distance from a transformed query at which a vector can score at least `min_score`."""
        if min_score == _LOWEST_SCORE:
            return math.inf
        return (
            math.sqrt(max(0.0, 2 - 2 * min_score / max(1.0, query_norm) / self.radius))
            + _TOLERANCE
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of vectors partitioned into rings around pivots.

    `rows` holds each vector with its ring (`part`) and pivot `distance`. `rings` holds each ring's `pivot` and its
    inner and outer radii.
    """

    sphere: SphereTransform
    pivots: np.ndarray
    rows: DataFrame
    rings: DataFrame


def quantize(rows: DataFrame, scale: int) -> DataFrame:
    """Drop invalid vectors and quantize each component x to the integer floor(scale * x)."""
    quantized = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return filter_valid_vectors(rows).withColumn("embedding", quantized)


def build_index(
    candidates: DataFrame,
    pivot_count: int = 64,
    sample_rows: int = 4096,
    ring_rows: int = 16_384,
) -> PivotIndex:
    """Build an index over the `vec_id` and integer `embedding` columns, ignoring all others.

    Pivots are k-means centroids fitted on at most `sample_rows` vectors and only affect performance. Each ring holds
    at most about `ring_rows` rows, even if the vectors are duplicates. Rows with a null id, vector or component are
    dropped, and shorter vectors are zero-padded.
    """
    candidates = filter_valid_vectors(candidates)
    row_count, dimensions, max_norm = candidates.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(_norm())
    ).first()
    sphere = SphereTransform(dimensions or 0, max_norm or 1.0)
    # Downsample first, or every partition would send a full sample to the single task that applies the limit.
    is_sampled = DeterministicRandom(F.col("vec_id"), 0).chance(
        "pivot", min(1.0, 2 * sample_rows / max(1, row_count))
    )
    sample = (
        candidates.filter(is_sampled)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_rows)
        .toArrow()
    )
    pivots = _fit_centroids(sphere.lift(sample["embedding"]), pivot_count)

    @F.arrow_udf("pivot bigint, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pivot_distances(sphere.lift(vectors), pivots)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["pivot", "distance"]
        )

    rows = materialize(
        candidates.withColumn("key", find_nearest_pivot("embedding"))
        .select("vec_id", "embedding", "key.*")
        .repartitionByRange(
            max(1, math.ceil(row_count / ring_rows)), "pivot", "distance", "vec_id"
        )
        .withColumn(
            "part", F.spark_partition_id().cast("bigint") * len(pivots) + F.col("pivot")
        )
    )
    rings = rows.groupBy("part", "pivot").agg(
        F.min("distance").alias("inner"), F.max("distance").alias("outer")
    )
    return PivotIndex(sphere, pivots, rows, materialize(rings))


def top_inner_products(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 10,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the exact top `k` inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Queries follow the input rules of `build_index`. Results exclude the query's own id, include all candidates if
    there are fewer than `k`, and break ties by the smaller id. Duplicate candidates may appear more than once, while
    queries are deduplicated. Scores are clamped to the bigint range.
    """
    sphere, pivots = index.sphere, index.pivots

    @F.arrow_udf("array<double>")
    def compute_pivot_distances(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(_pivot_distances(sphere.lift_queries(vectors), pivots)),
            pa.list_(pa.float64()),
        )

    @F.arrow_udf("double")
    def compute_radius(min_scores: pa.Array, norms: pa.Array) -> pa.Array:
        return pa.array(
            map(sphere.reach, min_scores.to_pylist(), norms.to_pylist()), pa.float64()
        )

    # Dimensions beyond those of the index cannot contribute to an inner product.
    truncated = filter_valid_vectors(queries).withColumn(
        "embedding", F.slice("embedding", 1, sphere.dimensions)
    )
    queries, blocks = assign_query_blocks(truncated, queries_per_block)
    queries = materialize(
        queries.withColumn("distances", compute_pivot_distances("embedding"))
    )
    gap = F.greatest(
        F.col("inner") - F.col("distance"), F.col("distance") - F.col("outer")
    )

    def join_rings(query_df: DataFrame) -> DataFrame:
        by_pivot = query_df.select(
            "*", F.posexplode("distances").alias("pivot", "distance")
        ).drop("distances")
        return by_pivot.join(
            replicate_per_block(index.rings, blocks), ["pivot", "block"]
        )

    def search(probes: DataFrame) -> DataFrame:
        probes = probes.select(
            "part", "block", "query_id", "embedding", "distance", "floor"
        )
        return search_parts(
            replicate_per_block(index.rows, blocks),
            probes,
            partial(_search_ring, sphere, k),
            "bigint",
        )

    nearest_ring = F.min(F.struct("distance", gap.alias("gap"), "part")).alias("home")
    home_rings = (
        join_rings(queries.drop("embedding")).groupBy("query_id").agg(nearest_ring)
    )
    queries = materialize(queries.join(home_rings, "query_id"))
    home_results = materialize(
        search(queries.select("*", "home.*", F.lit(_LOWEST_SCORE).alias("floor")))
    )

    cutoffs = home_results.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded = queries.join(cutoffs, "query_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(_LOWEST_SCORE))
    )
    in_range = join_rings(
        bounded.withColumn("reach", compute_radius("floor", _norm()))
    ).filter(gap <= F.col("reach"))
    return top_k_per_query(
        home_results.unionByName(search(in_range.filter("part != home.part"))), k
    )


def _search_ring(
    sphere: SphereTransform, k: int, rows: pa.Table, visitors: pa.Table
) -> Iterator[TopK]:
    """For each query in `visitors`, yield the ring's top `k` vectors that meet its minimum score (`floor`)."""
    rows = rows.sort_by("distance")
    ids = rows["vec_id"].to_numpy()
    distances = rows["distance"].to_numpy()
    norms = np.linalg.norm(as_matrix(visitors["embedding"], sphere.dimensions), axis=1)
    # Integer products are exact in float64 up to 2**53, and much faster than with Python integers.
    exact_dtype = np.float64 if norms.max() * sphere.radius < 2**52 else object
    vectors, queries = (
        as_matrix(table["embedding"], sphere.dimensions, exact_dtype)
        for table in (rows, visitors)
    )

    query_metadata = zip(
        *(visitors[name].to_pylist() for name in ("query_id", "distance", "floor"))
    )
    for query, norm, (query_id, distance, min_score) in zip(
        queries, norms, query_metadata
    ):
        top_k = (np.empty(0, np.int64), np.empty(0, np.int64))
        step = _FIRST_ANNULUS_ROWS
        low = high = int(np.searchsorted(distances, distance))
        while True:
            search_radius = sphere.reach(min_score, norm)
            start, end = np.searchsorted(
                distances, [distance - search_radius, distance + search_radius]
            ).tolist()
            if start >= low and end <= high:
                break
            start = min(low, max(start, low - step))
            end = max(high, min(end, high + step))
            scores = np.concatenate(
                [vectors[start:low] @ query, vectors[high:end] @ query]
            )
            scores = scores.clip(_LOWEST_SCORE, _HIGHEST_SCORE).astype(np.int64)
            candidate_ids = np.concatenate([ids[start:low], ids[high:end]])
            is_eligible = (scores >= min_score) & (candidate_ids != query_id)
            top_k = merge_top_k(
                top_k, candidate_ids[is_eligible], scores[is_eligible], k
            )
            min_score = int(top_k[1][-1]) if len(top_k[1]) == k else min_score
            low, high, step = start, end, 4 * step
        yield top_k


def _norm() -> Column:
    return F.sqrt(
        F.aggregate(
            "embedding", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
        )
    )


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points * points).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots * pivots).sum(axis=1)
    )
    return np.sqrt(np.maximum(0, sq_distances))


def _fit_centroids(
    sample: np.ndarray, max_centroids: int, iterations: int = 8
) -> np.ndarray:
    """Fit k-means and return between one and `max_centroids` centroids."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[
        :max_centroids
    ]
    for _ in range(iterations):
        labels = _pivot_distances(sample, centroids).argmin(axis=1)
        centroids = np.stack(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids
