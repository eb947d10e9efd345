"""Approximate nearest neighbour search using an LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree hashes every vector with random hyperplanes and sorts the hashes, so vectors that share a prefix form a
contiguous range of an array. A search descends to the query's longest matching prefix in every tree, then ascends
all trees in sync to shorter prefixes, computing exact scores for the newly matched vectors.

The search stops once a vector as close as the k-th best result would have been found with the target probability
(Aumüller et al., "PUFFINN", 2019). The recall guarantee therefore holds for any data distribution and size; only
the search cost varies.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.arrays import concat_ranges, find_runs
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

HASH_BITS = 32

_DESCENT_BATCH_SIZE = 256


def nearest_by_cosine(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 16_384,
    queries_per_block: int = QUERIES_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    `score` is the exact cosine similarity. Both inputs need `vec_id` and `embedding`; other columns are ignored. All
    candidates are indexed in shards of about `shard_rows` rows, hash-partitioned by id so that duplicate vectors do
    not cause skew. Each true neighbour is found with a probability of at least `recall`.

    Results exclude the query's own id, include all candidates if there are fewer than `k`, and break ties by the
    smaller id. Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate candidates may appear more than once, while queries are
    deduplicated.
    """
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    candidates = filter_valid_vectors(candidates).filter(is_nonzero)
    queries, blocks = assign_query_blocks(
        filter_valid_vectors(queries).filter(is_nonzero), queries_per_block
    )
    max_dimensions = F.coalesce(F.max(F.size("embedding")), F.lit(1))
    row_count, dimensions = candidates.agg(F.count("*"), max_dimensions).first()
    dimensions = max(dimensions, queries.agg(max_dimensions).first()[0])
    shard_count = max(1, math.ceil(row_count / shard_rows))

    def search_shard(shard: pa.Table, block: pa.Table) -> Iterator[TopK]:
        vectors, query_vecs = (
            _rescale_vectors(as_matrix(table["embedding"], dimensions))
            for table in (shard, block)
        )
        forest = LSHForest(shard["vec_id"].to_numpy(), vectors, trees, seed)
        return forest.search(block["query_id"].to_numpy(), query_vecs, k, recall)

    sharded = candidates.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(shard_count)).cast("int")
    )
    probes = queries.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1)))
    )
    return top_k_per_query(
        search_parts(
            replicate_per_block(sharded, blocks), probes, search_shard, "double"
        ),
        k,
    )


class LSHForest:
    """An LSH forest over one shard. Each tree stores its sorted hashes and their row indices."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int = 0):
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], HASH_BITS), np.float32
        )
        self._ids = ids
        self._vectors = vectors
        self._norms = np.sqrt((vectors * vectors).sum(axis=1))
        self._directions = (vectors / self._norms[:, None]).astype(np.float32)
        hashes = self._hash(vectors)
        order = np.argsort(hashes, axis=1)
        self._strings = np.take_along_axis(hashes, order, axis=1)
        self._rows = order.ravel()

    def search(
        self, query_ids: np.ndarray, vectors: np.ndarray, k: int, recall: float
    ) -> Iterator[TopK]:
        for start in range(0, len(vectors), _DESCENT_BATCH_SIZE):
            batch = slice(start, start + _DESCENT_BATCH_SIZE)
            for query_id, vector, ranges in zip(
                query_ids[batch], vectors[batch], self._descend(vectors[batch])
            ):
                yield self._nearest(query_id, vector, ranges, k, recall)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return the random-hyperplane hashes as an array of shape (trees, vectors)."""
        vectors_f32 = vectors.astype(np.float32)
        return np.stack(
            [
                np.packbits(vectors_f32 @ planes > 0).view(">u4")
                for planes in self._planes
            ],
            dtype=np.uint32,
        )

    def _descend(self, vectors: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the matching hashes for each query, prefix length and tree."""
        suffix_masks = ((2**HASH_BITS - 1) >> np.arange(HASH_BITS + 1)).astype(
            np.uint32
        )
        ranges = np.empty((len(self._planes), 2, len(vectors), HASH_BITS + 1), np.int32)
        for tree, (hashes, query_hashes) in enumerate(
            zip(self._strings, self._hash(vectors)[:, :, None])
        ):
            ranges[tree, 0] = tree * len(hashes) + hashes.searchsorted(
                query_hashes & ~suffix_masks
            )
            ranges[tree, 1] = tree * len(hashes) + hashes.searchsorted(
                query_hashes | suffix_masks, "right"
            )
        return ranges.transpose(2, 3, 1, 0)

    def _ascend(self, ranges: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (depth, newly matched rows), from the longest matching prefixes up to the roots.

        Matches are sparse near the leaves, so a depth is only yielded when the match count is about to double.
        """
        match_counts = (ranges[:, 1] - ranges[:, 0]).sum(axis=1)
        depths, _ = find_runs(np.frexp(match_counts // (4 * len(self._planes)))[1])
        low = high = ranges[-1, 0]
        for depth in reversed(depths.tolist()):
            start, end = ranges[depth]
            yield depth, self._rows[
                concat_ranges(
                    np.concatenate([start, high]),
                    np.concatenate([low - start, end - high]),
                )
            ]
            low, high = start, end

    def _nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        ranges: np.ndarray,
        k: int,
        recall: float,
    ) -> TopK:
        top_k = (np.empty(0, np.int64), np.empty(0))
        min_score = -math.inf
        is_seen = self._ids == query_id
        norm = math.sqrt((vector * vector).sum())
        unit_vector = (vector / norm).astype(np.float32)
        for depth, rows in self._ascend(ranges):
            is_candidate = np.zeros_like(is_seen)
            is_candidate[rows] = True
            rows = np.flatnonzero(is_candidate & ~is_seen)
            is_seen |= is_candidate
            # Prefilter in float32, with a margin for rounding error, to prune most vectors cheaply.
            rows = rows[
                self._directions.take(rows, axis=0) @ unit_vector
                >= min_score - (len(vector) + 2) * 2**-23
            ]
            # Unlike a matrix product, this sum gives identical vectors identical scores regardless of row position.
            scores = (self._vectors[rows] * vector).sum(axis=1) / (
                self._norms[rows] * norm
            )
            top_k = merge_top_k(top_k, self._ids[rows], scores, k)
            if (
                len(top_k[0]) == k
                and _collision_probability(
                    min_score := top_k[1][-1], depth, len(self._planes)
                )
                > recall
            ):
                break
        return top_k


def _collision_probability(cosine: float, depth: int, trees: int) -> float:
    """Return the probability that two vectors with this cosine share a `depth`-bit prefix in at least one tree."""
    bit_match_probability = 1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi
    return 1 - (1 - bit_match_probability**depth) ** trees


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to keep its squared norm in range while preserving cosines exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
