"""Shared vector search helpers for validating vectors and distributing query blocks to index partitions."""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Approximate number of queries that one task runs against an index partition.
QUERIES_PER_BLOCK = 4096

# Ids and scores of one query's top candidates, in descending score order.
TopK = tuple[np.ndarray, np.ndarray]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` where both are non-null and every component is non-null and finite."""
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return df.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_finite
    )


def assign_query_blocks(
    queries: DataFrame, queries_per_block: int
) -> tuple[DataFrame, int]:
    """Deduplicate queries by id, keeping the smallest embedding, and hash-partition them into blocks.

    Return a DataFrame of `query_id`, `embedding` and `block`, along with the number of blocks.
    """
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    distinct_df = queries.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return (
        distinct_df.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def replicate_per_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each row once per query `block`."""
    return df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )


def search_parts(
    indexed: DataFrame,
    visits: DataFrame,
    search: Callable[[pa.Table, pa.Table], Iterable[TopK]],
    score_type: str,
) -> DataFrame:
    """Search the index partitions assigned to each query and return `query_id`, `vec_id` and `score`.

    The inputs are cogrouped by `part` and `block`. `search` receives one group's index rows and queries, and must
    return one `TopK` per query, in order.
    """

    def search_partition(index_rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not index_rows.num_rows or not queries.num_rows:
            scores = pa.float64() if score_type == "double" else pa.int64()
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": scores}
            ).empty_table()
        ids, scores = zip(*search(index_rows, queries))
        query_ids = np.repeat(
            queries["query_id"].to_numpy(), [len(match_ids) for match_ids in ids]
        )
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    groups = indexed.groupBy("part", "block").cogroup(visits.groupBy("part", "block"))
    return groups.applyInArrow(
        search_partition, f"query_id bigint, vec_id bigint, score {score_type}"
    )


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` highest-scoring rows with a 1-based `rank`, breaking ties by ascending `vec_id`."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def merge_top_k(top_k: TopK, ids: np.ndarray, scores: np.ndarray, k: int) -> TopK:
    """Merge new candidates into a query's top k, using the same ordering as `top_k_per_query`."""
    if len(top_k[0]) == k:
        meets_threshold = scores >= top_k[1][-1]
        ids = ids[meets_threshold]
        scores = scores[meets_threshold]
    ids = np.concatenate([top_k[0], ids])
    scores = np.concatenate([top_k[1], scores])
    order = np.lexsort([~ids, scores])[::-1][:k]
    return ids[order], scores[order]


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding shorter vectors."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(lists), dimensions), dtype)
    matrix[np.arange(dimensions) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix
