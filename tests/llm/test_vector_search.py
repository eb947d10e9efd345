import math

import numpy as np
import pyarrow as pa
import pytest

from bankmart.definitions import get_definition_sql
from bankmart.llm import jobs, pivot_index
from bankmart.llm.pivot_index import build_index, quantize, top_inner_products
from bankmart.llm.prefix_forest import LSHForest, nearest_by_cosine
from tests.llm.corpus import connect, embeddings, sample_rows, with_clashing_columns
from tests.support import assert_matches_sql, collect_tuples

INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force(rows: list[tuple], query_ids, k: int, similarity_fn) -> list[tuple]:
    vectors, neighbours = dict(rows), []
    for query_id in query_ids:
        scored = sorted(
            (-similarity_fn(vectors[query_id], vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def cosine(first, second) -> float:
    first = np.array(first, np.float64)
    second = np.array(second, np.float64)
    return float(first @ second / math.sqrt(first @ first) / math.sqrt(second @ second))


def product(first, second) -> int:
    return max(
        -(2**63),
        min(
            2**63 - 1, sum(int(left) * int(right) for left, right in zip(first, second))
        ),
    )


def clusters(count: int, dimensions: int = 16) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, dimensions))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(20, size=count)] + rng.normal(
        0, 0.03, (count, dimensions)
    )


def assert_recall(actual: list[tuple], rows: list[tuple], query_ids) -> None:
    expected = brute_force(rows, query_ids, 5, cosine)
    vectors = dict(rows)
    assert [row[:2] for row in sorted(actual)] == [row[:2] for row in expected]
    assert all(
        math.isclose(score, cosine(vectors[query_id], vectors[vec_id]))
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_lsh_forest_recall_across_shards_and_query_blocks(spark, distributed):
    rows = list(
        enumerate(np.random.default_rng(1).normal(size=(3000, 32)).astype(np.float32))
    )
    vectors_df = embeddings(spark, rows)
    actual_df = nearest_by_cosine(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        shard_rows=1100,
        queries_per_block=25,
    )
    assert_recall(collect_tuples(actual_df), rows, range(0, 3000, 50))


def test_lsh_forest_recall_on_sample(spark, sample_export):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in sample_rows(sample_export, "embeddings")
    ]
    assert_recall(
        collect_tuples(jobs.approximate_neighbours(spark, sample_export)),
        rows,
        range(0, len(rows), 50),
    )


def test_lsh_forest_scores_few_candidates_for_clustered_vectors(monkeypatch):
    vectors = clusters(4000)
    candidates = set()
    original_ascend = LSHForest._ascend
    monkeypatch.setattr(
        LSHForest,
        "_ascend",
        lambda *args: (
            candidates.update(step[1]) or step for step in original_ascend(*args)
        ),
    )
    ((ids, _),) = LSHForest(np.arange(4000), vectors, trees=32).search(
        np.array([0]), vectors[:1], 5, 0.99
    )
    assert ids.tolist() == [
        row[2] for row in brute_force(list(enumerate(vectors)), [0], 5, cosine)
    ]
    assert len(candidates) < 400


def test_lsh_forest_handles_edge_case_rows(spark, distributed):
    rows = [
        (0, [1.0, 0.0]),
        (4, [2.0]),
        (3, [5.0, 0.0]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (7, [0.0, 0.0]),
        (8, []),
    ]
    vectors_df = with_clashing_columns(embeddings(spark, rows + INVALID_VECTOR_ROWS))
    queries_df = vectors_df.filter("vec_id NOT BETWEEN 2 AND 4")
    actual = sorted(
        collect_tuples(
            nearest_by_cosine(vectors_df, queries_df.union(queries_df), shard_rows=2)
        )
    )
    assert actual == [(0, 1, 3, 1.0), (0, 2, 4, 1.0), (0, 3, 2, -1.0), (0, 4, 2, -1.0)]
    assert collect_tuples(nearest_by_cosine(vectors_df.limit(0), queries_df)) == []
    assert collect_tuples(nearest_by_cosine(vectors_df, queries_df.limit(0))) == []


def test_duplicate_vectors_break_ties_by_smallest_id(spark, distributed):
    matrix = np.random.default_rng(2).normal(size=(900, 33)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = embeddings(spark, enumerate(matrix))
    actual = sorted(
        collect_tuples(
            nearest_by_cosine(
                vectors_df, vectors_df.filter("vec_id = 6"), shard_rows=300
            )
        )
    )
    assert [row[2] for row in actual] == [0, 3, 9, 12, 15]


@pytest.mark.parametrize("kind", ["clusters", "all lengths", "ties"])
def test_pivot_index_matches_brute_force(spark, distributed, kind):
    rng = np.random.default_rng(3)
    matrix = {
        "clusters": 1000 * clusters(1500),
        "all lengths": rng.normal(size=(1500, 3)) * rng.lognormal(4, 2, (1500, 1)),
        "ties": rng.integers(-1, 2, (1500, 3)) * (np.arange(1500) % 3 > 0)[:, None],
    }[kind]
    rows = list(enumerate(matrix.astype(np.int64).tolist()))
    vectors_df = embeddings(spark, rows, pa.int64())
    index = build_index(vectors_df, pivot_count=3, sample_rows=200, ring_rows=500)
    actual_df = top_inner_products(
        index, vectors_df.filter("vec_id % 50 = 0"), queries_per_block=12
    )
    assert sorted(collect_tuples(actual_df)) == brute_force(
        rows, range(0, 1500, 50), 10, product
    )


def test_bounds_prune_most_rings_for_clustered_vectors(spark, monkeypatch):
    visit_dfs = []
    original_search_parts = pivot_index.search_parts
    monkeypatch.setattr(
        pivot_index,
        "search_parts",
        lambda *args: visit_dfs.append(args[1]) or original_search_parts(*args),
    )
    vectors_df = quantize(embeddings(spark, enumerate(clusters(2000))), 1024)
    index = build_index(vectors_df, pivot_count=40)
    top_inner_products(index, vectors_df.filter("vec_id < 20"))
    assert sum(df.count() for df in visit_dfs) < 0.25 * 20 * index.rings.count()


def test_pivot_index_handles_edge_case_rows(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [0.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, []),
        (4, [2.0**42, 1.0]),
        (5, [2.0**41]),
    ]
    vectors_df = quantize(
        with_clashing_columns(embeddings(spark, rows + INVALID_VECTOR_ROWS)), 1024
    )
    quantized_rows = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
    ]
    index = build_index(with_clashing_columns(vectors_df))
    assert sorted(collect_tuples(top_inner_products(index, vectors_df))) == brute_force(
        quantized_rows, range(6), 10, product
    )
    assert collect_tuples(top_inner_products(index, vectors_df.limit(0))) == []
    assert (
        collect_tuples(top_inner_products(build_index(vectors_df.limit(0)), vectors_df))
        == []
    )


def test_sample_top_inner_products_match_sql_definition(spark, sample_export):
    actual_df = jobs.highest_inner_products(spark, sample_export)
    assert_matches_sql(
        actual_df, connect(sample_export), get_definition_sql("highest_inner_products")
    )
