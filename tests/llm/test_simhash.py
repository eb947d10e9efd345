import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from bankmart.llm import jobs
from bankmart.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from bankmart.llm.vantage_trees import VantageTrees, plan_bit_masks, find_spanning_edges
from tests.llm.corpus import (
    documents,
    generate_text,
    sample_rows,
    with_clashing_columns,
    words_in,
)
from tests.support import row_multiset, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = words_in(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(points: np.ndarray, max_distance: int = 4) -> list[int]:
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
    labels = np.full(len(points), -1)
    for start in range(len(points)):
        frontier = np.array([start])[labels[[start]] < 0]
        while frontier.size:
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels.tolist()


def flip_random_bits(
    points: np.ndarray, num_bits: int, rng: np.random.Generator
) -> np.ndarray:
    bit_positions = (
        rng.random((len(points), 64)).argsort(axis=1)[:, :num_bits].astype(np.uint64)
    )
    return points ^ (np.uint64(1) << bit_positions).sum(axis=1)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_near_duplicate_pairs_share_a_leaf_and_most_other_pairs_are_pruned(
    max_distance,
):
    rng = np.random.default_rng(max_distance)
    points = rng.integers(2**64, size=20_000, dtype=np.uint64)
    trees = VantageTrees.grow(points, *plan_bit_masks(max_distance), leaf_size=64)
    routes, perturbed_routes = (
        set(zip(*trees.route(batch)))
        for batch in (points, flip_random_bits(points, max_distance, rng))
    )
    assert len({row for row, _ in routes & perturbed_routes}) == len(points)
    assert (np.bincount([leaf for _, leaf in routes]) ** 2).sum() < 0.2 * len(
        points
    ) ** 2


def test_dense_hamming_ball_yields_spanning_tree_instead_of_all_pairs():
    hamming_ball = np.unique(
        flip_random_bits(np.zeros(3000, np.uint64), 2, np.random.default_rng(0))
    )
    assert find_spanning_edges(hamming_ball, plan_bit_masks(4)[0][0], 1, 4).shape == (
        2,
        len(hamming_ball) - 1,
    )


def test_groups_match_connected_components_across_shards(spark, distributed):
    rng = np.random.default_rng(1)
    uniform = rng.integers(2**64, size=500, dtype=np.uint64)
    chain = np.bitwise_xor.accumulate(flip_random_bits(np.zeros(60, np.uint64), 4, rng))
    hamming_ball = np.concatenate(
        [
            flip_random_bits(np.full(500, uniform[0]), num_bits, rng)
            for num_bits in (1, 2, 3, 6)
        ]
    )
    single_mask_variants = uniform[2] ^ rng.integers(
        2**64, size=400, dtype=np.uint64
    ) & np.uint64(plan_bit_masks(4)[0][0])
    near = flip_random_bits(uniform[:200], 4, rng)
    far = flip_random_bits(uniform[200:], 5, rng)
    duplicates = np.full(1500, uniform[1])
    points = rng.permutation(
        np.concatenate(
            [uniform, chain, hamming_ball, single_mask_variants, near, far, duplicates]
        )
    )
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"doc_id": np.arange(len(points)), "fingerprint": points.view(np.int64)}
        )
    )
    actual = sorted(collect_tuples(group_fingerprints(fingerprints_df, shard_rows=150)))
    assert [row[2] for row in actual] == reference_components(points)


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 70_000)
    texts = [
        None,
        "",
        " \t",
        "One",
        "oNE",
        "a b\nc",
        "É b c d",
        "é b c d",
        "x " * 9,
        text,
        text + " more",
    ]
    input_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (3, "One"), (None, "One"), (None, "One")])
    )
    groups = [0, 0, 0, 3, 3, 5, 6, 7, 8, 9, 9]
    expected = [
        (doc_id, reference_fingerprint(texts[doc_id]), groups[doc_id])
        for doc_id in [*range(len(texts)), 3]
    ]
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in collect_tuples(
            find_near_duplicate_groups(input_df)
        )
    ]
    assert row_multiset(actual) == row_multiset(expected)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert row_multiset(deduplicated_df.select("doc_id")) == row_multiset(
        (doc_id,) for doc_id in [*set(groups), None, None]
    )


def test_handles_empty_table(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []


def test_sample_output_matches_brute_force(spark, tiny_export):
    rows = sorted(sample_rows(tiny_export, "documents"), key=lambda row: row["doc_id"])
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    groups = reference_components(np.array(fingerprints, np.uint64))
    doc_ids = [row["doc_id"] for row in rows]
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[group])
        for doc_id, fingerprint, group in zip(doc_ids, fingerprints, groups)
    ]
    assert (
        sorted(collect_tuples(jobs.near_duplicate_groups(spark, tiny_export)))
        == expected
    )
    assert len(set(groups)) < len(rows)
