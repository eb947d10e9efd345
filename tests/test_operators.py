"""Tests comparing the generic operators with brute-force results on random data across many partitions."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bankmart.operators import graph, keyed, ordered, similarity
from bankmart.operators.communities import find_communities
from bankmart.operators.lookup import join_lookups
from bankmart.sources.scratch import Scratch
from tests.support import row_multiset, settings, collect_tuples

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def written(monkeypatch) -> list:
    """Record each call to `Scratch.materialize` in the returned list."""
    calls, materialize = [], Scratch.materialize
    monkeypatch.setattr(
        Scratch, "materialize", lambda *args: calls.append(args) or materialize(*args)
    )
    return calls


def communities(spark, edges) -> set[frozenset]:
    members = defaultdict(set)
    for node, community in collect_tuples(
        find_communities(spark.createDataFrame(edges, "a long, b long"))
    ):
        members[community].add(node)
    return set(map(frozenset, members.values()))


def test_covering_ranges_exclude_largest_gaps(spark):
    keys_df = spark.createDataFrame(
        [(key,) for key in (None, -5, -4, 0, 100, 101, 101, 900)], "key long"
    )
    assert keyed.find_covering_ranges(keys_df, "key") == [
        (-5, -4),
        (0, 0),
        (100, 101),
        (900, 900),
    ]
    assert keyed.find_covering_ranges(keys_df, "key", max_ranges=2) == [
        (-5, 101),
        (900, 900),
    ]
    assert keyed.find_covering_ranges(keys_df.filter("key IS NULL"), "key") == []
    extremes_df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "key long")
    assert row_multiset(
        keyed.build_key_filter(extremes_df, "key")(keys_df.union(extremes_df))
    ) == row_multiset(extremes_df)


def test_running_totals_span_partition_boundaries(spark):
    rows = [
        (None if position % 5 else "rare", position, position % 7)
        for position in range(400)
    ]
    result_df = ordered.with_running_totals(
        spark.createDataFrame(rows, "key string, place int, n int"),
        ["key"],
        ["place"],
        "n",
    )
    assert row_multiset(result_df) == row_multiset(
        (
            key,
            position,
            n,
            *(
                sum(row[2] for row in rows[:end] if row[0] == key)
                for end in (position, None)
            ),
        )
        for key, position, n in rows
    )


def test_upsert_updates_only_batch_columns(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], "id int, first string, second string"
    )
    batch_df = spark.createDataFrame([(None, 2), ("c", 3)], "first string, id int")
    assert sorted(collect_tuples(keyed.upsert(target_df, batch_df, ["id"]))) == [
        (1, "a", "x"),
        (2, None, "y"),
        (3, "c", None),
    ]
    with pytest.raises(ValueError, match="third"):
        keyed.upsert(target_df, batch_df.withColumn("third", F.lit(0)), ["id"])


def test_deduplication_keeps_whole_rows_and_drops_null_keys(spark):
    rows = [(1, 1, "a"), (1, 2, None), (2, 1, "b"), (None, 9, "c")]
    df = spark.createDataFrame(rows, "id int, version int, text string")
    assert row_multiset(
        keyed.dedupe_by_key(df, "id", ["version"], count_as="n")
    ) == row_multiset([(1, 2, None, 2), (2, 1, "b", 1)])
    assert sorted(collect_tuples(keyed.dedupe_by_key(df, "id"))) in (
        [rows[0], rows[2]],
        [rows[1], rows[2]],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join_matches_unsalted_join(spark, how):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 400 THEN 7 WHEN id > 600 THEN id END AS a", "id % 3 AS b"
    )
    lookup_a_df = spark.range(700).selectExpr("int(id) AS a", "-id AS of_a")
    lookup_ab_df = spark.range(800).selectExpr(
        "id AS a", "id % 2 AS b", "2 * id AS of_both"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        salted_df = join_lookups(
            df, {"a": lookup_a_df, ("a", "b"): lookup_ab_df}, how, row_id="id"
        )
        assert row_multiset(salted_df) == row_multiset(
            df.join(lookup_a_df, "a", how).join(lookup_ab_df, ["a", "b"], how)
        )
        assert join_lookups(df.limit(0), {"a": lookup_a_df}, how, row_id="id").isEmpty()


@pytest.mark.parametrize("size", [1, 5, 300])
def test_consecutive_pairs_span_partition_boundaries(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.choice("aaaaaabcd"), position, rng.randrange(3))
        for position in range(size)
    ]
    expected = [
        (*row, previous[1])
        for previous, row in itertools.pairwise(sorted(rows))
        if previous[0] == row[0] and previous[2] != row[2]
    ]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    pairs_df = ordered.filter_consecutive_pairs(
        df, ["key"], ["place"], F.col("value") != F.col("previous.value")
    )
    assert row_multiset(
        pairs_df.select("key", "place", "value", "previous.place")
    ) == row_multiset(expected)


def test_range_partition_splits_a_single_hot_key(spark):
    skewed_df = spark.range(8_000).withColumn("key", F.lit("the only one"))
    partition_ids_df = ordered.range_partition(skewed_df, ["key", "id"]).select(
        F.spark_partition_id()
    )
    assert max(row_multiset(partition_ids_df).values()) < 2_000


def test_ranks_and_median_bounds_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "hot": [rng.randrange(200) for _ in range(500)],
        None: [4, 1, 3, 2],
        "single": [7],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    df = spark.createDataFrame(rows, "key string, value int")
    assert row_multiset(ordered.rank_values(df, ["key"], "value")) == row_multiset(
        (key, value, count, sum(other < value for other in values), len(values))
        for key, values in groups.items()
        for value, count in Counter(values).items()
    )
    assert row_multiset(
        ordered.compute_median_bounds(df, ["key"], "value")
    ) == row_multiset(
        (key, statistics.median_low(values), statistics.median_high(values))
        for key, values in groups.items()
    )


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def test_similar_pairs_match_brute_force_across_string_lengths(spark):
    rng, alphabet = random.Random(5), "abcdé😀"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            position = rng.choice((0, len(text), *[rng.randint(0, len(text))] * 5))
            text = (
                text[:position]
                + rng.choice(("", rng.choice(alphabet)))
                + text[position + rng.randint(0, 1) :]
            )
        return text

    blocks = {}
    for length in (
        1,
        3,
        12,
        *range(similarity.SHORT_TEXT_LENGTH - 1, similarity.SHORT_TEXT_LENGTH + 8),
        61,
    ):
        original = "".join(rng.choices(alphabet, k=length))
        blocks[length] = sorted(
            {original, *(apply_random_edits(original) for _ in range(40))}
        )
    rows = [(block, text) for block, texts in blocks.items() for text in texts]
    expected = [
        (block, *pair, distance)
        for block, texts in blocks.items()
        for pair in itertools.combinations(texts, 2)
        if (distance := edit_distance(*pair)) <= 2
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    df = spark.createDataFrame(rows_with_ids, "id long, block int, text string")
    assert row_multiset(similarity.find_similar_pairs(df)) == row_multiset(expected)


def test_connected_components_converges_quickly_on_long_chain_and_stars(spark, written):
    chain = random.Random(7).sample(range(-1_000, 1_000), 2_000)
    edges = [
        *itertools.pairwise(chain),
        *((5_000, leaf) for leaf in range(5_001, 5_400)),
        *((6_400, leaf) for leaf in range(6_000, 6_400)),
        (7_000, 7_000),
    ]
    result_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )

    members = {
        -1_000: range(-999, 1_000),
        5_000: range(5_001, 5_400),
        6_000: range(6_001, 6_401),
    }
    assert row_multiset(result_df) == row_multiset(
        (node, min_node) for min_node, nodes in members.items() for node in nodes
    )
    assert len(written) <= 2 * 12


def test_nearest_sources_are_exact_across_partitions(spark):
    rng = random.Random(11)
    groups_by_member = {
        member: {f"p{rng.randrange(110)}", f"e{rng.randrange(110)}"}
        for member in range(120)
    }
    sources = rng.sample(range(125), 18)

    nearest = {source: (0, source) for source in sources}
    for _ in groups_by_member:
        for member, other in itertools.product(
            groups_by_member.keys() & nearest, groups_by_member
        ):
            if groups_by_member[member] & groups_by_member[other]:
                candidate = (nearest[member][0] + 1, nearest[member][1])
                nearest[other] = min(nearest.get(other, candidate), candidate)

    memberships = [
        (member, group)
        for member, groups in groups_by_member.items()
        for group in groups
    ]
    result_df = graph.find_nearest_sources(
        spark.createDataFrame(memberships, "member long, group string"),
        spark.createDataFrame([(source,) for source in sources], "id long"),
    )
    assert max(nearest.values())[0] > 2
    assert row_multiset(result_df) == row_multiset(
        (member, *hops_and_source) for member, hops_and_source in nearest.items()
    )


def test_communities_recover_cliques_connected_by_a_hub(spark):
    cliques = [range(start, start + 6) for start in range(10, 130, 10)]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [(0, node) for clique in cliques for node in clique[:2]]
    assert {nodes - {0} for nodes in communities(spark, edges)} - {frozenset()} == set(
        map(frozenset, cliques)
    )


def test_each_disjoint_triangle_forms_one_community(spark):
    triangles = [range(start, start + 3) for start in range(0, 60_000, 3)]
    edges = [
        pair for triangle in triangles for pair in itertools.combinations(triangle, 2)
    ]
    assert communities(spark, edges) == set(map(frozenset, triangles))


def test_account_rings_remain_separate_despite_shared_hub_and_cross_edges(spark):
    rng = random.Random(2)
    accounts = iter(rng.sample(range(1, 10_000), 5_000))
    rings = [list(itertools.islice(accounts, rng.randint(4, 9))) for _ in range(300)]
    edges = [pair for ring in rings for pair in itertools.permutations(ring, 2)]
    edges += [(account, 0) for ring in rings for account in ring]
    edges += [(ring[0], next_ring[1]) for ring, next_ring in itertools.pairwise(rings)]
    assert communities(spark, edges) == set(map(frozenset, [[0], *rings]))


def test_nearest_sources_converges_quickly_on_long_chain_joined_to_large_star(
    spark, written
):
    chain_df = spark.range(2_000).selectExpr(
        "(id + 1) DIV 2 AS member", "md5(string(id DIV 2)) AS group"
    )
    star_df = spark.range(1_000, 101_000).selectExpr(
        "id AS member", "'placeholder' AS group"
    )
    result_df = graph.find_nearest_sources(chain_df.union(star_df), spark.range(1))
    assert row_multiset(result_df) == row_multiset(
        (member, min(member, 1_001), 0) for member in range(101_000)
    )
    assert len(written) < 40
