"""Test fraud detection on handcrafted transaction histories. All accounts and cases are synthetic."""

import itertools
import random

import pytest

from bankmart.definitions import get_definition_sql
from bankmart.fraud import jobs, transfers
from tests.support import (
    assert_matches_sql,
    connect,
    posting,
    collect_tuples,
    write_export,
)

SECONDS_PER_DAY = 86_400


def write_transfer_export(export_dir, edges, fraudulent) -> str:
    """Write an export with one transfer per (sender, receiver, second), using its index as the outgoing posting ID."""
    postings = []
    for i, (sender, receiver, second) in enumerate(edges):
        postings.append(
            posting(
                i,
                second,
                account_id=sender,
                amount=i + 1,
                transaction_type="TRANSFER_OUT",
            )
        )
        postings.append(
            posting(
                ~i,
                second,
                account_id=receiver,
                amount=i + 1,
                transaction_type="TRANSFER_IN",
            )
        )
    labels = [{"transaction_id": i, "is_fraud": "true"} for i in fraudulent]
    return write_export(export_dir, stg_transactions=postings, stg_fraud_labels=labels)


def test_velocity_window_has_inclusive_bounds_and_spans_midnight(spark, tmp_path):
    seconds = (-300, -1, 0, 300, 300, 301)
    export = write_export(
        tmp_path,
        stg_transactions=[posting(key, second) for key, second in enumerate(seconds)],
    )
    alerts_df = jobs.velocity_alerts(spark, export).select(
        "transaction_id", "window_count"
    )
    assert sorted(collect_tuples(alerts_df)) == [(3, 5), (4, 5), (5, 5)]


@pytest.mark.parametrize(
    "history",
    [
        "F" * 200 + "S" + "FFS" + "FFPF",
        "S" + "F" * 99 + "S" * 99 + "FFFS" * 20 + "F" * 60,
    ],
    ids=["one long streak", "streaks of many lengths"],
)
def test_failure_streak_can_span_multiple_slices(spark, spread_out, tmp_path, history):
    statuses = {"F": "FAILED", "S": "SUCCESS", "P": "PENDING"}
    rows = [
        posting(key, status=statuses[status_code], amount=key)
        for key, status_code in enumerate(history)
    ]
    export = write_export(tmp_path, stg_transactions=[*rows, posting(-1, account_id=2)])
    assert_matches_sql(
        jobs.failure_streaks(spark, export),
        connect(export),
        get_definition_sql("failure_streaks"),
    )


def test_unusual_amount_must_exceed_five_times_mean_of_five_prior_days(spark, tmp_path):
    history = [posting(key, key * SECONDS_PER_DAY, amount=100) for key in range(5)]
    candidates = [
        posting(5, 5 * SECONDS_PER_DAY, amount=500),
        posting(6, 5 * SECONDS_PER_DAY, amount="500.01"),
        posting(7, 368 * SECONDS_PER_DAY, amount=9_999),
    ]
    outliers_df = jobs.unusual_amounts(
        spark, write_export(tmp_path, stg_transactions=history + candidates)
    )
    assert collect_tuples(
        outliers_df.select("transaction_id", "history_count", "history_mean")
    ) == [(6, 5, 100)]


def test_thresholds_ignore_orphan_labels_and_recall_includes_unscored_fraud(
    spark, tmp_path
):
    labels = {1: ("true", 0.9), 2: ("false", 0.8), 3: ("true", None), 99: ("true", 0.9)}
    export = write_export(
        tmp_path,
        stg_transactions=map(posting, (1, 2, 3)),
        stg_fraud_labels=[
            {"transaction_id": key, "is_fraud": flag, "fraud_score": score}
            for key, (flag, score) in labels.items()
        ],
    )
    metrics_df = (
        jobs.fraud_threshold_tradeoff(spark, export)
        .filter("threshold = 0.7")
        .drop("threshold")
    )
    assert collect_tuples(metrics_df) == [(2, 1, 0.5, 0.5)]


def test_long_trace_through_hub_account_scans_only_relevant_periods(
    spark, tmp_path, monkeypatch
):
    chain = [
        ((hop, 0) if hop % 2 else (0, hop + 1)) + (hop * SECONDS_PER_DAY,)
        for hop in range(1, 13)
    ]
    noise = [(1_000 + day, 0, day * SECONDS_PER_DAY) for day in range(-200, 200)]
    scanned_dfs = []
    original_fn = transfers._onward_transfers
    monkeypatch.setattr(
        transfers,
        "_onward_transfers",
        lambda *args: scanned_dfs.append(args[1]) or original_fn(*args),
    )
    trace_df = jobs.fraud_funds_trace(
        spark, write_transfer_export(tmp_path, chain + noise, fraudulent=[0])
    )
    assert sorted(collect_tuples(trace_df.select("out_transaction_id", "hops"))) == [
        (hop, hop + 1) for hop in range(12)
    ]
    assert scanned_dfs[5].count() == 4


def test_trace_follows_only_strictly_later_transfers_within_one_day(spark, tmp_path):
    edges = [
        (1, 2, 100),
        (2, 3, 100),
        (2, 4, 101),
        (2, 5, 100 + SECONDS_PER_DAY),
        (2, 6, 101 + SECONDS_PER_DAY),
        (4, 1, 500),
        (9, 4, 200),
    ]
    trace_df = jobs.fraud_funds_trace(
        spark, write_transfer_export(tmp_path, edges, fraudulent=[0, 6])
    )
    assert sorted(
        collect_tuples(
            trace_df.select("out_transaction_id", "hops", "origin_transaction_id")
        )
    ) == [
        (0, 1, 0),
        (2, 2, 0),
        (3, 2, 0),
        (5, 2, 6),
        (6, 1, 6),
    ]


def test_trace_on_dense_graph_matches_exhaustive_traversal(spark, tmp_path):
    rng = random.Random(3)
    edges = [
        (*rng.sample(range(5), 2), rng.randrange(-12, 12) * SECONDS_PER_DAY // 4)
        for _ in range(90)
    ]
    export = write_transfer_export(
        tmp_path,
        edges,
        [i for i, edge in enumerate(edges) if edge[2] < -2.5 * SECONDS_PER_DAY],
    )
    trace_table = jobs.fraud_funds_trace(spark, export).toArrow()
    assert max(trace_table["hops"].to_pylist()) > 5
    assert_matches_sql(
        trace_table, connect(export), get_definition_sql("fraud_funds_trace")
    )


def test_community_with_most_fraud_ranks_first(spark, tmp_path):
    cliques = [range(start, start + 5) for start in (10, 20, 30, 40)]
    edges = [
        edge for clique in cliques for edge in itertools.permutations(clique, 2)
    ] + [(10, 20), (20, 30), (30, 40)]
    fraudulent = [
        edges.index(edge) for edge in ((30, 31), (31, 32), (32, 33), (10, 11))
    ]
    export = write_transfer_export(tmp_path, [(*edge, 0) for edge in edges], fraudulent)

    communities_df = jobs.transfer_communities(spark, export)

    expected_members = [
        (account, clique[0]) for clique in cliques for account in clique
    ]
    assert (
        sorted(collect_tuples(communities_df.select("account_id", "community_id")))
        == expected_members
    )
    metrics_df = communities_df.select(
        "community_id",
        "community_size",
        "transfer_count",
        "fraud_transfers",
        "internal_share",
        "ring_rank",
    )
    assert sorted(set(collect_tuples(metrics_df))) == [
        (10, 5, 21, 1, 40 / 41, 2),
        (20, 5, 22, 0, 40 / 42, 3),
        (30, 5, 22, 3, 40 / 42, 1),
        (40, 5, 21, 0, 40 / 41, 3),
    ]
