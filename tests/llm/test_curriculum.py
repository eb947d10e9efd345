import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from bankmart.llm import jobs
from bankmart.llm.curriculum import (
    arrange_documents,
    plan_curriculum,
    compute_training_order,
)
from tests.llm.corpus import documents, sample_rows, with_clashing_columns, words_in
from tests.support import row_multiset, collect_tuples


def reference_targets(sizes: Counter) -> dict:
    """Compute source targets by water-filling: cap at three epochs and redistribute until none exceeds the cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(sizes.total() - sum(capped.values()), sum(uncapped.values()))
        over_cap = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: float(scale * weight) for source, weight in uncapped.items()
            }
        capped |= over_cap


def assert_mix(actual: list, rows: list[tuple]) -> None:
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    assert row_multiset((row.doc_id, row.size) for row in actual) == row_multiset(
        (doc_id, len(words_in(text))) for doc_id, text, _ in rows
    )
    for row in actual:
        source = source_by_id[row.doc_id]
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    targets = reference_targets(sizes)
    for row in actual:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source], rel=1e-12),
        )
        assert abs(sampled_sizes[source] - row.target) <= max_doc_sizes[source] / 2


def make_schedules(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def test_source_mix_handles_edge_case_rows_and_cascading_caps(
    spark, distributed, tmp_path
):
    counts = {
        "B": 2,
        "a": 12,
        "big": 300,
        "z": 40,
        "é": 0,
        "\U0001f600": 30,
        "\uffee": 1,
        None: 25,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * (5 + doc_id % 7), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (-1, None, "é"),
        (-2, " ", "a"),
        (-3, "w " * 2000, "big"),
        (None, "no id", "z"),
        *[(-4, "twice", "z")] * 2,
    ]
    with_clashing_columns(documents(spark, rows, "source")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_mix(jobs.source_mix(spark, str(tmp_path)).collect(), rows)


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    sources = ["rising", "falling", "late", "silent", "unlisted"]
    docs = documents(
        spark,
        [(doc_id, "one word", sources[doc_id % 5]) for doc_id in range(500)],
        "source",
    )
    schedules_df = make_schedules(
        spark,
        rising=[0.0, 2.0],
        falling=[2.0, -1.0],
        late=[None, 0.0, 4.0],
        silent=[0.0],
    )
    positions = {source: [] for source in sources}
    for row in plan_curriculum(docs, schedules_df, share=0.6).collect():
        positions[row.source] += row.positions
    quantiles = [(rank + 0.5) / 100 for rank in range(100)]
    assert sorted(positions["rising"]) == pytest.approx(
        [math.sqrt(q) for q in quantiles]
    )
    assert sorted(positions["falling"]) == pytest.approx(
        [1 - math.sqrt(1 - q) for q in quantiles]
    )
    assert sorted(positions["late"]) == pytest.approx(
        [(1 + math.sqrt(q)) / 2 for q in quantiles]
    )
    assert positions["silent"] == positions["unlisted"] == []


def test_mix_is_deterministic_and_sorted_by_position_without_udfs(
    spark, distributed, capsys
):
    rows = [
        (doc_id, "w " * (1 + doc_id % 5), "rare" if doc_id % 9 == 0 else None)
        for doc_id in range(200)
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, rows[0], (None, "w " * 100_000, "rare")], "source")
    )
    schedules_df = spark.createDataFrame(
        [("rare", [1.0]), (None, [1.0, 3.0])], "source string, weights array<double>"
    )
    plan = plan_curriculum(docs, schedules_df, share=1.5)
    assert sorted(map(str, plan.collect())) == sorted(
        map(
            str, plan_curriculum(docs.repartition(5), schedules_df, share=1.5).collect()
        )
    )
    order = sorted(
        collect_tuples(
            compute_training_order(plan).select(
                "start", "position", "doc_id", "rows", "size"
            )
        )
    )
    assert [row[1] for row in order] == sorted(row[1] for row in order)
    assert [row[0] for row in order] == list(
        accumulate((row[3] * row[4] for row in order[:-1]), initial=0)
    )

    mixed_df = arrange_documents(docs, plan)
    assert mixed_df.columns == docs.columns
    assert [row[0] for row in collect_tuples(mixed_df)] == [
        row[2] for row in order for _ in range(row[3])
    ]
    mixed_df.explain()
    physical_plan = capsys.readouterr().out
    assert (
        "rangepartitioning" in physical_plan
        and "Python" not in physical_plan
        and "Arrow" not in physical_plan
    )


def test_source_mix_handles_empty_table(spark, tmp_path):
    documents(spark, [], "source").write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(jobs.source_mix(spark, str(tmp_path))) == []


def test_source_mix_approximates_targets_on_sample_data(spark, sample_export):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in sample_rows(sample_export, "documents")
    ]
    assert_mix(jobs.source_mix(spark, sample_export).collect(), rows)
