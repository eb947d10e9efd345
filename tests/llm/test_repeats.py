import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankmart.definitions import get_definition_sql
from bankmart.llm import jobs
from bankmart.llm.repeats import remove_repeats, find_repeated_spans
from bankmart.llm.suffix_trees import SuffixSubtrees, find_anchors
from bankmart.llm.words import split_words
from tests.llm.corpus import (
    connect,
    documents,
    generate_text,
    count_text_scans,
    with_clashing_columns,
    words_in,
)
from tests.support import assert_matches_sql, row_multiset, collect_tuples


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    """Remove repeated passages by brute force, returning (doc_id, retained words, removed word count) per row."""
    tokenized = [(doc_id, words_in(text)) for doc_id, text in rows]
    first_doc_ids, results = {}, []
    for doc_id, words in sorted(tokenized):
        starts = range(len(words) - window + 1)
        repeat_starts = [
            start
            for start in starts
            if first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
            < doc_id
        ]
        removed = {
            position
            for start in repeat_starts
            for position in range(start, start + window)
        }
        results.append(
            (
                doc_id,
                tuple(
                    word
                    for position, word in enumerate(words)
                    if position not in removed
                ),
                len(removed),
            )
        )
    return results


def generate_overlapping_texts(seed: int, window: int) -> list[tuple]:
    """Generate (doc_id, text) rows from random words, excerpts of shared passages and periodic sequences.

    A third of the rows have identical text.
    """
    rng = random.Random(seed)
    passages = [generate_text(i, 3 * window).split() for i in range(3)] + [
        ["a"] * 3 * window,
        ["a", "b"] * window,
    ]
    texts = []
    for _ in range(90):
        words = []
        for passage in rng.choices(passages, k=rng.randint(0, 4)):
            start = rng.randrange(len(passage))
            words += passage[start : start + rng.randint(window - 1, 2 * window)]
            words += generate_text(rng.getrandbits(32), rng.randint(0, window)).split()
        texts.append("".join(word + rng.choice([" ", "\n", " \t "]) for word in words))
    texts += [generate_text(seed + 50, 2 * window)] * 45
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(50, 10_000), (50, 7), (7, 25), (1, 100)]
)
def test_removal_matches_brute_force_for_any_group_size(
    spark, distributed, window, group_suffixes
):
    rows = generate_overlapping_texts(group_suffixes, window)
    actual = collect_tuples(
        remove_repeats(documents(spark, rows), window, group_suffixes)
    )
    assert row_multiset(
        (doc_id, tuple(words_in(text)), n_removed) for doc_id, text, n_removed in actual
    ) == row_multiset(brute_force(rows, window))


def test_spans_are_maximal_and_exclude_matches_shorter_than_window(spark):
    words = generate_text(1, 400).split()
    doc_words = [
        words,
        ["new", *words[10:200], "end"],
        words[300:349],
        [*words[:50], *words[350:]],
    ]
    spans_df = find_repeated_spans(
        documents(spark, enumerate(map(" ".join, doc_words)))
    )
    assert sorted(collect_tuples(spans_df.select("doc_id", "start", "end"))) == [
        (1, 1, 191),
        (3, 0, 100),
    ]


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 60)
    other = generate_text(2, 60)
    long_text = generate_text(3, 400_000)
    cases = [
        ((None, passage), (passage, 0)),
        ((1, None), (None, 0)),
        ((2, ""), ("", 0)),
        ((3, f"{passage}\n\n{passage}"), (f"{passage}\n\n{passage}", 0)),
        ((4, f" One,\ttwo\n{passage} three\n"), (" One,\ttwo\nthree\n", 60)),
        ((4, other), (other, 0)),
        ((4, other), (other, 0)),
        ((5, long_text), (long_text, 0)),
        ((6, f"{long_text} é"), ("é", 400_000)),
        ((7, other), ("", 60)),
        ((7, other), ("", 60)),
    ]
    input_df = with_clashing_columns(documents(spark, [row for row, _ in cases]))
    actual_df = remove_repeats(input_df.withColumn("n_removed", F.lit("old")))
    assert actual_df.columns == [*input_df.columns, "n_removed"]
    assert row_multiset(
        actual_df.select("doc_id", "text", "n_removed")
    ) == row_multiset((row[0], *expected) for row, expected in cases)


def test_texts_sharing_doc_id_are_trimmed_by_their_own_spans(spark, distributed):
    passage = generate_text(1, 70)
    rows = [
        (1, passage),
        *((2, f"{generate_text(i, i)} {passage}") for i in range(2, 200)),
    ]
    actual = collect_tuples(remove_repeats(documents(spark, rows), group_suffixes=20))
    assert row_multiset(
        (doc_id, tuple(words_in(text)), n_removed) for doc_id, text, n_removed in actual
    ) == row_multiset(brute_force(rows, 50))


def test_shuffles_text_once(spark, distributed, tiny_export):
    documents_df = jobs.read_table(spark, tiny_export, "documents")
    for result_df in (
        remove_repeats(documents_df),
        jobs.removed_repeats(spark, tiny_export),
    ):
        assert count_text_scans(result_df) == 1


def test_handles_empty_table(spark):
    assert collect_tuples(remove_repeats(documents(spark, []))) == []


def test_sparse_anchors_cover_all_windows():
    anchors = find_anchors(
        *split_words(
            pa.array([generate_text(1, 20_000), "too short", generate_text(2, 50)])
        ),
        50,
    )
    assert anchors.windows.sum() == 19_951 + 1 and len(anchors.place) < 20_000 / 15


def test_suffixes_share_nodes_up_to_common_prefix_length():
    suffixes = np.random.default_rng(0).integers(2, size=(60, 5), dtype=np.int32)
    for depth in range(6):
        nodes = SuffixSubtrees(suffixes).nodes_at(depth)
        assert (
            (nodes[:, None] == nodes)
            == (suffixes[:, None, :depth] == suffixes[:, :depth]).all(axis=2)
        ).all()


def test_sample_output_matches_sql_definition(spark, tiny_export):
    assert_matches_sql(
        jobs.removed_repeats(spark, tiny_export),
        connect(tiny_export),
        get_definition_sql("removed_repeats"),
    )
