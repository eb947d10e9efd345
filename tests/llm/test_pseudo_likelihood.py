import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankmart.llm import jobs
from bankmart.llm.pseudo_likelihood import (
    MaskedModel,
    fit_masked_model,
    score_documents,
)
from bankmart.llm.window_network import LEAVES, WINDOW, WindowNetwork
from tests.llm.corpus import documents, sample_rows, with_clashing_columns, words_in
from tests.support import settings, collect_tuples


def generate_markov_words(seed: int, num_words: int = 400) -> list[str]:
    """Generate a Markov chain over a cyclic 60-word vocabulary, advancing one or two words per step."""
    return [
        f"w{state % 60}"
        for state in np.cumsum(np.random.default_rng(seed).integers(1, 3, num_words))
        + seed
    ]


def total(model: MaskedModel, words: list[str]) -> float:
    return model.score(pa.array([" ".join(words)]))[0]["total"].as_py()


def score_likelihoods(spark, model: MaskedModel, texts: list[str]) -> list[float]:
    scored_df = score_documents(documents(spark, list(enumerate(texts))), model)
    return [
        score
        for _, score in sorted(
            collect_tuples(scored_df.select("doc_id", "pseudo_log_likelihood"))
        )
    ]


@pytest.fixture(scope="module")
def model(spark) -> MaskedModel:
    corpus_df = documents(
        spark,
        [(seed, " ".join(generate_markov_words(seed))) for seed in range(600)]
        + [(None, None), (1, "")],
    )
    return fit_masked_model(with_clashing_columns(corpus_df).coalesce(2), averagings=3)


def test_held_out_text_outscores_shuffled_text_and_unigram_baseline(model):
    words = generate_markov_words(1000)
    assert total(model, words) > 0.5 * len(words) * math.log(1 / 60)
    assert total(model, random.Random(0).sample(words, len(words))) < len(
        words
    ) * math.log(1 / 60)


@pytest.mark.parametrize("side", [WINDOW < 0, WINDOW > 0])
def test_left_and_right_context_both_improve_prediction(model, side):
    stream, positions, _ = model.word_stream(
        pa.array([" ".join(generate_markov_words(1001))])
    )
    ((_, contexts, leaves),) = model.steps(stream, positions)
    permuted_contexts = np.where(
        side, np.random.default_rng(0).permutation(contexts), contexts
    )
    predict = model.network().log_probabilities
    assert (
        predict(contexts, leaves).mean()
        > predict(permuted_contexts, leaves).mean() + 0.5
    )


def test_score_sums_log_probabilities_of_individually_masked_words(model):
    vocabulary = model.vocabulary.to_pylist()
    ids = [
        61,
        61,
        vocabulary.index("w3"),
        vocabulary.index("w4"),
        60,
        vocabulary.index("w7"),
        61,
        61,
    ]
    expected = 0
    for position in range(2, 6):
        contexts = np.tile(np.take(ids, position + WINDOW), (61, 1))
        log_probs = (
            model.network().log_probabilities(contexts, model.leaves) + model.log_shares
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-3)
        expected += log_probs[ids[position]]
    scores = model.score(pa.array(["w1 w2", "W3 w4, unknown\nw7.", "w9"]))
    rare_words = [{"word": "unknown", "times": 1}]
    assert scores[1].as_py() == {
        "words": 4,
        "total": pytest.approx(expected, rel=1e-4),
        "rare_words": rare_words,
    }


def test_parameter_updates_follow_numerical_gradient():
    rng = np.random.default_rng(0)
    contexts = rng.integers(9, size=(40, len(WINDOW)))
    leaves = np.sort(rng.integers(64, size=40))
    network = WindowNetwork.untrained(9, np.ones(LEAVES), seed=0)
    initial_params = network.parameters.copy()
    network.learn(contexts, leaves)
    update = network.parameters - initial_params
    for index in rng.choice(np.flatnonzero(np.abs(update) > 5e-4), 200):
        step = 0.05 * np.sign(update) * (np.arange(len(update)) == index)
        net_plus = WindowNetwork(initial_params + step, 9)
        net_minus = WindowNetwork(initial_params - step, 9)
        assert (
            net_plus.log_probabilities(contexts, leaves)
            - net_minus.log_probabilities(contexts, leaves)
        ).sum() > 0


def test_keeps_edge_case_rows_and_scores_long_texts_without_truncation(spark, model):
    long_text = " ".join(generate_markov_words(5, 100_000))
    rows = [
        (1, None),
        (2, " \n"),
        (None, "w1 w2"),
        (None, "w1 w2"),
        (3, long_text),
        (4, long_text + " zzz"),
    ]
    input_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_words", F.lit("old")
    )
    actual = collect_tuples(
        score_documents(input_df, model).select(
            "n_words", "pseudo_log_likelihood", "pseudo_perplexity"
        )
    )
    assert actual[:2] == [(0, 0, None)] * 2 and actual[2] == pytest.approx(actual[3])
    assert actual[2][2] == pytest.approx(math.exp(-actual[2][1] / 2))
    assert actual[5][0] == 100_001 and actual[5][1] < actual[4][1] - 5


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_out_of_vocabulary_words_split_leaf_probability_by_frequency(
    spark, broadcast_limit
):
    word_counts = {"a": 30, "b": 20} | {f"é{i}": 1 + i % 11 for i in range(100)}
    corpus = " ".join(word for word, count in word_counts.items() for _ in range(count))
    small_model = fit_masked_model(
        documents(spark, [(1, corpus)]), vocabulary_size=2, averagings=1
    )
    assert small_model.vocabulary.to_pylist() == ["a", "b"]
    stream, positions, _ = small_model.word_stream(pa.array([corpus]))
    leaf_counts = np.bincount(small_model.leaves[stream[positions]], minlength=LEAVES)

    def compute_expected_score(text: str) -> float:
        stream, positions, _ = small_model.word_stream(pa.array([text]))
        leaves = small_model.leaves[stream[positions]]
        totals = leaf_counts[leaves] + (stream[positions] >= 2)
        shares = np.array([word_counts.get(word, 1) for word in text.split()]) / totals
        return (
            small_model.network().log_probabilities(
                stream[positions[:, None] + WINDOW], leaves
            )
            + np.log(shares)
        ).sum()

    texts = [
        corpus,
        "a b",
        "é0",
        *["a é10 é10 unseen b é5"] * 20,
        *(f"é10 {word}" for word in word_counts),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert score_likelihoods(spark, small_model, ["", *texts]) == pytest.approx(
            [0, *map(compute_expected_score, texts)], rel=1e-5
        )


def test_out_of_vocabulary_words_are_distinguished_as_context(spark):
    corpus_df = documents(
        spark, list(enumerate(["red a", "blue b", "a", "b"] * 5000))
    ).coalesce(1)
    small_model = fit_masked_model(corpus_df, vocabulary_size=2, averagings=1)
    stream, positions, _ = small_model.word_stream(pa.array(["red a", "blue a"]))
    masked_positions = positions[1::2]
    contexts = stream[masked_positions[:, None] + WINDOW]
    leaves = small_model.leaves[stream[masked_positions]]
    log_prob_after_red, log_prob_after_blue = small_model.network().log_probabilities(
        contexts, leaves
    )
    assert log_prob_after_red > log_prob_after_blue + 1


def test_duplicate_texts_keep_their_columns_without_broadcast_join(spark, model):
    input_df = with_clashing_columns(
        documents(spark, [(doc_id, "w1 w2 zzz") for doc_id in range(50)])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = sorted(collect_tuples(score_documents(input_df, model)))
    assert [row[:-3] for row in actual] == sorted(collect_tuples(input_df))
    assert len({row[-3:] for row in actual}) == 1 and actual[0][-3] == 3


def test_fits_model_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    empty_model = fit_masked_model(empty_df, averagings=1)
    assert total(empty_model, ["one", "two"]) == total(empty_model, ["three", "four"])
    assert collect_tuples(score_documents(empty_df, empty_model)) == []


def test_scores_every_word_in_sample(spark, tiny_export):
    expected = {
        row["doc_id"]: len(words_in(row["text"]))
        for row in sample_rows(tiny_export, "documents")
    }
    actual = jobs.document_likelihoods(spark, tiny_export).collect()
    assert {row.doc_id: row.n_words for row in actual} == expected
    assert all(1 < row.pseudo_perplexity < 1e6 for row in actual if row.n_words)
