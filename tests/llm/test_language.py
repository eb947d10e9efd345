import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankmart.llm import jobs
from bankmart.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    drop_ambiguous_documents,
    make_codewords,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, collect_tuples


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    valid_rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(12)
    ]
    invalid_rows = [
        (1, None, "aa"),
        (2, "", "bb"),
        (3, "12 34", "digits"),
        (None, generate_text(0, 9), None),
    ]
    return fit_language_model(
        with_clashing_columns(
            documents(spark, valid_rows + valid_rows[:3] + invalid_rows, "lang")
        )
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 20, 100])
def test_codeword_hamming_distance_is_at_least_quarter_of_length(count):
    codewords = make_codewords(count, np.random.default_rng(0))
    distances = (codewords[:, None] != codewords).mean(axis=2)[
        np.triu_indices(count, 1)
    ]
    assert distances.min() >= 0.25
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_decode_corrects_bit_errors(model):
    margins = 4 * model.codewords
    margins[:, :3] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(len(SYLLABLES)))


def test_decode_weights_bits_by_reliability():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    reliability = np.array([[0.9, 0.1], [0.9, 0.1]])
    probabilities = LanguageModel(
        ("x", "y"), codewords, reliability, np.empty(0)
    ).decode(np.array([[1.0, -3.0]]))
    assert probabilities[0, 0] > probabilities[0, 1]


def test_classifies_unseen_documents_using_full_text(model):
    lang_by_text = {
        generate_text(100 + seed, 12, lang): lang
        for lang in SYLLABLES
        for seed in range(20)
    }
    lang_by_text[
        generate_text(1, 2_000, "bb") + " " + generate_text(2, 200_000, "cc")
    ] = "cc"
    assert model.languages == tuple(SYLLABLES)
    assert model.predict(pa.array(list(lang_by_text))).field(
        "label"
    ).to_pylist() == list(lang_by_text.values())


def test_mixed_language_text_is_ambiguous(spark, model):
    mixed_df = documents(
        spark,
        [
            (
                num_aa_words,
                f"{generate_text(1, num_aa_words)} {generate_text(2, 200 - num_aa_words, 'bb')}",
            )
            for num_aa_words in range(201)
        ],
    )
    ambiguous_ids = [
        doc_id
        for (doc_id,) in collect_tuples(
            identify_languages(mixed_df, model).filter("is_ambiguous").select("doc_id")
        )
    ]
    assert ambiguous_ids and 50 < min(ambiguous_ids) and max(ambiguous_ids) < 170
    assert drop_ambiguous_documents(mixed_df, model).count() == 201 - len(ambiguous_ids)


def test_preserves_edge_case_rows_and_marks_text_without_letters_undetermined(
    spark, model
):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — 3,4!"),
        (None, generate_text(7, 30, "dd")),
        (None, generate_text(7, 30, "dd")),
    ]
    input_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "score", F.lit("old")
    )
    result_df = identify_languages(input_df, model)
    assert result_df.columns == [*input_df.columns, "lang_pred", "is_ambiguous"]
    predictions_df = result_df.select("lang_pred", F.round("score"), "is_ambiguous")
    assert row_multiset(predictions_df) == {("und", 0, True): 3, ("dd", 1, False): 2}
    assert row_multiset(drop_ambiguous_documents(input_df, model)) == row_multiset(
        input_df.filter("doc_id IS NULL")
    )


def test_handles_empty_and_single_language_models(spark):
    docs = documents(spark, [(1, "some words")])
    empty_df = documents(spark, [], "lang")
    empty_model = fit_language_model(empty_df)
    single_lang_model = fit_language_model(documents(spark, [(1, "x", "aa")], "lang"))
    assert collect_tuples(
        identify_languages(docs, empty_model).select("lang_pred", "score")
    ) == [("und", 0)]
    assert collect_tuples(
        identify_languages(docs, single_lang_model).select("lang_pred", "score")
    ) == [("aa", 1)]
    assert collect_tuples(identify_languages(empty_df, single_lang_model)) == []


def test_classifies_held_out_documents_accurately(spark, sample_export):
    true_labels = {
        row["doc_id"]: row["lang"] for row in sample_rows(sample_export, "documents")
    }
    predictions = jobs.document_languages(spark, sample_export).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
    assert np.mean([row.is_ambiguous for row in predictions]) <= 0.02
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20),
            "secret" if zlib.crc32(b"%d" % doc_id) % 5 == 0 else "aa",
        )
        for doc_id in range(30)
    ]
    documents(spark, rows, "lang").write.parquet(str(tmp_path / "documents.parquet"))
    assert row_multiset(
        jobs.document_languages(spark, str(tmp_path)).select("lang_pred")
    ) == {("aa",): 30}
