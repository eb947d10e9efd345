from pyspark.sql import functions as F

import corpus_pipeline
from bankmart.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    generate_text,
    count_text_scans,
    with_clashing_columns,
)
from tests.llm.test_packing import count_gapless_sequences, reference_chunks
from tests.support import row_multiset, leaving_no_scratch, collect_tuples


def corpus(spark, rows):
    return documents(spark, rows, "lang", "source").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def test_each_stage_transforms_corpus_and_preserves_clean_documents(spark):
    clean_texts = {
        doc_id: generate_text(doc_id, 120, "bb" if doc_id % 2 else "aa")
        for doc_id in range(40)
    }
    clean_texts[40] = generate_text(40, 5000)
    passage = " ".join(clean_texts[2].split()[10:70])
    dirty_texts = {
        50: None,
        51: "12 34",
        52: clean_texts[4],
        53: clean_texts[40] + " tu",
    }
    dirty_texts |= {54: f"{passage} {generate_text(54, 99)}", 55: passage}
    rows = [
        (doc_id, text, "bb" if doc_id % 2 else "aa", f"s{doc_id % 3}")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[0],
        *((doc_id, text, None, None) for doc_id, text in dirty_texts.items()),
    ]

    stage_dfs = [
        with_clashing_columns(corpus(spark, rows)).withColumn(
            "n_removed", F.lit("extra")
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    _, identified, deduplicated, trimmed, resampled = (
        row_multiset(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    assert {doc_id for doc_id, _ in identified} == {*clean_texts, 52, 53, 54, 55}
    assert deduplicated == row_multiset(
        [*clean_texts.items(), (54, dirty_texts[54]), (55, passage)]
    )
    assert trimmed == row_multiset([*clean_texts.items(), (54, generate_text(54, 99))])
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()
    assert set(resampled) < set(trimmed) and max(resampled.values()) in (2, 3)

    chunks = stage_dfs[-1].collect()
    assert row_multiset(
        (chunk.doc_id, tuple(unpack_token_ids(chunk.ids))) for chunk in chunks
    ) == row_multiset(
        (doc_id, tuple(ids))
        for doc_id, text in resampled.elements()
        for ids in reference_chunks(text, 4096)
    )
    count_gapless_sequences(
        ((chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks), 4096
    )


def test_passage_removal_shuffles_text_once(spark, distributed, tiny_export):
    documents_df = spark.read.parquet(f"{tiny_export}/documents.parquet")
    assert (
        count_text_scans(
            corpus_pipeline.remove_repeated_passages(spark, documents_df, tiny_export)
        )
        == 1
    )


def test_main_writes_chunks_and_cleans_up_scratch(spark, tmp_path, capsys):
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(20)}
    rows = [(doc_id, text, "aa", "web") for doc_id, text in texts.items()]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    with leaving_no_scratch(spark):
        corpus_pipeline.main([str(tmp_path), str(tmp_path / "pieces")])

    expected = [
        (doc_id, tuple(ids))
        for doc_id, text in texts.items()
        for ids in reference_chunks(text, 4096)
    ]
    chunks = spark.read.parquet(str(tmp_path / "pieces")).collect()
    assert row_multiset(
        (chunk.doc_id, tuple(unpack_token_ids(chunk.ids))) for chunk in chunks
    ) == row_multiset(expected)
    assert capsys.readouterr().out.startswith(
        f"{sum(len(ids) for _, ids in expected)} tokens in "
    )


def test_handles_empty_table(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
