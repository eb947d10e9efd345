import functools
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from bankmart.llm import jobs, pfor, token_files
from bankmart.llm.tokenization import Encoder
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import collect_tuples

TEXT_FRAGMENTS = [
    *"aZ9.'<é語😀Σİ\u0301\ufdd0\0",
    *"    \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000",
    "'s",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@functools.cache
def load(name: str) -> tuple[Tokenizer, Encoder]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), Encoder(path, end_id=2)


def reference_token_ids(
    text: str | None, name: str = "byte_bpe_50k.json", end_id: int = 2
) -> list[int]:
    return [*load(name)[0].encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(texts=TEXTS)
def test_fragment_encoding_matches_whole_text_encoding(name, texts):
    ids, offsets = load(name)[1].encode(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_encodes_whole_texts_when_tokenizer_does_not_support_splitting(tmp_path):
    tokenizer = Tokenizer.from_str(load("byte_bpe_50k.json")[0].to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    ids, _ = Encoder(path, end_id=2).encode(pa.array(["one.\ntwo"]))
    assert ids.tolist() == [*tokenizer.encode("one.\ntwo").ids, 2]


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 99),
    st.data(),
)
def test_pfor_round_trips_arbitrary_values_and_slices(
    count, bit_width, percentile, seed, data
):
    rng = np.random.default_rng(seed)
    values = rng.integers(2**bit_width, size=count) + rng.integers(
        2**32 - 2**bit_width + 1
    )
    values = np.where(rng.random(count) < seed / 1000, 2**32 - 1, values).astype(
        np.uint32
    )
    encoded = pfor.encode(values, percentile)
    start = data.draw(st.integers(0, count + 5))
    stop = data.draw(st.integers(0, count + 5))
    assert pfor.decode(encoded).tolist() == values.tolist()
    assert pfor.decode(encoded, start, stop).tolist() == values[start:stop].tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = (1_000_000 + np.random.default_rng(0).integers(16, size=12_800)).astype(
        np.uint32
    )
    values[::50] += 60_000
    assert 8 * len(pfor.encode(values)) / len(values) < 5.5
    assert 8 * len(pfor.encode(values, percentile=100)) / len(values) > 16


def test_edge_case_rows_form_contiguous_token_stream_across_files(
    spark, distributed, tmp_path
):
    rows = [
        (None, "no id"),
        (-4, None),
        (0, ""),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (5, generate_text(0, 60_000)),
    ]
    rows += [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(10, 400)]
    output_dir = str(tmp_path / "corpus [1]")
    token_files.write_tokens(
        with_clashing_columns(documents(spark, rows[::-1])),
        output_dir,
        jobs.load_stream_encoder(),
    )
    stored_df = token_files.read_documents(spark, output_dir)
    actual = sorted(
        collect_tuples(
            token_files.with_global_offsets(stored_df, output_dir).select(
                "start", "doc_id", "n_tokens", "ids"
            )
        )
    )

    expected = [reference_token_ids(text) for _, text in rows]
    assert [unpack_token_ids(row[3]) for row in actual] == expected
    starts = accumulate(map(len, expected), initial=0)
    assert [row[:3] for row in actual] == [
        (start, row[0], len(ids)) for start, row, ids in zip(starts, rows, expected)
    ]

    stream = [token for ids in expected for token in ids]
    span = sorted(
        collect_tuples(
            token_files.read_span(spark, output_dir, 1000, len(stream) - 6000)
        )
    )
    assert unpack_token_ids(b"".join(ids for _, ids in span)) == stream[1000:-6000]
    assert (
        span[0][0] == 1000
        and 1 < len(span) < stored_df.select("file").distinct().count()
    )


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(jobs.stored_tokens(spark, str(tmp_path))) == []


def test_sample_tokens_round_trip(spark, tiny_export):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in sample_rows(tiny_export, "documents")
    )
    encoded = [reference_token_ids(text) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]
    assert sorted(collect_tuples(jobs.stored_tokens(spark, tiny_export))) == expected
