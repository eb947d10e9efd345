import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.llm.arrays import concat_utf8_bytes, slice_by_size, rebatch_by_key
from bankmart.llm.words import split_words, find_word_starts, extract_words
from tests.llm.corpus import documents, words_in
from tests.support import collect_tuples

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0\0", max_size=12), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    words, offsets = split_words(sliced)
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(words_in, texts))
    assert [len(find_word_starts((text or "").encode())) for text in texts] == np.diff(
        offsets
    ).tolist()
    assert (
        concat_utf8_bytes(sliced)[0].tobytes() == "".join(filter(None, texts)).encode()
    )


def test_extract_words_matches_reference(spark):
    texts = [None, "", " \n", " a\x0bb\x1cc\xa0d \r\né\0 "]
    actual = collect_tuples(
        documents(spark, enumerate(texts)).select(extract_words("text"))
    )
    assert actual == [(words_in(text),) for text in texts]


def test_slice_by_size_exceeds_limit_only_for_single_item():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_preserves_groups_and_order(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
