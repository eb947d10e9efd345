"""Word tokenization on ASCII whitespace, consistent between Spark expressions and Python tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart.llm.arrays import byte_lengths, lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column | str) -> Column:
    """Split a text column into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into that array."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    # Leading or trailing whitespace produces an empty token.
    is_word = byte_lengths(words) > 0
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def join_words(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Join each span of words into a string separated by single spaces."""
    spans = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), words.take(concat_ranges(starts, lengths))
    )
    return pc.binary_join(spans, pa.scalar(" ", words.type))


def find_word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word in the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.flatnonzero(is_space[:-1] & ~is_space[1:])
