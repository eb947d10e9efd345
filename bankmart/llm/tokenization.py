"""Cached tokenization using a vocabulary file from the `tokenizers` library.

Most words in a text have been seen before, so each batch is split into fragments at boundaries that no token spans.
Only fragments missing from the worker's cache are tokenized, and the ids are then reassembled in order.
"""

import pickle
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bankmart.llm.arrays import (
    MEGABYTE,
    byte_lengths,
    concat_utf8_bytes,
    lengths_to_offsets,
    release_memory,
    split_bytes,
    slice_by_size,
)

# Ids are stored and exchanged as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Bytes of text encoded per batch. Encoding uses roughly 20 times this much memory.
BATCH_BYTES = 3 * MEGABYTE

# Per-worker cache limit for fragments and their ids. The newest entries are evicted when it is exceeded.
CACHE_BYTES = 48 * MEGABYTE

# Fragments are sent to the tokenizer in strings of this size, delimited by a Unicode noncharacter.
_CALL_BYTES = 4096
_SEPARATOR = "\ufdd0"

# Covers every kind of fragment boundary. If splitting changes its token ids, fall back to encoding whole texts.
_PROBE_TEXT = "It's one of the  best,   of 12 345.\n\nIn the\n end;\n    é \u0301a \u00a0 b\t c 語 (x) .\r\n Done \n"


class Encoder:
    """Encodes texts exactly as the tokenizer does without special tokens, and appends `end_id` to each.

    The tokenizer file is read on construction and serialized with the encoder, so executors don't need access to it.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self.end_id = end_id
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._memo: list[pa.RecordBatch] = []

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder so that each Python worker reuses it and its cache across tasks.

        The broadcast is as large as the vocabulary file.
        """
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null or empty text produces only the end id."""
        encode_batch = self._encode_fragments if self._may_cut else self._encode_whole
        id_chunks = []
        lengths = []
        for batch_slice in slice_by_size(byte_lengths(texts), BATCH_BYTES):
            ids, offsets = encode_batch(texts[batch_slice])
            id_chunks.append(np.insert(ids, offsets[1:], self.end_id))
            lengths.append(np.diff(offsets) + 1)
        release_memory()
        return np.concatenate(id_chunks), lengths_to_offsets(np.concatenate(lengths))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _separating_tokenizer(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.add_special_tokens([_SEPARATOR])
        return tokenizer

    @cached_property
    def _may_cut(self) -> bool:
        expected_ids = _encode_text(self._separating_tokenizer, _PROBE_TEXT)
        return np.array_equal(
            self._encode_fragments(pa.array([_PROBE_TEXT]))[0], expected_ids
        )

    @cached_property
    def _narrowest_type(self) -> np.dtype:
        return np.min_scalar_type(max(self._separating_tokenizer.get_vocab().values()))

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [_encode_text(self._tokenizer, text or "") for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_together(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like `_encode_whole`, but in a single tokenizer call unless a text contains the separator."""
        ids = _encode_text(
            self._separating_tokenizer, _SEPARATOR.join(["", *texts.to_pylist(), ""])
        )
        is_separator = ids == self._separating_tokenizer.token_to_id(_SEPARATOR)
        if is_separator.sum() != len(texts) + 1:
            return self._encode_whole(texts)
        return ids[~is_separator], np.flatnonzero(is_separator) - np.arange(
            len(texts) + 1
        )

    def _encode_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = concat_utf8_bytes(texts)
        if not data.size:
            return np.empty(0, ID_TYPE), text_offsets
        fragment_starts = _find_fragment_starts(data, text_offsets)
        fragments = (
            split_bytes(data, fragment_starts).view(pa.string()).dictionary_encode()
        )
        id_lists = self._recall(fragments.dictionary).take(fragments.indices)
        offsets = id_lists.offsets.to_numpy()[
            np.searchsorted(fragment_starts, text_offsets)
        ]
        return id_lists.values.to_numpy().astype(ID_TYPE), offsets

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct fragments in the cache. Misses are encoded and cached as a new chunk."""
        if sum(chunk.nbytes for chunk in self._memo) > CACHE_BYTES:
            # Keep the oldest entries, since fragments seen first tend to be frequent.
            del self._memo[len(self._memo) // 2 :]
        # This argument order builds the hash table on the batch's fragments rather than on the larger cache.
        cached_fragments = pa.chunked_array(
            [chunk["fragment"] for chunk in self._memo], pa.string()
        )
        matches = pc.index_in(cached_fragments, fragments).fill_null(-1).to_numpy()
        is_hit = np.split(
            matches >= 0, lengths_to_offsets(list(map(len, self._memo)))[1:]
        )
        id_chunks = [
            chunk["ids"].filter(hits) for chunk, hits in zip(self._memo, is_hit)
        ]

        is_miss = np.ones(len(fragments), bool)
        is_miss[matches[matches >= 0]] = False
        if misses := fragments.filter(is_miss):
            encoded = (
                self._encode_together(misses[part])
                for part in slice_by_size(byte_lengths(misses), _CALL_BYTES)
            )
            id_lists = [
                pa.ListArray.from_arrays(offsets, ids.astype(self._narrowest_type))
                for ids, offsets in encoded
            ]
            id_chunks.append(pa.concat_arrays(id_lists))
            self._memo.append(
                pa.record_batch({"fragment": misses, "ids": id_chunks[-1]})
            )
        return pa.concat_arrays(id_chunks).take(
            np.argsort(np.append(matches[matches >= 0], np.flatnonzero(is_miss)))
        )


class _PickleByValue:
    """Unpickles as the wrapped object, including its class. A broadcast otherwise pickles classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _find_fragment_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which fragments start.

    A fragment starts at each text, whitespace run, last space before a word, and comma or period after a word.
    """
    byte = np.arange(256)
    is_letter = np.array([bytes([value]).isalpha() for value in byte])
    # UTF-8 lead bytes also count as word starts if their Unicode range contains no whitespace.
    starts_word = is_letter | (byte >= 0xC3) & (byte <= 0xE0) | (byte >= 0xE4)
    can_split_between = np.zeros((256, 256), bool)
    can_split_between[0x21:0x7F, list(b" \n")] = True
    can_split_between[np.ix_(is_letter, list(b",."))] = True

    inner = data[1:-1]
    candidates = np.flatnonzero(
        (inner <= ord(" ")) | (inner == ord(",")) | (inner == ord("."))
    )
    previous = data[candidates]
    current = inner[candidates]
    following = data[2:][candidates]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:][candidates] = (
        can_split_between[previous, current]
        | (current == ord(" ")) & starts_word[following]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
