"""Executor-side steps of `repeats`: selecting suffixes and finding repeated windows in their subtrees.

The suffix trees are sparse (Kärkkäinen and Ukkonen, 1996). Winnowing (Schleimer, Wilkerson and Aiken, 2003)
selects one anchor per window of words: the start of the k-gram with the lowest hash, where k is a third of the window
size. Only suffixes that start at an anchor are indexed, about one in eighteen. Identical windows have the same
anchor, so no repeat is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from bankmart.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

# A suffix's path packs one hash byte per leading word, followed by a 32-bit hash of its whole k-gram.
PATH_WORDS = 4

_LOW_HALF = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Anchors:
    """Per-anchor arrays: `text` index, word position (`place`), `first` window start, `windows` count and `path`."""

    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    path: np.ndarray


def find_anchors(words: pa.Array, offsets: np.ndarray, window_size: int) -> Anchors:
    """Find the anchors of all windows in a batch of texts. Positions are word offsets from the start of the batch."""
    starts = concat_ranges(
        offsets[:-1], np.maximum(0, np.diff(offsets) - window_size + 1)
    )
    if not starts.size:
        return Anchors(*np.empty((5, 0), np.int64))
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]

    kgram_size = max(1, window_size // 3)
    kgram_hashes = np.zeros(len(words) - kgram_size + 1, np.uint64)
    for i in range(kgram_size):
        kgram_hashes *= _HASH_MULTIPLIER
        kgram_hashes += word_hashes[i : i + len(kgram_hashes)]
    # Pack the position into the low 32 bits so that hash ties resolve to the leftmost k-gram.
    sort_keys = kgram_hashes & ~_LOW_HALF | np.arange(
        len(kgram_hashes), dtype=np.uint64
    )
    window_anchors = (
        _sliding_minimum(sort_keys, window_size - kgram_size + 1)[starts] & _LOW_HALF
    ).astype(np.int64)

    run_starts, window_counts = find_runs(window_anchors)
    positions = window_anchors[run_starts]
    paths = kgram_hashes[positions] & _LOW_HALF
    for i in range(min(PATH_WORDS, kgram_size)):
        paths |= word_hashes[positions + i] >> np.uint64(56) << np.uint64(56 - 8 * i)
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    return Anchors(
        text_indices, positions, starts[run_starts], window_counts, paths.view(np.int64)
    )


class SuffixSubtrees:
    """Trees of truncated suffixes, represented by the sorted leaf order and a longest common prefix (LCP) array.

    An internal node is an LCP interval: a range of leaves whose common prefix is at least as long as the node's
    depth (Abouelhoda, Kurtz and Ohlebusch, 2004).
    """

    def __init__(self, suffixes: np.ndarray):
        order = np.argsort(
            suffixes.view(f"V{suffixes.itemsize * suffixes.shape[1]}").ravel()
        )
        is_equal = suffixes[order[1:]] == suffixes[order[:-1]]
        self._branch_depths = np.append(
            0,
            np.where(is_equal.all(axis=1), suffixes.shape[1], is_equal.argmin(axis=1)),
        )
        self._leaf_of = np.argsort(order)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each suffix, the id of its shallowest node with a depth of at least `depth`."""
        return np.cumsum(self._branch_depths < depth)[self._leaf_of]


def flag_repeated_windows(
    words: pa.Array,
    offsets: np.ndarray,
    prefix_lengths: np.ndarray,
    doc_ids: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Flag each window of each fragment, in order, if it also occurs in a fragment with a smaller document id.

    A fragment spans all windows of one anchor, and its prefix is the words before the anchor. A window with n words
    before the anchor matches exactly those suffixes that share its node at depth `window_size - n` and also match
    on the n preceding words. A second tree over the reversed prefixes checks the latter.
    """
    word_ids = np.append(words.dictionary_encode().indices.to_numpy(), np.int32(-1))
    anchors = offsets[:-1] + prefix_lengths
    steps = np.arange(window_size)
    suffix_lengths = offsets[1:] - anchors
    forward_tree = SuffixSubtrees(
        word_ids[
            np.where(steps < suffix_lengths[:, None], anchors[:, None] + steps, -1)
        ]
    )
    reverse_tree = SuffixSubtrees(
        word_ids[
            np.where(steps < prefix_lengths[:, None], anchors[:, None] - 1 - steps, -1)
        ]
    )

    window_offsets = lengths_to_offsets(np.diff(offsets) - window_size + 1)
    is_repeated = np.zeros(window_offsets[-1], bool)
    for num_before in range(prefix_lengths.max() + 1):
        rows = np.flatnonzero(
            (prefix_lengths >= num_before)
            & (suffix_lengths >= window_size - num_before)
        )
        nodes = (
            forward_tree.nodes_at(window_size - num_before)[rows] << 32
            | reverse_tree.nodes_at(num_before)[rows]
        )
        groups, group_ids = np.unique(nodes, return_inverse=True)
        min_doc_ids = np.full(len(groups), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[rows])
        is_repeated[window_offsets[rows] + prefix_lengths[rows] - num_before] = (
            min_doc_ids[group_ids] < doc_ids[rows]
        )
    return is_repeated


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
