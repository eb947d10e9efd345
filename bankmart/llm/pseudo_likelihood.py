"""Document scoring by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. The sum of these conditional
log-probabilities is low for garbled or foreign-language text, and unusually high for boilerplate and repetitive text.

The model is trained on the full corpus. Spark computes word counts, then each task trains a replica of the network
on its own partition, with periodic parameter averaging (McDonald, Hall and Mann, 2010).

To bound the network's size, rare words are hashed into shared inputs and outputs. Their counts stay in a Spark
table, which grows with the corpus and is joined to the documents' words for scoring.
"""

import string
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.arrays import (
    MEGABYTE,
    limit_batch_bytes,
    lengths_to_offsets,
    split_bytes,
)
from bankmart.llm.window_network import LEAVES, LEAVES_PER_CLASS, WINDOW, WindowNetwork
from bankmart.llm.words import split_words
from bankmart.operators.lookup import join_lookups
from bankmart.sources.scratch import materialize, temporary_scratch

# Number of most frequent words that get a dedicated leaf in the network's output.
DEDICATED_LEAVES = 3 * LEAVES // 4
# Rare words are hashed into RARE_IDS buckets mapped to the last leaves. With no rare words, one id covers unseen words.
RARE_IDS, RARE_LEAVES = 4096, LEAVES_PER_CLASS
WORDS_PER_STEP = 2048

_BATCH_BYTES = 8 * MEGABYTE
_PARAMETERS_PER_BLOCK = 2048
_SCORES_SCHEMA = "digest binary, words bigint, total double, rare_words array<struct<word: string, times: bigint>>"


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: `counts` of all words, a frequency-ordered vocabulary of top words, and a network.

    Token ids cover the vocabulary, then the hash buckets for rare (out-of-vocabulary) words, then one padding id.
    Words that share one of the `leaves` split its probability in proportion to their counts, stored as `log_shares`.
    The share of a hash bucket is for a single occurrence and must be multiplied by the word's corpus count.
    """

    counts: DataFrame
    vocabulary: pa.Array
    leaves: np.ndarray
    log_shares: np.ndarray
    parameters: np.ndarray

    def __getstate__(self) -> dict:
        """Exclude the `counts` DataFrame when the model is pickled for executors."""
        return {**vars(self), "counts": None}

    def network(self) -> WindowNetwork:
        return WindowNetwork(self.parameters.copy(), len(self.leaves) + 1)

    def word_stream(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids with padding around each text, plus each word's stream position and text index."""
        return self._stream(*_normalized_words(texts))

    def steps(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield mini-batches of (positions, context windows, target leaves of the masked words)."""
        for start in range(0, len(positions), WORDS_PER_STEP):
            batch = positions[start : start + WORDS_PER_STEP]
            leaves = self.leaves[stream[batch]]
            order = np.argsort(leaves, kind="stable")
            yield batch[order], stream[batch[order, None] + WINDOW], leaves[order]

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, total log-probability and rare word frequencies of each text.

        The total assumes a corpus count of 1 for every rare word. `score_documents` applies the actual counts.
        """
        network = self.network()
        words, offsets = _normalized_words(texts)
        stream, positions, text_indices = self._stream(words, offsets)
        scores = np.zeros(len(stream))
        for batch, contexts, leaves in self.steps(stream, positions):
            scores[batch] = (
                network.log_probabilities(contexts, leaves)
                + self.log_shares[stream[batch]]
            )
        totals = np.bincount(text_indices, scores[positions], len(texts)).astype(
            np.float64
        )
        is_rare = stream[positions] >= len(self.vocabulary)
        rare_words = _count_per_text(
            words.filter(is_rare), text_indices[is_rare], len(texts)
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), totals, rare_words], ["words", "total", "rare_words"]
        )

    def _stream(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        token_ids = (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
            .copy()
        )
        is_rare = token_ids == len(self.vocabulary)
        token_ids[is_rare] += _crc32(words.filter(is_rare)) % (
            len(self.leaves) - len(self.vocabulary)
        )
        padding = WINDOW.max()
        text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        positions = np.arange(len(words)) + padding * (text_indices + 1)
        stream = np.full(
            len(words) + padding * len(offsets), len(self.leaves), np.int32
        )
        stream[positions] = token_ids
        return stream, positions, text_indices


def fit_masked_model(
    corpus: DataFrame,
    vocabulary_size: int = 32_768,
    epochs: int = 1,
    averagings: int = 4,
    seed: int = 0,
) -> MaskedModel:
    """Train on the full `text` of every row, with `averagings` rounds of parameter averaging per epoch.

    Words are lowercased and stripped of surrounding punctuation. Null texts have no words, and duplicate texts are
    counted each time. An empty corpus gives a model that scores all words equally. The weights vary slightly with
    partitioning.

    The `vocabulary_size` most frequent words get a dedicated network input. Counts for all words are stored in a
    scratch table that the model needs for scoring.
    """
    texts = corpus.select(F.col("text").cast("string"))
    model = _init_model(texts, vocabulary_size, seed)
    for step in range(epochs * averagings):
        shard = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(averagings)) == step % averagings
        )
        updates = (
            shard.mapInArrow(
                partial(_train_partition, model, seed + step),
                "block bigint, words bigint, change binary",
            )
            .repartition("block")
            .mapInArrow(_average_updates, "block bigint, change array<float>")
            .toArrow()
        )
        if updates.num_rows:
            delta = pc.list_flatten(updates.sort_by("block")["change"]).to_numpy()
            model = replace(model, parameters=model.parameters + delta)
    return model


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Add `n_words`, the total `pseudo_log_likelihood` and the per-word `pseudo_perplexity` to each document.

    The full `text` is scored. A null or empty text has no words, a log-likelihood of 0 and a null perplexity. All
    rows are preserved, identical texts get identical scores, and existing columns with these names are overwritten.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    scores_by_digest = _score_texts(
        documents.select(digest.alias("digest"), text.alias("text")), model
    )

    # Alias the input columns by position to avoid name collisions in the join.
    aliases = [f"column_{i}" for i in range(len(documents.columns))]
    temp_col = f"scores_{uuid.uuid4().hex}"
    row_id = F.col("doc_id") if "doc_id" in documents.columns else digest
    keyed = documents.select("*", digest, row_id).toDF(*aliases, "digest", "row_id")
    scored = join_lookups(
        keyed, {"digest": scores_by_digest}, "left", row_id="row_id"
    ).select(*aliases, "scores")
    count = F.col(temp_col)["words"]
    total = F.col(temp_col)["total"]
    metrics = {
        "n_words": count,
        "pseudo_log_likelihood": total,
        "pseudo_perplexity": F.exp(-F.try_divide(total, count)),
    }
    return scored.toDF(*documents.columns, temp_col).withColumns(metrics).drop(temp_col)


def _score_texts(texts: DataFrame, model: MaskedModel) -> DataFrame:
    """Materialize one row per `digest` with the network's `scores`, adjusted by the corpus counts of rare words."""
    with temporary_scratch(texts.sparkSession) as scratch:
        scored = texts.mapInArrow(partial(_score_batches, model), _SCORES_SCHEMA)
        # The key is shuffled with every rare word, so use a numeric surrogate key that is smaller than the digest.
        scored = scratch.materialize(
            scored.withColumn("number", F.monotonically_increasing_id())
        )
        log_counts = (
            join_lookups(
                scored.select("number", F.inline("rare_words")),
                {"word": model.counts},
                row_id="number",
            )
            .groupBy("number")
            .agg(F.sum(F.col("times") * F.log("uses")).alias("log_counts"))
        )
        scores = F.struct(
            "words", (F.col("total") + F.zeroifnull("log_counts")).alias("total")
        )
        joined = scored.join(log_counts, "number", "left")
        return materialize(joined.groupBy("digest").agg(F.min(scores).alias("scores")))


def _score_batches(
    model: MaskedModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        yield pa.RecordBatch.from_struct_array(model.score(batch["text"])).add_column(
            0, "digest", batch["digest"]
        )


def _crc32(words: pa.Array) -> np.ndarray:
    """Return the CRC-32 of each word, matching Spark's `crc32` function."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def _count_per_text(
    words: pa.Array, text_indices: np.ndarray, text_count: int
) -> pa.ListArray:
    """Return the distinct words of each text with their occurrence counts."""
    encoded = words.dictionary_encode()
    pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(pairs & 0xFFFFFFFF), counts], ["word", "times"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=text_count)), entries
    )


def _normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, offsets = split_words(pc.utf8_lower(texts))
    return pc.ascii_trim(words, string.punctuation), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        yield pa.record_batch(
            _normalized_words(batch["text"])[0].value_counts().flatten(),
            names=["word", "uses"],
        )


def _init_model(texts: DataFrame, vocabulary_size: int, seed: int) -> MaskedModel:
    """Initialize an untrained model from the word frequencies of the corpus."""
    partial_counts = texts.mapInArrow(_count_words, "word string, uses bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    top_words = counts.orderBy(F.desc("uses"), "word").limit(vocabulary_size)
    vocab = top_words.toArrow()
    bucket_count = RARE_IDS if counts.count() > vocab.num_rows else 1
    rare_buckets = (
        counts.join(F.broadcast(top_words), "word", "left_anti")
        .groupBy((F.crc32("word") % bucket_count).alias("id"))
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )

    vocab_counts = vocab["uses"].to_numpy()
    ranks = np.arange(vocab.num_rows)
    shared_leaves = DEDICATED_LEAVES + ranks % (LEAVES - RARE_LEAVES - DEDICATED_LEAVES)
    rare_leaves = LEAVES - RARE_LEAVES + np.arange(bucket_count) % RARE_LEAVES
    leaves = np.append(
        np.where(ranks < DEDICATED_LEAVES, ranks, shared_leaves), rare_leaves
    ).astype(np.int16)
    rare_counts = np.bincount(
        rare_buckets["id"].to_numpy(), rare_buckets["uses"].to_numpy(), bucket_count
    )
    leaf_counts = np.bincount(leaves, np.append(vocab_counts, rare_counts), LEAVES)
    # Add a pseudocount of 1 to each rare-word leaf to reserve probability for unseen words.
    leaf_counts[np.unique(rare_leaves)] += 1
    log_shares = np.log(
        np.append(vocab_counts, np.ones(bucket_count)) / leaf_counts[leaves]
    )
    network = WindowNetwork.untrained(len(leaves) + 1, leaf_counts, seed)
    return MaskedModel(
        counts, vocab["word"].combine_chunks(), leaves, log_shares, network.parameters
    )


def _train_partition(
    model: MaskedModel, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the parameter deltas, split into blocks for parallel aggregation."""
    network = model.network()
    rng = np.random.default_rng(seed)
    word_count = 0
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        stream, positions, _ = model.word_stream(batch["text"])
        word_count += len(positions)
        for _, contexts, leaves in model.steps(stream, rng.permutation(positions)):
            network.learn(contexts, leaves)
    if word_count:
        delta = (network.parameters - model.parameters).astype(np.float16)
        blocks = split_bytes(
            delta,
            np.append(np.arange(0, len(delta), _PARAMETERS_PER_BLOCK), len(delta)),
        )
        yield pa.record_batch(
            {
                "block": np.arange(len(blocks)),
                "words": np.full(len(blocks), word_count),
                "change": blocks,
            }
        )


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the parameter deltas of each block, weighted by word count."""
    weighted_sums = defaultdict(float)
    word_counts = defaultdict(int)
    for batch in batches:
        for block, weight, delta in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            weighted_sums[block] += weight * np.frombuffer(delta, np.float16).astype(
                np.float64
            )
            word_counts[block] += weight
    if weighted_sums:
        means = [
            (total / word_counts[block]).astype(np.float32)
            for block, total in weighted_sums.items()
        ]
        yield pa.record_batch({"block": list(weighted_sums), "change": means})
