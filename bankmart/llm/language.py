"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. One binary classifier per bit, a logistic regression on hashed character n-grams,
predicts that bit of a text's codeword. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) then selects the
nearest codeword, weighting each bit by its training accuracy for that language.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.draws import DeterministicRandom
from bankmart.llm.arrays import byte_lengths, concat_ranges, find_runs, slice_by_size

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
PASSAGE_CHARS = 160

# A text's row index within its batch and a feature index are packed into one 32-bit sort key.
_BATCH_ROWS = 1 << (32 - FEATURE_BITS)
_BATCH_BYTES = 16 * _BATCH_ROWS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class _Features:
    """A CSR-style sparse feature matrix with one row per text. No row is empty."""

    starts: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "_Features":
        lengths = self.lengths[rows]
        indices = concat_ranges(self.starts[rows], lengths)
        return _Features(
            np.cumsum(lengths) - lengths,
            lengths,
            self.columns[indices],
            self.values[indices],
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds that each bit is set, with shape (n_texts, n_bits)."""
        return np.stack(
            [
                np.add.reduceat(coef[self.columns] * self.values, self.starts)
                for coef in weights
            ],
            axis=1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends only on the number of languages: 1 MB per bit, up to 100 bits.

    `codewords` (+1 or -1) and `reliability` have shape (n_languages, n_bits); `weights` has (n_bits, n_features).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return (n_texts, n_languages) probabilities as a softmax over each codeword's negative weighted loss."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        losses = loss_if_set @ (self.reliability * (self.codewords > 0)).T
        losses += loss_if_clear @ (self.reliability * (self.codewords < 0)).T
        # Two codewords differ in about half their bits, so twice the loss difference is those bits' mean log-odds.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language, its probability and its lead over the second-highest probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores, leads = np.zeros((2, len(texts)))
        rows = np.flatnonzero(_has_letter(texts) & bool(self.languages))
        for batch_slice in _batch_slices(texts.take(rows)):
            probs = self.decode(
                _ngram_features(texts.take(rows[batch_slice])).margins(self.weights)
            )
            second_best, best = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1)[
                :, -2:
            ].T
            labels[rows[batch_slice]] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[rows[batch_slice]], leads[rows[batch_slice]] = (
                best,
                best - second_best,
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores, leads], ["label", "score", "lead"]
        )


def fit_language_model(
    train_df: DataFrame, max_passages: int = 16_000, seed: int = 0
) -> LanguageModel:
    """Fit a classifier that predicts `lang` from `text`.

    Texts are split into passages, and up to `max_passages` of them are sampled from the full table, balanced by
    language. Rows with no label or no letters are ignored, and passages are deduplicated. Increase `max_passages`
    as the number of languages grows.
    """
    sample = _sample_passages(train_df, max_passages, seed)
    sample = sample.filter(_has_letter(sample["passage"].combine_chunks()))
    if not sample.num_rows:
        return LanguageModel((), *np.empty((3, 0, 0)))
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist() * 2, object), return_inverse=True
    )

    # Augment each passage with a short excerpt so that the classifiers are not overconfident on short texts.
    passages = sample["passage"].to_pylist()
    excerpts = [
        passage[:length]
        for passage, length in zip(passages, rng.integers(6, 40, len(passages)))
    ]
    examples = pa.array(passages + excerpts)
    features = _stack_features(
        [
            _ngram_features(examples[batch_slice])
            for batch_slice in _batch_slices(examples)
        ]
    )

    codewords = make_codewords(len(languages), rng)
    weights = _fit_bit_classifiers(features, labels, codewords, rng)
    is_correct = features.margins(weights) * codewords[labels] > 0
    n_correct = np.stack(
        [1 + is_correct[labels == label].sum(axis=0) for label in range(len(languages))]
    )
    return LanguageModel(
        tuple(languages),
        codewords,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add `lang_pred`, its `score` (0 to 1) and `is_ambiguous`, using the full `text` as the only input.

    A prediction is ambiguous if the top two scores differ by less than `min_lead`. If the text is null or has no
    letters, or the model is empty, the prediction is `und`, scores 0 and is ambiguous. Ties are broken by language
    sort order. All rows are preserved, and existing columns with these names are overwritten.
    """
    pred = _predict_language(model)
    return documents.withColumns(
        {
            "lang_pred": pred["label"],
            "score": pred["score"],
            "is_ambiguous": _is_ambiguous(pred, min_lead),
        }
    )


def drop_ambiguous_documents(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Filter out rows that `identify_languages` would flag as ambiguous, leaving the columns unchanged."""
    return documents.filter(~_is_ambiguous(_predict_language(model), min_lead))


def make_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build an exhaustive code for up to five languages, or pick the random code with the largest minimum distance."""
    if n_languages <= 5:
        splits = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return np.where(splits >> np.arange(n_languages)[:, None] & 1, 1.0, -1.0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], (n_languages, 1)), math.ceil(10 * math.log2(n_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("label string, score double, lead double")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict_language_udf(F.col("text").cast("string"))


def _is_ambiguous(pred: Column, min_lead: float) -> Column:
    return (pred["lead"] < min_lead) | (pred["score"] == 0)


def _sample_passages(train_df: DataFrame, max_passages: int, seed: int) -> pa.Table:
    texts = train_df.filter("lang IS NOT NULL AND text != ''").select(
        F.col("lang").cast("string"),
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.ceil(F.length("text") / PASSAGE_CHARS).cast("int").alias("passages"),
    )
    passage_counts = dict(
        texts.groupBy("lang")
        .sum("passages")
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(passage_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rates = [
        max_passages / len(passage_counts) / count for count in passage_counts.values()
    ]
    rate_map = F.map_from_arrays(
        F.lit(list(passage_counts)).cast("array<string>"),
        F.lit(rates).cast("array<double>"),
    )
    return (
        texts.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("passages") - 1))
        )
        .filter(
            DeterministicRandom(F.xxhash64("text_hash", "number"), seed).fraction(
                "passage"
            )
            < rate_map[F.col("lang")]
        )
        .select(
            "lang",
            F.substring(
                "text", F.col("number") * PASSAGE_CHARS + 1, PASSAGE_CHARS
            ).alias("passage"),
        )
        .distinct()
        .orderBy(F.xxhash64("passage", "lang"))
        .limit(max_passages)
        .toArrow()
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _batch_slices(texts: pa.Array) -> list[slice]:
    return list(
        slice_by_size(byte_lengths(texts) + _BATCH_BYTES // _BATCH_ROWS, _BATCH_BYTES)
    )


def _ngram_features(texts: pa.Array) -> _Features:
    """Compute the square root of each n-gram's relative frequency, ignoring case, digits and ASCII punctuation."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )
    is_separator = (code_points < ord("a")) | (code_points > ord("z")) & (
        code_points < 0x80
    )
    keep_mask = np.concatenate(
        [[True], ~(is_separator[1:] & is_separator[:-1]) | (rows[1:] != rows[:-1])]
    )
    code_points = np.where(is_separator, np.uint32(ord(" ")), code_points)[keep_mask]
    rows = rows[keep_mask]

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        is_inside_text = rows[offset:] == rows[: len(hashes)]
        keys.append((rows[offset:] | hashes >> (32 - FEATURE_BITS))[is_inside_text])
    keys = np.sort(np.concatenate(keys))
    key_starts, counts = find_runs(keys)
    starts, lengths = find_runs(keys[key_starts] >> FEATURE_BITS)
    frequencies = counts / np.repeat(np.add.reduceat(counts, starts), lengths)
    return _Features(
        starts,
        lengths,
        keys[key_starts] % (1 << FEATURE_BITS),
        np.sqrt(frequencies, dtype=np.float32),
    )


def _stack_features(parts: list[_Features]) -> _Features:
    lengths, columns, values = map(
        np.concatenate,
        zip(*((part.lengths, part.columns, part.values) for part in parts)),
    )
    return _Features(np.cumsum(lengths) - lengths, lengths, columns, values)


def _fit_bit_classifiers(
    features: _Features,
    labels: np.ndarray,
    codewords: np.ndarray,
    rng: np.random.Generator,
    batch_size: int = 128,
) -> np.ndarray:
    """Fit one logistic regression per bit with AdaGrad, sampling mini-batches uniformly across languages."""
    weights = np.zeros((codewords.shape[1], 1 << FEATURE_BITS), np.float32)
    squared_grad_sums = np.full_like(weights, 0.01)
    sampling_probs = 1 / np.bincount(labels)[labels] / len(codewords)
    steps = 50 + len(labels) // batch_size
    for rows in rng.choice(len(labels), (steps, batch_size), p=sampling_probs):
        batch = features.take(rows)
        errors = (np.tanh(batch.margins(weights) / 2) - codewords[labels[rows]]) / 2
        columns, inverse = np.unique(batch.columns, return_inverse=True)
        gradient = np.stack(
            [
                np.bincount(inverse, np.repeat(err, batch.lengths) * batch.values)
                for err in errors.T
            ]
        )
        squared_grad_sums[:, columns] += gradient**2
        weights[:, columns] -= gradient / np.sqrt(squared_grad_sums[:, columns])
    return weights
