"""Exact substring deduplication across documents (Lee et al., 2022) using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but the subtree under a long enough prefix fits (Mansour
et al., "ERA", 2011). The algorithm has three steps:

1. Count suffixes by prefix, extending each prefix until its group fits in one task. Prune suffixes whose stem occurs
   in only one document, since they cannot share a deep node with another document.
2. Shuffle the words of each remaining suffix to its group, build the group's subtree, and extract the repeats from
   its deep internal nodes (`suffix_trees`).
3. Merge each document's repeats into maximal spans.

A passage that occurs in very many documents creates a skewed group that no prefix can split. Such groups are salted
into parts. Each part resolves its duplicates locally, then the first occurrences are compared across parts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bankmart.llm.arrays import (
    MEGABYTE,
    limit_batch_bytes,
    byte_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)
from bankmart.llm.suffix_trees import PATH_WORDS, find_anchors, flag_repeated_windows
from bankmart.llm.words import join_words, split_words, find_word_starts
from bankmart.operators.lookup import join_lookups
from bankmart.sources.scratch import Scratch, materialize, temporary_scratch

# Lower bound on the group size limit derived from the number of suffixes per shuffle partition.
MIN_GROUP_SUFFIXES = 256

# Tables joined to the texts grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
_HASH_JOIN = "shuffle_hash"

_TEXT_KEY = ["doc_id", "text_hash"]
_BATCH_BYTES = 2 * MEGABYTE
_FRAGMENT_BATCH_SIZE = 8192
_SUFFIXES_SCHEMA = "doc_id bigint, text_hash bigint, path bigint"
_FRAGMENTS_SCHEMA = "doc_id bigint, text_hash bigint, first bigint, lead bigint, prefix bigint, parts bigint, text string"
_MATCHES_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint, digest binary"
)


def find_repeated_spans(
    documents: DataFrame, window: int = 50, group_suffixes: int = 16_384
) -> DataFrame:
    """Return the maximal spans covered by `window`-word sequences that also occur under a smaller `doc_id`.

    Each span has a `doc_id`, the `text_hash` (xxhash64) of the document's `text`, and `start` and exclusive `end` word
    offsets. Words are compared without normalization, and a task holds about `group_suffixes` suffixes at a time.

    Repeats within a document, or among rows with the same id, do not count. Null texts have no words, rows with a
    null id are skipped, and other columns are ignored.
    """
    return materialize(
        _find_spans(documents.select(*_keyed_text_columns()), window, group_suffixes)
    )


def remove_repeats(
    documents: DataFrame,
    window: int = 50,
    group_suffixes: int = 16_384,
    count_as: str = "n_removed",
) -> DataFrame:
    """Remove repeated spans (see `find_repeated_spans`) from `text` and add the removed word count as `count_as`.

    Spans are detected on the original input only. Each word is removed with its trailing whitespace, and the rest of
    the text is unchanged; a null text stays null. All rows and columns are preserved, except that an existing
    `count_as` column is overwritten.
    """
    alias_to_name = {f"column_{i}": name for i, name in enumerate(documents.columns)}
    keyed = documents.select(*_keyed_text_columns(), "*").toDF(
        *_TEXT_KEY, "text", *alias_to_name
    )
    replaced_cols = [
        alias for alias, name in alias_to_name.items() if name in ("text", count_as)
    ]
    spans = (
        _find_spans(keyed.drop(*replaced_cols), window, group_suffixes)
        .groupBy(_TEXT_KEY)
        .agg(
            F.array_sort(F.flatten(F.collect_list(F.array("start", "end")))).alias(
                "edges"
            ),
            F.sum(F.col("end") - F.col("start")).alias("n_removed"),
        )
    )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        return pa.array(
            [_remove_spans(text.as_py(), b.as_py()) for text, b in zip(texts, bounds)],
            pa.binary(),
        )

    # Only send affected texts to Python. Marking the UDF nondeterministic stops downstream filters from rerunning it.
    affected_text = F.when(F.col("edges").isNotNull(), F.col("text").cast("binary"))
    deduplicated_text = remove_spans_udf.asNondeterministic()(
        affected_text, "edges"
    ).cast("string")
    document = F.struct(
        *(F.col(alias).alias(name) for alias, name in alias_to_name.items())
    )
    updated_document = document.withField("text", F.col("text")).withField(
        count_as, F.zeroifnull("n_removed")
    )
    return (
        keyed.join(spans.hint(_HASH_JOIN), _TEXT_KEY, "left")
        .withColumn("text", F.coalesce(deduplicated_text, "text"))
        .select(updated_document.alias("document"))
        .select("document.*")
    )


def _keyed_text_columns() -> list[Column]:
    text = F.col("text").cast("string")
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    ]


def _find_spans(keyed: DataFrame, window: int, group_suffixes: int) -> DataFrame:
    """Find repeated spans in a DataFrame with the `_keyed_text_columns`, using a plan that shuffles it by text key.

    Spark reuses identical exchanges within a plan. This plan references every column to prevent column pruning, so
    joining the spans back to the same rows reuses the exchange instead of shuffling the texts again.
    """
    candidates = _find_candidate_suffixes(
        keyed.select(*_TEXT_KEY, "text").dropna(), window, group_suffixes
    )
    candidate_text = F.when(F.col("suffixes").isNotNull(), F.col("text")).alias("text")
    retained_cols = [
        F.isnull(name).alias(name) for name in keyed.drop(*_TEXT_KEY, "text").columns
    ]
    salt = F.pmod(F.xxhash64(*_TEXT_KEY, "first"), "parts")
    matches = (
        keyed.join(candidates.hint(_HASH_JOIN), _TEXT_KEY, "left")
        .select(*_TEXT_KEY, candidate_text, "suffixes", *retained_cols)
        .mapInArrow(partial(_extract_fragments, window), _FRAGMENTS_SCHEMA)
        .withColumn("prefix", F.xxhash64("prefix", salt))
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(partial(_search_groups, window), _MATCHES_SCHEMA)
    )
    is_resolved = F.col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", F.when(is_resolved, F.xxhash64(*_TEXT_KEY))
    )
    is_repeat = is_resolved | (F.min("doc_id").over(digest_window) < F.col("doc_id"))
    return _merge_spans(matches.withColumn("is_repeat", is_repeat).filter("is_repeat"))


def _find_candidate_suffixes(
    texts: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Collect each text's `suffixes` that share a stem with another document, along with their prefix groups."""
    with temporary_scratch(texts.sparkSession) as scratch:
        suffixes = scratch.materialize(
            texts.mapInArrow(partial(_list_suffixes, window), _SUFFIXES_SCHEMA)
        )
        return materialize(
            join_lookups(
                suffixes,
                {"path": _assign_prefixes(suffixes, group_suffixes, scratch)},
                row_id="doc_id",
            )
            .groupBy(_TEXT_KEY)
            .agg(F.collect_set(F.struct("path", "prefix", "parts")).alias("suffixes"))
        )


def _list_suffixes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        anchors = find_anchors(*split_words(batch["text"]), window)
        yield batch.select(_TEXT_KEY).take(anchors.text).append_column(
            "path", pa.array(anchors.path)
        )


def _assign_prefixes(
    suffixes: DataFrame, group_suffixes: int, scratch: Scratch
) -> DataFrame:
    """Assign each `path` found in multiple documents its shortest `prefix` whose group is within the size limit.

    Falls back to the full path if no prefix qualifies. `parts` is the number of salt buckets for the group.
    """
    shared_paths = scratch.materialize(
        suffixes.groupBy("path")
        .agg(
            F.count("*").alias("suffixes"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    (suffix_count,) = shared_paths.agg(F.zeroifnull(F.sum("suffixes"))).first()
    shuffle_partitions = int(
        suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    size_limit = min(
        group_suffixes, max(MIN_GROUP_SUFFIXES, suffix_count // shuffle_partitions)
    )

    # A leading 1 bit distinguishes prefixes of different lengths and makes shorter prefixes sort first.
    prefix_lengths = range(8, 8 * PATH_WORDS + 1, 8)
    prefixes = F.array(
        *(
            F.shiftrightunsigned("path", 64 - bits) + (1 << bits)
            for bits in prefix_lengths
        )
    )
    candidates = shared_paths.select(
        "path", "suffixes", F.explode(prefixes).alias("prefix")
    )
    oversized_groups = scratch.materialize(
        candidates.groupBy("prefix")
        .agg((F.sum("suffixes") > size_limit).alias("is_crowded"))
        .filter("is_crowded")
    )
    shortest = F.min(F.when(F.col("is_crowded").isNull(), F.col("prefix")))
    return scratch.materialize(
        join_lookups(candidates, {"prefix": oversized_groups}, "left", row_id="path")
        .groupBy("path")
        .agg(
            F.coalesce(shortest, "path").alias("prefix"),
            F.ceil(F.max("suffixes") / size_limit).alias("parts"),
        )
    )


def _extract_fragments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each candidate suffix, extract the text fragment that covers all of its windows."""
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        words, offsets = split_words(batch["text"])
        anchors = find_anchors(words, offsets, window)
        candidates = batch["suffixes"].flatten()
        candidate_indices = (
            pc.index_in(anchors.path, candidates.field("path")).fill_null(-1).to_numpy()
        )
        matched_rows = np.flatnonzero(candidate_indices >= 0)
        for start in range(0, len(matched_rows), _FRAGMENT_BATCH_SIZE):
            rows = matched_rows[start : start + _FRAGMENT_BATCH_SIZE]
            text_indices = anchors.text[rows]
            fragment_starts = anchors.first[rows]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "text_hash": batch["text_hash"].take(text_indices),
                    "first": fragment_starts - offsets[text_indices],
                    "lead": anchors.place[rows] - fragment_starts,
                    "prefix": candidates.field("prefix").take(candidate_indices[rows]),
                    "parts": candidates.field("parts").take(candidate_indices[rows]),
                    "text": join_words(
                        words, fragment_starts, anchors.windows[rows] + window - 1
                    ),
                }
            )


def _search_groups(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in each group of fragments.

    For salted groups, also yield each part's first occurrences with a 128-bit `digest` for comparison across parts.
    """
    for batch in rebatch_by_key(batches, "prefix"):
        words, offsets = split_words(batch["text"])
        is_repeated = flag_repeated_windows(
            words, offsets, batch["lead"].to_numpy(), batch["doc_id"].to_numpy(), window
        )
        window_counts = np.diff(offsets) - window + 1
        rows = np.repeat(np.arange(len(batch)), window_counts)
        positions = concat_ranges(offsets[:-1], window_counts)
        starts = positions - offsets[rows] + batch["first"].to_numpy()[rows]

        run_starts, lengths = find_runs(2 * rows + is_repeated)
        run_starts, lengths = (
            run_starts[is_repeated[run_starts]],
            lengths[is_repeated[run_starts]],
        )
        yield _build_match_batch(
            batch,
            rows[run_starts],
            starts[run_starts],
            lengths + window - 1,
            [None] * len(run_starts),
        )

        unresolved = np.flatnonzero(
            ~is_repeated & (batch["parts"].to_numpy() > 1)[rows]
        )
        if unresolved.size:
            joined, bounds = " ".join(
                batch["text"].to_pylist()
            ).encode(), lengths_to_offsets(byte_lengths(words) + 1)
            spans = zip(
                bounds[positions[unresolved]].tolist(),
                bounds[positions[unresolved] + window].tolist(),
            )
            digests = [xxh3_128_digest(joined[start : end - 1]) for start, end in spans]
            yield _build_match_batch(
                batch, rows[unresolved], starts[unresolved], window, digests
            )


def _build_match_batch(
    fragments: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    digests: list,
) -> pa.RecordBatch:
    key_cols = {name: fragments[name].take(rows) for name in ("doc_id", "text_hash")}
    span_cols = {
        "start": starts,
        "end": starts + lengths,
        "digest": pa.array(digests, pa.binary()),
    }
    return pa.record_batch(key_cols | span_cols)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    span_window = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            F.when(
                F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
            ),
        )
        .withColumn("start", F.max("opening").over(span_window))
        .groupBy("doc_id", "text_hash", "start")
        .agg(F.max("end").alias("end"))
    )


def _remove_spans(text: bytes | None, bounds: list[int] | None) -> bytes | None:
    """Remove spans from `text`, given `bounds` as alternating start and end word offsets."""
    if text is None:
        return None
    byte_offsets = [
        0,
        *np.append(find_word_starts(text), len(text))[bounds].tolist(),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
