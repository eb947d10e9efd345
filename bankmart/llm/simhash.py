"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and exact vantage-point tree search.

Identical fingerprints are deduplicated first. The upper tree levels, built from a bounded sample, partition the
distinct fingerprints into overlapping shards. Each shard builds its own subtree and returns a spanning forest of its
near-duplicate pairs, and the forests are merged into connected components. Sampling only affects performance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bankmart.functions.draws import DeterministicRandom
from bankmart.llm.arrays import concat_ranges
from bankmart.llm.vantage_trees import VantageTrees, plan_bit_masks, find_spanning_edges
from bankmart.operators.graph import connected_components
from bankmart.operators.lookup import join_lookups
from bankmart.sources.scratch import materialize

SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 1 << 20

_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of a text as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42). Shingles are space-joined
    word n-grams with ASCII letters lowercased, and every occurrence counts. A text with fewer than `shingle_words`
    words is a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("string").cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return each row's `doc_id`, the `fingerprint` of its `text`, and `component_id`, the smallest id in its group.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; the search is exact. Null and
    empty texts are matched like any others. Rows with a null id are dropped, rows with the same id belong to the
    same group, and other columns are ignored.
    """
    fingerprints = materialize(
        documents.filter("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("bigint"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    return group_fingerprints(fingerprints, max_distance, shard_rows)


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, shard_rows: int = 8192
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame with non-null `doc_id` and `fingerprint` columns."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    trees = _build_shard_trees(distinct_df, max_distance, shard_rows)
    # Materialize the edges so that the downstream merge tasks don't each need a second Python worker.
    edges = materialize(
        distinct_df.mapInArrow(
            partial(_assign_shards, trees),
            "fingerprint bigint, node bigint, leaf bigint, cell bigint",
        )
        .groupBy("leaf", "cell")
        .applyInArrow(
            lambda shard: _link_shard(trees, max_distance, shard),
            "node bigint, parent bigint",
        )
    )
    components = materialize(
        distinct_df.join(connected_components(edges), "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        )
    )
    return join_lookups(df, {"fingerprint": components}, row_id="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest `doc_id`, with its columns unchanged.

    Rows with a null id belong to no group and are all kept.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_docs = documents.join(
        groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi"
    )
    return documents.filter("doc_id IS NULL").unionByName(
        canonical_docs.dropDuplicates(["doc_id"])
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(42))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += batch.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _build_shard_trees(
    distinct_df: DataFrame, max_distance: int, shard_rows: int
) -> VantageTrees:
    """Build trees with about `shard_rows` fingerprints per leaf, or more if the sample size is capped."""
    rate = min(SAMPLE_PER_SHARD / shard_rows, MAX_SAMPLE / max(1, distinct_df.count()))
    sample = distinct_df.filter(
        DeterministicRandom(F.col("fingerprint"), 0).chance("vantage", rate)
    ).select("fingerprint")
    points = np.sort(
        sample.limit(2 * MAX_SAMPLE).toArrow()["fingerprint"].to_numpy()
    ).view(np.uint64)
    return VantageTrees.grow(points, *plan_bit_masks(max_distance), SAMPLE_PER_SHARD)


def _assign_shards(
    trees: VantageTrees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each fingerprint to every leaf it belongs to.

    No vantage point can split a dense cluster of near-duplicates. Such a leaf is hash-partitioned into blocks
    instead, with one `cell` per pair of blocks, so that every pair is still compared in a task of bounded size.
    """
    blocks_per_leaf = np.maximum(
        1, np.ceil(trees.nodes["size"] / (2 * SAMPLE_PER_SHARD))
    ).astype(np.int64)
    for batch in batches:
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        rows, leaves = trees.route(points)
        blocks = blocks_per_leaf[leaves]
        hashes = (points[rows] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(
            np.int64
        )
        own_block = np.repeat(hashes * blocks >> 32, blocks)
        other_block = concat_ranges(np.zeros_like(blocks), blocks)
        cells = np.minimum(own_block, other_block) << 32 | np.maximum(
            own_block, other_block
        )
        replicas = batch.take(np.repeat(rows, blocks))
        yield replicas.append_column(
            "leaf", pa.array(np.repeat(leaves, blocks))
        ).append_column("cell", pa.array(cells))


def _link_shard(trees: VantageTrees, max_distance: int, shard: pa.Table) -> pa.Table:
    mask = int(trees.nodes["mask"][shard["leaf"][0].as_py()])
    edges = find_spanning_edges(
        shard["fingerprint"].to_numpy().view(np.uint64),
        mask,
        trees.overlap,
        max_distance,
    )
    return pa.table(list(shard["node"].to_numpy()[edges]), ["node", "parent"])
