"""Pack tokenized documents into training sequences without unnecessary splitting (Ding et al., 2024).

A sequence can hold at most two chunks longer than a third of its capacity. These large chunks are paired first,
matching the longest with the longest one that still fits, which minimizes the number left unpaired. The remaining
small chunks are then placed using best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.arrays import split_bytes
from bankmart.llm.tokenization import ID_TYPE, Encoder
from bankmart.operators.ordered import with_running_totals
from bankmart.sources.scratch import materialize


def chunk_documents(
    documents: DataFrame, encoder: Encoder, capacity: int = 4096
) -> DataFrame:
    """Tokenize each `text` in full, splitting it into chunks only if it exceeds `capacity` tokens.

    Each chunk has a zero-based index `piece`, a `start` offset in the document, a `length`, and token `ids` as
    little-endian uint32. These replace `text` and any existing columns with the same names. A null or empty text
    yields one chunk containing the end token. Every row is a separate document, regardless of its other columns.
    """
    broadcast_encoder = encoder.broadcast(documents.sparkSession)

    @F.arrow_udf("binary")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        return split_bytes(*broadcast_encoder.value.encode(texts))

    chunk_index = F.col("piece")
    chunk_bytes = capacity * ID_TYPE.itemsize
    return (
        documents.withColumn("ids", tokenize_udf(F.col("text").cast("string")))
        .drop("text")
        .withColumn(
            "piece",
            F.explode(
                F.sequence(F.lit(0), ((F.length("ids") - 1) / chunk_bytes).cast("int"))
            ),
        )
        .withColumn(
            "ids", F.substring("ids", chunk_index * chunk_bytes + 1, chunk_bytes)
        )
        .withColumn("start", chunk_index.cast("bigint") * capacity)
        .withColumn("length", (F.length("ids") / ID_TYPE.itemsize).cast("bigint"))
    )


def pack_pieces(
    chunks: DataFrame,
    capacity: int = 4096,
    order_by: Sequence[Column | str] = (),
    shard_rows: int = 65_536,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, overwriting columns with these names.

    Chunks are sorted and split into equal shards of at most `shard_rows` rows. Each shard is packed independently
    using only the lengths, and wastes less than one sequence at its boundary. Sequence ids increase across shards,
    which preserves a curriculum given in `order_by`. By default, chunks are sorted by a hash of `doc_id` and `piece`.

    Duplicate rows are all packed, and ties in length are broken by the sort order. Both output columns are null if
    `length` is null or outside [0, `capacity`].
    """
    sort_key = F.struct(*order_by) if order_by else F.xxhash64("doc_id", "piece")
    materialized = materialize(
        chunks.select(
            F.struct("*").alias("content"),
            F.col("length").cast("bigint"),
            sort_key.alias("place"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    valid = materialized.filter(F.col("length").between(0, capacity)).select(
        "row", "length", "place", F.lit(1).alias("n")
    )
    rows_per_shard = F.ceil(F.col("n_total") / F.ceil(F.col("n_total") / shard_rows))
    ranked = with_running_totals(valid, [], ["place", "length", "row"], "n").select(
        "row",
        "length",
        F.col("n_before").alias("rank"),
        F.floor(F.col("n_before") / rows_per_shard).alias("shard"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        seq_ids, offsets = pack_lengths(shard["length"].to_numpy(), capacity)
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": shard["rank"][0].as_py() + seq_ids,
                "offset": offsets,
            }
        )

    assignments = ranked.groupBy("shard").applyInArrow(
        pack_shard, "row bigint, sequence_id bigint, offset bigint"
    )
    content = (
        F.col("content")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        materialized.join(assignments, "row", "left")
        .select(content.alias("content"))
        .select("content.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token `ids`, and list its chunks' `doc_ids` and `offsets` for attention masking."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one shard and return each chunk's zero-based sequence id and offset."""
    seq_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    chunks = sorted(zip(lengths.tolist(), range(len(lengths))))
    first_large = bisect_left(chunks, (capacity // 3 + 1,))
    small_chunks = chunks[:first_large]
    large_chunks = chunks[first_large:]

    bins = []
    while large_chunks:
        used, chunk_index = large_chunks.pop()
        seq_ids[chunk_index] = len(bins)
        if n_candidates := bisect_right(large_chunks, (capacity - used, len(lengths))):
            length, paired_index = large_chunks.pop(n_candidates - 1)
            seq_ids[paired_index], offsets[paired_index] = len(bins), used
            used += length
        bins.append((capacity - used, len(bins)))

    bins.sort()
    for length, chunk_index in reversed(small_chunks):
        best_fit = bisect_left(bins, (length,))
        remaining, seq_id = (
            bins.pop(best_fit) if best_fit < len(bins) else (capacity, len(bins))
        )
        seq_ids[chunk_index], offsets[chunk_index] = seq_id, capacity - remaining
        insort(bins, (remaining - length, seq_id))
    return seq_ids, offsets
