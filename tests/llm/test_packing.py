import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankmart.llm import jobs
from bankmart.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_lengths,
    pack_pieces,
)
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.llm.test_tokens import checksum, reference_token_ids
from tests.support import row_multiset, collect_tuples


def count_gapless_sequences(placements, capacity: int) -> int:
    """Count sequences, asserting that the (sequence, offset, length) placements are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def reference_chunks(text: str | None, capacity: int) -> list[list[int]]:
    ids = reference_token_ids(text, "word_bpe_49k.json", end_id=1)
    return [ids[start : start + capacity] for start in range(0, len(ids), capacity)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), max_size=40))
def test_pack_lengths_maximizes_large_piece_pairs(lengths):
    sequence_ids, offsets = pack_lengths(np.array(lengths, np.int64), 30)
    count_gapless_sequences(zip(sequence_ids, offsets, lengths), 30)
    large_lengths = sorted(length for length in lengths if length > 10)
    feasible = [
        all(large_lengths[i] + large_lengths[2 * n - 1 - i] <= 30 for i in range(n))
        for n in range(1, len(large_lengths) // 2 + 1)
    ]
    assert len(
        {
            sequence_id
            for sequence_id, length in zip(sequence_ids, lengths)
            if length > 10
        }
    ) == len(large_lengths) - sum(feasible)


def test_pack_lengths_uses_best_fit_for_small_pieces():
    sequence_ids, offsets = pack_lengths(np.array([70, 55, 40, 35, 5, 30, 20]), 100)
    assert list(zip(sequence_ids, offsets)) == [
        (0, 0),
        (1, 0),
        (1, 55),
        (2, 0),
        (1, 95),
        (0, 70),
        (2, 35),
    ]


def test_chunking_packing_and_assembly_preserve_edge_case_rows(spark, distributed):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 31),
        (4, "a " * 32),
        (5, generate_text(0, 3000)),
    ]
    rows += [(6, "twice")] * 2
    input_df = with_clashing_columns(documents(spark, rows)).withColumns(
        {"offset": F.lit("old"), "ids": F.lit("old")}
    )
    packed_df = pack_pieces(
        chunk_documents(input_df, jobs.load_sequence_encoder(), 32), 32, shard_rows=60
    )
    pieces = packed_df.collect()
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )

    def get_token_ids(piece) -> tuple:
        return tuple(
            unpack_token_ids(sequences[piece.sequence_id])[
                piece.offset : piece.offset + piece.length
            ]
        )

    assert row_multiset(
        (piece.doc_id, piece.piece, piece.start, get_token_ids(piece), piece.row)
        for piece in pieces
    ) == row_multiset(
        (doc_id, piece_index, 32 * piece_index, tuple(ids), "extra")
        for doc_id, text in rows
        for piece_index, ids in enumerate(reference_chunks(text, 32))
    )
    count_gapless_sequences(
        ((piece.sequence_id, piece.offset, piece.length) for piece in pieces), 32
    )


def test_pack_pieces_respects_order_by_and_returns_nulls_for_invalid_lengths(
    spark, distributed
):
    lengths = [*np.random.default_rng(0).integers(1, 60, 900).tolist(), None, 101, -1]
    pieces_df = spark.createDataFrame(pa.table({"turn": range(903), "length": lengths}))
    packed_df = pack_pieces(pieces_df, 100, order_by=["turn"], shard_rows=300)
    placements = [
        row[1:]
        for row in sorted(
            collect_tuples(packed_df.select("turn", "sequence_id", "offset", "length"))
        )
    ]
    assert [row[:2] for row in placements[900:]] == [(None, None)] * 3
    assert max(placements[:300]) < min(placements[300:600]) and max(
        placements[300:600]
    ) < min(placements[600:900])
    assert (
        count_gapless_sequences(placements[:900], 100)
        <= 1.02 * sum(lengths[:900]) / 100
    )


def test_packed_pieces_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(jobs.packed_pieces(spark, str(tmp_path))) == []


def test_packing_is_lossless_and_near_optimal_on_sample_data(spark, sample_export):
    expected = [
        (row["doc_id"], piece_index, 4096 * piece_index, len(ids), checksum(ids))
        for row in sample_rows(sample_export, "documents")
        for piece_index, ids in enumerate(reference_chunks(row["text"], 4096))
    ]
    actual = collect_tuples(jobs.packed_pieces(spark, sample_export))
    assert row_multiset(row[:5] for row in actual) == row_multiset(expected)
    min_sequences = math.ceil(sum(row[3] for row in actual) / 4096)
    assert (
        count_gapless_sequences(((*row[5:], row[3]) for row in actual), 4096)
        <= min_sequences + 1
    )
