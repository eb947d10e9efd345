"""Store a corpus as one stream of token ids in `doc_id` order, in compressed files that support random access.

A corpus folder contains the token files under `tokens` and a Parquet table of each file's stream offset under
`manifest`. A token file contains whole documents and has the following little-endian layout:

    header      "PFOR", then the file's rank in the stream, document count and token count (i64 each)
    documents   per document: doc_id (i64), doc_id null flag (u8), token count (u32)
    ids         all token ids, encoded with `pfor`
    trailer     "PFOR"
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm import pfor
from bankmart.llm.arrays import (
    MEGABYTE,
    limit_batch_bytes,
    lengths_to_offsets,
    split_bytes,
)
from bankmart.llm.binary_files import read_files, write_chunks
from bankmart.llm.tokenization import Encoder
from bankmart.operators.ordered import with_running_totals
from bankmart.sources.files import literal_path
from bankmart.sources.scratch import materialize

MAGIC = b"PFOR"

_HEADER = np.dtype(
    [("magic", "S4"), ("rank", "<i8"), ("documents", "<i8"), ("tokens", "<i8")]
)
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])


def write_tokens(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    percentile: float = 90,
    max_text_bytes: int = 8 * MEGABYTE,
) -> None:
    """Tokenize each `text` without truncation and write the ids to a new corpus folder in ascending `doc_id` order.

    Each file holds either one document or several totaling at most `max_text_bytes` of text. Files are built and
    read in memory.

    A null or empty text produces only the end id. Every row is a document: null ids sort first, and rows with the
    same id are ordered by text. Other columns are ignored, and empty input produces an empty corpus. The manifest
    is written last, so its presence marks the folder as complete.
    """
    sorted_docs = (
        documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    encoder_bc = encoder.broadcast(documents.sparkSession)
    files = sorted_docs.mapInArrow(
        lambda batches: _encode_files(
            encoder_bc.value, percentile, limit_batch_bytes(batches, max_text_bytes)
        ),
        "chunk binary",
    )
    write_chunks(files, f"{folder}/tokens", MAGIC, chunks_per_file=1)

    headers = materialize(
        read_files(documents.sparkSession, f"{folder}/tokens")
        .withColumn("content", F.substring("content", 1, _HEADER.itemsize))
        .mapInArrow(_parse_headers, "file string, rank bigint, tokens bigint")
    )
    manifest = with_running_totals(headers, [], ["rank"], "tokens")
    manifest.selectExpr("file", "tokens_before AS file_start", "tokens").write.parquet(
        f"{folder}/manifest"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `file`, in-file `offset`, `n_tokens` and `ids` (little-endian 32-bit integers)."""
    schema = "doc_id bigint, file string, offset bigint, n_tokens bigint, ids binary"
    return read_files(spark, f"{folder}/tokens").mapInArrow(_decode_documents, schema)


def with_global_offsets(documents: DataFrame, folder: str) -> DataFrame:
    """Replace `file` and `offset` from `read_documents` with `start`, the document's token offset in the stream.

    This is a separate step so that the large `ids` column can be dropped or hashed before the join.
    """
    file_starts = _read_manifest(documents.sparkSession, folder).select(
        "file", "file_start"
    )
    joined = documents.join(file_starts, "file").withColumn(
        "start", file_starts["file_start"] + F.col("offset")
    )
    return joined.drop("file", "offset", file_starts["file_start"])


def read_span(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read tokens in `[start, stop)` as one row of `start` and `ids` per file, decoding only overlapping blocks."""
    overlapping = _read_manifest(spark, folder).filter(
        f"file_start < {stop:d} AND file_start + tokens > {start:d}"
    )
    file_starts = dict(overlapping.select("file", "file_start").collect())

    def decode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, encoded_ids in _open_files(batches):
            span_start = max(start, file_starts[name])
            ids = pfor.decode(
                encoded_ids, span_start - file_starts[name], stop - file_starts[name]
            )
            yield pa.record_batch({"start": [span_start], "ids": [ids.tobytes()]})

    files = read_files(spark, f"{folder}/tokens").filter(
        F.col("file").isin(list(file_starts))
    )
    return files.mapInArrow(decode_spans, "start bigint, ids binary")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/manifest"))


def _encode_files(
    encoder: Encoder, percentile: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_rank = TaskContext.get().partitionId() << 32
    for rank, batch in enumerate(batches, first_rank):
        ids, offsets = encoder.encode(batch["text"])
        documents = np.zeros(len(batch), _DOCUMENT)
        documents["doc_id"], documents["n_tokens"] = batch["doc_id"].fill_null(
            0
        ), np.diff(offsets)
        documents["is_null"] = batch["doc_id"].is_null()
        header = np.array((MAGIC, rank, len(documents), len(ids)), _HEADER).tobytes()
        yield pa.record_batch(
            {
                "chunk": [
                    header + documents.tobytes() + pfor.encode(ids, percentile) + MAGIC
                ]
            }
        )


def _parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = np.frombuffer(b"".join(batch["content"].to_pylist()), _HEADER)
        yield pa.record_batch(
            {"file": batch["file"]}
            | {name: headers[name].copy() for name in ("rank", "tokens")}
        )


def _open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray, memoryview]]:
    """Yield each file's name, document table and encoded token ids."""
    for batch in batches:
        for name, content in zip(batch["file"].to_pylist(), batch["content"]):
            content = content.as_py()
            if not (content.startswith(MAGIC) and content.endswith(MAGIC)):
                raise ValueError(f"{name} is not a whole token file")
            (header,) = np.frombuffer(content, _HEADER, 1)
            documents = np.frombuffer(
                content, _DOCUMENT, header["documents"], _HEADER.itemsize
            )
            yield name, documents, memoryview(content)[
                _HEADER.itemsize + documents.nbytes : -len(MAGIC)
            ]


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, documents, encoded_ids in _open_files(batches):
        offsets = lengths_to_offsets(documents["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["is_null"].copy()
                ),
                "file": pa.repeat(name, len(documents)),
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": split_bytes(pfor.decode(encoded_ids), offsets),
            }
        )
