"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
import re
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi tu ne ra so ki ta mo",
    "bb": "sch un ge ver ach ei ber ung st lich",
    "cc": "eau oi ré que ou è ment ier ç an",
    "dd": "ко ли на ст ро ви да по ен ть",
    "ee": "ya zu xi wo qu yo zi wa xu ye",
    "ff": "θα λο μι πε ρα σο κι τα νε δυ",
    "gg": "th ing er he ed wh sh ly ble nd",
}

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "document content place row n part block key path prefix edges text_hash size words rows origin position "
    "positions target node fingerprint component_id digest payload record_id passages number _salt _slice a.b"
).split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(("text", *extra_columns), pa.string())
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: pa.DataType = pa.float32()
) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    records = [
        {"vec_id": vec_id, "embedding": None if vector is None else list(vector)}
        for vec_id, vector in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def count_text_scans(df: DataFrame) -> int:
    """Execute the query and count Parquet scans of `text` in its final plan. A reused exchange counts once."""
    df.collect()
    final_plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    return len(re.findall(r"FileScan parquet \[[^\]]*\btext#", final_plan))


def sample_rows(export_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{table}.parquet").to_pylist()


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{export_dir}/{table}.parquet'"
        )
    return connection


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
