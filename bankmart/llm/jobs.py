"""Jobs that run the corpus operators with production settings.

Each job takes a directory containing the `documents`, `embeddings` and `pages` tables, and reports on a full table.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm import (
    curriculum,
    language,
    packing,
    pivot_index,
    prefix_forest,
    pseudo_likelihood,
    repeats,
    simhash,
    token_files,
    warc,
)
from bankmart.llm.tokenization import Encoder
from bankmart.llm.words import extract_words
from bankmart.operators.frames import null_safe_join
from bankmart.sources.files import literal_path
from bankmart.sources.scratch import materialize, scratch_path

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_WORDS = 50
SEQUENCE_TOKENS = 4096

# Weights at the start and end of training. They average 5, 2 and 1, and the mix shifts toward high-weight sources.
SCHEDULE_CYCLE = ((4, 6), (2.5, 1.5), (1.5, 0.5))


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{input_dir}/{name}.parquet"))


def load_sequence_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the tokenizer for packed sequences. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
    )


def load_stream_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the tokenizer for token files. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=2,
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, input_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = language.fit_language_model(documents.filter("NOT held_out"))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "is_ambiguous"
    )


def approximate_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_table(spark, input_dir, "embeddings")
    return prefix_forest.nearest_by_cosine(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def highest_inner_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the exact top 10 integer inner products for each quantized vector whose id is divisible by 100."""
    vectors = pivot_index.quantize(
        read_table(spark, input_dir, "embeddings"), scale=1024
    )
    return pivot_index.top_inner_products(
        pivot_index.build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def document_likelihoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's pseudo-log-likelihood and pseudo-perplexity under a model fitted on the full corpus."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return pseudo_likelihood.score_documents(
        documents, pseudo_likelihood.fit_masked_model(documents)
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, input_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's location and token id checksum."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    chunks = packing.chunk_documents(
        documents, load_sequence_encoder(tokenizer_dir), SEQUENCE_TOKENS
    )
    checksums = chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack_pieces(checksums, SEQUENCE_TOKENS)


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read back each page's record."""
    output_dir = output_dir or scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, input_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    records = warc.resolve_revisits(warc.read_records(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files, then read back each document's global offset, token count and checksum."""
    output_dir = output_dir or scratch_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, input_dir, "documents"),
        output_dir,
        load_stream_encoder(tokenizer_dir),
    )
    checksums = (
        token_files.read_documents(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return token_files.with_global_offsets(checksums, output_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def removed_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove spans that repeat an earlier document, and return word counts and a digest of the remaining words."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return (
        repeats.remove_repeats(documents, REPEAT_WORDS)
        .withColumn("kept", extract_words("text"))
        .select(
            "doc_id",
            (F.size("kept") + F.col("n_removed")).alias("n_words"),
            "n_removed",
            F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
        )
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan the curriculum and return each document's sampled word count and first training position."""
    documents = read_table(spark, input_dir, "documents")
    plan = materialize(
        curriculum.plan_curriculum(
            documents,
            curriculum.assign_schedules_round_robin(documents, SCHEDULE_CYCLE),
        )
    )
    join_keys = ["doc_id", "source", "size"]
    sampling_stats = (
        curriculum.compute_training_order(plan)
        .groupBy(join_keys)
        .agg(F.sum("size").alias("taken"), F.min("start").alias("first_start"))
    )
    return null_safe_join(plan, sampling_stats, join_keys, "left").select(
        F.explode(F.array_repeat("doc_id", F.col("rows").cast("int"))).alias("doc_id"),
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        F.get("positions", 0).alias("first_position"),
        "first_start",
    )
