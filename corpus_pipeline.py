"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve their input columns. Every stage's output is written to Parquet and read back, so losing an executor
requires recomputing at most one stage.
"""

import argparse
import uuid
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm import curriculum, jobs, language, packing, repeats, simhash
from bankmart.session import build_session
from bankmart.sources.files import literal_path
from bankmart.sources.scratch import scratch_path, scratch_scope, temporary_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop texts that are ambiguous or contain no letters."""
    return language.drop_ambiguous_documents(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest ID per near-duplicate cluster and all documents with null IDs."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update `n_chars` and drop documents that lose all their words."""
    removed_count_col = f"removed_{uuid.uuid4().hex}"
    return (
        repeats.remove_repeats(docs, jobs.REPEAT_WORDS, count_as=removed_count_col)
        .filter((F.col(removed_count_col) == 0) | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(F.col(removed_count_col) > 0, F.length("text")).otherwise(
                F.col("n_chars")
            ),
        )
        .drop(removed_count_col)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times and sort the result in curriculum order."""
    plan = curriculum.plan_curriculum(
        docs, curriculum.assign_schedules_round_robin(docs, jobs.SCHEDULE_CYCLE)
    )
    return curriculum.arrange_documents(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each row, then pack the pieces and their token `ids` into sequences in storage order."""
    storage_order = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()
    )
    ordered_df = docs.select("doc_id", "text", storage_order.alias("order"))
    pieces_df = packing.chunk_documents(
        ordered_df, jobs.load_sequence_encoder(), jobs.SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces_df, jobs.SEQUENCE_TOKENS, order_by=["order", "piece"]
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Output is written to `output_dir`, which must not exist yet, or to scratch space by default. Once a stage's
    output is written, its temporary tables and the previous stage's output are deleted.
    """
    output_dir = output_dir or scratch_path(spark, "pieces")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = jobs.read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for stage in intermediate_stages:
            with cleanup_stack.pop_all():
                scratch_dir = cleanup_stack.enter_context(temporary_scratch(spark))
                with scratch_scope(spark):
                    docs = scratch_dir.materialize(stage(spark, docs, sf_dir))
        with scratch_scope(spark):
            final_stage(spark, docs, sf_dir).write.parquet(output_dir)
    return spark.read.parquet(literal_path(output_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turns raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    pieces_df = run(build_session(), args.data_dir, args.output_dir)
    num_sequences, num_tokens = pieces_df.agg(
        F.count_if(F.col("offset") == 0), F.zeroifnull(F.sum("length"))
    ).first()
    print(f"{num_tokens} tokens in {num_sequences} sequences")


if __name__ == "__main__":
    main()
