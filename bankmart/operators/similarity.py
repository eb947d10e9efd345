"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

Strings are compared only if they share a signature, and any two strings within two edits are guaranteed to
share one. Short strings use their deletion neighbourhood (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). It grows quadratically with length, so long strings use segments instead (based on
Li et al., "Pass-Join", 2011).
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
SHORT_TEXT_LENGTH = 32
SEGMENTS = 5

# Length changes that two edits can cause in two segments without shortening the string. Adjacent segments
# form one gap, so only their total matters. That case also covers two edits within one segment.
_GROWTH_IF_ADJACENT = ((0, 0), (1, 0), (2, 0))
_GROWTH_IF_APART = ((0, 0), (1, 0), (0, 1), (1, 1), (1, -1))


def find_similar_pairs(df: DataFrame) -> DataFrame:
    """Find pairs of strings in the same block with an edit distance of at most two, measured in code points.

    The input needs `id`, `block` and `text`, with `text` unique per block, and is read several times. Returns
    `block`, `text`, `other_text` and `distance`.
    """
    length = F.length("text")
    # A short string expands to a hundred or more signatures, so input file size is a poor estimate of the work.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short_sigs_df = _deletion_signatures(
        df.filter(length <= SHORT_TEXT_LENGTH + MAX_EDITS).repartition(
            num_partitions, "id"
        )
    )
    long_texts_df = df.filter(length > SHORT_TEXT_LENGTH)
    patterns = [
        (first, second, *growth)
        for first, second in combinations(range(SEGMENTS), 2)
        for growth in (_GROWTH_IF_ADJACENT if second == first + 1 else _GROWTH_IF_APART)
    ]
    base_patterns = [pattern for pattern in patterns if pattern[2:] == (0, 0)]
    candidates_df = _join_on_signature(short_sigs_df, short_sigs_df).union(
        _join_on_signature(
            _segment_signatures(long_texts_df, patterns),
            _segment_signatures(long_texts_df, base_patterns),
        )
    )
    other_df = df.select(
        F.col("id").alias("other_id"), F.col("text").alias("other_text")
    )
    return (
        candidates_df.distinct()
        .join(df, "id")
        .join(other_df, "other_id")
        .select(
            "block",
            "text",
            "other_text",
            F.levenshtein("text", "other_text", MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
    )


def _join_on_signature(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark estimates size from the source strings and would broadcast too many signatures.
    return (
        left_df.join(
            right_df.withColumnRenamed("id", "other_id").hint("merge"), "signature"
        )
        .filter(F.col("id") != F.col("other_id"))
        .select(
            F.least("id", "other_id").alias("id"),
            F.greatest("id", "other_id").alias("other_id"),
        )
    )


def _deletion_signatures(df: DataFrame) -> DataFrame:
    """Hash every variant with up to two characters deleted. Deleting past the end of the string is a no-op."""
    variants_df = df.withColumn("start", F.lit(1))
    pos = F.col("place")
    # Deleting any character in a run of identical characters gives the same string, so only the first is tried.
    is_run_start = (pos == F.col("start")) | (
        F.substring("text", pos, 1) != F.substring("text", pos - 1, 1)
    )
    for _ in range(MAX_EDITS):
        variants_df = (
            variants_df.withColumn(
                "place", F.explode(F.sequence("start", F.length("text") + 1))
            )
            .filter(is_run_start)
            .withColumns({"text": F.overlay("text", F.lit(""), pos, 1), "start": pos})
        )
    return variants_df.select("id", F.xxhash64("block", "text").alias("signature"))


def _segment_signatures(
    df: DataFrame, patterns: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Hash each string with two of its segments excluded, once per edit pattern.

    A pattern gives the two segment indices and the assumed length change of each. Segment boundaries use
    the length before those changes, so the hash matches a signature of the original, shorter string.
    """
    structs_sql = ", ".join(f"struct{pattern}" for pattern in patterns)
    exploded_df = df.selectExpr(
        "*",
        f"inline(array({structs_sql})) AS (first, second, first_growth, second_growth)",
    )
    first = F.col("first")
    second = F.col("second")
    text = F.col("text")
    length = F.length(text) - F.col("first_growth") - F.col("second_growth")

    def offset(segment: Column) -> Column:
        return F.floor(segment * length / SEGMENTS).cast("int")

    prefix = F.left(text, offset(first))
    middle = F.substr(
        text,
        offset(first + 1) + F.col("first_growth") + 1,
        offset(second) - offset(first + 1),
    )
    suffix = F.right(text, length - offset(second + 1))
    return exploded_df.select(
        "id",
        F.xxhash64("block", length, first, second, prefix, middle, suffix).alias(
            "signature"
        ),
    )
