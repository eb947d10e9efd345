"""Read and write arbitrary binary files with Spark's built-in data sources.

This works on any file system that Spark supports, and a failed or duplicated task attempt still results in exactly
one committed file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.sources.files import literal_path


def write_chunks(
    chunks: DataFrame, output_dir: str, terminator: bytes, chunks_per_file: int = 0
) -> None:
    """Write each partition's concatenated binary `chunk` values to `output_dir`, which must not exist yet.

    Spark's text writer preserves raw bytes, but requires a line separator and always names files `part-*.txt`.
    Every chunk must therefore end with the same ASCII `terminator`, which is stripped and written as the separator.
    """
    body = (
        F.col("chunk")
        .substr(F.lit(1), F.length("chunk") - len(terminator))
        .cast("string")
    )
    writer = chunks.select(body).write.option("maxRecordsPerFile", chunks_per_file)
    writer.text(output_dir, compression="none", lineSep=terminator.decode("ascii"))


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the name (`file`) and `content` of each non-empty file in a directory."""
    files = spark.read.format("binaryFile").load(literal_path(input_dir))
    return files.filter("length > 0").select(
        F.col("_metadata.file_name").alias("file"), "content"
    )
