"""Profile every column of a table in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.reports.estimates import DISTINCT_SKETCH_BITS


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts, maximum string length and approximate distinct count per column."""

    def build_column_profile(name: str, sql_type: str) -> Column:
        column = F.col(name)
        # Hash first so the HLL sketch accepts any type and counts empty strings, which it would otherwise ignore.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), DISTINCT_SKETCH_BITS
        )
        max_length = (
            F.max(F.length(column)) if sql_type == "string" else F.lit(None).cast("int")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            max_length.alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    profiles = F.array(
        *(build_column_profile(name, sql_type) for name, sql_type in df.dtypes)
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))
