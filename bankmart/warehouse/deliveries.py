"""Cast delivered lines to staging types and validate deliveries.

An entire delivery is rejected if it contains a null key, a duplicate key or an invalid number. Deliveries
are validated independently, so a whole feed is checked in one pass.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.parsing import parse_number, nullify_missing_values
from bankmart.operators.keyed import dedupe_by_key
from bankmart.schemas import Table
from bankmart.sources.archive import deduplicate_lines


def cast_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Cast the delivered columns to their staging types, converting null tokens to null.

    Adds `invalid_columns`, a comma-separated list of the numeric columns that failed to parse, or null for
    a valid line. Columns that are already typed or are not in the table schema pass through unchanged.
    """
    text_columns = [
        name
        for name, sql_type in lines.dtypes
        if name in table.columns and sql_type == "string"
    ]
    temp_names = {
        name: f"_{name}_number"
        for name in text_columns
        if table.columns[name] != "string"
    }
    parse_errors = [
        F.when(F.col(name).isNotNull() & F.col(temp).isNull(), name)
        for name, temp in temp_names.items()
    ]
    return (
        lines.withColumns({name: nullify_missing_values(name) for name in text_columns})
        .withColumns(
            {
                temp: parse_number(F.col(name), table.columns[name])
                for name, temp in temp_names.items()
            }
        )
        .withColumn(
            "invalid_columns", F.nullif(F.concat_ws(",", *parse_errors), F.lit(""))
        )
        .withColumns({name: F.col(temp) for name, temp in temp_names.items()})
        .drop(*temp_names.values())
    )


def validate_deliveries(
    typed_lines: DataFrame, key: str, error_flags: Iterable[str] = ()
) -> DataFrame:
    """Return `rows_read`, error counts and `accepted` (true if there are no errors) for each `delivery_no`.

    The error counts are `null_keys`, `repeated_keys`, `invalid_numbers` and one per column in `error_flags`.
    """
    line_errors = {"invalid_numbers": F.col("invalid_columns").isNotNull()}
    line_errors |= {name: F.col(name) for name in error_flags}
    key_counts = typed_lines.groupBy("delivery_no", key).agg(
        F.count("*").alias("lines"),
        *(F.count_if(condition).alias(name) for name, condition in line_errors.items()),
    )
    delivery_counts = key_counts.groupBy("delivery_no").agg(
        F.sum("lines").alias("rows_read"),
        F.sum(F.when(F.col(key).isNull(), F.col("lines")).otherwise(0)).alias(
            "null_keys"
        ),
        F.count_if(F.col(key).isNotNull() & (F.col("lines") > 1)).alias(
            "repeated_keys"
        ),
        *(F.sum(name).alias(name) for name in line_errors),
    )
    return delivery_counts.withColumn(
        "accepted", F.greatest("null_keys", "repeated_keys", *line_errors) == 0
    )


class ArchivedFeed:
    """A read-only view of the staging changes that a feed's archived deliveries would produce."""

    def __init__(self, archive: DataFrame, table: Table):
        self.table = table
        # There is only one result per delivered file, so collect them and filter out rejected deliveries in the scan.
        results = validate_deliveries(
            cast_lines(deduplicate_lines(archive), table), table.key
        ).toArrow()
        rejected_deliveries = [
            result["delivery_no"]
            for result in results.to_pylist()
            if not result["accepted"]
        ]
        self.verdicts = archive.sparkSession.createDataFrame(results)
        self._accepted = archive.filter(~F.col("delivery_no").isin(rejected_deliveries))

    def accepted_lines(self) -> DataFrame:
        """Return the typed lines of accepted deliveries, at most one per key and `delivery_no`."""
        return self._typed(deduplicate_lines(self._accepted))

    def latest_rows(self) -> DataFrame:
        """Return the latest staging row for each key across accepted deliveries."""
        return dedupe_by_key(
            self._typed(self._accepted), self.table.key, ["delivery_no"]
        ).drop("delivery_no")

    def delivered_keys(self) -> DataFrame:
        """Return the keys in accepted deliveries. May contain duplicates."""
        return self._accepted.select(self.table.key)

    def _typed(self, lines: DataFrame) -> DataFrame:
        return cast_lines(lines, self.table).select(*self.table.columns, "delivery_no")
