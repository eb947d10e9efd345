"""SQL views over the warehouse, and the dashboard datasets that analysts maintain as SQL files."""

import re
from collections.abc import Iterable, Mapping
from functools import partial
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.bank import Bank
from bankmart.operators.frames import union_all
from bankmart.schemas import ALL_TABLES, FACT, Table
from bankmart.session import run_concurrently
from bankmart.sources.scratch import materialize
from bankmart.sources.store import TableStore

# Column names that datasets use for counts and monetary amounts.
COUNT_COLUMNS = ("tx_volume", "tx_freq", "customer_count", "tx_count", "failed_count")
VALUE_COLUMNS = ("tx_value", "amount")


def register_views(bank: Bank) -> None:
    """Register the staging and warehouse tables as temporary views."""
    for table in ALL_TABLES:
        bank.read(table).createOrReplaceTempView(table.name)


def dataset_statements() -> dict[str, str]:
    """Return each dataset's Spark SQL by name. To add a dataset, add a SQL file to `datasets/`."""
    files = sorted(
        resources.files(__package__).joinpath("datasets").iterdir(),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def refresh_datasets(bank: Bank, store: TableStore) -> dict[str, DataFrame]:
    """Run each dataset's SQL, overwrite its stored result and return the results read back from storage."""
    register_views(bank)
    statements = dataset_statements()
    fact_df = bank.read(FACT)
    if not bank.holds(FACT):
        # Materialize once so that each statement does not re-parse the transactions and re-join their labels.
        materialize(
            fact_df.select(find_referenced_columns(FACT, statements.values()))
        ).createOrReplaceTempView(FACT.name)
    try:
        results = {
            name: bank.spark.sql(statement) for name, statement in statements.items()
        }
    finally:
        fact_df.createOrReplaceTempView(FACT.name)

    write_tasks = (
        partial(store.replace, Table(name, dict(df.dtypes)), df)
        for name, df in results.items()
    )
    return dict(zip(results, run_concurrently(bank.spark, write_tasks)))


def find_referenced_columns(table: Table, statements: Iterable[str]) -> list[str]:
    """Return the table's key and referenced columns, or all columns if `*` appears outside `count(*)`."""
    tokens = set(re.findall(r"count\(\*\)|\w+|\*", " ".join(statements).lower()))
    return [name for name in table.columns if name == table.key or tokens & {name, "*"}]


def compute_dataset_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each dataset's row count and the totals of its count and amount columns, where present."""

    def sum_first_present(
        df: DataFrame, candidate_cols: tuple[str, ...], sql_type: str
    ) -> Column:
        present_cols = [name for name in candidate_cols if name in df.columns]
        return (F.sum(present_cols[0]) if present_cols else F.lit(None)).cast(sql_type)

    return union_all(
        df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            sum_first_present(df, COUNT_COLUMNS, "bigint").alias("count_total"),
            sum_first_present(df, VALUE_COLUMNS, "decimal(35,2)").alias("value_total"),
        )
        for name, df in datasets.items()
    )
