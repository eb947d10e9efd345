"""Entity resolution: merge duplicate customers into one master record per person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.graph import connected_components
from bankmart.quality.duplicates import build_duplicate_edges
from bankmart.schemas import Table

MASTERED_COLUMNS = ("full_name", "email", "phone", "segment")

MASTER_MAP = Table(
    "customer_master_map", {"customer_id": "bigint", "master_id": "bigint"}
)
MASTERS = Table(
    "customer_master",
    dict.fromkeys(("master_id", "record_count", "account_count"), "bigint")
    | dict.fromkeys(MASTERED_COLUMNS, "string"),
)


def build_master_map(customers: DataFrame) -> DataFrame:
    """Map each customer to a `master_id`, the lowest id in its connected component of probable duplicates."""
    components = connected_components(
        build_duplicate_edges(customers)
    ).withColumnRenamed("node", "customer_id")
    return customers.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("master_id")
    )


def build_master_records(
    customers: DataFrame, accounts: DataFrame, master_map: DataFrame
) -> DataFrame:
    """Build one master record per person.

    Each attribute takes the latest non-blank value by registration date, with ties broken by highest customer id.
    """
    account_counts = accounts.groupBy("customer_id").agg(F.count("*").alias("accounts"))
    recency_order = F.struct("registration_date", "customer_id")
    return (
        customers.join(master_map, "customer_id")
        .join(account_counts, "customer_id", "left")
        .groupBy("master_id")
        .agg(
            F.count("*").alias("record_count"),
            F.zeroifnull(F.sum("accounts")).alias("account_count"),
            *(
                F.max_by(name, F.when(F.trim(name) != "", recency_order)).alias(name)
                for name in MASTERED_COLUMNS
            ),
        )
    )
