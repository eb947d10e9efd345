"""Detect duplicate transactions and customers recorded under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.banking import is_successful
from bankmart.functions.dates import wall_clock_seconds
from bankmart.operators.lookup import join_lookups
from bankmart.operators.ordered import filter_consecutive_pairs
from bankmart.operators.similarity import find_similar_pairs
from bankmart.sources.scratch import materialize

# Number of salt buckets used to spread the self-join of customers with the same name and birth date.
PAIR_SALTS = 64


def duplicate_postings(transactions: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find successful postings that repeat an account, channel, type and amount within `within_seconds`."""
    match_columns = ["account_id", "channel_id", "transaction_type", "amount"]
    postings = (
        transactions.filter(is_successful())
        .select(
            *match_columns,
            wall_clock_seconds(F.col("transaction_at")).alias("second"),
            "transaction_id"
        )
        .dropna()
    )
    seconds_apart = F.col("second") - F.col("previous.second")
    return filter_consecutive_pairs(
        postings,
        match_columns,
        ["second", "transaction_id"],
        seconds_apart <= within_seconds,
    ).select(
        "transaction_id",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        "account_id",
        "amount",
        seconds_apart.alias("seconds_apart"),
    )


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Find customer pairs with the same birth date and names within an edit distance of two.

    Names are normalized for case and spacing, and each distinct name is fuzzy-matched once, however many
    customers share it. Customers are joined only on matched names, so no extra candidate pairs are generated.
    """
    customer_names, name_variants, fuzzy_matches = _match_name_variants(customers)
    exact_matches = name_variants.filter("bearers > 1").selectExpr(
        "block", "text", "text AS other_text", "0 AS distance"
    )

    other_customers = customer_names.select(
        "block",
        F.col("text").alias("other_text"),
        F.pmod(F.xxhash64("customer_id"), PAIR_SALTS).alias("salt"),
        F.col("customer_id").alias("other_id"),
    )
    salts_in_use = other_customers.drop("other_id").distinct()
    salted_matches = materialize(
        fuzzy_matches.unionByName(exact_matches).join(
            salts_in_use, ["block", "other_text"]
        )
    )
    return (
        customer_names.join(salted_matches, ["block", "text"])
        .join(other_customers, ["block", "other_text", "salt"])
        .filter("distance > 0 OR customer_id < other_id")
        .select(
            F.least("customer_id", "other_id").alias("customer_id"),
            F.greatest("customer_id", "other_id").alias("other_customer_id"),
            F.col("block").alias("birth_date"),
            F.col("distance").alias("name_distance"),
        )
    )


def build_duplicate_edges(customers: DataFrame) -> DataFrame:
    """Build an edge list of customer ids with the same connected components as `find_duplicate_customers`.

    Customers with the same name and birth date link to their lowest id, which avoids generating every pair.
    """
    customer_names, name_variants, fuzzy_matches = _match_name_variants(customers)
    exact_edges = join_lookups(
        customer_names,
        {("block", "text"): name_variants.filter("bearers > 1")},
        row_id="customer_id",
    )
    other_variants = name_variants.selectExpr(
        "block", "text AS other_text", "id AS other_id"
    )
    fuzzy_edges = fuzzy_matches.join(name_variants, ["block", "text"]).join(
        other_variants, ["block", "other_text"]
    )
    return exact_edges.select("id", "customer_id").union(
        fuzzy_edges.select("id", "other_id")
    )


def _match_name_variants(
    customers: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return normalized customer names, the distinct names per birth date, and the fuzzy matches among them."""
    normalized_name = F.regexp_replace(F.trim(F.lower("full_name")), " +", " ")
    customer_names = customers.select(
        "customer_id", F.col("birth_date").alias("block"), normalized_name.alias("text")
    ).filter("block IS NOT NULL AND text != ''")
    name_variants = materialize(
        customer_names.groupBy("block", "text").agg(
            F.min("customer_id").alias("id"), F.count("*").alias("bearers")
        )
    )
    shared_birth_dates = name_variants.groupBy("block").count().filter("count > 1")
    fuzzy_matches = find_similar_pairs(
        materialize(
            name_variants.join(materialize(shared_birth_dates), "block", "left_semi")
        )
    )
    return customer_names, name_variants, fuzzy_matches
