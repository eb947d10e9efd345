"""Graph analysis of customers who share a phone number or email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators import graph
from bankmart.operators.lookup import join_lookups
from bankmart.sources.scratch import materialize


def build_contact_memberships(customers: DataFrame) -> DataFrame:
    """Map each customer (`member`) to one `group` per non-empty, normalized phone number or email address."""
    contacts = customers.unpivot(
        "customer_id",
        [F.trim("phone").alias("phone"), F.lower(F.trim("email")).alias("email")],
        "kind",
        "value",
    )
    return contacts.filter(F.col("value") != "").select(
        F.col("customer_id").alias("member"),
        F.concat_ws(":", "kind", "value").alias("group"),
    )


def find_contact_clusters(customers: DataFrame) -> DataFrame:
    """Assign each customer to a connected component of the contact graph, labelled by its lowest customer ID."""
    linked_memberships = graph.find_linked_memberships(
        build_contact_memberships(customers)
    )
    members = materialize(
        linked_memberships.selectExpr(
            "member AS customer_id", "component AS cluster_id"
        ).distinct()
    )
    cluster_sizes = materialize(
        members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    )
    clustered = join_lookups(
        members, {"cluster_id": cluster_sizes}, row_id="customer_id"
    )
    return customers.join(clustered, "customer_id", "left").select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def compute_fraud_distances(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute each reachable customer's hop count to the nearest customer with confirmed fraud."""
    fraud_customers = fact.filter("is_fraud").select("customer_id").distinct()
    sources = materialize(fraud_customers.join(customers, "customer_id", "left_semi"))
    return graph.find_nearest_sources(
        build_contact_memberships(customers), sources
    ).selectExpr("member AS customer_id", "distance", "source AS nearest_source_id")
