"""Community detection on the transfer graph to rank potential fraud rings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.banking import sum_or_zero
from bankmart.operators.communities import find_communities
from bankmart.operators.lookup import join_lookups
from bankmart.operators.ordered import rank_values
from bankmart.sources.scratch import materialize

# Standard normal quantile for a 95% confidence interval.
_Z_SCORE = 1.96


def transfer_communities(
    transfers: DataFrame, labels: DataFrame, min_internal_share: float = 0.5
) -> DataFrame:
    """Return one row per account in a tightly connected community, with the community's metrics and rank.

    A community is identified by its lowest account ID. `internal_share` is the fraction of its members' sent
    and received transfers whose counterparty is also a member. `fraud_transfers` and `fraud_value` cover
    confirmed fraud among the `transfer_count` transfers involving any member. `ring_rank` orders by
    `ring_score`, the Wilson lower bound of the fraud rate, so neither a large community nor a pair with few
    transfers ranks first by chance.
    """
    fraud_ids = labels.filter("is_fraud").select("transaction_id", "is_fraud")
    labelled_transfers = materialize(
        transfers.join(
            fraud_ids.toDF("out_transaction_id", "sent_in_fraud"),
            "out_transaction_id",
            "left",
        )
        .join(
            fraud_ids.toDF("in_transaction_id", "received_in_fraud"),
            "in_transaction_id",
            "left",
        )
        .withColumn(
            "is_fraud", F.coalesce("sent_in_fraud", "received_in_fraud", F.lit(False))
        )
        .select(
            "out_transaction_id",
            "from_account_id",
            "to_account_id",
            "amount",
            "is_fraud",
        )
    )
    members = materialize(
        find_communities(labelled_transfers.select("from_account_id", "to_account_id"))
    )

    internal_count = F.col("internal_transfers")
    transfer_count = F.col("transfer_count")
    community_lookups = {
        "from_account_id": members.toDF("from_account_id", "sender"),
        "to_account_id": members.toDF("to_account_id", "receiver"),
    }
    transfer_stats = (
        join_lookups(labelled_transfers, community_lookups, row_id="out_transaction_id")
        .withColumn(
            "community", F.explode(F.array_distinct(F.array("sender", "receiver")))
        )
        .groupBy("community")
        .agg(
            F.count("*").alias("transfer_count"),
            F.count_if(F.col("sender") == F.col("receiver")).alias(
                "internal_transfers"
            ),
            F.count_if("is_fraud").alias("fraud_transfers"),
            sum_or_zero(F.when(F.col("is_fraud"), F.col("amount"))).alias(
                "fraud_value"
            ),
        )
        .withColumns(
            {
                "internal_share": 2
                * internal_count
                / (internal_count + transfer_count),
                "ring_score": _wilson_lower_bound(
                    F.col("fraud_transfers"), transfer_count
                ),
            }
        )
        .filter(F.col("internal_share") > min_internal_share)
    )
    sizes = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    communities = materialize(sizes.join(transfer_stats, "community"))

    rank = (F.col("group_size") - F.col("smaller") - F.col("occurrences") + 1).alias(
        "ring_rank"
    )
    ranks = materialize(
        rank_values(communities, [], "ring_score").select("ring_score", rank)
    )
    ranked_communities = join_lookups(
        communities, {"ring_score": ranks}, row_id="community"
    )
    return join_lookups(
        members, {"community": ranked_communities}, row_id="node"
    ).select(
        F.col("node").alias("account_id"),
        *communities.drop("community").columns,
        "ring_rank"
    )


def _wilson_lower_bound(positives: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = _Z_SCORE * F.sqrt(positives * (1 - positives / trials) + _Z_SCORE**2 / 4)
    return F.when(
        positives > 0, (positives + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)
    ).otherwise(0.0)
