"""Intrabank transfer matching and funds tracing."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.banking import has_account_and_time, is_successful
from bankmart.functions.dates import SECONDS_PER_DAY, wall_clock_seconds
from bankmart.operators.frames import union_all
from bankmart.operators.keyed import find_covering_ranges
from bankmart.sources.scratch import Scratch, materialize, scratch_path


def match_transfers(transactions: DataFrame) -> DataFrame:
    """Match an outgoing and an incoming posting when they are the only two with that timestamp and amount.

    Grouping by timestamp and amount instead of self-joining avoids a row explosion on ambiguous matches.
    """
    is_out = F.col("transaction_type") == "TRANSFER_OUT"
    is_in = F.col("transaction_type") == "TRANSFER_IN"
    leg_columns = {
        "out_transaction_id": F.when(is_out, F.col("transaction_id")),
        "in_transaction_id": F.when(is_in, F.col("transaction_id")),
        "from_account_id": F.when(is_out, F.col("account_id")),
        "to_account_id": F.when(is_in, F.col("account_id")),
    }
    return (
        transactions.filter(
            (is_out | is_in)
            & is_successful()
            & (F.col("amount") > 0)
            & has_account_and_time()
        )
        .groupBy(F.col("transaction_at").alias("transferred_at"), "amount")
        .agg(
            F.count("*").alias("postings"),
            *(F.max(column).alias(name) for name, column in leg_columns.items()),
        )
        .filter(
            (F.col("postings") == 2)
            & (F.col("from_account_id") != F.col("to_account_id"))
        )
        .select(*leg_columns, "transferred_at", "amount")
    )


def trace_funds(
    transfers: DataFrame, labels: DataFrame, max_wait_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find transfers that may carry fraudulent funds, with the shortest path length to each.

    Funds propagate to any transfer that leaves the receiving account strictly later, within `max_wait_seconds`.
    A breadth-first search runs until the frontier is empty, so `hops` is the shortest path length and
    `origin_transaction_id` is the lowest fraudulent source ID among paths of that length. Transfers are
    materialized in time order, and each hop reads only the periods reachable from its frontier.
    """
    second = wall_clock_seconds(F.col("transferred_at"))
    bucketed_transfers = materialize(
        transfers.select(
            "out_transaction_id",
            "from_account_id",
            "to_account_id",
            "amount",
            F.floor(second / max_wait_seconds).alias("period"),
            F.pmod(second, max_wait_seconds).alias("offset"),
        ).orderBy("period", "out_transaction_id")
    )
    fraud_ids = labels.filter("is_fraud").select(
        F.col("transaction_id").alias("out_transaction_id")
    )
    frontier = bucketed_transfers.join(fraud_ids, "out_transaction_id").selectExpr(
        "*", "out_transaction_id AS origin", "1 AS hops"
    )

    visited = Scratch(
        frontier.sparkSession, scratch_path(frontier.sparkSession, "trace")
    )
    for hops in count(2):
        frontier = visited.materialize(frontier)
        if not (period_ranges := find_covering_ranges(frontier, "period")):
            break
        is_reachable = " OR ".join(
            f"(period >= {first} AND period <= {last + 1})"
            for first, last in period_ranges
        )
        candidates = _onward_transfers(
            frontier, bucketed_transfers.filter(is_reachable)
        ).withColumn("hops", F.lit(hops))
        frontier = candidates.join(
            visited.read_all(frontier.schema).filter(is_reachable),
            "out_transaction_id",
            "left_anti",
        )
    return (
        visited.read_all(frontier.schema)
        .select(
            "out_transaction_id",
            "from_account_id",
            "to_account_id",
            "amount",
            "hops",
            "origin",
        )
        .withColumnRenamed("origin", "origin_transaction_id")
    )


def _onward_transfers(arrived: DataFrame, timed: DataFrame) -> DataFrame:
    """Return the transfers in `timed` one hop from `arrived`, each with its predecessors' lowest `origin`.

    Joining incoming to outgoing transfers would be quadratic on a high-volume account. Instead, time is
    bucketed into periods the length of the maximum wait. An outgoing transfer can follow incoming transfers
    at a smaller offset in the same period, or at an equal or greater offset in the previous period. This
    reduces to two running minimums over the offsets in each period.
    """
    partition_cols = ["from_account_id", "period"]
    incoming = arrived.withColumn("periods_on", F.explode(F.lit([0, 1]))).select(
        F.col("to_account_id").alias("from_account_id"),
        (F.col("period") + F.col("periods_on")).alias("period"),
        "offset",
        F.when(F.col("periods_on") == 0, F.col("origin")).alias("origin_now"),
        F.when(F.col("periods_on") == 1, F.col("origin")).alias("origin_before"),
    )
    outgoing = timed.join(incoming, partition_cols, "left_semi")
    period_window = Window.partitionBy(*partition_cols)
    preceding_window = period_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    at_or_after_window = period_window.orderBy(F.desc("offset"))
    origin = F.least(
        F.min("origin_now").over(preceding_window),
        F.min("origin_before").over(at_or_after_window),
    )
    reachable_offsets = (
        union_all([outgoing, incoming])
        .groupBy(*partition_cols, "offset")
        .agg(
            F.min("origin_now").alias("origin_now"),
            F.min("origin_before").alias("origin_before"),
        )
        .select(*partition_cols, "offset", origin.alias("origin"))
        .filter(F.col("origin").isNotNull())
    )
    return outgoing.join(reachable_offsets, [*partition_cols, "offset"])
