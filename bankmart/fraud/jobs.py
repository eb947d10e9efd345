"""Fraud analysis jobs that read the bank's tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from bankmart.bank import Bank
from bankmart.fraud import contacts, patterns, review, rings, transfers


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions of 20 million or more with their customer, channel and fraud label."""
    bank = Bank(spark, data_dir)
    return review.high_value_transactions(bank.fact, bank.customers, bank.channels)


def hourly_fraud_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction volume and fraud rate by hour, split by weekday and weekend."""
    return review.compute_hourly_fraud_rates(Bank(spark, data_dir).fact)


def fraud_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cases, victims, losses and median time to detection by fraud type and channel."""
    bank = Bank(spark, data_dir)
    return review.summarize_losses(bank.transactions, bank.labels, bank.channels)


def fraud_threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert count, precision and recall of the upstream fraud score per threshold, for watchlist tuning."""
    bank = Bank(spark, data_dir)
    return review.evaluate_thresholds(bank.labels, bank.transactions)


def fraud_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1.2% sample of successful transactions for manual labelling."""
    sample = review.sample_for_review(Bank(spark, data_dir).transactions)
    return sample.select(
        "transaction_id", "transaction_code", "account_id", "channel_id", "amount"
    )


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose account has at least five transactions in the trailing ten minutes."""
    return patterns.velocity_alerts(Bank(spark, data_dir).transactions)


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions above five times their account's mean amount over the past year."""
    return patterns.unusual_amounts(Bank(spark, data_dir).transactions)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more failures on an account and the next success, e.g. from PIN guessing."""
    return patterns.failure_streaks(Bank(spark, data_dir).transactions)


def transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct intrabank transfers by matching their outgoing and incoming postings."""
    return transfers.match_transfers(Bank(spark, data_dir).transactions)


def fraud_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace transfers that may carry fraudulent funds, with at most one day between hops."""
    bank = Bank(spark, data_dir)
    return transfers.trace_funds(
        transfers.match_transfers(bank.transactions), bank.labels
    )


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts in communities that mostly transfer internally, ranked by the community's confirmed fraud."""
    bank = Bank(spark, data_dir)
    return rings.transfer_communities(
        transfers.match_transfers(bank.transactions), bank.labels
    )


def customer_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into households or rings connected by shared phone numbers and email addresses."""
    return contacts.find_contact_clusters(Bank(spark, data_dir).customers)


def fraud_contact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's distance in the contact graph to the nearest customer with confirmed fraud."""
    bank = Bank(spark, data_dir)
    return contacts.compute_fraud_distances(bank.customers, bank.fact)
