"""Machine learning jobs on the bank's tables in `data_dir`. Each returns its predictions with the ground truth.

Jobs that save a model write it to `model_path`, which must not already exist, or to scratch space by default.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankmart.bank import Bank
from bankmart.models import anomaly, customers, forecast, fraud
from bankmart.schemas import STG_LABELS
from bankmart.sources.scratch import scratch_path
from bankmart.warehouse.transforms import with_labels

# By default, models are trained on data before this date.
TRAINING_CUT_OFF = date(2025, 1, 1)


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = TRAINING_CUT_OFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the fraud probability of each successful transaction on or after the cut-off."""
    bank = Bank(spark, data_dir)
    return fraud.predict_fraud(
        bank.fact,
        bank.transactions,
        cut_off,
        model_path or scratch_path(spark, "model"),
    )


def fraud_type_model(
    spark: SparkSession, data_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Predict the fraud type of each confirmed case on or after the cut-off."""
    bank = Bank(spark, data_dir)
    return fraud.predict_fraud_types(bank.fact, bank.transactions, cut_off)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each successful transaction, to detect new types of fraud."""
    bank = Bank(spark, data_dir)
    scores = with_labels(
        anomaly.score_anomalies(bank.transactions), bank.read(STG_LABELS)
    )
    return scores.select("transaction_id", "account_id", "is_fraud", "anomaly_score")


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    training_cut_off: date = TRAINING_CUT_OFF,
    scoring_cut_off: date = date(2025, 7, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Predict churn probability (180 days of inactivity) for customers active in the year before the scoring cut-off."""
    bank = Bank(spark, data_dir)
    model_path = model_path or scratch_path(spark, "model")
    return customers.predict_churn(
        bank.customers, bank.transactions, training_cut_off, scoring_cut_off, model_path
    )


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five behavioural clusters, returned with their bank-assigned segment."""
    bank = Bank(spark, data_dir)
    return customers.cluster_by_behaviour(
        bank.customers, bank.transactions, bank.channels
    )


def channel_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2025, 12, 3),
) -> DataFrame:
    """Forecast each channel's daily count of successful transactions for the four weeks after `last_day`."""
    bank = Bank(spark, data_dir)
    return forecast.channel_volume_forecast(
        bank.transactions,
        bank.channels,
        bank.dates,
        first_day,
        last_day,
        horizon_days=28,
    )
