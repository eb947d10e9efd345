"""Tests that models are accurate on held-out data, avoid data leakage and produce a prediction for every row."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from bankmart.bank import Bank
from bankmart.definitions import get_definition_sql, with_dependencies
from bankmart.models import jobs
from bankmart.models.fraud import predict_fraud_types
from tests.support import (
    INPUT_TABLES,
    assert_matches_sql,
    connect,
    posting,
    collect_tuples,
    write_export,
)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def write_modified_export(export: str, output_dir: Path, **queries: str) -> str:
    """Copy an export, replacing the named tables with query results, and return the path of the copy."""
    connection = connect(export)
    for table in INPUT_TABLES:
        connection.sql(queries.get(table.name, f"FROM {table.name}")).to_parquet(
            f"{output_dir}/{table.name}.parquet"
        )
    return str(output_dir)


def run_job_to_pandas(job, spark, export: str, key_width: int = 1) -> pd.DataFrame:
    pdf = job(spark, export).toArrow().to_pandas()
    return pdf.set_index(
        list(pdf.columns[:key_width]), verify_integrity=True
    ).sort_index()


def test_fraud_scores_have_high_auc_are_calibrated_and_ignore_future_labels(
    spark, sample_export, tmp_path
):
    scored = run_job_to_pandas(jobs.fraud_score_model, spark, sample_export)
    assert area_under_roc(scored.is_fraud, scored.fraud_probability) > 0.85
    assert 0.7 < scored.fraud_probability.mean() / scored.is_fraud.mean() < 1.4

    train_labels_sql = """FROM stg_fraud_labels
                        SEMI JOIN (FROM stg_transactions WHERE transaction_date < '2025') USING (transaction_id)"""
    rescored = run_job_to_pandas(
        jobs.fraud_score_model,
        spark,
        write_modified_export(
            sample_export, tmp_path, stg_fraud_labels=train_labels_sql
        ),
    )
    assert not rescored.is_fraud.any()
    np.testing.assert_allclose(
        rescored.fraud_probability, scored.fraud_probability, rtol=1e-6
    )


def test_fraud_type_model_is_accurate_and_ignores_future_labels(
    spark, sample_export, tmp_path
):
    predictions = run_job_to_pandas(jobs.fraud_type_model, spark, sample_export)
    labelled = predictions.dropna()
    assert (labelled.fraud_type == labelled.predicted_type).mean() > 0.7

    relabel_sql = """SELECT l.* REPLACE (if(transaction_date >= '2025', 'NEW', fraud_type) AS fraud_type)
                 FROM stg_fraud_labels l JOIN stg_transactions USING (transaction_id)"""
    rescored = run_job_to_pandas(
        jobs.fraud_type_model,
        spark,
        write_modified_export(sample_export, tmp_path, stg_fraud_labels=relabel_sql),
    )
    assert rescored.predicted_type.equals(predictions.predicted_type)


def test_fraud_type_model_predicts_frequent_classes_despite_free_text_labels(
    spark, sample_export, tmp_path
):
    # Synthetic data: half of the labels get a unique fraud type.
    relabel_sql = """SELECT * REPLACE (if(hash(transaction_id) % 2, 'note ' || transaction_id, fraud_type) AS fraud_type)
                 FROM stg_fraud_labels"""
    bank = Bank(
        spark,
        write_modified_export(sample_export, tmp_path, stg_fraud_labels=relabel_sql),
    )
    predictions = predict_fraud_types(
        bank.fact, bank.transactions, date(2025, 1, 1), max_types=3
    ).toPandas()
    assert (
        len(predictions)
        == bank.fact.where("is_fraud AND booking_date >= '2025-01-01'").count()
    )
    assert predictions.predicted_type.notna().all()
    assert (
        predictions.query("predicted_type == fraud_type").predicted_type.nunique() > 3
    )
    assert not predictions.predicted_type.str.startswith("note").any()


def test_fraud_type_model_learns_classes_beyond_per_classifier_limit(spark, tmp_path):
    # Synthetic data: each class has its own transaction type and is rarer than the previous class.
    train_cases = [
        (class_id, "2024-03-01") for class_id in range(5) for _ in range(8 - class_id)
    ]
    cases = list(
        enumerate(train_cases + [(class_id, "2025-03-01") for class_id in range(5)])
    )
    export = write_export(
        tmp_path,
        stg_transactions=[
            posting(
                key,
                account_id=key,
                transaction_type=f"T{class_id}",
                transaction_date=day,
            )
            for key, (class_id, day) in cases
        ],
        stg_fraud_labels=[
            {"transaction_id": key, "is_fraud": "true", "fraud_type": f"K{class_id}"}
            for key, (class_id, _) in cases
        ],
    )
    bank = Bank(spark, export)
    predictions_df = predict_fraud_types(
        bank.fact, bank.transactions, date(2025, 1, 1), max_types=2
    )
    assert sorted(collect_tuples(predictions_df.drop("transaction_id"))) == [
        (f"K{class_id}", f"K{class_id}") for class_id in range(5)
    ]


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_export, tmp_path):
    scored = run_job_to_pandas(jobs.transaction_anomaly_scores, spark, sample_export)
    assert area_under_roc(scored.is_fraud, scored.anomaly_score) > 0.8

    unlabelled_export = write_modified_export(
        sample_export, tmp_path, stg_fraud_labels="FROM stg_fraud_labels LIMIT 0"
    )
    rescored = run_job_to_pandas(
        jobs.transaction_anomaly_scores, spark, unlabelled_export
    )
    np.testing.assert_allclose(rescored.anomaly_score, scored.anomaly_score, atol=1e-9)


def test_churn_model_uses_only_historical_data(spark, sample_export, tmp_path):
    scored = run_job_to_pandas(jobs.customer_churn_model, spark, sample_export)
    assert area_under_roc(scored.churned, scored.churn_probability) > 0.78

    history_sql = "FROM stg_transactions WHERE transaction_date < '2025-07-01'"
    history_export = write_modified_export(
        sample_export, tmp_path, stg_transactions=history_sql
    )
    rescored = run_job_to_pandas(jobs.customer_churn_model, spark, history_export)
    assert rescored.churned.all()
    np.testing.assert_allclose(
        rescored.churn_probability, scored.churn_probability, rtol=1e-6
    )


def test_behaviour_clusters_have_low_within_cluster_variance(spark, sample_export):
    customers = run_job_to_pandas(
        jobs.customer_behaviour_clusters, spark, sample_export
    )
    features = customers.drop(columns=["segment", "cluster_no"])
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(customers.cluster_no).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.cluster_no).mean() > 0.97
    assert (
        distances[np.arange(len(scaled)), customers.cluster_no].sum()
        < 0.56 * (scaled.to_numpy() ** 2).sum()
    )


def test_forecast_beats_seasonal_naive_baseline_and_ignores_future_data(
    spark, sample_export, tmp_path
):
    forecast = run_job_to_pandas(
        jobs.channel_volume_forecast, spark, sample_export, key_width=2
    )
    last_week = connect(sample_export).sql(
        f"""SELECT (channel_id, isodow(transaction_date)), count(*) FROM ({get_definition_sql("successes")})
            WHERE transaction_date BETWEEN '2025-11-27' AND '2025-12-03' GROUP BY ALL"""
    )
    volumes = dict(last_week.fetchall())
    baseline = [
        volumes.get((channel, day.isoweekday()), 0) for channel, day in forecast.index
    ]
    squared_error = ((forecast.actual_count - forecast.forecast_count) ** 2).sum()
    assert squared_error < 0.5 * ((forecast.actual_count - baseline) ** 2).sum()

    history_sql = "FROM stg_transactions WHERE transaction_date <= '2025-12-03'"
    history_export = write_modified_export(
        sample_export, tmp_path, stg_transactions=history_sql
    )
    history_only_forecast = run_job_to_pandas(
        jobs.channel_volume_forecast, spark, history_export, key_width=2
    )
    np.testing.assert_allclose(
        history_only_forecast.forecast_count, forecast.forecast_count, rtol=1e-6
    )


# Job name -> (prediction column, condition on its valid values, reference SQL for all other columns).
KNOWN_PARTS = {
    "fraud_score_model": (
        "fraud_probability",
        "BETWEEN 0 AND 1",
        "SELECT transaction_id, is_fraud FROM successes WHERE transaction_date >= '2025-01-01'",
    ),
    "fraud_type_model": (
        "predicted_type",
        "RLIKE '^(?i)(skimming|phishing|p+)$'",
        "SELECT transaction_id, fraud_type FROM postings WHERE is_fraud AND transaction_date >= '2025-01-01'",
    ),
    "transaction_anomaly_scores": (
        "anomaly_score",
        "BETWEEN -100 AND 100",
        "SELECT transaction_id, account_id, is_fraud FROM successes WHERE account_id IS NOT NULL",
    ),
    "customer_churn_model": (
        "churn_probability",
        "BETWEEN 0 AND 1",
        """SELECT customer_id, NOT bool_or(transaction_date - DATE '2025-07-01' BETWEEN 0 AND 179) AS churned
           FROM successes SEMI JOIN stg_customers USING (customer_id) GROUP BY customer_id
           HAVING bool_or(DATE '2025-07-01' - transaction_date BETWEEN 1 AND 365)""",
    ),
    "customer_behaviour_clusters": (
        "cluster_no",
        "BETWEEN 0 AND 4",
        """SELECT customer_id, segment, ln(1 + count(*)) AS log_count, ln(1 + avg(abs(amount))) AS log_amount,
             count(*) FILTER (lower(is_digital) = 'true') / count(*) AS digital_share,
             count(*) FILTER (transaction_type IN ('DEBIT', 'TRANSFER_OUT')) / count(*) AS debit_share
           FROM successes JOIN stg_customers USING (customer_id) LEFT JOIN stg_channels USING (channel_id)
           WHERE amount IS NOT NULL GROUP BY ALL""",
    ),
    "channel_volume_forecast": (
        "forecast_count",
        "BETWEEN 0 AND 1000",
        """SELECT channel_id, forecast_date, (
             SELECT count(*) FROM successes WHERE channel_id = grid.channel_id AND transaction_date = forecast_date
           ) AS actual_count
           FROM (SELECT *, DATE '2025-12-04' + unnest(range(28))::INTEGER AS forecast_date FROM stg_channels) grid""",
    ),
}


@pytest.mark.parametrize("name", KNOWN_PARTS)
def test_every_edge_case_row_gets_a_valid_prediction(spark, awkward_export, name):
    prediction_col, valid_condition, query = KNOWN_PARTS[name]
    result_df = getattr(jobs, name)(spark, awkward_export)
    assert result_df.where(
        f"({prediction_col} {valid_condition}) IS NOT TRUE"
    ).isEmpty()
    expected_sql = with_dependencies(f"-- uses: postings, successes\n{query}")
    assert_matches_sql(
        result_df.drop(prediction_col), connect(awkward_export), expected_sql
    )


@pytest.mark.parametrize("verdict", ["true", "false"])
def test_models_handle_a_single_training_example(spark, tmp_path, verdict):
    export = write_export(
        tmp_path,
        stg_transactions=[
            posting(1, transaction_date="2024-12-01"),
            posting(2, transaction_date="2025-06-30"),
        ],
        stg_fraud_labels=[
            {"transaction_id": key, "is_fraud": verdict, "fraud_type": "ONLY"}
            for key in (1, 2)
        ],
        stg_customers=[{"customer_id": 1}],
        stg_channels=[{"channel_id": 1}],
    )
    is_fraud = verdict == "true"
    assert collect_tuples(jobs.fraud_score_model(spark, export)) == [
        (2, is_fraud, float(is_fraud))
    ]
    assert (
        collect_tuples(jobs.fraud_type_model(spark, export))
        == [(2, "ONLY", "ONLY")] * is_fraud
    )
    if is_fraud:
        assert collect_tuples(jobs.customer_churn_model(spark, export)) == [
            (1, True, 1.0)
        ]
        assert collect_tuples(
            jobs.customer_behaviour_clusters(spark, export).select("cluster_no")
        ) == [(0,)]
        assert (
            jobs.channel_volume_forecast(spark, export)
            .where("forecast_count BETWEEN 0 AND 1")
            .count()
            == 28
        )
