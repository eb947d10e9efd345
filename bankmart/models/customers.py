"""Customer models: churn prediction and behavioural clustering."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.banking import is_debit, safe_divide, is_successful
from bankmart.models.fitting import fit_and_predict
from bankmart.operators.lookup import join_lookups
from bankmart.sources.scratch import materialize

ACTIVE_WITHIN_DAYS = 365
CHURN_AFTER_DAYS = 180
ACTIVITY_SPANS = (30, 90, 180, 365)
CHURN_FEATURES = (
    "idle",
    "overdue",
    "known_for",
    "lifetime_activity",
    *(f"activity_{days}" for days in ACTIVITY_SPANS),
)

BEHAVIOUR_FEATURES = ("log_count", "log_amount", "digital_share", "debit_share")


def predict_churn(
    customers: DataFrame,
    transactions: DataFrame,
    training_cut_off: date,
    scoring_cut_off: date,
    model_path: str,
) -> DataFrame:
    """Train a churn model as of the training cut-off and score the customers active at the scoring cut-off."""
    if (scoring_cut_off - training_cut_off).days < CHURN_AFTER_DAYS:
        raise ValueError("the training outcomes would reach past the scoring cut-off")
    snapshots = materialize(
        _build_churn_snapshots(
            customers, transactions, [training_cut_off, scoring_cut_off]
        )
    )
    train_df, scoring_df = (
        snapshots.filter(F.col("cut_off") == day)
        for day in (training_cut_off, scoring_cut_off)
    )
    scored = fit_and_predict(
        train_df,
        scoring_df,
        CHURN_FEATURES,
        "churned",
        penalty=0.01,
        model_path=model_path,
    )
    return scored.select(
        "customer_id", "churned", F.col("chance").alias("churn_probability")
    )


def _build_churn_snapshots(
    customers: DataFrame, transactions: DataFrame, cut_offs: list[date]
) -> DataFrame:
    """Build point-in-time features and the subsequent churn label per cut-off and recently active customer."""
    days_ago = F.datediff("cut_off", "booking_date")
    days_before = F.when(days_ago > 0, days_ago)
    idle_days = F.min(days_before)
    tenure_days = F.max(days_before)
    transaction_count = F.count(days_before)
    return (
        transactions.filter(is_successful())
        .withColumn("cut_off", F.explode(F.lit(cut_offs)))
        .groupBy("cut_off", "customer_id")
        .agg(
            (idle_days <= ACTIVE_WITHIN_DAYS).alias("is_active"),
            (F.count_if(days_ago.between(1 - CHURN_AFTER_DAYS, 0)) == 0).alias(
                "churned"
            ),
            F.sqrt(idle_days).alias("idle"),
            # Expected transaction count over the idle period, at the customer's historical rate.
            F.log1p(idle_days * transaction_count / tenure_days).alias("overdue"),
            F.log1p(tenure_days).alias("known_for"),
            F.log1p(transaction_count).alias("lifetime_activity"),
            *(
                F.log1p(F.count_if(days_before <= days)).alias(f"activity_{days}")
                for days in ACTIVITY_SPANS
            ),
        )
        .filter("is_active")
        .join(customers, "customer_id", "left_semi")
    )


def cluster_by_behaviour(
    customers: DataFrame,
    transactions: DataFrame,
    channels: DataFrame,
    num_clusters: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers with k-means on activity, mean amount, digital share and debit share, scaled to unit variance."""
    transaction_count = F.count("*")
    eligible = transactions.filter(is_successful() & F.col("amount").isNotNull())
    profiles = materialize(
        join_lookups(
            eligible,
            {"channel_id": channels.select("channel_id", "is_digital")},
            "left",
            row_id="transaction_id",
        )
        .groupBy("customer_id")
        .agg(
            F.log1p(transaction_count).alias("log_count"),
            F.log1p(safe_divide(F.sum(F.abs("amount")), transaction_count)).alias(
                "log_amount"
            ),
            (F.count_if("is_digital") / transaction_count).alias("digital_share"),
            (F.count_if(is_debit(F.col("transaction_type"))) / transaction_count).alias(
                "debit_share"
            ),
        )
        .join(customers.select("customer_id", "segment"), "customer_id")
    )
    stddevs = profiles.agg(*map(_stddev_or_null, BEHAVIOUR_FEATURES)).first()
    if scaled_features := [
        F.col(name) / stddevs[name] for name in BEHAVIOUR_FEATURES if stddevs[name]
    ]:
        vectorized = profiles.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_no"
        )
        clustered = k_means.fit(vectorized).transform(vectorized)
    else:
        clustered = profiles.withColumn("cluster_no", F.lit(0))
    return clustered.select("customer_id", "segment", "cluster_no", *BEHAVIOUR_FEATURES)


def _stddev_or_null(feature: str) -> Column:
    """Return the standard deviation, or null for a constant feature, where rounding error could make it nonzero."""
    return F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)).alias(feature)
