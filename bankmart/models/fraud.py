"""Supervised models for fraud probability and fraud type.

`history` holds all transactions and is used to compute each account's baseline behaviour. It needs no labels.
"""

from datetime import date

from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.banking import is_successful
from bankmart.models.behaviour import with_behaviour_features
from bankmart.models.fitting import fit_classifier, fit_and_predict
from bankmart.sources.scratch import materialize, temporary_scratch

FEATURES = (
    "route",
    "channel",
    "transaction_type",
    "hour",
    "amount_segment",
    "amount_excess",
    "balance_share",
    "pace",
    "recent_failures",
)


def predict_fraud(
    fact: DataFrame, history: DataFrame, cut_off: date, model_path: str
) -> DataFrame:
    """Train on successful transactions before `cut_off` and score those on or after it."""
    eligible = fact.filter(is_successful() & F.col("booking_date").isNotNull())
    train_df, scoring_df = _split_by_date(
        cut_off, with_behaviour_features(eligible, history), "is_fraud"
    )
    scored = fit_and_predict(
        train_df, scoring_df, FEATURES, "is_fraud", penalty=1e-3, model_path=model_path
    )
    return scored.select(
        "transaction_id", "is_fraud", F.col("chance").alias("fraud_probability")
    )


def predict_fraud_types(
    fact: DataFrame, history: DataFrame, cut_off: date, max_types: int = 100
) -> DataFrame:
    """Train on confirmed fraud cases before `cut_off` and predict the type of each case on or after it.

    All labelled cases are used for training, and every type is a candidate. Types are free text and a classifier needs
    weights for each, so classifiers are cascaded: the first covers the `max_types` most frequent types plus one "other"
    class, the next splits that class in the same way, and so on. Each case gets the type with the highest overall
    probability after discounting rare types.
    """
    if max_types < 1:
        raise ValueError("max_types must be at least 1")
    fraud_cases = fact.filter(F.col("is_fraud") & F.col("booking_date").isNotNull())
    past_cases, scoring_df = _split_by_date(
        cut_off, with_behaviour_features(fraud_cases, history), "fraud_type"
    )
    train_df = past_cases.filter(F.col("fraud_type").isNotNull())
    predictions = scoring_df.selectExpr(
        "*", "string(NULL) AS predicted_type", "0D AS chance", "1D AS chance_of_rest"
    )
    discount = _estimate_discount(train_df)
    with temporary_scratch(fact.sparkSession) as scratch:
        while (
            top_types := train_df.groupBy("fraud_type")
            .count()
            .sort(F.desc("count"), "fraud_type")
            .take(max_types + 1)
        ):
            weights = [
                (fraud_type, 1 - discount / count) for fraud_type, count in top_types
            ]
            type_weights, has_more = (
                dict(sorted(weights[:max_types])),
                len(weights) > max_types,
            )
            predictions = _update_best_fraud_type(
                train_df, predictions, type_weights, has_more
            )
            if not has_more:
                break
            predictions = scratch.materialize(predictions)
            # The next type's weight is an upper bound for all remaining types, so stop if no prediction can improve.
            if predictions.filter(
                F.col("chance_of_rest") * weights[-1][1] > F.col("chance")
            ).isEmpty():
                break
            train_df = scratch.materialize(
                train_df.filter(~F.col("fraud_type").isin(*type_weights))
            )
        return materialize(
            predictions.select("transaction_id", "fraud_type", "predicted_type")
        )


def _estimate_discount(train_df: DataFrame) -> float:
    """Estimate the absolute discount that reserves mass for unseen types (Ney, Essen and Kneser, 1994). Always below 1."""
    type_counts = train_df.groupBy("fraud_type").count()
    seen_once, seen_twice = type_counts.selectExpr(
        "count_if(count = 1)", "count_if(count = 2)"
    ).first()
    return seen_once / (seen_once + 2 * seen_twice + 1)


def _update_best_fraud_type(
    train_df: DataFrame,
    predictions: DataFrame,
    type_weights: dict[str, float],
    has_more: bool,
) -> DataFrame:
    """Split each case's `chance_of_rest` among the weighted types and "other", keeping the best prediction so far."""
    handle_invalid = "keep" if has_more else "error"
    indexer = StringIndexerModel.from_labels(
        list(type_weights), "fraud_type", "label", handleInvalid=handle_invalid
    )
    model = fit_classifier(indexer.transform(train_df), FEATURES, penalty=0.1)
    scores = F.zip_with(
        F.slice("shares", 1, len(type_weights)),
        F.lit(list(type_weights.values())),
        lambda a, b: a * b,
    )
    best_type = F.element_at(
        F.lit(list(type_weights)),
        F.array_position(scores, F.array_max(scores)).cast("int"),
    )
    probability = F.col("chance_of_rest") * F.array_max(scores)
    updates = {
        "predicted_type": F.when(probability > F.col("chance"), best_type).otherwise(
            F.col("predicted_type")
        ),
        "chance": F.greatest(probability, "chance"),
        "chance_of_rest": F.col("chance_of_rest") * F.get("shares", len(type_weights)),
    }
    scored = model.transform(predictions).withColumn(
        "shares", vector_to_array("probability")
    )
    return scored.withColumns(updates).select(predictions.columns)


def _split_by_date(
    cut_off: date, df: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split the features and labels into rows before `cut_off` and rows on or after it."""
    dataset = materialize(
        df.select("transaction_id", "booking_date", label_col, *FEATURES)
    )
    is_training = F.col("booking_date") < cut_off
    return dataset.filter(is_training), dataset.filter(~is_training)
