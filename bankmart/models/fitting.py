"""Logistic regression on named feature columns."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.sources.scratch import temporary_scratch

# Features are hashed into this many buckets, so the model size does not depend on the data, and
# unseen categories and nulls need no special handling.
FEATURE_SLOTS = 1024
MAX_ITERATIONS = 40


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], penalty: float
) -> PipelineModel:
    """Fit a classifier on the numeric `label` column. String features are categorical; `penalty` is the L2 strength.

    All rows are used, with the same feature values as at scoring time. Duplicates are collapsed into one weighted row.
    """
    weighted = train_df.groupBy("label", *feature_cols).agg(
        F.count("*").alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=FEATURE_SLOTS
    )
    classifier = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    with temporary_scratch(train_df.sparkSession) as scratch:
        return Pipeline(stages=[hasher, classifier]).fit(scratch.materialize(weighted))


def fit_and_predict(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float,
    model_path: str,
) -> DataFrame:
    """Fit a binary classifier, save it to a new path, and score `scoring_df` with the saved model.

    The predicted probability is added as `chance`. If `train_df` is empty, no model is saved and `chance` is 0.
    """
    if train_df.isEmpty():
        return scoring_df.withColumn("chance", F.lit(0.0))
    fit_classifier(
        train_df.withColumn("label", F.col(label_col).cast("double")),
        feature_cols,
        penalty,
    ).save(model_path)
    return predict_with_saved_model(model_path, scoring_df)


def predict_with_saved_model(model_path: str, scoring_df: DataFrame) -> DataFrame:
    """Load a model saved by `fit_and_predict` and add its positive-class probability as `chance`."""
    scored = PipelineModel.load(model_path).transform(scoring_df)
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("chance")
    )
