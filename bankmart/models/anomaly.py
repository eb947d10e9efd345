"""Unsupervised anomaly scoring for transactions.

The model is one histogram per feature (Goldstein and Dengel, "Histogram-based Outlier Score", 2012). Each feature
contributes its surprisal (the negative log of its bin's relative frequency) minus the feature's mean surprisal.
The average score is therefore 0, and a null feature does not affect the score.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.banking import is_successful
from bankmart.models.behaviour import with_behaviour_features
from bankmart.sources.scratch import materialize

# Routes are hashed and the continuous features are log-scaled, so no histogram has more bins than this.
MAX_BINS = 4_096
BIN_WIDTHS = {"amount_excess": 0.5, "pace": 0.25, "recent_failures": 0.25}


def score_anomalies(transactions: DataFrame) -> DataFrame:
    """Score each successful transaction that has an account by the rarity of its features among those transactions."""
    bin_exprs = {
        "hour": F.col("transaction_hour"),
        "route": F.pmod(F.xxhash64("route"), MAX_BINS),
    }
    for name, width in BIN_WIDTHS.items():
        # Below-baseline amounts, velocities and failure counts are not suspicious, so clamp them to bin 0.
        bin_exprs[name] = F.when(F.col(name) < 0, 0).otherwise(
            F.floor(F.col(name) / width)
        )
    features = with_behaviour_features(
        transactions.filter(is_successful() & F.col("account_id").isNotNull()),
        transactions,
    )
    binned = materialize(
        features.withColumns(bin_exprs).select(
            "transaction_id", "account_id", *bin_exprs
        )
    )

    histograms = {name: {} for name in bin_exprs}
    bin_counts = (
        binned.unpivot([], list(bin_exprs), "trait", "bin")
        .dropna()
        .groupBy("trait", "bin")
        .count()
    )
    for feature, bin_number, count in bin_counts.collect():
        histograms[feature][bin_number] = count
    score = sum(
        (
            _surprisal(name, histogram)
            for name, histogram in histograms.items()
            if histogram
        ),
        F.lit(0.0),
    )
    return binned.select("transaction_id", "account_id", score.alias("anomaly_score"))


def _surprisal(feature: str, histogram: Mapping[int, int]) -> Column:
    mean_log_count = sum(
        count * math.log(count) for count in sorted(histogram.values())
    ) / sum(histogram.values())
    surprisals = [mean_log_count - math.log(count) for count in histogram.values()]
    surprisal_by_bin = F.map_from_arrays(F.lit(list(histogram)), F.lit(surprisals))
    return F.zeroifnull(surprisal_by_bin[F.col(feature).cast("int")])
