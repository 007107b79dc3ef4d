"""A classifier trained on tickets to predict which readings belong to an incident.

The features measure a metric's deviation over the last 15 minutes to two hours, normalized by its recent
noise, and the largest deviation among the metrics of the same source. They are scale-invariant, so a
single logistic regression covers all six metrics and pools their scarce labels.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, expr, lit, log1p, percentile

from pulseband.functions.clock import SLOTS_PER_DAY, in_time_range
from pulseband.models.features import step_range_window, with_baseline_level
from pulseband.operators.series import source_of_metric

RECENT_STEPS = (1, 2, 4, 8)

_MAX_DEVIATION_SCORE = 15
_REGULARIZATION = 0.001


def build_incident_features(series: DataFrame) -> DataFrame:
    """Add a `features` array to each reading, without using data from later buckets."""
    level = percentile(expr("(value + 1) / (usual + 1)"), 0.5).over(
        step_range_window(-SLOTS_PER_DAY // 2, -1)
    )
    noise = percentile(F.abs("miss"), 0.5).over(step_range_window(-SLOTS_PER_DAY, -1))
    deviation_score = f"sign(miss) * least(ifnull(abs(miss) / (noise + 0.01), 0), {_MAX_DEVIATION_SCORE})"
    deviation_features = {
        f"off_{steps}": log1p(
            F.abs(avg("surprise").over(step_range_window(1 - steps, 0)))
        )
        for steps in RECENT_STEPS
    }
    return (
        with_baseline_level(series)
        .withColumn("level", level)
        # The square root stabilizes the variance of counts across levels.
        .withColumn(
            "miss", expr("sqrt(value + 1) - sqrt((usual + 1) * ifnull(level, 1))")
        )
        .withColumn("noise", noise)
        .withColumn("surprise", expr(f"ifnull({deviation_score}, 0)"))
        .withColumns(deviation_features)
        .withColumn(
            "worst_peer",
            F.max("off_4").over(Window.partitionBy(source_of_metric(), "step")),
        )
        .select(
            *series.columns, array(*deviation_features, "worst_peer").alias("features")
        )
    )


def fit(examples: DataFrame, train_until: datetime) -> DataFrame:
    """Fit the model on examples with `features` and `ticketed`, returning one row of `intercept` and `weights`.

    If the training set lacks either class, the weights are empty and every reading gets the same score.
    """
    train_df = examples.filter(in_time_range("bucket", end=train_until))
    positives, negatives = train_df.selectExpr(
        "count_if(ticketed)", "count_if(NOT ticketed)"
    ).first()
    intercept, weights = math.log((positives + 1) / (negatives + 1)), []
    if positives and negatives:
        ml_columns = {
            "features": array_to_vector(col("features")),
            "label": col("ticketed").cast("double"),
        }
        model = LogisticRegression(regParam=_REGULARIZATION).fit(
            train_df.withColumns(ml_columns)
        )
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    # Round away floating-point differences caused by task order, so refitting is deterministic.
    return examples.sparkSession.range(1, numPartitions=1).select(
        lit(round(intercept, 4)).alias("intercept"),
        lit([round(weight, 4) for weight in weights])
        .cast("array<double>")
        .alias("weights"),
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add `score`, the predicted probability that a reading is ticketed."""
    intercept, weights = model.select("intercept", "weights").first()
    logit = sum(
        (col("features")[index] * weight for index, weight in enumerate(weights)),
        lit(intercept),
    )
    return examples.withColumn("score", 1 / (1 + exp(-logit)))
