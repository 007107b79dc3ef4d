"""Multivariate anomaly detection based on the covariance of the six metrics."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from pulseband.functions.bands import band_midpoint
from pulseband.functions.clock import at
from pulseband.functions.exact import to_hundredths
from pulseband.operators.series import METRICS
from pulseband.runtime import materialize

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
SCORE_LIMIT = 22.46

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def _fit_mahalanobis_distance(train_df: DataFrame) -> Column:
    """Return the squared Mahalanobis distance from the training rows, or null if their covariance is singular."""
    num_metrics = len(METRICS)
    num_buckets, means, covariances = train_df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in METRICS)})",
        f"array({', '.join(f'covar_samp({x}, {y})' for x in METRICS for y in METRICS)})",
    ).first()
    null_score = lit(None).cast("double")
    if num_buckets <= num_metrics:
        return null_score
    covariance = np.reshape(covariances, (num_metrics, num_metrics))
    stddevs = np.sqrt(covariance.diagonal())
    if not stddevs.all():
        return null_score
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return null_score
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    projections = [
        " + ".join(
            f"{weight}D * ({name} - {mean}D)"
            for weight, name, mean in zip(axis, METRICS, means)
        )
        for axis in whitening.tolist()
    ]
    return expr(" + ".join(f"pow({projection}, 2)" for projection in projections))


def compute_joint_scores(detections: DataFrame, train_until: datetime) -> DataFrame:
    """Score each bucket by the squared Mahalanobis distance of its six residuals from the band midpoints."""
    residuals = detections.withColumn(
        "residual", to_hundredths("value") - band_midpoint()
    )
    vectors = residuals.groupBy("bucket").agg(
        *[
            expr(f"max(residual) FILTER (WHERE metric = '{name}') AS {name}")
            for name in METRICS
        ]
    )
    vectors = materialize(
        vectors.dropna().withColumn("is_training", col("bucket") < at(train_until))
    )
    scored = vectors.withColumn(
        "score", _fit_mahalanobis_distance(vectors.filter("is_training"))
    )
    return scored.selectExpr(
        "bucket", "is_training", "score", f"score > {SCORE_LIMIT} AS is_anomaly"
    )
