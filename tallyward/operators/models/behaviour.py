"""Unsupervised models of customer behaviour: anomaly detection and segmentation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    covar_samp,
    lit,
    sqrt,
    var_pop,
)

from tallyward.functions.numeric import total
from tallyward.operators.serving import get_latest_per_customer
from tallyward.schemas import FEATURE_KEY
from tallyward.sources.scratch import materialize

BEHAVIOUR_FEATURES = (
    "tx_count_30d",
    "tx_amount_sum_30d",
    "cross_currency_ratio_30d",
    "counterparty_concentration_30d",
    "amount_max_to_avg_ratio_7d",
    "velocity_spike_ratio_7d",
)

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.46

# Variances below these tolerances (absolute, or relative to the largest) are rounding error and treated as zero.
_ABSOLUTE_VARIANCE_TOLERANCE = 1e-24
_RELATIVE_VARIANCE_TOLERANCE = 1e-12


def _points(feature_store: DataFrame, features: Sequence[str]) -> DataFrame:
    """Log-transform the features and materialize them, since the models make multiple passes."""
    return materialize(
        feature_store.selectExpr(
            *FEATURE_KEY, *(f"log1p({name}) AS {name}" for name in features)
        ),
        "behaviour",
    )


def score_anomalies(
    feature_store: DataFrame,
    cutoff: date,
    features: Sequence[str] = BEHAVIOUR_FEATURES,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each customer day from ``cutoff`` onwards by squared Mahalanobis distance from the pre-cutoff data."""
    log_features = _points(feature_store, features)
    lower_triangle = [
        covar_samp(a, b) for row, a in enumerate(features) for b in features[: row + 1]
    ]
    baseline = log_features.filter(col("feature_date") < cutoff)
    count, means, covariance = baseline.agg(
        F.count("*"), array(*map(avg, features)), array(*lower_triangle)
    ).first()
    if count < 2:
        return log_features.selectExpr(
            *FEATURE_KEY, "0D AS anomaly_score", "false AS is_anomaly"
        ).limit(0)

    deviations = [col(name) - mean for name, mean in zip(features, means)]
    projections = [
        total(deviation * weight for deviation, weight in zip(deviations, axis))
        for axis in _whitening_axes(covariance, len(features))
    ]
    return (
        log_features.filter(col("feature_date") >= cutoff)
        .select(*FEATURE_KEY, _squared_norm(projections).alias("anomaly_score"))
        .withColumn("is_anomaly", col("anomaly_score") > threshold)
    )


def _squared_norm(coordinates: Iterable[Column]) -> Column:
    return total(coordinate**2 for coordinate in coordinates)


def _whitening_axes(
    lower_triangle: Sequence[float], num_features: int
) -> list[list[float]]:
    """Return the principal axes scaled to unit variance. Dropping zero-variance axes gives the pseudo-inverse."""
    covariance = np.zeros((num_features, num_features))
    covariance[np.tril_indices(num_features)] = lower_triangle
    variances, axes = np.linalg.eigh(covariance, UPLO="L")
    has_variance = variances > max(
        _ABSOLUTE_VARIANCE_TOLERANCE, variances.max() * _RELATIVE_VARIANCE_TOLERANCE
    )
    return (axes[:, has_variance] / np.sqrt(variances[has_variance])).T.tolist()


def segment_customers(
    feature_store: DataFrame,
    num_segments: int = 8,
    features: Sequence[str] = BEHAVIOUR_FEATURES,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers with k-means on their latest features, returning each one's segment and centroid distance."""
    log_features = _points(get_latest_per_customer(feature_store), features)
    stats = log_features.agg(
        *(array(avg(name), var_pop(name)) for name in features)
    ).first()
    if not any(
        variance and variance > _ABSOLUTE_VARIANCE_TOLERANCE for _, variance in stats
    ):
        return log_features.selectExpr(*FEATURE_KEY, "0 AS segment", "0D AS distance")
    z_scores = {
        name: (
            (col(name) - mean) / math.sqrt(variance)
            if variance > _ABSOLUTE_VARIANCE_TOLERANCE
            else lit(0.0)
        )
        for name, (mean, variance) in zip(features, stats)
    }
    standardized = log_features.withColumns(z_scores).withColumn(
        "features", array_to_vector(array(*features))
    )
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=40,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    clustered = k_means.fit(standardized).transform(standardized)

    # There is one centroid per segment, so the broadcast does not grow with the data.
    centroids = clustered.groupBy("segment").agg(
        *(avg(name).alias(f"centre_{name}") for name in features)
    )
    distance = sqrt(
        _squared_norm(col(name) - col(f"centre_{name}") for name in features)
    )
    return clustered.join(broadcast(centroids), "segment").select(
        *FEATURE_KEY, "segment", distance.alias("distance")
    )
