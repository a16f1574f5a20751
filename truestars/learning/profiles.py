"""Unsupervised clustering and anomaly detection for scored products."""

import operator
from functools import reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    lit,
    log1p,
    sqrt,
    zeroifnull,
)

from truestars.columns import PRODUCT
from truestars.learning.supervised import MAX_ITERATIONS, require_converged
from truestars.sources.workspace import materialize

PROFILE_FEATURES = (
    "log_review_count",
    "avg_rating",
    "rating_std",
    "verified_ratio",
    "recent_review_ratio",
    "repeat_reviewer_ratio",
)

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.46

# Standard deviations and eigenvalues below these are floating-point noise and treated as 0.
_CONSTANT_TOLERANCE = 1e-12
_SINGULAR_TOLERANCE = 1e-10


def _standardize_features(
    scored: DataFrame,
) -> tuple[DataFrame, list[Column], np.ndarray]:
    """Return the rated products, their standardized features and the correlation matrix."""
    with_log_count = scored.withColumn("log_review_count", log1p("review_count"))
    products = with_log_count.dropna(subset="avg_rating").select(
        PRODUCT, *PROFILE_FEATURES
    )
    num_features = len(PROFILE_FEATURES)
    upper_indices = np.triu_indices(num_features)
    pairs = [(PROFILE_FEATURES[i], PROFILE_FEATURES[j]) for i, j in zip(*upper_indices)]
    means, covariances = products.agg(
        array(*[zeroifnull(avg(name)) for name in PROFILE_FEATURES]),
        array(*[zeroifnull(covar_pop(*pair)) for pair in pairs]),
    ).first()
    covariance = np.zeros((num_features, num_features))
    covariance[upper_indices] = covariance.T[upper_indices] = covariances
    stddevs = np.sqrt(covariance.diagonal()).tolist()
    scales = [1 / stddev if stddev > _CONSTANT_TOLERANCE else 0.0 for stddev in stddevs]
    features = [
        (col(name) - mean) * scale
        for name, mean, scale in zip(PROFILE_FEATURES, means, scales)
    ]
    return products, features, covariance * np.outer(scales, scales)


def _sum_of_squares(values: list[Column]) -> Column:
    return reduce(operator.add, [value**2 for value in values], lit(0.0))


def detect_product_anomalies(
    scored: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each rated product by its squared Mahalanobis distance from the mean and flag outliers.

    Zero-variance directions are dropped, which is equivalent to using a pseudo-inverse.
    """
    products, features, correlation = _standardize_features(scored)
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    has_variance = eigenvalues > _SINGULAR_TOLERANCE
    whitening = (
        eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
    ).T.tolist()
    whitened = [
        reduce(operator.add, map(operator.mul, features, weights))
        for weights in whitening
    ]
    distances = products.select(
        PRODUCT, _sum_of_squares(whitened).alias("anomaly_score")
    )
    return distances.withColumn("is_anomaly", col("anomaly_score") > threshold)


def segment_products(
    scored: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster rated products with k-means and return their features, `segment_no` and `distance`.

    `distance` is the Euclidean distance to the segment centroid in standardized feature space.
    """
    products, features, correlation = _standardize_features(scored)
    if not correlation.any():
        return products.withColumns(
            {"segment_no": lit(0).cast("long"), "distance": lit(0.0)}
        )
    points = products.withColumn("features", array_to_vector(array(*features)))
    # The block solver fails if there are fewer distinct points than segments.
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-2, solver="row"
    )
    model = k_means.fit(points)
    require_converged("segmentation", model.summary.numIter)
    segment = col("prediction").cast("long").alias("segment_no")
    assigned = materialize(model.transform(points).select(*products.columns, segment))
    centroids = assigned.groupBy("segment_no").agg(
        array(*map(avg, features)).alias("centre")
    )
    offsets = [feature - col("centre")[i] for i, feature in enumerate(features)]
    # Safe to broadcast: there are at most `num_segments` centroids.
    joined = assigned.join(broadcast(centroids), "segment_no")
    return joined.select(
        *assigned.columns, sqrt(_sum_of_squares(offsets)).alias("distance")
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's product count and unstandardized feature means."""
    means = [avg(name).alias(name) for name in PROFILE_FEATURES]
    return segmented.groupBy("segment_no").agg(
        count("*").alias("product_count"), *means
    )
