"""Customer segmentation using k-means on activity, spending and cancellations.

K-means needs many restarts to find a good clustering, and each would take many passes over the data. The restarts
therefore run on a fixed-size histogram, and only the best result is refined on the full customer dataset.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.rides import IS_CANCELLED, total
from farehouse.sources.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = {
    "activity": "log1p(bookings)",
    "spending": "log1p(spend)",
    "cancelling": "cancel_share",
}
BINS_PER_FEATURE = 32
RESTARTS = 12
MAX_ITERATIONS = 50
CONVERGENCE_TOLERANCE = 0.005


def _aggregate_customers(rides: DataFrame) -> DataFrame:
    return (
        rides.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS bookings"),
            F.expr(f"{total('greatest(booking_value, 0)')} AS spend"),
            F.expr(f"count_if({IS_CANCELLED}) / count(*) AS cancel_share"),
        )
    )


def _standardise_features(customers_df: DataFrame) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance, plus the customer's histogram ``cell``."""
    stats_exprs = (
        f"array(avg({x}), stddev_pop({x}), min({x}), max({x}))"
        for x in FEATURES.values()
    )
    scaled_exprs, bin_exprs = [], []
    for (name, expr), (mean, stddev, low, high) in zip(
        FEATURES.items(), customers_df.selectExpr(*stats_exprs).first()
    ):
        has_variance = low != high
        scaled_exprs.append(
            f"({expr} - {mean}D) / {stddev}D AS {name}"
            if has_variance
            else f"0D AS {name}"
        )
        bin_exprs.append(
            f"floor(({expr} - {low}D) / {(high - low) / BINS_PER_FEATURE}D)"
            if has_variance
            else "0L"
        )
    return customers_df.selectExpr(
        "*", *scaled_exprs, f"array({', '.join(bin_exprs)}) AS cell"
    )


def _compute_group_means(features_df: DataFrame, group_expr: str) -> np.ndarray:
    """Return one row per group, sorted by group key, with the feature means followed by the customer count."""
    means_df = features_df.groupBy(F.expr(group_expr)).agg(
        *(F.avg(name) for name in FEATURES), F.count("*")
    )
    return np.array([row[1:] for row in sorted(means_df.collect())]).reshape(
        -1, len(FEATURES) + 1
    )


def _cluster_histogram(
    histogram: np.ndarray, count: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialisation and return the cost and up to ``count`` centroids."""
    points = histogram[:, :-1]
    weights = histogram[:, -1]
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < count and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        labels, prev_centroids = squared_distances(centroids).argmin(axis=1), centroids
        centroids = np.array(
            [
                np.average(points[labels == n], 0, weights[labels == n])
                for n in np.unique(labels)
            ]
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids


def _nearest_segment(centroids: np.ndarray) -> str:
    distances = (
        " + ".join(f"pow({name} - {x}D, 2)" for name, x in zip(FEATURES, centroid))
        for centroid in centroids
    )
    candidates = (
        f"struct({distance} AS distance, {index} AS segment)"
        for index, distance in enumerate(distances)
    )
    return f"array_min(array({', '.join(candidates)})).segment"


def segment_customers(rides: DataFrame, count: int = 5) -> DataFrame:
    """Return each customer's booking count, spend, cancellation rate and ``segment`` in ``[0, count)``."""
    customers_df = materialize(_aggregate_customers(rides))
    features_df = _standardise_features(customers_df)
    histogram = _compute_group_means(features_df, "cell")
    if not len(histogram):
        return customers_df.withColumn("segment", F.lit(0))
    _, centroids = min(
        (_cluster_histogram(histogram, count, seed) for seed in range(RESTARTS)),
        key=lambda fit: fit[0],
    )
    centroids = np.array(sorted(centroids.tolist()))
    for _ in range(MAX_ITERATIONS):
        prev_centroids = centroids
        centroids = _compute_group_means(features_df, _nearest_segment(centroids))[
            :, :-1
        ]
        if (
            centroids.shape == prev_centroids.shape
            and np.abs(centroids - prev_centroids).max() < CONVERGENCE_TOLERANCE
        ):
            break
    else:
        log.warning("the segments had not settled after %d steps", MAX_ITERATIONS)
    return features_df.selectExpr(
        *customers_df.columns, f"{_nearest_segment(centroids)} AS segment"
    )
