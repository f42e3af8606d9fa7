"""K-means clustering of tickers by volatility, price level and volume.

A single k-means run can converge to a poor local optimum, and each restart adds passes over the data.
Restarts therefore run on a coarse, bounded grid of point counts, and only the best result is refined
on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    when,
)

from marketloom.functions.measures import simple_return, varies
from marketloom.operators.indicators import lag_bars
from marketloom.sources import storage

CLUSTER_FEATURES = ("volatility", "avg_price", "avg_volume")

# In standard deviations. This gives at most 33 cells along each of the three axes, 35,937 in total.
GRID_STEP = 0.25
GRID_REACH = 4.0
RESTARTS = 32
# Restarts only produce initial centroids, so they may stop early. The refinement must converge.
ITERATIONS_PER_RESTART = 50
MAX_PASSES = 1000
TOLERANCE = 1e-3


def compute_ticker_features(prices: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute volatility, mean adjusted close and mean volume, keeping tickers where all three are positive."""
    price = col("adj_close")
    return (
        prices.filter(price > 0)
        .withColumn("daily_return", simple_return(lag_bars(price), price))
        .groupBy("ticker")
        .agg(
            when(
                count("daily_return") >= min_returns, stddev_samp("daily_return")
            ).alias("volatility"),
            avg(price).alias("avg_price"),
            avg("volume").alias("avg_volume"),
        )
        .filter((col("volatility") > 0) & (col("avg_volume") > 0))
    )


def cluster_tickers(
    prices: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Eagerly fit k-means and return each ticker's features and ``cluster``, numbered by ascending volatility."""
    features = storage.materialize(compute_ticker_features(prices))
    points = features.withColumn("point", _standardised_log_features(features))
    centroids = _init_centroids(points, num_clusters, np.random.default_rng(seed))
    if not centroids:
        return features.withColumn("cluster", lit(0))
    return points.select(
        *features.columns,
        _nearest_centroid(_refine_centroids(points, centroids, num_clusters)).alias(
            "cluster"
        ),
    )


def _standardised_log_features(features: DataFrame) -> Column:
    moments = [
        struct(avg(log(name)), when(varies(name), stddev_pop(log(name))))
        for name in CLUSTER_FEATURES
    ]
    feature_stats = zip(CLUSTER_FEATURES, features.agg(*moments).first())
    return array(
        *[
            (log(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in feature_stats
        ]
    )


def _centroid() -> Column:
    return array(
        *[avg(col("point")[axis]) for axis in range(len(CLUSTER_FEATURES))]
    ).alias("mean")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return sum(
            (col("point")[axis] - centroid[axis]) ** 2
            for axis in range(len(CLUSTER_FEATURES))
        )

    distances = transform(lit(centroids), squared_distance)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centroids(
    points: DataFrame, num_clusters: int, rng: np.random.Generator
) -> list[list[float]]:
    """Return the lowest-cost centroids from multiple k-means restarts on the grid."""
    bound = lit(GRID_REACH)
    cell = transform(
        "point", lambda value: floor(greatest(least(value, bound), -bound) / GRID_STEP)
    )
    grid = sorted(
        points.groupBy(cell.alias("cell"))
        .agg(_centroid(), count("*").alias("weight"))
        .collect()
    )
    if len(grid) <= num_clusters:
        return [row["mean"] for row in grid]
    cell_means = np.array([row["mean"] for row in grid])
    weights = np.array([row["weight"] for row in grid])
    return min(
        _weighted_kmeans(cell_means, weights, num_clusters, rng)
        for _ in range(RESTARTS)
    )[1]


def _weighted_kmeans(
    cell_means: np.ndarray,
    weights: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means++ once over the grid cells and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    centroids = rng.choice(cell_means, 1, p=weights / weights.sum())
    while len(centroids) < num_clusters:
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
            ]
        )
    for _ in range(ITERATIONS_PER_RESTART):
        member_weights = (
            squared_distances(centroids).argmin(axis=1)
            == np.arange(num_clusters)[:, None]
        ) * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        prev_centroids, centroids = centroids, np.where(
            sizes > 0, member_weights @ cell_means / np.maximum(sizes, 1), centroids
        )
        if np.allclose(prev_centroids, centroids):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids.tolist()


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all points. While there are too few clusters, split one that has distinct points."""
    for _ in range(MAX_PASSES):
        cluster_stats = points.groupBy(
            _nearest_centroid(centroids).alias("cluster")
        ).agg(
            _centroid(), F.min("point").alias("least"), F.max("point").alias("greatest")
        )
        clusters = sorted(cluster_stats.collect())
        new_centroids = [cluster["mean"] for cluster in clusters]
        splittable_indices = [
            index
            for index, cluster in enumerate(clusters)
            if cluster["least"] != cluster["greatest"]
        ]
        if len(clusters) < num_clusters and splittable_indices:
            index = splittable_indices[0]
            new_centroids[index : index + 1] = (
                clusters[index]["least"],
                clusters[index]["greatest"],
            )
        elif len(new_centroids) == len(centroids) and np.allclose(
            new_centroids, centroids, rtol=0, atol=TOLERANCE
        ):
            return sorted(centroids)
        centroids = new_centroids
    raise RuntimeError(f"The clusters have not converged after {MAX_PASSES} passes.")
