"""Cluster purchasers by recency, frequency and monetary value (RFM) with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    max_by,
    stddev_pop,
    struct,
)

from shoptrail.sources.scratch import materialize

MEASURES = ("recency_days", "frequency", "monetary_usd")

Point = Sequence[float]


def _scaled_features(purchasers: DataFrame) -> Column:
    """Return an array column of the RFM measures, log-transformed and standardised across all purchasers."""
    log_features = [log1p(greatest(name, lit(0))) for name in MEASURES]
    stats = purchasers.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features)
    ).first()
    return array(
        *(
            (x - mean) / stddev if has_variance else lit(0.0)
            for x, (mean, stddev, has_variance) in zip(log_features, stats)
        )
    )


def _squared_distances(centroids: Sequence[Point]) -> Column:
    """Return the squared Euclidean distance from the `point` column to each centroid."""
    distance_exprs = (
        " + ".join(f"pow(point[{axis}] - {x}D, 2)" for axis, x in enumerate(centroid))
        for centroid in centroids
    )
    return array(*map(expr, distance_exprs))


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)) - 1


def _fit_centroids(points: DataFrame, k: int, restarts: int) -> list[Point]:
    """Fit `k` centroids with no empty clusters to the distinct, weighted `points`, or one per point if fewer."""
    first_points = points.take(k + 1)
    if len(first_points) <= k:
        return sorted(row.point for row in first_points)
    vectors = points.select(array_to_vector(col("point")).alias("features"), "weight")
    models = (
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-3, weightCol="weight").fit(vectors)
        for seed in range(restarts)
    )
    centroids = [
        centroid.tolist()
        for centroid in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]
    # On small inputs, k-means can return too few centroids or an empty cluster. Reseed with the farthest point.
    while True:
        nonempty_clusters = sorted(
            row[0]
            for row in points.select(_nearest_centroid(centroids)).distinct().collect()
        )
        centroids = [centroids[index] for index in nonempty_clusters]
        if len(centroids) == k:
            return centroids
        centroids.append(
            points.agg(
                max_by("point", array_min(_squared_distances(centroids)))
            ).first()[0]
        )


def rfm_clusters(purchasers: DataFrame, k: int = 4, restarts: int = 2) -> DataFrame:
    """Add `cluster_id` to the output of `rfm_measures`. Clusters are numbered from 1 by descending mean revenue."""
    purchasers = materialize(purchasers)
    if purchasers.isEmpty():
        return purchasers.withColumn("cluster_id", lit(None).cast("long"))
    features_df = purchasers.withColumn("point", _scaled_features(purchasers))
    points = materialize(features_df.groupBy("point").agg(count("*").alias("weight")))
    assigned_df = features_df.withColumn(
        "centre", _nearest_centroid(_fit_centroids(points, k, restarts))
    )
    mean_revenues = (
        assigned_df.groupBy("centre")
        .agg(avg("monetary_usd").alias("revenue"))
        .collect()
    )
    ranking = [
        row.centre
        for row in sorted(mean_revenues, key=lambda row: (-row.revenue, row.centre))
    ]
    return assigned_df.select(
        *purchasers.columns,
        array_position(lit(ranking), col("centre")).alias("cluster_id"),
    )


def cluster_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return the size and mean RFM measures of each cluster."""
    means = (avg(name).alias(f"mean_{name}") for name in MEASURES)
    return (
        clustered_df.groupBy("cluster_id")
        .agg(count("*").alias("purchasers"), *means)
        .orderBy("cluster_id")
    )
