"""Cluster pitchers into styles by pitch mix and find each pitcher's nearest neighbours."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.operators.joins import skew_join
from moundmart.operators.nearest import nearest_neighbours
from moundmart.sources.folders import materialize


def cluster_styles(pitch_mixes: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each pitcher's k-means cluster and distance to the cluster centroid."""
    points = materialize(pitch_mixes).withColumn("features", array_to_vector("mix"))
    if points.isEmpty():
        return points.selectExpr(
            "pitcher_key", "pitches", "0 AS style", "0D AS distance"
        )
    # The block solver fails when there are fewer distinct pitch mixes than clusters.
    k_means = KMeans(
        k=num_clusters, seed=0, tol=1e-3, solver="row", predictionCol="style"
    )
    clustered = k_means.fit(points).transform(points)
    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    centroids = clustered.groupBy("style").agg(centroid.alias("centre"))
    diffs = F.zip_with("mix", "centre", lambda value, mean: value - mean)
    distance = F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x * x))
    return skew_join(clustered, centroids, ["style"]).select(
        "pitcher_key", "pitches", "style", distance.alias("distance")
    )


def find_similar_pitchers(
    pitch_mixes: DataFrame, k: int = 5, slack: float = 0.015
) -> DataFrame:
    """Return each pitcher's `k` nearest neighbours by pitch mix, with error at most `slack`."""
    points = materialize(pitch_mixes.selectExpr("pitcher_key AS id", "mix AS vector"))
    neighbours = nearest_neighbours(points, k, slack)
    return neighbours.toDF("pitcher_key", "place", "neighbour_key", "distance")
