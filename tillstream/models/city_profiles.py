"""Clustering of cities by their hourly order distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import hour_of_day
from tillstream.functions.keys import LOCATION_COLUMNS
from tillstream.sources.scratch import materialize

_HOURS = range(24)


def build_hourly_profiles(orders: DataFrame, min_orders: int = 20) -> DataFrame:
    """Build a ``profile`` of order shares by UTC hour for cities with at least ``min_orders``."""
    hourly_counts = F.array(*(F.expr(f"count_if(hour = {hour})") for hour in _HOURS))
    return (
        orders.dropna(subset=list(LOCATION_COLUMNS))
        .withColumn("hour", hour_of_day("ts_ms"))
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.count("*").alias("orders"), hourly_counts.alias("profile"))
        .filter(F.col("orders") >= min_orders)
        .withColumn(
            "profile", F.transform("profile", lambda count: count / F.col("orders"))
        )
    )


def cluster_cities(
    orders: DataFrame, num_clusters: int = 6, min_orders: int = 20, seed: int = 1
) -> DataFrame:
    """Return each city's k-means ``cluster_no`` and its ``distance`` to the cluster centroid."""
    profiles = materialize(build_hourly_profiles(orders, min_orders))
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_no", F.lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector("profile"))
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            tol=1e-6,
            solver="row",
            predictionCol="cluster_no",
        )
        clustered = kmeans.fit(features).transform(features)

    centroids = clustered.groupBy("cluster_no").agg(
        F.array(*(F.expr(f"avg(profile[{hour}])") for hour in _HOURS)).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_no").select(
        *LOCATION_COLUMNS, "orders", "cluster_no", distance.alias("distance")
    )
