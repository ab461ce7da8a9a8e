"""Cluster tanks by their hourly activity profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.schema import TANK_COL, TIME_COL
from ullage.sources.workspace import materialize

_HOURS = range(24)
_MAX_ITERATIONS = 300
_MAX_ATTEMPTS = 10


def build_usage_profiles(readings: DataFrame) -> DataFrame:
    """Return each tank's ``profile``: the share of its distinct timestamps per hour of the day."""
    timestamps = (
        readings.select(TANK_COL, TIME_COL)
        .distinct()
        .withColumn("hour", F.hour(TIME_COL))
    )
    hourly_shares = [
        F.count_if(F.col("hour") == hour) / F.count("*") for hour in _HOURS
    ]
    return timestamps.groupBy(TANK_COL).agg(F.array(*hourly_shares).alias("profile"))


def cluster_profiles(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each tank's ``peak_hour``, k-means cluster (``group_no``) and Euclidean ``distance``
    from the cluster centroid.
    """
    profiles = materialize(build_usage_profiles(readings), "profiles")
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        clustered = _fit_without_empty_groups(vectors, num_clusters).transform(vectors)
    else:
        clustered = profiles.withColumn("group_no", F.lit(0))

    profile = F.col("profile")
    centroids = clustered.groupBy("group_no").agg(
        F.array(*(F.avg(profile[hour]) for hour in _HOURS)).alias("centre")
    )
    squared_diffs = F.zip_with(profile, "centre", lambda x, mean: (x - mean) ** 2)
    return clustered.join(F.broadcast(centroids), "group_no").select(
        TANK_COL,
        (F.array_position(profile, F.array_max(profile)) - 1)
        .cast("int")
        .alias("peak_hour"),
        "group_no",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _fit_without_empty_groups(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=1e-9,
            maxIter=_MAX_ITERATIONS,
            predictionCol="group_no",
        ).fit(vectors)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"k-means left a group empty in {_MAX_ATTEMPTS} attempts")
