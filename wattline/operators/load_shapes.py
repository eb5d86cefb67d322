"""Households grouped by when in the day they use energy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.usage import usable_readings

CLUSTERS = 3
HOURS = range(24)


def load_profiles(r: DataFrame) -> DataFrame:
    """``lcl_id`` and ``profile``: the household's mean kWh in each hour of day
    as a share of the sum of the 24 means.  Households whose sum is not positive
    have no profile."""
    hourly = usable_readings(r).groupBy("lcl_id", "hour").agg(F.avg("kwh").alias("mean_kwh"))
    means = hourly.groupBy("lcl_id").agg(*[
        F.coalesce(F.max(F.when(F.col("hour") == h, F.col("mean_kwh"))), F.lit(0.0)).alias(f"h{h}")
        for h in HOURS])
    total = sum((F.col(f"h{h}") for h in HOURS[1:]), F.col("h0"))
    return (means.withColumn("total", total).filter("total > 0")
            .select("lcl_id", F.array(*[F.col(f"h{h}") / F.col("total") for h in HOURS])
                    .alias("profile")))


def assign_clusters(profiles: DataFrame, clusters: int = CLUSTERS, tries: int = 20) -> DataFrame:
    """Add ``cluster`` (from 1) to each profile by k-means.

    ``profiles`` is read once per iteration, so pass a stored table.  A start
    that leaves a cluster empty although there are enough different profiles is
    tried again with another seed.
    """
    different = profiles.select("profile").distinct().limit(clusters).count()
    points = profiles.withColumn("features", array_to_vector("profile"))
    if different == 0:
        return profiles.withColumn("cluster", F.lit(None).cast("int"))
    for seed in range(tries):
        model = KMeans(k=clusters, seed=seed, maxIter=200, tol=1e-9, initSteps=5).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) >= different:
            break
    return model.transform(points).select(
        "lcl_id", "profile", (F.col("prediction") + 1).cast("int").alias("cluster"))


def cluster_profiles(assigned: DataFrame) -> DataFrame:
    """Per cluster: its number of households and its ``centre``, the mean of
    their profiles."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("households"),
        F.array(*[F.avg(F.get("profile", F.lit(h))) for h in HOURS]).alias("centre"))


def distances(assigned: DataFrame, centres: DataFrame) -> DataFrame:
    """Each household's cluster and its distance from the cluster's centre."""
    squares = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return (assigned.join(centres.select("cluster", "centre"), "cluster")
            .select("lcl_id", "cluster", distance.alias("distance")))
