"""Clustering of sites by their hourly order distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns
from tillbook.functions.clock import utc_hour
from tillbook.plans.facts import read_orders_with_local_time
from tillbook.session import run_concurrently
from tillbook.sources.folders import checkpoint
from tillbook.sources.warehouse import Warehouse

HOURS = range(24)
_KMEANS_RUNS = 3


def hourly_profiles(orders: DataFrame) -> DataFrame:
    """Return each site's ``profile`` (share of orders per local hour) and its busiest hour."""
    hourly_counts = F.array(*(F.expr(f"count_if(hour = {hour})") for hour in HOURS))
    site_counts = (
        orders.withColumn("hour", utc_hour("local_time"))
        .groupBy("location_name")
        .agg(*alias_columns(order_count=F.count("*"), by_hour=hourly_counts))
    )
    return site_counts.select(
        "location_name",
        "order_count",
        *alias_columns(
            busiest_hour=(F.array_position("by_hour", F.array_max("by_hour")) - 1).cast(
                "int"
            ),
            profile=F.transform(
                "by_hour", lambda hourly_count: hourly_count / F.col("order_count")
            ),
        ),
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster_id`` from the lowest-cost of several k-means runs, as one run can converge to a poor local optimum."""
    features = checkpoint(profiles.withColumn("features", array_to_vector("profile")))
    if len(features.select("profile").distinct().take(2)) < 2:
        return features.drop("features").withColumn("cluster_id", F.lit(0))
    estimators = [
        KMeans(k=clusters, seed=seed, predictionCol="cluster_id")
        for seed in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(
        features.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return the site count and mean profile of each cluster."""
    mean_profile = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in HOURS))
    return clustered.groupBy("cluster_id").agg(
        *alias_columns(site_count=F.count("*"), mean_profile=mean_profile)
    )


def cluster_sites_by_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster sites by hourly order profile and write a summary of each cluster to ``site_clusters``."""
    clustered = cluster_profiles(
        hourly_profiles(read_orders_with_local_time(spark, data_dir)), clusters
    )
    Warehouse(spark, output_dir).replace("site_clusters", describe_clusters(clustered))
    return clustered.drop("profile")
