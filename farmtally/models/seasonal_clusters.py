"""Cluster sites by their seasonal production profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmtally.execution import checkpoint, run_concurrently
from farmtally.functions.quantities import median_of
from farmtally.operators.site_months import sum_figures

# K-means can converge to a poor local optimum. k-means|| initialization is usually best but is sensitive to outliers.
KMEANS_INIT_MODES = ("k-means||", "k-means||", "k-means||", "random")


def build_seasonal_profiles(site_years: DataFrame) -> DataFrame:
    """Build each site's ``profile`` of median monthly shares, using only years with twelve positive values."""

    def median_share(month_idx: Column) -> Column:
        return median_of(
            F.sort_array(
                F.transform("years", lambda year: year.figures[month_idx] / year.total)
            )
        )

    return (
        site_years.filter(F.forall("figures", lambda value: value > 0))
        .groupBy("site_id")
        .agg(
            F.collect_list(
                F.struct("figures", sum_figures(F.col("figures")).alias("total"))
            ).alias("years")
        )
        .select(
            "site_id",
            F.size("years").alias("complete_years"),
            F.transform(F.sequence(F.lit(0), F.lit(11)), median_share).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each site a ``cluster`` using the lowest-cost model from several k-means runs."""
    profiles = checkpoint(profiles)
    (has_distinct_profiles,) = profiles.agg(
        F.min("profile") != F.max("profile")
    ).first()
    if not has_distinct_profiles:
        # Spark's k-means needs at least two distinct points.
        return profiles.withColumn("cluster", F.lit(0))
    training = profiles.withColumn("features", array_to_vector("profile"))
    estimators = (
        KMeans(k=num_clusters, initMode=mode, maxIter=100, tol=1e-6, seed=n)
        for n, mode in enumerate(KMEANS_INIT_MODES, seed)
    )
    models = run_concurrently(
        profiles.sparkSession,
        (partial(estimator.fit, training) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("cluster").transform(training).drop("features")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the site count and mean profile for each cluster."""
    mean_profile = F.array(
        *(F.avg(F.col("profile")[month_idx]) for month_idx in range(12))
    )
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("sites"), mean_profile.alias("profile")
    )
