"""Cluster locations by their day-of-week reporting patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistrata.operators.series import location_date_window, with_daily_increases
from epistrata.sources.scratch import materialize
from epistrata.tables import LOCATION

WEEKDAYS = range(7)
SATURDAY, SUNDAY = 5, 6
# Round profiles to this many decimal places so that floating-point noise does not make equal profiles distinct.
PROFILE_DECIMALS = 12

Centroids = list[list[float]]


def build_weekday_profiles(reports: DataFrame) -> DataFrame:
    """Return each location's mean new cases per day of the week, Monday first, normalized to sum to 1.

    Only reports with a report on the previous day are used, since other increases span several days. Locations
    need data for all seven days of the week and a positive total.
    """
    is_consecutive_day = (
        F.datediff("report_date", F.lag("report_date").over(location_date_window()))
        == 1
    )
    means = [
        F.avg(F.when(F.weekday("report_date") == day, F.col("new_confirmed")))
        for day in WEEKDAYS
    ]
    return (
        with_daily_increases(reports)
        .withColumn("follows_a_day", is_consecutive_day)
        .filter("follows_a_day")
        .groupBy(*LOCATION)
        .agg(F.array(*means).alias("means"), sum(means[1:], means[0]).alias("week"))
        .filter("week > 0")
        .select(
            *LOCATION,
            F.transform("means", lambda mean: mean / F.col("week")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add the k-means ``cluster`` of each profile. Cluster 0 has the lowest weekend share.

    K-means can converge to a poor local optimum, so the lowest-cost centroids are selected from several seeded runs
    and a baseline of weekend-share quantile buckets. No cluster is empty if there are enough distinct profiles.
    """
    rounded_profile = F.transform(
        "profile", lambda share: F.round(share, PROFILE_DECIMALS)
    )
    points = materialize(profiles.withColumn("point", rounded_profile), "profiles")
    baseline = _init_centroids_by_weekend_share(points, num_clusters)
    if not baseline:
        return points.select(*profiles.columns, F.lit(0).alias("cluster"))

    features = points.select(array_to_vector(F.col("point")).alias("features"))
    models = [
        KMeans(k=num_clusters, seed=seed).fit(features) for seed in range(num_runs)
    ]
    candidates = [
        baseline,
        *(
            [centroid.tolist() for centroid in model.clusterCenters()]
            for model in models
        ),
    ]
    costs = points.select(
        *(F.sum(_nearest_centroid(centroids)["distance"]) for centroids in candidates)
    ).first()
    centroids = _reseed_empty_clusters(
        points, candidates[costs.index(min(costs))], num_clusters
    )
    centroids.sort(key=lambda centroid: centroid[SATURDAY] + centroid[SUNDAY])
    return points.select(
        *profiles.columns, _nearest_centroid(centroids)["cluster"].alias("cluster")
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's squared ``distance`` and index. Tie-breaking is independent of centroid order."""
    exprs = []
    for cluster, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(point[{day}] - {share!r}D, 2)" for day, share in enumerate(centroid)
        )
        exprs.append(
            f"struct({distance} as distance, {sorted(centroids).index(centroid)} as tie, {cluster} as cluster)"
        )
    return F.expr(f"array_min(array({', '.join(exprs)}))")


def _init_centroids_by_weekend_share(points: DataFrame, num_clusters: int) -> Centroids:
    shares = points.withColumn(
        "weekend", F.col("point")[SATURDAY] + F.col("point")[SUNDAY]
    )
    quantiles = shares.approxQuantile(
        "weekend", [bucket / num_clusters for bucket in range(1, num_clusters)], 1e-4
    )
    bucket = sum(
        ((F.col("weekend") > quantile).cast("int") for quantile in quantiles), F.lit(0)
    )
    means = F.array(*(F.avg(F.col("point")[day]) for day in WEEKDAYS))
    return sorted(
        row.centre
        for row in shares.groupBy(bucket.alias("group"))
        .agg(means.alias("centre"))
        .collect()
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Drop empty clusters and reseed from the farthest point until ``num_clusters`` exist or all distances are 0."""
    while True:
        cluster_stats = (
            points.select("point", _nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.cluster")
            .agg(F.max(F.struct("nearest.distance", "point")).alias("farthest"))
            .collect()
        )
        centroids = sorted(centroids[row.cluster] for row in cluster_stats)
        farthest = max(row.farthest for row in cluster_stats)
        if len(centroids) == num_clusters or farthest.distance == 0:
            return centroids
        centroids.append(farthest.point)
