"""Cluster timeouts into resource profiles, such as blocked, CPU-bound, read-heavy or write-heavy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.clock import SECOND
from stallwatch.operators.layout import create_literal_df, spread
from stallwatch.scratch import materialize_and_count, new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.tables import Table

RESOURCES = ("cpu_time", "physical_reads", "logical_reads", "writes")
ASSIGNMENT_SCHEMA = "id bigint, cluster bigint, distance double"
PROFILE_SCHEMA = ", ".join(
    [
        "cluster bigint",
        "timeouts bigint",
        *(f"mean_{name} double" for name in RESOURCES),
    ]
)

Centroids = Sequence[Sequence[float]]

_GRID_STEP = 0.25
_RESTARTS = 3

# Stop iterating once at most this fraction of the points would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.002


def build_resource_features(history: DataFrame) -> DataFrame:
    """Compute ``ln(1 + usage per second)`` of every resource for each timeout with complete metrics."""
    valid_df = history.dropna(subset=RESOURCES).filter(
        (F.col("duration") > 0) & (F.least(*RESOURCES) >= 0)
    )
    seconds = F.col("duration") / SECOND
    return valid_df.select(
        "id", *(F.log1p(F.col(name) / seconds).alias(name) for name in RESOURCES)
    )


def cluster_points(
    points: DataFrame, k: int = 4, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return the ``(id, cluster, distance)`` assignments and each cluster's size and mean.

    ``distance`` is measured to the cluster mean. Initial centroids are fitted on a weighted grid whose size does not
    depend on the number of points. The best fit is then refined on the full data, with one ``k``-row aggregation per
    iteration. Every iteration lowers the sum of squared distances, which guarantees convergence.
    """
    spark = points.sparkSession
    points, num_points = materialize_and_count(spread(points))
    if not num_points:
        return create_literal_df(spark, ASSIGNMENT_SCHEMA), create_literal_df(
            spark, PROFILE_SCHEMA
        )
    centroids = _find_initial_centroids(points, k, seed)
    while True:
        centroids, clusters = _reseed_empty_clusters(points, centroids, k)
        cluster_id = _nearest_centroid(centroids)["cluster"]
        means = [cluster[2:] for cluster in clusters]
        if (
            points.filter(cluster_id != _nearest_centroid(means)["cluster"]).count()
            <= _CONVERGENCE_TOLERANCE * num_points
        ):
            break
        centroids = means
    distance = F.sqrt(
        F.get(F.array(*map(_squared_distance, means)), F.col("cluster").cast("int"))
    )
    assignments = points.withColumn("cluster", cluster_id).select(
        "id", "cluster", distance.alias("distance")
    )
    return assignments, create_literal_df(spark, PROFILE_SCHEMA, clusters)


def _squared_distance(centre: Sequence[float]) -> Column:
    differences = (f"({name} - {value!r}D)" for name, value in zip(RESOURCES, centre))
    return F.expr(
        " + ".join(f"{difference} * {difference}" for difference in differences)
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = (
        F.struct(
            _squared_distance(centroid).alias("squared"),
            F.lit(index).cast("bigint").alias("cluster"),
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*distances))


def _find_initial_centroids(points: DataFrame, k: int, seed: int) -> Centroids:
    cells = (F.floor(F.col(name) / _GRID_STEP) for name in RESOURCES)
    grid = points.groupBy(*cells).agg(
        F.array(*map(F.avg, RESOURCES)).alias("features"), F.count("*").alias("weight")
    )
    grid, cell_count = materialize_and_count(grid)
    if cell_count <= k:
        return sorted(cell.features for cell in grid.collect())
    grid = grid.withColumn("features", array_to_vector(F.col("features")))
    models = (
        KMeans(k=k, weightCol="weight", seed=seed + restart, tol=1e-2).fit(grid)
        for restart in range(_RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, k: int
) -> tuple[Centroids, list[tuple]]:
    """Return centroids whose clusters are all non-empty, along with each cluster's ``(cluster, size, *mean)``.

    A missing or empty cluster is reseeded with the point farthest from its nearest centroid, unless every point
    already coincides with a centroid.
    """
    while True:
        nearest = _nearest_centroid(centroids)
        farthest_agg = F.max(F.struct(nearest["squared"], *RESOURCES)).alias("farthest")
        clusters = points.groupBy(nearest["cluster"].alias("cluster"))
        cluster_stats = sorted(
            clusters.agg(F.count("*"), *map(F.avg, RESOURCES), farthest_agg).collect()
        )
        squared_distance, *farthest_point = max(row.farthest for row in cluster_stats)
        new_centroids = (
            [farthest_point] if len(cluster_stats) < k and squared_distance > 0 else []
        )
        if len(cluster_stats) == len(centroids) and not new_centroids:
            return centroids, [row[:-1] for row in cluster_stats]
        centroids = [centroids[row.cluster] for row in cluster_stats] + new_centroids


def resource_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster timeouts into four resource profiles, write their means and sizes, and return the assignments."""
    assignments, profiles = cluster_points(
        build_resource_features(Inputs(spark, data_dir, output_dir).history)
    )
    Table(
        spark,
        f"{output_dir or new_scratch_path(spark, 'clusters')}/resource_profiles",
        PROFILE_SCHEMA,
    ).write(profiles)
    return assignments
