"""Cluster fleet telemetry into operating regimes using k-means over standardised readings.

Spark ML's k-means uses a single random initialisation, which depends on partitioning and may
reach a poor local optimum after dozens of passes. Here one pass aggregates all records into a
coarse grid, several restarts run on that grid, and the best result needs only a few more passes
over the records to converge.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.records import varies
from skysieve.models.centres import init_centroids
from skysieve.schema import EVENT_KEYS, SENSOR_COLUMNS

# Bin edges in standard deviations. Five bins per sensor give at most 5**7 grid cells.
_GRID_EDGES = (-2.5, -0.5, 0.5, 2.5)


def cluster_operating_regimes(
    records: DataFrame,
    num_regimes: int = 6,
    seed: int = 42,
    unsettled_share: float = 0.01,
    max_passes: int = 200,
) -> DataFrame:
    """Return each record's ``regime``, numbered by descending size, and distance to its mean.

    Clustering converges once at most ``unsettled_share`` of the records are closer to the mean of
    another regime. Raises RuntimeError if that takes more than ``max_passes``. Fewer than
    ``num_regimes`` regimes are returned only if there are fewer distinct points.
    """
    points = _standardise(records)
    centroids = _init_centroids_from_grid(points, num_regimes, seed)
    if not len(centroids):
        return points.select(
            *EVENT_KEYS, F.lit(0).alias("regime"), F.lit(0.0).alias("distance")
        )

    sizes, means, _ = _assign_clusters(points, centroids, centroids)
    for _ in range(max_passes):
        if np.count_nonzero(sizes) < num_regimes and (
            split := _split_widest_cluster(points, centroids)
        ):
            widest, low, high = split
            other_means = means[(sizes > 0) & (np.arange(len(sizes)) != widest)]
            centroids = np.vstack([other_means, low, high])
            sizes, means, _ = _assign_clusters(points, centroids, centroids)
            continue
        next_sizes, next_means, num_reassigned = _assign_clusters(
            points, means, centroids
        )
        if num_reassigned <= unsettled_share * sizes.sum():
            break
        centroids = means
        sizes = next_sizes
        means = next_means
    else:
        raise RuntimeError(f"the regimes have not settled after {max_passes} passes")

    size_order = np.lexsort([*means.round(6).T, -sizes])
    mean_exprs = [f"mean[{i}]" for i in range(len(SENSOR_COLUMNS))]
    return (
        points.withColumn("centre", _nearest_centroid(centroids))
        .withColumn("mean", F.lit(means.tolist())[F.col("centre")])
        .select(
            *EVENT_KEYS,
            F.lit(size_order.argsort().tolist())[F.col("centre")].alias("regime"),
            F.sqrt(_squared_distance(mean_exprs)).alias("distance"),
        )
    )


def _standardise(records: DataFrame) -> DataFrame:
    stddev_exprs = (F.when(varies(name), F.stddev_pop(name)) for name in SENSOR_COLUMNS)
    means, stddevs = records.agg(
        F.array(*map(F.avg, SENSOR_COLUMNS)), F.array(*stddev_exprs)
    ).first()
    scaled = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(SENSOR_COLUMNS, means, stddevs)
    }
    return records.withColumns(scaled).select(*EVENT_KEYS, *SENSOR_COLUMNS)


def _squared_distance(coordinates: list[str]) -> Column:
    """Return the squared Euclidean distance to ``coordinates``, given as SQL expressions."""
    diffs = [
        f"({name} - ({coordinate}))"
        for name, coordinate in zip(SENSOR_COLUMNS, coordinates)
    ]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    literals = [
        [f"{value!r}D" for value in centroid] for centroid in centroids.tolist()
    ]
    distances = F.array(*map(_squared_distance, literals))
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _assign_clusters(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the size and mean of each cluster, and the number of reassigned points."""
    clusters = (
        points.withColumns(
            {
                "centre": _nearest_centroid(centroids),
                "previous": _nearest_centroid(prev_centroids),
            }
        )
        .groupBy("centre")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, SENSOR_COLUMNS)).alias("mean"),
            F.count_if(F.col("centre") != F.col("previous")).alias("moved"),
        )
        .collect()
    )
    sizes = np.zeros(len(centroids), dtype=int)
    means = centroids.copy()
    for cluster in clusters:
        sizes[cluster.centre], means[cluster.centre] = cluster.size, cluster.mean
    return sizes, means, sum(cluster.moved for cluster in clusters)


def _split_widest_cluster(points: DataFrame, centroids: np.ndarray) -> tuple | None:
    """Return the index of the cluster with the largest scatter and two distinct points from it.

    Return None if no cluster contains two distinct points.
    """
    point = F.array(*SENSOR_COLUMNS)
    return (
        points.groupBy(_nearest_centroid(centroids).alias("centre"))
        .agg(
            F.min(point).alias("low"),
            F.max(point).alias("high"),
            (sum(map(F.var_pop, SENSOR_COLUMNS)) * F.count("*")).alias("scatter"),
        )
        .filter(F.col("low") != F.col("high"))
        .orderBy(F.round("scatter", 6).desc(), "low")
        .select("centre", "low", "high")
        .first()
    )


def _init_centroids_from_grid(
    points: DataFrame, num_regimes: int, seed: int
) -> np.ndarray:
    """Run weighted k-means++ on the means of the grid cells several times and keep the best."""
    bins = [
        sum((F.col(name) > edge).cast("int") for edge in _GRID_EDGES)
        for name in SENSOR_COLUMNS
    ]
    cell_id = sum(
        bin_index * (len(_GRID_EDGES) + 1) ** i for i, bin_index in enumerate(bins)
    )
    summary = points.groupBy(cell_id.alias("cell")).agg(
        F.count("*"), *map(F.avg, SENSOR_COLUMNS)
    )
    cells = np.array(sorted(summary.collect()), dtype=float)
    if not len(cells):
        return cells
    return init_centroids(cells[:, 2:].round(9), cells[:, 1], num_regimes, seed)
