"""Fault signature detection by k-means clustering of per-episode sensor features."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.thresholds import DEFAULT_THRESHOLDS, Thresholds
from skysieve.functions.times import (
    MAX_GAP_SECONDS,
    period_index,
    seconds_between,
    add_seconds,
)
from skysieve.models.centres import init_centroids
from skysieve.primitives.joins import join_lookup
from skysieve.primitives.runs import sessionize_spans
from skysieve.primitives.shaping import create_small_table
from skysieve.schema import SENSOR_COLUMNS
from skysieve.session import checkpoint

# Feature weight per phase. lead_up and aftermath are the five minutes before and after an episode.
_PHASE_WEIGHTS = {
    "lead_up": 0.5,
    "first_half": 1.0,
    "second_half": 1.0,
    "aftermath": 0.5,
}

# Absolute z-scores up to this value, such as normal orbital variation, are treated as zero.
_NOISE_FLOOR = 1.5

# Scale of the tanh applied above the noise floor, so that pattern matters more than magnitude.
_SATURATION = 3.0

# A description lists a sensor if the magnitude of its scaled deviation (-1 to 1) exceeds this.
_MIN_NOTABLE_DEVIATION = 0.35

# Features are quantised to multiples of this, so that their sums are exact in any order.
_RESOLUTION = 2.0**-12

# Episodes sampled to initialise centroids, and the centroid shift below which k-means stops.
_INIT_SAMPLE_SIZE = 2_000
_CONVERGENCE_TOLERANCE = 0.01

_EPISODE_COLUMNS = ["satellite_id", "started_at", "ended_at", "anomalous_records"]


def cluster_fault_signatures(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    signatures: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Assign each fault episode a signature, numbered by descending frequency.

    Multi-record and single-record episodes are clustered separately, each into at most
    ``signatures`` clusters. Clusters with the same description share a signature. Each row also
    includes that description, the signature's episode and satellite counts, and the episode's
    ``distance`` from its cluster centroid. A large distance indicates a novel fault.
    """
    spark = records.sparkSession
    features = checkpoint(build_episode_features(records, thresholds))
    is_multi_record = F.col("anomalous_records") > 1
    clustered = _cluster_episodes(
        features.filter(is_multi_record), "lasting", signatures, seed
    ).union(
        _cluster_episodes(
            features.filter(~is_multi_record), "momentary", signatures, seed
        )
    )
    counts = clustered.groupBy("description").agg(
        F.count("*"), F.count_distinct("satellite_id")
    )
    by_frequency = sorted(counts.collect(), key=lambda row: (-row[1], row[0]))
    signature_lookup = create_small_table(
        spark,
        [(rank, *row) for rank, row in enumerate(by_frequency)],
        "signature int, description string, signature_episodes long, signature_satellites long",
    )
    return clustered.join(F.broadcast(signature_lookup), "description").select(
        *_EPISODE_COLUMNS, *signature_lookup.columns, "distance"
    )


def build_episode_features(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build each episode's ``course`` feature vector: deviation from baseline per phase and sensor.

    Anomalous records are sessionized per satellite across all metrics, so a fault that violates
    several thresholds is one episode. Per-satellite baselines make satellites comparable.
    """
    timestamp = F.col("timestamp")
    time_bucket = period_index("timestamp", MAX_GAP_SECONDS)
    padded_start = add_seconds("started_at", -MAX_GAP_SECONDS)
    padded_end = add_seconds("ended_at", MAX_GAP_SECONDS)
    # Episodes are more than one time bucket apart, so a record joins to at most four of them.
    episode_buckets = F.sequence(
        period_index(padded_start, MAX_GAP_SECONDS),
        period_index(padded_end, MAX_GAP_SECONDS),
    )
    episode_records = join_lookup(
        records.withColumn("slot", time_bucket),
        _find_episodes(records, thresholds).withColumn(
            "slot", F.explode(episode_buckets)
        ),
        ["satellite_id", "slot"],
        spread=None,
        where=timestamp.between(padded_start, padded_end),
    )
    is_first_half = seconds_between("started_at", timestamp) <= seconds_between(
        timestamp, "ended_at"
    )
    phase = (
        F.when(timestamp < F.col("started_at"), "lead_up")
        .when(timestamp > F.col("ended_at"), "aftermath")
        .when(is_first_half, "first_half")
        .otherwise("second_half")
    )
    phase_means = (
        F.avg(F.when(F.col("phase") == phase_name, F.col(sensor))).alias(
            f"{sensor}_{phase_name}"
        )
        for phase_name in _PHASE_WEIGHTS
        for sensor in SENSOR_COLUMNS
    )
    baselines = (
        records.filter(~thresholds.any_violated())
        .groupBy("satellite_id")
        .agg(
            *(
                F.array(F.avg(sensor), F.stddev_pop(sensor)).alias(sensor)
                for sensor in SENSOR_COLUMNS
            )
        )
    )
    features = [
        _scaled_deviation(sensor, phase_name) * _PHASE_WEIGHTS[phase_name]
        for phase_name in _PHASE_WEIGHTS
        for sensor in SENSOR_COLUMNS
    ]
    features = [F.rint(value / _RESOLUTION) * _RESOLUTION for value in features]
    episodes = (
        episode_records.withColumn("phase", phase)
        .groupBy(*_EPISODE_COLUMNS)
        .agg(*phase_means)
    )
    return join_lookup(
        episodes, baselines, ["satellite_id"], "left", spread="started_at"
    ).select(*_EPISODE_COLUMNS, F.array(*features).alias("course"))


def _find_episodes(records: DataFrame, thresholds: Thresholds) -> DataFrame:
    bucket_spans = (
        records.filter(thresholds.any_violated())
        .groupBy("satellite_id", period_index("timestamp", MAX_GAP_SECONDS))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("records"),
        )
    )
    return (
        sessionize_spans(
            bucket_spans, ["satellite_id"], lambda gap: gap <= MAX_GAP_SECONDS
        )
        .groupBy("satellite_id", "chain")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("records").alias("anomalous_records"),
        )
    )


def _scaled_deviation(sensor: str, phase: str) -> Column:
    """Scale a sensor's mean z-score in a phase to [-1, 1], or return 0 if it is null."""
    mean = F.col(f"{sensor}_{phase}")
    if phase == "second_half":
        mean = F.coalesce(mean, f"{sensor}_first_half")
    z_score = (mean - F.col(sensor)[0]) / F.greatest(F.col(sensor)[1], F.lit(1e-6))
    excess = F.greatest(F.abs(z_score) - _NOISE_FLOOR, F.lit(0.0))
    return F.zeroifnull(F.signum(z_score) * F.tanh(excess / _SATURATION))


def _cluster_episodes(
    features: DataFrame, duration_label: str, max_clusters: int, seed: int
) -> DataFrame:
    """Return the ``description`` of and ``distance`` to each episode's nearest k-means centroid.

    Centroids are initialised from a sample selected by episode key hash, then fitted on all
    episodes until convergence.
    """
    sample = (
        features.orderBy(F.xxhash64(*_EPISODE_COLUMNS))
        .limit(_INIT_SAMPLE_SIZE)
        .collect()
    )
    points = np.array(
        [row.course for row in sample]
        or [[0.0] * len(_PHASE_WEIGHTS) * len(SENSOR_COLUMNS)]
    )
    centroids = init_centroids(points, np.ones(len(points)), max_clusters, seed)
    mean_vector = F.array(
        *(F.avg(F.col("course")[index]) for index in range(points.shape[1]))
    )
    while True:
        previous_centroids = centroids.copy()
        assigned = features.withColumn("nearest", _nearest_centroid(centroids))
        for cluster, mean in (
            assigned.groupBy("nearest.cluster").agg(mean_vector).collect()
        ):
            centroids[cluster] = mean
        if np.abs(centroids - previous_centroids).max() < _CONVERGENCE_TOLERANCE:
            break
    descriptions = F.lit(
        [f"{duration_label}: {_describe_centroid(centroid)}" for centroid in centroids]
    )
    description = F.get(descriptions, "nearest.cluster").alias("description")
    return assigned.select(*_EPISODE_COLUMNS, description, "nearest.distance")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def compute_distance(centroid: Column, cluster: Column) -> Column:
        squared_diffs = F.zip_with("course", centroid, lambda a, b: (a - b) * (a - b))
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(distance.alias("distance"), cluster.alias("cluster"))

    centroid_array = F.from_json(F.lit(str(centroids.tolist())), "array<array<double>>")
    return F.array_min(F.transform(centroid_array, compute_distance))


def _describe_centroid(centroid: np.ndarray) -> str:
    phases = dict(
        zip(_PHASE_WEIGHTS, centroid.reshape(len(_PHASE_WEIGHTS), len(SENSOR_COLUMNS)))
    )
    episode_deviations = (phases["first_half"] + phases["second_half"]) / 2
    sensor_labels = [
        f"{sensor} {'high' if deviation > 0 else 'low'}"
        for sensor, deviation in zip(SENSOR_COLUMNS, episode_deviations)
        if abs(deviation) > _MIN_NOTABLE_DEVIATION
    ]
    return ", ".join(sensor_labels) or "mixed"
