"""Per-satellite sensor baselines by orbit phase, and the time windows that deviate from them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.thresholds import DEFAULT_THRESHOLDS, Thresholds
from skysieve.functions.times import MAX_GAP_SECONDS, period_index, seconds_between
from skysieve.primitives.blocks import with_previous
from skysieve.primitives.joins import join_lookup
from skysieve.primitives.running import with_global_index
from skysieve.schema import EVENT_KEYS, SENSOR_COLUMNS
from skysieve.session import checkpoint

# A typical low Earth orbit period. A different period only distorts the phase, and does so
# identically in every orbit.
_ORBIT_SECONDS = 5_700

# The interquartile range of a standard normal distribution.
_STANDARD_NORMAL_IQR = 1.349

# Z-scores are clipped to this magnitude so that a single spike cannot dominate a window's score.
_MAX_Z_SCORE = 8.0

_MIN_RECORDS = 5


def with_orbit_phase(records: DataFrame) -> DataFrame:
    """Add ``phase``, from 0 to 1 between two southward crossings of the equator.

    The height above the equatorial plane is sinusoidal, so the angle is derived from the height
    and its rate of change. The phase is null for a record that follows a telemetry gap.
    """
    height = F.sin(F.radians("latitude"))
    prev_height = F.sin(F.radians("previous.latitude"))
    angle_delta = seconds_between("previous.timestamp", "timestamp") * (
        math.tau / _ORBIT_SECONDS
    )
    angle = (
        F.atan2((height + prev_height) / 2, (height - prev_height) / angle_delta)
        + angle_delta / 2
    )
    lagged = with_previous(records, ["latitude"], MAX_GAP_SECONDS)
    return lagged.withColumn("phase", F.pmod(angle / math.tau + 0.5, F.lit(1.0))).drop(
        "previous"
    )


def compute_orbit_z_scores(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, num_arcs: int = 24
) -> DataFrame:
    """Convert each reading to a z-score against the baseline for its orbit phase.

    Baselines are estimated per satellite and orbit arc from nominal records within all thresholds.
    Operating mode effects are estimated across the fleet. Readings without a baseline are null.
    """
    binned = checkpoint(
        with_orbit_phase(records).select(
            *EVENT_KEYS,
            *SENSOR_COLUMNS,
            "operating_mode",
            thresholds.any_violated().alias("anomalous"),
            F.floor(F.col("phase") * num_arcs).alias("arc"),
        )
    )
    is_normal = ~F.col("anomalous")
    arc_keys = ["satellite_id", "arc"]
    arc_baselines = _estimate_baselines(
        binned.filter(is_normal & (F.col("operating_mode") == "NOMINAL")), arc_keys
    )
    # An arc with few records may underestimate its spread, so floor it at the satellite average.
    satellite_window = Window.partitionBy("satellite_id")
    spread_cols = [f"{name}_spread" for name in SENSOR_COLUMNS]
    arc_baselines = arc_baselines.withColumns(
        {n: F.greatest(n, F.avg(n).over(satellite_window)) for n in spread_cols}
    )
    arc_z_scores = _standardise(binned, arc_baselines, arc_keys)
    mode_baselines = _estimate_baselines(
        arc_z_scores.filter(is_normal), ["operating_mode"]
    )
    return _standardise(arc_z_scores, mode_baselines, ["operating_mode"])


def rank_unusual_sequences(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    window_seconds: int = 900,
) -> DataFrame:
    """Rank time windows with no threshold violations by their deviation from the orbit baseline.

    ``score`` is the root mean square of the clipped `compute_orbit_z_scores` over all sensors, so
    about 1 for a typical window. leading_metric is the sensor that deviates most, and
    leading_departure is its mean z-score.

    A record can be scored only if its arc has a baseline. A window with few judged_records is
    flagged as ``sparse`` and ranked after the others, and one with none has a null score.
    """
    clipped = {
        name: F.signum(name) * F.least(F.abs(name), F.lit(_MAX_Z_SCORE))
        for name in SENSOR_COLUMNS
    }
    sensor_stats = [
        F.struct(
            F.zeroifnull(F.avg(clipped[name] * clipped[name])).alias("square"),
            F.lit(name).alias("metric"),
            F.avg(name).alias("departure"),
        )
        for name in SENSOR_COLUMNS
    ]
    mean_square = F.aggregate(
        "sensors", F.lit(0.0), lambda acc, x: acc + x["square"]
    ) / len(SENSOR_COLUMNS)
    top_sensor = F.array_max("sensors")
    has_scores = F.col("judged_records") > 0
    window_scores = (
        compute_orbit_z_scores(records, thresholds)
        .groupBy("satellite_id", period_index("timestamp", window_seconds))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("records"),
            F.count(F.coalesce(*SENSOR_COLUMNS)).alias("judged_records"),
            F.bool_or("anomalous").alias("anomalous"),
            F.array(*sensor_stats).alias("sensors"),
        )
        .filter(~F.col("anomalous"))
        .withColumns(
            {
                "sparse": F.col("judged_records") < _MIN_RECORDS,
                "score": F.when(has_scores, F.sqrt(mean_square)),
                "leading_metric": F.when(has_scores, top_sensor["metric"]),
                "leading_departure": top_sensor["departure"],
            }
        )
    )
    columns = [
        "satellite_id",
        "started_at",
        "ended_at",
        "records",
        "judged_records",
        "sparse",
    ]
    columns += ["score", "leading_metric", "leading_departure"]
    sort_keys = ["sparse", F.desc("score"), "satellite_id", "started_at"]
    ranked = with_global_index(window_scores.select(columns), sort_keys)
    return ranked.select((F.col("position") + 1).alias("place"), *columns)


def _estimate_baselines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each sensor's centre (median) and spread (scaled IQR), both robust to faults."""

    def centre_and_spread(name: str) -> list[Column]:
        quartiles = F.percentile_approx(name, [0.25, 0.5, 0.75], 1000)
        spread = (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR
        return [quartiles[1].alias(f"{name}_centre"), spread.alias(f"{name}_spread")]

    aggregates = [expr for name in SENSOR_COLUMNS for expr in centre_and_spread(name)]
    baselines = df.groupBy(*keys).agg(F.count("*").alias("seen"), *aggregates)
    return baselines.filter(F.col("seen") >= _MIN_RECORDS).drop("seen")


def _standardise(df: DataFrame, baselines: DataFrame, keys: Sequence[str]) -> DataFrame:
    scaled = {
        name: F.try_divide(F.col(name) - F.col(f"{name}_centre"), f"{name}_spread")
        for name in SENSOR_COLUMNS
    }
    return (
        join_lookup(df, baselines, keys, "left").withColumns(scaled).select(*df.columns)
    )
