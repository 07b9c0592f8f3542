"""Anomaly detectors: functions from trusted records to one row per finding."""

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.thresholds import DEFAULT_THRESHOLDS, ThresholdRule, Thresholds
from skysieve.functions.times import MAX_GAP_SECONDS, seconds_between
from skysieve.primitives.blocks import with_previous
from skysieve.primitives.joins import join_as_of
from skysieve.primitives.shaping import alias_columns, stack_rows
from skysieve.schema import EVENT_KEYS

Detector = Callable[[DataFrame], DataFrame]

ANOMALY_COLUMNS = {
    "satellite_id": "string",
    "timestamp": "timestamp",
    "metric": "string",
    "value": "double",
    "threshold": "double",
    "direction": "string",
}

JUMP_LIMITS = MappingProxyType(
    {"cpu_temperature": 15.0, "battery_voltage": 0.4, "signal_strength_db": 20.0}
)

_EARTH_RADIUS_KM = 6371.0


def threshold_anomalies(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Give one row per record and violated rule, followed by the record's columns to ``keep``."""
    anomalous = records.filter(thresholds.any_violated())
    return _find_violations(
        anomalous, {rule: F.lit(rule.limit) for rule in thresholds.rules}, keep
    )


def run_detector(
    records: DataFrame, detector: Detector = threshold_anomalies
) -> DataFrame:
    """Run any detector, refusing it before any work is done if its output has another shape."""
    found = detector(records)
    if not isinstance(found, DataFrame):
        raise TypeError(
            f"a detector must return a DataFrame, not {type(found).__name__}"
        )
    lacking = [
        " ".join(column)
        for column in ANOMALY_COLUMNS.items()
        if column not in found.dtypes
    ]
    if lacking:
        raise TypeError(f"the detector's output lacks {', '.join(lacking)}")
    return found.select(*ANOMALY_COLUMNS)


def sudden_jumps(
    records: DataFrame,
    limits: Mapping[str, float] = JUMP_LIMITS,
    within_seconds: int = 120,
) -> DataFrame:
    """Find readings that differ from a recent previous one by more than their limit.

    ``value`` is the change to six decimals, so that a jump of exactly the limit is no anomaly.
    """
    changes = with_previous(records, list(limits), within_seconds).select(
        *EVENT_KEYS,
        stack_rows(
            {
                "metric": name,
                "change": F.col(name) - F.col("previous")[name],
                "limit": float(limit),
            }
            for name, limit in limits.items()
        ),
    )
    value = F.round("change", 6)
    limit = F.col("limit")
    return changes.filter((F.abs("change") > limit) & (F.abs(value) > limit)).select(
        *EVENT_KEYS,
        "metric",
        value.alias("value"),
        (F.signum("change") * limit).alias("threshold"),
        F.when(F.col("change") > 0, ">").otherwise("<").alias("direction"),
    )


def detect_position_jumps(
    records: DataFrame, max_speed: float = 12.0, min_km: float = 50.0
) -> DataFrame:
    """Find positions that lie further from the previous one than any orbit could have carried them.

    ``value`` is the implied speed of the ground track in km/s; low orbits reach about 8. Steps
    under ``min_km`` are put down to the precision of positions and clocks.
    """
    north = F.radians("latitude")
    was_north = F.radians("previous.latitude")
    turn = F.radians(F.col("longitude") - F.col("previous.longitude"))
    cosine = F.sin(north) * F.sin(was_north) + F.cos(north) * F.cos(was_north) * F.cos(
        turn
    )
    km = F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))) * _EARTH_RADIUS_KM
    speed = F.col("km") / seconds_between("previous.timestamp", "timestamp")
    finding = {
        "metric": "ground_speed",
        "value": speed,
        "threshold": float(max_speed),
        "direction": ">",
    }
    return (
        with_previous(records, ["latitude", "longitude"], MAX_GAP_SECONDS)
        .withColumn("km", km)
        .filter((F.col("km") >= min_km) & (speed > max_speed))
        .select(*EVENT_KEYS, *alias_columns(finding))
    )


def profile_anomalies(
    records: DataFrame, profiles: DataFrame, defaults: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect violations of the limits in force for each satellite at the time, with profile_id.

    A profile holds until the satellite's next one; of simultaneous ones the highest id counts.
    A null limit means the default, never an older profile's limit.
    """
    profile = F.struct("profile_id", *(rule.setting for rule in defaults.rules))
    changes = (
        profiles.groupBy("satellite_id", F.col("effective_from").alias("timestamp"))
        .agg(F.max(profile).alias("profile"))
        .select(*EVENT_KEYS, "profile.*")
    )
    limits = {
        rule: F.coalesce(rule.setting, F.lit(rule.limit)) for rule in defaults.rules
    }
    return _find_violations(join_as_of(records, changes), limits, ["profile_id"])


def _find_violations(
    records: DataFrame, limits: Mapping[ThresholdRule, Column], keep: Sequence[str]
) -> DataFrame:
    checks = stack_rows(
        {
            "metric": rule.metric,
            "value": F.col(rule.metric),
            "threshold": limit,
            "direction": rule.direction,
            "violated": rule.violated(limit),
        }
        for rule, limit in limits.items()
    )
    return (
        records.select(*EVENT_KEYS, checks, *keep).filter("violated").drop("violated")
    )
