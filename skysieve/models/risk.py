"""Classifiers that score a record using its current readings and trailing-window features."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.times import to_timestamp_column, add_seconds
from skysieve.models.linear import fit_logistic_regression, one_hot_encode_mode
from skysieve.operators.safety import in_safe_mode
from skysieve.operators.verdicts import with_verdict
from skysieve.primitives.blocks import with_next_time
from skysieve.primitives.trailing import count_of, sum_of, with_trailing_aggregates
from skysieve.schema import EVENT_KEYS, SENSOR_COLUMNS
from skysieve.session import checkpoint

# Per sensor, the readings that map to stress scores of 0 and 1.
_STRESS_RANGES = {
    "cpu_temperature": (55.0, 85.0),
    "battery_voltage": (7.7, 7.1),
    "battery_temperature": (38.0, 50.0),
    "attitude_error_deg": (1.5, 5.0),
    "angular_velocity": (0.5, 2.0),
    "signal_strength_db": (-95.0, -120.0),
}

# These metrics are expected to be high during a maneuver.
_MANEUVER_SENSITIVE_METRICS = ("attitude_error_deg", "angular_velocity")

_LOOKBACK_SECONDS = 600


def predict_fault_probabilities(
    records: DataFrame, reviews: DataFrame, score_from: datetime
) -> DataFrame:
    """Train on reviewed records before ``score_from``; predict fault probability for later ones."""
    history, scoring = _build_and_split_features(records, score_from)
    training = checkpoint(with_verdict(history, reviews).filter(F.isnotnull("verdict")))
    probability = fit_logistic_regression(
        training, _feature_columns(), "verdict", penalty=0.01
    )
    return with_verdict(scoring, reviews).select(
        *EVENT_KEYS, "verdict", probability.alias("fault_probability")
    )


def predict_safe_mode_risks(
    records: DataFrame, score_from: datetime, horizon_seconds: int = 600
) -> DataFrame:
    """Estimate the risk that a satellite outside safe mode enters it within ``horizon_seconds``.

    Training ends one horizon before ``score_from`` to avoid label leakage from the scoring period.
    """

    def label_examples(df: DataFrame) -> DataFrame:
        with_safe_at = with_next_time(df, "safe_at", in_safe_mode(), horizon_seconds)
        return with_safe_at.filter(~in_safe_mode()).withColumn(
            "enters_safe", F.isnotnull("safe_at")
        )

    history, scoring = map(
        label_examples, _build_and_split_features(records, score_from)
    )
    has_full_horizon = F.col("timestamp") < add_seconds(
        to_timestamp_column(score_from), -horizon_seconds
    )
    training = checkpoint(history.filter(has_full_horizon))
    risk = fit_logistic_regression(
        training, _feature_columns(), "enters_safe", penalty=0.003
    )
    return scoring.select(*EVENT_KEYS, "enters_safe", risk.alias("risk"))


def _stress_score(name: str) -> Column:
    """Scale a reading to a stress score from 0 (normal) to 1 (maximum stress)."""
    onset, saturation = _STRESS_RANGES[name]
    score = F.least(
        F.greatest((F.col(name) - onset) / (saturation - onset), F.lit(0.0)), F.lit(1.0)
    )
    if name in _MANEUVER_SENSITIVE_METRICS:
        return F.when(F.col("operating_mode") == "MANEUVER", 0.0).otherwise(score)
    return score


def _build_and_split_features(
    records: DataFrame, split_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Add trailing-window aggregates; return the records before ``split_at`` and the rest."""
    aggregates = {
        f"recent_{name}": sum_of(_stress_score(name)) for name in _STRESS_RANGES
    }
    aggregates |= {
        "recent_safe": count_of(in_safe_mode()),
        "recent_records": count_of(F.lit(True)),
    }
    records = records.select(*EVENT_KEYS, *SENSOR_COLUMNS, "operating_mode")
    timestamp = F.col("timestamp")
    cutoff = to_timestamp_column(split_at)
    history = records.filter(timestamp < cutoff)
    scoring_with_lookback = records.filter(
        timestamp >= add_seconds(cutoff, -_LOOKBACK_SECONDS)
    )
    return (
        with_trailing_aggregates(history, _LOOKBACK_SECONDS, aggregates),
        with_trailing_aggregates(
            scoring_with_lookback, _LOOKBACK_SECONDS, aggregates
        ).filter(timestamp >= cutoff),
    )


def _feature_columns() -> list[Column]:
    """Return the readings, mode features, and each sensor's current and recent stress scores.

    The minimum of the two scores is included to distinguish sustained stress from isolated spikes.
    """

    def recent_mean(name: str) -> Column:
        return F.col(f"recent_{name}") / F.greatest("recent_records", F.lit(1))

    features = [
        *map(F.col, SENSOR_COLUMNS),
        *one_hot_encode_mode(),
        recent_mean("safe"),
    ]
    for name in _STRESS_RANGES:
        current_stress = _stress_score(name)
        recent_stress = recent_mean(name)
        features += [
            current_stress,
            recent_stress,
            F.least(current_stress, recent_stress),
        ]
    return features
