"""Regression model that predicts CPU temperature from a record's other readings."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.times import to_timestamp_column
from skysieve.models.linear import (
    COEFFICIENT_DECIMALS,
    fit_linear_regression,
    one_hot_encode_mode,
)
from skysieve.primitives.joins import Lookup, join_lookup
from skysieve.schema import EVENT_KEYS, SENSOR_COLUMNS

# A record with a residual of this many degrees gets half weight in the next iteration.
_HALF_WEIGHT_DEGREES = 5.0


@dataclass(frozen=True)
class ThermalModel:
    """A fleet-wide linear model, plus an ``offset`` for each satellite seen in training."""

    line: Column
    offsets: Lookup

    def score(self, records: DataFrame) -> DataFrame:
        """Add the per-satellite offset, expected_temperature and residual columns."""
        return (
            join_lookup(records, self.offsets, ["satellite_id"], "left")
            .withColumn("offset", F.zeroifnull("offset"))
            .withColumn("expected_temperature", self.line + F.col("offset"))
            .withColumn(
                "residual", F.col("cpu_temperature") - F.col("expected_temperature")
            )
        )


def fit_thermal_model(training: DataFrame, iterations: int = 3) -> ThermalModel:
    """Alternately fit the linear model and the offsets, down-weighting large residuals.

    The training data includes overheating faults, which must not bias the expected temperature.
    """
    features = [
        F.col(name) for name in SENSOR_COLUMNS if name != "cpu_temperature"
    ] + one_hot_encode_mode()
    temperature = F.col("cpu_temperature")
    scaled_residual = F.col("residual") / _HALF_WEIGHT_DEGREES
    weight = 1 / (1 + scaled_residual * scaled_residual)

    def refit(scored: DataFrame) -> ThermalModel:
        prediction = fit_linear_regression(
            scored, features, temperature - F.col("offset"), weight
        )
        # A pseudo-count of 1 shrinks the offset towards zero for satellites with few records.
        shrunk_offset = F.sum((temperature - prediction) * weight) / (F.sum(weight) + 1)
        offset = F.round(shrunk_offset, COEFFICIENT_DECIMALS).alias("offset")
        return ThermalModel(
            prediction, Lookup(scored.groupBy("satellite_id").agg(offset))
        )

    model = refit(training.withColumns({"offset": F.lit(0.0), "residual": F.lit(0.0)}))
    for _ in range(iterations - 1):
        model = refit(model.score(training))
    return model


def compute_thermal_residuals(records: DataFrame, score_from: datetime) -> DataFrame:
    """Train on records before ``score_from`` and score the rest; empty without training data."""
    in_scoring_period = F.col("timestamp") >= to_timestamp_column(score_from)
    training = records.filter(~in_scoring_period)
    if training.isEmpty():
        null_columns = dict.fromkeys(
            ["expected_temperature", "residual"], F.lit(None).cast("double")
        )
        scored = training.withColumns(null_columns)
    else:
        scored = fit_thermal_model(training).score(records.filter(in_scoring_period))
    return scored.select(
        *EVENT_KEYS, "cpu_temperature", "expected_temperature", "residual"
    )
