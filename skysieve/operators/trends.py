"""Long-term satellite trends: temperature drift, level shifts and battery fade.

Each operator first aggregates per satellite and hour, so the sequential algorithms process a
series whose length is bounded by the time range, regardless of the record count.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.thresholds import DEFAULT_THRESHOLDS
from skysieve.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_index,
    period_start,
    seconds_between,
)

# A voltage decline below this rate, in volts per day, is not treated as battery fade.
_MIN_FADE_RATE = 1e-6


def detect_cusum_drift(
    records: DataFrame,
    baseline_hours: int = 6,
    allowance: float = 2.0,
    limit: float = 20.0,
) -> DataFrame:
    """Run a one-sided CUSUM chart over hourly CPU temperature, resetting after each alarm.

    Each hour adds its deviation from the mean of the first ``baseline_hours``, minus ``allowance``.
    """

    def compute_cusum(hourly: pd.DataFrame) -> pd.DataFrame:
        hourly = hourly.sort_values("hour")
        baseline = hourly["mean_temperature"].iloc[:baseline_hours].mean()
        cusum, scores, alarms = 0.0, [], []
        for temperature in hourly["mean_temperature"]:
            scores.append(max(0.0, cusum + temperature - baseline - allowance))
            alarms.append(round(scores[-1], 6) > limit)
            cusum = 0.0 if alarms[-1] else scores[-1]
        return hourly.assign(baseline=baseline, score=scores, alarm=alarms)

    columns = "mean_temperature double, baseline double, score double, alarm boolean"
    return (
        _hourly_temperature(records)
        .groupBy("satellite_id")
        .applyInPandas(compute_cusum, f"satellite_id string, hour long, {columns}")
        .withColumn("hour", F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR))
        .withColumnRenamed("hour", "hour_start")
    )


def detect_level_shifts(
    records: DataFrame, min_gain: float = 150.0, min_hours: int = 3
) -> DataFrame:
    """Split hourly CPU temperature into constant-mean segments using binary segmentation.

    A split must leave ``min_hours`` on each side and reduce the squared error by more than ``min_gain``.
    """

    def segment_series(hourly: pd.DataFrame) -> pd.DataFrame:
        hourly = hourly.sort_values("hour")
        hour = hourly["hour"].to_numpy()
        temperature = hourly["mean_temperature"].to_numpy()
        starts = np.array(_segment_starts(temperature, min_gain, min_hours))
        sizes = np.diff(starts, append=len(hour))
        means = pd.Series(np.add.reduceat(temperature, starts) / sizes)
        return pd.DataFrame(
            {
                "satellite_id": hourly["satellite_id"].iloc[0],
                "first_hour": hour[starts],
                "last_hour": hour[starts + sizes - 1],
                "hours": sizes,
                "mean_temperature": means,
                "shift": means.diff(),
            }
        )

    columns = "first_hour long, last_hour long, hours long, mean_temperature double, shift double"
    return (
        _hourly_temperature(records)
        .groupBy("satellite_id")
        .applyInPandas(segment_series, f"satellite_id string, {columns}")
        .withColumns(
            {
                n: F.timestamp_seconds(F.col(n) * SECONDS_PER_HOUR)
                for n in ("first_hour", "last_hour")
            }
        )
    )


def battery_fade_forecast(
    records: DataFrame, limit: float = DEFAULT_THRESHOLDS.min_battery_voltage
) -> DataFrame:
    """Fit a linear regression to each satellite's voltage and forecast when it reaches ``limit``.

    Times are measured from the start of their hour and then from the satellite's last record,
    because days since the Unix epoch would lose microsecond precision.
    """
    time = seconds_between("hour", "timestamp") / SECONDS_PER_DAY
    hourly = (
        records.withColumn("hour", period_start("timestamp", SECONDS_PER_HOUR))
        .groupBy("satellite_id", "hour")
        .agg(
            F.count("*").alias("records"),
            F.max("timestamp").alias("last"),
            F.avg(time).alias("time"),
            F.avg("battery_voltage").alias("voltage"),
            F.regr_sxx("battery_voltage", time).alias("squares"),
            F.regr_sxy("battery_voltage", time).alias("products"),
        )
    )
    satellite_window = Window.partitionBy("satellite_id")
    record_count = F.col("records")
    means = {
        f"mean_{name}": F.sum(F.col(name) * record_count).over(satellite_window)
        / F.sum(record_count).over(satellite_window)
        for name in ("time", "voltage")
    }
    time_delta = F.col("time") - F.col("mean_time")
    voltage_delta = F.col("voltage") - F.col("mean_voltage")
    sxy = F.sum(F.col("products") + record_count * time_delta * voltage_delta)
    sxx = F.sum(F.col("squares") + record_count * time_delta * time_delta)
    slope = F.col("slope_per_day")
    fitted = F.col("fitted_voltage")
    days_to_limit = F.when(fitted <= limit, 0.0).when(
        slope < -_MIN_FADE_RATE, (limit - fitted) / slope
    )
    hour_offset = (
        seconds_between(F.max("last").over(satellite_window), "hour") / SECONDS_PER_DAY
    )
    return (
        hourly.withColumn("time", F.col("time") + hour_offset)
        .withColumns(means)
        .groupBy("satellite_id", *means)
        .agg(
            F.sum(record_count).alias("records"),
            F.try_divide(sxy, sxx).alias("slope_per_day"),
        )
        .withColumn(
            "fitted_voltage", F.col("mean_voltage") - slope * F.col("mean_time")
        )
        .withColumn("days_to_limit", days_to_limit)
        .drop(*means)
    )


def _hourly_temperature(records: DataFrame) -> DataFrame:
    hourly = records.groupBy(
        "satellite_id", period_index("timestamp", SECONDS_PER_HOUR).alias("hour")
    )
    return hourly.agg(F.avg("cpu_temperature").alias("mean_temperature"))


def _segment_starts(values: np.ndarray, min_gain: float, min_size: int) -> list[int]:
    starts, pending = [], [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        segment = values[start:stop]
        left_sizes = np.arange(min_size, len(segment) - min_size + 1)
        residual_sums = np.cumsum(segment - segment.mean())[left_sizes - 1]
        gains = np.round(
            residual_sums**2
            * len(segment)
            / (left_sizes * (len(segment) - left_sizes)),
            6,
        )
        if len(gains) and gains.max() > min_gain:
            split = start + left_sizes[gains.argmax()]
            pending += [(start, split), (split, stop)]
        else:
            starts.append(start)
    return sorted(starts)
