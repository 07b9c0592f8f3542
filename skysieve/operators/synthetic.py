"""Generate large, reproducible test datasets and inject known faults into records.

Random values depend only on the seed and the row's key, so results do not depend on partitioning.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.functions.draws import RandomSampler, validate_probability
from skysieve.functions.json_values import to_json_line
from skysieve.functions.times import (
    MICROS_PER_SECOND,
    to_timestamp_column,
    period_index,
)
from skysieve.primitives.running import with_global_index
from skysieve.schema import EVENT_KEYS, FIELD_NAMES

# Uniform distribution parameters for clean readings, as (low, high, decimals).
_UNIFORM_PARAMS = {
    "battery_temperature": (12.0, 38.0, 2),
    "solar_panel_current": (0.5, 5.5, 3),
    "cpu_temperature": (28.0, 52.0, 2),
    "signal_strength_db": (-90.0, -55.0, 2),
    "latitude": (-89.0, 89.0, 5),
    "longitude": (-179.0, 179.0, 5),
}

# Folded normal distribution parameters for clean readings, as (mean, stddev, decimals).
_FOLDED_NORMAL_PARAMS = {
    "attitude_error_deg": (0.4, 0.25, 3),
    "angular_velocity": (0.18, 0.08, 3),
}

_MODE_PERCENTAGES = {
    "NOMINAL": 70,
    "SAFE": 5,
    "CHARGING": 10,
    "COMMUNICATION": 12,
    "MANEUVER": 3,
}

# Value ranges for injected anomalies, as (low, high, decimals).
_ANOMALY_RANGES = {
    "cpu_temperature": (86.0, 110.0, 2),
    "signal_strength_db": (-145.0, -121.0, 2),
    "attitude_error_deg": (8.0, 25.0, 3),
}

# Injected corruptions, as (field, replacement value); None omits the key.
_CORRUPTIONS = {
    "missing": ("battery_voltage", None),
    "latitude": ("latitude", 200.0),
    "number": ("cpu_temperature", "not-a-number"),
}

# Satellite ids have three digits.
MAX_SATELLITES = 999

_RECORDS_PER_TASK = 2_000_000

# Spark numbers output files with five digits, so more of them would not sort in row order.
_MAX_TASKS = 100_000


def synthetic_table(
    spark: SparkSession, records: int, satellites: int = 3, seed: int = 42
) -> DataFrame:
    """Generate ``records`` clean records with a zero-based ``row_index``."""
    return with_clean_record(
        _generate_row_indices(spark, records), "row_index", satellites, seed
    )


def validate_satellite_count(satellites: int) -> None:
    """Raise ValueError unless the satellite count is between 1 and ``MAX_SATELLITES``."""
    if not 1 <= satellites <= MAX_SATELLITES:
        raise ValueError(
            f"a fleet has 1 to {MAX_SATELLITES} satellites, not {satellites}"
        )


def default_start(seed: int) -> datetime:
    """Return a start date in 2025 derived from the seed."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=seed % 365)


def with_clean_record(
    df: DataFrame,
    index_column: str,
    satellites: int,
    seed: int,
    start: datetime | None = None,
    step_seconds: float = 60.0,
) -> DataFrame:
    """Add the twelve fields of a clean record, generated deterministically from ``index_column``.

    Satellites report round-robin, once per step, from ``start`` (or `default_start` if omitted).
    """
    validate_satellite_count(satellites)
    start = start or default_start(seed)
    index = F.col(index_column)
    sampler = RandomSampler(seed, index_column)
    elapsed_micros = F.floor(index / satellites) * round(
        step_seconds * MICROS_PER_SECOND
    )
    timestamp = F.timestamp_micros(
        F.unix_micros(to_timestamp_column(start)) + elapsed_micros
    )
    id_suffix = (index % satellites + 1).cast("string")
    minute_of_day = F.pmod(period_index(timestamp, 60), F.lit(1440))
    voltage = (
        8.25
        - 0.4 * minute_of_day / 1440
        + sampler.uniform("battery_voltage", -0.08, 0.08)
    )
    fields = {
        "satellite_id": F.concat(
            F.lit("SAT-"), F.repeat(F.lit("0"), 3 - F.length(id_suffix)), id_suffix
        ),
        "timestamp": timestamp,
        "battery_voltage": _round_to_decimals(voltage, 3),
        "operating_mode": sampler.choice("operating_mode", _MODE_PERCENTAGES),
    }
    for name, (low, high, decimals) in _UNIFORM_PARAMS.items():
        fields[name] = _round_to_decimals(sampler.uniform(name, low, high), decimals)
    for name, (mean, stddev, decimals) in _FOLDED_NORMAL_PARAMS.items():
        fields[name] = _round_to_decimals(
            F.abs(sampler.normal(name, mean, stddev)), decimals
        )
    return df.withColumns({name: fields[name] for name in FIELD_NAMES})


def inject_anomalies(
    records: DataFrame, probability: float = 0.03, seed: int = 42
) -> DataFrame:
    """Make one metric anomalous in a random fraction of records, named in ``injected_metric``."""
    sampler = RandomSampler(seed, *EVENT_KEYS)
    injected_columns = {
        name: F.when(
            F.col("injected_metric") == name,
            _round_to_decimals(sampler.uniform("anomalous value", low, high), decimals),
        ).otherwise(F.col(name))
        for name, (low, high, decimals) in _ANOMALY_RANGES.items()
    }
    metric = _random_choice_or_null(
        sampler, "anomaly", probability, list(_ANOMALY_RANGES)
    )
    return records.withColumn("injected_metric", metric).withColumns(injected_columns)


def inject_corruption(
    records: DataFrame, probability: float = 0.01, seed: int = 42
) -> DataFrame:
    """Serialise records to JSON in ``raw``, corrupting a random fraction as named in ``fault``."""

    def build_corrupt_line(field: str, value: object) -> Column:
        return to_json_line(
            *(F.lit(value).alias(n) if n == field else n for n in FIELD_NAMES)
        )

    corrupt_lines = [
        F.when(F.col("fault") == name, build_corrupt_line(*corruption))
        for name, corruption in _CORRUPTIONS.items()
    ]
    fault = _random_choice_or_null(
        RandomSampler(seed, *EVENT_KEYS), "corruption", probability, list(_CORRUPTIONS)
    )
    raw = F.coalesce(*corrupt_lines, to_json_line(*FIELD_NAMES))
    return records.withColumn("fault", fault).withColumn("raw", raw)


def retransmission_plan(
    spark: SparkSession, records: int, probability: float = 0.01, seed: int = 42
) -> DataFrame:
    """Randomly flag rows as duplicates (``is_copy``) and map each row to its ``original`` index.

    The original is the nearest non-duplicate at or before the row. Each row finds it by
    recomputing the preceding rows' random draws, widening the lookback only when needed.
    """
    validate_probability(probability)
    row_index = F.col("row_index")

    def is_duplicate(candidate: Column) -> Column:
        return (candidate > 0) & RandomSampler(seed, candidate).chance(
            "retransmission", probability
        )

    def find_nearest_original(lookback: Column | int) -> Column:
        candidates = F.sequence(F.greatest(row_index - lookback, F.lit(0)), row_index)
        return F.array_max(
            F.filter(candidates, lambda candidate: ~is_duplicate(candidate))
        )

    searches = [
        find_nearest_original(lookback)
        for lookback in (2**4, 2**10, 2**16, 2**22, row_index)
    ]
    original_index = F.lit(0) if probability == 1 else F.coalesce(*searches)
    return (
        _generate_row_indices(spark, records)
        .withColumn("is_copy", is_duplicate(row_index))
        .withColumn(
            "original", F.when(F.col("is_copy"), original_index).otherwise(row_index)
        )
    )


def inject_retransmissions(
    records: DataFrame, probability: float = 0.01, seed: int = 42
) -> DataFrame:
    """Index records by time and replace a random fraction with duplicates of the previous row."""
    validate_probability(probability)
    indexed_df = with_global_index(records, ["timestamp", "satellite_id"])
    indexed_df = indexed_df.withColumnRenamed("position", "original")
    plan_df = retransmission_plan(
        records.sparkSession, records.count(), probability, seed
    )
    return plan_df.join(indexed_df, "original").select(
        "row_index", "is_copy", *records.columns
    )


def _generate_row_indices(spark: SparkSession, records: int) -> DataFrame:
    if records < 0:
        raise ValueError(f"cannot make {records} records")
    num_partitions = min(records // _RECORDS_PER_TASK, _MAX_TASKS)
    is_large = num_partitions > spark.sparkContext.defaultParallelism
    return spark.range(
        records, numPartitions=num_partitions if is_large else None
    ).toDF("row_index")


def _random_choice_or_null(
    sampler: RandomSampler, salt: str, probability: float, options: Sequence[str]
) -> Column:
    """Return a uniform random choice from ``options`` with the given probability, else null."""
    choice = sampler.choice(f"{salt} kind", dict.fromkeys(options, 1))
    return F.when(sampler.chance(salt, probability), choice)


def _round_to_decimals(value: Column, decimals: int) -> Column:
    # Much faster than Spark's built-in rounding, which converts through a decimal string.
    return F.rint(value * 10**decimals) / 10**decimals
