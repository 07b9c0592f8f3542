"""Subsystem health labels for telemetry records. A null reading produces a null label.

These thresholds only classify status. Anomaly thresholds are defined separately in `thresholds`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HEALTH_LABEL_COLUMNS = [
    "battery_health",
    "thermal_status",
    "signal_quality",
    "attitude_stable",
]


def battery_health(voltage: Column, temperature: Column) -> Column:
    """Classify a battery as CRITICAL, DEGRADED or HEALTHY by voltage and temperature (Celsius)."""
    is_tolerable = (voltage >= 7.0) & temperature.between(-10.0, 55.0)
    is_healthy = (voltage >= 7.4) & temperature.between(0.0, 45.0)
    return (
        F.when(is_healthy, "HEALTHY")
        .when(is_tolerable, "DEGRADED")
        .when(~is_tolerable, "CRITICAL")
    )


def thermal_status(cpu_temperature: Column) -> Column:
    """Classify CPU temperature (Celsius) as CRITICAL, HOT or NOMINAL."""
    return (
        F.when(cpu_temperature < 75.0, "NOMINAL")
        .when(cpu_temperature < 90.0, "HOT")
        .when(cpu_temperature >= 90.0, "CRITICAL")
    )


def signal_is_degraded(strength_db: Column) -> Column:
    """Check whether the ground link is WEAK or LOST."""
    return strength_db < -105.0


def signal_quality(strength_db: Column) -> Column:
    """Classify the ground link as LOST, WEAK or GOOD by signal strength (dB)."""
    return (
        F.when(~signal_is_degraded(strength_db), "GOOD")
        .when(strength_db >= -125.0, "WEAK")
        .when(strength_db < -125.0, "LOST")
    )


def attitude_stable(error_deg: Column) -> Column:
    """Check whether the pointing error is below five degrees."""
    return error_deg < 5.0


def build_health_labels() -> dict[str, Column]:
    """Map each name in `HEALTH_LABEL_COLUMNS` to the expression that computes it."""
    return {
        "battery_health": battery_health(
            F.col("battery_voltage"), F.col("battery_temperature")
        ),
        "thermal_status": thermal_status(F.col("cpu_temperature")),
        "signal_quality": signal_quality(F.col("signal_strength_db")),
        "attitude_stable": attitude_stable(F.col("attitude_error_deg")),
    }
