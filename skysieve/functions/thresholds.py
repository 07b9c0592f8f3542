"""Anomaly detection thresholds for telemetry metrics."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ThresholdRule:
    """A strict threshold on one metric: a reading equal to the limit is not an anomaly."""

    metric: str
    direction: str
    limit: float

    @property
    def setting(self) -> str:
        """Return the setting name used by `Thresholds` and threshold profiles."""
        return f"{'max' if self.direction == '>' else 'min'}_{self.metric}"

    @property
    def sign(self) -> int:
        """Return 1 if higher readings are worse and -1 if lower readings are worse."""
        return 1 if self.direction == ">" else -1

    def violated(self, limit: Column | float | None = None) -> Column:
        """Check whether a record violates the rule, optionally overriding its ``limit``."""
        reading = F.col(self.metric)
        limit = self.limit if limit is None else limit
        return reading > limit if self.direction == ">" else reading < limit


@dataclass(frozen=True)
class Thresholds:
    """The four thresholds used by the standard anomaly detector."""

    max_cpu_temperature: float = 85.0
    min_battery_voltage: float = 7.1
    max_attitude_error_deg: float = 5.0
    min_signal_strength_db: float = -120.0

    @property
    def rules(self) -> tuple[ThresholdRule, ...]:
        """Return one rule per threshold."""
        return (
            ThresholdRule("cpu_temperature", ">", float(self.max_cpu_temperature)),
            ThresholdRule("battery_voltage", "<", float(self.min_battery_voltage)),
            ThresholdRule(
                "attitude_error_deg", ">", float(self.max_attitude_error_deg)
            ),
            ThresholdRule(
                "signal_strength_db", "<", float(self.min_signal_strength_db)
            ),
        )

    def any_violated(self) -> Column:
        """Check whether a record is anomalous, i.e. violates at least one rule."""
        return reduce(or_, (rule.violated() for rule in self.rules))


DEFAULT_THRESHOLDS = Thresholds()

# Metrics that have an anomaly threshold.
MONITORED_METRICS = [rule.metric for rule in DEFAULT_THRESHOLDS.rules]
