"""Sample records for operator review, and evaluate thresholds and detectors against the verdicts."""

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.draws import RandomSampler
from skysieve.functions.thresholds import DEFAULT_THRESHOLDS, ThresholdRule, Thresholds
from skysieve.operators.dedup import deduplicate_events
from skysieve.primitives.joins import join_lookup
from skysieve.primitives.shaping import alias_columns, create_small_table, stack_rows
from skysieve.schema import EVENT_KEYS

STEP_SIZES = MappingProxyType(
    {
        "cpu_temperature": 1.0,
        "battery_voltage": 0.05,
        "attitude_error_deg": 0.25,
        "signal_strength_db": 1.0,
    }
)


def with_verdict(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``verdict``, the latest decided review of each record, or null if it has none."""
    decided_reviews = reviews.filter(F.isnotnull("is_fault"))
    latest_reviews = deduplicate_events(
        decided_reviews, [F.desc("reviewed_at"), F.desc("review_id")]
    )
    verdicts = latest_reviews.select(*EVENT_KEYS, F.col("is_fault").alias("verdict"))
    return join_lookup(records, verdicts, EVENT_KEYS, "left", spread=None)


def review_sample(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    per_stratum: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Take a stratified sample of normal and anomalous records per satellite, with sampling weights.

    Each task emits only its local top-k rows, so a large stratum is never shuffled in full.
    """
    stratum_keys = ["satellite_id", "anomalous"]
    flagged = records.select(*EVENT_KEYS, thresholds.any_violated().alias("anomalous"))
    stratum_sizes = flagged.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_records")
    )
    window = Window.partitionBy(*stratum_keys).orderBy(
        RandomSampler(seed, *EVENT_KEYS).bits("review"), "timestamp"
    )
    stratum_size = F.col("stratum_records")
    return (
        flagged.withColumn("lot", F.row_number().over(window))
        .filter(F.col("lot") <= per_stratum)
        .join(stratum_sizes, stratum_keys)
        .select(*EVENT_KEYS, "anomalous", stratum_size)
        .withColumn("weight", stratum_size / F.least(stratum_size, F.lit(per_stratum)))
    )


def threshold_sweep(
    records: DataFrame,
    reviews: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    step_sizes: Mapping[str, float] = STEP_SIZES,
    steps: int = 10,
) -> DataFrame:
    """Count alerts and their agreement with verdicts, shifting each limit by up to ``steps`` each way.

    A reading that violates a limit also violates all stricter ones. Records are therefore aggregated
    once by the number of limits they violate, and only those counts are joined to the candidate limits.
    """
    limit_grids = {
        rule: {
            step: round(rule.limit + step * step_sizes[rule.metric], 2)
            for step in range(-steps, steps + 1)[:: rule.sign]
        }
        for rule in thresholds.rules
    }
    violation_counts = stack_rows(
        {
            "metric": rule.metric,
            "broken": _count_violated_limits(rule, list(grid.values())),
        }
        for rule, grid in limit_grids.items()
    )
    record_counts = (
        with_verdict(records, reviews)
        .select("satellite_id", "verdict", violation_counts)
        .groupBy("metric", "broken", "satellite_id", "verdict")
        .count()
    )
    limits = create_small_table(
        records.sparkSession,
        [
            (rule.metric, step, limit, stricter_count)
            for rule, grid in limit_grids.items()
            for stricter_count, (step, limit) in enumerate(grid.items())
        ],
        "metric string, step int, threshold double, stricter int",
    )
    violates = F.col("broken") > F.col("stricter")
    is_fault = F.col("verdict")

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Union the limits back in so that each has an output row even when there are no records.
    return (
        record_counts.join(F.broadcast(limits), "metric")
        .unionByName(limits, allowMissingColumns=True)
        .groupBy("metric", "step", "threshold")
        .agg(
            count_records_where(violates).alias("anomalies"),
            F.count_distinct(F.when(violates, F.col("satellite_id"))).alias(
                "satellite_count"
            ),
            count_records_where(violates & is_fault).alias("confirmed"),
            count_records_where(violates & ~is_fault).alias("false_alarms"),
            count_records_where(~violates & is_fault).alias("missed"),
        )
    )


def detector_scorecard(
    records: DataFrame,
    reviews: DataFrame,
    detectors: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Compare named detectors by alert volume, exclusive findings and agreement with operator verdicts.

    A detector maps the records to findings that have satellite_id and timestamp. ``anomalies``
    counts its findings, and the other counts are of events. A rate with a zero denominator is null.
    Findings and verdicts are combined in one shuffle on the event keys, for any number of detectors.
    """
    if not detectors:
        raise ValueError("name at least one detector")
    combined = with_verdict(records.select(*EVENT_KEYS), reviews).filter(
        F.isnotnull("verdict")
    )
    for index, detector in enumerate(detectors.values()):
        findings = detector(records).select(*EVENT_KEYS, F.lit(index).alias("place"))
        combined = combined.unionByName(findings, allowMissingColumns=True)
    finding_counts = F.array(
        *(F.count_if(F.col("place") == i) for i in range(len(detectors)))
    )
    events = combined.groupBy(*EVENT_KEYS).agg(
        finding_counts.alias("findings"),
        F.size(F.array_remove(finding_counts, 0)).alias("flagged_by"),
        F.max("verdict").alias("verdict"),
    )
    scores = [
        _aggregate_detector_metrics(name, F.col("findings")[index])
        for index, name in enumerate(detectors)
    ]
    return events.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def _aggregate_detector_metrics(detector: str, finding_count: Column) -> Column:
    """Aggregate one detector's metrics over all events, given its finding count per event."""
    flagged = finding_count > 0
    is_fault = F.col("verdict")
    confirmed = F.count_if(flagged & is_fault)
    false_alarms = F.count_if(flagged & ~is_fault)
    missed = F.count_if(~flagged & is_fault)
    scores = {
        "detector": detector,
        "anomalies": F.zeroifnull(F.sum(finding_count)),
        "flagged": F.count_if(flagged),
        "flagged_alone": F.count_if(flagged & (F.col("flagged_by") == 1)),
        "confirmed": confirmed,
        "false_alarms": false_alarms,
        "missed": missed,
        "alert_precision": F.try_divide(confirmed, confirmed + false_alarms),
        "fault_recall": F.try_divide(confirmed, confirmed + missed),
    }
    return F.struct(*alias_columns(scores))


def _count_violated_limits(rule: ThresholdRule, limits: list[float]) -> Column:
    """Count the violated ``limits``, ordered strictest first. Most records short-circuit on the first."""
    violated_limits = F.filter(F.lit(limits), lambda limit: rule.violated(limit))
    return F.when(rule.violated(limits[0]), F.size(violated_limits)).otherwise(0)
