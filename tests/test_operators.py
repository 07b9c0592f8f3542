"""Example-based tests for health labels, anomaly detectors, sketches and their parameters."""

import pytest
from pyspark.sql import functions as F

from skysieve.functions.health import HEALTH_LABEL_COLUMNS
from skysieve.functions.thresholds import Thresholds
from skysieve.operators import anomalies, fleet, packet_audit
from skysieve.operators.synthetic import synthetic_table
from skysieve.plans import shared_sql as sql
from skysieve.plans.packets import approx_distinct_events, check_ranges
from tests.builders import at, create_dataframe, make_packet, record, write_table
from tests.comparison import assert_rows, collect_rows, run_sql


@pytest.mark.parametrize(
    "field, label, cases",
    [
        (
            "battery_voltage",
            "battery_health",
            {6.99: "CRITICAL", 7.0: "DEGRADED", 7.4: "HEALTHY"},
        ),
        (
            "battery_temperature",
            "battery_health",
            {-11: "CRITICAL", -10: "DEGRADED", 0: "HEALTHY"},
        ),
        (
            "battery_temperature",
            "battery_health",
            {45: "HEALTHY", 55: "DEGRADED", 56: "CRITICAL"},
        ),
        (
            "cpu_temperature",
            "thermal_status",
            {74.99: "NOMINAL", 75: "HOT", 90: "CRITICAL"},
        ),
        (
            "signal_strength_db",
            "signal_quality",
            {-125.1: "LOST", -125: "WEAK", -105: "GOOD"},
        ),
        ("attitude_error_deg", "attitude_stable", {4.999: True, 5: False}),
    ],
)
def test_health_labels_at_threshold_boundaries(spark, field, label, cases):
    telemetry_df = create_dataframe(
        spark, "telemetry", [record(**{field: value}) for value in cases]
    )
    assert_rows(
        fleet.with_health_labels(telemetry_df).select(field, label), cases.items()
    )


def test_null_readings_produce_null_labels(spark):
    assert_rows(
        fleet.with_health_labels(create_dataframe(spark, "telemetry", [{}])).select(
            *HEALTH_LABEL_COLUMNS
        ),
        [(None,) * 4],
    )


def test_thresholds_are_exclusive_and_configurable(spark):
    boundary_record = record(
        cpu_temperature=85,
        battery_voltage=7.1,
        attitude_error_deg=5,
        signal_strength_db=-120,
    )
    telemetry_df = create_dataframe(spark, "telemetry", [boundary_record])
    assert anomalies.threshold_anomalies(telemetry_df).isEmpty()
    assert_rows(
        anomalies.threshold_anomalies(telemetry_df, Thresholds(80, 7.5, 4, -110)).drop(
            *boundary_record
        ),
        [
            ("cpu_temperature", 85.0, 80.0, ">"),
            ("battery_voltage", 7.1, 7.5, "<"),
            ("attitude_error_deg", 5.0, 4.0, ">"),
            ("signal_strength_db", -120.0, -110.0, "<"),
        ],
    )


def test_sudden_jump_must_exceed_threshold_within_max_gap(spark):
    voltages = {0: 8.0, 60: 8.4, 180: 7.9, 300.000001: 9.0}
    telemetry_df = create_dataframe(
        spark, "telemetry", [record(t, battery_voltage=v) for t, v in voltages.items()]
    )
    anomalies_df = anomalies.run_detector(telemetry_df, anomalies.sudden_jumps)
    assert_rows(
        anomalies_df, [("SAT-001", at(180), "battery_voltage", -0.5, -0.4, "<")]
    )
    health_df = fleet.summarise_fleet_health(
        fleet.fleet_summary(telemetry_df), anomalies_df
    )
    assert_rows(health_df, [(1, 4, 1, '{"battery_voltage":1}')])


@pytest.mark.parametrize(
    "spoil, message",
    [
        (lambda df: df.drop("direction"), "direction string"),
        (lambda df: df.withColumn("value", F.lit(1)), "value double"),
        (lambda df: [], "DataFrame"),
    ],
)
def test_run_detector_rejects_wrong_output_type_or_schema(spark, spoil, message):
    with pytest.raises(TypeError, match=message):
        anomalies.run_detector(
            create_dataframe(spark, "telemetry", []),
            lambda df: spoil(anomalies.threshold_anomalies(df)),
        )


def test_range_check_detects_nan_omitted_from_parquet_statistics(spark, tmp_path):
    packets = [make_packet(1), make_packet(2, latitude=float("nan"))]
    write_table(tmp_path / "packets.parquet", "packets", packets)
    assert_rows(
        check_ranges(spark, tmp_path), [(2, "latitude", "not_finite", None, None)]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_event_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference_sql = f"""
        SELECT ['station_day', 'station', '', 'fleet'][grouping(station_id, day) + 1] AS grain,
            station_id, day, count(*) AS size, count(DISTINCT (satellite_id, timestamp)) AS events
        FROM (SELECT *, {sql.utc_date("received_at")} AS day FROM packets WHERE {sql.IS_VALID})
        GROUP BY ROLLUP (station_id, day) HAVING size > 0"""

    def index_counts_by_group(rows):
        return {tuple(row.values())[:-1]: tuple(row.values())[-1] for row in rows}

    exact = index_counts_by_group(run_sql(reference_sql, data_dir).to_pylist())
    estimated = index_counts_by_group(
        collect_rows(approx_distinct_events(spark, data_dir))
    )
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    envelope = {"station_id": F.lit("north"), "received_at": F.lit(at(0))}
    packets_df = synthetic_table(spark, 300_000, satellites=999).withColumns(envelope)
    sketches_df = packet_audit.build_event_sketches(packets_df)
    assert len(sketches_df.first().sketch) < 17_000
    estimate = (
        packet_audit.estimate_distinct_events(sketches_df).first().distinct_events
    )
    assert estimate == pytest.approx(300_000, rel=0.03)
