"""Tests for the ML models: held-out accuracy, data leakage and reproducibility."""

import math
from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skysieve.models import covariance, orbits, regimes, risk, signatures, thermal
from skysieve.plans import learning
from skysieve.plans.settings import SCORE_FROM
from skysieve.schema import EVENT_KEYS, SENSOR_COLUMNS
from skysieve.session import BLOCK_SECONDS, setting
from skysieve.sources.tables import read_table
from tests.builders import HEALTHY, at, create_dataframe, read_rows, record
from tests.comparison import assert_rows, collect_rows

QUERIES = [
    learning.fault_classifier,
    learning.fault_signatures,
    learning.multivariate_outliers,
    learning.operating_regimes,
    learning.safe_mode_early_warning,
    learning.thermal_model,
    learning.unusual_sequences,
]


@pytest.fixture
def records(spark, sample_dir):
    return read_table(spark, sample_dir, "telemetry")


def compute_roc_auc(rows, label_column, score_column):
    labeled_pdf = pd.DataFrame(rows).dropna(subset=label_column)
    is_positive = labeled_pdf[label_column].astype(bool)
    mean_rank = labeled_pdf[score_column].rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def overwrite_column_from(df, start_time, column, value):
    should_overwrite = F.col("timestamp") >= start_time
    return df.withColumn(
        column, F.when(should_overwrite, value).otherwise(F.col(column))
    )


def generate_orbital_records(satellite_id, minutes, rng):
    """Yield one synthetic record per minute, following a 96-minute orbital cycle."""
    for minute in range(minutes):
        angle = math.tau * minute / 96
        readings = {name: HEALTHY[name] * rng.gauss(1, 0.01) for name in SENSOR_COLUMNS}
        readings["cpu_temperature"] += 10 * math.cos(angle)
        yield record(
            60 * minute, satellite_id, latitude=60 * math.sin(angle), **readings
        )


@pytest.mark.parametrize("query", QUERIES)
def test_models_handle_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, query
):
    edge_case_df = query(spark, awkward_dir)
    empty_df = query(spark, empty_dir)
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.isEmpty()
    float_values = [
        v
        for row in collect_rows(edge_case_df)
        for v in row.values()
        if isinstance(v, float)
    ]
    assert np.isfinite(float_values).all()


def test_thermal_model_beats_median_baseline_without_target_leakage(records):
    scored_rows = collect_rows(thermal.compute_thermal_residuals(records, SCORE_FROM))
    training_df = records.filter(F.col("timestamp") < SCORE_FROM)
    median = training_df.agg(F.median("cpu_temperature")).first()[0]
    baseline_error = np.median(
        [abs(row["cpu_temperature"] - median) for row in scored_rows]
    )
    assert len(scored_rows) == records.filter(F.col("timestamp") >= SCORE_FROM).count()
    assert (
        np.median([abs(row["residual"]) for row in scored_rows]) < 0.5 * baseline_error
    )

    masked_result_df = thermal.compute_thermal_residuals(
        overwrite_column_from(records, SCORE_FROM, "cpu_temperature", 0.0), SCORE_FROM
    )
    assert_rows(
        masked_result_df.select(*EVENT_KEYS, "expected_temperature"), scored_rows
    )


def test_thermal_model_scores_unseen_satellite(spark):
    telemetry_df = create_dataframe(
        spark, "telemetry", [record(0), record(9, "SAT-002", cpu_temperature=50.0)]
    )
    assert_rows(
        thermal.compute_thermal_residuals(telemetry_df, at(9)),
        [("SAT-002", at(9), 50.0, 41.0, 9.0)],
    )


def test_fault_classifier_meets_holdout_auc_without_label_leakage(
    spark, sample_dir, records
):
    reviews_df = read_table(spark, sample_dir, "reviews")
    scored_rows = collect_rows(
        risk.predict_fault_probabilities(records, reviews_df, SCORE_FROM)
    )
    assert compute_roc_auc(scored_rows, "verdict", "fault_probability") > 0.87
    flipped_reviews_df = overwrite_column_from(
        reviews_df, SCORE_FROM, "is_fault", ~F.col("is_fault")
    )
    assert_rows(
        risk.predict_fault_probabilities(records, flipped_reviews_df, SCORE_FROM).drop(
            "verdict"
        ),
        scored_rows,
    )


def test_safe_mode_risk_meets_holdout_auc_without_lookahead(records):
    scored_rows = collect_rows(risk.predict_safe_mode_risks(records, SCORE_FROM))
    assert compute_roc_auc(scored_rows, "enters_safe", "risk") > 0.72
    cutoff = SCORE_FROM + timedelta(hours=30)
    with setting(records.sparkSession, BLOCK_SECONDS, 130):
        truncated_result_df = risk.predict_safe_mode_risks(
            records.filter(F.col("timestamp") < cutoff), SCORE_FROM
        )
    assert_rows(
        truncated_result_df.drop("enters_safe"),
        [row for row in scored_rows if row["timestamp"] < cutoff],
    )


@pytest.mark.parametrize(
    "training, expected", [([], 0.5), ([-600], 0.5), ([-601], 0.0)]
)
def test_safe_mode_labels_and_fallback_risk_with_insufficient_training_data(
    spark, training, expected
):
    rows = [
        *map(record, [*training, 99.999999, 100, 800]),
        record(700, operating_mode="SAFE"),
    ]
    assert_rows(
        risk.predict_safe_mode_risks(
            create_dataframe(spark, "telemetry", rows), at(0)
        ).drop("satellite_id"),
        [
            (at(99.999999), False, expected),
            (at(100), True, expected),
            (at(800), False, expected),
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_mahalanobis_scores_match_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for mode, mode_pdf in pd.DataFrame(read_rows(data_dir, "telemetry")).groupby(
        "operating_mode"
    ):
        training_pdf = mode_pdf[mode_pdf.timestamp < SCORE_FROM]
        holdout_pdf = mode_pdf[mode_pdf.timestamp >= SCORE_FROM]
        centered = (
            holdout_pdf[SENSOR_COLUMNS] - training_pdf[SENSOR_COLUMNS].mean()
        ).to_numpy()
        scores = (
            centered @ np.linalg.inv(training_pdf[SENSOR_COLUMNS].cov()) * centered
        ).sum(axis=1)
        for event_key, score in zip(
            holdout_pdf[EVENT_KEYS].to_numpy(), scores.tolist()
        ):
            expected.append((*event_key, mode, score, score > 24.32))
    assert_rows(learning.multivariate_outliers(spark, data_dir), expected)


def test_fit_skips_modes_with_too_few_samples_or_singular_covariance(spark):
    rows = list(generate_orbital_records("SAT-001", 50, Random(1)))
    training_rows = rows + [row | {"operating_mode": "SAFE"} for row in rows[:49]]
    training_rows += [
        row | {"operating_mode": "CHARGING", "angular_velocity": 0.1} for row in rows
    ]
    training_rows += [
        row
        | {"operating_mode": "MANEUVER", "angular_velocity": row["battery_voltage"] / 3}
        for row in rows
    ]
    models_df = covariance.fit_mode_models(
        create_dataframe(spark, "telemetry", training_rows).repartition(17)
    )
    assert_rows(models_df.select("operating_mode"), [("NOMINAL",)])


def test_regime_clusters_are_compact_converged_and_reproducible(records, sample_dir):
    assignments = collect_rows(regimes.cluster_operating_regimes(records))
    pdf = pd.DataFrame(read_rows(sample_dir, "telemetry"))
    pdf = pdf.merge(pd.DataFrame(assignments), how="left")
    scaled_features = (pdf[SENSOR_COLUMNS] - pdf[SENSOR_COLUMNS].mean()) / pdf[
        SENSOR_COLUMNS
    ].std(ddof=0)
    centroids = scaled_features.groupby(pdf.regime).mean().to_numpy()
    distances = np.linalg.norm(scaled_features.to_numpy()[:, None] - centroids, axis=2)
    assert list(pdf.regime.value_counts().index) == list(range(6))
    assert np.allclose(distances[pdf.index, pdf.regime], pdf.distance, atol=1e-9)
    assert (distances.argmin(axis=1) == pdf.regime).mean() >= 0.99
    assert (pdf.distance**2).mean() < 0.45 * len(SENSOR_COLUMNS)
    assert_rows(regimes.cluster_operating_regimes(records.repartition(5)), assignments)


@pytest.mark.parametrize("nearby_points, expected", [(1, 2), (3, 4), (9, 6)])
def test_regime_count_drops_only_with_too_few_distinct_points(
    spark, nearby_points, expected
):
    rows = [record(n, cpu_temperature=41 + n % nearby_points / 100) for n in range(30)]
    telemetry_df = create_dataframe(
        spark, "telemetry", [*rows, record(-1, cpu_temperature=150.0)]
    )
    regimes_df = (
        regimes.cluster_operating_regimes(telemetry_df).select("regime").distinct()
    )
    assert_rows(regimes_df, [(regime,) for regime in range(expected)])


def test_regime_clustering_raises_if_not_converged(records):
    with pytest.raises(RuntimeError, match="not settled"):
        regimes.cluster_operating_regimes(records, unsettled_share=0, max_passes=1)


def test_all_sequences_are_ranked_with_sparse_sequences_last(spark):
    rng = Random(2)
    rows = [record(0, "SAT-009")]
    injected_anomalies = set()
    for i, metric in enumerate(
        ["battery_voltage", "solar_panel_current", "angular_velocity"]
    ):
        series = list(generate_orbital_records(f"SAT-00{i}", 3_000, rng))
        start = 600 * (i + 1)
        for row in series[start : start + 15]:
            row[metric] *= 1.06
        injected_anomalies.add((f"SAT-00{i}", series[start]["timestamp"], metric))
        rows += series
    ranked_rows = collect_rows(
        orbits.rank_unusual_sequences(create_dataframe(spark, "telemetry", rows))
    )
    assert [row["place"] for row in ranked_rows] == list(range(1, 602))
    assert {
        (r["satellite_id"], r["started_at"], r["leading_metric"])
        for r in ranked_rows[:3]
    } == injected_anomalies
    assert [(row["place"], row["score"]) for row in ranked_rows if row["sparse"]] == [
        (601, None)
    ]


def test_sequence_out_of_phase_with_orbit_ranks_first(spark):
    rows = list(generate_orbital_records("SAT-001", 3_000, Random(1)))
    # Inject sunlit-side temperatures half an orbit out of phase, then a plain threshold anomaly.
    for row in rows[1_005:1_020]:
        row["cpu_temperature"] = 50.0
    for row in rows[2_010:2_025]:
        row["cpu_temperature"] = 120.0
    first, *others = collect_rows(
        orbits.rank_unusual_sequences(create_dataframe(spark, "telemetry", rows))
    )
    assert (first["place"], first["started_at"]) == (1, rows[1_005]["timestamp"])
    assert (
        first["leading_metric"] == "cpu_temperature" and first["leading_departure"] > 5
    )
    assert all(other["score"] < 1.5 for other in others)


def test_fault_signatures_group_fault_types_across_satellites(spark):
    faults = {
        "cpu_temperature high": {"cpu_temperature": 100.0},
        "attitude_error_deg high": {"attitude_error_deg": 9.0, "angular_velocity": 2.0},
        "battery_voltage low": {"battery_voltage": 6.5, "solar_panel_current": 0.0},
    }
    rng, rows, injected_faults = Random(1), [], {}
    for satellite_id in ("SAT-001", "SAT-002", "SAT-003"):
        series = list(generate_orbital_records(satellite_id, 620, rng))
        for start, fault_type in zip(range(30, 600, 50), list(faults) * 4):
            injected_faults[satellite_id, series[start]["timestamp"]] = fault_type
            for row in series[start : start + rng.randint(4, 9)]:
                row.update(faults[fault_type])
        rows += series
    episodes = collect_rows(
        signatures.cluster_fault_signatures(
            create_dataframe(spark, "telemetry", rows), signatures=3
        )
    )
    assert Counter(row["signature"] for row in episodes) == {0: 12, 1: 12, 2: 12}
    for row in episodes:
        assert (
            injected_faults[row["satellite_id"], row["started_at"]]
            in row["description"]
        )
        assert (row["signature_episodes"], row["signature_satellites"]) == (12, 3)


def test_signatures_separate_sustained_overheating_from_spikes_for_any_partitioning(
    spark, records
):
    results = []
    for num_partitions in (1, 4, 16):
        with (
            setting(spark, "spark.sql.shuffle.partitions", num_partitions),
            setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        ):
            results.append(
                signatures.cluster_fault_signatures(records.repartition(num_partitions))
            )
    episodes = collect_rows(results[0])
    descriptions = {row["description"] for row in episodes}
    assert {
        "lasting: cpu_temperature high",
        "momentary: cpu_temperature high",
    } <= descriptions
    for row in episodes:
        assert row["description"].startswith("lasting") == (
            row["anomalous_records"] > 1
        )
    for result_df in results[1:]:
        assert_rows(result_df, episodes)
