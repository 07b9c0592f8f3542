"""Test operators that cannot be expressed in SQL against plain Python reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import pairwise, product
from operator import itemgetter
from statistics import fmean, pstdev

import numpy as np
import pytest

from skysieve.functions.thresholds import MONITORED_METRICS
from skysieve.operators import (
    distributions,
    incidents,
    outliers,
    safety,
    series,
    trends,
    verdicts,
)
from skysieve.schema import SENSOR_COLUMNS
from skysieve.session import BLOCK_SECONDS, setting
from skysieve.sources.tables import read_table
from tests.builders import at, create_dataframe, read_rows, record
from tests.comparison import assert_rows, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def records(spark, data_dir):
    return read_table(spark, data_dir, "telemetry")


@pytest.fixture
def fleet(data_dir):
    """Return telemetry records grouped by satellite and sorted by timestamp."""
    return group_by_satellite(read_rows(data_dir, "telemetry"))


def group_by_satellite(rows):
    return group_by_key(
        sorted(rows, key=itemgetter("timestamp")), itemgetter("satellite_id")
    )


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def elapsed_seconds(start_row, end_row):
    return (end_row["timestamp"] - start_row["timestamp"]).total_seconds()


def is_anomalous(row):
    exceeds_upper_limit = row["cpu_temperature"] > 85 or row["attitude_error_deg"] > 5
    return (
        exceeds_upper_limit
        or row["battery_voltage"] < 7.1
        or row["signal_strength_db"] < -120
    )


def compute_hourly_mean_temperatures(rows):
    rows_by_hour = group_by_key(
        rows, lambda row: row["timestamp"].replace(minute=0, second=0, microsecond=0)
    )
    return {
        hour: fmean(row["cpu_temperature"] for row in group)
        for hour, group in rows_by_hour.items()
    }


@pytest.mark.parametrize("block_seconds", [1, 97, 3_600, 10**9])
def test_exponential_smoothing_matches_reference(spark, records, fleet, block_seconds):
    expected = []
    for satellite_id, rows in fleet.items():
        smoothed = dict.fromkeys(series.SMOOTHED_COLUMNS, 0.0)
        for prev_row, row in pairwise([None, *rows]):
            decay = 0.5 ** (elapsed_seconds(prev_row, row) / 600) if prev_row else 0.0
            for column in smoothed:
                smoothed[column] = decay * smoothed[column] + (1 - decay) * row[column]
            expected.append((satellite_id, row["timestamp"], *smoothed.values()))
    with setting(spark, BLOCK_SECONDS, block_seconds):
        assert_rows(series.smooth(records), expected)


def test_cusum_drift_matches_reference(records, fleet):
    expected = []
    for satellite_id, rows in fleet.items():
        hourly_means = compute_hourly_mean_temperatures(rows)
        cusum = 0.0
        baseline = fmean(list(hourly_means.values())[:6])
        for hour, mean in hourly_means.items():
            score = max(0.0, cusum + mean - baseline - 2)
            is_alarm = round(score, 6) > 20
            cusum = 0.0 if is_alarm else score
            expected.append((satellite_id, hour, mean, baseline, score, is_alarm))
    assert_rows(trends.detect_cusum_drift(records), expected)


def test_level_shifts_match_reference(records, fleet):
    def sum_squared_errors(segment):
        return float(np.var([mean for _, mean in segment]) * len(segment))

    def split_segment(segment):
        split_points = range(3, len(segment) - 2)
        gains = {
            i: round(
                sum_squared_errors(segment)
                - sum_squared_errors(segment[:i])
                - sum_squared_errors(segment[i:]),
                6,
            )
            for i in split_points
        }
        best_split = max(gains, key=gains.get, default=None)
        return (
            split_segment(segment[:best_split]) + split_segment(segment[best_split:])
            if gains.get(best_split, 0) > 150
            else [segment]
        )

    expected = []
    for satellite_id, rows in fleet.items():
        prev_level = None
        for segment in split_segment(
            list(compute_hourly_mean_temperatures(rows).items())
        ):
            level = fmean(mean for _, mean in segment)
            shift = None if prev_level is None else level - prev_level
            expected.append(
                (
                    satellite_id,
                    segment[0][0],
                    segment[-1][0],
                    len(segment),
                    level,
                    shift,
                )
            )
            prev_level = level
    assert_rows(trends.detect_level_shifts(records), expected)


@pytest.mark.parametrize(
    "max_passes, values_per_task", [(20, 10**6), (20, 30), (1, 30)]
)
def test_sigma_clipped_limits_match_reference(
    records, fleet, max_passes, values_per_task
):
    expected = []
    for (satellite_id, rows), metric in product(fleet.items(), MONITORED_METRICS):
        inliers = np.array([row[metric] for row in rows])
        for _ in range(max_passes):
            inliers = inliers[abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9]
        mean = fmean(inliers)
        stddev = pstdev(inliers.tolist())
        limits = (mean - 3 * stddev, mean + 3 * stddev)
        expected.append(
            (satellite_id, metric, len(rows), len(inliers), mean, stddev, *limits)
        )
    actual_df = outliers.sigma_clipped_limits(
        records, max_passes=max_passes, values_per_task=values_per_task
    )
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("block_seconds", [97, 3_600])
def test_thermal_alarms_match_reference(spark, records, fleet, block_seconds):
    expected = []
    for satellite_id, rows in fleet.items():
        alarm_rows = []
        for row in [*rows, {"timestamp": None, "cpu_temperature": 0}]:
            if alarm_rows and row["cpu_temperature"] < 75:
                peak_temperature = max(
                    alarm_row["cpu_temperature"] for alarm_row in alarm_rows
                )
                interval = (alarm_rows[0]["timestamp"], row["timestamp"])
                expected.append(
                    (satellite_id, *interval, len(alarm_rows), peak_temperature)
                )
                alarm_rows = []
            elif alarm_rows or row["cpu_temperature"] > 85:
                alarm_rows.append(row)
    with setting(spark, BLOCK_SECONDS, block_seconds):
        assert_rows(safety.thermal_alarms(records), expected)


def assert_accurate_and_compact(compressed_rows, rows_by_satellite):
    def can_interpolate(rows, metric):
        first, last = rows[0], rows[-1]
        slope = (last[metric] - first[metric]) / elapsed_seconds(first, last)
        max_error = max(
            abs(first[metric] + slope * elapsed_seconds(first, row) - row[metric])
            for row in rows
        )
        is_contiguous = len(rows) == 2 or all(
            elapsed_seconds(a, b) <= 300 for a, b in pairwise(rows)
        )
        return is_contiguous and max_error <= series.ERROR_TOLERANCES[metric] + 1e-9

    retained_points = {tuple(row.values()) for row in compressed_rows}
    retained_counts = Counter()
    redundant_counts = Counter()
    for (satellite_id, rows), metric in product(
        rows_by_satellite.items(), series.ERROR_TOLERANCES
    ):
        retained_indices = np.flatnonzero(
            [
                (satellite_id, r["timestamp"], metric, r[metric]) in retained_points
                for r in rows
            ]
        )
        assert (retained_indices[0], retained_indices[-1]) == (0, len(rows) - 1)
        assert all(
            can_interpolate(rows[start : end + 1], metric)
            for start, end in pairwise(retained_indices)
        )
        retained_counts[metric] += len(retained_indices)
        for prev_index, next_index in zip(retained_indices, retained_indices[2:]):
            redundant_counts[metric] += can_interpolate(
                rows[prev_index : next_index + 1], metric
            )
    assert retained_counts.total() == len(compressed_rows)
    assert all(
        redundant_counts[metric] <= retained_counts[metric] / 4
        for metric in retained_counts
    )


@pytest.mark.parametrize("chunk_records", [200, 50_000])
def test_compression_is_accurate_and_compact(records, fleet, chunk_records):
    assert_accurate_and_compact(
        collect_rows(series.compress(records, chunk_records=chunk_records)), fleet
    )


def test_compression_merges_small_chunk_boundaries_over_multiple_levels(
    spark, awkward_dir
):
    telemetry_df = read_table(spark, awkward_dir, "telemetry")
    compressed_df = series.compress(telemetry_df, chunk_records=7, fan_in=5)
    assert_accurate_and_compact(
        collect_rows(compressed_df),
        group_by_satellite(read_rows(awkward_dir, "telemetry")),
    )


def test_compression_drops_chunk_boundary_points_in_long_stable_series(spark):
    rows = [
        record(
            n,
            cpu_temperature=41 + math.sin(n),
            signal_strength_db=-72 + 30 * math.sin(n / 4e4),
        )
        for n in range(120_000)
    ]
    compressed_rows = collect_rows(
        series.compress(create_dataframe(spark, "telemetry", rows))
    )
    assert_accurate_and_compact(compressed_rows, group_by_satellite(rows))
    retained_counts = Counter(row["metric"] for row in compressed_rows)
    assert retained_counts["battery_voltage"] == retained_counts["cpu_temperature"] == 2


def test_anomaly_clusters_match_reference(records, data_dir):
    def get_grid_cell(row):
        time_cell = math.floor(row["timestamp"].timestamp() / 300)
        lon_cell = math.floor(row["longitude"] / 5)
        return (
            time_cell,
            min(math.floor(row["latitude"] / 5), 17),
            -36 if lon_cell == 36 else lon_cell,
        )

    rows_by_cell = group_by_key(
        filter(is_anomalous, read_rows(data_dir, "telemetry")), get_grid_cell
    )
    expected, unvisited = [], set(rows_by_cell)
    for root_cell in sorted(rows_by_cell):
        cluster = [root_cell] if root_cell in unvisited else []
        unvisited.discard(root_cell)
        for time_cell, lat_cell, lon_cell in cluster:
            offsets = product((-1, 0, 1), repeat=3)
            neighbors = {
                (time_cell + dt, lat_cell + dlat, (lon_cell + dlon + 36) % 72 - 36)
                for dt, dlat, dlon in offsets
            }
            cluster += neighbors & unvisited
            unvisited -= neighbors
        if rows := [row for cell in cluster for row in rows_by_cell[cell]]:
            timestamps = [row["timestamp"] for row in rows]
            counts = (
                len(cluster),
                len(rows),
                len({row["satellite_id"] for row in rows}),
            )
            expected.append((*root_cell, *counts, min(timestamps), max(timestamps)))
    assert_rows(incidents.anomaly_clusters(records), expected)


def test_anomaly_cluster_can_span_weeks_and_cross_antimeridian(spark):
    steps = range(9_000)
    rows = [
        record(300 * n, longitude=-5.0 * n % 360 - 180, cpu_temperature=99.0)
        for n in steps
    ]
    clusters_df = incidents.anomaly_clusters(create_dataframe(spark, "telemetry", rows))
    assert_rows(clusters_df.select("cells", "started_at"), [(len(rows), at(0))])


def test_estimated_percentiles_are_within_rank_error(records, fleet):
    groups = {**fleet, None: sum(fleet.values(), [])} if fleet else {}
    estimates = collect_rows(
        distributions.estimate_metric_percentiles(records.repartition(7))
    )
    assert len(estimates) == len(groups) * len(SENSOR_COLUMNS)
    for row in estimates:
        values = sorted(
            reading[row["metric"]] for reading in groups[row["satellite_id"]]
        )
        assert row["records"] == len(values)
        for column, quantile in {
            "p01": 0.01,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= row[column] <= values[max_rank - 1]


def test_stratified_sample_is_unbiased_weighted_and_reproducible(records, fleet):
    sample = collect_rows(verdicts.review_sample(records))
    assert_rows(verdicts.review_sample(records.repartition(5)), sample)
    strata = group_by_key(
        sum(fleet.values(), []), lambda row: (row["satellite_id"], is_anomalous(row))
    )
    sample_by_stratum = group_by_key(sample, itemgetter("satellite_id", "anomalous"))
    assert sample_by_stratum.keys() == strata.keys()
    first_half_excess = 0.0
    for stratum, rows in strata.items():
        timestamps = [row["timestamp"] for row in rows]
        sampled_timestamps = {row["timestamp"] for row in sample_by_stratum[stratum]}
        assert (
            len(sampled_timestamps & set(timestamps))
            == len(sample_by_stratum[stratum])
            == min(20, len(rows))
        )
        assert sum(
            row["weight"] for row in sample_by_stratum[stratum]
        ) == pytest.approx(len(rows))
        first_half = set(timestamps[: len(timestamps) // 2])
        first_half_excess += len(sampled_timestamps & first_half) - len(
            sampled_timestamps
        ) * len(first_half) / len(timestamps)
    assert abs(first_half_excess) <= 4 * math.sqrt(len(sample) / 4)
