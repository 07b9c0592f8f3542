"""Check each predefined query against its reference SQL, where one exists."""

import importlib
import pkgutil

import pytest

from skysieve import plans
from skysieve.primitives import blocks
from skysieve.session import BLOCK_SECONDS, BROADCAST_ROWS, setting
from tests.comparison import assert_matches_sql

QUERY_MODULES = [
    importlib.import_module(f"{plans.__name__}.{module.name}")
    for module in pkgutil.iter_modules(plans.__path__)
]
QUERIES_WITH_SQL = {
    name: (query, vars(module)[f"{name.upper()}_SQL"])
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if f"{name.upper()}_SQL" in vars(module)
}
CONFIG_SENSITIVE_QUERIES = """
    anomalies_in_maintenance arrival_latency custom_detector health_history mode_dwell
    profile_anomalies refresh_daily_summary reject_reasons_by_station resample_grid
    robust_outliers rolling_outliers safe_mode_precursors safe_mode_responses stuck_sensors
""".split()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    query, reference_sql = QUERIES_WITH_SQL[name]
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)


@pytest.mark.parametrize("name", CONFIG_SENSITIVE_QUERIES)
def test_small_blocks_and_salted_joins_preserve_results(spark, awkward_dir, name):
    query, reference_sql = QUERIES_WITH_SQL[name]
    with setting(spark, BLOCK_SECONDS, 97), setting(spark, BROADCAST_ROWS, 0):
        assert_matches_sql(query(spark, awkward_dir), reference_sql, awkward_dir)


@pytest.mark.parametrize(
    "name", ["custom_detector", "rolling_outliers", "stuck_sensors"]
)
def test_per_satellite_block_widths_preserve_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(blocks, "RECORDS_PER_BLOCK", 40)
    query, reference_sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, awkward_dir), reference_sql, awkward_dir)
