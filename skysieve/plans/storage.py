"""Queries that write to a new directory on shared storage and read the results back."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.functions.health import HEALTH_LABEL_COLUMNS
from skysieve.jobs import consolidation, corrections, publish, replay, retention
from skysieve.operators.dedup import deduplicate_events
from skysieve.operators.fleet import with_health_labels
from skysieve.operators.validation import judge_lines, rejected_lines, valid_lines
from skysieve.plans import shared_sql as sql
from skysieve.plans.settings import AS_OF
from skysieve.primitives.shaping import create_small_table
from skysieve.schema import FEED_ORDER, FIELD_NAMES
from skysieve.session import scratch_folder
from skysieve.sources.jsonl import read_export, write_jsonl
from skysieve.sources.parquet import saved, write_parquet
from skysieve.sources.store import Store
from skysieve.sources.tables import read_raw_lines, read_table

_CORRECTED_SQL = f"""winners AS (
    SELECT * FROM corrections
    WHERE change_type = 'UPSERT' AND {sql.IS_VALID}
        OR change_type = 'DELETE' AND satellite_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY satellite_id, timestamp ORDER BY issued_at DESC, correction_id DESC) = 1
), corrected AS (
    SELECT *, NULL AS correction_id FROM telemetry ANTI JOIN winners USING (satellite_id, timestamp)
    UNION ALL
    SELECT {sql.RECORD_COLUMNS}, correction_id FROM winners WHERE change_type = 'UPSERT')"""


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store on shared storage."""
    return Store(spark, scratch_folder(spark, "store"))


def create_loaded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store loaded with validated telemetry and its health labels."""
    store = create_empty_store(spark)
    store.telemetry.replace(
        with_health_labels(read_table(spark, data_dir, "telemetry")), allow_empty=True
    )
    return store


def sink_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export validated telemetry as JSON Lines and read it back losslessly."""
    path = scratch_folder(spark, "export")
    write_jsonl(read_table(spark, data_dir, "telemetry"), path)
    return read_export(spark, path)


SINK_JSONL_SQL = "SELECT * FROM telemetry"


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled telemetry as a portable Parquet dataset and read it back."""
    path = scratch_folder(spark, "dataset")
    write_parquet(with_health_labels(read_table(spark, data_dir, "telemetry")), path)
    return spark.read.parquet(path)


SINK_PARQUET_SQL = f"SELECT *, {sql.HEALTH_LABELS} FROM telemetry"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the telemetry table and read it back by path and name, as another session would."""
    return (
        Store(spark, create_loaded_store(spark, data_dir).folder)
        .table("telemetry")
        .read()
    )


SCAN_TABLE_SQL = SINK_PARQUET_SQL


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the stored table after a load."""
    return scan_table(spark, data_dir).agg(F.count("*").alias("row_count"))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM telemetry"


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a store's load status and row count before and after the initial load."""
    store = create_empty_store(spark)
    telemetry_df = read_table(spark, data_dir, "telemetry")
    status_before = publish.status(spark, store.folder)
    if not telemetry_df.isEmpty():
        store.telemetry.replace(with_health_labels(telemetry_df))
    status_after = publish.status(spark, store.folder)
    rows = [
        ("before_load", *astuple(status_before)),
        ("after_load", *astuple(status_after)),
    ]
    return create_small_table(
        spark, rows, "stage string, loaded boolean, row_count long"
    )


STORE_STATUS_SQL = """
SELECT 'before_load' AS stage, false AS loaded, NULL::BIGINT AS row_count
UNION ALL SELECT 'after_load', count(*) > 0, nullif(count(*), 0) FROM telemetry"""


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply correction upserts and deletes to the stored table and return the result."""
    store = create_loaded_store(spark, data_dir)
    corrections.apply_corrections(
        store, read_table(spark, data_dir, "corrections"), AS_OF
    )
    return store.telemetry.read().select(
        *FIELD_NAMES, *HEALTH_LABEL_COLUMNS, "correction_id"
    )


UPSERT_CORRECTIONS_SQL = f"""
WITH {_CORRECTED_SQL} SELECT {sql.RECORD_COLUMNS}, {sql.HEALTH_LABELS}, correction_id FROM corrected"""


def consolidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sources into one published history, with each record's origin and conflict flag."""
    history_df = consolidation.consolidate_history(
        create_empty_store(spark),
        read_table(spark, data_dir, "telemetry"),
        read_raw_lines(spark, data_dir),
        read_table(spark, data_dir, "packets"),
        read_table(spark, data_dir, "corrections"),
        AS_OF,
    )
    return history_df.drop(*HEALTH_LABEL_COLUMNS)


CONSOLIDATE_HISTORY_SQL = f"""
WITH {sql.VALIDATED_LINES}, {sql.TRUSTED_PACKETS}, {_CORRECTED_SQL}, offers AS (
    SELECT {sql.RECORD_COLUMNS}, 1 AS precedence, 'stored' AS origin FROM telemetry
    UNION ALL SELECT {sql.RECORD_COLUMNS}, 2, 'feed' FROM kept
    UNION ALL SELECT {sql.RECORD_COLUMNS}, 3, 'downlink' FROM trusted
), agreement AS (
    SELECT satellite_id, timestamp, count(*) AS offered,
        count(DISTINCT ({sql.PAYLOAD_COLUMNS})) AS versions
    FROM offers GROUP BY ALL
), taken AS (
    SELECT {sql.RECORD_COLUMNS}, origin FROM offers ANTI JOIN winners USING (satellite_id, timestamp)
    QUALIFY row_number() OVER (PARTITION BY satellite_id, timestamp ORDER BY precedence) = 1
    UNION ALL SELECT {sql.RECORD_COLUMNS}, 'correction' FROM winners WHERE change_type = 'UPSERT')
SELECT taken.*, coalesce(offered, 0)::INT AS channels, coalesce(versions > 1, false) AS disputed
FROM taken LEFT JOIN agreement USING (satellite_id, timestamp)"""


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a daily summary, apply corrections and incrementally refresh the affected rows."""
    store = create_loaded_store(spark, data_dir)
    corrections_df = read_table(spark, data_dir, "corrections")
    corrections.build_daily_summary(store)
    corrections.refresh_daily_summary(
        store, corrections.apply_corrections(store, corrections_df, AS_OF)
    )
    return corrections.get_daily_summary_table(store).read()


REFRESH_DAILY_SUMMARY_SQL = f"""
WITH {_CORRECTED_SQL}
SELECT satellite_id, day, {sql.SUMMARY_AGGREGATES}, touched IS NOT NULL AS refreshed
FROM (SELECT *, {sql.utc_date("timestamp")} AS day FROM corrected)
LEFT JOIN (SELECT DISTINCT satellite_id, {sql.utc_date("timestamp")} AS day, true AS touched
           FROM winners) USING (satellite_id, day)
GROUP BY ALL"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines, then repair and replay the quarantined ones and report each outcome."""
    store = create_empty_store(spark)
    validation_df = saved(judge_lines(read_raw_lines(spark, data_dir), AS_OF))
    store.telemetry.append(
        with_health_labels(deduplicate_events(valid_lines(validation_df), FEED_ORDER))
    )
    store.quarantine.append(rejected_lines(validation_df))
    return replay.replay_quarantine(store, AS_OF)


def retention_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest seven days at full resolution and return the hourly archive of older data."""
    store = create_loaded_store(spark, data_dir)
    retention.archive_old_records(store)
    return retention.read_archive(store)


RETENTION_DOWNSAMPLE_SQL = f"""
SELECT satellite_id, {sql.period_start("timestamp", 3600)} AS hour_start, metric, count(*) AS records,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM telemetry UNPIVOT (value FOR metric IN ({sql.SENSOR_COLUMNS}))
WHERE {sql.utc_date("timestamp")} < (SELECT {sql.utc_date("max(timestamp)")} - 6 FROM telemetry)
GROUP BY ALL"""
