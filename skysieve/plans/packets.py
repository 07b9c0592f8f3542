"""Data quality queries for decoded downlink packets."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.operators import dedup, packet_audit
from skysieve.plans import shared_sql as sql
from skysieve.plans.settings import AS_OF
from skysieve.sources.parquet import saved
from skysieve.sources.tables import read_table

_CHECKED_NUMBERS_SQL = f"""{sql.FIELD_RULES}, numbers AS (
    SELECT *, CASE WHEN value IS NULL THEN 'no_value' WHEN NOT isfinite(value) THEN 'not_finite'
        WHEN value < low THEN 'below' WHEN value > high THEN 'above' END AS problem
    FROM (SELECT DISTINCT * FROM packets)
        UNPIVOT INCLUDE NULLS (value FOR field IN ({sql.NUMERIC_COLUMNS}))
    JOIN field_rules USING (field))"""


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List numeric packet values that are null, non-finite or outside their physical range."""
    return packet_audit.find_range_violations(read_table(spark, data_dir, "packets"))


CHECK_RANGES_SQL = f"""
WITH {_CHECKED_NUMBERS_SQL}
SELECT packet_id, field, problem, CASE WHEN isfinite(value) THEN value END AS value,
    (CASE problem WHEN 'below' THEN low WHEN 'above' THEN high END)::DOUBLE AS bound
FROM numbers WHERE problem IS NOT NULL"""


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric field: count null and invalid values, and summarise valid ones."""
    return packet_audit.profile_numeric_fields(read_table(spark, data_dir, "packets"))


FIELD_PROFILE_SQL = f"""
WITH {_CHECKED_NUMBERS_SQL}
SELECT field, count(*) FILTER (problem = 'no_value') AS no_value,
    count(*) FILTER (problem = 'not_finite') AS not_finite,
    count(*) FILTER (problem IN ('below', 'above')) AS out_of_range,
    count(good) AS in_range, count(DISTINCT good) AS distinct_values,
    min(good) AS min_value, max(good) AS max_value, avg(good) AS mean_value,
    median(good) AS median_value, stddev_samp(good) AS stddev_value
FROM field_rules
LEFT JOIN (SELECT field, problem, if(problem IS NULL, value, NULL) AS good FROM numbers)
    USING (field)
WHERE low IS NOT NULL GROUP BY ALL"""


def check_id_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate packet satellite IDs against the ID pattern and the fleet registry."""
    return packet_audit.audit_satellite_ids(
        read_table(spark, data_dir, "packets"),
        read_table(spark, data_dir, "satellites"),
    )


CHECK_ID_PATTERN_SQL = f"""
SELECT satellite_id,
    CASE WHEN satellite_id IS NULL THEN 'no_value'
        WHEN NOT regexp_full_match(satellite_id, {sql.ID_PATTERN}) THEN 'bad_pattern'
        WHEN orbit_plane IS NULL THEN 'unregistered' ELSE 'registered' END AS status,
    count(DISTINCT packet_id) AS packet_count,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM packets LEFT JOIN satellites USING (satellite_id) GROUP BY ALL"""


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate packet operating modes against the five allowed values."""
    return packet_audit.audit_operating_modes(read_table(spark, data_dir, "packets"))


CHECK_ENUM_SQL = f"""
SELECT operating_mode, coalesce(operating_mode IN {sql.MODES}, false) AS allowed,
    count(DISTINCT packet_id) AS packet_count, count(DISTINCT satellite_id) AS satellite_count
FROM packets GROUP BY ALL"""


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first valid packet per event and count the dropped duplicates."""
    return dedup.deduplicate_valid_packets_with_counts(
        read_table(spark, data_dir, "packets"), AS_OF
    )


DEDUP_FIRST_SQL = f"""
SELECT packet_id, received_at, {sql.RECORD_COLUMNS}, count(*) OVER event - 1 AS duplicates
FROM (SELECT DISTINCT * FROM packets WHERE {sql.IS_VALID})
WINDOW event AS (PARTITION BY satellite_id, timestamp)
QUALIFY row_number() OVER (event ORDER BY received_at, packet_id) = 1"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates whose payload differs from the packet retained by deduplication."""
    return dedup.find_duplicate_conflicts(read_table(spark, data_dir, "packets"), AS_OF)


DUPLICATE_CONFLICTS_SQL = f"""
WITH {sql.TRUSTED_PACKETS}
SELECT DISTINCT other.packet_id, satellite_id, timestamp, trusted.packet_id AS kept_packet_id,
    concat_ws(',', {sql.format_columns(sql.PAYLOAD_COLUMNS, "if(other.{0} <> trusted.{0}, '{0}', NULL)")})
        AS differing_fields
FROM (SELECT * FROM packets WHERE {sql.IS_VALID}) other JOIN trusted USING (satellite_id, timestamp)
WHERE differing_fields <> ''"""


def arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival latency and out-of-order packet counts per station and day."""
    return packet_audit.arrival_latency(read_table(spark, data_dir, "packets"), AS_OF)


ARRIVAL_LATENCY_SQL = f"""
WITH {sql.TRUSTED_PACKETS}, delays AS (
    SELECT station_id, {sql.utc_date("received_at")} AS day,
        {sql.seconds_between("timestamp", "received_at")} AS delay,
        timestamp < max(timestamp) OVER (PARTITION BY satellite_id ORDER BY received_at, packet_id)
            AS overtaken
    FROM trusted)
SELECT station_id, day, count(*) AS packet_count, count(*) FILTER (overtaken) AS out_of_order,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_delay,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM delays GROUP BY ALL"""


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a cardinality sketch per station and day, then estimate distinct events from them."""
    sketches_df = saved(
        packet_audit.build_event_sketches(read_table(spark, data_dir, "packets"), AS_OF)
    )
    return packet_audit.estimate_distinct_events(sketches_df)
