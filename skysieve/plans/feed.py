"""Data quality queries for the JSON Lines feed delivered by ground stations."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.operators import feed_audit, syntax
from skysieve.operators.dedup import deduplicate_events
from skysieve.operators.validation import judge_lines, rejected_lines, valid_lines
from skysieve.plans import shared_sql as sql
from skysieve.plans.settings import AS_OF
from skysieve.schema import FEED_ORDER
from skysieve.sources.tables import read_raw_lines, read_table


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lines as well-formed JSON objects, malformed JSON or other JSON values."""
    return feed_audit.check_line_syntax(read_raw_lines(spark, data_dir))


PARSE_RECORDS_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT source_file, line_number, syntax AS status,
    CASE WHEN syntax = 'object' THEN count(field)::INT END AS field_count
FROM parsed LEFT JOIN entries USING (source_file, line_number) GROUP BY 1, 2, syntax"""


def syntax_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate and classify the first JSON syntax error in every malformed line."""
    return syntax.syntax_errors(read_raw_lines(spark, data_dir))


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all missing and unknown fields of each object; ``quarantine`` reports only the first error."""
    return feed_audit.find_schema_violations(read_raw_lines(spark, data_dir))


CHECK_SCHEMA_SQL = f"""
WITH {sql.CHECKED_FIELDS}
SELECT source_file, line_number, field, code AS problem FROM fields WHERE code = 'missing'
UNION ALL
SELECT source_file, line_number, field, 'unknown_field'
FROM entries ANTI JOIN field_rules USING (field)"""


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert loosely typed readings to numbers, and list the fields that fail conversion."""
    return feed_audit.convert_numeric_fields(read_raw_lines(spark, data_dir))


COERCE_TYPES_SQL = f"""
WITH {sql.CHECKED_FIELDS}
SELECT source_file, line_number,
    {sql.format_columns(sql.NUMERIC_COLUMNS, "min(number) FILTER (field = '{0}') AS {0}")},
    coalesce(string_agg(field, ',' ORDER BY place) FILTER (code = 'bad_type'), '') AS failed_fields
FROM fields WHERE low IS NOT NULL GROUP BY ALL"""


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert event timestamps to UTC, flagging missing, unparseable, naive and future values."""
    return feed_audit.normalized_timestamps(read_raw_lines(spark, data_dir), AS_OF)


NORMALIZE_TIMESTAMPS_SQL = f"""
WITH {sql.CHECKED_FIELDS}
SELECT source_file, line_number, coalesce(code, 'ok') AS status, instant AS timestamp
FROM fields WHERE field = 'timestamp'"""


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its source location, text and first rejection reason."""
    return rejected_lines(judge_lines(read_raw_lines(spark, data_dir), AS_OF))


QUARANTINE_SQL = f"""
WITH {sql.VALIDATED_LINES}
SELECT source_file, line_number, reason_field, reason_code,
    concat_ws(': ', reason_field, CASE reason_code
        WHEN 'malformed_json' THEN 'not one JSON value'
        WHEN 'not_object' THEN 'JSON, but not an object'
        WHEN 'missing' THEN 'is missing'
        WHEN 'bad_type' THEN 'is not a readable '
            || CASE place WHEN 1 THEN 'string' WHEN 2 THEN 'timestamp' ELSE 'double' END
        WHEN 'bad_pattern' THEN 'is not SAT- followed by three digits'
        WHEN 'naive_timestamp' THEN 'has no offset'
        WHEN 'future_timestamp' THEN 'lies in the future'
        WHEN 'out_of_range' THEN 'is outside ' || low || ' to ' || high
        WHEN 'bad_enum' THEN 'is not one of NOMINAL, SAFE, CHARGING, COMMUNICATION, MANEUVER'
        ELSE 'is not a record field' END) AS reason,
    raw
FROM judged LEFT JOIN field_rules ON field = reason_field WHERE reason_code IS NOT NULL"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, valid, invalid and duplicate lines, treating each file as a separate load."""
    return feed_audit.summarise_quality_by_file(read_raw_lines(spark, data_dir), AS_OF)


QUALITY_REPORT_SQL = f"""
WITH {sql.VALIDATED_LINES}
SELECT source_file, count(line_number) AS received,
    count(DISTINCT (satellite_id, timestamp)) FILTER (reason_code IS NULL AND line_number > 0)
        AS valid,
    count(reason_code) AS invalid, received - valid - invalid AS duplicates,
    valid > 0 AS publishable
FROM (SELECT DISTINCT source_file FROM raw_lines) LEFT JOIN judged USING (source_file)
GROUP BY source_file"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stations' delivery log with the lines that actually arrived."""
    return feed_audit.audit_deliveries(
        read_table(spark, data_dir, "raw_lines"),
        read_table(spark, data_dir, "feed_files"),
    )


DELIVERY_AUDIT_SQL = """
SELECT source_file, station_id, declared_lines, count(line_number) AS found_lines,
    CASE WHEN received_at IS NULL THEN 'not_logged' WHEN found_lines = 0 THEN 'not_delivered'
        WHEN declared_lines IS NULL THEN 'no_claim' WHEN found_lines < declared_lines THEN 'short'
        WHEN found_lines > declared_lines THEN 'long' ELSE 'complete' END AS status
FROM (SELECT DISTINCT * FROM feed_files) FULL JOIN raw_lines USING (source_file)
GROUP BY source_file, station_id, declared_lines, received_at"""


def reject_reasons_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by station, delivery day and reason, to trace their source."""
    return feed_audit.reject_reasons_by_station(
        read_raw_lines(spark, data_dir),
        read_table(spark, data_dir, "feed_files"),
        AS_OF,
    )


REJECT_REASONS_BY_STATION_SQL = f"""
WITH {sql.VALIDATED_LINES}, placed AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, day) AS received FROM judged
    LEFT JOIN (SELECT DISTINCT *, {sql.utc_date("received_at")} AS day FROM feed_files)
        USING (source_file))
SELECT station_id, day, reason_field, reason_code, count(*) AS rejected, received,
    count(*) / received AS share
FROM placed WHERE reason_code IS NOT NULL GROUP BY 1, 2, 3, 4, received"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's keys and value types, with the first and last file each appears in."""
    return feed_audit.profile_schema_drift(read_raw_lines(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.FIELD_RULES}
SELECT field, kind, place IS NOT NULL AS declared, count(*) AS line_count,
    count(DISTINCT source_file) AS file_count,
    min(source_file) AS first_file, max(source_file) AS last_file
FROM entries LEFT JOIN field_rules USING (field) GROUP BY ALL"""


def lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events that appear only in rejected lines, so they can be requested again."""
    return feed_audit.find_lost_events(
        read_raw_lines(spark, data_dir), read_table(spark, data_dir, "telemetry"), AS_OF
    )


LOST_EVENTS_SQL = f"""
WITH {sql.VALIDATED_LINES}
SELECT satellite_id, timestamp, count(*) OVER event AS attempts, source_file, line_number
FROM judged ANTI JOIN kept USING (satellite_id, timestamp)
    ANTI JOIN telemetry USING (satellite_id, timestamp)
WHERE satellite_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW event AS (PARTITION BY satellite_id, timestamp)
QUALIFY row_number() OVER (event ORDER BY source_file, line_number) = 1"""


def load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what overwriting the telemetry table with the feed would add, remove and change."""
    valid_records = valid_lines(judge_lines(read_raw_lines(spark, data_dir), AS_OF))
    existing_records = read_table(spark, data_dir, "telemetry")
    return feed_audit.diff_loads(
        existing_records, deduplicate_events(valid_records, FEED_ORDER)
    )


LOAD_DIFF_SQL = f"""
WITH {sql.VALIDATED_LINES}
SELECT satellite_id, count(*) FILTER (was IS NULL) AS added,
    count(*) FILTER (becomes IS NULL) AS removed, count(*) FILTER (was <> becomes) AS changed,
    count(*) FILTER (was = becomes) AS unchanged
FROM (SELECT satellite_id, timestamp, struct_pack({sql.PAYLOAD_COLUMNS}) AS was FROM telemetry)
FULL JOIN (SELECT satellite_id, timestamp, struct_pack({sql.PAYLOAD_COLUMNS}) AS becomes FROM kept)
    USING (satellite_id, timestamp)
GROUP BY ALL"""
