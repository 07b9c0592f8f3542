"""Shared fragments for the reference SQL queries.

The rules are duplicated here rather than derived from the library, to verify it independently.
"""

NOW = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

SENSOR_COLUMNS = """battery_voltage, battery_temperature, solar_panel_current, cpu_temperature,
    attitude_error_deg, angular_velocity, signal_strength_db"""
NUMERIC_COLUMNS = f"{SENSOR_COLUMNS}, latitude, longitude"
PAYLOAD_COLUMNS = f"{SENSOR_COLUMNS}, operating_mode, latitude, longitude"
RECORD_COLUMNS = f"satellite_id, timestamp, {PAYLOAD_COLUMNS}"
MONITORED_COLUMNS = (
    "cpu_temperature, battery_voltage, attitude_error_deg, signal_strength_db"
)
MODES = "('NOMINAL', 'SAFE', 'CHARGING', 'COMMUNICATION', 'MANEUVER')"
ID_PATTERN = r"'SAT-\p{Nd}{3}'"

# Check NaN explicitly: range predicates may be resolved from Parquet statistics, which ignore it.
IS_VALID = f"""coalesce(
    isfinite({NUMERIC_COLUMNS.replace(",", " +")})
    AND regexp_full_match(satellite_id, {ID_PATTERN}) AND timestamp <= {NOW}
    AND battery_voltage BETWEEN 0 AND 20 AND battery_temperature BETWEEN -80 AND 120
    AND solar_panel_current BETWEEN 0 AND 20 AND cpu_temperature BETWEEN -80 AND 150
    AND attitude_error_deg BETWEEN 0 AND 180 AND angular_velocity BETWEEN 0 AND 30
    AND signal_strength_db BETWEEN -180 AND 0 AND operating_mode IN {MODES}
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)"""

IS_ANOMALOUS = """(cpu_temperature > 85 OR battery_voltage < 7.1
    OR attitude_error_deg > 5 OR signal_strength_db < -120)"""

HEALTH_LABELS = """
    CASE WHEN battery_voltage < 7.0 OR battery_temperature NOT BETWEEN -10 AND 55 THEN 'CRITICAL'
         WHEN battery_voltage < 7.4 OR battery_temperature NOT BETWEEN 0 AND 45 THEN 'DEGRADED'
         ELSE 'HEALTHY' END AS battery_health,
    CASE WHEN cpu_temperature >= 90 THEN 'CRITICAL' WHEN cpu_temperature >= 75 THEN 'HOT'
         ELSE 'NOMINAL' END AS thermal_status,
    CASE WHEN signal_strength_db < -125 THEN 'LOST' WHEN signal_strength_db < -105 THEN 'WEAK'
         ELSE 'GOOD' END AS signal_quality,
    attitude_error_deg < 5 AS attitude_stable"""

SUMMARY_AGGREGATES = """
    count(*) AS telemetry_count, avg(battery_voltage) AS avg_battery_voltage,
    max(cpu_temperature) AS max_cpu_temperature,
    count(*) FILTER (signal_strength_db < -105) AS degraded_signal_count"""
ROUNDED_SUMMARY_AGGREGATES = SUMMARY_AGGREGATES.replace(
    "avg(battery_voltage)", "round(avg(battery_voltage), 3)"
)

SATELLITE_TIME_WINDOW = "(PARTITION BY satellite_id ORDER BY timestamp)"

FIELD_RULES = """field_rules(place, field, low, high) AS (VALUES
    (1, 'satellite_id', NULL, NULL), (2, 'timestamp', NULL, NULL),
    (3, 'battery_voltage', 0, 20), (4, 'battery_temperature', -80, 120),
    (5, 'solar_panel_current', 0, 20), (6, 'cpu_temperature', -80, 150),
    (7, 'attitude_error_deg', 0, 180), (8, 'angular_velocity', 0, 30),
    (9, 'signal_strength_db', -180, 0), (10, 'operating_mode', NULL, NULL),
    (11, 'latitude', -90, 90), (12, 'longitude', -180, 180))"""

LIMITS = """limits(metric, threshold, direction) AS (VALUES
    ('cpu_temperature', 85::DOUBLE, '>'), ('battery_voltage', 7.1, '<'),
    ('attitude_error_deg', 5, '>'), ('signal_strength_db', -120, '<'))"""

VIOLATES_THRESHOLD = "if(direction = '>', value > threshold, value < threshold)"

TRUSTED_PACKETS = f"""trusted AS (
    SELECT * FROM packets WHERE {IS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY satellite_id, timestamp ORDER BY received_at, packet_id) = 1)"""


def utc_date(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


def period_start(timestamp: str, seconds: int) -> str:
    """Return a SQL expression that floors a timestamp to a multiple of ``seconds``."""
    return f"to_timestamp(floor(epoch_us({timestamp}) / {seconds}e6) * {seconds})"


def seconds_between(start: str, end: str) -> str:
    """Return a SQL expression for the seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def format_columns(columns: str, template: str) -> str:
    """Apply ``template`` to each comma-separated column and join the results with commas."""
    return ", ".join(template.format(name.strip()) for name in columns.split(","))


def anomalies_cte(table: str) -> str:
    """Build the ``limits`` and ``anomalies`` CTEs, with one anomaly per threshold violation."""
    return f"""{LIMITS}, anomalies AS (
    SELECT * FROM {table} UNPIVOT (value FOR metric IN ({MONITORED_COLUMNS})) JOIN limits USING (metric)
    WHERE {VIOLATES_THRESHOLD})"""


def thermal_alarms_query(table: str) -> str:
    """Build a query for the thermal alarms in a telemetry table."""
    return f"""
SELECT satellite_id, min(timestamp) AS raised_at, cleared_at, count(*) AS records,
    max(cpu_temperature) AS peak_temperature
FROM (
    SELECT *, last_value(CASE WHEN cpu_temperature > 85 THEN true
            WHEN cpu_temperature < 75 THEN false END IGNORE NULLS) OVER {SATELLITE_TIME_WINDOW} AS is_open,
        min(timestamp) FILTER (cpu_temperature < 75) OVER (
            PARTITION BY satellite_id ORDER BY timestamp DESC) AS cleared_at
    FROM {table})
WHERE is_open GROUP BY ALL"""


def safe_mode_responses_query(table: str) -> str:
    """Build a query for safe-mode response times after critical records in ``table``."""
    return f"""
SELECT c.satellite_id, c.timestamp, battery_health, thermal_status, min(s.timestamp) AS safe_at,
    {seconds_between("c.timestamp", "safe_at")} AS response_seconds
FROM (SELECT *, {HEALTH_LABELS} FROM {table}) c LEFT JOIN {table} s
    ON s.satellite_id = c.satellite_id AND s.operating_mode = 'SAFE' AND s.timestamp > c.timestamp
    AND {seconds_between("c.timestamp", "s.timestamp")} <= 900
WHERE c.operating_mode <> 'SAFE' AND 'CRITICAL' IN (battery_health, thermal_status)
GROUP BY 1, 2, 3, 4"""


def strip_whitespace(expr: str) -> str:
    """Return a SQL expression that trims Unicode whitespace and U+001C to U+001F from both ends."""
    pattern = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
    return f"regexp_replace({expr}, '^{pattern}|{pattern}$', '', 'g')"


_ISO_TIMESTAMP_PATTERN = (
    r"'^(\d{4}-\d\d-\d\d)(?:[Tt ]((?:[01]\d|2[0-3]):[0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?"
    r"([Zz]|([+-])(\d\d):?([0-5]\d))?)?$'"
)
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"

# Defines the CTEs `parsed` (non-blank lines) and `entries` (last value per JSON object key).
PARSED_LINES = rf"""parsed AS (
    SELECT *, CASE
        WHEN NOT json_valid(raw) OR regexp_matches(
            regexp_replace(raw, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
        THEN 'malformed_json'
        WHEN raw[1] = '{{' THEN 'object' ELSE 'not_object' END AS syntax
    FROM (SELECT * REPLACE ({strip_whitespace("raw")} AS raw) FROM raw_lines) WHERE raw <> ''
), entries AS (
    SELECT source_file, line_number, key AS field, min(id) AS key_place,
        arg_max_null(value ->> '$', id) AS text,
        arg_max(CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END, id)
            AS kind
    FROM parsed, json_each(CASE WHEN syntax = 'object' THEN raw ELSE '{{}}' END) GROUP BY ALL)"""

# Adds `fields`: each object's twelve schema fields, cast to their types, with any error code.
CHECKED_FIELDS = rf"""{PARSED_LINES}, {FIELD_RULES}, converted AS (
    SELECT * EXCLUDE (raw),
        CASE WHEN kind = 'boolean' THEN if(text = 'true', 1, 0)
            WHEN kind = 'number' OR kind = 'string'
                AND regexp_full_match({strip_whitespace("text")}, '{_DECIMAL_PATTERN}([eE][+-]?\d+)?')
            THEN try_cast({strip_whitespace("text")} AS DOUBLE) END AS number,
        CASE WHEN kind = 'number' OR kind = 'string' AND regexp_full_match(text, '{_DECIMAL_PATTERN}')
            THEN try_cast(text AS DECIMAL(30, 14)) END AS unix,
        regexp_extract(text, {_ISO_TIMESTAMP_PATTERN},
            ['day', 'clock', 'second', 'fraction', 'zone', 'sign', 'hours', 'minutes']) AS iso
    FROM parsed JOIN field_rules ON syntax = 'object'
        LEFT JOIN entries USING (source_file, line_number, field)
), timed AS (
    SELECT *,
        coalesce(try_cast(iso.hours AS BIGINT) * 60 + try_cast(iso.minutes AS INT), 0) AS shift,
        CASE WHEN unix IS NOT NULL THEN
                try_cast(trunc(if(abs(unix) > 20000000000, unix * 1000, unix * 1000000)) AS BIGINT)
            WHEN shift <= 18 * 60 AND iso.day >= '0001' THEN
                epoch_us(try_cast(iso.day || ' ' || coalesce(nullif(iso.clock, ''), '00:00') || ':'
                    || rpad(iso.second, 2, '0') || '.' || rpad(iso.fraction, 6, '0') AS TIMESTAMP))
                + if(iso.sign = '-', shift, -shift) * 60000000
            END AS micros
    FROM converted
), fields AS (
    SELECT *, CASE
        WHEN kind IS NULL THEN 'missing'
        WHEN field = 'operating_mode' THEN if(kind = 'string' AND text IN {MODES}, NULL, 'bad_enum')
        WHEN field = 'satellite_id' THEN CASE WHEN kind <> 'string' THEN 'bad_type'
            WHEN NOT regexp_full_match(text, {ID_PATTERN}) THEN 'bad_pattern' END
        WHEN field = 'timestamp' THEN CASE
            WHEN micros IS NULL OR micros NOT BETWEEN -62135596800000000 AND 253402300799999999
                THEN 'bad_type'
            WHEN unix IS NULL AND iso.zone = '' THEN 'naive_timestamp'
            WHEN micros > epoch_us({NOW}) THEN 'future_timestamp' END
        WHEN number IS NULL THEN 'bad_type'
        WHEN number NOT BETWEEN low AND high THEN 'out_of_range' END AS code,
        CASE WHEN field = 'timestamp' AND code IS NULL THEN make_timestamptz(micros) END AS instant
    FROM timed)"""

# Adds `judged` (lines with their fields and first error) and `kept` (first valid line per event).
VALIDATED_LINES = f"""{CHECKED_FIELDS}, records AS (
    SELECT source_file, line_number,
        min(text) FILTER (field = 'satellite_id' AND code IS NULL) AS satellite_id,
        min(instant) AS timestamp, min(text) FILTER (field = 'operating_mode') AS operating_mode,
        {format_columns(NUMERIC_COLUMNS, "min(number) FILTER (field = '{0}') AS {0}")},
        arg_min(field, place) FILTER (code IS NOT NULL) AS failing, arg_min(code, place) AS code
    FROM fields GROUP BY ALL
), surplus AS (
    SELECT source_file, line_number, arg_min(field, key_place) AS first_unknown
    FROM entries ANTI JOIN field_rules USING (field) GROUP BY ALL
), judged AS (
    SELECT source_file, line_number, raw, {RECORD_COLUMNS},
        coalesce(failing, first_unknown) AS reason_field,
        coalesce(nullif(syntax, 'object'), code, if(first_unknown IS NULL, NULL, 'unknown_field'))
            AS reason_code
    FROM parsed LEFT JOIN records USING (source_file, line_number)
        LEFT JOIN surplus USING (source_file, line_number)
), kept AS (
    SELECT source_file, line_number, {RECORD_COLUMNS} FROM judged WHERE reason_code IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY satellite_id, timestamp ORDER BY source_file, line_number) = 1)"""
