"""The telemetry record schema, its field validation rules, and the schemas of related tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

OPERATING_MODES = ("NOMINAL", "SAFE", "CHARGING", "COMMUNICATION", "MANEUVER")

# "SAT-" followed by three Unicode decimal digits. Unlike "$", "\z" rejects a trailing newline.
SATELLITE_ID_PATTERN = r"\ASAT-\p{Nd}{3}\z"


@dataclass(frozen=True)
class Field:
    """A required record field and its value constraints. Bounds are inclusive."""

    name: str
    data_type: DataType
    bounds: tuple[float, float] | None = None
    pattern: str | None = None
    allowed: tuple[str, ...] | None = None


# Fields in schema order, which is also the order in which they are validated.
FIELDS = (
    Field("satellite_id", StringType(), pattern=SATELLITE_ID_PATTERN),
    Field("timestamp", TimestampType()),
    Field("battery_voltage", DoubleType(), bounds=(0.0, 20.0)),
    Field("battery_temperature", DoubleType(), bounds=(-80.0, 120.0)),
    Field("solar_panel_current", DoubleType(), bounds=(0.0, 20.0)),
    Field("cpu_temperature", DoubleType(), bounds=(-80.0, 150.0)),
    Field("attitude_error_deg", DoubleType(), bounds=(0.0, 180.0)),
    Field("angular_velocity", DoubleType(), bounds=(0.0, 30.0)),
    Field("signal_strength_db", DoubleType(), bounds=(-180.0, 0.0)),
    Field("operating_mode", StringType(), allowed=OPERATING_MODES),
    Field("latitude", DoubleType(), bounds=(-90.0, 90.0)),
    Field("longitude", DoubleType(), bounds=(-180.0, 180.0)),
)
FIELD_BY_NAME = {field.name: field for field in FIELDS}
FIELD_NAMES = [field.name for field in FIELDS]
NUMERIC_COLUMNS = [field.name for field in FIELDS if field.bounds]
SENSOR_COLUMNS = [
    name for name in NUMERIC_COLUMNS if name not in ("latitude", "longitude")
]

# The event keys identify one observation of one satellite; the other fields are its payload.
EVENT_KEYS = ["satellite_id", "timestamp"]
PAYLOAD_COLUMNS = [name for name in FIELD_NAMES if name not in EVENT_KEYS]

FEED_ORDER = ["source_file", "line_number"]
ARRIVAL_ORDER = ["received_at", "packet_id"]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RECORD_COLUMNS = {field.name: field.data_type for field in FIELDS}

RECORD_SCHEMA = _build_schema(**_RECORD_COLUMNS)

TABLE_SCHEMAS = {
    "telemetry": RECORD_SCHEMA,
    "raw_lines": _build_schema(
        source_file=StringType(), line_number=LongType(), raw=StringType()
    ),
    "feed_files": _build_schema(
        source_file=StringType(),
        station_id=StringType(),
        received_at=TimestampType(),
        declared_lines=LongType(),
    ),
    "packets": _build_schema(
        packet_id=LongType(),
        station_id=StringType(),
        received_at=TimestampType(),
        **_RECORD_COLUMNS,
    ),
    "corrections": _build_schema(
        correction_id=LongType(),
        issued_at=TimestampType(),
        change_type=StringType(),
        **_RECORD_COLUMNS,
    ),
    "reviews": _build_schema(
        review_id=LongType(),
        satellite_id=StringType(),
        timestamp=TimestampType(),
        reviewed_at=TimestampType(),
        is_fault=BooleanType(),
        note=StringType(),
    ),
    "satellites": _build_schema(
        satellite_id=StringType(),
        bus_model=StringType(),
        orbit_plane=IntegerType(),
        launched_on=DateType(),
        retired_on=DateType(),
    ),
    "threshold_profiles": _build_schema(
        profile_id=LongType(),
        satellite_id=StringType(),
        effective_from=TimestampType(),
        max_cpu_temperature=DoubleType(),
        min_battery_voltage=DoubleType(),
        max_attitude_error_deg=DoubleType(),
        min_signal_strength_db=DoubleType(),
    ),
    "maintenance_windows": _build_schema(
        window_id=LongType(),
        satellite_id=StringType(),
        starts_at=TimestampType(),
        ends_at=TimestampType(),
        activity=StringType(),
    ),
}
