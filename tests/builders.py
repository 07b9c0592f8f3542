"""Builders for small test tables. All values are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skysieve.schema import TABLE_SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)

HEALTHY = {
    "battery_voltage": 8.0,
    "battery_temperature": 22.5,
    "solar_panel_current": 3.25,
    "cpu_temperature": 41.0,
    "attitude_error_deg": 0.3,
    "angular_velocity": 0.15,
    "signal_strength_db": -72.0,
    "operating_mode": "NOMINAL",
    "latitude": 12.5,
    "longitude": -47.25,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after `START`."""
    return START + timedelta(seconds=seconds)


def record(seconds: float = 0, satellite_id: str | None = "SAT-001", **changes) -> dict:
    """Build a healthy record with optional field overrides."""
    return {
        "satellite_id": satellite_id,
        "timestamp": at(seconds),
        **HEALTHY,
        **changes,
    }


def make_packet(
    packet_id: int, seconds: float = 0, delay: float = 60, **changes
) -> dict:
    """Build a downlink packet from a healthy record with optional field overrides."""
    envelope = {
        "packet_id": packet_id,
        "station_id": "north",
        "received_at": at(seconds + delay),
    }
    return envelope | record(seconds, **changes)


def line(seconds: float = 0, without: Iterable[str] = (), **changes) -> str:
    """Return a healthy record as compact JSON, optionally overriding or omitting fields."""
    fields = {k: v for k, v in record(seconds, **changes).items() if k not in without}
    return json.dumps(
        fields, default=datetime.isoformat, separators=(",", ":"), ensure_ascii=False
    )


def make_raw_line_rows(
    lines: Iterable[str], source_file: str = "a.jsonl"
) -> list[dict]:
    """Build the ``raw_lines`` rows for a single source file."""
    return [
        {"source_file": source_file, "line_number": line_number, "raw": raw}
        for line_number, raw in enumerate(lines, start=1)
    ]


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_feed(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a JSON Lines file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in lines).encode())
    return str(path)


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))
