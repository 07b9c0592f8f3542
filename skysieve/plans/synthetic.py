"""Queries that generate test data sized to the telemetry table, or inject faults into it."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.jobs import generate
from skysieve.operators import synthetic
from skysieve.plans.settings import AS_OF, GENERATED_SATELLITES
from skysieve.schema import EVENT_KEYS
from skysieve.session import checkpoint, scratch_folder
from skysieve.sources.jsonl import write_lines
from skysieve.sources.tables import read_table


def synthetic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reproducible table of clean records for load tests."""
    num_records = read_table(spark, data_dir, "telemetry").count()
    return synthetic.synthetic_table(spark, num_records, GENERATED_SATELLITES)


def generate_feed(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write a dirty JSON Lines feed and return its lines, labelled with their injected faults."""
    num_records = read_table(spark, data_dir, "telemetry").count()
    lines = checkpoint(
        generate.generate_feed_lines(
            spark, GENERATED_SATELLITES, num_records, as_of=AS_OF
        )
    )
    write_lines(lines, output_path or scratch_folder(spark, "feed"))
    return lines


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject known anomalies into 3% of the telemetry records to test detectors."""
    return synthetic.inject_anomalies(read_table(spark, data_dir, "telemetry"))


def inject_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the telemetry records as JSON lines and corrupt 1% of them to test validation."""
    lines = synthetic.inject_corruption(read_table(spark, data_dir, "telemetry"))
    return lines.select(*EVENT_KEYS, "fault", "raw")


def inject_retransmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace 1% of the records with duplicates of the previous record to test deduplication."""
    return synthetic.inject_retransmissions(read_table(spark, data_dir, "telemetry"))
