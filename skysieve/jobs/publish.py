"""Run and report on a full load from JSON Lines into a Parquet dataset and the stored table.

The two targets cannot share a transaction, so the dataset is written first and tagged with a
load ID. The table is then loaded from the dataset and records the same ID. After an interrupted
run, comparing the two IDs shows which target is stale.
"""

import uuid
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.functions.validity import AsOf
from skysieve.jobs.ingest import Ingested, LineCounts, ingest, ingest_scan
from skysieve.operators.anomalies import Detector, run_detector, threshold_anomalies
from skysieve.operators.fleet import count_anomalies, with_health_labels, fleet_summary
from skysieve.schema import FIELD_NAMES, RECORD_SCHEMA
from skysieve.sources.folders import Folder, temporary_folder
from skysieve.sources.listed import Listing, find_files, scan_files
from skysieve.sources.parquet import write_parquet
from skysieve.sources.store import Store

# Parquet readers ignore files whose names begin with an underscore.
_LOAD_MARKER = "_LOAD_ID"

# Loads covering up to this many days are copied into the table without a shuffle. Loads covering
# more days are rebalanced to avoid writing too many small files.
_FEW_DAYS = 32


@dataclass(frozen=True)
class LoadReport:
    """Input and output metrics for a full load. ``published`` is false if no line was valid."""

    lines: LineCounts
    published: bool = False
    parquet_rows: int = 0
    table_rows: int = 0
    anomalies_by_metric: dict[str, int] = field(default_factory=dict)

    @property
    def anomalies(self) -> int:
        """The total number of anomalies across all metrics."""
        return sum(self.anomalies_by_metric.values())


@dataclass(frozen=True)
class StoreStatus:
    """Whether records have ever been published and, if so, the table's row count."""

    loaded: bool
    row_count: int | None


def ingest_and_publish(
    spark: SparkSession,
    input_path: str,
    data_folder: str,
    as_of: AsOf = None,
    detector: Detector = threshold_anomalies,
) -> LoadReport:
    """Validate, deduplicate and label a feed, then overwrite both targets with its records.

    A feed with no valid lines is reported as not published and leaves existing data in place.
    """
    store = Store(spark, data_folder)
    counts = begin_load(store, input_path, as_of)
    if not counts.valid:
        return LoadReport(counts)
    finish_load(store)
    telemetry_df = store.telemetry.read()
    return LoadReport(
        counts,
        published=True,
        parquet_rows=counts.valid,
        table_rows=telemetry_df.count(),
        anomalies_by_metric=dict(
            count_anomalies(run_detector(telemetry_df, detector)).collect()
        ),
    )


def ingest_listed_files(
    spark: SparkSession, listing: Listing, data_folder: str, as_of: AsOf = None
) -> DataFrame:
    """Load only the listed files, as in `ingest_and_publish`, and return a per-file report.

    ``listing`` is a path, several paths, or a table of source_file and path. Paths are literal,
    not globs, and files are read as plain text regardless of extension. For duplicate events, the
    source_file that sorts first takes precedence. The report, also stored as the table
    load_report, has source_file, path, found and the `LineCounts` fields. A missing file gets zero
    counts and does not block the others.
    """
    store = Store(spark, data_folder)
    files = find_files(spark, listing)
    counts = [
        F.zeroifnull(metric.name).alias(metric.name) for metric in fields(LineCounts)
    ]
    found = F.isnotnull("file_bytes").alias("found")
    with temporary_folder(spark) as temp_dir:
        feed = ingest_scan(scan_files(files), as_of, f"{temp_dir}/lines")
        if _write_feed(store, feed):
            finish_load(store)
        counts_df = files.join(feed.counts_by_file(), "source_file", "left")
        report = store.table("load_report")
        report.replace(
            counts_df.select("source_file", "path", found, *counts), allow_empty=True
        )
    return report.read()


def begin_load(store: Store, input_path: str, as_of: AsOf = None) -> LineCounts:
    """Write a feed's quarantine and Parquet dataset without modifying the stored table.

    If no line is valid, rejected lines go to the table refused_lines and nothing else changes.
    """
    with temporary_folder(store.spark) as temp_dir:
        feed = ingest(store.spark, input_path, as_of, f"{temp_dir}/lines")
        return feed.counts(kept=_write_feed(store, feed))


def finish_load(store: Store) -> None:
    """Reconcile the dataset and the table using only persisted state. Safe to call at any time.

    A complete dataset from a newer load is copied into the table. A partially written dataset
    is rebuilt from the table.
    """
    dataset = Folder(store.spark, store.dataset_path)
    table = store.telemetry
    table_load_id = table.snapshot().notes.get("load", "")
    if dataset.has(_LOAD_MARKER):
        load_id = dataset.read_text(_LOAD_MARKER)
        if load_id != table_load_id:
            schema = with_health_labels(
                store.spark.createDataFrame([], RECORD_SCHEMA)
            ).schema
            df = store.spark.read.schema(schema).parquet(store.dataset_path)
            table.replace(
                df, {"load": load_id}, rebalance=len(table.days_of(df)) > _FEW_DAYS
            )
    elif table.exists():
        _write_dataset(store, table.read(), table_load_id)


def publish_records(store: Store, records: DataFrame) -> int:
    """Publish already validated records to both targets. Empty input is a no-op."""
    if records.isEmpty():
        return 0
    row_count = _write_dataset(store, records, uuid.uuid4().hex)
    finish_load(store)
    return row_count


def analyze(
    spark: SparkSession, data_folder: str, satellite_id: str | None = None
) -> DataFrame:
    """Summarise the stored table per satellite; raises `NotLoadedError` before the first load."""
    return fleet_summary(Store(spark, data_folder).telemetry.read(), satellite_id)


def status(spark: SparkSession, data_folder: str) -> StoreStatus:
    """Return the stored table's load status and row count without modifying anything."""
    table = Store(spark, data_folder).telemetry
    return (
        StoreStatus(True, table.read().count())
        if table.exists()
        else StoreStatus(False, None)
    )


def _write_feed(store: Store, feed: Ingested) -> int:
    if not feed.has_records():
        store.table("refused_lines").replace(feed.rejected(), allow_empty=True)
        return 0
    store.quarantine.replace(feed.rejected(), allow_empty=True)
    return _write_dataset(store, feed.bare_records(), uuid.uuid4().hex)


def _write_dataset(store: Store, records: DataFrame, load_id: str) -> int:
    row_count = write_parquet(
        with_health_labels(records.select(*FIELD_NAMES)), store.dataset_path
    )
    Folder(store.spark, store.dataset_path).create_text(_LOAD_MARKER, load_id)
    return row_count
