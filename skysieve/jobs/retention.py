"""Roll up old records from the stored table into an hourly archive.

Each run has a sequential sweep ID. It first commits its aggregates to the archive, then drops the
expired day partitions from the table and records its ID there. If a run is interrupted between the
two commits, the retry reuses the ID and overwrites those aggregates, so nothing is lost or double
counted. Late-arriving records for an archived hour are added by a later sweep.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.functions.times import SECONDS_PER_HOUR, period_start
from skysieve.schema import SENSOR_COLUMNS
from skysieve.sources.store import Store, StoredTable


def archive_old_records(store: Store, retention_days: int = 7) -> list[str]:
    """Archive records before the table's last ``retention_days`` UTC days; return archived days."""
    if retention_days < 1:
        raise ValueError("at least the latest day must be kept")
    table = store.telemetry
    archive = _get_archive_table(store)
    days = [date.fromisoformat(day) for day in table.days()]
    expired_days = [
        day.isoformat() for day in days if (days[-1] - day).days >= retention_days
    ]
    if expired_days:
        sweep_id = table.snapshot().notes.get("sweeps", 0) + 1
        hourly_df = _aggregate_hourly(table.read(expired_days)).withColumn(
            "sweep", F.lit(sweep_id)
        )
        previous_df = archive.read_like(hourly_df, expired_days).filter(
            F.col("sweep") < sweep_id
        )
        archive.replace_days(expired_days, hourly_df.unionByName(previous_df))
        table.commit(drop_days=expired_days, notes={"sweeps": sweep_id})
    return expired_days


def read_archive(store: Store) -> DataFrame:
    """Return the count, minimum, mean and maximum of archived readings per satellite and hour."""
    hourly_df = _get_archive_table(store).read_like(
        _aggregate_hourly(store.telemetry.read(days=[]))
    )
    return hourly_df.groupBy("satellite_id", "hour_start", "metric").agg(
        F.sum("records").alias("records"),
        F.min("min_value").alias("min_value"),
        (F.sum("sum_value") / F.sum("records")).alias("mean_value"),
        F.max("max_value").alias("max_value"),
    )


def _get_archive_table(store: Store) -> StoredTable:
    return store.table("hourly_archive", "hour_start")


def _aggregate_hourly(records: DataFrame) -> DataFrame:
    id_cols = ["satellite_id", "hour_start", "records"]
    sensor_aggs = (
        F.struct(
            F.min(name).alias("min_value"),
            F.sum(name).alias("sum_value"),
            F.max(name).alias("max_value"),
        ).alias(name)
        for name in SENSOR_COLUMNS
    )
    return (
        records.groupBy(
            "satellite_id",
            period_start("timestamp", SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(F.count("*").alias("records"), *sensor_aggs)
        .unpivot(id_cols, SENSOR_COLUMNS, "metric", "summary")
        .select(*id_cols, "metric", "summary.*")
    )
