"""Apply corrections to the telemetry table and keep its daily summary in sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.functions.times import utc_day
from skysieve.functions.validity import (
    REASON_COLUMNS,
    AsOf,
    fault,
    first_validation_error,
)
from skysieve.operators.dedup import deduplicate_events
from skysieve.operators.fleet import daily_summary, with_health_labels
from skysieve.primitives.joins import Lookup, join_lookup
from skysieve.schema import EVENT_KEYS, FIELD_NAMES
from skysieve.session import checkpoint
from skysieve.sources.store import Store, StoredTable

_SATELLITE_DAY_KEY = ["satellite_id", "day"]


def validate_corrections(corrections_df: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Validate corrections and add the `REASON_COLUMNS`, which are null for valid rows.

    An UPSERT requires a complete valid record; a DELETE requires only the event key.
    """
    missing_key_errors = (
        F.when(F.isnull(name), fault(name, "missing", "is missing"))
        for name in EVENT_KEYS
    )
    validation_error = (
        F.when(F.col("change_type") == "UPSERT", first_validation_error(as_of))
        .when(F.col("change_type") == "DELETE", F.coalesce(*missing_key_errors))
        .otherwise(fault("change_type", "bad_enum", "is neither UPSERT nor DELETE"))
    )
    return corrections_df.withColumn("_fault", validation_error).select(
        *corrections_df.columns, "_fault.*"
    )


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the most recently issued correction per event, breaking ties by highest ID."""
    return deduplicate_events(
        corrections_df, [F.desc("issued_at"), F.desc("correction_id")]
    )


def apply_corrections(
    store: Store, corrections_df: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Atomically merge corrections into the telemetry table and return the targeted event keys.

    The latest valid correction per event is applied, even if it arrived in an earlier run; the
    latest_corrections table tracks these across runs. Invalid corrections are quarantined in the
    unusable_corrections table. Only the affected day partitions are rewritten.
    """
    validated_df = checkpoint(validate_corrections(corrections_df, as_of))
    _quarantine_corrections(
        store.table("unusable_corrections"),
        validated_df.filter(F.isnotnull("reason_code")),
    )
    valid_df = validated_df.filter(F.isnull("reason_code")).drop(*REASON_COLUMNS)

    telemetry_table = store.telemetry
    corrections_table = store.table("latest_corrections", "timestamp")
    affected_days = telemetry_table.days_of(valid_df)
    candidates_df = valid_df.unionByName(
        corrections_table.read_like(valid_df, affected_days)
    )
    corrections_table.replace_days(affected_days, get_latest_corrections(candidates_df))

    event_lookup = Lookup(valid_df.select(*EVENT_KEYS).distinct())
    upserts_df = corrections_table.read(affected_days).filter(
        F.col("change_type") == "UPSERT"
    )
    matched_upserts_df = join_lookup(
        upserts_df, event_lookup, EVENT_KEYS, "left_semi", spread=None
    )
    merged_df = with_health_labels(
        matched_upserts_df.select(*FIELD_NAMES, "correction_id")
    )
    if telemetry_table.exists():
        unchanged_df = join_lookup(
            telemetry_table.read(affected_days),
            event_lookup,
            EVENT_KEYS,
            "left_anti",
            spread=None,
        )
        merged_df = unchanged_df.unionByName(merged_df, allowMissingColumns=True)
    telemetry_table.replace_days(affected_days, merged_df)
    return event_lookup.rows


def get_daily_summary_table(store: Store) -> StoredTable:
    """Return the summary table, which has one row per satellite and UTC day."""
    return store.table("daily_summary", "day")


def get_summary_version_lag(store: Store) -> int | None:
    """Return how many telemetry commits the summary is behind, or None if there is no summary."""
    synced_version = (
        get_daily_summary_table(store).snapshot().notes.get("table_version")
    )
    return (
        None
        if synced_version is None
        else store.telemetry.snapshot().version - synced_version
    )


def build_daily_summary(store: Store) -> None:
    """Rebuild the daily summary from the full telemetry table."""
    source_snapshot = store.telemetry.snapshot()
    summary_df = daily_summary(store.telemetry.read(snapshot=source_snapshot))
    get_daily_summary_table(store).replace(
        summary_df.withColumn("refreshed", F.lit(False)),
        {"table_version": source_snapshot.version},
        allow_empty=True,
    )


def refresh_daily_summary(store: Store, changed_events_df: DataFrame) -> None:
    """Recompute the summary rows for satellite-days with changed events and mark them refreshed.

    Rows are recomputed from the records because a maximum cannot be lowered incrementally.
    ``changed_events_df`` must hold the events from the table's latest commit. The summary is
    rebuilt first if it is missing or more than one commit behind.
    """
    if get_summary_version_lag(store) not in (0, 1):
        build_daily_summary(store)
    summary_table = get_daily_summary_table(store)
    source_snapshot = store.telemetry.snapshot()
    day = utc_day("timestamp").alias("day")
    affected_keys = Lookup(changed_events_df.select("satellite_id", day).distinct())
    affected_days = summary_table.days_of(affected_keys.rows)
    records_df = store.telemetry.read(affected_days, source_snapshot).select("*", day)
    refreshed_df = daily_summary(
        join_lookup(records_df, affected_keys, _SATELLITE_DAY_KEY, "left_semi")
    )
    unchanged_df = summary_table.read(affected_days).join(
        affected_keys.rows, _SATELLITE_DAY_KEY, "left_anti"
    )
    merged_df = unchanged_df.unionByName(
        refreshed_df.withColumn("refreshed", F.lit(True))
    )
    summary_table.replace_days(
        affected_days, merged_df, {"table_version": source_snapshot.version}
    )


def _quarantine_corrections(table: StoredTable, invalid_df: DataFrame) -> None:
    existing_df = table.read_like(invalid_df)
    table.append(invalid_df.join(existing_df, "correction_id", "left_anti"))
