"""Merge stored records, feed lines, live downlink packets and corrections into one history."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.validity import AsOf, first_validation_error, record_is_valid
from skysieve.jobs.corrections import validate_corrections, get_latest_corrections
from skysieve.operators.dedup import deduplicate_events, deduplicate_valid_packets
from skysieve.operators.fleet import with_health_labels
from skysieve.operators.validation import judge_lines, rejected_lines, valid_lines
from skysieve.schema import FEED_ORDER, FIELD_NAMES, PAYLOAD_COLUMNS
from skysieve.sources.folders import temporary_folder
from skysieve.sources.parquet import saved
from skysieve.sources.store import EmptyLoadError, Store

_TIME_FIRST_EVENT_KEY = ["timestamp", "satellite_id"]

_union = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def consolidate_history(
    store: Store,
    records_df: DataFrame,
    lines_df: DataFrame,
    packets_df: DataFrame,
    corrections_df: DataFrame,
    as_of: AsOf = None,
) -> DataFrame:
    """Overwrite the telemetry table with the health-labelled `reconcile` output and return it.

    The feed and downlink are each deduplicated to the first valid row per event. Invalid rows go
    to the set_aside table with their ``source`` and rejection reason. An empty result leaves the
    existing data in place. The result depends only on the inputs, so the job is idempotent.
    """
    validated_corrections_df = validate_corrections(corrections_df, as_of)
    invalid_packets_df = packets_df.filter(
        ~record_is_valid(as_of).eqNullSafe(True)
    ).distinct()
    packet_errors_df = invalid_packets_df.withColumn(
        "_fault", first_validation_error(as_of)
    )
    with temporary_folder(store.spark) as temp_dir:
        validated_lines_df = saved(judge_lines(lines_df, as_of), f"{temp_dir}/lines")
        rejected_by_source = {
            "feed": rejected_lines(validated_lines_df),
            "downlink": packet_errors_df.select(*packets_df.columns, "_fault.*"),
            "correction": validated_corrections_df.filter(F.isnotnull("reason_code")),
        }
        rejected_df = _union(
            df.withColumn("source", F.lit(source))
            for source, df in rejected_by_source.items()
        )
        store.table("set_aside").replace(rejected_df, allow_empty=True)
        history_df = reconcile(
            records_df,
            deduplicate_events(valid_lines(validated_lines_df), FEED_ORDER),
            deduplicate_valid_packets(packets_df, as_of),
            get_latest_corrections(
                validated_corrections_df.filter(F.isnull("reason_code"))
            ),
        )
        history_df = with_health_labels(history_df)
        with suppress(EmptyLoadError):
            store.telemetry.replace(history_df, rebalance=False)
    if store.telemetry.exists():
        return store.telemetry.read()
    return store.spark.createDataFrame([], history_df.schema)


def reconcile(
    stored_df: DataFrame,
    feed_df: DataFrame,
    downlink_df: DataFrame,
    corrections_df: DataFrame,
) -> DataFrame:
    """Select one complete row per event by source precedence: correction, stored, feed, downlink.

    Each input must have at most one row per event; a DELETE correction removes the event. Adds
    ``origin`` (the selected source), ``channels`` (the number of sources containing the event) and
    ``disputed`` (whether their payloads differ). The last two ignore corrections.

    The only shuffle range-partitions by timestamp, which also prepares the output for writing.
    """
    sources = {
        "correction": corrections_df,
        "stored": stored_df,
        "feed": feed_df,
        "downlink": downlink_df,
    }
    candidates_df = _union(
        df.select(
            *FIELD_NAMES,
            F.lit(precedence).alias("precedence"),
            F.lit(origin == "correction" and F.col("change_type") == "DELETE").alias(
                "deletes"
            ),
        )
        for precedence, (origin, df) in enumerate(sources.items())
    )
    event_window = Window.partitionBy(*_TIME_FIRST_EVENT_KEY)
    precedence = F.col("precedence")
    payload = F.when(precedence > 0, F.struct(*PAYLOAD_COLUMNS))
    return (
        candidates_df.repartitionByRange(*_TIME_FIRST_EVENT_KEY)
        .withColumns(
            {
                "wins": precedence == F.min(precedence).over(event_window),
                "origin": F.get(F.lit(list(sources)), precedence),
                "channels": F.count_if(precedence > 0).over(event_window).cast("int"),
                "disputed": ~F.min(payload)
                .over(event_window)
                .eqNullSafe(F.max(payload).over(event_window)),
            }
        )
        .filter("wins AND NOT deletes")
        .select(*FIELD_NAMES, "origin", "channels", "disputed")
    )
