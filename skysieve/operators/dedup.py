"""Deduplication of retransmitted packets to one row per event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.validity import AsOf, record_is_valid
from skysieve.primitives.joins import salt
from skysieve.schema import ARRIVAL_ORDER, EVENT_KEYS, FIELD_NAMES, PAYLOAD_COLUMNS


def deduplicate_events(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per event key in ``order_by`` order, even if later payloads differ.

    Spark also applies the rank filter within each task before the shuffle, so even a heavily
    duplicated event shuffles at most one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*EVENT_KEYS).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def deduplicate_valid_packets(packets: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Keep the first valid packet of each event in order of arrival."""
    return deduplicate_events(packets.filter(record_is_valid(as_of)), ARRIVAL_ORDER)


def deduplicate_valid_packets_with_counts(
    packets: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Deduplicate valid packets and count each event's other valid packets as ``duplicates``."""
    by_event = packets.filter(record_is_valid(as_of)).groupBy(*EVENT_KEYS)
    counts = by_event.agg((F.count_distinct("packet_id") - 1).alias("duplicates"))
    deduplicated = deduplicate_valid_packets(packets, as_of).join(
        counts.filter("duplicates > 0"), EVENT_KEYS, "left"
    )
    duplicates = F.zeroifnull("duplicates").alias("duplicates")
    return deduplicated.select("packet_id", "received_at", *FIELD_NAMES, duplicates)


def find_duplicate_conflicts(packets: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return valid packets whose payload differs from the packet retained for their event."""
    valid = packets.filter(record_is_valid(as_of)).withColumn("salt", salt("packet_id"))
    payload = F.struct(*PAYLOAD_COLUMNS)
    # Join back only conflicting events, salting hot keys into up to SALTS buckets to limit skew.
    conflicting_events = (
        valid.groupBy(*EVENT_KEYS)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, *PAYLOAD_COLUMNS)).alias("kept"),
            (F.min(payload) != F.max(payload)).alias("is_disputed"),
            F.collect_set("salt").alias("salts"),
        )
        .filter("is_disputed")
        .select(*EVENT_KEYS, "kept", F.explode("salts").alias("salt"))
    )
    differing_fields = [
        F.when(F.col(name) != F.col("kept")[name], name) for name in PAYLOAD_COLUMNS
    ]
    return (
        valid.join(conflicting_events, [*EVENT_KEYS, "salt"])
        .select(
            "packet_id",
            *EVENT_KEYS,
            F.col("kept.packet_id").alias("kept_packet_id"),
            F.concat_ws(",", *differing_fields).alias("differing_fields"),
        )
        .filter(F.col("differing_fields") != "")
        .distinct()
    )
