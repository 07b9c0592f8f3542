"""Incrementally update the stored thermal alarms from one downlink micro-batch.

On-time packets cannot affect data more than `MAX_DELAY_SECONDS` before the latest arrival. The
part of an open alarm before that watermark (``horizon``) is therefore kept as one state row in
thermal_alarm_carries: its start time, and its record count and peak temperature up to ``until``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.functions.times import add_seconds
from skysieve.operators.safety import thermal_alarms
from skysieve.primitives.joins import Lookup, join_lookup
from skysieve.session import checkpoint
from skysieve.sources.store import Store
from skysieve.streaming.batches import get_earliest_time
from skysieve.streaming.trusted import MAX_DELAY_SECONDS, TrustedBatch, is_late

_SATELLITE_KEYS = ["satellite_id"]


def update_alarms(store: Store, batch: TrustedBatch) -> None:
    """Recompute each satellite's alarms from the last finalized point before its new records."""
    alarms_table = store.table("thermal_alarms", "cleared_at")
    state_table = store.table("thermal_alarm_carries")
    if batch.is_in(state_table):
        return
    watermark = add_seconds(F.max("received_at"), -MAX_DELAY_SECONDS).alias("horizon")
    by_satellite = batch.fresh.filter(~is_late()).groupBy(_SATELLITE_KEYS)
    batch_bounds = Lookup(
        by_satellite.agg(F.min("timestamp").alias("since"), watermark)
    )
    start = get_earliest_time(batch_bounds.rows, "since")
    days = alarms_table.days(start.day) if start else []

    replay_starts = batch_bounds
    finalized_df = None
    seeds_df = None
    if days:
        existing_df = join_lookup(
            alarms_table.read(days),
            batch_bounds,
            _SATELLITE_KEYS,
            "left",
            spread="raised_at",
        )
        is_finalized = F.isnull("since") | (
            F.col("cleared_at") < F.col("since")
        ).eqNullSafe(True)
        finalized_df = existing_df.filter(is_finalized).drop("since", "horizon")
        state_df = state_table.read_like(
            finalized_df.withColumnRenamed("cleared_at", "until")
        )
        replay_starts, seeds_df = _resolve_replay_starts(
            batch_bounds.rows, existing_df.filter(~is_finalized), state_df
        )

    replay_df = _load_replay_records(batch, replay_starts, seeds_df)
    recomputed_df = thermal_alarms(replay_df, weight=F.col("weight"))
    batch.replace_days(
        alarms_table,
        days,
        recomputed_df.unionByName(finalized_df) if days else recomputed_df,
    )

    watermark_alarms_df = thermal_alarms(
        replay_df.filter("timestamp < horizon"), weight=F.col("weight")
    )
    watermarks_df = replay_starts.rows.select(
        "satellite_id", F.col("horizon").alias("until")
    )
    open_df = (
        watermark_alarms_df.filter(F.isnull("cleared_at"))
        .drop("cleared_at")
        .join(watermarks_df, _SATELLITE_KEYS)
    )
    unchanged_state_df = state_table.read_like(open_df).join(
        watermarks_df, _SATELLITE_KEYS, "left_anti"
    )
    batch.replace_days(
        state_table, state_table.days(), open_df.unionByName(unchanged_state_df)
    )


def _resolve_replay_starts(
    bounds_df: DataFrame, affected_df: DataFrame, state_df: DataFrame
) -> tuple[Lookup, DataFrame]:
    """Rewind ``since`` to the end of an open alarm's saved state, or else to the alarm's start.

    The fallback handles out-of-order packets from before the watermark. Saved state is replayed as
    one seed record at ``raised_at``, with the peak temperature and the record count as its weight.
    """
    raised_df = affected_df.groupBy(_SATELLITE_KEYS).agg(
        F.min("raised_at").alias("raised_at")
    )
    joined_df = bounds_df.join(raised_df, _SATELLITE_KEYS, "left").join(
        state_df, [*_SATELLITE_KEYS, "raised_at"], "left"
    )
    joined_df = joined_df.withColumn(
        "until", F.when(F.col("until") <= F.col("since"), F.col("until"))
    )
    since = F.coalesce("until", F.least("since", "raised_at"))
    replay_starts = Lookup(
        joined_df.withColumns({"since": since, "horizon": F.greatest("horizon", since)})
    )
    seeds_df = replay_starts.rows.filter(F.isnotnull("until")).selectExpr(
        "satellite_id",
        "raised_at AS timestamp",
        "peak_temperature AS cpu_temperature",
        "horizon",
        "records AS weight",
    )
    return replay_starts, seeds_df


def _load_replay_records(
    batch: TrustedBatch, replay_starts: Lookup, seeds_df: DataFrame | None
) -> DataFrame:
    recent_df = batch.on_time_since(get_earliest_time(replay_starts.rows, "since"))
    replay_df = join_lookup(
        recent_df, replay_starts, _SATELLITE_KEYS, where=F.expr("timestamp >= since")
    )
    replay_df = replay_df.selectExpr(
        "satellite_id", "timestamp", "cpu_temperature", "horizon", "1L AS weight"
    )
    return checkpoint(
        replay_df if seeds_df is None else replay_df.unionByName(seeds_df)
    )
