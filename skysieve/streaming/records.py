"""Streaming jobs over validated records, which may arrive out of order with no lateness limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skysieve.functions.times import MAX_GAP_SECONDS, add_seconds
from skysieve.operators.fleet import summarise_satellites
from skysieve.operators.timeline import reporting_sessions
from skysieve.primitives.joins import Lookup, join_lookup
from skysieve.sources.store import Store
from skysieve.streaming.batches import Batch, get_earliest_time, start_job


def start_fleet_summary(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``fleet_summary`` table. Streaming state is one small row per satellite."""

    def write_summary(batch: Batch) -> None:
        store.table("fleet_summary").replace(batch.rows, allow_empty=True)

    summary_df = summarise_satellites(records)
    return start_job(
        summary_df, store, "fleet_summary", write_summary, every, output_mode="complete"
    )


def start_reporting_sessions(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``reporting_sessions`` table, merging sessions when late records close a gap.

    Spark's session windows would need a watermark to evict old sessions, and would process each
    satellite in a single task. Instead, each batch is reduced to intervals and merged with only
    the stored sessions it could affect. Only day partitions with changed sessions are rewritten.
    """
    table = store.table("reporting_sessions", "ended_at")
    lower_bound = add_seconds(F.min("timestamp"), -MAX_GAP_SECONDS).alias("first")
    upper_bound = add_seconds(F.max("timestamp"), MAX_GAP_SECONDS).alias("last")

    def merge_sessions(batch: Batch) -> None:
        if not table.exists():
            batch.append(table, reporting_sessions(batch.rows))
            return
        time_bounds = Lookup(
            batch.rows.groupBy("satellite_id").agg(lower_bound, upper_bound)
        )
        start = get_earliest_time(time_bounds.rows, "first")
        existing_df = table.read(table.days(start.day) if start else [])
        overlaps_bounds = (F.col("ended_at") > F.col("first")) & (
            F.col("started_at") < F.col("last")
        )
        candidates_df = join_lookup(
            existing_df,
            time_bounds,
            ["satellite_id"],
            "left_semi",
            spread="started_at",
            where=overlaps_bounds,
        )
        batch.revise(
            table, candidates_df, reporting_sessions(batch.rows, candidates_df)
        )

    return start_job(records, store, "reporting_sessions", merge_sessions, every)
