"""Validation and deduplication of the live downlink for downstream streaming jobs.

Retransmissions must be detected however late they arrive, and the earliest arrival must be kept.
Spark's streaming deduplication does neither without keeping every event in its state. Instead,
each job persists seen events in a table and deduplicates a batch against the hours it covers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skysieve.functions.times import SECONDS_PER_HOUR, seconds_between
from skysieve.functions.validity import AsOf, record_is_valid
from skysieve.jobs.ingest import deduplicate_new_events
from skysieve.schema import ARRIVAL_ORDER, EVENT_KEYS
from skysieve.sources.folders import temporary_folder
from skysieve.sources.parquet import saved
from skysieve.sources.store import Store, StoredTable
from skysieve.streaming.batches import Batch, start_job, with_as_of

MAX_DELAY_SECONDS = 2 * SECONDS_PER_HOUR


def is_late() -> Column:
    """Return whether a packet arrived more than `MAX_DELAY_SECONDS` after its event time.

    Unlike a watermark, this depends only on the packet and not on batch boundaries.
    """
    return seconds_between("timestamp", "received_at") > MAX_DELAY_SECONDS


def is_valid_in_batch() -> Column:
    """Return whether a `TrustedBatch` row passes record validation. The result is never null."""
    return F.coalesce(record_is_valid(F.col("as_of")), F.lit(False))


@dataclass(frozen=True)
class TrustedBatch(Batch):
    """A micro-batch of packets, where ``fresh`` holds the first valid packet of each new event."""

    fresh: DataFrame
    earlier: StoredTable
    remembered: Sequence[str]

    def on_time_since(self, start: Row | None) -> DataFrame:
        """Return the state columns of new and stored on-time packets with event time >= ``start``."""
        new_events_df = self.fresh.select(*self.remembered)
        if start is None:
            return new_events_df.limit(0)
        existing_df = self.earlier.read_like(
            new_events_df, self.earlier.days(start.day)
        )
        is_in_range = F.col("timestamp") >= F.timestamp_micros(F.lit(start.micros))
        return new_events_df.unionByName(existing_df).filter(is_in_range & ~is_late())


def start_deduplicated_stream(
    packets: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[TrustedBatch], None],
    as_of: AsOf = None,
    every: str | None = None,
    extra_state_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its valid, deduplicated packets.

    Only the event keys and ``extra_state_columns`` are persisted across batches.
    """
    state_table = store.table(f"{job_name}_packets", "timestamp")
    state_columns = [*EVENT_KEYS, *extra_state_columns]

    def deduplicate(batch: Batch) -> None:
        if batch.is_in(state_table):
            return
        valid_df = batch.rows.filter(is_valid_in_batch()).drop("as_of")
        with temporary_folder(store.spark) as temp_dir:
            new_events_df = saved(
                deduplicate_new_events(valid_df, ARRIVAL_ORDER, state_table),
                f"{temp_dir}/fresh",
            )
            process_batch(
                TrustedBatch(
                    **vars(batch),
                    fresh=new_events_df,
                    earlier=state_table,
                    remembered=state_columns,
                )
            )
            # Commit state last so a retried batch identifies the same packets as new.
            batch.append(state_table, new_events_df.select(state_columns))

    return start_job(with_as_of(packets, as_of), store, job_name, deduplicate, every)
