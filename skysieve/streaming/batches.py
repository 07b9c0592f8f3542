"""Write each micro-batch to stored tables exactly once.

After a restart, Spark replays the last batch with the same batch ID. Each table records its last
batch ID in the same commit as the data, so replayed writes are skipped. Batch IDs are unique only
within a checkpoint location, so the table also records the streaming query ID.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skysieve.functions.times import to_timestamp_column, utc_day
from skysieve.functions.validity import AsOf
from skysieve.session import checkpoint
from skysieve.sources.folders import Folder
from skysieve.sources.store import Snapshot, Store, StoredTable


class CheckpointMismatchError(RuntimeError):
    """A job's checkpoint does not match the one used to write its tables."""


@dataclass(frozen=True)
class Batch:
    """A job's micro-batch, or one ``step`` of it. Writes are idempotent per table."""

    rows: DataFrame
    job: str
    stream_id: str
    number: int
    step: int = field(default=0, kw_only=True)

    def is_in(self, table: StoredTable) -> bool:
        """Return whether this batch has already been committed to the table."""
        metadata = table.snapshot().notes
        if metadata.get(f"{self.job}_stream", self.stream_id) != self.stream_id:
            raise CheckpointMismatchError(
                f"{table.path} was written by {self.job} with another progress folder; "
                "restore that folder, or use a new store"
            )
        last_committed = metadata.get(self.job, -1), metadata.get(f"{self.job}_step", 0)
        return last_committed >= (self.number, self.step)

    def commit(
        self, table: StoredTable, staged: Snapshot, drop_days: Collection[str] = ()
    ) -> None:
        """Commit staged rows with the metadata identifying this batch, then compact if needed."""
        metadata = {"": self.number, "_step": self.step, "_stream": self.stream_id}
        table.commit(
            staged,
            drop_days,
            {self.job + suffix: value for suffix, value in metadata.items()},
        )
        table.merge_piles()

    def append(self, table: StoredTable, df: DataFrame) -> None:
        """Append rows to the table."""
        self.replace_days(table, (), df)

    def replace_days(
        self, table: StoredTable, days: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the given day partitions, unless this batch is already committed."""
        if not self.is_in(table):
            self.commit(table, table.stage(df), days)

    def merge(
        self,
        table: StoredTable,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union ``df`` with its existing day partitions, apply ``combine`` and overwrite them."""
        days = table.days_of(df) if table.exists() else []
        self.replace_days(
            table, days, combine(df.unionByName(table.read_like(df, days)))
        )

    def revise(self, table: StoredTable, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace distinct stored rows ``old_df`` with ``new_df``, rewriting only changed days."""

        def compute_net_changes(added_df: DataFrame, signed_df: DataFrame) -> DataFrame:
            combined_df = added_df.withColumn("_sign", F.lit(1)).unionByName(signed_df)
            return (
                combined_df.groupBy(new_df.columns)
                .agg(F.sum("_sign").alias("_sign"))
                .filter("_sign != 0")
            )

        changes_df = checkpoint(
            compute_net_changes(new_df, old_df.withColumn("_sign", F.lit(-1)))
        )
        days = table.days_of(changes_df)
        self.replace_days(
            table,
            days,
            compute_net_changes(table.read_like(new_df, days), changes_df).drop(
                "_sign"
            ),
        )


def start_job(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    batch_handler: Callable[[Batch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``batch_handler``, resuming from the job's checkpoint."""
    checkpoint_path = store.progress_path(job_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_metadata = json.loads(
            Folder(store.spark, checkpoint_path).read_text("metadata")
        )
        batch_handler(Batch(batch_df, job_name, query_metadata["id"], batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def with_as_of(stream_df: DataFrame, as_of: AsOf) -> DataFrame:
    """Add the ``as_of`` column, the cutoff after which observations are considered future-dated.

    Defaults to the micro-batch timestamp. Spark stores this in the checkpoint, so a replayed
    batch produces the same validation results.
    """
    return stream_df.withColumn(
        "as_of", F.current_timestamp() if as_of is None else to_timestamp_column(as_of)
    )


def get_earliest_time(df: DataFrame, time_column: Column | str) -> Row | None:
    """Return the minimum timestamp as ISO ``day`` and Unix ``micros``, or None if there is none."""
    day = utc_day(F.min(time_column)).cast("string")
    micros = F.unix_micros(F.min(time_column))
    return df.agg(day.alias("day"), micros.alias("micros")).dropna().first()
