"""Incremental ingestion of JSON Lines files, in scheduled runs or continuously."""

from dataclasses import astuple, replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skysieve.functions.validity import AsOf
from skysieve.jobs.ingest import Ingested
from skysieve.operators.fleet import with_health_labels
from skysieve.operators.validation import judge_lines
from skysieve.primitives.shaping import create_small_table
from skysieve.sources.deliveries import check_no_skipped_files, many_files_per_task
from skysieve.sources.folders import Folder, temporary_folder
from skysieve.sources.jsonl import save_scan, stream_lines, with_scan_order
from skysieve.sources.store import Store
from skysieve.streaming.batches import Batch, start_job, with_as_of

_COUNT_COLUMNS = "batch long, received long, valid long, invalid long, duplicates long"


def start_ingest(
    store: Store,
    inbox: str,
    as_of: AsOf = None,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append events from new files in ``inbox`` to the telemetry table, with their source position.

    The table is append-only, and each event is accepted once regardless of age. Deduplication runs
    against the table itself, so there is no watermark or unbounded streaming state. Rejected lines
    are quarantined, counts go to ``ingest_batches`` and file names to ``loaded_files``.

    Files must be moved into the inbox by atomic rename. Among pending files, file name order
    determines which duplicate is kept. Files are committed ``max_files_per_batch`` at a time.
    """

    def validate_lines(lines_df: DataFrame) -> DataFrame:
        return judge_lines(lines_df, F.col("as_of")).drop("as_of")

    def process_batch(batch: Batch) -> None:
        if every:
            check_no_skipped_files(store.spark, inbox)
        with temporary_folder(store.spark) as temp_dir:
            feed = Ingested(
                *save_scan(
                    with_scan_order(batch.rows), validate_lines, f"{temp_dir}/lines"
                )
            )
            for step, step_feed in enumerate(
                _split_batch_into_steps(store, batch, feed, max_files_per_batch)
            ):
                _store_feed(store, replace(batch, step=step), step_feed)

    lines_df = with_as_of(stream_lines(store.spark, inbox), as_of)
    with many_files_per_task(store.spark):
        return start_job(lines_df, store, "ingest", process_batch, every)


def ingest_new_files(
    spark: SparkSession, inbox: str, data_folder: str, as_of: AsOf = None
) -> None:
    """Ingest files not loaded by a previous run, blocking until they are committed."""
    # A stream copies the config at startup, but file listing uses the original session's config.
    with many_files_per_task(spark):
        start_ingest(Store(spark, data_folder), inbox, as_of).awaitTermination()


def _split_batch_into_steps(
    store: Store, batch: Batch, feed: Ingested, files_per_step: int | None
) -> list[Ingested]:
    """Split a batch by file name, persisting the step size so retries use the same split."""
    steps_dir = Folder(store.spark, f"{store.progress_path(batch.job)}/steps")
    batch_id = str(batch.number)
    if not steps_dir.has(batch_id):
        steps_dir.create_text(batch_id, str(files_per_step or 0))
    if not (files_per_step := int(steps_dir.read_text(batch_id))):
        return [feed]
    file_rows = (
        feed.judged.select("source_file")
        .distinct()
        .orderBy("source_file")
        .toLocalIterator()
    )
    return [
        feed.of_files(chunk[0][0], chunk[-1][0])
        for chunk in batched(file_rows, files_per_step)
    ] or [feed]


def _store_feed(store: Store, batch: Batch, feed: Ingested) -> None:
    """Write a feed's records, rejected lines and ingestion metadata.

    Records are committed last so a retried batch identifies the same records as new.
    """
    table = store.telemetry
    if batch.is_in(table):
        return
    new_records = table.stage(with_health_labels(feed.records(unless_in=table)))
    counts = feed.counts(kept=table.read(snapshot=new_records).count())
    line_counts_df = feed.judged.groupBy("source_file").agg(F.count("*").alias("lines"))
    batch.append(store.quarantine, feed.rejected())
    batch.append(
        store.table("loaded_files"),
        line_counts_df.withColumn("batch", F.lit(batch.number)),
    )
    batch.append(
        store.table("ingest_batches"),
        create_small_table(
            store.spark, [(batch.number, *astuple(counts))], _COUNT_COLUMNS
        ),
    )
    batch.commit(table, new_records)
