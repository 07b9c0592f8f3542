"""Ingest JSON Lines files into validated records, rejected lines and a data quality report."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skysieve.functions.times import period_start
from skysieve.functions.validity import AsOf
from skysieve.operators.dedup import deduplicate_events
from skysieve.operators.validation import (
    has_verdict,
    judge_lines,
    rejected_lines,
    valid_lines,
)
from skysieve.primitives.joins import Lookup, join_lookup
from skysieve.schema import EVENT_KEYS, FIELD_NAMES
from skysieve.sources.jsonl import SCAN_ORDER, number_lines, save_scan, scan_lines
from skysieve.sources.store import StoredTable

_SLOT_SECONDS = 900


@dataclass(frozen=True)
class LineCounts:
    """Counts of non-blank lines by outcome: received = valid + invalid + duplicates."""

    received: int
    valid: int
    invalid: int
    duplicates: int


class Ingested:
    """The result of ingesting a feed, as views over one persisted table of validation results."""

    def __init__(self, validated_df: DataFrame, offsets: Lookup) -> None:
        self.judged = validated_df
        self._offsets = offsets

    def of_files(self, first_file: str, last_file: str) -> "Ingested":
        """Filter the feed to file names between ``first_file`` and ``last_file``, inclusive."""
        in_range = F.col("source_file").between(first_file, last_file)
        return Ingested(self.judged.filter(in_range), self._offsets)

    def records(self, unless_in: StoredTable | None = None) -> DataFrame:
        """Return the first valid line of each event, typed, with source_file and line_number.

        Events that already exist in the table ``unless_in`` are excluded.
        """
        deduped_df = deduplicate_new_events(
            valid_lines(self.judged), SCAN_ORDER, unless_in
        )
        return number_lines(deduped_df, self._offsets)

    def bare_records(self) -> DataFrame:
        """Return the twelve data fields of `records`, avoiding the cost of line numbering."""
        return deduplicate_events(valid_lines(self.judged), SCAN_ORDER).select(
            *FIELD_NAMES
        )

    def rejected(self) -> DataFrame:
        """Return invalid lines with file, line number, first rejection reason and stripped text."""
        return number_lines(rejected_lines(self.judged), self._offsets)

    def has_records(self) -> bool:
        """Return whether any line is valid."""
        return self._tally.received > self._tally.invalid

    def counts(self, kept: int | None = None) -> LineCounts:
        """Count lines by outcome. Pass the deduplicated count as ``kept`` to avoid a shuffle."""
        kept = self.bare_records().count() if kept is None else kept
        received, invalid = self._tally
        return LineCounts(received, kept, invalid, received - invalid - kept)

    def counts_by_file(self) -> DataFrame:
        """Return `counts` for each source_file. Duplicates are detected across files."""
        valid_counts = (
            deduplicate_events(valid_lines(self.judged), SCAN_ORDER)
            .groupBy("source_file")
            .count()
        )
        line_counts = self.judged.groupBy("source_file").agg(*_line_count_metrics())
        valid = F.zeroifnull("count")
        return line_counts.join(valid_counts, "source_file", "left").select(
            "source_file",
            "received",
            valid.alias("valid"),
            "invalid",
            (F.col("received") - F.col("invalid") - valid).alias("duplicates"),
        )

    @cached_property
    def _tally(self) -> Row:
        return self.judged.agg(*_line_count_metrics()).first()


def ingest(
    spark: SparkSession, path: str, as_of: AsOf = None, output_path: str | None = None
) -> Ingested:
    """Read and validate the JSON Lines at ``path``, which may be a file, folder or glob.

    Invalid lines do not fail the job. The input is read and parsed once. The result is persisted
    to the new folder ``output_path``, or to shared storage by default, so records, rejected lines
    and counts are always consistent.
    """
    return ingest_scan(scan_lines(spark, path), as_of, output_path)


def ingest_scan(
    scan_df: DataFrame, as_of: AsOf = None, output_path: str | None = None
) -> Ingested:
    """Validate and persist lines that have already been scanned. See `ingest`."""
    return Ingested(*save_scan(scan_df, partial(judge_lines, as_of=as_of), output_path))


def deduplicate_new_events(
    df: DataFrame, order_by: Sequence[str], table: StoredTable | None
) -> DataFrame:
    """Keep the first row of each event that is not already in ``table``.

    Only stored keys for the affected hours are read, and only those close in time to an input row
    for the same satellite are shuffled. Cost scales with the batch size, not the table size.
    """
    deduped_df = deduplicate_events(df, order_by)
    if table is None or not table.exists():
        return deduped_df
    slot = period_start("timestamp", _SLOT_SECONDS).alias("slot")
    stored_keys = table.read_around(df).select(*EVENT_KEYS, slot)
    slots = df.select("satellite_id", slot).distinct()
    nearby_keys = join_lookup(
        stored_keys, slots, ["satellite_id", "slot"], "left_semi", spread=None
    )
    return deduped_df.join(nearby_keys, EVENT_KEYS, "left_anti").select(*df.columns)


def _line_count_metrics() -> list[Column]:
    return [
        F.count_if(~has_verdict("blank")).alias("received"),
        F.count_if(has_verdict("invalid")).alias("invalid"),
    ]
