"""Read JSON Lines files with line numbers, and write records as JSON Lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from skysieve.functions.json_values import JSON_OPTIONS, to_json_line
from skysieve.functions.text import strip_line
from skysieve.primitives.joins import Lookup, join_lookup
from skysieve.schema import FIELD_NAMES, RECORD_SCHEMA
from skysieve.sources.deliveries import (
    delivered_name,
    delivered_path,
    many_files_per_task,
    open_text,
)
from skysieve.sources.folders import check_overwritable
from skysieve.sources.parquet import saved

# A split is the part of a file that one task reads.
_SPLIT_KEYS = ["file_path", "split_start"]

# Sort keys that order lines by file name and position before line numbers are assigned.
SCAN_ORDER = ["source_file", *_SPLIT_KEYS, "scan_order"]

_SIZE_COLUMNS = ["file_bytes", "line_bytes"]
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as source_file, line_number and stripped ``raw`` text.

    Blank lines are dropped but still count toward line numbers.
    """
    stripped = strip_line(F.col("raw"))
    lines_df, offsets = save_scan(
        scan_lines(spark, path), lambda df: df.withColumn("raw", stripped)
    )
    return number_lines(lines_df.filter(F.col("raw") != ""), offsets)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan all raw lines, with the position columns required by `number_lines`."""
    return with_scan_order(_extract_lines(open_text(spark, path)))


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of all pending files. Pass each batch to `with_scan_order` first."""
    return _extract_lines(open_text(spark, input_dir, streaming=True))


def with_scan_order(lines_df: DataFrame) -> DataFrame:
    """Add an increasing ID in read order. Must be applied before any filter or shuffle."""
    return lines_df.withColumn("scan_order", F.monotonically_increasing_id())


def save_scan(
    scan_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str | None = None,
) -> tuple[DataFrame, Lookup]:
    """Materialize a row-wise ``transform`` of the scan and return it with its split offsets.

    Hadoop strips the byte-order mark (BOM), detectable as a file larger than the sum of its lines.
    Only then is the input rescanned, to reprocess the file's first line with the BOM restored.
    """
    with many_files_per_task(scan_df.sparkSession):
        lines_df = saved(transform(scan_df), path)
    offsets = compute_split_offsets(lines_df)
    bom_splits_df = offsets.rows.filter("marked").select(
        *_SPLIT_KEYS, F.col("first").alias("scan_order")
    )
    if not bom_splits_df.isEmpty():
        by_split = scan_df.join(bom_splits_df, _SPLIT_KEYS, "left_semi").groupBy(
            *_SPLIT_KEYS
        )
        first_lines_df = by_split.agg(
            F.min_by(F.struct(*scan_df.columns), "scan_order").alias("line")
        )
        first_lines_df = (
            first_lines_df.select("line.*")
            .drop("scan_order")
            .join(bom_splits_df, _SPLIT_KEYS)
        )
        restored_df = saved(
            transform(
                first_lines_df.withColumn("raw", F.concat(F.lit("\ufeff"), "raw"))
            )
        )
        unchanged_df = lines_df.join(bom_splits_df, bom_splits_df.columns, "left_anti")
        lines_df = unchanged_df.unionByName(restored_df).select(lines_df.columns)
    return lines_df.drop(*_SIZE_COLUMNS), offsets


def compute_split_offsets(all_lines_df: DataFrame) -> Lookup:
    """Compute the per-split offsets that convert scan order to line numbers.

    A line number is the position within the split plus the line counts of the file's preceding
    splits, so a large file is numbered with the same parallelism as it is read.
    """
    splits_df = all_lines_df.groupBy(*_SPLIT_KEYS, "file_bytes").agg(
        F.min("scan_order").alias("first"),
        F.count("*").alias("size"),
        F.sum("line_bytes").alias("bytes"),
    )
    splits_df = splits_df.withColumn("delivery", delivered_path(F.col("file_path")))
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("delivery").orderBy(*_SPLIT_KEYS)
    )
    offset = cumulative_lines - F.col("size") - F.col("first") + 1
    unread_bytes = F.col("file_bytes") - F.sum("bytes").over(
        Window.partitionBy("delivery", "file_path")
    )
    has_bom = (
        (unread_bytes > 0)
        & (F.col("split_start") == 0)
        & ~F.col("file_path").rlike(_COMPRESSED_FILE_PATTERN)
    )
    return Lookup(
        splits_df.select(
            *_SPLIT_KEYS, "first", offset.alias("offset"), has_bom.alias("marked")
        )
    )


def number_lines(lines_df: DataFrame, offsets: Lookup) -> DataFrame:
    """Replace the scan position columns with a 1-based line_number.

    ``lines_df`` may be filtered, but it must come from the same materialized scan as ``offsets``,
    because a second scan might split the files differently.
    """
    return join_lookup(lines_df, offsets, _SPLIT_KEYS, spread=None).select(
        "source_file",
        (F.col("scan_order") + F.col("offset")).alias("line_number"),
        *(name for name in lines_df.columns if name not in SCAN_ORDER + _SIZE_COLUMNS),
    )


def write_lines(lines_df: DataFrame, path: str) -> int:
    """Overwrite the directory ``path`` with the ``raw`` text of each row; return the line count."""
    check_overwritable(lines_df.sparkSession, path)
    observation = Observation()
    observed_df = lines_df.select("raw").observe(
        observation, F.count("*").alias("lines")
    )
    observed_df.write.mode("overwrite").text(str(path))
    return observation.get["lines"]


def write_jsonl(records: DataFrame, path: str) -> int:
    """Export records as JSON Lines that round-trip losslessly; return the line count."""
    return write_lines(records.select(to_json_line(*FIELD_NAMES).alias("raw")), path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_jsonl` as typed records, failing on any malformed line."""
    reader = spark.read.schema(RECORD_SCHEMA).options(mode="FAILFAST", **JSON_OPTIONS)
    return reader.json(str(path))


def split_on_carriage_returns(text_df: DataFrame) -> DataFrame:
    """Split lines on carriage returns, except trailing ones before a line feed or end of file."""
    raw = F.col("raw")
    lines = F.when(raw.contains("\r"), F.split(raw, r"\r(?!\r*+\z)")).otherwise(
        F.array(raw)
    )
    exploded_df = text_df.withColumn("raw", F.explode(lines))
    return exploded_df.withColumn("line_bytes", F.octet_length(raw) + 1)


def _extract_lines(text_df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    with_metadata_df = text_df.select(
        delivered_name(path).alias("source_file"),
        path.alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("value").alias("raw"),
    )
    return split_on_carriage_returns(with_metadata_df)
