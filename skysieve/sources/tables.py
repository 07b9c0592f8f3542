"""Read the input tables in a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, without schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw_lines table with enough partitions to parse it on all cores.

    Text compresses so well that a table with few row groups would bottleneck parsing on a few
    cores. Only such small tables are repartitioned; larger ones are not shuffled.
    """
    lines_df = read_table(spark, data_dir, "raw_lines")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        lines_df.repartition(parallelism)
        if lines_df.rdd.getNumPartitions() < parallelism
        else lines_df
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows of table ``name`` from Parquet files as they land in ``input_dir``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(str(input_dir))
