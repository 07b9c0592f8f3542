"""Read corpus tables from a data directory and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or directory) and cast it to its declared schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").to(
        StructType.fromDDL(SCHEMAS[name])
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it has fewer partitions than cores."""
    documents = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(cores)
        if documents.rdd.getNumPartitions() < cores
        else documents
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
