"""Shared vector search helpers: input filtering, sharded search over query blocks, and ranking."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysieve.llm.batches import positions_within_groups


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select vec_id and embedding where both are non-null and all components are finite."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_vectors = df.filter(F.isnotnull("vec_id") & is_finite)
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def hash_partition_vectors(
    df: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Hash vectors into buckets of about ``bucket_size``; return them with the bucket count.

    Rows are deduplicated, with the number of occurrences recorded in ``copies``.
    """
    num_buckets = max(1, ceil(df.count() / bucket_size))
    deduplicated = df.groupBy("vec_id", "embedding").agg(F.count("*").alias("copies"))
    bucket = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_buckets))
    return deduplicated.withColumn(bucket_col, bucket), num_buckets


def search_shards(
    sharded: DataFrame,
    num_shards: int,
    queries: DataFrame,
    search_fn: Callable[
        [pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
    ],
    k: int,
    block_size: int,
    score_type: str,
) -> DataFrame:
    """Search every ``shard`` with every query block and return the top ``k`` matches per query.

    ``search_fn`` takes a block and a shard, and returns the query row index, vec_id and score of
    each match. Neither side is broadcast, and a task holds one block and one shard.
    """
    queries, num_blocks = hash_partition_vectors(queries, "block", block_size)

    def replicate_and_group(df: DataFrame, bucket_col: str, num_buckets: int):
        bucket_ids = F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1))
        return df.withColumn(bucket_col, F.explode(bucket_ids)).groupBy(
            "shard", "block"
        )

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_indices, vec_ids, scores = (
            search_fn(block, shard) if len(block) and len(shard) else ([], [], [])
        )
        query_keys = block.select(["vec_id", "query"]).take(
            pa.array(query_indices, pa.int64())
        )
        scores = pa.array(
            scores, {"long": pa.int64(), "double": pa.float64()}[score_type]
        )
        columns = [*query_keys.columns, pa.array(vec_ids, pa.int64()), scores]
        return pa.table(columns, ["query_id", "query", "vec_id", "score"])

    # Re-alias the columns to avoid self-join ambiguity when queries come from the searched table.
    queries = queries.select(*(F.col(name).alias(name) for name in queries.columns))
    query_groups = replicate_and_group(
        queries.withColumn("query", F.xxhash64("embedding")), "shard", num_shards
    )
    matches = query_groups.cogroup(
        replicate_and_group(sharded, "block", num_blocks)
    ).applyInArrow(
        search_cogroup, f"query_id long, query long, vec_id long, score {score_type}"
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table to a matrix with one embedding per row, zero-padded to a common width."""
    columns = [table["embedding"].combine_chunks() for table in tables]
    lengths_by_table = [column.value_lengths().to_numpy() for column in columns]
    width = max(lengths.max(initial=1) for lengths in lengths_by_table)
    matrices = []
    for column, lengths in zip(columns, lengths_by_table):
        values = column.flatten().to_numpy()
        matrices.append(np.zeros((len(column), width), values.dtype))
        matrices[-1][np.arange(width) < lengths[:, None]] = values
    return matrices


def top_k_per_query(
    query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` matches per query, ordered by descending score, then ascending id."""
    order = np.lexsort((ids, -scores, query_indices))
    top_k = order[positions_within_groups(np.bincount(query_indices)) < k]
    return query_indices[top_k], ids[top_k], scores[top_k]
