"""Exact top-k search by integer inner product, using upper bounds to prune most candidates.

Based on Li, Chan, Yiu and Mamoulis, "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender
Systems", 2017.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.llm.vectors import (
    top_k_per_query,
    hash_partition_vectors,
    filter_finite_vectors,
    to_padded_matrices,
    search_shards,
)

# Fraction of a shard's energy captured by the leading rotated coordinates used in partial sums.
_HEAD_ENERGY = 0.85

# Bounds are widened by this fraction of the maximum possible product, far above any rounding error.
_BOUND_TOLERANCE = 1e-9

_QUERIES_AT_ONCE = 512
_VECTORS_AT_ONCE = 2048
_COMPONENTS_AT_ONCE = 1 << 20


def quantize_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of ``embedding`` to the integer floor(scale * x).

    Rows are dropped if they have a null vec_id or vector, a null or non-finite component, or a
    norm large enough that an inner product could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits_int64 = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2) < 9e18
    )
    quantized = F.transform(scaled, lambda x: F.floor(x))
    return (
        filter_finite_vectors(vectors)
        .filter(fits_int64)
        .withColumn("embedding", quantized)
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_size: int = 32_768,
    block_size: int = 32_768,
) -> DataFrame:
    """Return query_id, rank, vec_id and score for each query's top ``k`` inner products.

    Both inputs must be in the format returned by `quantize_vectors`. Ties are broken by ascending
    vec_id, and a query never matches its own ID. Each task holds about ``shard_size`` vectors and
    ``block_size`` queries.

    Duplicate vector rows are ranked separately. Duplicate query rows are deduplicated, while
    distinct queries sharing an ID are searched independently. Shorter vectors are zero-padded.
    Queries with fewer than ``k`` candidates return fewer rows. Other columns are ignored.
    """
    sharded_df, num_shards = hash_partition_vectors(vectors, "shard", shard_size)
    return search_shards(
        sharded_df, num_shards, queries, partial(_search, k=k), k, block_size, "long"
    )


class SortedShard:
    """Vectors sorted by descending norm, rotated to concentrate energy in the first coordinates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        float_vectors = self.vectors.astype(float)
        self.rotation, energy, _ = np.linalg.svd(
            float_vectors.T @ float_vectors, hermitian=True
        )
        self.head = np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum()) + 1
        self.summaries = self._summarised(float_vectors)
        self.completed = 0

    def top_k(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query row index, vector ID and score of each query's top ``k`` matches.

        A query terminates early once its norm times the next vector's norm is below its k-th
        score. Until then, a full inner product is computed only if its partial sum plus the
        Cauchy-Schwarz bound on the remaining coordinates reaches that score. `completed` counts
        those full products.
        """
        norms = np.linalg.norm(queries, axis=1)
        summaries = self._summarised(queries)
        thresholds = np.full(len(queries), -np.inf)
        tol = _BOUND_TOLERANCE * norms * self.lengths[0]
        best, start = (np.empty(0, np.int64),) * 3, 0
        while start < len(self.ids):
            active = np.flatnonzero(norms * self.lengths[start] >= thresholds)
            if not len(active):
                break
            stop = start + min(max(start, k + 1), _VECTORS_AT_ONCE)
            bounds = summaries[active] @ self.summaries[start:stop].T
            is_not_self = query_ids[active, None] != self.ids[start:stop]
            query_idx, vec_idx = np.nonzero(
                (bounds >= thresholds[active, None]) & is_not_self
            )
            query_idx = active[query_idx]
            vec_idx = start + vec_idx
            scores = self._products(queries, query_idx, vec_idx)
            is_candidate = scores >= thresholds[query_idx]
            matches = (
                query_idx[is_candidate],
                self.ids[vec_idx[is_candidate]],
                scores[is_candidate],
            )
            best = top_k_per_query(*map(np.concatenate, zip(best, matches)), k)
            counts = np.bincount(best[0], minlength=len(queries))
            is_full = counts == k
            thresholds[is_full] = best[2][np.cumsum(counts)[is_full] - 1] - tol[is_full]
            start = stop
        return best

    def _summarised(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading rotated coordinates followed by the norm of the remaining ones."""
        rotated = vectors @ self.rotation
        residual_norms = np.linalg.norm(rotated[:, self.head :], axis=1)
        return np.column_stack([rotated[:, : self.head], residual_norms])

    def _products(
        self, queries: np.ndarray, query_idx: np.ndarray, vec_idx: np.ndarray
    ) -> np.ndarray:
        self.completed += len(query_idx)
        scores = np.empty(len(query_idx), np.int64)
        step = _COMPONENTS_AT_ONCE // queries.shape[1] + 1
        for start in range(0, len(query_idx), step):
            batch = slice(start, start + step)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self.vectors[vec_idx[batch]]
            )
        return scores


def _search(block: pa.Table, shard: pa.Table, k: int) -> tuple[np.ndarray, ...]:
    queries, vectors = to_padded_matrices(block, shard)
    # At most k copies of a row can appear in the top k.
    vec_idx = np.repeat(
        np.arange(len(shard)), np.minimum(shard["copies"].to_numpy(), k)
    )
    index = SortedShard(
        shard["vec_id"].to_numpy()[vec_idx], vectors[vec_idx].astype(np.int64)
    )
    query_ids = block["vec_id"].to_numpy()
    matches = []
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = slice(start, start + _QUERIES_AT_ONCE)
        query_idx, ids, scores = index.top_k(query_ids[batch], queries[batch], k)
        matches.append((start + query_idx, ids, scores))
    return tuple(map(np.concatenate, zip(*matches)))
