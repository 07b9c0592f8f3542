"""Approximate nearest neighbours by inner product, over one pruned graph per shard."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.llm.batches import sizes_to_offsets, positions_within_groups
from skysieve.llm.frames import saved
from skysieve.llm.pruned_graph import (
    ROWS_PER_BATCH,
    beam_search,
    build_graph,
    select_entry_nodes,
)
from skysieve.llm.vectors import (
    top_k_per_query,
    hash_partition_vectors,
    filter_finite_vectors,
    to_padded_matrices,
    search_shards,
)

NODE_SCHEMA = """shard long, node int, embedding array<double>, vec_ids array<long>,
    copies array<long>, neighbours array<int>, entry boolean"""

# Searches start from this many of a shard's longest vectors, and as many others.
_NUM_ENTRY_NODES = 32


@dataclass(frozen=True)
class GraphIndex:
    """A table of ``nodes`` in `NODE_SCHEMA`, which can be stored, and its number of ``shards``."""

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    *,
    shard_size: int = 8192,
    degree: int = 32,
    beam: int = 80,
    relaxation: float = 1.2,
) -> GraphIndex:
    """Index every usable row (vec_id, embedding), in shards of about ``shard_size`` rows.

    Equal vectors of a shard are one node, so copies cannot crowd out other neighbours. The graph
    joins near points after inversion in the unit sphere, which makes long vectors its hubs and
    suits it to inner products (Zhou et al., "Möbius Transformation for Fast Inner Product Search
    on Graph", 2019).

    Rows take no part if vec_id or the vector is null, the vector is zero or a component is null
    or not finite. Shorter vectors count as padded with zeros. Other columns are ignored.
    """

    def build(shard: pa.Table) -> pa.Table:
        distinct, member_of = np.unique(
            to_padded_matrices(shard)[0], axis=0, return_inverse=True
        )
        shuffled = np.random.default_rng(0).permutation(len(distinct))
        distinct = distinct[shuffled]
        member_of = np.argsort(shuffled)[member_of.ravel()]
        points = distinct / np.abs(distinct).max()
        squares = np.einsum("ij,ij->i", points, points)
        inverted = points / np.maximum(squares, 1e-12)[:, None]
        centred = (inverted - np.median(inverted, axis=0)).astype(np.float32)
        graph = build_graph(centred, degree, beam, relaxation)
        preferred = np.union1d(
            np.argsort(-squares)[:_NUM_ENTRY_NODES],
            np.arange(len(graph))[:_NUM_ENTRY_NODES],
        )
        members = shard.take(np.lexsort((shard["vec_id"].to_numpy(), member_of)))
        offsets = sizes_to_offsets(np.bincount(member_of))
        return pa.table(
            {
                "shard": shard["shard"][: len(graph)],
                "node": np.arange(len(graph), dtype=np.int32),
                "embedding": _to_list_array(distinct),
                "vec_ids": pa.ListArray.from_arrays(
                    offsets, members["vec_id"].to_numpy()
                ),
                "copies": pa.ListArray.from_arrays(
                    offsets, members["copies"].to_numpy()
                ),
                "neighbours": _to_list_array(graph),
                "entry": select_entry_nodes(graph, preferred),
            }
        )

    sharded, shards = hash_partition_vectors(
        _filter_valid_vectors(vectors), "shard", shard_size
    )
    # Building costs far more than a shard's bytes suggest, so shards must not be merged into tasks.
    by_shard = sharded.repartition(4 * shards, "shard").groupBy("shard")
    return GraphIndex(saved(by_shard.applyInArrow(build, NODE_SCHEMA)), shards)


def search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 128,
    block_size: int = 8192,
) -> DataFrame:
    """Give query_id, rank, vec_id and score of the ``k`` greatest inner products found.

    Each block of about ``block_size`` queries searches each shard with the given ``beam``. Scores
    are exact, in double precision. Ties go to the smaller vec_id, and a query never finds its own.

    Queries take part as rows do in `build_index`. A repeated vector row takes a rank for each
    copy. A repeated query row is answered once, and different queries with one id each by itself.
    Fewer than ``k`` candidates are all returned.
    """
    search = partial(_search, k=k, beam=max(beam, 2 * k))
    queries = _filter_valid_vectors(queries)
    return search_shards(
        index.nodes, index.shards, queries, search, k, block_size, "double"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    finite = filter_finite_vectors(rows).withColumn(
        "embedding", F.col("embedding").cast("array<double>")
    )
    return finite.filter(F.exists("embedding", lambda x: x != 0))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _search(
    block: pa.Table, shard: pa.Table, k: int, beam: int
) -> tuple[np.ndarray, ...]:
    shard = shard.sort_by("node")
    queries, vectors = to_padded_matrices(block, shard)
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    probes = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(np.float32)
    graph = (
        shard["neighbours"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(shard), -1)
    )
    entries = np.flatnonzero(shard["entry"].to_numpy())
    level = np.zeros(len(shard), np.float32)
    member_ids, offsets = _top_k_candidates_per_node(shard, k)
    own_ids, finds = block["vec_id"].to_numpy(), []
    for first in range(0, len(block), ROWS_PER_BATCH):
        beams = beam_search(
            points, level, graph, entries, probes[first:][:ROWS_PER_BATCH], beam
        )
        rows, nodes = first + np.nonzero(beams >= 0)[0], beams[beams >= 0]
        # Summing in the order of the components makes a score the same wherever it is computed.
        scores = sum(
            query[rows] * vector[nodes] for query, vector in zip(queries.T, vectors.T)
        )
        sizes = np.diff(offsets)[nodes]
        ids = member_ids[
            np.repeat(offsets[nodes], sizes) + positions_within_groups(sizes)
        ]
        rows, scores = np.repeat(rows, sizes), np.repeat(scores, sizes)
        other = ids != own_ids[rows]
        finds.append(top_k_per_query(rows[other], ids[other], scores[other], k))
    return tuple(map(np.concatenate, zip(*finds)))


def _top_k_candidates_per_node(
    shard: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each node's rows that can be among the best k: up to k copies of its k + 1 least ids."""
    ids = shard["vec_ids"].combine_chunks()
    copies = shard["copies"].combine_chunks()
    sizes = ids.value_lengths().to_numpy()
    repeats = np.minimum(copies.flatten().to_numpy(), k) * (
        positions_within_groups(sizes) <= k
    )
    return (
        np.repeat(ids.flatten().to_numpy(), repeats),
        sizes_to_offsets(repeats)[sizes_to_offsets(sizes)],
    )
