"""Tests for exact and approximate vector search against brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest

from skysieve.llm import queries
from skysieve.llm.exact_search import SortedShard, exact_top_k, quantize_vectors
from skysieve.llm.graph_search import build_index, search_index
from skysieve.llm.pruned_graph import select_entry_nodes, robust_prune
from skysieve.llm.tables import SCHEMAS
from tests.llm.corpus import (
    add_conflicting_columns,
    read_sample_rows,
    collect_sql_row_counts,
    table,
    collect_row_counts,
)

EMBEDDINGS_SCHEMA = SCHEMAS["embeddings"]

INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1, None]),
    (92, [math.nan, 1]),
    (93, [-math.inf]),
    (None, [9, 9]),
]
TIED_EMBEDDINGS = [
    (0, [1, 0]),
    (0, [1, 0]),
    (1, [1, 0]),
    (2, [1]),
    (3, [0, 2, 5]),
    (4, [-0.501, 3]),
    (4, [2]),
]


def find_neighbours_by_brute_force(rows, is_query, k):
    ids = np.array([i for i, _ in rows])
    dim = max(len(vector) for _, vector in rows)
    matrix = np.array([[*vector, *[0] * (dim - len(vector))] for _, vector in rows])
    expected = Counter()
    for query_id, query in {(i, tuple(v)) for i, v in zip(ids, matrix) if is_query(i)}:
        scores = sum(column * x for column, x in zip(matrix.T, query))
        top_indices = [
            idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id
        ][:k]
        expected.update(
            (query_id, rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_indices, 1)
        )
    return expected


def floored(rows):
    return [(i, [math.floor(256 * x) for x in vector]) for i, vector in rows]


def compute_recall(actual, expected):
    actual, expected = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def generate_vectors(kind, count=3_000, dim=32):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(count, dim))
    if kind == "uneven lengths":
        points *= rng.lognormal(0, 0.7, (count, 1))
    elif kind == "clusters":
        points = points / 20 + points[rng.integers(40, size=count)]
    elif kind == "copies":
        points[::3] = points[0]
    return list(enumerate(points.tolist()))


@pytest.mark.parametrize("kind", ["uneven lengths", "copies"])
def test_exact_search_matches_brute_force_across_shards_and_blocks(spark, kind):
    vectors_df = quantize_vectors(
        table(spark, generate_vectors(kind), EMBEDDINGS_SCHEMA)
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours_df = exact_top_k(
        vectors_df, queries_df, 5, shard_size=700, block_size=60
    )
    assert collect_row_counts(neighbours_df) == find_neighbours_by_brute_force(
        floored(generate_vectors(kind)), lambda i: i % 20 == 0, 5
    )


def test_score_bounds_prune_most_dot_products_and_preserve_ties():
    rng = np.random.default_rng(2)
    vectors = np.rint(rng.normal(size=(20_000, 12)) * np.geomspace(3, 0.3, 12)).astype(
        np.int64
    )
    shard = SortedShard(np.arange(len(vectors)), vectors)
    query_ids = np.arange(50)
    query_indices, neighbour_ids, scores = shard.top_k(query_ids, vectors[query_ids], 5)
    expected = find_neighbours_by_brute_force(
        list(enumerate(vectors)), lambda i: i < 50, 5
    )
    assert (
        Counter(zip(query_indices, [1, 2, 3, 4, 5] * 50, neighbour_ids, scores))
        == expected
    )
    assert shard.completed < 0.03 * len(query_ids) * len(vectors)


@pytest.mark.parametrize("k", [2, 20])
def test_exact_search_handles_edge_cases(spark, k):
    valid_rows = [
        *TIED_EMBEDDINGS,
        (5, [0, 0]),
        (6, []),
        (7, [1e7, 1e6]),
        (8, [1e7, 1e6 + 1]),
    ]
    input_df = table(
        spark, [*valid_rows, *INVALID_EMBEDDINGS, (94, [1e30])], EMBEDDINGS_SCHEMA
    )
    vectors_df = quantize_vectors(
        add_conflicting_columns(input_df, "shard block copies score rank")
    )
    assert collect_row_counts(
        exact_top_k(vectors_df, vectors_df, k)
    ) == find_neighbours_by_brute_force(floored(valid_rows), np.isfinite, k)


@pytest.mark.parametrize("kind", ["uneven lengths", "clusters", "copies"])
def test_graph_search_reaches_90_percent_recall_with_exact_scores(spark, kind):
    vectors_df = table(spark, generate_vectors(kind), EMBEDDINGS_SCHEMA)
    index = build_index(vectors_df, shard_size=1_500)
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == vectors_df.count()
    actual = collect_row_counts(
        search_index(index, vectors_df.filter("vec_id % 20 = 0"), 20, block_size=100)
    )
    expected = find_neighbours_by_brute_force(
        generate_vectors(kind), lambda i: i % 20 == 0, 20
    )
    assert (
        actual.total() == expected.total() and compute_recall(actual, expected) >= 0.9
    )


@pytest.mark.parametrize("k", [2, 20])
def test_graph_search_handles_edge_cases(spark, k):
    input_df = table(
        spark,
        [*TIED_EMBEDDINGS, *INVALID_EMBEDDINGS, (5, [0, 0]), (6, [])],
        EMBEDDINGS_SCHEMA,
    )
    vectors_df = add_conflicting_columns(input_df, "shard block copies score rank")
    neighbours_df = search_index(build_index(vectors_df, shard_size=3), vectors_df, k)
    assert collect_row_counts(neighbours_df) == find_neighbours_by_brute_force(
        TIED_EMBEDDINGS, np.isfinite, k
    )


def test_pruning_keeps_diverse_edges_and_relaxation_keeps_more():
    points = np.array([[0, 0], [1, 0], [1.1, 0], [-2, 0], [20, 0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, -1, 2, 1]])
    assert robust_prune(points, node, candidates, 4, 1.0).tolist() == [[1, 3, -1, -1]]
    assert robust_prune(points, node, candidates, 4, 1.2).tolist() == [[1, 3, 4, -1]]


def test_unreachable_node_becomes_entry_node():
    graph = np.array([[1], [0], [3], [-1]])
    assert select_entry_nodes(graph, np.array([0])).tolist() == [
        True,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = table(spark, rows, EMBEDDINGS_SCHEMA)
    assert (
        exact_top_k(
            quantize_vectors(vectors_df), quantize_vectors(vectors_df), 5
        ).collect()
        == []
    )
    assert (
        search_index(
            build_index(vectors_df), table(spark, [(0, [1])], EMBEDDINGS_SCHEMA), 5
        ).collect()
        == []
    )


def test_neighbour_queries_on_sample_vectors(spark, sample_dir):
    sql_neighbours = collect_sql_row_counts(queries.EXACT_NEIGHBOURS_SQL, sample_dir)
    assert (
        collect_row_counts(queries.exact_neighbours(spark, sample_dir))
        == sql_neighbours
    )
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(sample_dir, "embeddings")
    ]
    ground_truth = find_neighbours_by_brute_force(rows, lambda i: i % 20 == 0, 20)
    assert (
        compute_recall(
            collect_row_counts(queries.graph_neighbours(spark, sample_dir)),
            ground_truth,
        )
        >= 0.98
    )
