"""Tests for the Jaccard similarity join and connected components against brute-force results."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from skysieve.llm import jaccard, list_scan, queries
from skysieve.llm.components import connected_components
from skysieve.llm.heavy_light import choose_size_boundary
from skysieve.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    generate_text,
    collect_sql_row_counts,
    table,
    collect_row_counts,
)

COLUMNS = "doc_id", "n_shingles", "component_id"


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_expected_shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def compute_expected_edges(shingle_sets, threshold_percent):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_percent * (
            union_size := len(a) + len(b) - overlap
        ):
            yield i, j, overlap, union_size


def cluster_by_brute_force(texts, width, threshold_percent):
    shingle_sets = [compute_expected_shingles(text, width) for text in texts]
    component_ids = find_connected_components(
        range(len(shingle_sets)),
        [edge[:2] for edge in compute_expected_edges(shingle_sets, threshold_percent)],
    )
    return Counter(
        (i, len(shingles), component_ids[i]) for i, shingles in enumerate(shingle_sets)
    )


def apply_random_edits(rng, text):
    words = text.split()
    position = rng.randrange(len(words) + 1)
    words[position : position + rng.randint(0, 1)] = generate_text(
        rng, rng.randint(0, 2)
    ).split()
    return " ".join(words)


def generate_near_duplicates(rng):
    """Generate chain- and star-shaped clusters of edits around each threshold, some with a shared prefix."""
    shared_prefix, texts = generate_text(rng, 60), []
    for word_count in (1, 3, 6, 9, 12, 15, 20, 30, 45, 70, 120, 300) * 2:
        variants = [
            rng.choice(["", "", shared_prefix]) + " " + generate_text(rng, word_count)
        ]
        for _ in range(rng.choice([2, 8, 40])):
            variants.append(apply_random_edits(rng, rng.choice(variants)))
        texts += variants
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, boundary, block_sets",
    [(3, 90, None, 512), (5, 80, 24, 4), (1, 70, 10**6, 16), (2, 40, None, 8)],
)
def test_jaccard_components_match_brute_force(
    spark, width, percent, boundary, block_sets
):
    texts = [
        *generate_near_duplicates(Random(percent)),
        *EDGE_CASE_TEXTS,
        "A\vB",
        "a b",
        "É",
        "é",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "own size count shingles component_id text_hash"
    )
    settings = {
        "threshold": percent / 100,
        "boundary": boundary,
        "block_sets": block_sets,
    }
    components_df = jaccard_components(docs_df, width=width, **settings)
    assert collect_row_counts(components_df, *COLUMNS) == cluster_by_brute_force(
        texts, width, percent
    )


def test_jaccard_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(Random(3))
    shingle_sets = [compute_expected_shingles(text, 2) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    expected = [
        edge
        for edge in compute_expected_edges(shingle_sets, 80)
        if {*edge[:2]} <= {*class_ids}
    ]
    edges_df, members_df = jaccard_pairs(
        documents(spark, texts), width=2, boundary=70, block_sets=3
    )
    assert collect_row_counts(edges_df) == Counter(expected)
    assert collect_row_counts(members_df, "doc_id", "class_id") == Counter(
        enumerate(class_ids)
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, word_count):
        return " ".join(f"{prefix}{n}" for n in range(word_count))

    texts = [
        make_text("a", 10),
        make_text("a", 9),
        make_text("b", 100),
        make_text("b", 89),
        make_text("b", 81),
    ]
    components_df = jaccard_components(
        documents(spark, texts), width=1, threshold=0.9, boundary=10
    )
    assert sorted(collect_row_counts(components_df, "doc_id", "component_id")) == list(
        enumerate([0, 0, 2, 3, 3])
    )


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    base_words = generate_text(Random(1), 200).split()
    tile_counts = []
    original_links = list_scan._links

    def links_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(list_scan, "_links", links_spy)
    texts = [
        " ".join([*base_words[: n % 200], f"new{n}", *base_words[n % 200 :]])
        for n in range(1500)
    ]
    components_df = jaccard_components(documents(spark, texts), block_sets=32)
    assert collect_row_counts(components_df, "component_id") == {(0,): len(texts)}
    assert sum(tile_counts) < 3 * len(texts)


def test_size_boundary_is_chosen_by_cost(spark):
    def compute_boundary(prefixes):
        return choose_size_boundary(
            table(spark, prefixes, "size long, prefix array<long>")
        )

    common_shingle_prefixes = [
        (20, list(subset)) for subset in combinations(range(12), 3)
    ]
    near_duplicate_prefixes = [(500, list(range(100, 151)))] * 5
    assert compute_boundary(common_shingle_prefixes + near_duplicate_prefixes) == 32
    assert compute_boundary(near_duplicate_prefixes) == compute_boundary([]) == 0


def test_deduplication_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(Random(seed), 80) for seed in range(3))
    expected_rows = [
        (3, text_a, "x"),
        (5, text_b, "x"),
        (None, text_c, "x"),
        (8, None, "x"),
        (9, "", "x"),
    ]
    duplicate_rows = [
        (3, text_a, "x"),
        (3, text_a, "y"),
        (5, text_a + " more", "x"),
        (None, text_b.upper(), "x"),
    ]
    docs_df = table(
        spark, duplicate_rows + expected_rows, "doc_id long, text string, key string"
    )
    docs_df = add_conflicting_columns(docs_df, "row copy")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text", "key") == Counter(
        expected_rows
    )


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=Fraction(0))


@pytest.mark.parametrize("bitmap_words", [jaccard._BITMAP_WORDS, 3])
def test_near_duplicate_groups_query_matches_reference_sql(
    spark, sample_dir, monkeypatch, bitmap_words
):
    monkeypatch.setattr(jaccard, "_BITMAP_WORDS", bitmap_words)
    expected = collect_sql_row_counts(queries.NEAR_COPY_GROUPS_SQL, sample_dir)
    assert (
        collect_row_counts(queries.near_duplicate_groups(spark, sample_dir)) == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [(n, n + 1) for n in range(200)] + [(999, n) for n in range(300, 600)]
    edges += [tuple(rng.choices(range(1_000, 1_400), k=2)) for _ in range(200)]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, [*edges, (7, 7), (None, 5)], "a long, b long")
    )
    assert collect_row_counts(components_df) == Counter(
        (node, root) for node, root in component_ids.items() if node != root
    )
    assert (
        connected_components(
            components_df.filter(F.lit(False)).toDF("a", "b")
        ).collect()
        == []
    )
