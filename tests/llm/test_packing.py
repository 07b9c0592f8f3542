"""Tests for splitting documents into token chunks (pieces) and packing them into sequences."""

from collections import Counter, defaultdict
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from skysieve.llm import queries
from skysieve.llm.packing import assemble_sequences, pack_best_fit, pack_sequences
from skysieve.llm.tables import get_tokenizer_path
from skysieve.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    read_sample_rows,
    table,
    collect_row_counts,
)


def compute_expected_chunks(tokenizer_path, id_text_pairs, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in id_text_pairs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(range(len(ids), 0, -max_tokens)[::-1]):
            start = max(0, end - max_tokens)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def check_contiguous_and_get_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    placements_df = packed_df.select("sequence_id", "offset", "length").fillna(0)
    for sequence_id, offset, length in sorted(placements_df.collect()):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("vocabulary", [queries.BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, vocabulary):
    rng = Random(1)
    tokenizer_path = get_tokenizer_path(vocabulary)
    fragments = [*"ast1 \n\t'.|é\u00a0", "'re", "  ", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "piece start length ids"
    ).coalesce(2)
    expected = Counter(compute_expected_chunks(tokenizer_path, enumerate(texts), 16))
    assert (
        collect_row_counts(tokenize_into_pieces(docs_df, tokenizer_path, max_tokens=16))
        == expected
    )


def test_best_fit_assigns_each_item_to_fullest_bin_with_capacity():
    sizes = Random(1).choices(range(1, 101), k=500)
    bin_loads = {}
    for item_index, (size, bin_id, offset) in enumerate(
        zip(sizes, *pack_best_fit(sizes, 100))
    ):
        assert offset == max(
            (load for load in bin_loads.values() if load + size <= 100), default=0
        )
        assert offset == bin_loads.get(bin_id, 0) and (
            offset > 0 or bin_id == item_index
        )
        bin_loads[bin_id] = offset + size


@pytest.mark.parametrize("group_size, waste", [(50_000, 0.01), (100, 0.04)])
def test_packing_is_contiguous_and_near_lower_bound(spark, group_size, waste):
    rng = Random(2)
    lengths = [min(512, ceil(rng.lognormvariate(4.6, 1))) for _ in range(3_000)]
    chunks_df = table(spark, enumerate(lengths), "id long, length long")
    packed_df = pack_sequences(chunks_df, 512, group_size=group_size, fan_in=4)
    assert collect_row_counts(packed_df, "id", "length") == Counter(enumerate(lengths))
    sequence_lengths = check_contiguous_and_get_lengths(packed_df)
    assert max(sequence_lengths) <= 512 and len(sequence_lengths) <= sum(
        lengths
    ) / 512 * (1 + waste)


def test_merges_underfilled_bins_across_groups(spark):
    chunks_df = table(spark, [(1,)] * 100, "length long")
    assert check_contiguous_and_get_lengths(
        pack_sequences(chunks_df, 100, group_size=12, fan_in=3)
    ) == [100]


def test_packing_handles_nulls_duplicates_and_oversized_chunks(spark):
    rows = [(None, 6), (None, 6), (1, 4), (1, 4), (2, 11), (3, None)]
    chunks_df = table(spark, rows, "id int, length int")
    packed_df = pack_sequences(
        add_conflicting_columns(chunks_df, "item size row bin offset sequence_id"), 10
    )
    assert collect_row_counts(packed_df, "id", "length") == collect_row_counts(
        chunks_df
    )
    assert collect_row_counts(packed_df, "item", "row") == {("clutter", "clutter"): 6}
    assert sorted(check_contiguous_and_get_lengths(packed_df)) == [10, 10, 11]


def test_empty_input_produces_empty_manifest(spark):
    assert queries.packing_manifest(documents(spark, [])).collect() == []


def test_sequences_are_assembled_in_order(spark):
    chunks_df = table(
        spark, [(1, b"cccc"), (2, b"aaaabbbb")], "length long, ids binary"
    )
    (sequence,) = assemble_sequences(pack_sequences(chunks_df, 4)).collect()
    assert sequence[1:] == (3, b"aaaabbbbcccc", [0, 2])


def test_packed_pieces_query_on_sample_documents(spark, sample_dir):
    id_text_pairs = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    chunks = compute_expected_chunks(
        get_tokenizer_path(queries.BYTE_VOCABULARY), id_text_pairs, 2048
    )
    packed_df = queries.packed_pieces(spark, sample_dir)
    expected = Counter((*metadata, crc32(ids)) for *metadata, ids in chunks)
    assert collect_row_counts(packed_df.drop("sequence_id", "offset")) == expected
    sequence_lengths = check_contiguous_and_get_lengths(packed_df)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= sum(sequence_lengths) / 2048 * 1.01
    )
