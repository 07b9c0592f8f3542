"""Tests for token counting, encoding and decoding against the sentencepiece library."""

from collections import Counter
from hashlib import sha256
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from skysieve.llm import queries, segments
from skysieve.llm.piece_codec import _Codec, decode_pieces, encode_pieces
from skysieve.llm.piece_model import read_model
from skysieve.llm.tables import get_tokenizer_path
from skysieve.llm.token_counts import count_text_tokens, count_tokens
from skysieve.llm.transducer import CountingTransducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    get_physical_plan,
    read_sample_rows,
    table,
    collect_row_counts,
)


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def hard_texts(library):
    """Generate random piece concatenations and small-alphabet strings with competing BPE merges."""
    rng = Random(1)
    pieces = [
        library.id_to_piece(i).replace("▁", rng.choice(" ▁")) for i in range(32_000)
    ]
    concatenated = ["".join(rng.choices(pieces, k=20)) for _ in range(300)]
    alphabets = ["ab ", "-= ", "*/", "  \n", "aelnt"]
    repetitive_texts = [
        "".join(rng.choices(alphabet, k=300)) for alphabet in alphabets * 20
    ]
    return [
        *concatenated,
        *(text.replace(" ", "") for text in concatenated),
        *repetitive_texts,
        *EDGE_CASE_TEXTS[1:-1],
    ]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("chunk_size", [1, 7, 256])
def test_token_counts_are_independent_of_chunk_boundaries(
    model, library, hard_texts, chunk_size
):
    counts = count_text_tokens(
        CountingTransducer(read_model(model)), hard_texts, chunk_size
    )
    assert counts.tolist() == [len(ids) for ids in library.encode(hard_texts)]


@pytest.mark.parametrize("period", ["a", " ", "../", "=-"])
def test_long_periodic_text_needs_few_transducer_calls(
    model, library, monkeypatch, period
):
    transducer = CountingTransducer(read_model(model))
    text = "x" + period * 200_001
    monkeypatch.setattr(transducer, "run", Mock(wraps=transducer.run))
    assert count_text_tokens(transducer, [text], 256).tolist() == [
        len(library.encode(text))
    ]
    assert transducer.run.call_count < 20


def test_transducer_state_eviction_does_not_change_counts(model, library, hard_texts):
    transducer = CountingTransducer(read_model(model), max_states=10)
    for text in hard_texts[:20]:
        assert count_text_tokens(transducer, [text], 16).tolist() == [
            len(library.encode(text))
        ]


def test_count_tokens_handles_edge_cases(spark, model, library):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens n_bytes over_limit"
    )
    counts_df = count_tokens(docs_df.union(docs_df), model, limit=1)
    sizes = [
        (len(t.encode()), len(library.encode(t)))
        for t in (t or "" for t in EDGE_CASE_TEXTS)
    ]
    expected = [
        (i, n_bytes, n_tokens, n_tokens > 1)
        for i, (n_bytes, n_tokens) in enumerate(sizes)
    ]
    assert collect_row_counts(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == Counter(expected * 2)
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("begin_and_end", [True, False])
def test_encoding_and_decoding_handle_edge_cases(
    spark, model, library, hard_texts, begin_and_end
):
    texts = [*EDGE_CASE_TEXTS, *hard_texts]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "ids n_tokens decoded"
    ).coalesce(2)
    encoded_df = encode_pieces(docs_df, model, begin_and_end=begin_and_end)
    id_sequences = library.encode(
        [t or "" for t in texts], add_bos=begin_and_end, add_eos=begin_and_end
    )
    expected = [
        (i, packed(ids), len(ids), library.decode(ids))
        for i, ids in enumerate(id_sequences)
    ]
    decoded_df = decode_pieces(encoded_df, model)
    assert collect_row_counts(
        decoded_df, "doc_id", "ids", "n_tokens", "decoded"
    ) == Counter(expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = Random(2)
    edge_case_ids = [0, 1, 2, 35, 132, 153, 229, 259, 264, 28_705]
    id_sequences = [
        rng.choices([*edge_case_ids, rng.randrange(32_000)], k=n % 7)
        for n in range(2_000)
    ]
    rows = [*enumerate(map(packed, id_sequences)), (-1, None), (-2, packed([10**6]))]
    expected = [
        *enumerate(map(library.decode, id_sequences)),
        (-1, ""),
        (-2, library.decode([0])),
    ]
    decoded_df = decode_pieces(
        table(spark, rows, "id long, ids binary").coalesce(1), model
    )
    assert collect_row_counts(decoded_df, "id", "decoded") == Counter(expected)


def test_full_segment_cache_does_not_change_encoding(
    model, library, hard_texts, monkeypatch
):
    monkeypatch.setattr(segments, "REMEMBERED_SEGMENTS", 5)
    codec = _Codec(read_model(model))
    for texts in ([""], hard_texts[:9], hard_texts[5:20], [""]):
        encoded = codec.encode(pa.array(texts), False, len(texts))
        assert encoded.to_pylist() == [packed(ids) for ids in library.encode(texts)]


def test_sentencepiece_mismatch_fails_the_batch(model):
    codec = _Codec(read_model(model))
    del codec.model.ranks["▁the"]
    with pytest.raises(RuntimeError, match="sentencepiece gives"):
        codec.encode(pa.array(["first", "not the first"]), True, 1)


def test_empty_input_returns_no_rows(spark, model):
    assert count_tokens(documents(spark, []), model).collect() == []
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_token_queries_on_sample_documents(spark, small_dir, library):
    expected_counts = Counter()
    expected_digests = Counter()
    for row in read_sample_rows(small_dir, "documents"):
        ids = library.encode(row["text"], add_bos=True, add_eos=True)
        expected_counts[
            row["doc_id"], len(row["text"].encode()), len(ids) - 2, len(ids) - 2 > 4096
        ] += 1
        digests = (
            sha256(data).hexdigest()
            for data in (packed(ids), library.decode(ids).encode())
        )
        expected_digests[row["doc_id"], len(ids), *digests] += 1
    assert collect_row_counts(queries.token_counts(spark, small_dir)) == expected_counts
    assert (
        collect_row_counts(queries.piece_round_trip(spark, small_dir))
        == expected_digests
    )
