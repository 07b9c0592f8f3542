"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import string
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from skysieve.llm import batches
from skysieve.llm.frames import sanitize_text
from skysieve.llm.segments import CHUNK_BYTES, TOKEN_DTYPE, SegmentEncoder

# Each ASCII character has its own class; these two classes cover all non-ASCII characters.
_OTHER, _OTHER_SPACE = 128, 129


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    max_tokens: int = 2048,
    end_id: int = 0
) -> DataFrame:
    """Tokenize ``text`` and return one row per piece, with doc_id, piece, start, length and ids.

    Each document is encoded with the given `tokenizers` file, without adding special tokens, and
    ``end_id`` is appended. Only documents longer than ``max_tokens`` are split, with the remainder
    in the first piece. ``ids`` holds little-endian 32-bit integers. No shuffle is required.

    Null or empty text produces only ``end_id``. Each row gets its own pieces, even if its doc_id
    is null or duplicated. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = batches.broadcast_lazy(
        documents.sparkSession, segment_encoder, definition
    )

    def tokenize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for span in batches.slice_texts(batch["text"], CHUNK_BYTES):
                ids = get_encoder().encode(batch["text"][span])
                yield _split_into_pieces(batch["doc_id"][span], ids, max_tokens, end_id)

    texts = documents.select(
        documents["doc_id"].cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def segment_encoder(definition: str) -> SegmentEncoder:
    """Build an encoder from a JSON tokenizer definition, splitting on words where it is safe."""
    # Spark allocates one core per task, but `tokenizers` would start a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segments: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        ]

    char_classes = np.minimum(np.arange(batches.NUM_CODE_POINTS), _OTHER)
    char_classes[[code for code in range(_OTHER, 0x10000) if chr(code).isspace()]] = (
        _OTHER_SPACE
    )
    return SegmentEncoder(char_classes, _cuts(tokenizer, char_classes), encode)


def _cuts(tokenizer: Tokenizer, char_classes: np.ndarray) -> np.ndarray:
    """Return a mask of the character class pairs between which text can safely be split.

    The byte-level pre-tokenizer always splits where whitespace begins or punctuation follows a
    letter. Other tokenizers have no known safe split points, so they receive whole texts.
    """
    can_split = np.zeros((_OTHER_SPACE + 1, _OTHER_SPACE + 1), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(token.rstrip or token.single_word for token in added_tokens)
    ):
        letters = list(string.ascii_letters.encode())
        punctuation = list(string.punctuation.encode())
        can_split[
            np.ix_(
                [*letters, *punctuation, *string.digits.encode(), _OTHER], list(b" \n")
            )
        ] = True
        can_split[np.ix_(letters, punctuation)] = True
        for token in added_tokens:
            for left, right in pairwise(token.content):
                can_split[char_classes[ord(left)], char_classes[ord(right)]] = False
    return can_split


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    data, offsets = batches.flatten_bytes(encoded)
    offsets //= TOKEN_DTYPE.itemsize
    ids = np.insert(data.view(TOKEN_DTYPE), offsets[1:], end_id)
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // max_tokens)
    doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_idx = batches.positions_within_groups(n_pieces)
    end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": batches.to_binary_array(
                ids, batches.sizes_to_offsets(end - start)
            ).cast(pa.binary()),
        }
    )
