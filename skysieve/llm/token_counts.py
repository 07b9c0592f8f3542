"""Count tokens exactly without materializing them, using a transducer vectorized over chunks."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.llm.batches import (
    to_code_points,
    sizes_to_offsets,
    broadcast_lazy,
    positions_within_groups,
    slice_texts,
)
from skysieve.llm.frames import sanitize_text
from skysieve.llm.piece_model import read_model
from skysieve.llm.transducer import START_STATE, CountingTransducer

# Number of preceding symbols used to predict a chunk's entry state.
_LOOK_BACK = 16

# A (chunk, state) pair is packed into one integer key: chunk * _STATES + state.
_STATES = 1 << 32


def count_tokens(
    documents: DataFrame, model_path: str, *, limit: int = 4096, chunk_size: int = 256
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for the ``text`` column.

    Counts match a SentencePiece BPE model, excluding BOS and EOS tokens. Texts are split into
    chunks of ``chunk_size`` characters, ignoring word boundaries. Each chunk becomes a map from
    entry state to exit state and token count, and a prefix scan composes the maps. A very long
    text therefore takes no more sequential steps than a short one. No shuffle is required.

    All rows are preserved, including duplicates. Null text is treated as an empty string, which
    has no tokens. Existing columns with the same names are replaced.
    """
    get_transducer = broadcast_lazy(
        documents.sparkSession, CountingTransducer, read_model(model_path)
    )

    @F.arrow_udf("long")
    def count_udf(texts: pa.Array) -> pa.Array:
        batches = (texts[span].to_pylist() for span in slice_texts(texts))
        return pa.array(
            np.concatenate(
                [
                    count_text_tokens(get_transducer(), batch, chunk_size)
                    for batch in batches
                ]
            )
        )

    text = sanitize_text()
    sizes = {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count_udf(text)}
    return documents.withColumns(sizes).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def count_text_tokens(
    transducer: CountingTransducer, texts: list[str], chunk_size: int
) -> np.ndarray:
    """Count tokens per text, using a single buffer in which each is padded with end symbols."""
    transducer.trim()
    chunk_offsets = sizes_to_offsets(
        [(len(text) + 1) // chunk_size + 1 for text in texts]
    )
    symbols = np.full(chunk_offsets[-1] * chunk_size, transducer.end, np.int32)
    for text, start in zip(texts, chunk_offsets * chunk_size):
        if text:
            symbols[start : start + len(text) + 1] = transducer.symbols.take(
                to_code_points(" " + text)
            )
    _, token_counts = _prefix_scan(
        *_build_state_maps(transducer, symbols.reshape(-1, chunk_size))
    )
    return np.diff(token_counts[chunk_offsets[1:] - 1, 0], prepend=0)


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build each chunk's transition table, covering every exit state of the previous chunk.

    A chunk's entry states are indexed by slot. For each chunk and slot, return the next chunk's
    entry slot and the number of tokens emitted. One predicted entry state is almost always enough.
    The prediction fails inside long periodic runs, where it fails the same way for all chunks with
    identical content and look-back context.
    """
    symbols = np.append(np.full(_LOOK_BACK, transducer.end, np.int32), chunks)
    chunk_size = chunks.shape[1]
    contexts = sliding_window_view(symbols, _LOOK_BACK + chunk_size)[::chunk_size]
    predicted_states, _ = transducer.run(
        np.full(len(chunks), START_STATE), contexts[:, :_LOOK_BACK]
    )
    _, context_ids = np.unique(
        contexts.copy().view(f"V{contexts[0].nbytes}")[:, 0], return_inverse=True
    )
    pending_keys = np.arange(len(chunks)) * _STATES + predicted_states
    table = np.empty((3, 0), np.int64)
    while len(pending_keys):
        chunk, state = np.divmod(pending_keys, _STATES)
        state, n_tokens = transducer.run(state, chunks[chunk])
        # The last chunk ends in START_STATE, which wraps around to slot 0 of the first chunk.
        next_keys = (chunk + 1) % len(chunks) * _STATES + state
        table = np.hstack([table, [pending_keys, next_keys, n_tokens]])
        chunk, state = np.divmod(np.setdiff1d(next_keys, table[0]), _STATES)
        missing = set(zip(context_ids[chunk], state))
        same_context_keys = (
            np.flatnonzero(context_ids == c) * _STATES + s for c, s in missing
        )
        pending_keys = np.concatenate([pending_keys[:0], *same_context_keys])

    entry_keys, exit_keys, n_tokens = table[:, np.argsort(table[0])]
    chunk = entry_keys // _STATES
    slot = positions_within_groups(np.bincount(chunk))
    next_slots, token_counts = np.zeros((2, len(chunks), slot.max() + 1), np.int64)
    next_slots[chunk, slot], token_counts[chunk, slot] = (
        slot[np.searchsorted(entry_keys, exit_keys)],
        n_tokens,
    )
    return next_slots, token_counts


def _prefix_scan(
    next_slots: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each chunk's state map with all preceding maps, doubling the stride at each step."""
    stride = 1
    while stride < len(next_slots):
        entry_slots = next_slots[:-stride]
        token_counts[stride:] = token_counts[:-stride] + np.take_along_axis(
            token_counts[stride:], entry_slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(
            next_slots[stride:], entry_slots, axis=1
        )
        stride *= 2
    return next_slots, token_counts
