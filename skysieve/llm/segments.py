"""Tokenize texts segment by segment, caching results so that repeated words are encoded once.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that
training code memory-maps.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from skysieve.llm.batches import (
    to_binary_array,
    to_code_points,
    flatten_bytes,
    slice_texts,
)

TOKEN_DTYPE = np.dtype("<u4")

# Size limits for the segment cache that each worker keeps between chunks of texts.
REMEMBERED_SEGMENTS = 800_000
MAX_CACHE_BYTES = 12 << 20

# Cached segments are rehashed for every chunk, so chunks should not be much smaller than the cache.
CHUNK_BYTES = 5 << 20


class SegmentEncoder:
    """Encode texts by splitting them into segments and caching each segment's token ids.

    ``char_classes`` maps code points to class ids. ``can_split[a, b]`` is true if splitting
    between adjacent characters of classes a and b does not change the tokenizer's output.
    """

    def __init__(
        self,
        char_classes: np.ndarray,
        can_split: np.ndarray,
        encode: Callable[[list[str]], list[list[int]]],
    ) -> None:
        self._classes = char_classes.astype(np.int32)
        self._cuts = can_split
        self._encode = encode
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text in a chunk of about `CHUNK_BYTES`."""
        data, offsets = flatten_bytes(texts)
        starts = [
            offsets[span.start] + self._starts(texts[span])
            for span in slice_texts(texts)
        ]
        bounds = np.concatenate([*starts, offsets[-1:]])
        # Prepend the cached segments so that the dictionary lists them before any new ones.
        dict_encoded = pa.chunked_array(
            [self._known, to_binary_array(data, bounds)]
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        if not dict_encoded.num_chunks:
            return texts.cast(pa.large_binary())
        distinct = dict_encoded.chunk(0).dictionary
        n_cached = len(self._known)
        indices = pa.concat_arrays([chunk.indices for chunk in dict_encoded.chunks])[
            n_cached:
        ]
        distinct_ids = pa.concat_arrays(
            [self._known_ids, *self._encode_new(distinct[n_cached:])]
        )
        self._remember(distinct, distinct_ids)
        ids, id_offsets = flatten_bytes(distinct_ids.take(indices))
        return to_binary_array(ids, id_offsets[np.searchsorted(bounds, offsets)])

    def _starts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        char_classes = self._classes.take(to_code_points(data.tobytes().decode()))
        is_start_char = np.ones(len(char_classes), bool)
        is_start_char[1:] = self._cuts.take(
            char_classes[:-1] * len(self._cuts) + char_classes[1:]
        )
        is_start_byte = np.zeros(len(data) + 1, bool)
        is_start_byte[:-1][data & 0xC0 != 0x80] = is_start_char
        is_start_byte[offsets] = True
        return np.flatnonzero(is_start_byte[:-1])

    def _encode_new(self, segments: pa.Array) -> list[pa.Array]:
        encoded = []
        for span in slice_texts(segments, 1 << 16):
            batch = (
                segments[span]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = pa.array(self._encode(batch), pa.list_(pa.uint32()))
            encoded.append(
                to_binary_array(
                    ids.values.to_numpy().astype(TOKEN_DTYPE), ids.offsets.to_numpy()
                )
            )
        return encoded

    def _remember(self, segments: pa.Array, ids: pa.Array) -> None:
        """Cache the earliest segments that fit, since frequent segments tend to appear early."""
        n_within_budget = (
            np.searchsorted(flatten_bytes(segments)[1], MAX_CACHE_BYTES, "right") - 1
        )
        n_cached = min(int(n_within_budget), REMEMBERED_SEGMENTS)
        self._known, self._known_ids = segments[:n_cached], ids[:n_cached]
