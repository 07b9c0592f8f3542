"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from skysieve.llm.batches import sizes_to_offsets, slice_texts

# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted unsigned hashes.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer
    than ``width`` words forms a single shingle, and a text with no words has none.
    """
    for span in slice_texts(texts):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts[span]))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        words = word_lists.values.cast(pa.large_binary()).dictionary_encode()
        vocab = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64)[
            words.indices.to_numpy()
        ]
        for start, end in pairwise(word_lists.offsets.to_pylist()):
            yield _hash_shingles(hashes[start:end], width)


def to_list_array(shingle_sets: Sequence[np.ndarray]) -> pa.Array:
    """Convert shingle sets to an Arrow array matching the Spark type array<long>."""
    values = np.concatenate(shingle_sets).view(np.int64)
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(s) for s in shingle_sets]), values
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    count = max(1, len(word_hashes) - width + 1)
    hashes = word_hashes[:count]
    for shift in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER + word_hashes[
            shift : shift + count
        ]
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
