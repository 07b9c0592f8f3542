"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

NUM_CODE_POINTS = 0x110000

# Bytes of text processed per chunk. Intermediate arrays use a few dozen times as much memory.
SLICE_BYTES = 2 << 20


def broadcast_lazy(
    spark: SparkSession, factory: Callable, source: Any
) -> Callable[[], Any]:
    """Broadcast ``source`` and return a getter that lazily calls ``factory(source)`` in tasks.

    Python workers reuse broadcasts across tasks, so the object is built once per worker and
    any state it caches is shared by all tasks on that worker.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``max_size``, or that hold one oversized item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of texts into slices of about ``max_bytes`` bytes, keeping each text intact."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def iter_text_chunks(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Lazily chunk each batch with `slice_texts`, so results can be streamed."""
    return (texts[span] for texts in batches for span in slice_texts(texts, max_bytes))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return zero-based positions within consecutive groups of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view and the offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array into binary values at the given element offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
