"""SentencePiece encoding and decoding of text columns, validated against the library at runtime."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.llm.batches import (
    to_binary_array,
    flatten_bytes,
    broadcast_lazy,
    iter_text_chunks,
    slice_texts,
)
from skysieve.llm.frames import sanitize_text, with_struct_fields
from skysieve.llm.piece_model import SPACE_MARKER, PieceModel, read_model
from skysieve.llm.segments import CHUNK_BYTES, TOKEN_DTYPE, SegmentEncoder


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    *,
    begin_and_end: bool = True,
    round_trip: bool = False,
    check_every: int = 1,
) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` as little-endian 32-bit integers, and ``n_tokens``.

    Texts are split at boundaries that no piece spans, and each distinct segment is merged by
    `PieceModel.merges`. In each Arrow batch, every ``check_every``-th text is also encoded by the
    sentencepiece library, and a mismatch fails the job. ``round_trip`` adds the ``decoded`` column
    of `decode_pieces` in the same pass. Nothing is shuffled.

    All rows are preserved, including duplicates. Null is treated as an empty string, which has
    only the BOS and EOS ids. Texts are never truncated. Existing columns with the output names
    are replaced.
    """
    codec = broadcast_lazy(documents.sparkSession, _Codec, read_model(model_path))

    @F.arrow_udf(
        "ids binary, n_tokens long" + (", decoded string" if round_trip else "")
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, CHUNK_BYTES):
            ids = codec().encode(texts, begin_and_end, check_every)
            fields = {
                "ids": ids,
                "n_tokens": np.diff(flatten_bytes(ids)[1]) // TOKEN_DTYPE.itemsize,
            }
            if round_trip:
                fields["decoded"] = codec().decode(ids, check_every)
            yield pa.record_batch(fields).to_struct_array()

    return with_struct_fields(documents, encode(sanitize_text()))


def decode_pieces(
    encoded: DataFrame, model_path: str, *, check_every: int = 1
) -> DataFrame:
    """Decode the ``ids`` written by `encode_pieces`, adding or replacing ``decoded``.

    Control ids produce no text, out-of-vocabulary ids are treated as the unknown piece, and each
    invalid UTF-8 byte piece becomes U+FFFD. Null or empty ids decode to an empty string. Rows are
    validated against the library as in `encode_pieces`.
    """
    codec = broadcast_lazy(encoded.sparkSession, _Codec, read_model(model_path))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in iter_text_chunks(
            (batch.fill_null(b"") for batch in batches), CHUNK_BYTES
        ):
            yield codec().decode(ids, check_every)

    return encoded.withColumn("decoded", decode("ids"))


class _Codec:
    def __init__(self, serialized: bytes) -> None:
        model = self.model = PieceModel(serialized)
        self.library = model.library
        self.segments = SegmentEncoder(
            model.character_classes(),
            model.cuts(),
            lambda segments: list(map(model.encode, segments)),
        )
        surfaces = [b""] * self.library.get_piece_size()
        surfaces[self.library.unk_id()] = self.library.decode(
            [self.library.unk_id()]
        ).encode()
        for byte, token_id in enumerate(model.byte_ids):
            surfaces[token_id] = bytes([byte])
        initial_surfaces = surfaces.copy()
        for piece, token_id in model.ids.items():
            surfaces[token_id] = piece.replace(SPACE_MARKER, " ").encode()
            initial_surfaces[token_id] = surfaces[token_id].removeprefix(b" ")
        # A text's first piece is looked up in the second half, which omits the dummy prefix space.
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def encode(
        self, texts: pa.Array, begin_and_end: bool, check_every: int
    ) -> pa.Array:
        strings = texts.to_pylist()
        ids = self.segments.encode(
            pa.array([text and " " + text for text in strings])
        ).to_pylist()
        for text, row in zip(strings[::check_every], ids[::check_every]):
            _check_matches_reference(
                np.frombuffer(row, TOKEN_DTYPE).tolist(), self.library.encode(text)
            )
        if begin_and_end:
            bos, eos = np.array(
                [[self.library.bos_id()], [self.library.eos_id()]], TOKEN_DTYPE
            )
            ids = [bos.tobytes() + row + eos.tobytes() for row in ids]
        return pa.array(ids, pa.binary())

    def decode(self, rows: pa.Array, check_every: int) -> pa.Array:
        return pa.concat_arrays(
            [self._decode(rows[s], check_every) for s in slice_texts(rows)]
        )

    def _decode(self, rows: pa.Array, check_every: int) -> pa.Array:
        data, offsets = flatten_bytes(rows)
        if (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        vocab_size = self.library.get_piece_size()
        offsets = offsets // TOKEN_DTYPE.itemsize
        ids = np.where(
            data.view(TOKEN_DTYPE) < vocab_size,
            data.view(TOKEN_DTYPE),
            self.library.unk_id(),
        )
        is_control = np.isin(ids, self.model.control_ids)
        content_positions = np.append(np.flatnonzero(~is_control), len(ids))
        surface_indices = np.append(ids, 0)
        surface_indices[
            content_positions[np.searchsorted(content_positions, offsets)]
        ] += vocab_size
        text_bytes, starts = flatten_bytes(self.surfaces.take(surface_indices[:-1]))
        # A control id ends a run of byte pieces, so the segments between them decode separately.
        bounds = np.union1d(offsets, np.flatnonzero(is_control))
        segments = [
            _decode_utf8(raw)
            for raw in to_binary_array(text_bytes, starts[bounds]).to_pylist()
        ]
        row_offsets = np.searchsorted(bounds, offsets)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(row_offsets, pa.array(segments, "string")), ""
        )
        for row in range(0, len(rows), check_every):
            expected = self.library.decode(
                ids[offsets[row] : offsets[row + 1]].tolist()
            )
            _check_matches_reference(texts[row].as_py(), expected)
        return texts


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


def _check_matches_reference(actual: Sequence, expected: Sequence) -> None:
    if actual != expected:
        raise RuntimeError(
            f"sentencepiece gives {expected[:40]!r}, not {actual[:40]!r}"
        )
