"""A SentencePiece BPE vocabulary, with merges applied using a priority queue."""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from skysieve.llm.batches import NUM_CODE_POINTS

# The character that represents a space in pieces.
SPACE_MARKER = "▁"

# Detects normalisation rules by covering what they change: case, width, ligatures and whitespace.
_PROBE_TEXT = "  Unbelievably Ａ ﬁne\ttokenization,  é \U000e0100 "


def read_model(path: str) -> bytes:
    """Read a model file on the machine that submits the job, and reject unsupported model types.

    Only BPE models with byte fallback, a dummy prefix space and no normalisation are supported.
    """
    serialized = Path(path).read_bytes()
    model = PieceModel(serialized)
    if len(model.byte_ids) != 256 or model.encode(
        " " + _PROBE_TEXT
    ) != model.library.encode(_PROBE_TEXT):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and no normalisation"
        )
    return serialized


class PieceModel:
    """A model's pieces, with their ids and their merge ranks by descending score."""

    def __init__(self, serialized: bytes) -> None:
        processor = self.library = SentencePieceProcessor(model_proto=serialized)
        all_ids = range(processor.get_piece_size())
        self.byte_ids = [i for i in all_ids if processor.is_byte(i)]
        self.control_ids = [i for i in all_ids if processor.is_control(i)]
        special_ids = {processor.unk_id(), *self.byte_ids, *self.control_ids}
        self.ids = {
            processor.id_to_piece(i): i for i in all_ids if i not in special_ids
        }
        scores = np.array([processor.get_score(i) for i in self.ids.values()])
        self.ranks = dict(
            zip(self.ids, np.unique(-scores, return_inverse=True)[1].tolist())
        )
        self.alphabet = sorted(
            {c for piece in self.ids if len(piece) > 1 for c in piece} | {SPACE_MARKER}
        )

    def character_classes(self) -> np.ndarray:
        """Map code points to their index in `alphabet`, or to its length if they never merge."""
        classes = np.full(NUM_CODE_POINTS, len(self.alphabet), np.int32)
        classes[[ord(c) for c in self.alphabet]] = np.arange(len(self.alphabet))
        classes[ord(" ")] = classes[ord(SPACE_MARKER)]
        return classes

    def cuts(self) -> np.ndarray:
        """Return a mask of safe split points: character class pairs never adjacent in a piece."""
        char_index = {c: i for i, c in enumerate(self.alphabet)}
        can_split = np.ones((len(char_index) + 1, len(char_index) + 1), bool)
        for left, right in {pair for piece in self.ids for pair in pairwise(piece)}:
            can_split[char_index[left], char_index[right]] = False
        return can_split

    def merges(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Merge adjacent symbols until no merge applies, yielding each merge's rank, start and end.

        A heap holds the adjacent pairs that form a piece: highest score first, then leftmost.
        Each merge pushes up to two new pairs. Entries it makes stale are skipped when popped.
        """
        get_rank, length = self.ranks.get, len(text)
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(length - 1)
            if (rank := get_rank(text[start : start + 2])) is not None
        ]
        heapify(heap)
        ends = list(range(1, length + 1))
        prev_starts = list(range(-1, length))
        while heap:
            rank, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            yield rank, start, end
            if start and (rank := get_rank(text[prev_starts[start] : end])) is not None:
                heappush(heap, (rank, prev_starts[start], start, end))
            if end < length and (rank := get_rank(text[start : ends[end]])) is not None:
                heappush(heap, (rank, start, end, ends[end]))

    def encode(self, text: str) -> list[int]:
        """Encode text without adding a dummy prefix, using byte fallback for unknown characters."""
        text = text.replace(" ", SPACE_MARKER)
        ends = {start: end for _, start, end in self.merges(text)}
        ids, start = [], 0
        while start < len(text):
            symbol = text[start : ends.get(start, start + 1)]
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids.extend(self.byte_ids[byte] for byte in symbol.encode())
            start += len(symbol)
        return ids
