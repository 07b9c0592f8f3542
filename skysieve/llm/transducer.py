"""Compile a BPE vocabulary into a deterministic transducer that counts tokens.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Valid encodings thus form a regular language, and subset construction yields a DFA for it.
"""

import numpy as np

from skysieve.llm.batches import (
    NUM_CODE_POINTS,
    sizes_to_offsets,
    positions_within_groups,
)
from skysieve.llm.piece_model import PieceModel

START_STATE = 0

_NO_MERGE_RANK = np.iinfo(np.int32).max

# A transition is packed into one integer: token count in these low bits, next state above them.
_COUNT_BITS = 8
_UNCOMPILED = -1

# The first code points that take two, three and four bytes of UTF-8.
_UTF8_LENGTH_BOUNDARIES = [0x80, 0x800, 0x10000]


class CountingTransducer:
    """Transducer that consumes one symbol per character and emits the number of finalized tokens.

    A state is a set of candidate tokenizations. Each candidate holds the prefix of the current
    piece, a bit mask of the completions allowed after the previous piece, and a pending token
    count. The full state space would not fit in memory, so transitions are compiled lazily and
    `trim` resets the table once it exceeds ``max_states``.

    Symbols are numbered as follows: the mergeable characters, then `end`, then `end` + n for a
    character that never merges and encodes to n tokens.
    """

    def __init__(self, serialized: bytes, max_states: int = 100_000) -> None:
        model = PieceModel(serialized)
        self._alphabet = model.alphabet
        self._max_states = max_states
        self._neighbours = _PieceAdjacency(model)
        self.end = len(model.alphabet)
        token_counts = (
            np.searchsorted(
                _UTF8_LENGTH_BOUNDARIES, np.arange(NUM_CODE_POINTS), "right"
            )
            + 1
        )
        token_counts[[ord(piece) for piece in model.ids if len(piece) == 1]] = 1
        classes = model.character_classes()
        self.symbols = np.where(
            classes < self.end, classes, self.end + token_counts
        ).astype(np.int32)
        # Sorted pieces that share a prefix form a range, whose first piece is bit 0 of a mask.
        self._ranges: dict[str, tuple[int, int]] = {}
        for index, piece in enumerate(self._neighbours.pieces):
            for length in range(len(piece) + 1):
                start, _ = self._ranges.get(piece[:length], (index, 0))
                self._ranges[piece[:length]] = start, index - start + 1
        self._clear()

    def trim(self) -> None:
        """Clear the state cache if it exceeds ``max_states``, invalidating existing state IDs."""
        if len(self._readings) > self._max_states:
            self._clear()

    def run(
        self, states: np.ndarray, symbol_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its own state; return the final states and token counts."""
        emitted = np.zeros(len(states), np.int64)
        width = self._table.shape[1]
        for symbols in np.ascontiguousarray(symbol_rows.T):
            cells = states.astype(np.int64) * width + symbols
            transitions = self._table.take(cells)
            if (missing := transitions == _UNCOMPILED).any():
                for cell in np.unique(cells[missing]).tolist():
                    self._compile(*divmod(cell, width))
                transitions = self._table.take(cells)
            emitted += transitions & ((1 << _COUNT_BITS) - 1)
            states = transitions >> _COUNT_BITS
        return states, emitted

    def _clear(self) -> None:
        self._readings = [(("", None, 0),)]
        self._numbers = {self._readings[START_STATE]: START_STATE}
        self._table = np.full((1024, self.end + 5), _UNCOMPILED, np.int32)

    def _compile(self, state: int, symbol: int) -> None:
        candidates = self._readings[state]
        if symbol >= self.end:
            target, emitted = START_STATE, candidates[-1][2] + symbol - self.end
        else:
            advanced = self._advance(candidates, self._alphabet[symbol])
            emitted = min(pending for _, _, pending in advanced)
            target = self._number(
                tuple(
                    (prefix, mask, pending - emitted)
                    for prefix, mask, pending in advanced
                )
            )
        self._table[state, symbol] = target << _COUNT_BITS | emitted

    def _advance(self, candidates: tuple, character: str) -> list[tuple]:
        """Extend the candidates by one character. Exactly one of them completes a piece.

        The completed candidate comes last, with an empty prefix and its piece index in place of
        the mask.
        """
        partial, completed = [], []
        for prefix, mask, pending in candidates:
            extended = prefix + character
            if extended not in self._ranges:
                continue
            start, size = self._ranges[extended]
            mask = mask if prefix else self._neighbours.followers(mask)
            mask = mask >> (start - self._ranges[prefix][0]) & ((1 << size) - 1)
            if mask & 1 and self._neighbours.pieces[start] == extended:
                completed.append(("", start, pending + 1))
                mask -= 1
            if mask:
                partial.append((extended, mask, pending))
        return partial + completed

    def _number(self, candidates: tuple) -> int:
        state_id = self._numbers.setdefault(candidates, len(self._readings))
        if state_id == len(self._readings):
            self._readings.append(candidates)
            if state_id == len(self._table):
                padding = ((0, state_id // 4), (0, 0))
                self._table = np.pad(self._table, padding, constant_values=_UNCOMPILED)
        return state_id


class _PieceAdjacency:
    """Determines which pieces may follow a piece, using each piece's standalone merge order.

    The merges of two adjacent pieces interleave by rank. The pieces remain separate unless, at
    some stage, the two symbols at their boundary merge before the next merge on either side.
    """

    def __init__(self, model: PieceModel) -> None:
        merges_by_piece = {piece: list(model.merges(piece)) for piece in model.ids}
        self.pieces = sorted(
            p for p, merges in merges_by_piece.items() if len(merges) == len(p) - 1
        )
        indices = {piece: i for i, piece in enumerate(self.pieces)}
        stages, merge_rules = [], []
        for piece, index in indices.items():
            first = indices[piece[0]]
            last = indices[piece[-1]]
            max_rank = -1
            for rank, start, end in merges_by_piece[piece]:
                stages.append((index, first, last, max_rank, rank))
                first = indices[piece[:end]] if start == 0 else first
                last = indices[piece[start:]] if end == len(piece) else last
                max_rank = max(max_rank, rank)
            stages.append((index, first, last, max_rank, _NO_MERGE_RANK))
            for split in range(1, len(piece)):
                if piece[:split] in indices and piece[split:] in indices:
                    merge_rules.append(
                        (
                            indices[piece[:split]],
                            indices[piece[split:]],
                            model.ranks[piece],
                        )
                    )
        # Each stage is (piece, first symbol, last symbol, highest rank so far, next merge rank).
        self._stages_of = _RowIndex(stages, 0, len(indices))
        self._stages_led_by = _RowIndex(stages, 1, len(indices))
        self._joins_of = _RowIndex(merge_rules, 0, len(indices))
        self._masks = {None: (1 << len(self.pieces)) - 1}

    def followers(self, left: int | None) -> int:
        """Return the bit mask of pieces that may follow ``left``, or start a text if it is None."""
        if left not in self._masks:
            bits = np.packbits(self._stay_apart(left), bitorder="little")
            self._masks[left] = int.from_bytes(bits.tobytes(), "little")
        return self._masks[left]

    def _stay_apart(self, left: int) -> np.ndarray:
        can_follow = np.ones(len(self.pieces), bool)
        for _, _, last, left_max, left_next in self._stages_of.rows([left])[0].tolist():
            merge_rules, _ = self._joins_of.rows([last])
            _, right_symbols, boundary_ranks = merge_rules[
                merge_rules[:, 2] < left_next
            ].T
            stages, counts = self._stages_led_by.rows(right_symbols)
            right, _, _, right_max, right_next = stages.T
            overlaps = (np.maximum(right_max, right_next) >= left_max) & (
                right_max < max(left_max, left_next)
            )
            can_follow[
                right[overlaps & (np.repeat(boundary_ranks, counts) <= right_next)]
            ] = False
        return can_follow


class _RowIndex:
    """A table of integer rows, indexed by one key column."""

    def __init__(self, rows: list[tuple], key_column: int, values: int) -> None:
        table = np.array(rows, np.int32)
        self._table = table[np.argsort(table[:, key_column], kind="stable")]
        self._counts = np.bincount(table[:, key_column], minlength=values)
        self._starts = sizes_to_offsets(self._counts)

    def rows(self, keys: list[int] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching rows in the order of ``keys``, and the row count per key."""
        counts = self._counts[keys]
        indices = np.repeat(self._starts[keys], counts) + positions_within_groups(
            counts
        )
        return self._table.take(indices, axis=0), counts
