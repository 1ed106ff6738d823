"""Token ids of whole text columns, with every distinct piece of text encoded once per worker.

A tokenizer that drops white space and never joins ASCII letters, digits and
punctuation in one token gives a text the ids of its pieces in a row. Texts
repeat their pieces, so a worker looks most of them up by hash instead of
running the tokenizer again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clickpulse.llm.words import WHITE_SPACE, span_hashes, text_buffer, word_spans

# Distinct pieces that a worker keeps; beyond that it starts afresh.
MAX_PIECES = 3_000_000

_LETTER, _DIGIT, _MARK, _QUOTE, _OTHER, _SPACE = range(6)
_KIND = np.full(256, _MARK, dtype=np.uint8)
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[39] = _QUOTE
_KIND[128:] = _OTHER
_KIND[WHITE_SPACE] = _SPACE

# Whether a piece ends between two kinds. An apostrophe stays with what follows
# ("'s" is one token), and characters beyond ASCII, of unknown kind, with both neighbours.
_ENDS = np.zeros((6, 6), dtype=bool)
_ENDS[_LETTER, [_DIGIT, _MARK, _QUOTE]] = True
_ENDS[_DIGIT, [_LETTER, _DIGIT, _MARK, _QUOTE]] = True
_ENDS[_MARK, [_LETTER, _DIGIT]] = True
_ENDS = _ENDS.reshape(-1)

_PROBE = "It's 42 o'clock: re-read \"Café\" (x=3.14), isn't it?\n\tYES!! don''t"


class PieceEncoder:
    """Encodes columns of text with a tokenizer given as its JSON text."""

    _of_worker: dict[int, PieceEncoder] = {}

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()
        if self.encode(pa.array([_PROBE]))[0].tolist() != self._whole(_PROBE):
            raise ValueError("this tokenizer's tokens depend on white space or join letters, digits and punctuation")

    @classmethod
    def shared(cls, tokenizer_json: str) -> PieceEncoder:
        """This worker's encoder for a tokenizer, kept from task to task."""
        key = hash(tokenizer_json)
        if key not in cls._of_worker:
            cls._of_worker[key] = cls(tokenizer_json)
        return cls._of_worker[key]

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self) -> None:
        self._keys, self._rows = np.zeros(1 << 16, np.uint64), np.zeros(1 << 16, np.int64)
        self._known = np.zeros(0, np.uint64)
        self._starts, self._ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _insert(self, keys: np.ndarray, rows: np.ndarray) -> None:
        mask = np.uint64(len(self._keys) - 1)
        slots = keys & mask
        while len(keys):
            free = self._keys[slots] == 0
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._rows[slots[placed]] = rows[placed]
            keys, rows, slots = keys[~placed], rows[~placed], (slots[~placed] + np.uint64(1)) & mask

    def _lookup(self, keys: np.ndarray) -> np.ndarray:
        """Row of every key, or -1."""
        mask = np.uint64(len(self._keys) - 1)
        slots = keys & mask
        out = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        while len(open_):
            there = self._keys[slots]
            found = there == keys[open_]
            out[open_[found]] = self._rows[slots[found]]
            more = ~found & (there != 0)
            open_, slots = open_[more], (slots[more] + np.uint64(1)) & mask
        return out

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        if len(self._known) + len(keys) > MAX_PIECES:
            self._clear()
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        rows = np.arange(len(self._known), len(self._known) + len(keys))
        self._known = np.concatenate([self._known, keys])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum([len(e) for e in encoded], dtype=np.int64)])
        self._ids = np.concatenate([self._ids, np.array([i for e in encoded for i in e], dtype=np.int32)])
        if 2 * len(self._known) > len(self._keys):
            size = 1 << int(4 * len(self._known)).bit_length()
            self._keys, self._rows = np.zeros(size, np.uint64), np.zeros(size, np.int64)
            keys, rows = self._known, np.arange(len(self._known))
        self._insert(keys, rows)

    def pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte of every piece, and the row of the cache that holds its tokens."""
        kinds = _KIND[data]
        cuts = np.flatnonzero(_ENDS[kinds[:-1] * np.uint8(6) + kinds[1:]]) + 1
        starts, ends = word_spans(data, bounds, WHITE_SPACE, cuts)
        keys = span_hashes(data, starts, ends)
        keys[keys == 0] = 1
        rows = self._lookup(keys)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new, first = np.unique(keys[missing], return_index=True)
            at = missing[first]
            known = self._known
            self._learn(new, [data[s:e].tobytes().decode() for s, e in zip(starts[at].tolist(), ends[at].tolist())])
            if len(self._known) < len(known) + len(new):  # it started afresh
                return self.pieces(data, bounds)
            rows[missing] = self._lookup(keys[missing])
        return starts, rows

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        """Token counts of cached pieces."""
        return self._starts[rows + 1] - self._starts[rows]

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of every row, as many as ``encode`` gives."""
        data, bounds = text_buffer(column)
        starts, rows = self.pieces(data, bounds)
        counts = np.diff(np.concatenate([[0], np.cumsum(self.sizes(rows))])[np.searchsorted(starts, bounds)])
        for row, tokens in self.special_counts(data, bounds):
            counts[row] = tokens
        return counts

    def special_counts(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """The stretches of text between ``bounds`` that spell out a special token, and how many tokens each has."""
        raw = data.tobytes() if self.special else b""
        for special in map(str.encode, self.special):
            at = raw.find(special)
            while at >= 0:
                row = int(np.searchsorted(bounds, at, side="right")) - 1
                end = int(bounds[row + 1])
                yield row, len(self._whole(raw[bounds[row] : end].decode()))
                at = raw.find(special, max(end, at + 1))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows one after the other, and where each row's ids begin (one more entry than rows).

        A null is an empty text. A text that spells out a special token of the
        tokenizer is encoded whole, as the tokenizer is set up to read it.
        """
        data, bounds = text_buffer(column)
        starts, rows = self.pieces(data, bounds)
        sizes = self.sizes(rows)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._starts[rows] - ends[:-1], sizes) + np.arange(ends[-1])]
        at = ends[np.searchsorted(starts, bounds)]
        raw = data.tobytes() if self.special else b""
        if any(s.encode() in raw for s in self.special):
            parts = []
            for i, text in enumerate(column.to_pylist()):
                special = text is not None and any(s in text for s in self.special)
                parts.append(np.array(self._whole(text), dtype=np.int32) if special else ids[at[i] : at[i + 1]])
            ids, at = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, at


def tokenizer_json(path: str) -> str:
    """The tokenizer file's text; the path is read on the driver, and workers get the text."""
    with open(path, encoding="utf-8") as file:
        return file.read()
