"""Token counts of documents that are edited, without counting whole texts again.

A document keeps a segment tree over stretches of its text. Each node holds
the characters and tokens below it, so an edit finds its stretches by descent,
only their text is encoded again, and the sums above them are set right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickpulse.llm.encoding import PieceEncoder, tokenizer_json
from clickpulse.llm.words import WHITE_SPACE, slices, small_batches, text_buffer

LEAF_BYTES = 512

_TREE = "struct<chars: array<int>, tokens: array<int>>"


class SegmentTree:
    """Characters and tokens of stretches of a text, in two heaps of sums: node i has the children 2i and 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.width = len(chars) // 2

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> SegmentTree:
        """The tree over the given leaves."""
        width = 1 << max(0, len(chars) - 1).bit_length()
        tree = cls([0] * width + chars + [0] * (width - len(chars)), [0] * width + tokens + [0] * (width - len(chars)))
        for node in range(width - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        """Change a leaf and the sums above it."""
        node = self.width + leaf
        self.chars[node], self.tokens[node] = chars, tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def leaf_at(self, char: int) -> int:
        """The leaf that holds a character; the last one with text, if the text ends before."""
        char = min(char, self.chars[1] - 1)
        node = 1
        while node < self.width:
            node *= 2
            if char >= self.chars[node]:
                char -= self.chars[node]
                node += 1
        return node - self.width

    def first_char(self, leaf: int) -> int:
        """The characters before a leaf."""
        node, before = self.width + leaf, 0
        while node > 1:
            if node % 2:
                before += self.chars[node - 1]
            node //= 2
        return before


def _stretches(encoder: PieceEncoder, column: pa.Array) -> Iterator[SegmentTree]:
    """The tree of every text: leaves of some LEAF_BYTES that begin at a word after white space."""
    data, bounds = text_buffer(column)
    starts, rows = encoder.pieces(data, bounds)
    tokens = np.concatenate([[0], np.cumsum(encoder.sizes(rows))])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    after_space = starts[WHITE_SPACE[data[starts - 1]] & (starts > 0)] if len(starts) else starts
    block = np.arange(0, len(data), LEAF_BYTES)
    places = np.searchsorted(after_space, block)
    firsts = np.unique(after_space[places[places < len(after_space)]])
    edges = np.union1d(firsts, bounds)
    at = np.searchsorted(edges, bounds)
    leaf_chars = np.diff(chars[edges]).tolist()
    leaf_tokens = np.diff(tokens[np.searchsorted(starts, edges)]).tolist()
    for leaf, count in encoder.special_counts(data, edges):
        leaf_tokens[leaf] = count
    for low, high in zip(at[:-1].tolist(), at[1:].tolist()):
        yield SegmentTree.over(leaf_chars[low:high] or [0], leaf_tokens[low:high] or [0])


def with_token_tree(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_tree`` to rows with a ``text``: the segment tree whose first node counts all of its tokens.

    A null text has the tree of an empty one. A column of that name is replaced.
    """
    small_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c != "token_tree"]
    schema = StructType([*docs.select(*kept).schema.fields, *StructType.fromDDL(f"token_tree {_TREE}").fields])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(shared.value)
        for batch in slices(batches, "text"):
            trees = list(_stretches(encoder, batch.column("text")))
            yield pa.record_batch([*batch.columns, _tree_column(trees)], schema.names)

    return docs.select(*kept).mapInArrow(build, schema)


def _tree_column(trees: list[SegmentTree]) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array([t.chars for t in trees], pa.list_(pa.int32())), pa.array([t.tokens for t in trees], pa.list_(pa.int32()))],
        ["chars", "tokens"],
    )


def apply_edits(text: str, tree: SegmentTree, edits: list[tuple[int, int, str]]) -> tuple[str, set[int]]:
    """Edit a text and its tree; returns the text and the leaves whose tokens must be counted again.

    Edits replace ``text[start:end]`` and are applied from the last to the
    first, so their places are those of the text before any edit; places
    outside the text are moved to its ends. Where edits overlap, the one that
    starts first replaces what the others have left. The stretches that an edit touches
    become one leaf. An edit that reaches the end of a stretch also takes the
    next one, whose first word it may join.
    """
    changed: set[int] = set()
    for start, end, new in sorted(edits, reverse=True):
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        low, high = tree.leaf_at(start), tree.leaf_at(end)
        chars = sum(tree.chars[tree.width + low : tree.width + high + 1]) - (end - start) + len(new)
        for leaf in range(low + 1, high + 1):
            if tree.chars[tree.width + leaf]:
                tree.set(leaf, 0, 0)
        tree.set(low, chars, 0)
        changed = {leaf for leaf in changed if not low < leaf <= high} | {low}
        text = text[:start] + new + text[end:]
    return text, changed


def recount_edited(docs: DataFrame, tokenizer_path: str, keep: list[str] | None = None) -> DataFrame:
    """Apply the ``edits`` of rows with ``text`` and ``token_tree``, and bring the tree up to date.

    ``edits`` is an array of structs (start, end, text) in characters; null
    stands for none, and a null text in an edit for an empty one. Returns all
    columns of ``docs``, or those in ``keep``, with the edited text and its
    tree, and ``recounted_chars``: the characters that were encoded again. A
    null text without edits stays null.
    """
    kept = [c for c in keep or docs.columns if c != "recounted_chars"]
    schema = StructType([*docs.select(*kept).schema.fields, *StructType.fromDDL("recounted_chars long").fields])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(shared.value)
        for batch in slices(batches, "text"):
            texts, edits = batch.column("text").to_pylist(), batch.column("edits").to_pylist()
            trees = [SegmentTree(t["chars"], t["tokens"]) for t in batch.column("token_tree").to_pylist()]
            places, parts, again = [], [], np.zeros(len(texts), dtype=np.int64)
            for row, changes in enumerate(edits):
                if not changes:
                    continue
                changes = [(e["start"], e["end"], e["text"] or "") for e in changes]
                texts[row], leaves = apply_edits(texts[row] or "", trees[row], changes)
                for leaf in leaves:
                    first, size = trees[row].first_char(leaf), trees[row].chars[trees[row].width + leaf]
                    places.append((row, leaf, size))
                    parts.append(texts[row][first : first + size])
                    again[row] += size
            for (row, leaf, size), tokens in zip(places, encoder.count(pa.array(parts, pa.string())).tolist()):
                trees[row].set(leaf, size, tokens)
            new = {"text": lambda: pa.array(texts, pa.string()), "token_tree": lambda: _tree_column(trees)}
            columns = [new[c]() if c in new else batch.column(c) for c in kept]
            yield pa.record_batch([*columns, pa.array(again)], schema.names)

    return docs.mapInArrow(recount, schema)
