"""Which tokens of one tokenizer stand for which tokens of another.

Two tokenizers cut the same bytes at different places. Where both end a token,
the text falls apart into groups that can be compared one by one. These shared
cuts are found by divide and conquer: look for one near the middle of a text,
searching the other tokenizer's ends by bisection, then go on in both halves.
What has no shared cut inside is a group. All texts of a batch are halved
together, so each step is a few operations on arrays.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import stored
from clickpulse.llm.encoding import tokenizer_json
from clickpulse.llm.lookup import join_by_key
from clickpulse.llm.words import slices, small_batches
from clickpulse.sources.tables import table_path

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

# Words that a worker keeps with their tokens; beyond that it starts afresh.
MAX_WORDS = 1_000_000

# Bits for a token's id; no vocabulary has over a million tokens.
ID_BITS = 20

# Text aligned at a time, unless a single text is longer.
SLICE_BYTES = 1 << 20

# A space after anything but white space, and before more text: both tokenizers end a token there.
_BEFORE_WORD = re.compile(r"(?<=\S) (?!\Z)")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A), given as JSON text, and a sentencepiece model (B), with the tokens of every word met."""

    _of_worker: dict[int, TokenizerPair] = {}

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        a_tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        b_tokens = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in token.lstrip("▁") for token in b_tokens):
            raise ValueError("pieces that go on after a space can't be aligned word by word")
        self.bytes = (
            [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in a_tokens],
            [bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(b_tokens)],
        )
        self.sizes = tuple(np.array([len(t) for t in tokens], dtype=np.int64) for tokens in self.bytes)
        self._clear()

    @classmethod
    def shared(cls, byte_level: str, pieces: bytes) -> TokenizerPair:
        """This worker's pair for two tokenizers, kept from task to task."""
        key = hash((byte_level, pieces))
        if key not in cls._of_worker:
            cls._of_worker[key] = cls(byte_level, pieces)
        return cls._of_worker[key]

    def _clear(self) -> None:
        self.words: dict[str, int] = {}
        self.whole = np.zeros(0, dtype=bool)
        self.ids = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
        self.starts = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with the space before it, and note whether both tokenizers give back its bytes."""
        encoded = (
            [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)],
            self.b.encode(words, num_threads=1),  # adds the space itself
        )
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        whole = np.ones(len(words), dtype=bool)
        for side, lists in enumerate(encoded):
            tokens = self.bytes[side]
            whole &= [b"".join([tokens[i] for i in ids]) == b" " + w.encode() for w, ids in zip(words, lists)]
            sizes = np.cumsum([len(ids) for ids in lists], dtype=np.int64)
            self.starts[side] = np.concatenate([self.starts[side], self.starts[side][-1] + sizes])
            self.ids[side] = np.concatenate([self.ids[side], np.fromiter(chain.from_iterable(lists), np.int64)])
        self.whole = np.concatenate([self.whole, whole])

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all texts, and where each text's ids begin (one more entry than texts).

        Texts that are null or empty, or whose bytes a tokenizer doesn't give back, have no ids.
        """
        split = [_BEFORE_WORD.split(t) if t else [] for t in texts]
        new = list(dict.fromkeys(w for words in split for w in words if w not in self.words))
        if len(self.words) + len(new) > MAX_WORDS:
            self._clear()
            new = list(dict.fromkeys(chain.from_iterable(split)))
        if new:
            self._learn(new)
        rows = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(words) for words in split])
        whole = np.ones(len(texts), dtype=bool)
        whole[text[~self.whole[rows]]] = False
        rows, text = rows[whole[text]], text[whole[text]]
        found = []
        for ids, starts in zip(self.ids, self.starts):
            sizes = starts[rows + 1] - starts[rows]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            found.append((
                ids[np.repeat(starts[rows] - ends[:-1], sizes) + np.arange(ends[-1])],
                ends[np.searchsorted(text, np.arange(len(texts) + 1))],
            ))
        return found


def _cut_near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For every run of tokens [low, high) of A the token, closest to the middle, that ends with a token of B; or -1."""
    found = np.full(len(low), -1)
    middle, open_, away = (low + high - 2) // 2, np.arange(len(low)), 0
    while len(open_):
        for place in (middle[open_] + away, middle[open_] - away):
            inside = (place >= low[open_]) & (place <= high[open_] - 2)  # the last token's end bounds the run
            end = a[np.where(inside, place, 0)]
            hit = inside & (b[np.searchsorted(b, end)] == end)
            found[open_[hit]] = place[hit]
        away += 1
        reach = np.maximum(middle - low, high - 2 - middle)
        open_ = open_[(found[open_] < 0) & (reach[open_] >= away)]
    return found


def group_ends(a: np.ndarray, b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The last token of A in every group, in order.

    ``a`` and ``b`` hold the byte where each token ends, and both end at every
    text's end. ``bounds`` holds where each text's tokens begin in ``a``.
    """
    low, high = bounds[:-1], bounds[1:]
    low, high = low[high > low], high[high > low]
    leaves = []
    while len(low):
        cut = np.where(high - low > 1, -1, -2)
        several = np.flatnonzero(cut == -1)
        cut[several] = _cut_near_middle(a, b, low[several], high[several])
        leaves.append(high[cut < 0] - 1)
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0] + 1
        low, high = np.concatenate([low, cut]), np.concatenate([cut, high])
    return np.sort(np.concatenate(leaves)) if leaves else np.zeros(0, np.int64)


@cache
def _marked_ids(bits: int) -> list[str]:
    """Every id followed by a comma, a bar and a semicolon, as far as places of so many bits reach."""
    return [f"{i}{mark}" for i in range((1 << bits) // 3 + 1) for mark in ",|;"]


@dataclass
class Alignment:
    """Aligned tokens of a batch of texts: ids of both tokenizers, where each text and each group begins in them, and the links.

    A link is a pair of tokens that share a byte, given as their places in ``a`` and ``b``.
    """

    a: np.ndarray
    b: np.ndarray
    a_texts: np.ndarray
    b_texts: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    links: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, pair: TokenizerPair, texts: list[str | None]) -> Alignment:
        (a, a_texts), (b, b_texts) = pair.encode(texts)
        a_ends, b_ends = np.cumsum(pair.sizes[0][a]), np.cumsum(pair.sizes[1][b])
        last = group_ends(a_ends, b_ends, a_texts)
        b_groups = np.concatenate([[0], np.searchsorted(b_ends, a_ends[last]) + 1])
        first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]) if len(a) else a_ends, side="right")
        sizes = np.searchsorted(b_ends, a_ends) - first + 1
        left = np.repeat(np.arange(len(a)), sizes)
        right = np.arange(len(left)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        return cls(a, b, a_texts, b_texts, np.concatenate([[0], last + 1]), b_groups, (left, right))

    def groups(self) -> pa.Array:
        """Per text its groups, each with the ids of both tokenizers."""

        def lists(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))

        both = pa.StructArray.from_arrays([lists(self.a, self.a_groups), lists(self.b, self.b_groups)], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(self.a_groups, self.a_texts), pa.int32()), both)

    def digests(self) -> list[str]:
        """Per text the SHA-256 of its groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        group_a = np.searchsorted(self.a_groups, np.arange(len(self.a)), side="right") - 1
        group_b = np.searchsorted(self.b_groups, np.arange(len(self.b)), side="right") - 1
        codes = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        a_last, b_last = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_last[self.a_groups[1:] - 1], b_last[self.b_groups[1:] - 1] = 1, 2
        codes[np.arange(len(self.a)) + self.b_groups[group_a]] = 3 * self.a + a_last
        codes[np.arange(len(self.b)) + self.a_groups[group_b + 1]] = 3 * self.b + b_last
        parts = list(map(_marked_ids(int(codes.max(initial=0)).bit_length()).__getitem__, codes.tolist()))
        bounds = (self.a_texts + self.b_texts).tolist()
        return [
            hashlib.sha256("".join(parts[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(bounds, bounds[1:])
        ]

    def pair_counts(self) -> pa.Array:
        """Per text the pairs of ids that its links join, as ``b << ID_BITS | a``, and how many ``times`` each is joined."""
        left, right = self.links
        text = np.searchsorted(self.a_texts, left, side="right") - 1
        keys, times = np.unique((text << ID_BITS | self.b[right]) << ID_BITS | self.a[left], return_counts=True)
        rows = pa.StructArray.from_arrays(
            [pa.array(keys & ((1 << 2 * ID_BITS) - 1)), pa.array(times, pa.int32())], ["pair", "times"]
        )
        starts = np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(self.a_texts)))
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), rows)


def _aligned(
    docs: DataFrame, byte_level: str, pieces: str, columns: Callable[[Alignment], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Rows of doc_id and the ``columns`` made from the alignment of a batch. Workers get the files' content from here."""
    small_batches(docs.sparkSession)
    with open(pieces, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast((tokenizer_json(byte_level), file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair.shared(*content.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            found = columns(Alignment.of(pair, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | found)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {doc_id}, {schema}")


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align a byte-level tokenizer (A) with a sentencepiece model (B) on every text.

    ``docs`` has ``doc_id`` and ``text``; ``byte_level`` and ``pieces`` are the
    paths of the tokenizers' files. Returns ``doc_id`` and ``groups``: in the
    order of the text, the token ids ``a`` and ``b`` that cover the same bytes,
    as few of each as possible. A text that is null or empty, or that either
    tokenizer doesn't give back byte by byte, has no groups. Every row is
    aligned by itself, so repeated rows stay.
    """
    return _aligned(
        docs, byte_level, pieces, lambda found: {"groups": found.groups()}, "groups array<struct<a:array<int>,b:array<int>>>"
    )


def _link_sums(aligned: DataFrame) -> DataFrame:
    """Per row of ``aligned``: ``count_sum`` of its links' counts in all texts, and its ``n_best`` links."""
    links = aligned.select("row", F.inline("links"))
    per_b = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    counts = stored(counts.withColumn("best", F.col("count") == F.max("count").over(per_b)), "token-pairs")
    found = join_by_key(links, counts, ["pair"], "count")
    return found.groupBy("row").agg(
        F.sum(F.col("times") * F.col("count")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best")
    )


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual those matches are in all documents.

    ``tokenizers`` is the folder of both files; by default TOKENIZER_DIR names it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]

    def columns(found: Alignment) -> dict[str, pa.Array]:
        groups = np.searchsorted(found.a_groups, found.a_texts)
        links = np.searchsorted(found.links[0], found.a_texts)
        sizes = {"n_a": found.a_texts, "n_b": found.b_texts, "n_groups": groups, "n_links": links}
        return {name: pa.array(np.diff(at)) for name, at in sizes.items()} | {
            "groups_sha256": pa.array(found.digests(), pa.string()),
            "links": found.pair_counts(),
        }

    aligned = _aligned(
        spark.read.parquet(table_path(data_dir, "documents")),
        os.path.join(folder, BYTE_LEVEL),
        os.path.join(folder, PIECES),
        columns,
        "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<pair:long,times:int>>",
    )
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "token-links")
    return aligned.join(_link_sums(aligned), "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
