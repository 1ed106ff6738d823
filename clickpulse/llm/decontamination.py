"""Find and remove passages of benchmark items in training documents.

The items' words form a generalised suffix automaton. The words of a document
stream through it, and at each word the automaton knows the longest passage
ending there that some item contains. Where that length reaches the window,
the passage is a hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.llm.components import stored
from clickpulse.llm.words import NOT_ALPHANUMERIC, slices, small_batches, span_hashes, text_buffer, word_spans
from clickpulse.sources.tables import table_path

WINDOW = 10

# Characters of benchmark text in one automaton. A larger benchmark is taken in several, one after the other, and the passages found are stored in between.
AUTOMATON_CHARS = 2_000_000

_FILTER_BITS = 20


class PassageAutomaton:
    """Generalised suffix automaton over item words (64-bit hashes), with the items of every window.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((len(w) for _, w in items), default=window)
        self.shortest = min(self.shortest, window)
        #: Items by the state of a full window, and (length, item) by the state of a shorter item.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, set[tuple[int, str]]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.windows.setdefault(self._window_state(state), set()).add(name)
            if len(words) < window:
                self.short.setdefault(state, set()).add((len(words), name))
        words = np.array(sorted({w for _, ws in items for w in ws}), dtype=np.uint64)
        self.known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.known[words >> np.uint64(64 - _FILTER_BITS)] = True

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:  # another item has this passage already
            to = self.next[last][word]
            return to if self.length[to] == self.length[last] + 1 else self._split(last, word, to)
        new = self._state({}, -1, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            to = self.next[at][word]
            self.link[new] = to if self.length[to] == self.length[at] + 1 else self._split(at, word, to)
        return new

    def _split(self, at: int, word: int, to: int) -> int:
        """Give the passages of state ``to`` that are one word longer than those of ``at`` a state of their own."""
        copy = self._state(dict(self.next[to]), self.link[to], self.length[at] + 1)
        self.link[to] = copy
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _window_state(self, state: int) -> int:
        """The state that holds the last ``window`` words of a passage of ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, Iterable[str]]]:
        """(first word, word after the last, items) of every window in a row of words."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            if matched >= self.window:
                yield i + 1 - self.window, i + 1, self.windows[self._window_state(state)]
            if self.short:
                at = state
                while at > 0:
                    for length, name in self.short.get(at, ()):
                        if length <= matched:
                            yield i + 1 - length, i + 1, (name,)
                    at = self.link[at]

    def runs(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, first word, word after the last) of the stretches that can hold a window: all their words occur in items."""
        known = np.concatenate([[False], self.known[words >> np.uint64(64 - _FILTER_BITS)], [False]])
        turns = np.flatnonzero(known[1:] != known[:-1])
        first, last = turns[::2], turns[1::2]
        long = last - first >= self.shortest
        for low, high in zip(first[long].tolist(), last[long].tolist()):
            row = int(np.searchsorted(rows, low, side="right")) - 1
            while low < high:
                end = min(high, int(rows[row + 1]))
                if end - low >= self.shortest:
                    yield row, low, end
                low, row = end, row + 1


def benchmark_automaton(benchmark: DataFrame, window: int, part: int = 0, parts: int = 1) -> PassageAutomaton:
    """The automaton of one of ``parts`` parts of the benchmark's different items."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.col("text").cast("string"))
    rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).distinct().collect()
    data, bounds = text_buffer(pa.array([r.text for r in rows], pa.string()))
    starts, ends = word_spans(data, bounds, NOT_ALPHANUMERIC)
    words, at = span_hashes(data, starts, ends), np.searchsorted(starts, bounds)
    return PassageAutomaton(((r.name, words[at[i] : at[i + 1]].tolist()) for i, r in enumerate(rows)), window)


def _merged(spans: list[tuple[int, ...]]) -> list[list[int]]:
    """Spans (first word, word after the last, first byte, byte after the last) with those that touch joined."""
    out: list[list[int]] = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1]:
            if span[1] > out[-1][1]:
                out[-1][1], out[-1][3] = span[1], span[3]
        else:
            out.append(list(span))
    return out


_OVERLAP = "n_words long, spans array<struct<first: long, end: long, first_byte: long, end_byte: long>>, items array<string>"
_SPAN = ("first", "end", "first_byte", "end_byte")
_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN]))

# Numbers the documents while a large benchmark is searched for.
_ROW = "_overlap_row"


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Mark the passages that documents share with benchmark items.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, compared without regard to the case of A-Z. ``docs`` needs a
    ``text``; ``benchmark`` needs ``item_id`` and ``text``. Every row of
    ``docs`` comes back with all its columns and

    * ``n_words``: its words,
    * ``spans``: word and UTF-8 byte ranges of the longest passages all of
      whose words lie in windows of items, in order, and
    * ``items``: the sorted ids of those items, each once.

    Columns of ``docs`` with these names are replaced. A null or empty text
    has no words; an item without words has no window. A null item_id reads as
    empty text.
    """
    small_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    parts = -(-(benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // chars)
    if parts <= 1:
        return _marked(docs.select(*kept), benchmark_automaton(benchmark, window))[0]
    numbered = stored(docs.select(*kept, F.monotonically_increasing_id().alias(_ROW)), "numbered")
    found = None
    for part in range(parts):
        marked, shared = _marked(numbered.select(_ROW, "text"), benchmark_automaton(benchmark, window, part, parts))
        passages = stored(marked.where("size(spans) > 0").select(_ROW, "spans", "items"), "passages")
        shared.destroy()  # before the next automaton is built
        found = passages if found is None else found.union(passages)
    together = found.groupBy(_ROW).agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    together = together.mapInArrow(_join_passages, together.schema).withColumnsRenamed({"spans": "_spans", "items": "_items"})
    counted, _ = _marked(numbered, PassageAutomaton([], window))
    return counted.join(together, _ROW, "left").select(
        *kept, "n_words", F.coalesce("_spans", "spans").alias("spans"), F.coalesce("_items", "items").alias("items")
    )


def _marked(docs: DataFrame, automaton: PassageAutomaton) -> tuple[DataFrame, Broadcast]:
    """``docs`` with the passages of one automaton, and the automaton as the workers share it."""
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(_OVERLAP).fields])
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    return docs.mapInArrow(_marker(shared), schema), shared


def _join_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans and items that several automata found in the same text."""
    for batch in batches:
        spans, items = batch.column("spans"), batch.column("items")
        joined = [[dict(zip(_SPAN, s)) for s in _merged([tuple(s[k] for k in _SPAN) for s in row])] for row in spans.to_pylist()]
        names = [sorted(set(row)) for row in items.to_pylist()]
        yield pa.record_batch([batch.column(_ROW), pa.array(joined, spans.type), pa.array(names, items.type)], [_ROW, "spans", "items"])


def _marker(shared):
    """A function over record batches that adds an automaton's passages."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in slices(batches, "text"):
            data, bounds = text_buffer(batch.column("text"))
            starts, ends = word_spans(data, bounds, NOT_ALPHANUMERIC)
            words, rows = span_hashes(data, starts, ends), np.searchsorted(starts, bounds)
            found: dict[int, tuple[list, set]] = {}
            for row, low, high in automaton.runs(words, rows):
                for first, end, names in automaton.hits(words[low:high].tolist()):
                    spans, items = found.setdefault(row, ([], set()))
                    first, end = first + low, end + low
                    if not spans or end > spans[-1][1] or first < spans[-1][0]:
                        place = int(starts[first] - bounds[row]), int(ends[end - 1] - bounds[row])
                        spans.append((first - int(rows[row]) , end - int(rows[row]), *place))
                    items.update(names)
            all_spans: list[list] = [[] for _ in range(batch.num_rows)]
            all_items: list[list] = [[] for _ in range(batch.num_rows)]
            for row, (new, names) in found.items():
                all_spans[row] = [dict(zip(_SPAN, s)) for s in _merged(new)]
                all_items[row] = sorted(names)
            columns = [pa.array(np.diff(rows)), pa.array(all_spans, _SPANS), pa.array(all_items, pa.list_(pa.string()))]
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, "n_words", "spans", "items"])

    return mark


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = 0.5
) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that mostly consist of them.

    A document goes if more than ``max_coverage`` of its words lie in such
    passages. Other documents stay with all columns of ``docs``; a text without
    a passage is unchanged, null and empty ones included.
    """
    own = {c: f"_docs_{c}" for c in ("n_words", "spans", "items") if c in docs.columns}
    marked = benchmark_overlap(docs.withColumnsRenamed(own), benchmark, window)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    # The text between passages: from the end of each one (or the start) to the start of the next (or the end).
    raw = F.encode("text", "UTF-8")
    edges = F.concat(F.expr("array(0L)"), F.flatten(F.transform("spans", lambda s: F.array(s["first_byte"], s["end_byte"]))), F.array(F.octet_length("text").cast("long")))
    rest = F.expr("sequence(0, 2 * size(spans), 2)")
    marked = marked.where(covered <= max_coverage * F.col("n_words")).withColumn("_edges", edges)
    pieces = F.transform(
        rest,
        lambda i: F.decode(raw.substr((F.get("_edges", i) + 1).cast("int"), (F.get("_edges", i + 1) - F.get("_edges", i)).cast("int")), "UTF-8"),
    )
    cut = F.when(F.size("spans") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return marked.select(*[cut.alias(c) if c == "text" else F.col(own.get(c, c)).alias(c) for c in docs.columns])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    marked = benchmark_overlap(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return marked.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
