"""SimHash fingerprints of texts, and all fingerprints that differ in few bits.

Every distinct word of a text votes on each bit of its fingerprint with its own
hash, the more heavily the more often it occurs. Texts that share most words
get fingerprints that differ in few bits.

To find those, fingerprints are cut into blocks of bits. If two differ in no
more than ``RADIUS`` bits, at least two blocks are equal. So one table is made
for every block but the last, with an entry for each of its values. A task
orders an entry by each later block, and compares only fingerprints that are
equal in that one too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components, stored
from clickpulse.llm.lookup import join_by_key
from clickpulse.llm.words import WHITE_SPACE, hashed_words, mix, slices, small_batches

BITS = 128
RADIUS = 8

# Five blocks in each 64-bit half, as (half, first bit, bits). RADIUS + 2 blocks leave two without a difference.
BLOCKS = [(half, 13 * i, 13 if i < 4 else 12) for half in (0, 1) for i in range(5)]

# Fingerprints of one table entry that a task compares at a time; more are split into parts, and parts meet in pairs.
PART = 1 << 17

SAMPLE = 64

_BLOCK_BITS = 13

# Distinct words whose votes are counted at a time.
VOTERS = 1 << 12

_WORD_BITS = 52


def _fingerprints(column: pa.Array) -> np.ndarray:
    """Two 64-bit halves for every text."""
    words, bounds = hashed_words(column, WHITE_SPACE)
    text = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(bounds))
    keys, times = np.unique(text << np.uint64(_WORD_BITS) | words >> np.uint64(64 - _WORD_BITS), return_counts=True)
    weights = np.floor(np.log2(times)).astype(np.float32) + 1
    starts = np.searchsorted(keys >> np.uint64(_WORD_BITS), np.arange(len(column) + 1, dtype=np.uint64))
    words = keys & np.uint64((1 << _WORD_BITS) - 1)
    votes = np.zeros((len(column), BITS))
    for at in range(0, len(words), VOTERS):
        part, weight = words[at : at + VOTERS], weights[at : at + VOTERS]
        halves = np.column_stack([mix(part * np.uint64(2) + np.uint64(half)) for half in (0, 1)])
        bits = np.unpackbits(halves.view(np.uint8), axis=1).astype(np.float32) - np.float32(0.5)
        first, last = np.searchsorted(starts, [at, at + len(part) - 1], side="right") - 1
        for i in range(first, last + 1):
            own = slice(max(starts[i] - at, 0), starts[i + 1] - at)
            votes[i] += weight[own] @ bits[own]
    return np.packbits(votes > 0, axis=1).view(np.uint64)


def with_fingerprints(docs: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, and a fingerprint of each text column, under the names given in ``texts``.

    A fingerprint is an array of two 64-bit integers. Words are separated by
    white space, and A-Z count as a-z. Equal texts have equal fingerprints; a
    text that is null or has no words has no votes, so all bits are 0.
    """
    small_batches(docs.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in keep}
            for text, name in texts.items():
                parts = [_fingerprints(part.column(text)) for part in slices(iter([batch]), text)]
                halves = np.concatenate([np.zeros((0, 2), np.uint64), *parts]).view(np.int64)
                columns[name] = pa.ListArray.from_arrays(np.arange(len(halves) + 1, dtype=np.int32) * 2, halves.ravel())
            yield pa.RecordBatch.from_pydict(columns)

    kept = docs.select(*keep).schema
    schema = [f"`{field.name}` {field.dataType.simpleString()}" for field in kept] + [f"`{n}` array<long>" for n in texts.values()]
    return docs.select(*keep, *[t for t in texts if t not in keep]).mapInArrow(add, ", ".join(schema))


def fingerprint_text(fingerprint: str) -> Column:
    """A fingerprint column as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(F.get(fingerprint, F.lit(half))), 16, "0") for half in (0, 1)]))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprint columns: 1 for equal ones, about a half for unrelated texts."""
    other = [F.bit_count(F.get(a, F.lit(half)).bitwiseXOR(F.get(b, F.lit(half)))) for half in (0, 1)]
    return 1 - (other[0] + other[1]) / BITS


def _near(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x ^ y).sum(axis=-1) <= RADIUS


def _joined(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Near pairs of rows that connect all fingerprints which a chain of near pairs connects, but no more of them than needed."""
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            row = reached.pop()
            near = _near(prints[left], prints[row])
            yield from ((row, other) for other in left[near])
            reached.extend(left[near])
            left = left[~near]


def _whole_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows (entry, node, two halves) of ordered batches, cut only between entries."""
    held = np.zeros((0, 4), dtype=np.int64)
    for batch in batches:
        rows = np.concatenate([held, np.column_stack([column.to_numpy() for column in batch.columns])])
        last = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) else 0
        yield rows[:last]
        held = rows[last:]
    yield held


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near fingerprints (a, b) of each entry, by every later block that they share."""
    for rows in _whole_entries(batches):
        tables = rows[:, 0] >> (32 + _BLOCK_BITS)
        entries = np.cumsum(np.diff(rows[:, 0], prepend=rows[:1, 0]) != 0).astype(np.uint64)
        found = [np.zeros((0, 2), dtype=np.int64)]
        for later, (half, first, bits) in enumerate(BLOCKS):
            own = tables < later
            prints = np.ascontiguousarray(rows[own, 2:]).view(np.uint64)
            shared = entries[own] << np.uint64(_BLOCK_BITS) | prints[:, half] >> np.uint64(first) & np.uint64((1 << bits) - 1)
            order = np.argsort(shared)
            shared, nodes, prints = shared[order], rows[own, 1][order], prints[order]
            starts = np.flatnonzero(np.concatenate([[True], shared[1:] != shared[:-1]])[: len(shared)])
            sizes = np.diff(starts, append=len(shared))
            pairs = starts[sizes == 2]
            pairs = pairs[_near(prints[pairs], prints[pairs + 1])]
            found.append(np.column_stack([nodes[pairs], nodes[pairs + 1]]))
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                joined = np.array(list(_joined(prints[start : start + size])), dtype=np.int64).reshape(-1, 2)
                found.append(nodes[start + joined])
        a, b = np.concatenate(found).T
        yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all rows whose fingerprints differ in at most ``RADIUS`` bits, directly or through others.

    ``prints`` has a ``node``, which is a unique 64-bit integer, and a
    ``fingerprint``; both are not null. Every near pair is either a link or
    connected by links between near pairs. A table entry with many
    fingerprints is split into parts, and a task compares two of them. One in
    ``SAMPLE`` fingerprints shows which entries are large, which decides on
    the memory of a task, not on the result.
    """

    def block(half: int, first: int, bits: int) -> Column:
        return F.shiftrightunsigned(F.get("fingerprint", F.lit(half)), first).bitwiseAND((1 << bits) - 1)

    entries = F.array(*[F.lit(table << _BLOCK_BITS) + block(*b) for table, b in enumerate(BLOCKS[:-1])])
    halves = [F.get("fingerprint", F.lit(half)).alias(name) for half, name in enumerate(("high", "low"))]
    rows = prints.select("node", *halves, F.explode(entries).alias("entry"))
    sampled = rows.where(F.pmod(F.xxhash64("node"), F.lit(SAMPLE)) == 0).groupBy("entry").count()
    large = sampled.select("entry", F.ceil(F.col("count") * SAMPLE / PART).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("node", F.lit(1)), "parts")
    pair = F.shiftleft(F.least("part", "other"), 16) + F.greatest("part", "other")
    met = (
        rows.join(F.broadcast(large), "entry", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select((F.shiftleft("entry", 32) + pair).alias("entry"), "node", "high", "low")
    )
    return met.repartition("entry").sortWithinPartitions("entry").mapInArrow(_links, "a long, b long").distinct()


def near_duplicate_classes(prints: DataFrame) -> DataFrame:
    """Add ``component_id`` to stored rows (doc_id, fingerprint, ...): the smallest doc_id that near fingerprints lead to.

    Rows with equal fingerprints are one class from the start, so copies are
    never compared. A class without any doc_id has a null component_id.
    """
    distinct = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")), "fingerprints"
    )
    links = near_fingerprints(distinct.where("node is not null"))
    classes = distinct.join(connected_components(links), "node", "left")
    classes = stored(classes.select("fingerprint", "copies", F.coalesce("component", "node").alias("component_id")), "classes")
    return join_by_key(prints, classes, ["fingerprint"], "copies").drop("copies")
