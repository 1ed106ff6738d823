"""Words of whole Arrow text columns as numpy spans and 64-bit hashes.

Texts stay in the column's UTF-8 buffer: classes of bytes mark where words
begin and end, and one cumulative sum gives the hash of every word, so no
Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000

# Bytes hashed at a time; a longer single word is still hashed whole.
BLOCK_BYTES = 1 << 20

# Words of so many bytes are hashed one by one: sums modulo 2**64 are equal for some pairs of long words.
LONG_WORD = 512

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z to a-z, other bytes as they are

#: Bytes between words when only ASCII white space separates them.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes between words when every ASCII byte but letters and digits separates them.
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[48:58] = NOT_ALPHANUMERIC[65:91] = NOT_ALPHANUMERIC[97:123] = NOT_ALPHANUMERIC[128:] = False

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20250201).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD]


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, so that a batch of long texts fits a Python worker."""
    if int(spark.conf.get(BATCH_KEY)) > BATCH_ROWS:
        spark.conf.set(BATCH_KEY, str(BATCH_ROWS))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(n - 1, base, dtype=np.uint64))]) if n else np.zeros(0, np.uint64)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown when a longer block comes."""

    up = _powers(_BASE, BLOCK_BYTES)
    down = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up, cls.down
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(
    data: np.ndarray, bounds: np.ndarray, separators: np.ndarray, cuts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses a row's bound, nor a place in ``cuts`` inside words."""
    inside = np.concatenate([[False], ~separators[data], [False]])
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    joints = bounds[inside[bounds] & inside[bounds + 1]]  # two rows meet inside word bytes
    opens[joints] = closes[joints] = True
    if cuts is not None:
        opens[cuts] = closes[cuts] = True
    return np.flatnonzero(opens), np.flatnonzero(closes)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span, with A-Z read as a-z. Spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        part = data[low : ends[to - 1]]
        up, down = _PowerTable.of(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    out = mix(out)
    for i in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
        folded = _FOLD[data[starts[i] : ends[i]]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(folded, digest_size=8).digest(), "little")
    return out


def hashed_words(column: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each row's words begin (one more entry than rows)."""
    data, bounds = text_buffer(column)
    starts, ends = word_spans(data, bounds, separators)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        _, bounds = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
