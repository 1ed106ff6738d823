"""Document quality from a linear-chain conditional random field over lines.

The model labels every line good or bad from what the line and its neighbours
look like, and from the labels around it. A document's quality follows from
the share of its text that lies in good lines, each weighted by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.llm.words import WHITE_SPACE, slices, small_batches, span_hashes, text_buffer, word_spans
from clickpulse.sources.tables import table_path

# Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 6000

GOOD_FROM = 0.7

_UPPER, _LOWER, _DIGIT, _STOP, _MARK, _BEYOND, _SPACE = range(7)
_KIND = np.full(256, _MARK, dtype=np.uint8)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = _UPPER, _LOWER, _DIGIT, _BEYOND
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = _STOP
_KIND[WHITE_SPACE] = _SPACE

OWN_FEATURES = 9


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, lengths in bytes, and each text's first line (one more than texts).

    Every text has a line, be it empty. A line's own features are shares of
    upper case, digits, usual punctuation, other marks and characters beyond
    ASCII, the mean word length, the share of word pairs that the text had
    before, and its logarithmic length in bytes and in words.
    """
    data, bounds = text_buffer(texts)
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.sort(np.concatenate([bounds[:-1], breaks]), kind="stable")
    # A break that ends a text opens one more, empty line of that text.
    at = np.arange(len(bounds) - 1) + np.searchsorted(breaks, bounds[:-1], side="right")
    ends = np.append(edges[1:], len(data))
    size = np.maximum(ends - edges, 0)
    kinds = _KIND[data]
    columns = []
    for kind in (_UPPER, _DIGIT, _STOP, _MARK, _BEYOND):
        sums = np.concatenate([[0], np.cumsum(kinds == kind)])
        columns.append((sums[ends] - sums[edges]) / np.maximum(size, 1))
    starts, stops = word_spans(data, bounds, WHITE_SPACE)
    words = span_hashes(data, starts, stops)
    text = np.searchsorted(bounds, starts, side="right").astype(np.uint64)
    pairs = words[:-1] * np.uint64(3) + words[1:] + text[1:] * np.uint64(0x9E3779B97F4A7C15)
    again = np.ones(len(words), dtype=np.int64)
    if len(words):
        again[0] = 0
        again[1:][np.unique(pairs, return_index=True)[1]] = 0
    first, last = np.searchsorted(starts, edges), np.searchsorted(starts, ends)
    count = last - first
    sums = np.concatenate([[0], np.cumsum(again)])
    columns += [
        np.minimum(size / np.maximum(count, 1), 30) / 10,
        (sums[last] - sums[first]) / np.maximum(count, 1),
        np.log1p(size) / 5,
        np.log1p(count) / 5,
    ]
    own = np.stack(columns, axis=1)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    at = np.append(at, len(edges))
    before[at[:-1]] = own[at[:-1]]  # the first and last line are their own neighbours
    after[at[1:] - 1] = own[at[1:] - 1]
    return np.concatenate([own, np.minimum(own, 0.2) ** 0.5, before, after], axis=1), size, at


def chain_marginals(odds: np.ndarray, at: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over the lines of many texts at once.

    ``odds`` are the lines' log odds of being good, ``steps`` the log weights
    of (label, next label). Returns each line's probability of being good and
    the expected number of each step.
    """
    own = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    own = np.stack([1 - own, own], axis=1)
    sizes = np.diff(at)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = at[:-1][order], sizes[order]
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes.max(initial=0)))]
    step = np.exp(steps)
    ahead, back = np.zeros_like(own), np.ones_like(own)
    for t, n in enumerate(active):
        here = first[:n] + t
        weight = own[here] * (ahead[here - 1] @ step if t else 0.5)
        ahead[here] = weight / weight.sum(axis=1, keepdims=True)
    taken = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        here = first[: active[t]] + t
        coming = own[here] * back[here]
        joint = ahead[here - 1][:, :, None] * step * coming[:, None, :]
        taken += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        weight = coming @ step.T
        back[here - 1] = weight / weight.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), taken


@dataclass
class LineModel:
    """Weights of line features and of label steps, and how a document's share of good text becomes a score."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    slope: float = 0.0
    level: float = 0.0
    #: False if the labels held no two classes to tell apart; every score is then one half and says nothing.
    fitted: bool = False

    def good_share(self, features: np.ndarray, size: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities of being good."""
        scaled = (features - self.mean) / self.spread
        good, _ = chain_marginals(scaled @ self.weights[1:] + self.weights[0], at, self.steps)
        weight = size + 1.0
        return np.add.reduceat(good * weight, at[:-1]) / np.add.reduceat(weight, at[:-1])

    def scores(self, features: np.ndarray, size: np.ndarray, at: np.ndarray) -> np.ndarray:
        share = self.good_share(features, size, at)
        return 1 / (1 + np.exp(-np.clip(self.slope * share + self.level, -50, 50)))


def _ascend(gradient, start: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Adam steps up a gradient."""
    value, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, rounds + 1):
        g = gradient(value)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        value += rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-9)
    return value


def fit_line_model(features: np.ndarray, size: np.ndarray, at: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit the field to documents that are labelled as a whole.

    All lines of a document carry its label. The features of a line tell how
    much that says about the line itself.
    """
    width = features.shape[1]
    model = LineModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    if not len(good) or good.min() == good.max():
        return model  # nothing to tell apart: every score is one half
    model.mean, model.spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    scaled = np.concatenate([np.ones((len(features), 1)), (features - model.mean) / model.spread], axis=1)
    labels = np.repeat(good, np.diff(at)).astype(float)
    inner = np.ones(len(labels), dtype=bool)
    inner[at[:-1]] = False
    follows = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[follows - 1].astype(int), labels[follows].astype(int)), 1)

    def gradient(value: np.ndarray) -> np.ndarray:
        likely, taken = chain_marginals(scaled @ value[4:], at, value[:4].reshape(2, 2))
        up = np.concatenate([(seen - taken).reshape(-1), (labels - likely) @ scaled])
        return up / len(labels) - 1e-3 * value

    value = _ascend(gradient, np.zeros(width + 5), 150, 0.1)
    model.steps, model.weights = value[:4].reshape(2, 2), value[4:]
    share = model.good_share(features, size, at)
    inputs = np.stack([share, np.ones_like(share)], axis=1)
    fitted = _ascend(lambda v: (good - 1 / (1 + np.exp(-np.clip(inputs @ v, -50, 50)))) @ inputs / len(good), np.array([4.0, -2.0]), 1500, 0.1)
    model.slope, model.level, model.fitted = max(float(fitted[0]), 0.0), float(fitted[1]), True
    return model


def train_line_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the model on at most ``most`` documents with a ``quality`` of 0 or 1, drawn by a hash of their doc_id.

    Either class has up to half of the places, and those that the other leaves
    free, so a rare class is there too. The scores still follow the classes'
    shares among all labelled documents.
    """
    small_batches(docs.sparkSession)
    usable = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("long").alias("quality"))
    usable = usable.join(docs.select("doc_id"), "doc_id", "left_semi")
    there = {0: 0, 1: 0} | {r.quality: r.n for r in usable.groupBy("quality").agg(F.count("doc_id").alias("n")).collect()}
    taken = {c: min(there[c], max(most // 2, most - there[1 - c])) for c in there}
    bad, good = (usable.where(F.col("quality") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(taken[c]) for c in (0, 1))
    chosen = bad.union(good)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features, size, at = line_features(batch.column("text"))
            parts = [features[low:high].astype(np.float32).tobytes() for low, high in zip(at, at[1:])]
            sizes = [size[low:high].tobytes() for low, high in zip(at, at[1:])]
            yield pa.record_batch(
                [batch.column("quality"), batch.column("doc_id"), pa.array(parts, pa.binary()), pa.array(sizes, pa.binary())],
                ["quality", "doc_id", "features", "sizes"],
            )

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("long"))
    rows = found.mapInArrow(describe, "quality long, doc_id long, features binary, sizes binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.features))
    width = line_features(pa.array([""]))[0].shape[1]
    features = np.frombuffer(b"".join(r.features for r in rows), dtype=np.float32).reshape(-1, width).astype(float)
    size = np.frombuffer(b"".join(r.sizes for r in rows), dtype=np.int64)
    at = np.concatenate([[0], np.cumsum([len(r.sizes) // 8 for r in rows], dtype=np.int64)])
    model = fit_line_model(features, size, at, np.array([r.quality for r in rows]))
    if model.fitted:
        model.level += float(np.log(there[1] / taken[1]) - np.log(there[0] / taken[0]))
    return model


def score_quality(docs: DataFrame, model: LineModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row with a ``text``; higher scores mean better text.

    Only the text counts. A null text is scored as an empty one. Returns all
    columns of ``docs``, or those in ``keep``; a column named score is replaced.
    """
    small_batches(docs.sparkSession)
    kept = [c for c in keep or docs.columns if c != "score"]
    schema = StructType([*docs.select(*kept).schema.fields, *StructType.fromDDL("score double").fields])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = shared.value.scores(*line_features(batch.column("text")))
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(scores)], schema.names)

    return docs.mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all ids that no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of the ids.

    If these labels don't hold both classes, they speak against no document, and all scores are 1.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    model = train_line_model(docs, labels)
    scored = score_quality(docs, model, ["doc_id"])
    if not model.fitted:
        scored = scored.withColumn("score", F.lit(1.0))
    good = F.col("score") >= GOOD_FROM
    return scored.select("doc_id", held_out().alias("held_out"), "score", good.cast("int").alias("predicted"))
