"""Score documents with a stupid-backoff language model of all other documents.

The model is a table of word pair counts, partitioned by pair. Every document
is exploded into its pairs, joined to the counts, and summed. A pair counts as
seen only if another document has it; else the score backs off to the word's
own frequency (Brants et al., "Large Language Models in Machine Translation").
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import stored
from clickpulse.llm.words import NOT_ALPHANUMERIC, hashed_words, slices, small_batches
from clickpulse.sources.tables import table_path

# Most frequent words of the corpus, which each worker holds with their counts.
# They go by their rank; the counts of all other words are joined by hash.
VOCABULARY = 1 << 18

# Pairs of two of the first so many words are counted apart, in a table of at most the square of
# it. Any other pair makes up less than one part in so many of the corpus, so none fills a task.
COMMON = 1 << 10

# Sorted pairs take few bits as differences.
PAIR_FILES = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false"}

BACKOFF = 0.4

# Words that a task counts before it sends the counts on.
COUNTED_AT_ONCE = 1 << 22


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and its number of occurrences ``n`` in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counts() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            held.clear()
            return pa.record_batch([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

        for batch in slices(batches, "text"):
            held.append(hashed_words(batch.column("text"), NOT_ALPHANUMERIC)[0])
            if sum(map(len, held)) > COUNTED_AT_ONCE:
                yield counts()
        yield counts()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pairs(docs: DataFrame, vocabulary: pa.Table, log_total: float) -> DataFrame:
    """Per document its number of words, the sum of their backed-off log scores, its word pairs and its rare words.

    A frequent word is given as its ``rank``, a rare one as its hash. Two
    frequent words make one number in ``pairs``, with how many ``times`` the
    text has them; every pair with a rare word is in ``first`` and ``second``.
    The sum leaves out the counts of rare words.
    """
    order = np.argsort(vocabulary["word"].to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(
        (
            vocabulary["word"].to_numpy().view(np.uint64)[order],
            vocabulary["rank"].to_numpy()[order],
            vocabulary["log_n"].to_numpy()[order],
        )
    )

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks, logs = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text"):
            found, at = hashed_words(batch.column("text"), NOT_ALPHANUMERIC)
            words, own = found.view(np.int64), np.full(len(found), math.log(BACKOFF) - log_total)
            is_rare = np.ones(len(found), bool)
            if len(known):
                place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                is_rare = known[place] != found
                words = np.where(is_rare, words, ranks[place])
                own += np.where(is_rare, 0.0, logs[place])
            sums = np.concatenate([[0.0], np.cumsum(own)])
            rare = np.concatenate([[0], np.cumsum(is_rare)])[at]

            text = np.repeat(np.arange(batch.num_rows), np.diff(at))
            first = np.flatnonzero(text[1:] == text[:-1])
            with_rare = is_rare[first] | is_rare[first + 1]
            odd, first = first[with_rare], first[~with_rare]
            keys = text[first] * VOCABULARY**2 + words[first] * VOCABULARY + words[first + 1]
            keys, times = np.unique(keys, return_counts=True)
            rows = np.arange(batch.num_rows + 1)
            ends, odd_ends = np.searchsorted(keys, rows * VOCABULARY**2), np.searchsorted(text[odd], rows)
            lists = [
                (ends, keys % VOCABULARY**2),
                (ends, times.astype(np.int32)),
                (odd_ends, words[odd]),
                (odd_ends, words[odd + 1]),
                (rare, words[is_rare]),
            ]
            yield pa.record_batch(
                [
                    pa.array(row + np.arange(batch.num_rows)),
                    batch.column("doc_id"),
                    pa.array(np.diff(at)),
                    pa.array(sums[at[1:]] - sums[at[:-1]]),
                    *(pa.ListArray.from_arrays(pa.array(to.astype(np.int32)), pa.array(x)) for to, x in lists),
                ],
                ["row", "doc_id", "n_words", "backed_off", "pairs", "times", "first", "second", "rare"],
            )
            row += batch.num_rows

    schema = (
        "row long, doc_id long, n_words long, backed_off double, "
        "pairs array<long>, times array<int>, first array<long>, second array<long>, rare array<long>"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pair_up, schema)


def score_documents(docs: DataFrame) -> DataFrame:
    """Mean log score per word of every document, under the pair counts of all others.

    ``docs`` has ``doc_id`` and ``text``; other columns are left aside. Words
    are runs of ASCII letters and digits and of characters beyond ASCII, A-Z
    read as a-z. Returns ``doc_id``, ``n_words``, ``n_seen`` (word pairs that
    another row has as well) and ``score``, for every row. A text without
    words, or null, has a null score. Rows that repeat a doc_id count as
    documents of their own, so an exact copy makes its pairs seen.
    """
    small_batches(docs.sparkSession)
    counts = stored(word_counts(docs), "word-counts")
    log_total = math.log(counts.agg(F.sum("n")).first()[0] or 1)
    by_count = [F.desc("n"), F.col("word")]
    vocabulary = stored(
        counts.orderBy(by_count)
        .limit(VOCABULARY)
        .select("word", F.log("n").alias("log_n"), (F.row_number().over(Window.orderBy(by_count)) - 1).cast("long").alias("rank")),
        "vocabulary",
    )
    rows = stored(_pairs(docs, vocabulary.toArrow(), log_total), "word-pairs", PAIR_FILES)

    pairs = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    ranks = {"first": F.expr(f"pair div {VOCABULARY}"), "second": F.col("pair") % VOCABULARY}
    is_common = (ranks["first"] < COMMON) & (ranks["second"] < COMMON)
    common_counts = pairs.where(is_common).groupBy("pair").agg(F.sum("times").alias("n"))
    common = pairs.where(is_common).join(F.broadcast(common_counts), "pair")
    others = pairs.where(~is_common).withColumn("n", F.sum("times").over(Window.partitionBy("pair")))
    # A row for each place that has a rare word.
    with_rare = (
        rows.select("row", F.inline(F.arrays_zip("first", "second")), F.lit(1).alias("times"))
        .withColumn("n", F.count("*").over(Window.partitionBy("first", "second")))
        .withColumn("own", F.count("*").over(Window.partitionBy("first", "second", "row")))
        .where("n > own")
    )

    # log(pairs / first word) takes the place of log(BACKOFF * second word / all words).
    seen = common.unionByName(others).where("n > times").withColumns(ranks | {"own": F.col("times")}).drop("pair")
    seen = seen.unionByName(with_rare)
    for side in ("first", "second"):
        logs = vocabulary.select(F.col("rank").alias(side), F.col("log_n").alias(f"log_{side}"))
        seen = seen.join(F.broadcast(logs), side, "left")
    gain = F.log(F.col("n") - F.col("own")) + F.lit(log_total - math.log(BACKOFF))
    for side in ("log_first", "log_second"):
        gain -= F.coalesce(side, F.lit(0.0))
    # What the counts of rare words add to the backed-off scores, and take from those of seen pairs.
    members = F.filter(F.array("first", "second"), lambda word: ~word.between(0, VOCABULARY - 1))
    rare = rows.select("row", F.explode("rare").alias("word"), F.lit(1).alias("sign")).unionByName(
        with_rare.select("row", F.explode(members).alias("word"), F.lit(-1).alias("sign"))
    )
    gains = (
        seen.select("row", (F.col("times") * gain).alias("gain"), F.col("times").alias("n_seen"))
        .unionByName(rare.join(counts, "word").select("row", (F.col("sign") * F.log("n")).alias("gain"), F.lit(0).alias("n_seen")))
        .groupBy("row")
        .agg(F.sum("gain").alias("gain"), F.sum("n_seen").alias("n_seen"))
    )
    return rows.select("row", "doc_id", "n_words", "backed_off").join(gains, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
        F.when(F.col("n_words") > 0, (F.col("backed_off") + F.coalesce("gain", F.lit(0.0))) / F.col("n_words")).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document follows from the word pairs of all others."""
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")))
