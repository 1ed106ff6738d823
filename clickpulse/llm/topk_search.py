"""Exact search for the vectors with the highest inner products.

Every candidate is scored for every query. Instead of gathering scores,
workers count them in histograms over an interval that holds the query's k-th
highest score; the summed histogram names the one bucket to look into next.
Once the score is known exactly, one last pass returns what reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import stored
from clickpulse.llm.words import small_batches
from clickpulse.sources.tables import table_path

K = 10
SCALE = 1024
BUCKETS = 1 << 12

# Queries that are scored together, and the scores a worker holds at a time.
QUERY_BLOCK = 2048
SCORES_AT_ONCE = 1 << 21


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows (vec_id, v) with components floor(scale * x); vectors that are null, or hold a null or non-finite component, are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long"), whole.alias("v"))


class _Queries:
    """A block of queries by vector length, with the score interval of each: [low, low + width)."""

    def __init__(self, rows: list):
        self.ids = np.array([r.vec_id for r in rows], dtype=np.int64)
        sizes = np.array([len(r.v) for r in rows])
        self.by_size = {
            n: (np.flatnonzero(sizes == n), np.array([r.v for r in rows if len(r.v) == n])) for n in set(sizes.tolist())
        }
        self.low = np.zeros(len(rows), dtype=np.int64)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(queries, candidate ids, scores of each query with each candidate); a query's own row scores the lowest integer.

        The products are sums of whole numbers below 2**53, so floating point gives them exactly.
        """
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), batch.column("v")
            at = vectors.offsets.to_numpy()
            values, sizes = vectors.values.to_numpy(), np.diff(at)
            for n, (queries, matrix) in self.by_size.items():
                rows = np.flatnonzero(sizes == n)
                step = max(1, SCORES_AT_ONCE // len(queries))
                for part in np.split(rows, range(step, len(rows), step)):
                    if len(part):
                        found = (matrix @ values[at[part][:, None] + np.arange(n)].T).astype(np.int64)
                        found[self.ids[queries][:, None] == ids[part]] = np.iinfo(np.int64).min
                        yield queries, ids[part], found


def _histogram(candidates: DataFrame, shared, width: int, k: int) -> DataFrame:
    """Counts of scores by query and bucket, where bucket b holds low + b * width and above.

    The last bucket also counts all higher scores. A task leaves out the
    buckets below its own k-th score, which can't hold the common one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        counts = np.zeros((len(queries.ids), BUCKETS), dtype=np.int32)
        for rows, _, scores in queries.scores(batches):
            bucket = np.minimum((scores - queries.low[rows][:, None]) // width, BUCKETS - 1)
            inside = (scores >= queries.low[rows][:, None]) & (scores != np.iinfo(np.int64).min)
            np.add.at(counts, (np.broadcast_to(rows[:, None], scores.shape)[inside], bucket[inside]), 1)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bucket = np.nonzero((counts > 0) & (above < k))
        yield pa.record_batch([pa.array(query), pa.array(bucket), pa.array(counts[query, bucket].astype(np.int64))], ["query", "bucket", "n"])

    return candidates.mapInArrow(count, "query long, bucket long, n long")


def _reaching(candidates: DataFrame, shared, k: int) -> DataFrame:
    """The (query, candidate, score) rows that reach the query's k-th score: all above it, and the k smallest ids of each task at it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = np.zeros((3, 0), dtype=np.int64)
        for rows, ids, scores in queries.scores(batches):
            query, candidate = np.nonzero((scores >= queries.low[rows][:, None]) & (scores != np.iinfo(np.int64).min))
            best = np.concatenate([best, [rows[query], -scores[query, candidate], ids[candidate]]], axis=1)
            best = best[:, np.lexsort(best[::-1])]
            rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            best = best[:, rank < k]
        yield pa.record_batch([pa.array(queries.ids[best[0]]), pa.array(best[2]), pa.array(-best[1])], ["query_id", "vec_id", "score"])

    return candidates.mapInArrow(find, "query_id long, vec_id long, score long")


def top_k_search(queries: DataFrame, candidates: DataFrame, k: int = K, query_block: int = QUERY_BLOCK) -> DataFrame:
    """For every query the ``k`` candidates with the highest inner product, ties to the smaller vec_id.

    Both tables hold rows (vec_id, v) as ``whole_vectors`` makes them. A query
    isn't compared with rows of its own vec_id, nor with vectors of another
    length. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    fewer than ``k`` rows where there are fewer candidates. Queries are taken
    in blocks of about ``query_block``, so that a block fits every worker.
    """
    spark = queries.sparkSession
    small_batches(spark)
    longest = F.max(F.aggregate("v", F.lit(0.0), lambda n, x: n + x * x))
    count = queries.count()
    most = candidates.agg(longest).first()[0] or 0.0
    blocks = -(-count // query_block)
    out = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()  # about query_block rows
        if not rows:
            continue
        now = _Queries(rows)
        # No score is beyond the product of the two lengths.
        reach = int(np.ceil(np.sqrt(max(sum(x * x for x in r.v) for r in rows) * most))) + 1
        now.low[:] = -reach
        width = -(-(2 * reach + 1) // BUCKETS)
        while True:
            counts = _histogram(candidates, spark.sparkContext.broadcast(now), width, k).groupBy("query", "bucket").agg(F.sum("n").alias("n"))
            above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bucket")))
            kth = counts.withColumn("above", above).where(F.col("above") >= k).groupBy("query").agg(F.max("bucket").alias("bucket"))
            for row in kth.collect():  # one row per query of the block
                now.low[row.query] += row.bucket * width
            if width == 1:
                break
            width = -(-width // BUCKETS)
        found = _reaching(candidates, spark.sparkContext.broadcast(now), k)
        out = found if out is None else out.union(found)
    if out is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = stored(whole_vectors(spark.read.parquet(table_path(data_dir, "embeddings"))), "vectors")
    return top_k_search(vectors.where("vec_id % 100 = 0"), vectors)
