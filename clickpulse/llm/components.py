"""Connected components of an edge table, and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import work_dir


def stored(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder, with Parquet ``options`` if given, and read it back.

    This cuts the lineage, and the rows outlive the executors that made them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge table with the smallest node that it reaches.

    ``edges`` has the 64-bit columns ``a`` and ``b`` in either order; nulls,
    loops and repeated edges change nothing. Returns ``node`` and
    ``component`` for every node but those that are their component's smallest.

    Each step hangs the larger neighbours of a node, then its smaller ones, on
    the smallest (the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond"), so the number of steps
    follows the logarithm of the longest path. A hub's edges are only
    aggregated or joined, never gathered.
    """

    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before, after = None, fingerprint(now)
    while before != after:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # Large star: the larger neighbours b of a move to the smallest one around a.
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Small star: a and its smaller neighbours move to the smallest of them.
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(
            moved.union(low.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "edges"
        )
        before, after = after, fingerprint(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
