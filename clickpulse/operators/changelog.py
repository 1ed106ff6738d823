"""KPI changelog compaction and audits.

The changelog is append-only: a (window_start, event_type) key recurs whenever
its count changes, and the line written last is the valid one, even when its
count is smaller (a restart without saved state). ``version_col`` orders the
lines: ``line_no`` for a single log, ``batch_id`` for the per-batch layout the
streaming job writes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.times import parse_iso

KEY = ["window_start", "event_type"]


def latest_kpis(changelog: DataFrame, version_col: str = "line_no", keep_version: bool = False) -> DataFrame:
    """Last written line per (window_start, event_type); ``window_end`` is not a key.

    One partial + final hash aggregate with ``max_by``: no sort, no window,
    and idempotent (compacting twice gives the same rows).
    """
    latest = F.max_by(F.struct("window_end", "event_count", F.col(version_col).alias("_v")), F.col(version_col))
    out = changelog.groupBy(*KEY).agg(latest.alias("_l"))
    cols = [
        "window_start",
        F.col("_l.window_end").alias("window_end"),
        "event_type",
        F.col("_l.event_count").alias("event_count"),
    ]
    if keep_version:
        cols.append(F.col("_l._v").alias(version_col))
    return out.select(*cols)


def parsed_snapshot(snapshot: DataFrame) -> DataFrame:
    """The compacted rows with both window bounds as UTC instants."""
    return snapshot.select(
        parse_iso("window_start").alias("window_start"),
        parse_iso("window_end").alias("window_end"),
        "event_type",
        "event_count",
    )


def restart_drops(changelog: DataFrame) -> DataFrame:
    """Lines whose count fell below the previous line of the same key.

    A window per key is safe here: a key holds one line per count change of a
    single minute and type, which is bounded by that minute's traffic.
    """
    w = Window.partitionBy(*KEY).orderBy("line_no")
    return (
        changelog.withColumn("previous_count", F.lag("event_count").over(w))
        .filter(F.col("event_count") < F.col("previous_count"))
        .select("line_no", "batch_id", "window_start", "event_type", "previous_count", "event_count")
    )


def duplicate_lines(changelog: DataFrame) -> DataFrame:
    """Groups of lines equal in all but ``line_no`` (a batch appended twice)."""
    cols = ["batch_id", "window_start", "window_end", "event_type", "event_count"]
    return (
        changelog.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .filter(F.col("copies") >= 2)
    )


def reconcile(log_snapshot: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Key-by-key comparison of the compacted changelog with recomputed counts.

    A full outer join on (window_start, event_type); each side holds one row
    per key, so no key can fan out.
    """
    left = log_snapshot.select(*KEY, F.col("event_count").alias("log_count"))
    right = batch_counts.select(*KEY, F.col("event_count").alias("batch_count"))
    status = (
        F.when(F.col("log_count").isNull(), F.lit("batch_only"))
        .when(F.col("batch_count").isNull(), F.lit("log_only"))
        .when(F.col("log_count") == F.col("batch_count"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return left.join(right, KEY, "full_outer").select(*KEY, "log_count", "batch_count", status.alias("status"))


class KpiSnapshot:
    """A compacted KPI snapshot kept as a Parquet table and upserted in place.

    The table is partitioned by the window's UTC date and written with dynamic
    partition overwrite, so a merge rewrites only the dates its lines touch.
    The highest ``line_no`` applied is the table's own maximum (the newest
    applied line always wins its key), so a rerun skips lines already applied.
    """

    def __init__(self, spark: SparkSession, path: str, staging_root: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging_root = staging_root.rstrip("/")
        self._merges = 0

    def read(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except Exception as exc:  # a snapshot that was never written
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def applied_up_to(self) -> int | None:
        current = self.read()
        if current is None:
            return None
        row = current.agg(F.max("line_no")).first()
        return row[0]

    def merge(self, lines: DataFrame) -> None:
        """Upsert changelog lines (later ``line_no`` wins) into the snapshot."""
        mark = self.applied_up_to()
        fresh = lines if mark is None else lines.filter(F.col("line_no") > F.lit(mark))
        fresh = fresh.select("window_start", "window_end", "event_type", "event_count", "line_no")
        touched = fresh.select(F.substring("window_start", 1, 10).alias("window_date")).distinct()
        current = self.read()
        if current is not None:
            affected = current.join(touched, "window_date", "left_semi").drop("window_date")
            candidates = affected.unionByName(fresh)
        else:
            candidates = fresh
        merged = latest_kpis(candidates, "line_no", keep_version=True).withColumn(
            "window_date", F.substring("window_start", 1, 10)
        )
        self._merges += 1
        staging = f"{self.staging_root}/merge-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(staging)
        staged = self.spark.read.parquet(staging)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("window_date")
            .parquet(self.path)
        )
