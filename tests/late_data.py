"""Closed-form replay of the streaming late-data rule for known batch boundaries.

The KPI stream applies an event-time watermark: after each micro-batch the
watermark becomes the greatest event time seen minus the delay, and a batch
is judged by the watermark of the batch before the previous one (the filter
lags one batch in back-to-back batches). A record is dropped when its
window's end is at or before that watermark. Given each record's batch
number, the same outcome follows from per-batch maxima, so what a stream would
have counted, emitted per batch, and dropped can be audited in one batch job
over any history. Work grows with the records plus one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.times import format_iso


def judged_events(
    events: DataFrame,
    batch_col: str = "batch",
    window: str = "1 minute",
    delay: str = "2 minutes",
    lag: int = 2,
) -> DataFrame:
    """Valid events with their window and a ``kept`` flag under the watermark rule.

    ``events`` holds valid events (``event_ts``, ``event_type``) and the batch
    number of each; batches are numbered 0, 1, ... without gaps, and batches
    whose records are all invalid still take a number.
    """
    w = F.window("event_ts", window)
    keyed = events.select(batch_col, "event_type", "event_ts", w.start.alias("ws"), w.end.alias("we"))
    per_batch = events.groupBy(batch_col).agg(F.max("event_ts").alias("_m"))
    # A range frame on the batch number: a batch without valid events has no
    # row here but still counts toward the lag.
    upto = Window.orderBy(batch_col).rangeBetween(Window.unboundedPreceding, -lag)
    marks = per_batch.select(
        # The engine tracks the watermark in milliseconds.
        batch_col,
        (F.timestamp_millis(F.unix_millis(F.max("_m").over(upto))) - F.expr(f"INTERVAL {delay}")).alias("watermark"),
    )
    judged = keyed.join(marks, batch_col, "left")
    kept = F.col("watermark").isNull() | (F.col("we") > F.col("watermark"))
    return judged.withColumn("kept", kept)


def replay_counts(judged: DataFrame) -> DataFrame:
    """Final count per (window, type) over kept records."""
    return (
        judged.filter("kept")
        .groupBy("ws", "we", "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(format_iso("ws").alias("window_start"), format_iso("we").alias("window_end"), "event_type", "event_count")
    )


def replay_changelog(judged: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Update-mode output per batch: keys that received a kept record, each with
    its full count so far (a running sum over that key's batches)."""
    per_key_batch = (
        judged.filter("kept")
        .groupBy("ws", "we", "event_type", batch_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    so_far = Window.partitionBy("ws", "event_type").orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    return per_key_batch.select(
        F.col(batch_col).cast("long").alias("batch_id"),
        format_iso("ws").alias("window_start"),
        format_iso("we").alias("window_end"),
        "event_type",
        F.sum("_n").over(so_far).cast("long").alias("event_count"),
    )


def replay_batch_sizes(judged: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Rows each non-empty batch writes to the changelog."""
    return (
        judged.filter("kept")
        .groupBy(batch_col)
        .agg(F.count_distinct("ws", "event_type").alias("rows_written"))
        .select(F.col(batch_col).cast("long").alias("batch_id"), "rows_written")
    )
