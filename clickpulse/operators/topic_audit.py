"""Audits of the message topic: partitions, re-sent records, lateness, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.codec import decode_value
from clickpulse.functions.times import parse_event_time


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, null keys and values, offset and time range."""
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def replayed_records(records: DataFrame) -> DataFrame:
    """Payloads sent two or more times (exact bytes), with first and last send time."""
    return (
        records.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .filter(F.col("copies") >= 2)
        .select(F.col("value").cast("string").alias("value"), "copies", "first_timestamp", "last_timestamp")
    )


def late_arrivals(valid: DataFrame, threshold_seconds: float = 120.0) -> DataFrame:
    """Valid records that reached the broker more than ``threshold_seconds``
    after their event time."""
    lateness = (F.unix_micros("timestamp") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return (
        valid.withColumn("lateness_seconds", lateness)
        .filter(F.col("lateness_seconds") > F.lit(threshold_seconds))
        .select("partition", "offset", "event_type", "event_ts", "timestamp", "lateness_seconds")
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields, ``event_ts`` and a ``reason`` that
    is null for a valid event and otherwise, in this order: ``unparsed`` (null,
    empty, invalid JSON or not one object), ``no_type`` or ``bad_time``.

    Validity is decided exactly as in ``valid_events`` (non-null type and
    time after decoding), so quarantined and valid records always partition
    the topic.
    """
    text = F.col("value").cast("string")
    flat = records.select(
        "partition",
        "offset",
        "timestamp",
        text.alias("value_text"),
        F.inline(F.array(F.struct(decode_value("value").alias("_event")))),  # parsed once, in the generator
    ).select("*", "_event.*").withColumn("event_ts", parse_event_time("event_time"))
    valid = F.col("event_type").isNotNull() & F.col("event_ts").isNotNull()
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(F.col("_event").isNull(), F.lit("unparsed"))
        .when(F.col("event_type").isNull(), F.lit("no_type"))
        .otherwise(F.lit("bad_time"))
    )
    return flat.withColumn("reason", reason).drop("_event")


def quarantine(records: DataFrame) -> DataFrame:
    """Records that do not become valid events, with the reason."""
    return (
        classify_records(records)
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", F.col("value_text").alias("value"), "reason")
    )
