"""The message topic as a source and as a sink.

A deployment reads and writes Kafka (``format("kafka")``); the same
``key, value`` columns can also live in files, which is how batch backfills
and tests use the topic.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schemas import TOPIC_SCHEMA
from clickpulse.session import save_line, saved_line

EARLIEST = "earliest"
LATEST = "latest"


def event_stream_source(
    spark: SparkSession,
    *,
    bootstrap_servers: str | None = None,
    topic: str = "shop-activity",
    path: str | None = None,
    file_glob: str | None = None,
    starting_offsets: str = LATEST,
    max_per_trigger: int | None = None,
    spread: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Subscribe to the event topic as a stream of keyed binary records.

    ``spread`` re-distributes each micro-batch over that many tasks, for a
    source with fewer partitions than cores (one file, few topic partitions);
    with Kafka, ``minPartitions`` splits offset ranges without a shuffle.

    With ``bootstrap_servers`` this is the Kafka source (``subscribe`` and
    ``startingOffsets``). With ``path`` it is a file stream of records with the
    same columns: ``earliest`` takes the files already there, ``latest`` only
    files written after the call (older files are listed but their rows are
    filtered out). Nothing is decoded or filtered.

    Give a ``latest`` file stream the query's ``checkpoint``: the time of its
    first start is kept there, so a restart also takes the files that came
    while the job was down. Kafka offsets need no such help.
    """
    if starting_offsets not in (EARLIEST, LATEST):
        raise ValueError("starting_offsets must be 'earliest' or 'latest'")
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        if spread:
            reader = reader.option("minPartitions", spread)
        return reader.load()
    if not path:
        raise ValueError("give bootstrap_servers or path")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    records = reader.parquet(path)
    if starting_offsets == LATEST:
        # Skip the backlog: keep only files modified after the subscription starts.
        started = F.timestamp_micros(F.lit(_first_start(spark, checkpoint)))
        records = records.filter(F.col("_metadata.file_modification_time") > started)
    records = records.select("key", "value", "topic", "partition", "offset", "timestamp")
    return records.repartition(spread) if spread else records


def _first_start(spark: SparkSession, checkpoint: str | None) -> int:
    """Microseconds since 1970 at the first start from ``checkpoint``; without one, now."""
    now = int(time.time() * 1_000_000)
    if checkpoint is None:
        return now
    marker = f"{checkpoint.rstrip('/')}/first-start"
    saved = saved_line(spark, marker)
    if saved is None:
        save_line(spark, marker, str(now))
    return int(saved or now)


def publish_messages(
    messages: DataFrame,
    *,
    bootstrap_servers: str | None = None,
    topic: str = "shop-activity",
    path: str | None = None,
    order_col: str = "line_no",
    partitions: int | None = None,
    in_order: bool = False,
) -> None:
    """Publish ``key, value`` messages, keeping ``order_col`` order per key.

    Kafka keeps order per key only within one producer, so messages are hash
    partitioned by key, and each task sends its messages in ``order_col``
    order, as they happened. Messages without a key need no order and are
    spread by ``order_col``. For files, messages are
    range partitioned by (key, order): a hot key spreads over consecutive part
    files in order instead of filling one task. Messages that already are
    ``in_order`` over all their partitions are written to files as they lie. The
    write returns only after every message is flushed.
    """
    key_text = F.col("key").cast("string")
    if bootstrap_servers:
        n = partitions or messages.sparkSession.sparkContext.defaultParallelism
        (
            messages.repartition(n, F.coalesce(key_text, F.col(order_col).cast("string")))
            .sortWithinPartitions(order_col)
            .select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if not path:
        raise ValueError("give bootstrap_servers or path")
    if not in_order:
        by = [key_text, F.col(order_col)]
        messages = messages.repartitionByRange(*[partitions] if partitions else [], *by).sortWithinPartitions(*by)
    # Copies of a message lie together, and this codec stores long repeats in a few bytes.
    messages.write.mode("append").option("compression", "zstd").parquet(path)
