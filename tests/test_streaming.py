"""Streaming: the late-data trace, restart from a checkpoint, and laws against batch."""

import json
import os

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.events import decode_records, valid_events
from clickpulse.schemas import TOPIC_SCHEMA
from clickpulse.session import utc
from clickpulse.sources.kpi_log import read_changelog
from clickpulse.sources.topic import event_stream_source
from tests import late_data

# Batches of made-up events on 2024-01-01 (time, type).
TRACE = [
    [("00:00:10", "view"), ("00:00:50", "view"), ("00:00:59", "cart"), ("00:01:00", "view")],
    [("00:00:20", "view"), ("00:05:30", "purchase")],
    [("00:00:30", "view")],
    [("00:00:40", "view"), ("00:02:59", "cart"), ("00:03:10", "cart")],
    [("00:06:00", "view")],
    [("00:05:45", "purchase")],
    [("00:03:59", "cart"), ("00:04:00", "cart")],
]
EMITTED = [
    [("00:00", "cart", 1), ("00:00", "view", 2), ("00:01", "view", 1)],
    [("00:00", "view", 3), ("00:05", "purchase", 1)],
    [("00:00", "view", 4)],
    [("00:03", "cart", 1)],
    [("00:06", "view", 1)],
    [("00:05", "purchase", 2)],
    [("00:04", "cart", 1)],
]


def _records(batch_no, events):
    out = []
    for i, (clock, etype) in enumerate(events):
        value = json.dumps({"event_time": f"2024-01-01 {clock} UTC", "event_type": etype, "user_id": 1})
        out.append((b"1", value.encode(), "shop-activity", 0, batch_no * 100 + i, None, 0))
    return out


def _stage(spark, source, batches):
    """One Parquet file per batch, with rising modification times."""
    for b in batches:
        folder = f"{source}/b={b:02d}"
        spark.createDataFrame(_records(b, TRACE[b]), TOPIC_SCHEMA).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (1_000_000 + b, 1_000_000 + b))


def _emitted(spark, changelog):
    rows = read_changelog(spark, changelog).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, []).append((r.window_start[11:16], r.event_type, r.event_count))
    return [sorted(by_batch[b]) for b in sorted(by_batch)]


def test_closed_form_replay_matches_the_trace(spark):
    rows = [r for b in range(len(TRACE)) for r in _records(b, TRACE[b])]
    with utc(spark):
        records = spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("batch", (F.col("offset") / 100).cast("int"))
        judged = late_data.judged_events(valid_events(decode_records(records, keep=["batch"])))
        changelog = late_data.replay_changelog(judged).collect()
        sizes = {r.batch_id: r.rows_written for r in late_data.replay_batch_sizes(judged).collect()}
    got = {}
    for r in changelog:
        got.setdefault(r.batch_id, []).append((r.window_start[11:16], r.event_type, r.event_count))
    assert [sorted(got[b]) for b in sorted(got)] == [sorted(e) for e in EMITTED]
    assert sizes == {b: len(e) for b, e in enumerate(EMITTED)}


def test_latest_offsets_skip_the_backlog(spark, sf001, scratch):
    with utc(spark):
        stream = event_stream_source(spark, path=sf001, file_glob="topic_messages.parquet", starting_offsets="latest")
        q = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option(
            "checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start()
        q.awaitTermination()
        assert spark.read.schema(TOPIC_SCHEMA).parquet(f"{scratch}/out").count() == 0
    with pytest.raises(ValueError):
        event_stream_source(spark, path=sf001, starting_offsets="middle")


def test_latest_takes_what_came_while_the_job_was_down(spark, scratch):
    def run():
        stream = event_stream_source(spark, path=f"{scratch}/src", starting_offsets="latest", checkpoint=f"{scratch}/ckpt")
        stream.writeStream.format("parquet").option("path", f"{scratch}/out").option(
            "checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start().awaitTermination()
        return sorted(r.offset for r in spark.read.schema(TOPIC_SCHEMA).parquet(f"{scratch}/out").collect())

    with utc(spark):
        _stage(spark, f"{scratch}/src", [0])
        assert run() == []
        spark.createDataFrame(_records(1, TRACE[1]), TOPIC_SCHEMA).write.parquet(f"{scratch}/src/b=01")
        assert run() == [100, 101]
        assert run() == [100, 101]


def test_batch_without_valid_events_still_counts_toward_the_lag(spark):
    # Made-up batches: batch 2 holds only a broken payload.
    def rec(batch, clock, etype="view"):
        value = json.dumps({"event_time": f"2024-01-01 {clock} UTC", "event_type": etype})
        return (None, value.encode(), "t", 0, batch * 100, None, 0)

    rows = [rec(0, "00:10:00"), rec(1, "00:20:00"), (None, b"<broken>", "t", 0, 200, None, 0), rec(3, "00:15:00")]
    with utc(spark):
        records = spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("batch", (F.col("offset") / 100).cast("int"))
        judged = late_data.judged_events(valid_events(decode_records(records, keep=["batch"])))
        marks = {r.batch: r.watermark for r in judged.collect()}
        kept = {r.batch: r.kept for r in judged.collect()}
    # Batch 3 is judged by batches 0 and 1: the watermark is 00:18, so 00:15 is dropped.
    assert str(marks[3]).endswith("00:18:00") and kept[3] is False
    assert marks[0] is None and marks[1] is None


def _topic_folder(spark, data_dir):
    """A topic table of two files, as large tables are stored: made-up events of one shopper."""
    records = _records(0, TRACE[0]) + _records(1, TRACE[1])
    spark.createDataFrame(records, TOPIC_SCHEMA).repartition(2).write.parquet(f"{data_dir}/topic_messages.parquet")
    return sorted(r[4] for r in records)
