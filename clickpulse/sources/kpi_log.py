"""The KPI changelog: reading it whole and writing one batch at a time.

Layout written by this library: ``<root>/batch_id=<n>/`` holds the JSON lines
of micro-batch ``n``, and ``<root>/_batches`` notes which batches are finished
and how many rows they have. A batch is written with overwrite, so writing it again replaces it
instead of appending twice, and an empty batch writes nothing.
"""

from __future__ import annotations

import json
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.schemas import CHANGELOG_SCHEMA, KPI_SCHEMA
from clickpulse.session import hadoop_file
from clickpulse.sources.tables import table_path

LOG_SCHEMA = T.StructType(list(KPI_SCHEMA.fields) + [T.StructField("batch_id", T.LongType(), True)])


def _missing(exc: Exception) -> bool:
    return isinstance(exc, AnalysisException) and exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_changelog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored changelog table (``line_no``, ``batch_id`` and the KPI row)."""
    try:
        df = spark.read.schema(CHANGELOG_SCHEMA).parquet(table_path(data_dir, "kpi_changelog"))
        df.schema  # resolve the path now
        return df
    except Exception as exc:
        if _missing(exc):
            return spark.createDataFrame([], CHANGELOG_SCHEMA)
        raise


def read_changelog(spark: SparkSession, root: str) -> DataFrame:
    """A changelog written by ``write_batch``: KPI rows plus ``batch_id``.

    A missing or empty log gives an empty table with the same columns.
    """
    try:
        df = spark.read.schema(LOG_SCHEMA).json(root)
        df.schema
        return df
    except Exception as exc:
        if _missing(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def write_batch(batch: DataFrame, root: str, batch_id: int) -> int:
    """Write one batch of KPI rows as ``<root>/batch_id=<n>`` and return its row count.

    The batch is computed once, by the write itself, which also counts its
    rows. Nothing is left behind for an empty batch. Readers of finished
    batches don't see a batch while it is written again.
    """
    spark, root = batch.sparkSession, root.rstrip("/")
    files, folder = hadoop_file(spark, f"{root}/batch_id={batch_id}")
    if files.exists(folder):
        _note(spark, root, batch_id, None)
    counted = Observation()
    rows = batch.select(*KPI_SCHEMA.fieldNames()).hint("rebalance").observe(counted, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("overwrite").json(f"{root}/batch_id={batch_id}")
    written = counted.get["rows"]
    if written:
        _note(spark, root, batch_id, written)
    else:
        files.delete(folder, True)  # just made by this write
    return written


def _note(spark: SparkSession, root: str, batch_id: int, rows: int | None) -> None:
    """Add a line to ``<root>/_batches``: how many rows a finished batch has, or null while it is written again."""
    now = time.time_ns()
    files, place = hadoop_file(spark, f"{root}/_batches/{now}-{batch_id}.json")
    out = files.create(place, False)
    out.writeBytes(json.dumps({"batch_id": batch_id, "rows": rows, "noted_at": now}) + "\n")
    out.close()


def write_batches(kpi_rows: DataFrame, root: str) -> None:
    """Write many batches at once (a backfill): one directory per ``batch_id``,
    each replaced whole if it exists; batches not in ``kpi_rows`` are untouched.

    A large batch, such as the first one of a backlog, is split over tasks.
    Its batches are noted as unfinished before the write and as finished after it.
    """
    root = root.rstrip("/")
    rows = kpi_rows.select(*KPI_SCHEMA.fieldNames(), "batch_id")

    def note(sizes: DataFrame) -> None:
        sizes.withColumn("noted_at", F.lit(time.time_ns())).coalesce(1).write.mode("append").option("ignoreNullFields", False).json(
            f"{root}/_batches"
        )

    sizes = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    note(sizes.select("batch_id", F.lit(None).cast("long").alias("rows")))
    (
        rows.hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .json(root)
    )
    note(sizes)


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose last write finished (``batch_id``), with their number of ``rows``."""
    schema = "batch_id long, rows long, noted_at long"
    try:
        notes = spark.read.schema(schema).json(f"{root.rstrip('/')}/_batches")
        notes.schema
    except Exception as exc:
        if not _missing(exc):
            raise
        notes = spark.createDataFrame([], schema)
    last = notes.groupBy("batch_id").agg(F.max(F.struct("noted_at", "rows")).alias("last"))
    return last.select("batch_id", "last.rows").where("rows is not null")


def read_committed_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The changelog restricted to finished batches, for readers that run while
    the job writes."""
    return read_changelog(spark, root).join(committed_batches(spark, root), "batch_id", "left_semi")
