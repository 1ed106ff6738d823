"""The CSV event export: headered files, one event per data line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickpulse.operators.sequence import with_file_seq
from clickpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA


# What the reader puts for a quoted empty cell, to tell it from an empty one: a character without a meaning of its own.
_EMPTY_TEXT = "\ue000"
_TEXT_COLUMNS = [f.name for f in EVENT_SCHEMA if isinstance(f.dataType, StringType)]


def write_event_csv(events: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write events as headered CSV files that ``read_event_csv`` reads back unchanged.

    Null is an empty cell and empty text a quoted one; quotes are doubled, and
    outer spaces and line breaks kept. Events with a ``line_no`` keep it as the
    first column. ``partition_by`` names a column whose values get a folder each.
    """
    columns = [c for c in ["line_no", *EVENT_COLUMNS, partition_by] if c in events.columns]
    writer = events.select(*columns).write.option("header", True).option("escape", '"')
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def _read(spark: SparkSession, paths: str | list[str], schema: StructType, multi_line: bool) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_TEXT)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(paths)
    )


def _with_empty_text(events: DataFrame) -> DataFrame:
    return events.replace(_EMPTY_TEXT, "", subset=_TEXT_COLUMNS)


def read_numbered_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = True) -> DataFrame:
    """Read event CSV files whose first column is the ``line_no`` of the whole export, as ``write_event_csv`` leaves them."""
    schema = StructType([StructField("line_no", LongType()), *EVENT_SCHEMA.fields])
    events = _read(spark, paths, schema, multi_line)
    return _with_empty_text(events.select("line_no", F.col("_metadata.file_path").alias("source_file"), *EVENT_COLUMNS))


def read_event_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = False) -> DataFrame:
    """Read headered event CSV files with the fixed event schema, in file order.

    Empty cells are null, quoted empty cells are empty text, and ``category_id`` is read as a 64-bit integer,
    never through a double. ``seq`` is the row's dense position among its
    file's data lines, counted from 0. File order is recovered without a
    single-task sort: a split is identified by its byte offset in the file,
    and inside a split ``monotonically_increasing_id`` follows the read order.
    ``line_no`` equals ``seq`` for CSV input.

    Quotes inside quoted fields are doubled. ``multi_line`` reads fields with
    line breaks in them, but then a file is read whole by one task.
    """
    df = _read(spark, paths, EVENT_SCHEMA, multi_line)
    tagged = df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        *EVENT_COLUMNS,
    )
    seq = with_file_seq(tagged, order_col="_row", block=F.col("_split"))
    return _with_empty_text(seq.select(F.col("seq").alias("line_no"), "source_file", "seq", *EVENT_COLUMNS))
