"""Typed readers for the Parquet tables of a data folder.

Every table is read with its fixed schema, so the scan never infers types and
Catalyst can push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def kpi_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kpi_changelog")


def output_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "output_files")


def watched_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watched_outputs")


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replay_runs")
