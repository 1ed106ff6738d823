"""Output freshness jobs over ``watched_outputs`` and ``output_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import health
from clickpulse.session import utc
from clickpulse.sources.tables import output_files, watched_outputs


def output_freshness(spark: SparkSession, data_dir: str, now: str = health.DEFAULT_NOW) -> DataFrame:
    """Missing, stale or healthy per watched dataset at ``now``."""
    with utc(spark):
        return health.output_freshness(watched_outputs(spark, data_dir), output_files(spark, data_dir), now)


def check_outputs(spark: SparkSession, data_dir: str, now: str = health.DEFAULT_NOW) -> None:
    """The scheduled check: fails if a watched dataset has no output, and warns of stale ones."""
    health.enforce_freshness(output_freshness(spark, data_dir, now))


def freshness_timeline(spark: SparkSession, data_dir: str, end: str = health.DEFAULT_NOW) -> DataFrame:
    """The five-minute check replayed over the day before ``end``."""
    with utc(spark):
        return health.freshness_timeline(watched_outputs(spark, data_dir), output_files(spark, data_dir), end)


# Reference SQL (DuckDB) for the jobs above at the default ``now`` / ``end``.
OUTPUT_FRESHNESS_SQL = """
WITH f AS (SELECT dataset, max(timezone('UTC', modification_time)) AS last_modified FROM output_files GROUP BY dataset),
j AS (
  SELECT w.dataset, f.last_modified,
         epoch_us(TIMESTAMP '2025-03-01 00:00:00' - f.last_modified) / 60000000.0 AS age_minutes,
         coalesce(w.stale_after_minutes, 10)::INTEGER AS threshold_minutes
  FROM watched_outputs w LEFT JOIN f USING (dataset))
SELECT dataset, last_modified, age_minutes, threshold_minutes,
       CASE WHEN last_modified IS NULL THEN 'missing' WHEN age_minutes > threshold_minutes THEN 'stale'
            ELSE 'healthy' END AS status
FROM j
"""

FRESHNESS_TIMELINE_SQL = """
WITH c AS (
  SELECT unnest(range(TIMESTAMP '2025-02-28 00:00:00', TIMESTAMP '2025-03-01 00:00:01', INTERVAL 5 MINUTE)) AS check_time),
f AS (SELECT dataset, timezone('UTC', modification_time) AS mt FROM output_files),
j AS (
  SELECT c.check_time, w.dataset, coalesce(w.stale_after_minutes, 10) AS threshold,
         (SELECT max(mt) FROM f WHERE f.dataset = w.dataset AND f.mt <= c.check_time) AS last_modified
  FROM c, watched_outputs w)
SELECT check_time, dataset, last_modified,
       CASE WHEN last_modified IS NULL THEN 'missing'
            WHEN epoch_us(check_time - last_modified) / 60000000.0 > threshold THEN 'stale'
            ELSE 'healthy' END AS status
FROM j
"""
