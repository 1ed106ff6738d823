"""Jobs over the KPI changelog: compaction, dashboard views and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import changelog as cl
from clickpulse.operators import views
from clickpulse.session import utc, work_dir
from clickpulse.sources.kpi_log import read_changelog_table


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.latest_kpis(read_changelog_table(spark, data_dir))


def kpi_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole changelog with its fixed schema; missing or empty is an empty table."""
    with utc(spark):
        return read_changelog_table(spark, data_dir)


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return _snapshot(spark, data_dir)


def parse_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        log = read_changelog_table(spark, data_dir)
        return log.select(
            "line_no",
            F.col("window_start").try_cast("timestamp").alias("window_start"),
            F.col("window_end").try_cast("timestamp").alias("window_end"),
        )


def totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return views.totals_by_type(_snapshot(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return views.share_of_total(views.totals_by_type(_snapshot(spark, data_dir)))


def share_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return views.share_labels(views.share_of_total(views.totals_by_type(_snapshot(spark, data_dir))))


def type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return views.type_labels(_snapshot(spark, data_dir))


def counts_pivot(spark: SparkSession, data_dir: str, types: list[str] | None = None) -> DataFrame:
    with utc(spark):
        return views.counts_pivot(_snapshot(spark, data_dir), types)


def cumulative_counts(spark: SparkSession, data_dir: str, types: list[str] | None = None) -> DataFrame:
    with utc(spark):
        return views.cumulative_counts(_snapshot(spark, data_dir), types)


def kpi_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return views.kpi_timeline(_snapshot(spark, data_dir))


def recent_windows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    with utc(spark):
        return views.recent_windows(_snapshot(spark, data_dir), n)


def kpi_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted per-minute counts summed per (UTC hour, type)."""
    with utc(spark):
        snap = cl.parsed_snapshot(_snapshot(spark, data_dir))
        return snap.groupBy(F.date_trunc("hour", "window_start").alias("hour_start"), "event_type").agg(
            F.sum("event_count").cast("long").alias("event_count")
        )


def changelog_restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return cl.restart_drops(read_changelog_table(spark, data_dir))


def duplicate_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return cl.duplicate_lines(read_changelog_table(spark, data_dir))


def kpi_dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One dashboard refresh: compact the log once, derive the six views and
    write them under ``out_dir`` (a fresh work folder by default). Returns the
    parsed snapshot every view is derived from."""
    with utc(spark):
        snapshot = _snapshot(spark, data_dir)
        target = out_dir or work_dir(spark, "dashboard")
        snap_path = f"{target}/snapshot"
        snapshot.write.mode("overwrite").parquet(snap_path)
        stored = spark.read.parquet(snap_path)
        for name, frame in views.dashboard_views(stored).items():
            frame.write.mode("overwrite").parquet(f"{target}/{name}")
        return cl.parsed_snapshot(stored)


def kpi_snapshot_merge(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Upsert the changelog into a snapshot table in two increments (the older
    half of the lines, then every line); the rerun skips lines already applied."""
    with utc(spark):
        root = snapshot_dir or work_dir(spark, "kpi-snapshot")
        store = cl.KpiSnapshot(spark, f"{root}/table", f"{root}/staging")
        lines = read_changelog_table(spark, data_dir)
        middle = lines.agg(F.percentile_approx("line_no", 0.5)).first()[0]
        if middle is not None:
            store.merge(lines.filter(F.col("line_no") <= F.lit(middle)))
        store.merge(lines)
        result = store.read()
        if result is None:
            return cl.latest_kpis(lines, keep_version=True).select(
                "window_start", "event_type", "window_end", "event_count", "line_no"
            )
        return result.select("window_start", "event_type", "window_end", "event_count", "line_no")


# Reference SQL (DuckDB) for the jobs above, over a view named ``kpi_changelog``.
LATEST_KPIS_SQL = """
SELECT window_start, arg_max(window_end, line_no) AS window_end, event_type,
       arg_max(event_count, line_no) AS event_count
FROM kpi_changelog GROUP BY window_start, event_type
"""
_SNAP = f"snap AS ({LATEST_KPIS_SQL})"
_ISO_TS = "CAST(strptime({0}, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP)"
_PARSED = (
    f"parsed AS (SELECT {_ISO_TS.format('window_start')} AS window_start, "
    f"{_ISO_TS.format('window_end')} AS window_end, event_type, event_count FROM snap)"
)

KPI_LOG_SCAN_SQL = "SELECT line_no, batch_id, window_start, window_end, event_type, event_count FROM kpi_changelog"

PARSE_WINDOW_BOUNDS_SQL = """
SELECT line_no, CAST(try_strptime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS window_start,
       CAST(try_strptime(window_end, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS window_end
FROM kpi_changelog
"""

TOTALS_BY_TYPE_SQL = f"WITH {_SNAP} SELECT event_type, sum(event_count)::BIGINT AS total FROM snap GROUP BY event_type"

SHARE_OF_TOTAL_SQL = f"""
WITH {_SNAP}, t AS (SELECT event_type, sum(event_count)::BIGINT AS total FROM snap GROUP BY event_type)
SELECT event_type, total, 100.0 * total / sum(total) OVER () AS percent FROM t
"""

SHARE_LABELS_SQL = f"""
WITH {_SNAP}, t AS (SELECT event_type, sum(event_count)::BIGINT AS total FROM snap GROUP BY event_type),
p AS (SELECT event_type, 100.0 * total / sum(total) OVER () AS percent FROM t)
SELECT event_type, percent,
       CASE WHEN percent >= 5 THEN printf('%.1f%%', percent) ELSE '' END AS slice_label,
       event_type || ' (' || printf('%.1f%%', percent) || ')' AS legend
FROM p
"""

TYPE_LABELS_SQL = f"""
WITH {_SNAP}
SELECT DISTINCT event_type, upper(substr(event_type, 1, 1)) || lower(substr(event_type, 2)) AS label FROM snap
"""

COUNTS_PIVOT_SQL = f"""
WITH {_SNAP}, {_PARSED},
w AS (SELECT DISTINCT window_start FROM parsed), t AS (SELECT DISTINCT event_type FROM parsed)
SELECT w.window_start, t.event_type, coalesce(p.event_count, 0)::BIGINT AS event_count
FROM w CROSS JOIN t LEFT JOIN parsed p ON p.window_start = w.window_start AND p.event_type = t.event_type
"""

CUMULATIVE_COUNTS_SQL = f"""
WITH {_SNAP}, {_PARSED},
w AS (SELECT DISTINCT window_start FROM parsed), t AS (SELECT DISTINCT event_type FROM parsed),
m AS (SELECT w.window_start, t.event_type, coalesce(p.event_count, 0) AS n
      FROM w CROSS JOIN t LEFT JOIN parsed p ON p.window_start = w.window_start AND p.event_type = t.event_type)
SELECT window_start, event_type,
       (sum(n) OVER (PARTITION BY event_type ORDER BY window_start
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_count
FROM m
"""

KPI_TIMELINE_SQL = f"""
WITH {_SNAP}, {_PARSED}
SELECT (row_number() OVER (ORDER BY window_start, event_type))::BIGINT AS position,
       window_start, window_end, event_type, event_count
FROM parsed
"""

RECENT_WINDOWS_SQL = f"""
WITH {_SNAP}, {_PARSED}
SELECT (row_number() OVER (ORDER BY window_start DESC, event_type))::BIGINT AS rank,
       window_start, window_end, event_type, event_count
FROM parsed ORDER BY window_start DESC, event_type LIMIT 20
"""

KPI_HOURLY_ROLLUP_SQL = f"""
WITH {_SNAP}, {_PARSED}
SELECT date_trunc('hour', window_start) AS hour_start, event_type, sum(event_count)::BIGINT AS event_count
FROM parsed GROUP BY ALL
"""

RESTART_AUDIT_SQL = """
WITH l AS (SELECT *, lag(event_count) OVER (PARTITION BY window_start, event_type ORDER BY line_no) AS previous_count
           FROM kpi_changelog)
SELECT line_no, batch_id, window_start, event_type, previous_count, event_count FROM l
WHERE event_count < previous_count
"""

DUPLICATE_BATCH_AUDIT_SQL = """
SELECT batch_id, window_start, window_end, event_type, event_count, count(*)::BIGINT AS copies,
       min(line_no) AS first_line_no
FROM kpi_changelog GROUP BY batch_id, window_start, window_end, event_type, event_count HAVING count(*) >= 2
"""

DASHBOARD_REFRESH_SQL = f"WITH {_SNAP}, {_PARSED} SELECT * FROM parsed"

SNAPSHOT_MERGE_SQL = """
SELECT window_start, event_type, arg_max(window_end, line_no) AS window_end,
       arg_max(event_count, line_no) AS event_count, max(line_no) AS line_no
FROM kpi_changelog GROUP BY window_start, event_type
"""
