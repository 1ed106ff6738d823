"""Jobs over the CSV export table (``raw_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.times import format_iso
from clickpulse.operators import reports
from clickpulse.operators.events import curated_events, encode_events, normalize_missing, valid_events, with_event_ts
from clickpulse.operators.sequence import with_file_seq
from clickpulse.operators.windows import windowed_counts as count_windows
from clickpulse.schemas import EVENT_COLUMNS
from clickpulse.session import utc
from clickpulse.sources.tables import raw_events


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_events(raw_events(spark, data_dir))


def windowed_counts(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Valid export rows counted per event type in epoch-aligned windows."""
    with utc(spark):
        return count_windows(valid_events(raw_events(spark, data_dir)), size)


def hourly_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export rows counted per event type in one-hour windows."""
    return windowed_counts(spark, data_dir, "1 hour")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export row's event time text and the instant it spells."""
    with utc(spark):
        return with_event_ts(raw_events(spark, data_dir)).select("line_no", "event_time", "event_ts")


def format_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute window bounds of each valid export row as ISO 8601 UTC text."""
    with utc(spark):
        w = F.window("event_ts", "1 minute")
        return valid_events(raw_events(spark, data_dir)).select(
            "line_no", format_iso(w.start).alias("window_start"), format_iso(w.end).alias("window_end")
        )


def normalize_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows with NaN prices turned into nulls."""
    with utc(spark):
        return normalize_missing(raw_events(spark, data_dir), ["price"])


def encode_events_job(spark: SparkSession, data_dir: str, key_field: str = "user_id") -> DataFrame:
    """Export rows as message key text and JSON value text."""
    with utc(spark):
        return encode_events(raw_events(spark, data_dir), key_field)


def csv_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export rows with their dense position per file (``seq``)."""
    with utc(spark):
        seq = with_file_seq(raw_events(spark, data_dir))
        return seq.select("source_file", "seq", "line_no", *EVENT_COLUMNS)


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.daily_activity(_curated(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.session_funnel(_curated(spark, data_dir))


def conversion_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.conversion_by_brand(_curated(spark, data_dir))


def purchase_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.purchase_revenue_daily(_curated(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    with utc(spark):
        return reports.top_products_daily(_curated(spark, data_dir), k)


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.category_rollup(_curated(spark, data_dir))


def user_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.user_activity_daily(_curated(spark, data_dir))


def top_users_by_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    with utc(spark):
        return reports.top_users_by_events(_curated(spark, data_dir), k)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.session_summary(_curated(spark, data_dir))


def distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.distinct_users_per_window(_curated(spark, data_dir))


def approx_distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.approx_distinct_users_per_window(_curated(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.approx_price_quantiles(_curated(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    with utc(spark):
        return reports.heavy_hitter_products(_curated(spark, data_dir), support)


def silent_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.silent_minutes(valid_events(raw_events(spark, data_dir)))


def minute_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    with utc(spark):
        return reports.minute_count_anomalies(_curated(spark, data_dir))


def repeated_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of export rows equal in all nine event fields (nulls equal, NaN equal)."""
    with utc(spark):
        return (
            raw_events(spark, data_dir)
            .groupBy(*EVENT_COLUMNS)
            .agg(
                F.min("line_no").alias("first_line_no"),
                F.max("line_no").alias("last_line_no"),
                F.count(F.lit(1)).alias("copies"),
            )
            .filter(F.col("copies") >= 2)
            .select("first_line_no", "last_line_no", "copies")
        )


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
# Event time text to a UTC instant, for the forms the export uses.
EVENT_TS_SQL = (
    "coalesce(try_strptime(event_time, ['%Y-%m-%d %H:%M:%S UTC', '%Y-%m-%dT%H:%M:%SZ', "
    "'%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S%z')))"
)
ISO_SQL = "'%Y-%m-%dT%H:%M:%SZ'"
CURATED_SQL = f"""
SELECT line_no, source_file, event_time, event_type, product_id, category_id, category_code, brand,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session,
       {EVENT_TS_SQL} AS event_ts, CAST({EVENT_TS_SQL} AS DATE) AS event_date
FROM raw_events
WHERE event_type IS NOT NULL AND {EVENT_TS_SQL} IS NOT NULL
"""

WINDOWED_COUNTS_SQL = f"""
WITH v AS (SELECT event_type, date_trunc('minute', {EVENT_TS_SQL}) AS ws FROM raw_events)
SELECT strftime(ws, {ISO_SQL}) AS window_start, strftime(ws + INTERVAL 1 MINUTE, {ISO_SQL}) AS window_end,
       event_type, count(*)::BIGINT AS event_count
FROM v WHERE event_type IS NOT NULL AND ws IS NOT NULL GROUP BY ws, event_type
"""

HOURLY_COUNTS_SQL = f"""
WITH v AS (SELECT event_type, date_trunc('hour', {EVENT_TS_SQL}) AS ws FROM raw_events)
SELECT strftime(ws, {ISO_SQL}) AS window_start, strftime(ws + INTERVAL 1 HOUR, {ISO_SQL}) AS window_end,
       event_type, count(*)::BIGINT AS event_count
FROM v WHERE event_type IS NOT NULL AND ws IS NOT NULL GROUP BY ws, event_type
"""

PARSE_EVENT_TIME_SQL = f"SELECT line_no, event_time, {EVENT_TS_SQL} AS event_ts FROM raw_events"

FORMAT_WINDOW_BOUNDS_SQL = f"""
WITH v AS (SELECT line_no, event_type, date_trunc('minute', {EVENT_TS_SQL}) AS ws FROM raw_events)
SELECT line_no, strftime(ws, {ISO_SQL}) AS window_start, strftime(ws + INTERVAL 1 MINUTE, {ISO_SQL}) AS window_end
FROM v WHERE event_type IS NOT NULL AND ws IS NOT NULL
"""

NORMALIZE_MISSING_SQL = """
SELECT line_no, source_file, event_time, event_type, product_id, category_id, category_code, brand,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
FROM raw_events
"""

CSV_EVENT_SCAN_SQL = """
SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY line_no) - 1)::BIGINT AS seq,
       line_no, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM raw_events
"""

DAILY_ACTIVITY_SQL = f"""
WITH c AS ({CURATED_SQL})
SELECT event_date, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT user_session)::BIGINT AS sessions,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM c GROUP BY event_date
"""

SESSION_FUNNEL_SQL = f"""
WITH c AS ({CURATED_SQL}),
s AS (
  SELECT user_session,
         max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM c WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT 1 AS stage_no, 'view' AS stage, sum(v)::BIGINT AS sessions, sum(v)::BIGINT AS funnel_sessions FROM s
UNION ALL SELECT 2, 'cart', sum(c)::BIGINT, sum(v * c)::BIGINT FROM s
UNION ALL SELECT 3, 'purchase', sum(p)::BIGINT, sum(v * c * p)::BIGINT FROM s
"""

CONVERSION_BY_BRAND_SQL = f"""
WITH c AS ({CURATED_SQL})
SELECT brand, count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE event_type = 'purchase') / count(*) FILTER (WHERE event_type = 'view') END
         AS conversion
FROM c WHERE event_type IN ('view', 'purchase') GROUP BY brand
"""

PURCHASE_REVENUE_DAILY_SQL = f"""
WITH c AS ({CURATED_SQL})
SELECT event_date, category_code, count(*)::BIGINT AS purchases, coalesce(sum(price), 0)::DOUBLE AS revenue
FROM c WHERE event_type = 'purchase' GROUP BY event_date, category_code
"""

TOP_PRODUCTS_DAILY_SQL = f"""
WITH c AS ({CURATED_SQL}),
v AS (SELECT event_date, product_id, count(*)::BIGINT AS views FROM c
      WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, product_id) AS rank FROM v)
SELECT event_date, rank::INTEGER AS rank, product_id, views FROM r WHERE rank <= 10
"""

CATEGORY_ROLLUP_SQL = f"""
WITH c AS ({CURATED_SQL}),
p AS (
  SELECT event_type, string_split(category_code, '.') AS parts FROM c WHERE category_code IS NOT NULL),
x AS (SELECT event_type, parts, unnest(range(1, len(parts) + 1)) AS level FROM p)
SELECT array_to_string(parts[1:level], '.') AS category_prefix, level::INTEGER AS level, event_type,
       count(*)::BIGINT AS event_count
FROM x GROUP BY ALL
"""

USER_ACTIVITY_DAILY_SQL = f"""
WITH c AS ({CURATED_SQL})
SELECT user_id, event_date, count(*)::BIGINT AS events, count(DISTINCT user_session)::BIGINT AS sessions,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM c WHERE user_id IS NOT NULL GROUP BY user_id, event_date
"""

TOP_USERS_SQL = f"""
WITH c AS ({CURATED_SQL}),
u AS (SELECT user_id, count(*)::BIGINT AS events FROM c WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT sum(events) AS total FROM u)
SELECT (row_number() OVER (ORDER BY events DESC, user_id))::INTEGER AS rank, user_id, events,
       events / total AS share
FROM u, t ORDER BY events DESC, user_id LIMIT 20
"""

SESSION_SUMMARY_SQL = f"""
WITH c AS ({CURATED_SQL})
SELECT user_session, min(user_id) AS user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
FROM c WHERE user_session IS NOT NULL GROUP BY user_session
"""

DISTINCT_USERS_SQL = f"""
WITH c AS ({CURATED_SQL})
SELECT strftime(date_trunc('hour', event_ts), {ISO_SQL}) AS window_start, event_type,
       count(DISTINCT user_id)::BIGINT AS users
FROM c WHERE user_id IS NOT NULL GROUP BY ALL
"""

SILENT_MINUTES_SQL = f"""
WITH m AS (SELECT DISTINCT date_trunc('minute', {EVENT_TS_SQL}) AS ws FROM raw_events
           WHERE event_type IS NOT NULL AND {EVENT_TS_SQL} IS NOT NULL),
b AS (SELECT min(ws) AS lo, max(ws) AS hi FROM m),
g AS (SELECT unnest(range(lo, hi + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS ws FROM b)
SELECT ws AS window_start FROM g WHERE ws NOT IN (SELECT ws FROM m)
"""

MINUTE_ANOMALIES_SQL = f"""
WITH c AS ({CURATED_SQL}),
m AS (SELECT date_trunc('minute', event_ts) AS ws, count(*) AS n FROM c GROUP BY 1),
b AS (SELECT min(ws) AS lo, max(ws) AS hi FROM m),
g AS (SELECT unnest(range(lo, hi + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS ws FROM b),
s AS (SELECT g.ws, coalesce(m.n, 0) AS n FROM g LEFT JOIN m USING (ws)),
w AS (
  SELECT ws, n, count(*) OVER f AS k, sum(n::HUGEINT) OVER f AS s1, sum(n::HUGEINT * n) OVER f AS s2,
         avg(n) OVER f AS baseline_mean, stddev_pop(n) OVER f AS baseline_std
  FROM s WINDOW f AS (ORDER BY ws ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT ws AS window_start, n::BIGINT AS event_count, baseline_mean, baseline_std
FROM w
WHERE k = 60 AND 60 * s2 - s1 * s1 > 0 AND 60 * n - s1 > 0
  AND (60 * n - s1) * (60 * n - s1) > 9 * (60 * s2 - s1 * s1)
"""

REPEATED_EXPORT_LINES_SQL = """
SELECT min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*)::BIGINT AS copies
FROM raw_events
GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
HAVING count(*) >= 2
"""
