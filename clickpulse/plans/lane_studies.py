"""Studies of the lanes: what reruns did to the curated zone, who comes back, and which watermark delay to choose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators.events import curated_events, decode_records, valid_events
from clickpulse.plans.event_reports import CURATED_SQL
from clickpulse.plans.topic_reports import VALID_RECORDS_SQL
from clickpulse.session import utc
from clickpulse.sources.tables import raw_events, read_table, topic_messages

STORED_COLUMNS = ["line_no", "source_file", "event_type", "price", "event_date"]
DELAYS = (0, 1, 2, 5, 10, 30, 60, 240)


def curated_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, how the stored curated rows differ from those that the export gives now.

    Equal rows pair off one to one. What is left over is missing from the zone
    or extra in it: a row under a wrong date is both, on two dates.
    """
    with utc(spark):
        expected = curated_events(raw_events(spark, data_dir)).select(*STORED_COLUMNS, F.lit(1).alias("_e"), F.lit(0).alias("_s"))
        stored = read_table(spark, data_dir, "curated_events").select(*STORED_COLUMNS, F.lit(0).alias("_e"), F.lit(1).alias("_s"))
        pairs = expected.unionByName(stored).groupBy(*STORED_COLUMNS).agg(F.sum("_e").alias("_e"), F.sum("_s").alias("_s"))
        return pairs.groupBy("event_date").agg(
            F.sum("_e").alias("export_rows"),
            F.sum("_s").alias("curated_rows"),
            F.sum(F.greatest(F.col("_e") - F.col("_s"), F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(F.col("_s") - F.col("_e"), F.lit(0))).alias("extra_rows"),
        )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the shoppers first seen in a week, how many are active in each later week.

    Events shrink to one row per shopper and week before anything is compared.
    """
    with utc(spark):
        active = curated_events(raw_events(spark, data_dir)).where("user_id is not null")
        weeks = active.select("user_id", F.to_date(F.date_trunc("week", "event_ts")).alias("_week")).distinct()
        first = weeks.withColumn("cohort_week", F.min("_week").over(Window.partitionBy("user_id")))
        counts = first.groupBy("cohort_week", (F.datediff("_week", "cohort_week") / 7).cast("int").alias("week_no")).agg(
            F.count(F.lit(1)).alias("shoppers")
        )
        at_first = F.first("shoppers").over(Window.partitionBy("cohort_week").orderBy("week_no"))
        return counts.withColumn("retention", F.col("shoppers") / at_first)


def watermark_delay_study(spark: SparkSession, data_dir: str, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """What each watermark delay, in minutes, would lose: late events, and counts cut short or lost.

    An event is late when its minute ended ``delay`` or more before the newest
    event time that had arrived earlier. That newest time is a running maximum
    over arrival times, taken within each hour and carried over from earlier
    hours, so no task sees all records.
    """
    with utc(spark):
        kept = valid_events(decode_records(topic_messages(spark, data_dir), keep=["timestamp"])).select("timestamp", "event_type", "event_ts")
        hour = F.date_trunc("hour", "timestamp")
        arrivals = kept.groupBy("timestamp").agg(F.max("event_ts").alias("_newest")).withColumn("_hour", hour)
        before = Window.partitionBy("_hour").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
        earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour
        carried = arrivals.groupBy("_hour").agg(F.max("_newest").alias("_n")).select("_hour", F.max("_n").over(earlier).alias("_carried"))
        seen = arrivals.withColumn("_before", F.max("_newest").over(before)).join(carried, "_hour").select(
            "timestamp", F.greatest("_before", "_carried").alias("_seen")
        )
        minute = F.date_trunc("minute", "event_ts")
        behind = F.unix_micros("_seen") - F.unix_micros(minute) - 60_000_000
        judged = kept.join(seen, "timestamp").select(minute.alias("_window"), "event_type", behind.alias("_behind"))
        late = F.array(*[F.struct(F.lit(d).alias("delay_minutes"), F.count_if(F.col("_behind") >= d * 60_000_000).alias("n")) for d in delays])
        keys = judged.groupBy("_window", "event_type").agg(F.count(F.lit(1)).alias("_all"), late.alias("_late"))
        by_delay = keys.select("_all", F.inline("_late")).groupBy("delay_minutes").agg(
            F.sum("n").alias("late_events"),
            F.count_if((F.col("n") > 0) & (F.col("n") < F.col("_all"))).alias("short_counts"),
            F.count_if(F.col("n") == F.col("_all")).alias("lost_counts"),
        )
        all_delays = spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in delays])).alias("delay_minutes"))
        return all_delays.join(by_delay, "delay_minutes", "left").na.fill(0)


CURATED_RECONCILIATION_SQL = f"""
WITH k AS (
  SELECT line_no, source_file, event_type, price, event_date, 1 AS e, 0 AS s FROM ({CURATED_SQL}) c
  UNION ALL SELECT line_no, source_file, event_type, price, event_date, 0, 1 FROM curated_events),
p AS (SELECT event_date, sum(e) AS e, sum(s) AS s FROM k GROUP BY line_no, source_file, event_type, price, event_date)
SELECT event_date, sum(e)::BIGINT AS export_rows, sum(s)::BIGINT AS curated_rows,
       sum(greatest(e - s, 0))::BIGINT AS missing_rows, sum(greatest(s - e, 0))::BIGINT AS extra_rows
FROM p GROUP BY event_date
"""

RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS w FROM ({CURATED_SQL}) c WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(w) AS cohort_week FROM a GROUP BY user_id),
n AS (SELECT cohort_week, CAST((w - cohort_week) / 7 AS INTEGER) AS week_no, count(*)::BIGINT AS shoppers
      FROM a JOIN f USING (user_id) GROUP BY ALL)
SELECT n.cohort_week, n.week_no, n.shoppers, n.shoppers / z.shoppers AS retention
FROM n JOIN n z ON n.cohort_week = z.cohort_week AND z.week_no = 0
"""

WATERMARK_DELAY_SQL = f"""
WITH v AS MATERIALIZED ({VALID_RECORDS_SQL}),
t AS (SELECT "timestamp" AS arrived, max(event_ts) AS m FROM v GROUP BY "timestamp"),
r AS (SELECT arrived, max(m) OVER (ORDER BY arrived ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM t),
d AS (SELECT unnest([{", ".join(map(str, DELAYS))}])::INTEGER AS delay_minutes),
j AS (SELECT date_trunc('minute', event_ts) AS ws, event_type, seen FROM v JOIN r ON v."timestamp" = r.arrived),
k AS (SELECT delay_minutes, ws, event_type, count(*) AS n,
             count(*) FILTER (WHERE ws + INTERVAL 1 MINUTE <= seen - to_minutes(delay_minutes)) AS late
      FROM j CROSS JOIN d GROUP BY ALL)
SELECT delay_minutes, sum(late)::BIGINT AS late_events, count(*) FILTER (WHERE late > 0 AND late < n)::BIGINT AS short_counts,
       count(*) FILTER (WHERE late = n)::BIGINT AS lost_counts
FROM k GROUP BY delay_minutes
"""
