"""Report laws and the error bounds of the approximate aggregates."""

import bisect
import math

from pyspark.sql import functions as F

from clickpulse.operators import reports
from clickpulse.operators.events import curated_events
from clickpulse.plans import event_reports
from clickpulse.session import utc
from clickpulse.sources.tables import raw_events


def test_approx_distinct_within_bounds(spark, sf001):
    with utc(spark):
        exact = {(r.window_start, r.event_type): r.users for r in event_reports.distinct_users_per_window(spark, sf001).collect()}
        approx = {(r.window_start, r.event_type): r.users_estimate
                  for r in event_reports.approx_distinct_users_per_window(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        bound = 1 if n < 100 else 0.05 * n
        assert abs(approx[k] - n) <= bound, (k, n, approx[k])


def test_price_quantiles_rank_error(spark, sf001):
    with utc(spark):
        cur = curated_events(raw_events(spark, sf001)).filter((F.col("event_type") == "view") & F.col("price").isNotNull())
        groups = {}
        for r in cur.select("category_code", "price").collect():
            groups.setdefault(r.category_code, []).append(r.price)
        got = event_reports.approx_price_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        prices = sorted(groups[r.category_code])
        n = len(prices)
        assert r.n == n
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            lo, hi = bisect.bisect_left(prices, value), bisect.bisect_right(prices, value) - 1
            assert lo <= hi, "value taken from the group"
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack + 1


def test_heavy_hitters(spark, sf001):
    with utc(spark):
        cur = curated_events(raw_events(spark, sf001)).filter((F.col("event_type") == "view") & F.col("product_id").isNotNull())
        counts = {r.product_id: r.c for r in cur.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
        got = {r.product_id: r.views_estimate for r in event_reports.approx_top_products(spark, sf001, 0.001).collect()}
    total = sum(counts.values())
    assert got, "some products pass the threshold"
    for p, c in counts.items():
        if c >= 0.001 * total:
            assert p in got
        if c < 0.0009 * total:
            assert p not in got
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_funnel_and_rollup_laws(spark, sf001):
    with utc(spark):
        funnel = sorted(event_reports.session_funnel(spark, sf001).collect())
        rollup = event_reports.category_rollup(spark, sf001)
        level1 = {r.event_type: r.n for r in rollup.filter("level = 1").groupBy("event_type").agg(F.sum("event_count").alias("n")).collect()}
        cur = curated_events(raw_events(spark, sf001)).filter(F.col("category_code").isNotNull())
        with_code = {r.event_type: r.n for r in cur.groupBy("event_type").agg(F.count("*").alias("n")).collect()}
    assert funnel[0].funnel_sessions == funnel[0].sessions
    assert funnel[0].funnel_sessions >= funnel[1].funnel_sessions >= funnel[2].funnel_sessions
    assert level1 == with_code


def test_cumulative_ends_at_totals(spark, sf001):
    from clickpulse.plans import dashboard

    with utc(spark):
        running = dashboard.cumulative_counts(spark, sf001)
        last = running.groupBy("event_type").agg(F.max_by("running_count", "window_start").alias("n"))
        totals = {r.event_type: r.total for r in dashboard.totals_by_type(spark, sf001).collect()}
        shares = sum(r.percent for r in dashboard.share_of_total(spark, sf001).collect())
    assert {r.event_type: r.n for r in last.collect()} == totals
    assert math.isclose(shares, 100.0, abs_tol=1e-9)


def test_minute_anomaly_halo_spans_days(spark):
    base = [("2024-01-01 23:%02d:00 UTC" % m, "view") for m in range(0, 60)]
    rows = []
    for minute, (t, e) in enumerate(base):
        rows += [(t, e)] * (1 + minute % 2)
    rows += [("2024-01-02 00:00:30 UTC", "view")] * 20
    df = spark.createDataFrame(rows, "event_time string, event_type string")
    with utc(spark):
        events = df.withColumn("event_ts", F.col("event_time").try_cast("timestamp"))
        got = [(r.window_start.hour, r.event_count) for r in reports.minute_count_anomalies(events).collect()]
    assert got == [(0, 20)]
