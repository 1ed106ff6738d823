"""Batch reports over curated events (see ``events.curated_events``).

Every report is a grouped aggregate with partial aggregation before its
shuffle, so a hot key (a crawler user, a popular product, a busy day) is
combined on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.times import format_iso

STAGES = [(1, "view"), (2, "cart"), (3, "purchase")]


def _is(event_type: str):
    return F.col("event_type") == F.lit(event_type)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_activity(curated: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct users and sessions, views, carts, purchases, revenue."""
    purchase = _is("purchase")
    return curated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_session").alias("sessions"),
        _count_if(_is("view")).alias("views"),
        _count_if(_is("cart")).alias("carts"),
        _count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0.0)).alias("revenue"),
    )


def session_funnel(curated: DataFrame) -> DataFrame:
    """Sessions reaching view, cart and purchase, alone and with every earlier stage.

    One aggregate reduces each session to three flags; a second, global
    aggregate sums them, giving three rows.
    """
    flags = (
        curated.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(*[F.max(_is(name).cast("int")).alias(f"s{no}") for no, name in STAGES])
    )
    sums = flags.agg(
        *[F.sum(f"s{no}").alias(f"n{no}") for no, _ in STAGES],
        F.sum("s1").alias("f1"),
        F.sum(F.col("s1") * F.col("s2")).alias("f2"),
        F.sum(F.col("s1") * F.col("s2") * F.col("s3")).alias("f3"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(no).alias("stage_no"),
                F.lit(name).alias("stage"),
                F.coalesce(F.col(f"n{no}"), F.lit(0)).cast("long").alias("sessions"),
                F.coalesce(F.col(f"f{no}"), F.lit(0)).cast("long").alias("funnel_sessions"),
            )
            for no, name in STAGES
        ]
    )
    return sums.select(F.inline(rows))


def conversion_by_brand(curated: DataFrame) -> DataFrame:
    """Views, purchases and purchases / views per brand (null brand is one group)."""
    return (
        curated.filter(_is("view") | _is("purchase"))
        .groupBy("brand")
        .agg(_count_if(_is("view")).alias("views"), _count_if(_is("purchase")).alias("purchases"))
        .withColumn("conversion", F.try_divide(F.col("purchases").cast("double"), F.col("views").cast("double")))
    )


def purchase_revenue_daily(curated: DataFrame) -> DataFrame:
    """Purchases and revenue per (UTC day, category code)."""
    return (
        curated.filter(_is("purchase"))
        .groupBy("event_date", "category_code")
        .agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    )


def top_products_daily(curated: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed products of each day, ties by smaller product_id.

    The rank filter becomes a per-partition group limit before the shuffle,
    so only k candidates per day and partition are exchanged.
    """
    views = (
        curated.filter(_is("view") & F.col("product_id").isNotNull())
        .groupBy("event_date", "product_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("views").desc(), F.col("product_id").asc())
    return (
        views.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("event_date", F.col("rank").cast("int").alias("rank"), "product_id", "views")
    )


def category_rollup(curated: DataFrame) -> DataFrame:
    """Counts per type at every prefix of the dotted category path.

    Rows are pre-aggregated per full code first, so the prefix expansion runs
    on distinct codes rather than on every event.
    """
    per_code = (
        curated.filter(F.col("category_code").isNotNull())
        .groupBy("category_code", "event_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parts = F.split(F.col("category_code"), r"\.", -1)
    levels = F.sequence(F.lit(1), F.size(parts))
    expanded = per_code.select(
        "event_type",
        "n",
        F.posexplode(levels).alias("_i", "level"),
        parts.alias("_parts"),
    ).select(
        F.array_join(F.slice("_parts", 1, F.col("level")), ".").alias("category_prefix"),
        F.col("level").cast("int").alias("level"),
        "event_type",
        "n",
    )
    return expanded.groupBy("category_prefix", "level", "event_type").agg(
        F.sum("n").cast("long").alias("event_count")
    )


def user_activity_daily(curated: DataFrame) -> DataFrame:
    """Per (user, UTC day): rows, distinct sessions, first and last event time."""
    return (
        curated.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_session").alias("sessions"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def top_users_by_events(curated: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the most rows, ties by smaller user_id, with their share.

    The top-k is a distributed ``TakeOrderedAndProject``; the denominator is a
    scalar subquery, so no global window or cross join is needed.
    """
    with_user = curated.filter(F.col("user_id").isNotNull())
    per_user = with_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = with_user.agg(F.count(F.lit(1)))
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "user_id",
        "events",
        (F.col("events") / total.scalar()).alias("share"),
    )


def session_summary(curated: DataFrame) -> DataFrame:
    """One row per session: smallest user id, time span and stage counts."""
    return (
        curated.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("events"),
            _count_if(_is("view")).alias("views"),
            _count_if(_is("cart")).alias("carts"),
            _count_if(_is("purchase")).alias("purchases"),
        )
    )


def distinct_users_per_window(curated: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct users per (window, type)."""
    return (
        curated.filter(F.col("user_id").isNotNull())
        .groupBy(F.window("event_ts", size).alias("w"), "event_type")
        .agg(F.count_distinct("user_id").alias("users"))
        .select(format_iso("w.start").alias("window_start"), "event_type", "users")
    )


# Sketch size for approximate distinct counts: 2^14 registers, a relative
# standard error near 0.8%; small sets are counted exactly.
HLL_LG_K = 14


def approx_distinct_users_per_window(curated: DataFrame, size: str = "1 hour", lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct users per (window, type) from mergeable HLL sketches of bounded size."""
    return (
        curated.filter(F.col("user_id").isNotNull())
        .groupBy(F.window("event_ts", size).alias("w"), "event_type")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_estimate"))
        .select(format_iso("w.start").alias("window_start"), "event_type", "users_estimate")
    )


def approx_price_quantiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of viewed prices per category.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns values from the data, with rank error about 1 / accuracy.
    """
    return (
        curated.filter(_is("view") & F.col("price").isNotNull())
        .groupBy("category_code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("category_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def heavy_hitter_products(curated: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all product views.

    Counts are combined map-side per product before one shuffle, and the
    threshold comes from a scalar subquery over the same rows.
    """
    views = curated.filter(_is("view") & F.col("product_id").isNotNull())
    total = views.agg(F.count(F.lit(1)))
    per_product = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views_estimate"))
    return per_product.filter(F.col("views_estimate") >= total.scalar() * F.lit(support))


def minute_index(ts_col: str = "event_ts") -> F.Column:
    """Minutes since the epoch of an instant."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(60_000_000)).cast("long")


def _minute_ts(idx: F.Column) -> F.Column:
    return F.timestamp_micros(idx * F.lit(60_000_000))


def index_range(df: DataFrame, col: str) -> DataFrame:
    """Every integer from the smallest to the largest value of ``col``, as a
    distributed range (one small action reads the bounds), so a long span
    is generated by many tasks rather than exploded in one row."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    spark = df.sparkSession
    if lo is None:
        return spark.range(0).select(F.col("id").alias(col))
    return spark.range(lo, hi + 1).select(F.col("id").alias(col))


def silent_minutes(events: DataFrame) -> DataFrame:
    """Minutes between the first and last active minute that hold no event."""
    active = events.select(minute_index().alias("m")).distinct()
    every = index_range(active, "m")
    gaps = every.join(active, "m", "left_anti")
    return gaps.select(_minute_ts(F.col("m")).alias("window_start"))


def minute_count_anomalies(events: DataFrame, lookback: int = 60, sigmas: float = 3.0) -> DataFrame:
    """Minutes whose count exceeds the previous ``lookback`` minutes' mean by
    more than ``sigmas`` population standard deviations.

    The zero-filled minute series is windowed per UTC day; each day also
    receives a copy of the previous day's last ``lookback`` minutes, so the
    look-back frame never needs a global, single-task window.
    """
    per_minute = events.groupBy(minute_index().alias("m")).agg(F.count(F.lit(1)).alias("n"))
    every = index_range(per_minute, "m")
    series = every.join(per_minute, "m", "left").select("m", F.coalesce("n", F.lit(0)).alias("n"))
    day = F.floor(F.col("m") / F.lit(1440)).cast("long")
    own = series.select("m", "n", day.alias("_day"), F.lit(False).alias("_halo"))
    halo = series.filter((F.col("m") - day * F.lit(1440)) >= F.lit(1440 - lookback)).select(
        "m", "n", (day + 1).alias("_day"), F.lit(True).alias("_halo")
    )
    frame = Window.partitionBy("_day").orderBy("m").rowsBetween(-lookback, -1)
    big = "decimal(38,0)"
    scored = own.unionByName(halo).select(
        "m",
        "n",
        "_halo",
        F.count(F.lit(1)).over(frame).alias("_k"),
        F.sum(F.col("n").cast(big)).over(frame).alias("_s"),
        F.sum((F.col("n") * F.col("n")).cast(big)).over(frame).alias("_q"),
        F.avg("n").over(frame).alias("baseline_mean"),
        F.stddev_pop("n").over(frame).alias("baseline_std"),
    )
    # The test n > mean + sigmas * std is decided on exact integers, so counts
    # that sit exactly on the threshold never flip on rounding:
    # k*n - s > 0 and (k*n - s)^2 > sigmas^2 * (k*q - s^2), k*q - s^2 > 0.
    k = F.lit(lookback).cast(big)
    lead = k * F.col("n").cast(big) - F.col("_s")
    spread = k * F.col("_q") - F.col("_s") * F.col("_s")
    ratio = F.lit(sigmas * sigmas)
    over = (lead > 0) & (lead * lead > spread * ratio)
    return scored.filter(
        ~F.col("_halo") & (F.col("_k") == lookback) & (spread > 0) & over
    ).select(
        _minute_ts(F.col("m")).alias("window_start"),
        F.col("n").cast("long").alias("event_count"),
        "baseline_mean",
        "baseline_std",
    )
