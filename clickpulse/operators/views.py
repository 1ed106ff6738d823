"""Dashboard views over the compacted KPI snapshot.

The snapshot holds one row per (minute, type), so its size follows the time
range and the number of types, not the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.labels import legend_label, share_label, type_label
from clickpulse.operators.changelog import parsed_snapshot
from clickpulse.operators.sequence import with_file_seq


def totals_by_type(snapshot: DataFrame) -> DataFrame:
    """Total count per event type, types compared exactly."""
    return snapshot.groupBy("event_type").agg(F.sum("event_count").cast("long").alias("total"))


def totals_with_labels(snapshot: DataFrame) -> DataFrame:
    return totals_by_type(snapshot).withColumn("label", type_label("event_type"))


def share_of_total(totals: DataFrame) -> DataFrame:
    """Each type's percentage of the grand total (one row per type)."""
    grand = F.sum("total").over(Window.partitionBy())
    return totals.withColumn("percent", F.try_divide(F.col("total") * F.lit(100.0), grand))


def share_labels(shares: DataFrame, minimum: float = 5.0) -> DataFrame:
    return shares.select(
        "event_type",
        "percent",
        share_label("percent", minimum).alias("slice_label"),
        legend_label("event_type", "percent").alias("legend"),
    )


def type_labels(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("event_type").distinct().withColumn("label", type_label("event_type"))


def counts_pivot(snapshot: DataFrame, types: list[str] | None = None) -> DataFrame:
    """The window x type matrix in long form: one row per (window, type), zero where a type is absent.

    Every window of the snapshot has a row for each of ``types``, or for each
    type of the snapshot. Minutes with no row at all are not added.
    """
    parsed = parsed_snapshot(snapshot)
    if types is None:
        wanted = parsed.agg(F.collect_set("event_type").alias("_types"))
    else:
        wanted = parsed.sparkSession.range(1).select(F.array(*[F.lit(t) for t in types]).cast("array<string>").alias("_types"))
    cells = parsed.select("window_start").distinct().join(F.broadcast(wanted)).select(
        "window_start", F.explode("_types").alias("event_type")
    )
    counts = parsed.groupBy("window_start", "event_type").agg(F.sum("event_count").alias("event_count"))
    return cells.join(counts, ["window_start", "event_type"], "left").select(
        "window_start", "event_type", F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count")
    )


def cumulative_counts(snapshot: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Running total per type over the zero-filled matrix.

    Running sums are taken within each type and UTC day (at most 1440 rows per
    window partition), and the totals of earlier days are added from a table
    with one row per type and day, so no single task sees the whole history.
    """
    matrix = counts_pivot(snapshot, types).withColumn("_day", F.to_date("window_start"))
    in_day = Window.partitionBy("event_type", "_day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("event_type").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = matrix.groupBy("event_type", "_day").agg(F.sum("event_count").alias("_n")).select(
        "event_type", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return matrix.withColumn("_run", F.sum("event_count").over(in_day)).join(carry, ["event_type", "_day"]).select(
        "window_start", "event_type", (F.col("_run") + F.col("_before")).cast("long").alias("running_count")
    )


def kpi_timeline(snapshot: DataFrame) -> DataFrame:
    """The parsed snapshot with ``position`` from 1 by (window_start, event_type).

    Positions are computed per UTC day and offset by earlier days' row
    counts, instead of one global window in a single task.
    """
    parsed = parsed_snapshot(snapshot).withColumn("_all", F.lit(0))
    keyed = parsed.withColumn("_order", F.struct("window_start", "event_type"))
    ranked = with_file_seq(keyed, file_col="_all", order_col="_order", block=F.to_date("window_start"), seq_col="_seq")
    return ranked.select(
        (F.col("_seq") + 1).alias("position"), "window_start", "window_end", "event_type", "event_count"
    )


def recent_windows(snapshot: DataFrame, n: int = 20) -> DataFrame:
    """The n newest rows (not windows), ties by type; a distributed top-k."""
    parsed = parsed_snapshot(snapshot)
    top = parsed.orderBy(F.col("window_start").desc(), F.col("event_type").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("window_start").desc(), F.col("event_type").asc()))
    return top.select(rank.cast("long").alias("rank"), "window_start", "window_end", "event_type", "event_count")


def dashboard_views(snapshot: DataFrame, types: list[str] | None = None, recent: int = 20) -> dict[str, DataFrame]:
    """All six dashboard views from one compacted snapshot."""
    totals = totals_by_type(snapshot)
    shares = share_of_total(totals)
    return {
        "totals": totals.withColumn("label", type_label("event_type")),
        "shares": share_labels(shares),
        "matrix": counts_pivot(snapshot, types),
        "running": cumulative_counts(snapshot, types),
        "recent": recent_windows(snapshot, recent),
        "timeline": kpi_timeline(snapshot),
    }
