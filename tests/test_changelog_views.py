"""Changelog compaction, the dashboard views and the batch-per-directory log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import changelog as cl
from clickpulse.operators import views
from clickpulse.schemas import CHANGELOG_SCHEMA
from clickpulse.session import utc
from clickpulse.sources import kpi_log

D = "2024-01-01T00:"


def _line(no, batch, minute, etype, count):
    start = f"{D}{minute:02d}:00Z"
    end = f"{D}{minute + 1:02d}:00Z"
    return (no, batch, start, end, etype, count)


# The (00:03, view) count falls on purpose, as after a restart without state.
LINES = [
    _line(0, 0, 0, "view", 10),
    _line(1, 0, 0, "cart", 3),
    _line(2, 1, 0, "view", 15),
    _line(3, 1, 1, "view", 9),
    _line(4, 2, 3, "purchase", 1),
    _line(5, 2, 3, "view", 6),
    _line(6, 3, 3, "view", 4),
    _line(7, 3, 3, "cart", 8),
]


@pytest.fixture
def log(spark):
    return spark.createDataFrame(LINES, CHANGELOG_SCHEMA)


def ts(minute):
    return dt.datetime(2024, 1, 1, 0, minute)


def test_latest_line_wins_not_largest(spark, log):
    with utc(spark):
        snap = {(r.window_start, r.event_type): r.event_count for r in cl.latest_kpis(log).collect()}
    assert snap[(f"{D}03:00Z", "view")] == 4 and snap[(f"{D}00:00Z", "view")] == 15
    assert len(snap) == 6


def test_compaction_is_idempotent(spark, log):
    with utc(spark):
        once = cl.latest_kpis(log, keep_version=True)
        twice = cl.latest_kpis(once, keep_version=True)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_views(spark, log):
    with utc(spark):
        snap = cl.latest_kpis(log)
        totals = {r.event_type: r.total for r in views.totals_by_type(snap).collect()}
        shares = {r.event_type: r.percent for r in views.share_of_total(views.totals_by_type(snap)).collect()}
        matrix = {(r.window_start, r.event_type): r.event_count for r in views.counts_pivot(snap).collect()}
        running = {(r.window_start, r.event_type): r.running_count for r in views.cumulative_counts(snap).collect()}
        recent = [(r.rank, r.event_type, r.event_count) for r in views.recent_windows(snap, 2).orderBy("rank").collect()]
        timeline = [r.position for r in views.kpi_timeline(snap).orderBy("window_start", "event_type").collect()]
    assert totals == {"cart": 11, "purchase": 1, "view": 28}
    assert shares == pytest.approx({"cart": 27.5, "purchase": 2.5, "view": 70.0})
    assert [matrix[(ts(m), t)] for m in (0, 1, 3) for t in ("cart", "purchase", "view")] == [3, 0, 15, 0, 0, 9, 8, 1, 4]
    assert (ts(2), "view") not in matrix
    assert [running[(ts(m), t)] for m in (0, 1, 3) for t in ("cart", "purchase", "view")] == [3, 0, 15, 3, 0, 24, 11, 1, 28]
    assert recent == [(1, "cart", 8), (2, "purchase", 1)]
    assert timeline == [1, 2, 3, 4, 5, 6]


def test_explicit_types_give_zero_columns(spark, log):
    with utc(spark):
        pivot = views.counts_pivot(cl.latest_kpis(log), ["view", "wishlist"])
        got = {(r.window_start, r.event_type): r.event_count for r in pivot.collect()}
    assert got[(ts(0), "wishlist")] == 0 and got[(ts(0), "view")] == 15 and len(got) == 6


def test_cumulative_carries_across_days(spark):
    lines = [
        (0, 0, "2024-01-01T23:59:00Z", "2024-01-02T00:00:00Z", "view", 2),
        (1, 0, "2024-01-02T00:00:00Z", "2024-01-02T00:01:00Z", "cart", 1),
        (2, 0, "2024-01-03T10:00:00Z", "2024-01-03T10:01:00Z", "view", 5),
    ]
    with utc(spark):
        snap = cl.latest_kpis(spark.createDataFrame(lines, CHANGELOG_SCHEMA))
        got = {(r.window_start.day, r.event_type): r.running_count for r in views.cumulative_counts(snap).collect()}
    assert got == {(1, "view"): 2, (1, "cart"): 0, (2, "view"): 2, (2, "cart"): 1, (3, "view"): 7, (3, "cart"): 1}


def test_empty_log_gives_empty_views(spark, scratch):
    with utc(spark):
        empty = kpi_log.read_changelog(spark, f"{scratch}/missing")
        assert empty.count() == 0
        snap = cl.latest_kpis(empty, version_col="batch_id")
        assert views.totals_by_type(snap).count() == 0
        assert views.counts_pivot(snap).count() == 0
        assert views.recent_windows(snap).count() == 0
        missing = kpi_log.read_changelog_table(spark, f"{scratch}/nothing-here")
        assert missing.count() == 0 and missing.columns == CHANGELOG_SCHEMA.fieldNames()


def test_restart_and_duplicate_audits(spark, log):
    doubled = log.unionByName(spark.createDataFrame([_line(8, 3, 3, "cart", 8)], CHANGELOG_SCHEMA))
    with utc(spark):
        drops = [(r.line_no, r.previous_count, r.event_count) for r in cl.restart_drops(doubled).collect()]
        dups = [(r.copies, r.first_line_no) for r in cl.duplicate_lines(doubled).collect()]
    assert drops == [(6, 6, 4)]
    assert dups == [(2, 7)]


def test_batch_rewrite_replaces_and_empty_batch_writes_nothing(spark, scratch, log):
    root = f"{scratch}/log"
    kpis = log.drop("line_no")
    with utc(spark):
        for b in (0, 1, 2, 3):
            kpi_log.write_batch(kpis.filter(F.col("batch_id") == b).drop("batch_id").persist(), root, b)
        kpi_log.write_batch(kpis.filter(F.col("batch_id") == 0).drop("batch_id"), root, 0)
        assert kpi_log.write_batch(kpis.filter(F.lit(False)).drop("batch_id"), root, 9) == 0
        back = kpi_log.read_changelog(spark, root)
        assert back.count() == len(LINES)
        assert back.filter("batch_id = 9").count() == 0
        assert sorted(r.batch_id for r in kpi_log.committed_batches(spark, root).collect()) == [0, 1, 2, 3]


def test_backfill_write_is_idempotent(spark, scratch, log):
    root = f"{scratch}/backfill"
    with utc(spark):
        kpi_log.write_batches(log.drop("line_no"), root)
        kpi_log.write_batches(log.drop("line_no").filter("batch_id = 0"), root)
        back = kpi_log.read_changelog(spark, root)
        assert back.count() == len(LINES)
        assert sorted(r.batch_id for r in kpi_log.committed_batches(spark, root).collect()) == [0, 1, 2, 3]


def test_snapshot_merge_order_and_split_invariance(spark, scratch, log):
    expected = None
    with utc(spark):
        for split in ([8], [3, 8], [1, 5, 8]):
            store = cl.KpiSnapshot(spark, f"{scratch}/snap{len(split)}", f"{scratch}/stage{len(split)}")
            for hi in split:
                store.merge(log.filter(F.col("line_no") < hi))
            store.merge(log)  # a rerun applies nothing new
            got = sorted(tuple(r) for r in store.read().select("window_start", "event_type", "event_count", "line_no").collect())
            expected = expected or got
            assert got == expected
    assert ("2024-01-01T00:03:00Z", "view", 4, 6) in expected


def test_matrix_keeps_every_window_and_takes_an_empty_log(spark, log):
    with utc(spark):
        snapshot = cl.latest_kpis(log)
        windows = snapshot.select("window_start").distinct().count()
        assert views.counts_pivot(snapshot, ["no-such-type"]).count() == windows
        assert views.cumulative_counts(snapshot, ["no-such-type"]).agg(F.sum("running_count")).first()[0] == 0
        for view in views.dashboard_views(snapshot.limit(0)).values():
            assert view.count() == 0
