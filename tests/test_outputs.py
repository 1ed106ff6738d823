"""Jobs that write: curated reruns, dashboard refresh outputs, publishing."""

import os
from clickpulse.plans import dashboard
from clickpulse.session import utc


def test_dashboard_refresh_writes_every_view(spark, sf001, scratch):
    with utc(spark):
        snapshot = dashboard.kpi_dashboard_refresh(spark, sf001, f"{scratch}/dash")
        assert snapshot.count() == dashboard.latest_kpis(spark, sf001).count()
        views = {name: spark.read.parquet(f"{scratch}/dash/{name}") for name in
                 ("totals", "shares", "matrix", "running", "recent", "timeline")}
        assert views["recent"].count() == 20
        assert views["totals"].count() == views["shares"].count()
        assert views["timeline"].count() == snapshot.count()
        assert {"label"} <= set(views["totals"].columns) and {"slice_label", "legend"} <= set(views["shares"].columns)
