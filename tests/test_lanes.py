"""Whole lanes, and products viewed together, against their reference SQL and their laws."""

import os

import duckdb
import pytest
from clickpulse.operators import affinity
from clickpulse.operators.affinity import viewed_together


def test_long_sessions_are_paired_in_blocks(spark):
    views = [("long", i) for i in range(700)] + [("short", 3), ("short", 5), ("short", 5), (None, 5), ("short", None)]
    found = viewed_together(spark.createDataFrame(views, "user_session string, product_id long"), k=2, block=50).collect()
    best = {(r.product_id, r["rank"]): (r.also_viewed_id, r.sessions) for r in found}
    assert len(best) == 1400 and best[3, 1] == (5, 2) and best[3, 2] == (0, 1) and best[699, 2] == (1, 1)


def test_pairs_of_products_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(affinity, "TASK_PAIRS", 100)
    views = spark.createDataFrame([(f"s{i % 5}", i) for i in range(100)], "user_session string, product_id long")
    found = viewed_together(views, k=3)
    assert found.count() == 300  # each of the 5 sessions has 400 pairs
    assert ", 21), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
