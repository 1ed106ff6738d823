"""Plan shape: JVM-only expressions, one JSON parse, pushdown and pruning."""

from clickpulse.plans import event_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_read_only_needed_columns(spark, sf001):
    plan = _plan(event_reports.windowed_counts(spark, sf001))
    assert "ReadSchema: struct<event_time:string,event_type:string>" in plan
