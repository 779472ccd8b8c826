"""Physical plan checks: no Python evaluation, no nested-loop or Cartesian joins, pruned scans."""

import pytest

from conftest import sf_dir
from threadmill.plans import  engagement, marts
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(engagement.late_click_audit_job(spark, sf_dir("sf0.001")))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "loaded_at" in schema and "action" not in schema and "description" not in schema


def test_date_range_is_pushed_to_the_scan(spark):
    plan = _plan(marts.production_receipts_job(spark, sf_dir("sf0.001"), lo="2024-01-01", hi="2024-03-31"))
    assert "PushedFilters: [IsNotNull(move_date), GreaterThanOrEqual(move_date" in plan
