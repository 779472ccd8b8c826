import datetime as dt
import os
import tempfile

import pytest

from conftest import assert_rows_equal, duck, sf_dir
from threadmill.plans import engagement, marts, mix, refresh

USAGE_WINDOW_SQL = refresh.MATERIAL_USAGE_CATCHUP_SQL


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="tm-test-"), name)


def test_reruns_change_nothing(spark):
    d = sf_dir("sf0.01")
    root = fresh("engagement")
    first = sorted(tuple(r) for r in refresh.daily_engagement_refresh(spark, d, root).collect())
    again = sorted(tuple(r) for r in refresh.daily_engagement_refresh(
        spark, d, root, dates=[dt.date(2024, 8, 1), dt.date(2024, 8, 2)]).collect())
    assert first == again
    online = spark.read.parquet(os.path.join(root, "online_time"))
    assert_rows_equal([tuple(r) for r in online.select("customer_id", "date", "online_min",
                                                       "customer_name").collect()],
                      duck(d).execute(engagement.CUSTOMER_ONLINE_TIME_SQL).fetchall())
    clicks = spark.read.parquet(os.path.join(root, "clicks"))
    assert clicks.count() == engagement.clean_clicks_job(spark, d).count()
    assert {r.local_date.month for r in clicks.select("local_date").distinct().collect()} == set(range(7, 13))

    fx = fresh("fx")
    a = refresh.fx_rate_refresh(spark, d, fx).count()
    assert refresh.fx_rate_refresh(spark, d, fx).count() == a
    mix_t = fresh("mix")
    m1 = refresh.standard_mix_refresh(spark, d, mix_t).count()
    assert refresh.standard_mix_refresh(spark, d, mix_t).count() == m1
    assert spark.read.parquet(mix_t).count() == m1


def test_local_day_bounds_reach_the_scan_and_keep_both_edges(spark, tmp_path):
    day = dt.date(2024, 7, 2)
    rows = [(i, t) for i, t in enumerate(["2024-07-01 15:59:59", "2024-07-01 16:00:00", "2024-07-02 15:59:59",
                                          "2024-07-02 16:00:00"])]
    spark.createDataFrame(rows, "id int, t string").selectExpr("id", "CAST(t AS TIMESTAMP_NTZ) AS ts").write.parquet(
        str(tmp_path / "clicks"))
    kept = spark.read.parquet(str(tmp_path / "clicks")).where(engagement.within_local_days("ts", day, day))
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan
