import datetime as dt
from decimal import Decimal

import pytest

from conftest import assert_matches_sql, odd_dir, sf_dir
from threadmill.plans import engagement as E
from threadmill.sources.tables import SCHEMAS

JOBS = [
    (E.clean_clicks_job, E.CLEAN_CLICKS_SQL),
    (E.customer_online_time_job, E.CUSTOMER_ONLINE_TIME_SQL),
    (E.online_time_with_sales_job, E.ONLINE_TIME_WITH_SALES_SQL),
    (E.daily_engagement_job, E.DAILY_ENGAGEMENT_SQL),
    (E.click_gap_histogram_job, E.CLICK_GAP_HISTOGRAM_SQL),
    (E.customer_sessions_job, E.CUSTOMER_SESSIONS_SQL),
    (E.late_click_audit_job, E.LATE_CLICK_AUDIT_SQL),
    (E.click_user_audit_job, E.CLICK_USER_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = odd_dir() if where == "odd" else sf_dir(where)
    n = assert_matches_sql(job(spark, d), sql, d)
    assert n > 0


def _log(spark, rows):
    # made-up portal clicks for the test: (user_name, user_id, utc ts)
    data = [(f"id{i}", name, uid, ts, "view", "page", ts) for i, (name, uid, ts) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["click_log"])


def _users(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["portal_users"])


def utc(h, m, day=1):
    # local time h:m on 2024-07-<day> is 8 hours earlier in UTC
    return dt.datetime(2024, 7, day, h, m) - dt.timedelta(hours=8)


def test_gaps_of_zero_and_above_ten_do_not_count(spark):
    log = _log(spark, [("a", 1, utc(9, 0)), ("a", 1, utc(9, 4)), ("a", 1, utc(9, 14)),
                       ("a", 1, utc(9, 14)), ("a", 1, utc(9, 25))])
    users = _users(spark, [(1, "a", 10)])
    rows = E.customer_online_time(E.clean_clicks(log), users).collect()
    assert [(r.customer_id, r.date, r.online_min, r.customer_name) for r in rows] == [
        (10, dt.date(2024, 7, 1), 14.0, "a")]


def test_gap_never_crosses_local_midnight(spark):
    log = _log(spark, [("a", 1, utc(23, 58)), ("a", 1, utc(0, 2, day=2))])
    users = _users(spark, [(1, "a", 10)])
    assert E.customer_online_time(E.clean_clicks(log), users).count() == 0
    sessions = E.customer_sessions(E.clean_clicks(log), users).collect()
    assert sorted((r.date, r.clicks, r.online_min) for r in sessions) == [
        (dt.date(2024, 7, 1), 1, 0.0), (dt.date(2024, 7, 2), 1, 0.0)]


def test_users_of_one_customer_share_a_timeline_and_unmapped_drop(spark):
    log = _log(spark, [("a", 1, utc(9, 0)), ("b", 2, utc(9, 5)), ("c", 3, utc(9, 6)),
                       (None, 1, utc(9, 7)), ("a", None, utc(9, 8))])
    users = _users(spark, [(1, "a", 10), (2, "b", 10), (3, "c", None)])
    rows = E.customer_online_time(E.clean_clicks(log), users).collect()
    assert [(r.online_min, r.customer_name) for r in rows] == [(5.0, "a")]


def test_exactly_ten_minutes_stays_in_session(spark):
    log = _log(spark, [("a", 1, utc(9, 0)), ("a", 1, utc(9, 10)), ("a", 1, utc(9, 10)),
                       ("a", 1, utc(9, 21)), ("a", 1, utc(9, 29))])
    users = _users(spark, [(1, "a", 10)])
    s = sorted((r.session_start.minute, r.clicks, r.online_min)
               for r in E.customer_sessions(E.clean_clicks(log), users).collect())
    assert s == [(0, 3, 10.0), (21, 2, 8.0)]
    h = sorted((r.bin_upper, r.gaps)
               for r in E.click_gap_histogram(E.clean_clicks(log), users).collect())
    assert h == [(10, 2), (20, 1)]


def test_hot_customer_spanning_many_buckets(spark):
    # one customer clicking every 45 seconds for five hours: gaps cross minute buckets
    base = utc(8, 0)
    rows = [("a", 1, base + dt.timedelta(seconds=45 * i)) for i in range(400)]
    users = _users(spark, [(1, "a", 10)])
    out = E.customer_online_time(E.clean_clicks(_log(spark, rows)), users).collect()
    assert len(out) == 1 and abs(out[0].online_min - 399 * 0.75) < 1e-9
    sessions = E.customer_sessions(E.clean_clicks(_log(spark, rows)), users).collect()
    assert len(sessions) == 1 and sessions[0].clicks == 400


def test_daily_engagement_divides_by_all_online_customers(spark):
    online = spark.createDataFrame(
        [(1, dt.date(2024, 7, 1), 14.0, "a"), (2, dt.date(2024, 7, 1), 6.0, "b")],
        "customer_id long, date date, online_min double, customer_name string")
    orders = spark.createDataFrame(
        [(9, 1, dt.datetime(2024, 7, 1, 10, 0), Decimal("100.000"))], SCHEMAS["web_orders"])
    r = E.daily_engagement(E.online_time_with_sales(online, orders)).collect()
    assert [(x.online_customers, x.avg_online_min, x.avg_sales_weight) for x in r] == [(2, 10.0, 50.0)]


def test_null_weights_sum_to_zero_but_no_order_is_null(spark):
    online = spark.createDataFrame(
        [(1, dt.date(2024, 7, 1), 14.0, "a"), (2, dt.date(2024, 7, 1), 6.0, "b")],
        "customer_id long, date date, online_min double, customer_name string")
    orders = spark.createDataFrame(
        [(9, 1, dt.datetime(2024, 7, 1, 10, 0), None)], SCHEMAS["web_orders"])
    r = sorted((x.customer_id, x.sales_weight)
               for x in E.online_time_with_sales(online, orders).collect())
    assert r == [(1, Decimal("0.000")), (2, None)]


def test_click_user_audit_counts(spark):
    # made-up clicks: a known user, one with a differently cased name, an unknown id, an unmapped user
    log = _log(spark, [("a", 1, utc(9, 0)), (" A", 1, utc(9, 1)), ("x", 7, utc(9, 2)), ("b", 2, utc(9, 3))])
    users = _users(spark, [(1, "a", 10), (2, "b", None)])
    r = E.click_user_audit(E.clean_clicks(log), users).first()
    assert (r.clicks, r.unknown_user, r.unmapped_customer, r.name_mismatch, r.name_case_or_blank) == (
        4, 1, 1, 1, 1)
