"""Customer engagement on the web portal: clean clicks, online time, sessions, sales.

The portal logs clicks in UTC; the plant reports by local day (UTC+8, so a
local day runs from 16:00 to 16:00 UTC).  A customer may have several portal
users, and all of them share one timeline.  Time online is the sum of gaps of
at most ten minutes between consecutive clicks of a customer on one local day.

Plan shape: scan -> clean -> join users -> collapse clicks of one instant
(map-side partial aggregate) -> two-level ordered scan per (customer, day)
(``threadmill.operators.ordered``) -> aggregate.  Any number of days runs in
one plan, and a hot customer is spread over minute buckets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.dates import MICROS_PER_MINUTE, gap_micros, to_local
from threadmill.operators.ordered import (BUCKET, cluster_by_time_bucket, exclusive_running_sum,
                                          next_in_order)
from threadmill.sources.tables import Tables

DAY_KEYS = ["customer_id", "local_date"]
TEN_MINUTES_US = 10 * MICROS_PER_MINUTE
ONE_DAY_US = 1440 * MICROS_PER_MINUTE
# The daily batch for local day D runs at 04:30 local on D + 1, i.e. 20:30 UTC on D.
LOCAL_OFFSET = _dt.timedelta(hours=8)
BATCH_RUN_UTC_OFFSET = "INTERVAL 20 HOURS 30 MINUTES"


def within_local_days(ts: str, first: _dt.date, last: _dt.date) -> Column:
    """True for UTC times from the start of the first local day to the end of the last."""
    start = _dt.datetime.combine(first, _dt.time()) - LOCAL_OFFSET
    end = _dt.datetime.combine(last, _dt.time()) + _dt.timedelta(days=1) - LOCAL_OFFSET
    return (F.col(ts) >= F.lit(str(start)).cast("timestamp_ntz")) & (F.col(ts) < F.lit(str(end)).cast("timestamp_ntz"))


def clean_clicks(log: DataFrame) -> DataFrame:
    """Clicks with both user fields present, with local time and local date.

    Repeated rows stay repeated; no other filter applies.
    """
    return (log.where(F.col("user_name").isNotNull() & F.col("user_id").isNotNull())
            .withColumn("local_ts", to_local("ts"))
            .select("user_name", "user_id", F.to_date("local_ts").alias("local_date"),
                    "local_ts", "action", "description"))


def mapped_clicks(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Clean clicks with the customer of their user; unmapped users are dropped."""
    customers = (users.where(F.col("customer_id").isNotNull())
                 .select("user_id", "customer_id"))
    return clicks.join(customers, "user_id", "inner")


def click_instants(mapped: DataFrame) -> DataFrame:
    """One row per (customer, local day, instant) with its click count.

    Clicks at one instant (including redelivered copies) give gaps of 0, which
    never count, so collapsing them first changes no result and shrinks the
    ordered scan.  The instant's name is the smallest user name at it.  Rows
    are clustered by (customer, day, minute bucket) first, so this aggregate
    and the ordered scan after it share a single shuffle of the clicks.
    """
    clustered = cluster_by_time_bucket(mapped, DAY_KEYS, "local_ts")
    return (clustered.groupBy(*DAY_KEYS, BUCKET, "local_ts")
            .agg(F.count(F.lit(1)).alias("clicks"), F.min("user_name").alias("user_name")))


def click_gaps(mapped: DataFrame) -> DataFrame:
    """Instants with ``gap_us`` to the next instant of the same customer and day.

    The result keeps the bucket column, so a later running sum over the same
    keys reuses the partitioning.
    """
    nxt = next_in_order(click_instants(mapped), DAY_KEYS, "local_ts", "next_ts")
    return nxt.withColumn("gap_us", gap_micros("local_ts", "next_ts"))


def customer_online_time(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Minutes online per (customer, local day) from gaps in (0, 10] minutes."""
    return online_time_from_mapped(mapped_clicks(clicks, users))


def online_time_from_mapped(mapped: DataFrame) -> DataFrame:
    """Online time from clicks already carrying customer_id, local_date, local_ts, user_name."""
    gaps = click_gaps(mapped)
    counted = gaps.where((F.col("gap_us") > 0) & (F.col("gap_us") <= TEN_MINUTES_US))
    return (counted.groupBy("customer_id", "local_date")
            .agg((F.sum("gap_us") / F.lit(float(MICROS_PER_MINUTE))).alias("online_min"),
                 F.min(F.struct("local_ts", "user_name")).alias("_first"))
            .select("customer_id", F.col("local_date").alias("date"), "online_min",
                    F.col("_first.user_name").alias("customer_name")))


def click_gap_histogram(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Gaps per (local day, right-closed ten-minute bin up to one day)."""
    gaps = click_gaps(mapped_clicks(clicks, users))
    binned = (gaps.where((F.col("gap_us") > 0) & (F.col("gap_us") <= ONE_DAY_US))
              .withColumn("bin_upper",
                          (((F.col("gap_us") - 1) / F.lit(TEN_MINUTES_US)).cast("long") + 1) * 10))
    return (binned.groupBy(F.col("local_date").alias("date"),
                           F.col("bin_upper").cast("int").alias("bin_upper"))
            .agg(F.count(F.lit(1)).alias("gaps")))


def customer_sessions(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Runs of one customer's clicks on one local day with no gap above 10 minutes."""
    keys = ["customer_id", "local_date"]
    gaps = click_gaps(mapped_clicks(clicks, users))
    breaks = gaps.withColumn(
        "_break", F.when(F.col("gap_us") > TEN_MINUTES_US, F.lit(1)).otherwise(F.lit(0)))
    numbered = exclusive_running_sum(breaks, keys, "local_ts", "_break", "session_no")
    return (numbered.groupBy(*keys, "session_no")
            .agg(F.min("local_ts").alias("session_start"), F.max("local_ts").alias("session_end"),
                 F.sum("clicks").alias("clicks"))
            .select("customer_id", F.col("local_date").alias("date"), "session_start",
                    "session_end", F.col("clicks").cast("long").alias("clicks"),
                    (gap_micros("session_start", "session_end")
                     / F.lit(float(MICROS_PER_MINUTE))).alias("online_min")))


def late_click_audit(clicks_with_load: DataFrame) -> DataFrame:
    """Per local day, clean clicks that landed after that day's batch run.

    Takes the raw log (it needs ``loaded_at``) and applies the cleaning itself.
    """
    c = (clicks_with_load
         .where(F.col("user_name").isNotNull() & F.col("user_id").isNotNull())
         .withColumn("local_date", F.to_date(to_local("ts"))))
    run_at = F.col("local_date").cast("timestamp_ntz") + F.expr(BATCH_RUN_UTC_OFFSET)
    return (c.groupBy(F.col("local_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count(F.when(F.col("loaded_at") > run_at, F.lit(1))).alias("late_clicks"))
            .withColumn("late_share", F.col("late_clicks") / F.col("clicks")))


def click_user_audit(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Per local day, how clean clicks resolve to portal users and customers.

    unknown_user: the user id is in no user table; unmapped_customer: the user
    has no customer (these clicks count in no online time); name_mismatch: the
    click's name differs from the user table's; name_case_or_blank: it differs
    only in case or surrounding blanks.
    """
    u = users.select("user_id", F.col("user_name").alias("_known_name"), "customer_id",
                     F.lit(True).alias("_known"))
    c = clicks.join(u, "user_id", "left")
    known = F.col("_known").isNotNull()
    differs = known & (F.col("user_name") != F.col("_known_name"))
    loose = F.lower(F.trim(F.col("user_name"))) == F.lower(F.trim(F.col("_known_name")))
    return (c.groupBy(F.col("local_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count(F.when(~known, 1)).alias("unknown_user"),
                 F.count(F.when(known & F.col("customer_id").isNull(), 1)).alias("unmapped_customer"),
                 F.count(F.when(differs, 1)).alias("name_mismatch"),
                 F.count(F.when(differs & loose, 1)).alias("name_case_or_blank")))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Ordered weight per (customer, order date); all-null weights sum to 0."""
    return (orders.groupBy("customer_id", F.to_date("order_ts").alias("date"))
            .agg(F.coalesce(F.sum("weight_kg"), F.lit(0).cast("decimal(28,3)"))
                 .cast("decimal(28,3)").alias("sales_weight")))


def online_time_with_sales(online: DataFrame, orders: DataFrame) -> DataFrame:
    """Online time rows with the customer's same-day ordered weight (null if none)."""
    return online.join(daily_sales(orders), ["customer_id", "date"], "left").select(
        "customer_id", "date", "online_min", "customer_name", "sales_weight")


def daily_engagement(with_sales: DataFrame) -> DataFrame:
    """Per day: online customers, mean minutes, weight over all online customers."""
    return (with_sales.groupBy("date")
            .agg(F.count(F.lit(1)).alias("online_customers"),
                 F.sum("online_min").alias("_min"),
                 F.coalesce(F.sum("sales_weight"), F.lit(0)).cast("double").alias("_w"))
            .select("date", "online_customers",
                    (F.col("_min") / F.col("online_customers")).alias("avg_online_min"),
                    (F.col("_w") / F.col("online_customers")).alias("avg_sales_weight")))


# ---------------------------------------------------------------- table-level jobs

def clean_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_clicks(Tables(spark, data_dir).click_log)


def customer_online_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_online_time(clean_clicks(t.click_log), t.portal_users)


def online_time_with_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return online_time_with_sales(customer_online_time(clean_clicks(t.click_log), t.portal_users),
                                  t.web_orders)


def daily_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_engagement(online_time_with_sales_job(spark, data_dir))


def click_gap_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return click_gap_histogram(clean_clicks(t.click_log), t.portal_users)


def customer_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_sessions(clean_clicks(t.click_log), t.portal_users)


def click_user_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return click_user_audit(clean_clicks(t.click_log), t.portal_users)


def late_click_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_click_audit(Tables(spark, data_dir).click_log)


# ------------------------------------------------------- DuckDB statements of the same
# Each statement runs over views named after the landed tables and states what
# the job above returns, written the direct way (one window per customer-day).

_MAPPED_INSTANTS_SQL = """
WITH clicks AS (
  SELECT c.user_name, u.customer_id,
         c.ts + INTERVAL 8 HOUR AS local_ts,
         CAST(c.ts + INTERVAL 8 HOUR AS DATE) AS local_date
  FROM click_log c JOIN portal_users u ON c.user_id = u.user_id
  WHERE c.user_name IS NOT NULL AND c.user_id IS NOT NULL AND u.customer_id IS NOT NULL),
inst AS (
  SELECT customer_id, local_date, local_ts, count(*) AS clicks, min(user_name) AS user_name
  FROM clicks GROUP BY ALL),
gaps AS (
  SELECT *, epoch_us(lead(local_ts) OVER (PARTITION BY customer_id, local_date
                                            ORDER BY local_ts)) - epoch_us(local_ts) AS gap_us
  FROM inst)
"""

CLEAN_CLICKS_SQL = """
SELECT user_name, user_id, CAST(ts + INTERVAL 8 HOUR AS DATE) AS local_date,
       ts + INTERVAL 8 HOUR AS local_ts, action, description
FROM click_log WHERE user_name IS NOT NULL AND user_id IS NOT NULL
"""

CUSTOMER_ONLINE_TIME_SQL = _MAPPED_INSTANTS_SQL + """
SELECT customer_id, local_date AS date, sum(gap_us) / 60000000.0 AS online_min,
       arg_min(user_name, local_ts) AS customer_name
FROM gaps WHERE gap_us > 0 AND gap_us <= 600000000
GROUP BY customer_id, local_date
"""

CLICK_GAP_HISTOGRAM_SQL = _MAPPED_INSTANTS_SQL + """
SELECT local_date AS date, CAST(ceil(gap_us / 600000000.0) * 10 AS INTEGER) AS bin_upper,
       count(*) AS gaps
FROM gaps WHERE gap_us > 0 AND gap_us <= 86400000000
GROUP BY ALL
"""

CUSTOMER_SESSIONS_SQL = _MAPPED_INSTANTS_SQL + """
, numbered AS (
  SELECT *, coalesce(sum(CASE WHEN gap_us > 600000000 THEN 1 ELSE 0 END) OVER (
              PARTITION BY customer_id, local_date ORDER BY local_ts
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS session_no
  FROM gaps)
SELECT customer_id, local_date AS date, min(local_ts) AS session_start,
       max(local_ts) AS session_end, CAST(sum(clicks) AS BIGINT) AS clicks,
       (epoch_us(max(local_ts)) - epoch_us(min(local_ts))) / 60000000.0 AS online_min
FROM numbered GROUP BY customer_id, local_date, session_no
"""

LATE_CLICK_AUDIT_SQL = """
WITH c AS (
  SELECT CAST(ts + INTERVAL 8 HOUR AS DATE) AS d, loaded_at FROM click_log
  WHERE user_name IS NOT NULL AND user_id IS NOT NULL)
SELECT d AS date, count(*) AS clicks,
       count(*) FILTER (WHERE loaded_at > CAST(d AS TIMESTAMP) + INTERVAL '20 hours 30 minutes')
         AS late_clicks,
       count(*) FILTER (WHERE loaded_at > CAST(d AS TIMESTAMP) + INTERVAL '20 hours 30 minutes')
         / count(*) AS late_share
FROM c GROUP BY d
"""

ONLINE_TIME_WITH_SALES_SQL = "WITH online AS (" + CUSTOMER_ONLINE_TIME_SQL + """),
sales AS (
  SELECT customer_id, CAST(order_ts AS DATE) AS date,
         CAST(coalesce(sum(weight_kg), 0) AS DECIMAL(28,3)) AS sales_weight
  FROM web_orders GROUP BY ALL)
SELECT o.customer_id, o.date, o.online_min, o.customer_name, s.sales_weight
FROM online o LEFT JOIN sales s USING (customer_id, date)
"""

DAILY_ENGAGEMENT_SQL = "WITH ws AS (" + ONLINE_TIME_WITH_SALES_SQL + """)
SELECT date, count(*) AS online_customers, sum(online_min) / count(*) AS avg_online_min,
       CAST(coalesce(sum(sales_weight), 0) AS DOUBLE) / count(*) AS avg_sales_weight
FROM ws GROUP BY date
"""

CLICK_USER_AUDIT_SQL = """
WITH c AS (
  SELECT CAST(c.ts + INTERVAL 8 HOUR AS DATE) AS date, c.user_name, u.user_name AS known_name,
         u.user_id IS NOT NULL AS known, u.customer_id
  FROM click_log c LEFT JOIN portal_users u ON u.user_id = c.user_id
  WHERE c.user_name IS NOT NULL AND c.user_id IS NOT NULL)
SELECT date, count(*) AS clicks,
       count(*) FILTER (WHERE NOT known) AS unknown_user,
       count(*) FILTER (WHERE known AND customer_id IS NULL) AS unmapped_customer,
       count(*) FILTER (WHERE known AND user_name <> known_name) AS name_mismatch,
       count(*) FILTER (WHERE known AND user_name <> known_name
                        AND lower(trim(user_name)) = lower(trim(known_name))) AS name_case_or_blank
FROM c GROUP BY date
"""
