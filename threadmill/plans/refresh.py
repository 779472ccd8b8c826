"""Scheduled jobs that write their results and can be rerun safely.

Each job computes with the pure plans of the other modules and writes through
``threadmill.sources.sinks``:

* the daily portal job replaces the processed local dates in four tables;
* the exchange-rate, competitor-stock and material-usage jobs append only
  dates (or site-days) their tables lack;
* the mart refresh replaces a trailing date range of each mart;
* the mix job replaces one period of the mix table.

Rerunning any of them leaves the same content as one run.  Output folders are
arguments; the ``*_job`` wrappers pick a fresh folder below the shared
checkpoint location and return what the job wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.functions.dates import as_date
from threadmill.plans import engagement as E
from threadmill.plans import costing, depreciation, labour, marts, mix, snapshots
from threadmill.session import scratch_path
from threadmill.sources import sinks
from threadmill.sources.tables import Tables

USAGE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("time", T.StringType()),
    T.StructField("card_no", T.LongType()), T.StructField("report_id", T.LongType()),
    T.StructField("item_code", T.StringType()), T.StructField("op_no", T.IntegerType()),
    T.StructField("spec", T.StringType()), T.StructField("raw_code", T.StringType()),
    T.StructField("out_kg", T.DoubleType())])
MIX_SCHEMA = T.StructType([
    T.StructField("period", T.DateType()), T.StructField("spec", T.StringType()),
    T.StructField("raw_code", T.StringType()), T.StructField("ratio", T.DoubleType())])
DEFAULT_USAGE_AS_OF = _dt.date(2025, 1, 1)
USAGE_CATCHUP_DAYS = 10
DEFAULT_MART_AS_OF = _dt.date(2025, 1, 1)
MART_TRAILING_MONTHS = 2


# ------------------------------------------------------------------ daily portal job

def daily_engagement_refresh(spark: SparkSession, data_dir: str, target_root: str,
                             dates=None) -> DataFrame:
    """Archive clean clicks, then write online time, online time with sales and daily
    averages for the processed local dates (default: every date in the log)."""
    t = Tables(spark, data_dir)
    clean = E.clean_clicks(t.click_log)
    if dates is None:
        dates = [r[0] for r in clean.select("local_date").distinct().collect()]
    dates = sorted({as_date(d) for d in dates})
    months = sorted({d.replace(day=1) for d in dates})
    if dates:  # bounds on the raw time reach the scan, which a derived date does not
        clean = E.clean_clicks(t.click_log.where(E.within_local_days("ts", dates[0], dates[-1])))

    def replaced(name: str, rows: DataFrame, date_col: str = "date") -> DataFrame:
        """Write the processed dates of a table, and read them back."""
        path = os.path.join(target_root, name)
        sinks.replace_dates(spark, rows, path, date_col, dates)
        # the month, by which the table is partitioned, prunes the folders read back
        return spark.read.parquet(path).where(F.col("month").isin(months) & F.col(date_col).isin(dates)).drop("month")

    archived = replaced("clicks", clean, "local_date")
    online = replaced("online_time", E.customer_online_time(archived, t.portal_users))
    with_sales = replaced("online_time_with_sales", E.online_time_with_sales(online, t.web_orders))
    replaced("daily_engagement", E.daily_engagement(with_sales))
    return spark.read.parquet(os.path.join(target_root, "daily_engagement")).select(
        "date", "online_customers", "avg_online_min", "avg_sales_weight")


def daily_engagement_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_engagement_refresh(spark, data_dir, scratch_path(spark, "daily_engagement"))


# ------------------------------------------------------------- append-only snapshots

def fx_rate_refresh(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Extract rates from all landed pages and add the dates the rate table lacks."""
    # a page holds the rates of the day before it was fetched; pages of known dates are not decoded
    pages = sinks.without_known_keys(
        Tables(spark, data_dir).landed_payloads.withColumn("rate_date", F.date_sub("fetch_date", 1)), target,
        {"rate_date": "date"})
    sinks.append_new_keys(spark, snapshots.fx_rates(pages), target, ["date"])
    return spark.read.parquet(target).select("date", "pair", "buy", "sell")


def fx_rate_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx_rate_refresh(spark, data_dir, scratch_path(spark, "fx_rates"))


def inventory_snapshot_refresh(spark: SparkSession, data_dir: str, target_root: str) -> DataFrame:
    """Write both competitor snapshots, adding only the site-days each table lacks."""
    payloads = Tables(spark, data_dir).landed_payloads
    plain = os.path.join(target_root, "inventory_snapshot")
    keyword = os.path.join(target_root, "keyword_inventory_snapshot")
    for snapshot, target in ((snapshots.inventory_snapshot, plain), (snapshots.keyword_inventory_snapshot, keyword)):
        # pages of known site-days are not decoded
        pages = sinks.without_known_keys(payloads, target, {"site": "site", "fetch_date": "date"})
        sinks.append_new_keys(spark, snapshot(pages), target, ["site", "date"], partition_by=["date"])
    return spark.read.parquet(plain).select(*snapshots.SNAPSHOT_COLS)


def inventory_snapshot_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_snapshot_refresh(spark, data_dir, scratch_path(spark, "inventory"))


def material_usage_catchup(spark: SparkSession, data_dir: str, target: str,
                           as_of=DEFAULT_USAGE_AS_OF) -> DataFrame:
    """Add usage rows of the last ten days for dates the usage table lacks entirely."""
    as_of = as_date(as_of)
    lo, hi = as_of - _dt.timedelta(days=USAGE_CATCHUP_DAYS), as_of - _dt.timedelta(days=1)
    rows = sinks.typed(mix.material_usage_job(spark, data_dir, lo, hi), USAGE_SCHEMA)
    sinks.append_new_keys(spark, rows, target, ["date"], partition_by=["date"],
                          existing_filter=F.col("date").between(F.lit(lo), F.lit(hi)))
    return sinks.typed(spark.read.parquet(target), USAGE_SCHEMA)


def material_usage_catchup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return material_usage_catchup(spark, data_dir, scratch_path(spark, "material_usage"))


def new_dates_append(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Load the whole usage history day by day-set: an older extract first, then the
    full one; dates loaded by the first run are not topped up by the second."""
    first = mix.material_usage_job(spark, data_dir, hi=_dt.date(2023, 12, 31))
    sinks.append_new_keys(spark, sinks.typed(first, USAGE_SCHEMA), target, ["date"],
                          partition_by=["date"])
    full = mix.material_usage_job(spark, data_dir)
    sinks.append_new_keys(spark, sinks.typed(full, USAGE_SCHEMA), target, ["date"],
                          partition_by=["date"])
    return sinks.typed(spark.read.parquet(target), USAGE_SCHEMA)


def new_dates_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_dates_append(spark, data_dir, scratch_path(spark, "usage_history"))


# --------------------------------------------------------------------- mix period

def standard_mix_refresh(spark: SparkSession, data_dir: str, target: str,
                         as_of=mix.DEFAULT_AS_OF) -> DataFrame:
    """Compute the standard mix for as_of and replace its period in the mix table."""
    rows = sinks.typed(mix.standard_mix_job(spark, data_dir, as_of), MIX_SCHEMA)
    period = mix.first_of_month(as_date(as_of) - _dt.timedelta(days=mix.PERIOD_LAG_DAYS))
    sinks.replace_partitions(spark, rows, target, "period", [period])
    return sinks.typed(spark.read.parquet(target).where(F.col("period") == F.lit(period)),
                       MIX_SCHEMA)


def standard_mix_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_mix_refresh(spark, data_dir, scratch_path(spark, "standard_mix"))


# ------------------------------------------------------------------- daily marts

def mart_range(as_of=DEFAULT_MART_AS_OF) -> tuple[_dt.date, _dt.date]:
    """First day of (yesterday's month - 2 months) through yesterday."""
    y = as_date(as_of) - _dt.timedelta(days=1)
    m = y.year * 12 + y.month - 1 - MART_TRAILING_MONTHS
    return _dt.date(m // 12, m % 12 + 1, 1), y


WORK_REPORT_KEY = ["date", "item_id", "op_seq", "process", "team", "raw_team", "model"]


def mart_range_replace(spark: SparkSession, data_dir: str, target: str, lo, hi) -> DataFrame:
    """Load the production mart for all dates, then replace [lo, hi] with fresh rows."""
    full = marts.work_report_daily_job(spark, data_dir)
    sinks.write_new(full.withColumn("month", F.trunc("date", "month")), target, ["month"])
    sinks.replace_range(spark, marts.work_report_daily_job(spark, data_dir, lo, hi), target, "date", lo, hi,
                        WORK_REPORT_KEY)
    return spark.read.parquet(target).select(*full.columns)


def mart_range_replace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = mart_range()
    return mart_range_replace(spark, data_dir, scratch_path(spark, "work_report_daily"), lo, hi)


RECEIPT_KEY = ["date", "item_id"]
ISSUE_KEY = ["date", "material_id", "lot", "category", "raw_team", "team", "doc_type", "process", "order_type"]
MATERIAL_RECEIPT_KEY = ["date", "material_id", "lot", "oil_process", "subcategory", "category", "team", "unit_cost"]
OUTSOURCING_KEY = ["received_date", "item_id", "service_code", "op_seq", "uom", "unit_cost"]
MONTHLY_KEY = ["date", "team", "branch"]
NULLABLE_KEYS = {"outsourcing_detail": ["unit_cost"]}  # a service can be received before its price is known


def whole_marts(t: Tables, extra: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, list[str]]]:
    """Rows and key of the marts that are replaced as a whole, as far as their inputs are given."""
    out = {}
    if {"assets", "balances"} <= set(extra):
        out["asset_register"] = depreciation.asset_register(extra["assets"], extra["balances"]), ["asset_id"]
    if {"work_orders", "services"} <= set(extra):
        detail = marts.outsourcing_detail(t.po_receipts, extra["work_orders"], extra["services"], t.item_master)
        out["outsourcing_latest"] = marts.outsourcing_latest(detail), ["item_id", "service_code"]
    if {"coating_bom", "special_rates", "process_costs"} <= set(extra):
        out["coating_cost"] = marts.coating_cost(extra["coating_bom"], t.routings, extra["special_rates"],
                                                 extra["process_costs"]), []
    return out


def dated_marts(t: Tables, lo: _dt.date, hi: _dt.date,
                extra: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, str, list[str]]]:
    """Rows, date column and key of the marts whose range is replaced, as far as their inputs are given."""
    ledger = marts.ledger_costs(t.gl_entries, lo, hi)
    out = {
        "work_report_daily": (marts.work_report_daily(t.work_reports, t.machines, t.item_master, lo, hi), "date",
                              WORK_REPORT_KEY),
        "production_receipts": (marts.production_receipts(t.stock_moves, t.item_master, lo, hi), "date", RECEIPT_KEY),
        "packaging_receipts": (marts.packaging_receipts(t.stock_moves, t.item_master, lo, hi), "date", RECEIPT_KEY),
        "warehouse_outbound": (marts.warehouse_outbound(t.stock_moves, t.item_master, lo, hi), "date", RECEIPT_KEY),
        "purchased_goods": (marts.purchased_goods(t.po_receipts, t.item_master, lo=lo, hi=hi), "date",
                            [*RECEIPT_KEY, "uom"]),
        "ledger_costs": (ledger, "date", ["entry_id"]),
        "material_issues": (costing.issues_job(t, lo, hi), "date", ISSUE_KEY),
        "material_receipts": (costing.receipts_job(t, lo, hi), "date", MATERIAL_RECEIPT_KEY),
        "payroll_actuals": (labour.payroll_actuals(t.payroll, t.org, lo, hi), "date",
                            ["date", "pay_team", "cost_type2"]),
    }
    if {"work_orders", "services"} <= set(extra):
        out["outsourcing_detail"] = (marts.outsourcing_detail(
            t.po_receipts, extra["work_orders"], extra["services"], t.item_master, lo, hi), "received_date",
            OUTSOURCING_KEY)
    if {"assets", "balances", "team_branch"} <= set(extra):
        register = depreciation.asset_register(extra["assets"], extra["balances"])
        monthly = depreciation.monthly_depreciation(register, extra["team_branch"], ledger, lo, hi)
        out["monthly_depreciation"] = monthly, "date", MONTHLY_KEY
        out["finance_actuals"] = depreciation.finance_actuals(ledger, monthly, lo, hi), "date", []
    return out


def daily_mart_refresh(spark: SparkSession, data_dir: str, target_root: str, as_of=DEFAULT_MART_AS_OF,
                       extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild the trailing range of every dated mart and the marts without a date; return their rows.

    ``extra`` holds inputs that no landed table carries: ``assets``, ``balances`` and
    ``team_branch`` (asset and finance marts), ``work_orders`` and ``services``
    (outsourcing) and ``coating_bom``, ``special_rates`` and ``process_costs``
    (coating).  Marts whose inputs are missing are left as they are.  Each mart is
    computed once; its key is checked before its table changes.
    """
    lo, hi = mart_range(as_of)
    t, extra = Tables(spark, data_dir), extra or {}
    counts = []

    def count(name: str, rows: DataFrame) -> None:
        # a mart without rows has no file to take its columns from
        written = spark.read.schema(rows.schema).parquet(os.path.join(target_root, name))
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("mart"), F.lit(lo).alias("range_start"), F.lit(hi).alias("range_end"), "rows"))

    for name, (rows, date_col, key) in dated_marts(t, lo, hi, extra).items():
        sinks.replace_range(spark, rows, os.path.join(target_root, name), date_col, lo, hi, key,
                            NULLABLE_KEYS.get(name, ()))
        count(name, rows)
    for name, (rows, key) in whole_marts(t, extra).items():
        sinks.replace_table(spark, rows, os.path.join(target_root, name), key)
        count(name, rows)
    return reduce(DataFrame.unionByName, counts)


ACTUALS_TRAILING_MONTHS = 3


def actual_cost_range(as_of=DEFAULT_MART_AS_OF) -> tuple[_dt.date, _dt.date]:
    """First day of (yesterday's month - 3 months) through yesterday."""
    y = as_date(as_of) - _dt.timedelta(days=1)
    m = y.year * 12 + y.month - 1 - ACTUALS_TRAILING_MONTHS
    return _dt.date(m // 12, m % 12 + 1, 1), y


def actual_material_cost_refresh(spark: SparkSession, data_dir: str, target: str,
                                 as_of=DEFAULT_MART_AS_OF) -> DataFrame:
    """Price the range's issues (prices from all receipt history) and receipts, and
    replace the range in the actual-cost table."""
    lo, hi = actual_cost_range(as_of)
    t = Tables(spark, data_dir)
    priced = costing.priced_issues_from(t, lo, hi)
    receipts = costing.receipts_job(t, lo, hi)
    sinks.replace_range(spark, costing.material_actuals(priced, receipts), target, "date", lo, hi)
    return spark.read.parquet(target).select(*costing.ACTUALS_COLUMNS)


def actual_material_cost_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return actual_material_cost_refresh(spark, data_dir, scratch_path(spark, "material_actuals"))


def daily_mart_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_mart_refresh(spark, data_dir, scratch_path(spark, "marts"))


# ------------------------------------------------------- DuckDB statements of the same

# The usage table after a catch-up run for as_of 2025-01-01 from an empty table.
MATERIAL_USAGE_CATCHUP_SQL = mix.MATERIAL_USAGE_SQL.replace(
    "FROM usage\n", "FROM usage WHERE date BETWEEN DATE '2024-12-22' AND DATE '2024-12-31'\n")


def _count_in_range(name: str, sql: str) -> str:
    return (f"SELECT '{name}' AS mart, DATE '2024-10-01' AS range_start, DATE '2024-12-31' AS range_end, "
            f"count(*) AS \"rows\" FROM ({sql}) WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'")


# Rows per mart after a refresh for as_of 2025-01-01 (range 2024-10-01..2024-12-31) from empty tables.
DAILY_MART_REFRESH_SQL = "\nUNION ALL\n".join(_count_in_range(n, q) for n, q in [
    ("work_report_daily", marts.WORK_REPORT_DAILY_SQL), ("production_receipts", marts.PRODUCTION_RECEIPTS_SQL),
    ("packaging_receipts", marts.PACKAGING_RECEIPTS_SQL), ("warehouse_outbound", marts.WAREHOUSE_OUTBOUND_SQL),
    ("purchased_goods", marts.PURCHASED_GOODS_SQL), ("ledger_costs", marts.LEDGER_COSTS_SQL),
    ("material_issues", costing.MATERIAL_ISSUES_SQL), ("material_receipts", costing.MATERIAL_RECEIPTS_SQL),
    ("payroll_actuals", labour.PAYROLL_ACTUALS_SQL)])

# The actual-cost table after a refresh for as_of 2025-01-01 from an empty table.
ACTUAL_MATERIAL_COST_REFRESH_SQL = ("SELECT * FROM (" + costing.MATERIAL_ACTUALS_SQL + ") "
                                    "WHERE date BETWEEN DATE '2024-09-01' AND DATE '2024-12-31'")
