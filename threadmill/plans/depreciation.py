"""Fixed-asset depreciation: the asset register, monthly and annual charges, and their rates.

* ``asset_register``: assets charged to depreciation (4201/05) with their
  account-1601 balance (latest fiscal year, then highest cost): life in years,
  cost, salvage, start and end (start + int(years * 365) days).
* ``monthly_depreciation``: for every month with depreciation or R&D
  postings, each overlapping asset is charged for the days it runs in a month
  it starts or ends in, otherwise a twelfth of a year; charges are summed per
  team and branch (P1 phase 1, PW phase 2) and scaled to the month's ledger
  depreciation plus R&D.
* ``finance_actuals``: ledger cost lines and monthly depreciation in one table,
  with an accrual flag read from the memo.
* ``annual_depreciation``: the same charge over a year (partial-year tests at
  365 days), scaled to the year's depreciation plus R&D and kept for phase 1.
* ``depreciation_rates``: annual depreciation rated per piece and per ton on
  packaging receipts (K01), outbound (10600), reliable team output, or, for the
  rest, production receipts.

Asset periods are matched with an equi-join: each asset lists the months it
spans (bounded by its life), which meet the months that have postings; the
strict overlap test is applied after the join, so no range join is needed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.functions.dates import in_closed_range
from threadmill.functions.text import trimmed
from threadmill.operators.allocation import attach_total, with_unit_rates
from threadmill.operators.ordered import first_per_key
from threadmill.plans import marts
from threadmill.sources.tables import Tables

DEPRECIATION, RND = "折旧", "研发"
PHASE = {"P1": "一期", "PW": "二期"}
SHORT_MONTH_DAYS = 30
SHORT_YEAR_DAYS = 365
PACKAGING_TEAM, WAREHOUSE_UNIT = "K01", "10600"
# Teams whose depreciation is folded into another team before rating.
FOLDS = {"C03": ["C04", "C05"], "B02": ["D02"]}
ALLOC = "折旧分摊"
ALLOC_PACKAGING, ALLOC_WAREHOUSE, ALLOC_TEAM = "包装折旧", "仓储折旧", "有组别折旧"
ALLOC_WHOLE = "整体折旧"


def asset_register(assets: DataFrame, balances: DataFrame) -> DataFrame:
    """Depreciable assets with life, cost, salvage, start and end."""
    a = (assets.where((trimmed("account") == "4201") & (trimmed("subaccount") == "05"))
         .select("asset_id", "start", trimmed("team").alias("team")))
    b = (balances.where((trimmed("account") == "1601") & (F.col("cost") > 0))
         .select("asset_id", "fiscal_year", "life_months", "cost", "salvage"))
    b = first_per_key(b, ["asset_id"], [F.desc("fiscal_year"), F.desc("cost")])
    years = (F.col("life_months") / 12.0)
    return (a.join(b, "asset_id", "inner").where(F.col("life_months").isNotNull())
            .select("asset_id", "team", "start",
                    F.date_add("start", (years * 365).cast("int")).alias("end"),
                    years.alias("years"), F.col("cost").cast("double").alias("cost"),
                    F.col("salvage").cast("double").alias("salvage")))


def _charges(assets: DataFrame, lo, hi, short_days: int, positive_tail: bool,
             full_period_divisor: float = 1.0) -> DataFrame:
    """Charge of each asset overlapping [lo, hi] (columns lo, hi per row).

    A full period is charged base / years / ``full_period_divisor``.
    """
    base = F.col("cost") - F.coalesce(F.col("salvage"), F.lit(0.0))
    d1 = F.datediff(F.col("end"), lo)
    d2 = F.datediff(hi, F.col("start"))
    per_day = F.try_divide(base, F.col("years") * 365.0)
    tail = (d2 < short_days) & (d2 > 0) if positive_tail else (d2 < short_days)
    parts = F.array_compact(F.array(
        F.when(d1 < short_days, per_day * d1),
        F.when(tail, per_day * d2),
        F.when(~(d1 < short_days) & ~tail, F.try_divide(base, F.col("years") * F.lit(full_period_divisor)))))
    return assets.where(F.col("cost").isNotNull()).select("*", F.explode(parts).alias("amount"))


def _scale_by_branch(charges: DataFrame, team_branch: DataFrame, controls: DataFrame,
                     by: list[str]) -> DataFrame:
    tb = team_branch.select(trimmed("team").alias("team"), trimmed("branch").alias("branch"))
    c = (charges.join(tb, "team", "left").where(F.col("branch").isin(list(PHASE)))
         .groupBy(*by, "team", "branch").agg(F.sum("amount").alias("amount")))
    share = F.try_divide(F.col("amount"), F.sum("amount").over(Window.partitionBy(*by)))
    return c.join(controls, by, "left").withColumn("amount", share * F.col("control"))


def monthly_depreciation(register: DataFrame, team_branch: DataFrame, ledger_costs: DataFrame,
                         lo=None, hi=None, monthly_full_charge: bool = True) -> DataFrame:
    """Depreciation per month, team and branch, scaled to the month's ledger total.

    A full month is charged a twelfth of the annual amount.  With ``monthly_full_charge``
    off it is charged all of it, as older reports did; the scaling restores the
    total then too, but assets that ran for part of a month get too little.
    """
    postings = (ledger_costs.where(in_closed_range("date", lo, hi)
                                   & F.col("cost_type1").isin(DEPRECIATION, RND))
                .groupBy(F.trunc("date", "month").alias("month"))
                .agg(F.sum("amount").cast("double").alias("control")))
    spans = register.select("*", F.explode(F.sequence(
        F.trunc("start", "month"), F.trunc("end", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    month_end = F.last_day("month")
    overlapping = (spans.join(postings.select("month"), "month", "inner")
                   .where((F.col("end") > F.col("month")) & (F.col("start") < month_end)))
    charges = _charges(overlapping, F.col("month"), month_end, SHORT_MONTH_DAYS, False,
                       12.0 if monthly_full_charge else 1.0)
    scaled = _scale_by_branch(charges, team_branch, postings, ["month"])
    phase = F.when(F.col("branch") == "P1", F.lit(PHASE["P1"])).otherwise(F.lit(PHASE["PW"]))
    return scaled.select(F.col("month").alias("date"), "team", "branch", "amount",
                         F.lit(DEPRECIATION).alias("cost_type1"), phase.alias("cost_type2"))


def accrual_flag(memo) -> F.Column:
    """The memo's first two characters when it starts with 暂 or its second is 估, else ''."""
    m = F.coalesce(memo, F.lit(""))
    return F.when(m.startswith("暂") | (F.substring(m, 2, 1) == "估"), F.substring(m, 1, 2)).otherwise(
        F.lit(""))


def ledger_accrual_summary(ledger_costs: DataFrame) -> DataFrame:
    """Per month and cost type, overhead ledger amounts booked as accruals and as actual postings.

    A line is an accrual when its memo carries an accrual flag (see
    ``accrual_flag``); accruals are later reversed, so their share shows how
    much of a month's overhead is still estimated.
    """
    flagged = ledger_costs.withColumn("_accrual", accrual_flag(F.col("memo")) != "")
    month = F.trunc("date", "month").alias("month")
    amount = F.col("amount")
    return (flagged.groupBy(month, "cost_type1", F.coalesce("cost_type2", F.lit("")).alias("cost_type2"))
            .agg(F.sum(F.when(F.col("_accrual"), amount).otherwise(F.lit(0))).cast("decimal(38,2)")
                 .alias("accrued"),
                 F.sum(F.when(~F.col("_accrual"), amount).otherwise(F.lit(0))).cast("decimal(38,2)")
                 .alias("booked"),
                 F.count(F.when(F.col("_accrual"), 1)).alias("accrual_lines"))
            .withColumn("accrual_share", F.try_divide(
                F.col("accrued").cast("double"), (F.col("accrued") + F.col("booked")).cast("double"))))


def finance_actuals(ledger_costs: DataFrame, monthly: DataFrame, lo=None, hi=None) -> DataFrame:
    """Ledger cost lines and monthly depreciation summed by nine keys."""
    led = ledger_costs.where(in_closed_range("date", lo, hi)).select(
        "date", F.lit("").alias("team"), "branch", "doc_type",
        F.col("account").cast("int").alias("account"),
        F.expr("try_cast(subaccount AS INT)").alias("subaccount"),
        F.coalesce(F.col("memo"), F.lit("")).alias("memo"), "cost_type1",
        F.coalesce(F.col("cost_type2"), F.lit("")).alias("cost_type2"),
        F.col("amount").cast("double").alias("amount"))
    dep = monthly.where(in_closed_range("date", lo, hi)).select(
        "date", "team", "branch", F.lit("").alias("doc_type"), F.lit(0).alias("account"),
        F.lit(0).alias("subaccount"), F.lit("").alias("memo"), "cost_type1", "cost_type2", "amount")
    keys = ["date", "team", "branch", "doc_type", "account", "subaccount", "memo",
            "cost_type1", "cost_type2"]
    return (led.unionByName(dep).groupBy(*keys).agg(F.sum("amount").alias("amount"))
            .withColumn("accrual_flag", accrual_flag(F.col("memo"))))


def annual_depreciation(register: DataFrame, team_branch: DataFrame, actuals: DataFrame,
                        year: int, ledger_control_only: bool = True) -> DataFrame:
    """Depreciation per phase-1 team for the year, scaled to depreciation plus R&D.

    The finance actuals hold both the ledger's depreciation and R&D lines and
    their monthly reallocation.  The control total is that of the ledger lines;
    with ``ledger_control_only`` off it counts both, as older reports did.
    """
    lo, hi = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
    overlapping = register.where((F.col("end") > F.lit(lo)) & (F.col("start") < F.lit(hi)))
    charges = _charges(overlapping, F.lit(lo), F.lit(hi), SHORT_YEAR_DAYS, True).withColumn(
        "year", F.lit(year))
    control_rows = actuals.where(F.col("account") != 0) if ledger_control_only else actuals
    control = (control_rows.where(in_closed_range("date", lo, hi)
                                  & F.col("cost_type1").isin(DEPRECIATION, RND))
               .agg(F.sum("amount").cast("double").alias("control")).withColumn("year", F.lit(year)))
    scaled = _scale_by_branch(charges, team_branch, control, ["year"])
    return scaled.where(F.col("branch") == "P1").select("team", "branch", "amount")


def depreciation_rates(annual: DataFrame, mismatch: DataFrame, daily_y: DataFrame,
                       packaging_in: DataFrame, outbound: DataFrame,
                       production_in: DataFrame) -> DataFrame:
    """Annual depreciation rated on the output that carries it.

    Some teams' charges are first folded into another team's.  What then has no
    reliable output of its own is rated as a whole on production receipts.
    """
    def totals(df):
        return df.agg(F.sum("qty").cast("decimal(38,6)").alias("q"), F.sum("kg").cast("double").alias("w"))

    def on_totals(pool, t):
        return attach_total(attach_total(pool, t.select("q"), "out_qty"), t.select("w"), "out_kg")

    pack = on_totals(annual.where(F.col("team") == PACKAGING_TEAM), totals(packaging_in)).withColumn(
        "alloc_type2", F.lit(ALLOC_PACKAGING))
    ware = on_totals(annual.where(F.col("team") == WAREHOUSE_UNIT), totals(outbound)).withColumn(
        "alloc_type2", F.lit(ALLOC_WAREHOUSE))
    rest = annual.where(~F.col("team").isin(PACKAGING_TEAM, WAREHOUSE_UNIT))
    unreliable = mismatch.where(F.col("unreliable")).select(F.col("raw_team").alias("team"))
    reliable = (daily_y.where(F.col("raw_team") != "")
                .select(F.col("raw_team").alias("team"), "out_qty", "out_kg")
                .join(unreliable, "team", "left_anti")
                .groupBy("team").agg(F.sum("out_qty").cast("decimal(38,6)").alias("out_qty"),
                                     F.sum("out_kg").cast("double").alias("out_kg")))
    target = F.col("team")
    for into, sources in FOLDS.items():
        target = F.when(F.col("team").isin(sources), F.lit(into)).otherwise(target)
    pools = rest.withColumn("team", target).groupBy("team").agg(F.sum("amount").alias("amount"))
    by_team = pools.join(reliable, "team", "inner").withColumn("alloc_type2", F.lit(ALLOC_TEAM))
    whole_pool = pools.join(reliable, "team", "left_anti").agg(F.sum("amount").alias("amount"))
    whole = on_totals(whole_pool, totals(production_in)).withColumn("team", F.lit(None).cast("string"))
    cols = ["team", "amount", "out_qty", "out_kg"]
    rated = with_unit_rates(pack.select(*cols, "alloc_type2").unionByName(ware.select(*cols, "alloc_type2"))
                            .unionByName(by_team.select(*cols, "alloc_type2"))
                            .withColumn("alloc_type1", F.lit(ALLOC))
                            .unionByName(with_unit_rates(whole.select(*cols))
                                         .withColumn("alloc_type1", F.lit(ALLOC_WHOLE))
                                         .withColumn("alloc_type2", F.lit(None).cast("string"))
                                         .drop("per_piece", "per_ton")))
    return rated.select("alloc_type1", "alloc_type2", F.lit(0).cast("long").alias("material_id"),
                        "team", F.col("amount").cast("double").alias("amount"), "out_qty", "out_kg",
                        "per_piece", "per_ton")


def ledger_accrual_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_accrual_summary(marts.ledger_costs(Tables(spark, data_dir).gl_entries))


LEDGER_ACCRUAL_SUMMARY_SQL = "WITH lc AS (" + marts.LEDGER_COSTS_SQL + """),
f AS (SELECT *, coalesce(memo, '') LIKE '暂%' OR substr(coalesce(memo, ''), 2, 1) = '估' AS accrual FROM lc),
g AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, cost_type1, coalesce(cost_type2, '') AS cost_type2,
             CAST(sum(CASE WHEN accrual THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS accrued,
             CAST(sum(CASE WHEN NOT accrual THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS booked,
             count(*) FILTER (WHERE accrual) AS accrual_lines
      FROM f GROUP BY ALL)
SELECT *, CAST(accrued AS DOUBLE) / nullif(CAST(accrued + booked AS DOUBLE), 0) AS accrual_share FROM g
"""
