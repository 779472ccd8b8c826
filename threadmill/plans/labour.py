"""Payroll actuals and the annual allocation of labour cost.

* ``payroll_actuals``: pay per team with total pay (wage, four insurances,
  housing fund, bonus; a missing part makes it missing) and total hours
  (attendance and three kinds of overtime), tagged production, warehouse,
  packaging and scrap (a row may carry several tags).
* ``standard_hours``: the year's output per (item, model, process, team)
  times its standard hours per thousand pieces; without a match on the model,
  the item and process's first standard row is used (not for team R01).
* ``labor_by_hours``: production pay of teams with standard hours turned into
  an hourly rate per process (each team split by its share of hours) and a
  per-piece labour cost for every standard-time row.
* ``labor_by_team``: teams with no standard hours at all, rated on their own
  output (P04 adds purchased goods; YT1 uses E02's output).
* ``labor_pools``: the remaining production pay on production receipts,
  warehouse pay on outbound, packaging pay on packaging receipts and scrap pay
  on the scrap team's output.

Pay teams are grouped from cost centres by a fixed rename table.  Every join here
is keyed, and the one-row totals are attached as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.functions.text import trimmed
from threadmill.operators.allocation import attach_total, with_unit_rates
from threadmill.operators.ordered import first_per_key
from threadmill.operators.rules import Rule, tag_by_rules
from threadmill.plans import allocation as A
from threadmill.plans import marts
from threadmill.sources.tables import Tables

DEFAULT_YEAR = 2024
PAY_PARTS = ["wage", "pension", "medical", "unemployment", "injury", "housing", "bonus"]
HOUR_PARTS = ["regular_hours", "weekday_overtime", "weekend_overtime", "holiday_overtime"]
PRODUCTION_DEPARTMENTS = ["生产一部", "品保课", "环境安全课"]
EXCLUDED_SECTIONS = ["品保二课", "仓储课"]
WAREHOUSE_SECTION, WAREHOUSE_GROUP = "仓储课", "一期仓管组"
SCRAP_PAY_TEAM, SCRAP_TEAM = "F02", "XP0"
PAY = "薪资"
WAREHOUSE_PAY, PACKAGING_PAY, SCRAP_PAY = "仓储薪资", "包装薪资", "废料薪资"
ALLOC = "薪资分摊"
BY_HOURS, BY_TEAM, WHOLE = "有标准工时", "有组别", "整体分摊"
# Cost centres paid as one pay team.
PAY_TEAM_OF = {"E01": "YT1", "E02": "YT1", "P03": "YT1", "QC-100001": "Z03",
               "T02": "T01", "Y01": "T01", "TG1": "T01"}
NO_FALLBACK_TEAM = "R01"      # no item-and-process fallback for this pay team
PURCHASE_TEAM, YT1_SOURCE = "P04", "E02"


def pay_team(team) -> F.Column:
    out = team
    for src, dst in PAY_TEAM_OF.items():
        out = F.when(team == src, F.lit(dst)).otherwise(out)
    return out


def payroll_actuals(payroll: DataFrame, org: DataFrame, lo=None, hi=None) -> DataFrame:
    """Payroll rows with totals and their overlapping tags (cost_type1, cost_type2)."""
    p = payroll
    if lo is not None:
        p = p.where(F.col("date") >= F.lit(lo))
    if hi is not None:
        p = p.where(F.col("date") <= F.lit(hi))
    o = org.select(trimmed("pay_team").alias("pay_team"), trimmed("team_name").alias("team_name"),
                   trimmed("section").alias("section"), trimmed("department").alias("department"))
    total_pay = sum((F.col(c) for c in PAY_PARTS[1:]), F.col(PAY_PARTS[0]))
    total_hours = sum((F.col(c) for c in HOUR_PARTS[1:]), F.col(HOUR_PARTS[0]))
    rows = (p.withColumn("pay_team", trimmed("pay_team")).join(o, "pay_team", "left")
            .withColumns({"total_pay": total_pay.cast("double"),
                          "total_hours": total_hours.cast("double")})
            .na.fill("", ["team_name", "section", "department"]))
    dep, sec, name = F.col("department"), F.col("section"), F.col("team_name")
    rules = [
        Rule(dep.isin(PRODUCTION_DEPARTMENTS) & ~sec.isin(EXCLUDED_SECTIONS), (PAY, "")),
        Rule((sec == WAREHOUSE_SECTION) & (name == WAREHOUSE_GROUP), (PAY, WAREHOUSE_PAY)),
        Rule((sec == WAREHOUSE_SECTION) & (name != WAREHOUSE_GROUP), (PAY, PACKAGING_PAY)),
        Rule(F.col("pay_team") == SCRAP_PAY_TEAM, (PAY, SCRAP_PAY)),
    ]
    return tag_by_rules(rows, rules, ["cost_type1", "cost_type2"])


def _times(std_times: DataFrame) -> DataFrame:
    return std_times.select("item_id", trimmed("model").alias("model"), trimmed("process").alias("process"),
                            F.col("hours_per_thousand").cast("double").alias("hours_per_thousand"))


def standard_hours(daily_y: DataFrame, std_times: DataFrame) -> DataFrame:
    """Output with standard hours; ``std_hours`` is null where no standard applies."""
    st = (daily_y.groupBy("item_id", "model", "process", "team")
          .agg(F.sum("out_qty").alias("out_qty"), F.sum("out_kg").alias("out_kg"))
          .withColumn("pay_team", pay_team(F.col("team"))))
    times = _times(std_times)
    exact = times.groupBy("item_id", "model", "process").agg(
        F.min("hours_per_thousand").alias("h_model"))
    first = (first_per_key(times, ["item_id", "process"], ["model", "hours_per_thousand"])
             .select("item_id", "process", F.col("hours_per_thousand").alias("h_first")))
    j = (st.join(exact, ["item_id", "model", "process"], "left")
         .join(first, ["item_id", "process"], "left"))
    fallback = F.when(F.col("pay_team") != NO_FALLBACK_TEAM, F.col("h_first"))
    h = F.coalesce(F.col("h_model"), fallback)
    return j.select("item_id", "model", "process", "team", "pay_team", "out_qty", "out_kg",
                    h.alias("hours_per_thousand"),
                    F.when(F.col("h_model").isNotNull(), F.lit("model"))
                    .when(fallback.isNotNull(), F.lit("process")).alias("matched_on"),
                    (F.col("out_qty").cast("double") * h / 1000.0).alias("std_hours"))


def _production_pay(actuals: DataFrame, year: int) -> DataFrame:
    """Production pay of the year, without the scrap team's, which has a pool of its own."""
    return actuals.where((F.col("cost_type1") == PAY) & (F.col("cost_type2") == "")
                         & (F.col("pay_team") != SCRAP_PAY_TEAM)
                         & F.col("date").between(*A.year_bounds(year)))


def labor_by_hours(actuals: DataFrame, hours: DataFrame, std_times: DataFrame,
                   daily_y: DataFrame, year: int) -> DataFrame:
    """Hourly rate per process and per-piece labour per standard-time row.

    ``amount`` repeats the process's whole pay on each of its rows;
    ``allocated_amount`` is the part that the row's own hours carry.
    """
    have = hours.where(F.col("std_hours").isNotNull())
    hg = have.groupBy("process", "pay_team").agg(F.sum("std_hours").alias("std_hours"))
    # a team's pay goes to its processes by their share of its hours, so it is counted once
    share = F.try_divide(F.col("std_hours"), F.sum("std_hours").over(Window.partitionBy("pay_team")))
    pay = (_production_pay(actuals, year).groupBy("pay_team").agg(F.sum("total_pay").alias("pay"))
           .join(hg, "pay_team", "inner").withColumn("pay", F.col("pay") * share))
    per_process = (pay.groupBy("process").agg(F.sum("pay").alias("amount"))
                   .join(hg.groupBy("process").agg(F.sum("std_hours").alias("h")), "process", "left")
                   .withColumn("hourly_rate", F.try_divide(F.col("amount"), F.col("h"))))
    output = daily_y.groupBy("item_id", "model").agg(
        F.sum("out_qty").cast("decimal(38,6)").alias("out_qty"),
        F.sum("out_kg").cast("double").alias("out_kg"))
    times = _times(std_times)
    # the hours of each standard-time row: output of its own model, and that which fell back on it
    first = first_per_key(times, ["item_id", "process"], ["model", "hours_per_thousand"]).select(
        "item_id", "process", F.col("model").alias("first_model"))
    used = F.when(F.col("matched_on") == "model", F.col("model")).otherwise(F.col("first_model"))
    paid = _production_pay(actuals, year).select("pay_team").distinct()
    row_hours = (have.join(paid, "pay_team", "left_semi").join(first, ["item_id", "process"], "left")
                 .withColumn("model", used).groupBy("item_id", "model", "process")
                 .agg(F.sum("std_hours").alias("row_hours")))
    own_share = F.try_divide(F.col("row_hours"), F.sum("row_hours").over(Window.partitionBy("process")))
    rows = (times.join(per_process, "process", "inner").join(output, ["item_id", "model"], "left")
            .join(row_hours, ["item_id", "model", "process"], "left"))
    return rows.select(
        F.lit(ALLOC).alias("alloc_type1"), F.lit(BY_HOURS).alias("alloc_type2"), "item_id", "model",
        "process", F.col("amount").cast("double").alias("amount"),
        F.coalesce(F.col("amount") * own_share, F.lit(0.0)).alias("allocated_amount"), "hourly_rate", "out_qty", "out_kg",
        F.coalesce(F.col("hourly_rate") * F.col("hours_per_thousand") / 1000.0, F.lit(0.0)).alias("per_piece"),
        F.lit(0.0).alias("per_ton"))


def _no_standard_teams(hours: DataFrame) -> DataFrame:
    with_std = hours.where(F.col("std_hours").isNotNull()).select("pay_team").distinct()
    return hours.where(F.col("std_hours").isNull() & (F.col("pay_team") != "")).join(
        with_std, "pay_team", "left_anti")


def teams_rated_on_output(hours: DataFrame) -> DataFrame:
    """The output that the pay of teams without standard hours is rated on."""
    return _no_standard_teams(hours).where((F.col("pay_team") != "YT1") | (F.col("team") == YT1_SOURCE))


def labor_by_team(actuals: DataFrame, hours: DataFrame, purchases: DataFrame,
                  year: int) -> DataFrame:
    """Pay of teams without standard hours, rated on their own output."""
    none = _no_standard_teams(hours)
    own = (none.where(~F.col("pay_team").isin("YT1", PURCHASE_TEAM))
           .groupBy("pay_team").agg(F.sum("out_qty").alias("out_qty"), F.sum("out_kg").alias("out_kg")))
    bought = purchases.agg(F.sum("qty").alias("q"), F.sum("kg").alias("w"))
    p04 = (none.where(F.col("pay_team") == PURCHASE_TEAM).groupBy("pay_team")
           .agg(F.sum("out_qty").alias("o_q"), F.sum("out_kg").alias("o_w")))
    p04 = attach_total(attach_total(p04, bought.select("q"), "q"), bought.select("w"), "w").select(
        "pay_team", (F.col("o_q") + F.coalesce(F.col("q"), F.lit(0))).alias("out_qty"),
        (F.col("o_w") + F.coalesce(F.col("w"), F.lit(0))).alias("out_kg"))
    yt1 = (none.where(F.col("team") == YT1_SOURCE).groupBy()
           .agg(F.sum("out_qty").alias("out_qty"), F.sum("out_kg").alias("out_kg"))
           .where(F.col("out_qty").isNotNull()).select(F.lit("YT1").alias("pay_team"), "out_qty", "out_kg"))
    teams = own.unionByName(p04).unionByName(yt1)
    pay = _production_pay(actuals, year).groupBy("pay_team").agg(F.sum("total_pay").alias("amount"))
    rated = with_unit_rates(teams.join(pay, "pay_team", "inner").where(F.col("amount").isNotNull()))
    return rated.select(F.lit(ALLOC).alias("alloc_type1"), F.lit(BY_TEAM).alias("alloc_type2"),
                        "pay_team", F.col("amount").cast("double").alias("amount"),
                        F.col("out_qty").cast("decimal(38,6)").alias("out_qty"),
                        F.col("out_kg").cast("double").alias("out_kg"), "per_piece", "per_ton")


def labor_pools(actuals: DataFrame, hours: DataFrame, team_y: DataFrame, production_in: DataFrame,
                outbound: DataFrame, packaging_in: DataFrame, year: int) -> DataFrame:
    """Remaining production, warehouse, packaging and scrap pay on their drivers."""
    def totals(df):
        return df.agg(F.sum("qty").cast("decimal(38,6)").alias("q"), F.sum("kg").cast("double").alias("w"))

    def pool(pay_rows, name, driver_totals):
        amount = pay_rows.agg(F.sum("total_pay").alias("amount"))
        row = attach_total(attach_total(amount, driver_totals.select("q"), "out_qty"),
                           driver_totals.select("w"), "out_kg")
        return row.select(F.lit(name).alias("alloc_type2"), F.lit(None).cast("string").alias("team"),
                          "amount", "out_qty", "out_kg")

    y = actuals.where(F.col("date").between(*A.year_bounds(year)))
    # pay that labor_by_hours or labor_by_team carries is not counted again
    by_team = teams_rated_on_output(hours)
    covered = (hours.where(F.col("std_hours").isNotNull()).select("pay_team")
               .unionByName(by_team.select("pay_team")).distinct())
    rest = _production_pay(actuals, year).join(covered, "pay_team", "left_anti")
    ware = y.where(F.col("cost_type2") == WAREHOUSE_PAY)
    pack = y.where(F.col("cost_type2") == PACKAGING_PAY)
    scrap = y.where(F.col("cost_type2") == SCRAP_PAY)
    scrap_out = team_y.where(F.col("team") == SCRAP_TEAM).select(
        F.col("out_qty").alias("q"), F.col("out_kg").alias("w"))
    parts = (pool(rest, WHOLE, totals(production_in))
             .unionByName(pool(ware, WAREHOUSE_PAY, totals(outbound)))
             .unionByName(pool(pack, PACKAGING_PAY, totals(packaging_in)))
             .unionByName(pool(scrap, SCRAP_PAY, scrap_out)))
    return with_unit_rates(parts).select(
        F.lit(ALLOC).alias("alloc_type1"), "alloc_type2", "team",
        F.col("amount").cast("double").alias("amount"),
        F.col("out_qty").cast("decimal(38,6)").alias("out_qty"), F.col("out_kg").cast("double").alias("out_kg"),
        "per_piece", "per_ton")


# ---------------------------------------------------------------- table-level jobs

def _daily_of(t: Tables, year: int) -> DataFrame:
    return marts.work_report_daily(t.work_reports, t.machines, t.item_master, *A.year_bounds(year))


def payroll_actuals_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return payroll_actuals(t.payroll, t.org, lo, hi)


def standard_hours_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return standard_hours(_daily_of(t, year), t.std_times)


def labor_by_hours_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    daily = _daily_of(t, year)
    return labor_by_hours(payroll_actuals(t.payroll, t.org), standard_hours(daily, t.std_times), t.std_times,
                          daily, year)


def labor_by_team_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = A.year_bounds(year)
    return labor_by_team(payroll_actuals(t.payroll, t.org), standard_hours_job(spark, data_dir, year),
                         marts.purchased_goods(t.po_receipts, t.item_master, lo=lo, hi=hi), year)


def labor_pools_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = A.year_bounds(year)
    team_y = A.drivers_for_year(t, year).where(F.col("driver") == "team_y")
    return labor_pools(payroll_actuals(t.payroll, t.org), standard_hours_job(spark, data_dir, year), team_y,
                       marts.production_receipts(t.stock_moves, t.item_master, lo, hi),
                       marts.warehouse_outbound(t.stock_moves, t.item_master, lo, hi),
                       marts.packaging_receipts(t.stock_moves, t.item_master, lo, hi), year)


# ------------------------------------------------------- DuckDB statements of the same

STANDARD_HOURS_SQL = "WITH wrd AS (" + marts.WORK_REPORT_DAILY_SQL + """),
d AS (SELECT * FROM wrd WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
std AS (SELECT item_id, trim(model) AS model, trim(process) AS process,
               CAST(hours_per_thousand AS DOUBLE) AS hours_per_thousand FROM std_times),
st AS (SELECT item_id, model, process, team, sum(out_qty) AS out_qty, sum(out_kg) AS out_kg,
              CASE WHEN team IN ('E01', 'E02', 'P03') THEN 'YT1' WHEN team = 'QC-100001' THEN 'Z03'
                   WHEN team IN ('T02', 'Y01', 'TG1') THEN 'T01' ELSE team END AS pay_team
       FROM d GROUP BY item_id, model, process, team),
exact AS (SELECT item_id, model, process, min(hours_per_thousand) AS h_model FROM std GROUP BY ALL),
first AS (SELECT item_id, process, hours_per_thousand AS h_first FROM (
            SELECT *, row_number() OVER (PARTITION BY item_id, process
                                         ORDER BY model NULLS FIRST, hours_per_thousand NULLS FIRST) AS rn
            FROM std) WHERE rn = 1),
j AS (SELECT st.*, e.h_model, CASE WHEN st.pay_team <> 'R01' THEN f.h_first END AS fb
      FROM st LEFT JOIN exact e USING (item_id, model, process) LEFT JOIN first f USING (item_id, process))
SELECT item_id, model, process, team, pay_team, out_qty, out_kg,
       coalesce(h_model, fb) AS hours_per_thousand,
       CASE WHEN h_model IS NOT NULL THEN 'model' WHEN fb IS NOT NULL THEN 'process' END AS matched_on,
       CAST(out_qty AS DOUBLE) * coalesce(h_model, fb) / 1000.0 AS std_hours
FROM j
"""

PAYROLL_ACTUALS_SQL = """
WITH rows AS (
  SELECT trim(p.pay_team) AS pay_team, p.* EXCLUDE (pay_team), coalesce(trim(o.team_name), '') AS team_name,
         coalesce(trim(o.section), '') AS section, coalesce(trim(o.department), '') AS department
  FROM payroll p LEFT JOIN org o ON trim(o.pay_team) = trim(p.pay_team)),
totals AS (
  SELECT *, CAST(wage + pension + medical + unemployment + injury + housing + bonus AS DOUBLE) AS total_pay,
         CAST(regular_hours + weekday_overtime + weekend_overtime + holiday_overtime AS DOUBLE) AS total_hours
  FROM rows)
SELECT *, '薪资' AS cost_type1, '' AS cost_type2 FROM totals
WHERE department IN ('生产一部', '品保课', '环境安全课') AND section NOT IN ('品保二课', '仓储课')
UNION ALL SELECT *, '薪资', '仓储薪资' FROM totals WHERE section = '仓储课' AND team_name = '一期仓管组'
UNION ALL SELECT *, '薪资', '包装薪资' FROM totals WHERE section = '仓储课' AND team_name <> '一期仓管组'
UNION ALL SELECT *, '薪资', '废料薪资' FROM totals WHERE pay_team = 'F02'
"""

_LABOUR_BASE_SQL = ("WITH sh AS (" + STANDARD_HOURS_SQL + "), pa AS (" + PAYROLL_ACTUALS_SQL + "), wrd AS ("
                    + marts.WORK_REPORT_DAILY_SQL + """),
d AS (SELECT * FROM wrd WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
py AS (SELECT * FROM pa WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
prod AS (SELECT pay_team, sum(total_pay) AS pay FROM py
         WHERE cost_type1 = '薪资' AND cost_type2 = '' AND pay_team <> 'F02' GROUP BY pay_team),
have AS (SELECT * FROM sh WHERE std_hours IS NOT NULL)""")

LABOR_BY_HOURS_SQL = _LABOUR_BASE_SQL + """,
std AS (SELECT item_id, trim(model) AS model, trim(process) AS process,
               CAST(hours_per_thousand AS DOUBLE) AS hours_per_thousand FROM std_times),
hg AS (SELECT process, pay_team, sum(std_hours) AS std_hours FROM have GROUP BY ALL),
hg2 AS (SELECT *, std_hours / nullif(sum(std_hours) OVER (PARTITION BY pay_team), 0) AS share FROM hg),
pp AS (SELECT hg2.process, sum(prod.pay * hg2.share) AS amount FROM prod JOIN hg2 USING (pay_team)
       GROUP BY hg2.process),
ph AS (SELECT process, sum(std_hours) AS h FROM hg GROUP BY process),
per AS (SELECT pp.process, pp.amount, pp.amount / nullif(ph.h, 0) AS hourly_rate
        FROM pp LEFT JOIN ph USING (process)),
o AS (SELECT item_id, model, CAST(sum(out_qty) AS DECIMAL(38,6)) AS out_qty, CAST(sum(out_kg) AS DOUBLE) AS out_kg
      FROM d GROUP BY ALL),
fm AS (SELECT item_id, process, model AS first_model FROM (
         SELECT *, row_number() OVER (PARTITION BY item_id, process
                                      ORDER BY model NULLS FIRST, hours_per_thousand NULLS FIRST) AS rn
         FROM std) WHERE rn = 1),
rh AS (SELECT item_id, CASE WHEN matched_on = 'model' THEN model ELSE first_model END AS model, process,
              sum(std_hours) AS row_hours
       FROM have LEFT JOIN fm USING (item_id, process) WHERE pay_team IN (SELECT pay_team FROM prod)
       GROUP BY ALL)
SELECT '薪资分摊' AS alloc_type1, '有标准工时' AS alloc_type2, t.item_id, t.model, t.process,
       CAST(per.amount AS DOUBLE) AS amount,
       coalesce(per.amount * rh.row_hours / nullif(sum(rh.row_hours) OVER (PARTITION BY t.process), 0), 0)
         AS allocated_amount, per.hourly_rate, o.out_qty, o.out_kg,
       coalesce(per.hourly_rate * t.hours_per_thousand / 1000.0, 0) AS per_piece, 0.0 AS per_ton
FROM std t JOIN per USING (process) LEFT JOIN o USING (item_id, model)
LEFT JOIN rh ON rh.item_id = t.item_id AND rh.model = t.model AND rh.process = t.process
"""

LABOR_POOLS_SQL = (_LABOUR_BASE_SQL + ", td AS (" + A.TEAM_OUTPUT_DRIVERS_SQL + "), prd AS ("
                   + marts.PRODUCTION_RECEIPTS_SQL + "), ob AS (" + marts.WAREHOUSE_OUTBOUND_SQL
                   + "), pk AS (" + marts.PACKAGING_RECEIPTS_SQL + """),
with_std AS (SELECT DISTINCT pay_team FROM have),
no_std AS (SELECT DISTINCT pay_team FROM sh WHERE std_hours IS NULL AND pay_team <> ''
           AND pay_team NOT IN (SELECT pay_team FROM with_std) AND (pay_team <> 'YT1' OR team = 'E02')),
covered AS (SELECT pay_team FROM with_std UNION SELECT pay_team FROM no_std),
tot_prd AS (SELECT CAST(sum(qty) AS DECIMAL(38,6)) AS q, CAST(sum(kg) AS DOUBLE) AS w FROM prd
            WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
tot_ob AS (SELECT CAST(sum(qty) AS DECIMAL(38,6)) AS q, CAST(sum(kg) AS DOUBLE) AS w FROM ob
           WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
tot_pk AS (SELECT CAST(sum(qty) AS DECIMAL(38,6)) AS q, CAST(sum(kg) AS DOUBLE) AS w FROM pk
           WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
tot_xp AS (SELECT max(out_qty) AS q, max(out_kg) AS w FROM td WHERE driver = 'team_y' AND team = 'XP0'),
parts AS (
  SELECT '整体分摊' AS alloc_type2,
         (SELECT sum(pay) FROM prod WHERE pay_team NOT IN (SELECT pay_team FROM covered
                                                           WHERE pay_team IS NOT NULL)) AS amount,
         q AS out_qty, w AS out_kg FROM tot_prd
  UNION ALL SELECT '仓储薪资', (SELECT sum(total_pay) FROM py WHERE cost_type2 = '仓储薪资'), q, w FROM tot_ob
  UNION ALL SELECT '包装薪资', (SELECT sum(total_pay) FROM py WHERE cost_type2 = '包装薪资'), q, w FROM tot_pk
  UNION ALL SELECT '废料薪资', (SELECT sum(total_pay) FROM py WHERE cost_type2 = '废料薪资'), q, w FROM tot_xp)
SELECT '薪资分摊' AS alloc_type1, alloc_type2, CAST(NULL AS VARCHAR) AS team, CAST(amount AS DOUBLE) AS amount,
       CAST(out_qty AS DECIMAL(38,6)) AS out_qty, CAST(out_kg AS DOUBLE) AS out_kg,
       coalesce(amount / nullif(CAST(out_qty AS DOUBLE), 0), 0) AS per_piece,
       coalesce(amount * 1000 / nullif(out_kg, 0), 0) AS per_ton
FROM parts
""")

LABOR_BY_TEAM_SQL = (_LABOUR_BASE_SQL + ", pg AS (" + marts.PURCHASED_GOODS_SQL + """),
with_std AS (SELECT DISTINCT pay_team FROM have WHERE pay_team IS NOT NULL),
none AS (SELECT * FROM sh WHERE std_hours IS NULL AND pay_team <> ''
         AND pay_team NOT IN (SELECT pay_team FROM with_std)),
bought AS (SELECT sum(qty) AS q, sum(kg) AS w FROM pg WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
own AS (SELECT pay_team, sum(out_qty) AS out_qty, sum(out_kg) AS out_kg FROM none
        WHERE pay_team NOT IN ('YT1', 'P04') GROUP BY pay_team),
p04 AS (SELECT n.pay_team, sum(n.out_qty) + coalesce(max(b.q), 0) AS out_qty,
               sum(n.out_kg) + coalesce(max(b.w), 0) AS out_kg
        FROM none n CROSS JOIN bought b WHERE n.pay_team = 'P04' GROUP BY n.pay_team),
yt1 AS (SELECT 'YT1' AS pay_team, sum(out_qty) AS out_qty, sum(out_kg) AS out_kg FROM none WHERE team = 'E02'
        HAVING sum(out_qty) IS NOT NULL),
teams AS (SELECT * FROM own UNION ALL SELECT * FROM p04 UNION ALL SELECT * FROM yt1),
r AS (SELECT t.pay_team, CAST(p.pay AS DOUBLE) AS amount, CAST(t.out_qty AS DECIMAL(38,6)) AS out_qty,
             CAST(t.out_kg AS DOUBLE) AS out_kg
      FROM teams t JOIN prod p USING (pay_team) WHERE p.pay IS NOT NULL)
SELECT '薪资分摊' AS alloc_type1, '有组别' AS alloc_type2, pay_team, amount, out_qty, out_kg,
       coalesce(amount / nullif(CAST(out_qty AS DOUBLE), 0), 0) AS per_piece,
       coalesce(amount * 1000 / nullif(out_kg, 0), 0) AS per_ton
FROM r
""")
