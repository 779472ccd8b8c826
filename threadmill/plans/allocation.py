"""Annual overhead allocation: output drivers and per-piece / per-ton overhead rates.

The year's output per cost centre (team) drives most allocations.  A pool of
cost is split over teams, by fixed percentages or by output weight, and each
part is rated per piece and per ton of the team's output.  Rates whose divisor
is zero or missing are 0.

Drivers are aggregates with one row per team, built once from the daily
production mart and purchased goods and reused by every pool.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.dates import in_closed_range
from threadmill.operators.allocation import allocate_fixed, attach_total, with_unit_rates
from threadmill.plans import marts
from threadmill.session import checkpoint_root
from threadmill.sources.tables import Tables

DEFAULT_YEAR = 2024
PURCHASE_TEAM = "P04"           # purchased goods count as this team's output
FORMING_STEP = 1000
# Sludge disposal: 66% over fixed team percentages, 34% by forming weight.
SLUDGE_FIXED_FRACTION = 0.66
SLUDGE_FIXED_SHARES = [("P01", 25), ("P03", 1), ("P04", 21), ("R01", 34), ("G01", 10), ("XP0", 9)]
SLUDGE_FORMING_FRACTION = 0.34
ENV_ALLOCATION = "环保分摊"
SLUDGE_FIXED_PART = "污泥处置1"
SLUDGE_FORMING_PART = "污泥处置2"
SLUDGE_COST_TYPE = "财报污泥处置"
OTHER_COST_TYPE = "其他"
OTHER_ALLOCATION = "其他分摊"


def year_bounds(year: int) -> tuple[_dt.date, _dt.date]:
    return _dt.date(year, 1, 1), _dt.date(year, 12, 31)


def driver_base(daily_output: DataFrame, purchases: DataFrame, year: int) -> DataFrame:
    """Daily output rows plus one purchased-goods row for the year (team P04, 31 December).

    ``daily_output`` and ``purchases`` carry exact decimal weights.
    """
    lo, hi = year_bounds(year)
    bought = (purchases.where(in_closed_range("date", lo, hi))
              .agg(F.sum("qty").alias("out_qty"), F.sum("kg").alias("out_kg"))
              .select(F.lit(hi).alias("date"), F.lit(None).cast("long").alias("item_id"),
                      F.lit(None).cast("int").alias("op_seq"), F.lit(None).cast("string").alias("process"),
                      F.lit(PURCHASE_TEAM).alias("team"), "out_qty", "out_kg"))
    made = daily_output.select("date", "item_id", "op_seq", "process", "team", "out_qty", "out_kg")
    return made.unionByName(bought)


def team_output_drivers(base: DataFrame, year: int) -> DataFrame:
    """Drivers team_y, team_2y and forming: one row per team with output sums."""
    y_lo, y_hi = year_bounds(year)
    two_lo = _dt.date(year - 1, 1, 1)
    base = base.where(in_closed_range("date", two_lo, y_hi)).withColumn(
        "_in_y", F.col("date") >= F.lit(y_lo))
    tags = F.array_compact(F.array(
        F.when(F.col("_in_y"), F.lit("team_y")),
        F.lit("team_2y"),
        F.when(F.col("_in_y") & (F.col("op_seq") == FORMING_STEP) & (F.col("team") != ""),
               F.lit("forming"))))
    return (base.select("team", "out_qty", "out_kg", F.explode(tags).alias("driver"))
            .groupBy("driver", "team")
            .agg(F.sum("out_qty").cast("decimal(38,6)").alias("out_qty"),
                 F.sum("out_kg").cast("double").alias("out_kg")))


def drivers_for_year(t: Tables, year: int) -> DataFrame:
    y_lo, y_hi = year_bounds(year)
    two_lo = _dt.date(year - 1, 1, 1)
    daily = marts.work_report_daily(t.work_reports, t.machines, t.item_master, two_lo, y_hi,
                                    exact_kg=True)
    bought = marts.purchased_goods(t.po_receipts, t.item_master, lo=y_lo, hi=y_hi, exact_kg=True)
    return team_output_drivers(driver_base(daily, bought, year), year)


def _ledger_total(ledger_costs: DataFrame, year: int, cond) -> DataFrame:
    lo, hi = year_bounds(year)
    return ledger_costs.where(cond & in_closed_range("date", lo, hi)).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"))


def sludge_rates(ledger_costs: DataFrame, drivers: DataFrame, year: int) -> DataFrame:
    """Sludge disposal cost split 66% by fixed percentages and 34% by forming weight."""
    total = _ledger_total(ledger_costs, year, F.col("cost_type2") == SLUDGE_COST_TYPE)
    team_y = drivers.where(F.col("driver") == "team_y").select("team", "out_qty", "out_kg")
    forming = drivers.where(F.col("driver") == "forming").select("team", "out_qty", "out_kg")

    pool = total.select(F.col("amount").cast("double").alias("amount"))
    fixed = (allocate_fixed(pool, SLUDGE_FIXED_SHARES, SLUDGE_FIXED_FRACTION)
             .join(team_y, "team", "left")
             .withColumn("alloc_type2", F.lit(SLUDGE_FIXED_PART)))
    forming_kg = forming.agg(F.sum("out_kg").alias("w"))
    by_weight = (attach_total(attach_total(forming, pool, "pool"), forming_kg, "all_kg")
                 .withColumn("amount", F.try_divide(
                     F.col("pool") * SLUDGE_FORMING_FRACTION * F.col("out_kg"), F.col("all_kg")))
                 .withColumn("alloc_type2", F.lit(SLUDGE_FORMING_PART)))
    cols = ["alloc_type2", "team", "amount", "out_qty", "out_kg"]
    parts = fixed.select(*cols).unionByName(by_weight.select(*cols))
    return with_unit_rates(parts).select(
        F.lit(_dt.date(year, 1, 1)).alias("period"), F.lit(ENV_ALLOCATION).alias("alloc_type1"),
        "alloc_type2", F.lit(0).cast("long").alias("material_id"), "team", "amount",
        "out_qty", "out_kg", "per_piece", "per_ton")


def other_overhead_rates(ledger_costs: DataFrame, receipts: DataFrame, year: int) -> DataFrame:
    """Other manufacturing overhead rated on the year's production receipts."""
    lo, hi = year_bounds(year)
    amount = _ledger_total(ledger_costs, year, F.col("cost_type1") == OTHER_COST_TYPE)
    output = (receipts.where(in_closed_range("date", lo, hi))
              .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(38,6)").alias("out_qty"),
                   F.coalesce(F.sum("kg"), F.lit(0)).cast("double").alias("out_kg")))
    row = attach_total(attach_total(amount, output.select("out_qty"), "out_qty"),
                       output.select("out_kg"), "out_kg")
    return with_unit_rates(row).select(
        F.lit(_dt.date(year, 1, 1)).alias("period"), F.lit(OTHER_ALLOCATION).alias("alloc_type1"),
        F.lit(0).cast("long").alias("material_id"), "amount", "out_qty", "out_kg",
        "per_piece", "per_ton")


# ---------------------------------------------------------------- table-level jobs

def team_output_drivers_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return drivers_for_year(Tables(spark, data_dir), year)


def sludge_rates_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sludge rates; the drivers feed four branches, so they are computed once and
    checkpointed below the shared checkpoint folder."""
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    return sludge_rates(marts.ledger_costs(t.gl_entries), drivers_for_year(t, year).checkpoint(), year)


def other_overhead_rates_job(spark: SparkSession, data_dir: str,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = year_bounds(year)
    receipts = marts.production_receipts(t.stock_moves, t.item_master, lo, hi, exact_kg=True)
    return other_overhead_rates(marts.ledger_costs(t.gl_entries), receipts, year)


# ------------------------------------------------------- DuckDB statements of the same
# For the default year 2024 (2Y = 2023-2024).

def _cte(sql: str) -> str:
    return "(" + sql + ")"


TEAM_OUTPUT_DRIVERS_SQL = (
    "WITH wrd AS " + _cte(marts.WORK_REPORT_DAILY_SQL) + ", pg AS " + _cte(marts.PURCHASED_GOODS_SQL)
    + """,
base AS (
  SELECT date, op_seq, team, out_qty, out_kg FROM wrd
  WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  UNION ALL
  SELECT DATE '2024-12-31', NULL, 'P04', sum(qty), sum(kg) FROM pg
  WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
d AS (
  SELECT 'team_y' AS driver, team, out_qty, out_kg FROM base WHERE date >= DATE '2024-01-01'
  UNION ALL SELECT 'team_2y', team, out_qty, out_kg FROM base
  UNION ALL SELECT 'forming', team, out_qty, out_kg FROM base
  WHERE date >= DATE '2024-01-01' AND op_seq = 1000 AND team <> '')
SELECT driver, team, CAST(sum(out_qty) AS DECIMAL(38,6)) AS out_qty,
       CAST(sum(out_kg) AS DOUBLE) AS out_kg
FROM d GROUP BY driver, team
""")

SLUDGE_RATES_SQL = (
    "WITH drivers AS " + _cte(TEAM_OUTPUT_DRIVERS_SQL) + ", lc AS " + _cte(marts.LEDGER_COSTS_SQL)
    + """,
s AS (SELECT CAST(coalesce(sum(amount), 0) AS DOUBLE) AS s FROM lc
      WHERE cost_type2 = '财报污泥处置' AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
shares AS (SELECT * FROM (VALUES ('P01', 25.0), ('P03', 1.0), ('P04', 21.0), ('R01', 34.0),
                                 ('G01', 10.0), ('XP0', 9.0)) t(team, pct)),
fixed AS (
  SELECT '污泥处置1' AS alloc_type2, shares.team, s.s * 0.66 * shares.pct / 100 AS amount,
         d.out_qty, d.out_kg
  FROM shares CROSS JOIN s LEFT JOIN drivers d ON d.driver = 'team_y' AND d.team = shares.team),
fw AS (
  SELECT '污泥处置2' AS alloc_type2, team,
         s.s * 0.34 * out_kg / nullif(sum(out_kg) OVER (), 0) AS amount, out_qty, out_kg
  FROM drivers CROSS JOIN s WHERE driver = 'forming'),
parts AS (SELECT * FROM fixed UNION ALL SELECT * FROM fw)
SELECT DATE '2024-01-01' AS period, '环保分摊' AS alloc_type1, alloc_type2,
       CAST(0 AS BIGINT) AS material_id, team, amount, out_qty, out_kg,
       coalesce(amount / nullif(CAST(out_qty AS DOUBLE), 0), 0) AS per_piece,
       coalesce(amount * 1000 / nullif(out_kg, 0), 0) AS per_ton
FROM parts
""")

OTHER_OVERHEAD_RATES_SQL = (
    "WITH lc AS " + _cte(marts.LEDGER_COSTS_SQL) + ", pr AS " + _cte(marts.PRODUCTION_RECEIPTS_SQL)
    + """,
a AS (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount FROM lc
      WHERE cost_type1 = '其他' AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
o AS (SELECT CAST(coalesce(sum(qty), 0) AS DECIMAL(38,6)) AS out_qty,
             CAST(coalesce(sum(kg), 0) AS DOUBLE) AS out_kg
      FROM pr WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT DATE '2024-01-01' AS period, '其他分摊' AS alloc_type1, CAST(0 AS BIGINT) AS material_id,
       amount, out_qty, out_kg,
       coalesce(CAST(amount AS DOUBLE) / nullif(CAST(out_qty AS DOUBLE), 0), 0) AS per_piece,
       coalesce(CAST(amount AS DOUBLE) * 1000 / nullif(out_kg, 0), 0) AS per_ton
FROM a CROSS JOIN o
""")
