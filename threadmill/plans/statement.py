"""The monthly manufacturing cost statement: material, payroll and ledger cost by type.

Each source row is counted once, so the statement's total is the cost that was
booked; the rate per ton sets it against the goods received from production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import trimmed
from threadmill.plans import costing, labour, marts
from threadmill.sources.tables import Tables

QUALITY_SECTION = "品保二课"


def manufacturing_pay(payroll: DataFrame, org: DataFrame) -> DataFrame:
    """Date and total pay of production, warehouse, packaging and scrap teams, each payroll row once."""
    o = org.select(trimmed("pay_team").alias("pay_team"), trimmed("section").alias("section"),
                   trimmed("department").alias("department"))
    section = F.coalesce(F.col("section"), F.lit(""))
    counts = ((F.col("pay_team") == labour.SCRAP_PAY_TEAM) | (section == labour.WAREHOUSE_SECTION)
              | (F.col("department").isin(labour.PRODUCTION_DEPARTMENTS) & (section != QUALITY_SECTION)))
    total = sum((F.col(c) for c in labour.PAY_PARTS[1:]), F.col(labour.PAY_PARTS[0]))
    return (payroll.withColumn("pay_team", trimmed("pay_team")).join(o, "pay_team", "left").where(counts)
            .select("date", total.alias("amount")))


def monthly_cost_statement(materials: DataFrame, ledger: DataFrame, pay: DataFrame,
                           production_in: DataFrame) -> DataFrame:
    """Cost per month and cost type, in total and per ton received from production."""
    def typed(df: DataFrame, type1, type2) -> DataFrame:
        return df.select(F.trunc("date", "month").alias("month"),
                         F.coalesce(type1, F.lit("")).alias("cost_type1"),
                         F.coalesce(type2, F.lit("")).alias("cost_type2"),
                         F.col("amount").cast("decimal(38,6)").alias("amount"))

    booked = [typed(df, F.col("cost_type1"), F.col("cost_type2")) for df in (materials, ledger)]
    rows = booked[0].unionByName(booked[1]).unionByName(typed(pay, F.lit(labour.PAY), F.lit("")))
    received = production_in.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("kg").cast("double").alias("out_kg"))
    return (rows.groupBy("month", "cost_type1", "cost_type2").agg(F.sum("amount").cast("double").alias("amount"))
            .join(received, "month", "left")
            .withColumn("per_ton", F.try_divide(F.col("amount") * 1000, F.col("out_kg"))))


def monthly_cost_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return monthly_cost_statement(costing.material_actuals_job(spark, data_dir), marts.ledger_costs(t.gl_entries),
                                  manufacturing_pay(t.payroll, t.org),
                                  marts.production_receipts(t.stock_moves, t.item_master))


MONTHLY_COST_STATEMENT_SQL = ("WITH ma AS (" + costing.MATERIAL_ACTUALS_SQL + "), lc AS (" + marts.LEDGER_COSTS_SQL
                              + "), pr AS (" + marts.PRODUCTION_RECEIPTS_SQL + """),
pay AS (
  SELECT p.date, wage + pension + medical + unemployment + injury + housing + bonus AS amount
  FROM payroll p LEFT JOIN org o ON trim(o.pay_team) = trim(p.pay_team)
  WHERE trim(p.pay_team) = 'F02' OR trim(o.section) = '仓储课'
     OR (trim(o.department) IN ('生产一部', '品保课', '环境安全课')
         AND coalesce(trim(o.section), '') <> '品保二课')),
u AS (SELECT date, cost_type1, cost_type2, CAST(amount AS DOUBLE) AS amount FROM ma
      UNION ALL SELECT date, cost_type1, cost_type2, CAST(amount AS DOUBLE) FROM lc
      UNION ALL SELECT date, '薪资', '', CAST(amount AS DOUBLE) FROM pay),
c AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, coalesce(cost_type1, '') AS cost_type1,
             coalesce(cost_type2, '') AS cost_type2, sum(amount) AS amount FROM u GROUP BY ALL),
r AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(kg) AS DOUBLE) AS out_kg
      FROM pr GROUP BY ALL)
SELECT c.*, r.out_kg, c.amount * 1000 / nullif(r.out_kg, 0) AS per_ton FROM c LEFT JOIN r USING (month)
""")
