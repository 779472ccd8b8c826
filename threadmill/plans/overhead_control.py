"""What becomes of the annual overhead: its reconciliation with the books, and the cost of each product.

* ``overhead_reconciliation``: per cost pool, the cost booked, the part that the
  year's allocation charged, and the part left over.
* ``product_overhead_cost``: the year's rates applied to the output of each item.

Both read the allocation table, whose rows name their cost pool, their own share of
it, and the driver that their rates refer to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.dates import in_closed_range
from threadmill.plans import costing, depreciation, labour
from threadmill.plans import allocation as A
from threadmill.plans.overhead import YearInputs

# Which part of a product's overhead each driver's charges belong to.
CHARGED_BY = {"tool_amount": ["tool"], "team_amount": ["team", "forming", "raw_team", "pay_team"],
              "process_amount": ["process", "hours"], "receipt_amount": ["production", "packaging", "outbound"]}


def overhead_reconciliation(statement: DataFrame, table: DataFrame, year: int) -> DataFrame:
    """One row per cost pool with cost in its period: cost, allocated and unallocated part.

    ``statement`` is the monthly cost statement.  Tooling is allocated over two
    years; research counts as depreciation, with which it is allocated.
    """
    lo, hi = A.year_bounds(year)
    tooling = (F.col("cost_type1") == costing.TOOLING_LABEL) & (F.year("month") == year - 1)
    pool = F.when(F.col("cost_type1") == depreciation.RND, F.lit(depreciation.DEPRECIATION)).otherwise(
        F.col("cost_type1"))
    source = (statement.where(in_closed_range("month", lo, hi) | tooling)
              .groupBy(pool.alias("pool")).agg(F.sum("amount").alias("source_amount")))
    charged = table.where(F.col("period") == F.lit(lo)).groupBy("pool").agg(
        F.sum("allocated_amount").alias("allocated_amount"))
    allocated = F.coalesce("allocated_amount", F.lit(0.0))
    return source.join(charged, "pool", "left").select(
        F.lit(lo).alias("period"), "pool", "source_amount", allocated.alias("allocated_amount"),
        (F.col("source_amount") - allocated).alias("unallocated_amount"))


def _by_driver(rows: DataFrame, driver: str, key, units) -> DataFrame:
    """item_id, driver, key and the units of output that the driver's rates are multiplied by."""
    return rows.where(F.col("item_id").isNotNull()).groupBy(
        "item_id", F.lit(driver).alias("driver"), key.cast("string").alias("key")).agg(
        F.sum(units).cast("double").alias("units"))


def item_output(inputs: YearInputs) -> DataFrame:
    """The year's output of each item under every driver: tons, or standard hours for labour."""
    day, blank = inputs.daily_y, F.lit("")
    tons, received = F.col("out_kg") / 1000, F.col("kg") / 1000
    # one pass over the daily output serves the drivers that take it as it is
    keys = F.array_compact(F.array(
        F.struct(F.lit("team").alias("driver"), F.col("team").alias("key")),
        F.struct(F.lit("process").alias("driver"), F.col("process").alias("key")),
        F.when(F.col("raw_team") != "", F.struct(F.lit("raw_team").alias("driver"), F.col("raw_team").alias("key"))),
        F.when(F.col("op_seq") == A.FORMING_STEP,
               F.struct(F.lit("forming").alias("driver"), F.col("team").alias("key")))))
    made = (day.groupBy("item_id", "op_seq", "process", "team", "raw_team").agg(F.sum(tons).alias("tons"))
            .select("item_id", "tons", F.inline(keys)).groupBy("item_id", "driver", "key")
            .agg(F.sum("tons").alias("units")))
    parts = [made, _by_driver(inputs.bought, "team", F.lit(A.PURCHASE_TEAM), received),
             _by_driver(inputs.production_in, "production", blank, received),
             _by_driver(inputs.packaging_in, "packaging", blank, received),
             _by_driver(inputs.outbound, "outbound", blank, received),
             _by_driver(inputs.hours, "hours", F.col("process"), F.col("std_hours"))]
    parts += [_by_driver(labour.teams_rated_on_output(inputs.hours), "pay_team", F.col("pay_team"), tons),
              _by_driver(inputs.bought, "pay_team", F.lit(A.PURCHASE_TEAM), received)]
    if inputs.drivers.tool_bom is not None:
        parts.append(_by_driver(day.join(inputs.drivers.tool_bom, ["item_id", "op_seq"]), "tool",
                                F.col("material_id"), tons))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def product_overhead_cost(inputs: YearInputs, table: DataFrame) -> DataFrame:
    """Overhead of every item with output in the year, in total and per piece.

    Rates per ton are applied to the item's tons under the driver they refer to,
    and hourly rates to its standard hours, so all items together carry what was
    allocated on one year's output.  An item's pieces are those of the step that
    worked on most of them; an item that was only received or shipped has none.
    """
    lo = A.year_bounds(inputs.year)[0]
    scrap = F.col("alloc_type2") == labour.SCRAP_PAY
    driver = F.col("driver")
    key = (F.when(driver == "tool", F.col("material_id").cast("string"))
           .when(driver.isin("process", "hours"), F.col("process"))
           .when(driver == "pay_team", F.col("pay_team"))
           .when(scrap, F.lit(labour.SCRAP_TEAM))
           .when(driver.isin("team", "forming", "raw_team"), F.col("team")).otherwise(F.lit("")))
    # every row of a process repeats its hourly rate; other rates add up
    rates = table.where(F.col("period") == F.lit(lo)).groupBy("driver", key.alias("key")).agg(
        F.when(driver == "hours", F.max("hourly_rate")).otherwise(F.sum("per_ton")).alias("rate"))
    amount = F.col("units") * F.col("rate")
    parts = {name: F.sum(F.when(driver.isin(drivers), amount).otherwise(F.lit(0.0)))
             for name, drivers in CHARGED_BY.items()}
    cost = item_output(inputs).join(rates, ["driver", "key"]).groupBy("item_id").agg(
        *[part.alias(name) for name, part in parts.items()], F.sum(amount).alias("amount"))
    made = (inputs.daily_y.groupBy("item_id", "op_seq").agg(F.sum("out_qty").alias("pieces"))
            .groupBy("item_id").agg(F.max("pieces").cast("double").alias("pieces")))
    return cost.join(made, "item_id", "left").select(
        F.lit(lo).alias("period"), "item_id", "pieces", *CHARGED_BY, "amount",
        F.when(F.col("pieces") > 0, F.col("amount") / F.col("pieces")).alias("per_piece"))
