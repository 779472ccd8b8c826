"""Water, power and steam: the plant's share of utility cost and its rates per team.

``utility_pool`` reads a year of meter readings (up to, not including,
31 December) and takes the plant's share of the ledger's power cost by power
readings and of its steam cost by steam readings; the shares are signed linear
combinations of meter totals, joined from a coefficient table.
``utility_rates`` splits the pool over twenty teams by energy intensity times
output weight; the packaging row uses packaging receipts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.allocation import attach_total

POWER_COST, STEAM_COST = "水电", "蒸汽"
ALLOC1, ALLOC2 = "水电蒸汽分摊", "水电蒸汽"
PACKAGING_ROW = "包装"

# Meter formulas: (formula, meter code, coefficient).  own_power and own_steam
# are the plant's consumption; all_power and all_steam the site totals.
METER_FORMULAS = (
    [("own_power", c, 1.0) for c in ["DL0102", "DL0103", "DL02", "DL04", "DL08", "DL0503", "DL0504",
                                      "DL0505", "DL0506", "DL06", "DL0701"]]
    + [("own_power", c, -1.0) for c in ["DL0801", "DL0802"]]
    + [("own_power", c, -0.05) for c in ["DL0803", "DL0104"]]
    + [("all_power", f"DL0{i}", 1.0) for i in range(1, 9)]
    + [("own_steam", c, 1.0) for c in ["ZQ01", "ZQ04", "ZQ05"]]
    + [("own_steam", "ZQ07", -1.0)]
    + [("all_steam", "ZQZ1", 1.0)])

# Power per ton of output by team (the packaging row uses packaging receipts).
INTENSITIES = [(PACKAGING_ROW, 5.0), ("B01", 83.0), ("B02", 197.0), ("B03", 107.0), ("B04", 281.0),
               ("D01", 1.7), ("C01", 33.0), ("C02", 50.0), ("C03", 41.0), ("T01", 5.0),
               ("A01", 10.0), ("A02", 57.0), ("A03", 99.0), ("A04", 100.0), ("P01", 3.6),
               ("R01", 3.1), ("P03", 101.0), ("P04", 37.6), ("G01", 7.8), ("PC1", 3.0)]


def weighted_formulas(readings: DataFrame, formulas) -> DataFrame:
    """(formula, value): per formula, the sum of coefficient * meter total."""
    spark = readings.sparkSession
    coef = spark.createDataFrame(list(formulas), "formula string, code string, coefficient double")
    totals = readings.groupBy(F.trim("code").alias("code")).agg(F.sum("usage").cast("double").alias("v"))
    return (F.broadcast(coef).join(totals, "code", "left")
            .groupBy("formula").agg(F.sum(F.coalesce(F.col("v"), F.lit(0.0)) * F.col("coefficient"))
                                    .alias("value")))


def utility_pool(meters: DataFrame, ledger_costs: DataFrame, year: int) -> DataFrame:
    """One row: the plant's power and steam cost share and their sum."""
    lo, hi = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
    readings = meters.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
    f = weighted_formulas(readings, METER_FORMULAS)
    pivot = f.groupBy().pivot("formula", ["own_power", "all_power", "own_steam", "all_steam"]).agg(
        F.first("value"))
    cost = ledger_costs.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    costs = cost.groupBy().pivot("cost_type2", [POWER_COST, STEAM_COST]).agg(
        F.sum("amount").cast("double"))
    power = F.coalesce(F.try_divide(F.col(POWER_COST) * F.col("own_power"), F.col("all_power")), F.lit(0.0))
    steam = F.coalesce(F.try_divide(F.col(STEAM_COST) * F.col("own_steam"), F.col("all_steam")), F.lit(0.0))
    row = attach_total(attach_total(attach_total(attach_total(
        costs, pivot.select("own_power"), "own_power"), pivot.select("all_power"), "all_power"),
        pivot.select("own_steam"), "own_steam"), pivot.select("all_steam"), "all_steam")
    return row.select(F.lit(year).alias("year"), power.alias("power_amount"),
                      steam.alias("steam_amount"), (power + steam).alias("amount"))


def utility_rates(pool: DataFrame, team_y: DataFrame, packaging_in: DataFrame) -> DataFrame:
    """Split the pool over the intensity teams by intensity * out_kg / 1000.

    ``amount`` repeats the whole pool on every row, as the cost reports show it;
    ``allocated_amount`` is the row's own part, which does sum to the pool.
    """
    spark = pool.sparkSession
    teams = spark.createDataFrame(INTENSITIES, "team string, intensity double")
    pack = packaging_in.agg(F.sum("qty").cast("decimal(38,6)").alias("out_qty"),
                            F.sum("kg").cast("double").alias("out_kg")).withColumn("team", F.lit(PACKAGING_ROW))
    output = team_y.select("team", "out_qty", "out_kg").unionByName(pack)
    rows = F.broadcast(teams).join(output, "team", "left")
    rows = rows.withColumn("std_use", F.col("intensity") * F.col("out_kg") / 1000.0)
    total_use = F.sum("std_use").over(Window.partitionBy())
    rows = attach_total(rows, pool.select("amount"), "amount").withColumn("_total_use", total_use)
    share = F.try_divide(F.col("std_use"), F.col("_total_use"))
    return rows.select(
        F.lit(ALLOC1).alias("alloc_type1"), F.lit(ALLOC2).alias("alloc_type2"),
        F.lit(0).cast("long").alias("material_id"), "team", "amount",
        F.coalesce(F.col("amount") * share, F.lit(0.0)).alias("allocated_amount"), "out_qty", "out_kg",
        F.coalesce(F.try_divide(F.col("amount") * share, F.col("out_qty").cast("double")),
                   F.lit(0.0)).alias("per_piece"),
        F.coalesce(F.try_divide(F.col("amount") * share * 1000.0, F.col("out_kg")),
                   F.lit(0.0)).alias("per_ton"))

