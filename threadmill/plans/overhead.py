"""Annual overhead pools allocated to cost centres and rated per piece and per ton.

Pools and how they are split (Y is the year, 2Y the year and the one before):

* tooling (2Y tooling cost): tools with a bill of material are rated on the
  products that used them (with tool life); otherwise per tool and team on the
  team's 2Y output; otherwise over the teams running the tool's process by
  their 2Y weight; otherwise over teams by forming weight;
* chemicals (Y): per material and team, on the team's Y output, or by forming
  weight when no team with output used them;
* oil (Y class D oil): over the teams of its oil process by Y weight, or by
  forming weight when no team runs such a process;
* warehouse consumables (team K01): on total Y warehouse outbound;
* other indirect consumables: teams with output on their Y output; the rest
  60% to process N and 40% to process S;
* packaging materials: on total Y packaging receipts;
* environmental (L02 chemicals and L01/L02 consumables): 66% over fixed team
  percentages and 34% by forming weight;
* sludge disposal and other overhead: see ``threadmill.plans.allocation``.

Every part yields rows of the allocation table (labels, material, process,
team, amount, driver output, rates); ``allocation_table`` unites them, stamps the
period and names for each row the cost pool it draws on, its own share of that
pool and the driver its rates refer to.  Shared inputs are built when a part first
needs them and cut from their lineage with ``checkpoint()`` below the shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.functions.dates import in_closed_range
from threadmill.functions.text import trimmed
from threadmill.operators.allocation import (allocate_fixed, attach_total, spread_over_teams,
                                             with_unit_rates)
from threadmill.plans import allocation as A
from threadmill.plans import costing, depreciation, labour, marts, utilities
from threadmill.session import checkpoint_root
from threadmill.sources.tables import Tables

# Allocation labels (alloc_type1, alloc_type2) as the cost reports name them.
TOOLING = "abc分摊"
TOOLING_BY_BOM, TOOLING_BY_TEAM = "有bom", "无bom有组别"
TOOLING_BY_PROCESS, TOOLING_RESIDUAL = "无bom无组别-有组别", "无bom无组别-无组别"
CHEMICAL, CHEMICAL_RESIDUAL = "化学品分摊", "无组别"
OIL, OIL_BY_PROCESS, OIL_RESIDUAL = "油品分摊", "有组别", "无组别"
WAREHOUSE = "仓储分摊"
INDIRECT, INDIRECT_BY_TEAM = "D类分摊", "D类有组别"
INDIRECT_BY_PROCESS = {"N": "D类无组别N", "S": "D类无组别S"}
PACKAGING = "包装材料"
ENVIRONMENT = A.ENV_ALLOCATION
ENV_CHEMICAL_FIXED, ENV_CHEMICAL_FORMING = "化学品分摊1", "化学品分摊2"
ENV_INDIRECT_FIXED, ENV_INDIRECT_FORMING = "环保D类分摊1", "环保D类分摊2"

# Chemical teams reported under their parent cost centre.
CHEMICAL_TEAM_RENAMES = {"P11": "P01", "P12": "P01", "P13": "P01", "P14": "P01", "R02": "R01"}
# Indirect cost of teams without output: share per process (percent).
INDIRECT_PROCESS_SHARES = [("N", 60), ("S", 40)]

# What each kind of row (alloc_type1, alloc_type2) charges: a cost pool, named as in the
# monthly cost statement, and the output that its rates refer to.
_ABC, _CHEMICALS, _OIL, _CLASS_D = "ABC物料", "化学品", "油", "D类物料"
CHARGES = [
    (TOOLING, TOOLING_BY_BOM, _ABC, "tool"),
    (TOOLING, TOOLING_BY_TEAM, _ABC, "team"),
    (TOOLING, TOOLING_BY_PROCESS, _ABC, "team"),
    (TOOLING, TOOLING_RESIDUAL, _ABC, "forming"),
    (CHEMICAL, "", _CHEMICALS, "team"),
    (CHEMICAL, CHEMICAL_RESIDUAL, _CHEMICALS, "forming"),
    (OIL, OIL_BY_PROCESS, _OIL, "team"),
    (OIL, OIL_RESIDUAL, _OIL, "forming"),
    (WAREHOUSE, "", _CLASS_D, "outbound"),
    (INDIRECT, INDIRECT_BY_TEAM, _CLASS_D, "team"),
    (INDIRECT, INDIRECT_BY_PROCESS["N"], _CLASS_D, "process"),
    (INDIRECT, INDIRECT_BY_PROCESS["S"], _CLASS_D, "process"),
    (PACKAGING, "", "包装材料", "packaging"),
    (ENVIRONMENT, ENV_CHEMICAL_FIXED, _CHEMICALS, "team"),
    (ENVIRONMENT, ENV_CHEMICAL_FORMING, _CHEMICALS, "forming"),
    (ENVIRONMENT, ENV_INDIRECT_FIXED, _CLASS_D, "team"),
    (ENVIRONMENT, ENV_INDIRECT_FORMING, _CLASS_D, "forming"),
    (ENVIRONMENT, A.SLUDGE_FIXED_PART, "环保", "team"),
    (ENVIRONMENT, A.SLUDGE_FORMING_PART, "环保", "forming"),
    (A.OTHER_ALLOCATION, "", A.OTHER_COST_TYPE, "production"),
    (depreciation.ALLOC, depreciation.ALLOC_PACKAGING, depreciation.DEPRECIATION, "packaging"),
    (depreciation.ALLOC, depreciation.ALLOC_WAREHOUSE, depreciation.DEPRECIATION, "outbound"),
    (depreciation.ALLOC, depreciation.ALLOC_TEAM, depreciation.DEPRECIATION, "raw_team"),
    (depreciation.ALLOC_WHOLE, "", depreciation.DEPRECIATION, "production"),
    (utilities.ALLOC1, utilities.ALLOC2, "水电蒸汽", "team"),
    (labour.ALLOC, labour.BY_HOURS, labour.PAY, "hours"),
    (labour.ALLOC, labour.BY_TEAM, labour.PAY, "pay_team"),
    (labour.ALLOC, labour.WHOLE, labour.PAY, "production"),
    (labour.ALLOC, labour.WAREHOUSE_PAY, labour.PAY, "outbound"),
    (labour.ALLOC, labour.PACKAGING_PAY, labour.PAY, "packaging"),
    (labour.ALLOC, labour.SCRAP_PAY, labour.PAY, "team"),
]

PART_COLUMNS = ["alloc_type1", "alloc_type2", "material_id", "process", "team", "qty", "amount",
                "out_qty", "out_kg", "tool_life", "per_piece", "per_ton"]
TABLE_COLUMNS = ["period", "alloc_type1", "alloc_type2", "material_id", "item_id", "process",
                 "model", "team", "pay_team", "pool_team", "branch", "qty", "amount", "out_qty",
                 "out_kg", "hourly_rate", "tool_life", "per_piece", "per_ton", "pool", "driver",
                 "allocated_amount"]


# ----------------------------------------------------------------------- bill of material

def tooling_bom(bom: DataFrame) -> DataFrame:
    """Per (product, tool, step), the bill-of-material variant row that counts.

    Tool variants have types starting with R, for product branch P1 and tool
    branch W1.  A lone row counts; of several, the R row; without an R row,
    every R3 row; otherwise none.
    """
    b = (bom.where(trimmed("bom_type").startswith("R") & (trimmed("branch") == "P1")
                   & (trimmed("component_branch") == "W1"))
         .select(F.col("parent_id").alias("item_id"), F.col("component_id").alias("material_id"),
                 "op_seq", trimmed("bom_type").alias("bom_type")))
    key = Window.partitionBy("item_id", "material_id", "op_seq")
    b = (b.withColumn("_n", F.count(F.lit(1)).over(key))
         .withColumn("_has_r", F.max((F.col("bom_type") == "R").cast("int")).over(key))
         .withColumn("_r_rank", F.row_number().over(
             key.orderBy(F.when(F.col("bom_type") == "R", 0).otherwise(1)))))
    keep = ((F.col("_n") == 1)
            | ((F.col("_has_r") == 1) & (F.col("bom_type") == "R") & (F.col("_r_rank") == 1))
            | ((F.col("_has_r") == 0) & (F.col("bom_type") == "R3")))
    return b.where(keep).select("item_id", "material_id", "op_seq", "bom_type")


# ------------------------------------------------------------------------------ drivers

class Drivers:
    """Output drivers of one year, computed once from the daily production mart."""

    def __init__(self, base: DataFrame, year: int, tool_bom: DataFrame | None = None):
        y_lo, y_hi = A.year_bounds(year)
        self.year = year
        self.base2 = base.where(in_closed_range("date", _dt.date(year - 1, 1, 1), y_hi))
        self.base1 = self.base2.where(F.col("date") >= F.lit(y_lo))
        grouped = A.team_output_drivers(base, year)
        self.grouped = grouped
        self.team_y = grouped.where(F.col("driver") == "team_y").drop("driver")
        self.team_2y = grouped.where(F.col("driver") == "team_2y").drop("driver")
        self.forming = grouped.where(F.col("driver") == "forming").drop("driver")
        self.tool_bom = tool_bom

    def process_teams(self, two_years: bool) -> DataFrame:
        b = self.base2 if two_years else self.base1
        return (b.where(F.col("process").isNotNull() & (F.col("process") != "")
                        & (F.col("team") != ""))
                .select("process", "team").distinct())

    def process_output(self, processes) -> DataFrame:
        return (self.base1.where(F.col("process").isin(list(processes)))
                .groupBy("process")
                .agg(F.sum("out_qty").cast("decimal(38,6)").alias("out_qty"),
                     F.sum("out_kg").cast("double").alias("out_kg")))

    def tools(self) -> DataFrame:
        """Tool driver: 2Y output of the products and steps each tool served."""
        if self.tool_bom is None:
            return self.base2.sparkSession.createDataFrame(
                [], "material_id long, out_qty decimal(38,6), out_kg double")
        per_step = (self.base2.where(F.col("item_id").isNotNull())
                    .groupBy("item_id", "op_seq").agg(F.sum("out_qty").alias("q"),
                                                      F.sum("out_kg").alias("w")))
        return (per_step.join(self.tool_bom.select("item_id", "op_seq", "material_id"),
                              ["item_id", "op_seq"], "inner")
                .groupBy("material_id")
                .agg(F.sum("q").cast("decimal(38,6)").alias("out_qty"),
                     F.sum("w").cast("double").alias("out_kg")))


def _part(df: DataFrame, t1: str, t2: str | None) -> DataFrame:
    out = with_unit_rates(df.withColumn("alloc_type1", F.lit(t1))
                          .withColumn("alloc_type2", F.lit(t2).cast("string")))
    for c in PART_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None))
    return out.select(
        "alloc_type1", "alloc_type2", F.col("material_id").cast("long"),
        F.col("process").cast("string"), F.col("team").cast("string"),
        F.col("qty").cast("decimal(38,6)"), F.col("amount").cast("double"),
        F.col("out_qty").cast("decimal(38,6)"), F.col("out_kg").cast("double"),
        F.col("tool_life").cast("double"), "per_piece", "per_ton")


def _split_by_weight(pools: DataFrame, pool_keys: list[str]) -> DataFrame:
    """amount * out_kg / sum(out_kg) over each pool's team rows."""
    total = F.sum("out_kg").over(Window.partitionBy(*pool_keys))
    return pools.withColumn("amount", F.try_divide(F.col("amount") * F.col("out_kg"), total))


def _over_forming(pools: DataFrame, drivers: Drivers, fraction: float = 1.0) -> DataFrame:
    """Split per-material pools over the forming teams by forming weight."""
    spread = spread_over_teams(pools, drivers.forming, ["team", "out_qty", "out_kg"])
    out = _split_by_weight(spread, ["material_id"])
    return out.withColumn("amount", F.col("amount") * F.lit(fraction))


def _fixed_env_shares(pools: DataFrame, drivers: Drivers) -> DataFrame:
    parts = allocate_fixed(pools, A.SLUDGE_FIXED_SHARES, A.SLUDGE_FIXED_FRACTION)
    return parts.join(drivers.team_y, "team", "left")


# ------------------------------------------------------------------------------ tooling

def tooling_pools(tooling: DataFrame, drivers: Drivers,
                  bom_per_ton_on_weight: bool = True) -> dict[str, DataFrame]:
    """The 2Y tooling cost split into the four tooling parts.

    Tools with a bill are rated per ton on their products' weight, like the rest;
    with ``bom_per_ton_on_weight`` off, on the piece count, as older reports did.
    """
    cost = tooling.select("material_id", "team", "process", "qty", "amount")
    tools = drivers.tools()
    with_bom = cost.join(tools.select("material_id"), "material_id", "left_semi")
    rest = cost.join(tools.select("material_id"), "material_id", "left_anti")

    by_bom = (with_bom.groupBy("material_id").agg(F.sum("qty").alias("qty"),
                                                   F.sum("amount").alias("amount"))
              .join(tools, "material_id", "left").where(F.col("amount") > 0)
              .withColumn("tool_life", F.try_divide(F.col("out_qty").cast("double"),
                                                    F.col("qty").cast("double"))))
    by_bom = _part(by_bom, TOOLING, TOOLING_BY_BOM)
    if not bom_per_ton_on_weight:
        by_bom = by_bom.withColumn("per_ton", F.coalesce(F.try_divide(
            F.col("amount") * 1000.0, F.col("out_qty").cast("double")), F.lit(0.0)))

    teams_2y = drivers.team_2y.select("team").where(F.col("team") != "")
    has_team = rest.join(teams_2y, "team", "left_semi")
    by_team = (has_team.groupBy("material_id", "team").agg(F.sum("amount").alias("amount"))
               .where(F.col("amount") > 0).join(drivers.team_2y, "team", "left"))

    no_team = rest.join(teams_2y, "team", "left_anti")
    running = drivers.process_teams(two_years=True)
    with_process = (no_team.groupBy("material_id", "process").agg(F.sum("amount").alias("amount"))
                    .join(running, "process", "inner")
                    .where(F.col("amount") > 0)
                    .join(drivers.team_2y, "team", "left"))
    by_process = _split_by_weight(with_process, ["material_id", "process"])

    residual = (no_team.join(running.select("process"), "process", "left_anti").groupBy("material_id")
                .agg(F.sum("amount").alias("amount")).where(F.col("amount") > 0))
    return {
        "tooling_by_bom": by_bom,
        "tooling_by_team": _part(by_team, TOOLING, TOOLING_BY_TEAM),
        "tooling_by_process": _part(by_process, TOOLING, TOOLING_BY_PROCESS),
        "tooling_residual": _part(_over_forming(residual, drivers), TOOLING, TOOLING_RESIDUAL),
    }


# --------------------------------------------------------------------- chemicals and D

def chemical_rates(chemicals: DataFrame, drivers: Drivers) -> list[DataFrame]:
    """Y chemical cost per material and (renamed) team, on the team's Y output.

    The cost of teams without output, or of no team, is split over teams by forming weight.
    """
    team = F.col("team")
    renamed = team
    for old, new in CHEMICAL_TEAM_RENAMES.items():
        renamed = F.when(team == old, F.lit(new)).otherwise(renamed)
    pools = (chemicals.where(team != costing.CHEMICAL_ENV_TEAM).withColumn("team", renamed)
             .groupBy("material_id", "team").agg(F.sum("amount").alias("amount")))
    running = drivers.team_y.where(F.col("team") != "")
    residual = (pools.join(running, "team", "left_anti").groupBy("material_id")
                .agg(F.sum("amount").alias("amount")))
    return [_part(pools.join(running, "team", "inner"), CHEMICAL, None),
            _part(_over_forming(residual, drivers), CHEMICAL, CHEMICAL_RESIDUAL)]


def _class_d(receipts: DataFrame) -> DataFrame:
    d = receipts.where((F.col("category") == costing.INDIRECT_CATEGORY)
                       & (F.col("subcategory") != costing.MOULD_SUBCATEGORY)
                       & (F.col("team") != costing.EXCLUDED_TEAM))
    return d.withColumn("amount", F.col("qty") * F.col("unit_cost"))


def oil_rates(receipts: DataFrame, drivers: Drivers) -> list[DataFrame]:
    oil = _class_d(receipts).where(F.col("subcategory") == costing.OIL)
    oil = oil.select("material_id", F.col("oil_process").alias("process"), "amount")
    running = drivers.process_teams(two_years=False)
    with_process = (oil.join(running, "process", "inner")
                    .groupBy("material_id", "process", "team").agg(F.sum("amount").alias("amount"))
                    .join(drivers.team_y, "team", "left"))
    by_process = _split_by_weight(with_process, ["material_id", "process"])
    residual = (oil.join(running.select("process"), "process", "left_anti").groupBy("material_id")
                .agg(F.sum("amount").alias("amount")))
    return [_part(by_process, OIL, OIL_BY_PROCESS),
            _part(_over_forming(residual, drivers), OIL, OIL_RESIDUAL)]


def warehouse_material_rates(receipts: DataFrame, outbound: DataFrame) -> DataFrame:
    pools = (_class_d(receipts).where((F.col("team") == costing.WAREHOUSE_TEAM)
                                      & (F.col("subcategory") != costing.OIL))
             .groupBy("material_id", "team").agg(F.sum("amount").alias("amount")))
    totals = outbound.agg(F.sum("qty").cast("decimal(38,6)").alias("q"),
                          F.sum("kg").cast("double").alias("w"))
    out = attach_total(attach_total(pools, totals.select("q"), "out_qty"), totals.select("w"), "out_kg")
    return _part(out, WAREHOUSE, None)


def indirect_material_rates(receipts: DataFrame, drivers: Drivers) -> list[DataFrame]:
    # oil has rates of its own
    d1 = _class_d(receipts).where(~F.col("team").isin(costing.GENERAL_EXCLUDED_TEAMS)
                                  & (F.col("subcategory") != costing.OIL))
    teams_y = drivers.team_y.where(F.col("team") != "").select("team")
    with_team = (d1.join(teams_y, "team", "left_semi")
                 .groupBy("material_id", "team").agg(F.sum("amount").alias("amount"))
                 .join(drivers.team_y, "team", "left"))
    rest = (d1.join(teams_y, "team", "left_anti")
            .groupBy("material_id").agg(F.sum("amount").alias("amount")))
    split = (allocate_fixed(rest, INDIRECT_PROCESS_SHARES, 1.0, key="process")
             .join(drivers.process_output([p for p, _ in INDIRECT_PROCESS_SHARES]), "process", "left"))
    label = F.lit(None).cast("string")
    for proc, lab in INDIRECT_BY_PROCESS.items():
        label = F.when(F.col("process") == proc, F.lit(lab)).otherwise(label)
    by_process = _part(split, INDIRECT, None).withColumn("alloc_type2", label)
    return [_part(with_team, INDIRECT, INDIRECT_BY_TEAM), by_process]


def packaging_rates(receipts: DataFrame, packaging_in: DataFrame) -> DataFrame:
    pools = (receipts.where(costing.is_packaging())
             .withColumn("amount", F.col("qty") * F.col("unit_cost"))
             .groupBy("material_id").agg(F.sum("amount").alias("amount")))
    totals = packaging_in.agg(F.sum("qty").cast("decimal(38,6)").alias("q"),
                              F.sum("kg").cast("double").alias("w"))
    out = attach_total(attach_total(pools, totals.select("q"), "out_qty"), totals.select("w"), "out_kg")
    return _part(out, PACKAGING, None)


def environmental_rates(chemicals: DataFrame, receipts: DataFrame, drivers: Drivers) -> list[DataFrame]:
    chem = (chemicals.where(F.col("team") == costing.CHEMICAL_ENV_TEAM)
            .groupBy("material_id").agg(F.sum("amount").cast("double").alias("amount")))
    env_d = (_class_d(receipts).where(F.col("team").isin(costing.ENV_TEAMS)
                                      & (F.col("subcategory") != costing.OIL))
             .groupBy("material_id").agg(F.sum("amount").cast("double").alias("amount")))
    return [
        _part(_fixed_env_shares(chem, drivers), ENVIRONMENT, ENV_CHEMICAL_FIXED),
        _part(_over_forming(chem, drivers, A.SLUDGE_FORMING_FRACTION), ENVIRONMENT, ENV_CHEMICAL_FORMING),
        _part(_fixed_env_shares(env_d, drivers), ENVIRONMENT, ENV_INDIRECT_FIXED),
        _part(_over_forming(env_d, drivers, A.SLUDGE_FORMING_FRACTION), ENVIRONMENT, ENV_INDIRECT_FORMING),
    ]


# ----------------------------------------------------------------------- the whole year

class YearInputs:
    """Inputs of the annual allocation, each built when a part first needs it, and kept.

    ``subcategory_via`` selects where issues take their subcategory (see
    ``costing.priced_issues``); ``"lot_receipt"`` counts only lot-matched
    issues as chemicals.  ``extra`` may hold the inputs of the optional parts: ``assets``,
    ``balances``, ``team_branch`` and ``work_centers`` (depreciation) and ``meters`` (utilities).
    """

    def __init__(self, spark: SparkSession, data_dir: str, year: int,
                 bom: DataFrame | None = None,
                 extra: dict | None = None, subcategory_via: str = "material"):
        checkpoint_root(spark)
        self.tables = Tables(spark, data_dir)
        self.year = year
        self.bom = bom
        self.extra = extra or {}
        self.subcategory_via = subcategory_via
        self.lo, self.hi = A.year_bounds(year)
        self.two_lo = _dt.date(year - 1, 1, 1)

    def _year_of(self, mart: Callable[..., DataFrame], rows: DataFrame) -> DataFrame:
        return mart(rows, self.tables.item_master, lo=self.lo, hi=self.hi, exact_kg=True)

    @cached_property
    def daily(self) -> DataFrame:
        """Daily output of both years."""
        t = self.tables
        return marts.work_report_daily(t.work_reports, t.machines, t.item_master, self.two_lo, self.hi,
                                       exact_kg=True).checkpoint()

    @cached_property
    def daily_y(self) -> DataFrame:
        return self.daily.where(F.col("date") >= F.lit(self.lo)).withColumn("out_kg", F.col("out_kg").cast("double"))

    @cached_property
    def bought(self) -> DataFrame:
        return self._year_of(marts.purchased_goods, self.tables.po_receipts).checkpoint()

    @cached_property
    def drivers(self) -> Drivers:
        return Drivers(A.driver_base(self.daily, self.bought, self.year), self.year,
                       tooling_bom(self.bom).checkpoint() if self.bom is not None else None)

    @cached_property
    def issue_costs(self) -> DataFrame:
        return costing.issue_costs(costing.priced_issues_from(
            self.tables, self.two_lo, self.hi, subcategory_via=self.subcategory_via)).checkpoint()

    @property
    def tooling(self) -> DataFrame:
        return self.issue_costs.where(F.col("cost_type1") == costing.TOOLING_LABEL)

    @property
    def chemicals(self) -> DataFrame:
        return self.issue_costs.where((F.col("cost_type1") == costing.CHEMICAL_LABEL)
                                      & (F.col("date") >= F.lit(self.lo)))

    @cached_property
    def receipts(self) -> DataFrame:
        return costing.receipts_job(self.tables, self.lo, self.hi).checkpoint()

    @cached_property
    def outbound(self) -> DataFrame:
        return self._year_of(marts.warehouse_outbound, self.tables.stock_moves).checkpoint()

    @cached_property
    def packaging_in(self) -> DataFrame:
        return self._year_of(marts.packaging_receipts, self.tables.stock_moves).checkpoint()

    @cached_property
    def production_in(self) -> DataFrame:
        return self._year_of(marts.production_receipts, self.tables.stock_moves).checkpoint()

    @cached_property
    def ledger(self) -> DataFrame:
        return marts.ledger_costs(self.tables.gl_entries).checkpoint()

    @cached_property
    def pay(self) -> DataFrame:
        return labour.payroll_actuals(self.tables.payroll, self.tables.org)

    @cached_property
    def hours(self) -> DataFrame:
        return labour.standard_hours(self.daily_y, self.tables.std_times).checkpoint()

    def _depreciation(self) -> DataFrame:
        x = self.extra
        register = depreciation.asset_register(x["assets"], x["balances"])
        monthly = depreciation.monthly_depreciation(register, x["team_branch"], self.ledger)
        actuals = depreciation.finance_actuals(self.ledger, monthly)
        annual = depreciation.annual_depreciation(register, x["team_branch"], actuals, self.year)
        mismatch = marts.routing_mismatch(self.daily_y, self.tables.routings, x["work_centers"])
        return depreciation.depreciation_rates(annual, mismatch, self.daily_y, self.packaging_in, self.outbound,
                                               self.production_in)

    def builders(self) -> dict[str, Callable[[], list[DataFrame]]]:
        """How each part of the allocation is built; parts whose optional inputs are missing are left out."""
        def tooling(name: str) -> Callable[[], list[DataFrame]]:
            return lambda: [tooling_pools(self.tooling, self.drivers)[name]]

        out = {name: tooling(name) for name in
               ("tooling_by_bom", "tooling_by_team", "tooling_by_process", "tooling_residual")}
        out |= {
            "chemical_rates": lambda: chemical_rates(self.chemicals, self.drivers),
            "oil_rates": lambda: oil_rates(self.receipts, self.drivers),
            "warehouse_material_rates": lambda: [warehouse_material_rates(self.receipts, self.outbound)],
            "indirect_material_rates": lambda: indirect_material_rates(self.receipts, self.drivers),
            "packaging_rates": lambda: [packaging_rates(self.receipts, self.packaging_in)],
            "environmental_rates": lambda: [
                *environmental_rates(self.chemicals, self.receipts, self.drivers),
                A.sludge_rates(self.ledger, self.drivers.grouped, self.year).drop("period")],
            "other_overhead_rates": lambda: [
                A.other_overhead_rates(self.ledger, self.production_in, self.year).drop("period")],
            "labor_by_hours": lambda: [labour.labor_by_hours(
                self.pay, self.hours, self.tables.std_times, self.daily_y, self.year)],
            "labor_by_team": lambda: [labour.labor_by_team(self.pay, self.hours, self.bought, self.year)],
            "labor_pools": lambda: [labour.labor_pools(
                self.pay, self.hours, self.drivers.team_y, self.production_in, self.outbound, self.packaging_in,
                self.year)],
        }
        if {"assets", "balances", "team_branch", "work_centers"} <= set(self.extra):
            out["depreciation_rates"] = lambda: [self._depreciation()]
        if "meters" in self.extra:
            out["utility_rates"] = lambda: [utilities.utility_rates(
                utilities.utility_pool(self.extra["meters"], self.ledger, self.year), self.drivers.team_y,
                self.packaging_in)]
        return out

    def part(self, name: str) -> list[DataFrame]:
        return self.builders()[name]()

    def parts(self) -> dict[str, list[DataFrame]]:
        return {name: build() for name, build in self.builders().items()}


def stamp(parts: list[DataFrame], year: int) -> DataFrame:
    """Unite parts into the allocation table: fill ids, drivers and rates with 0 and
    labels with '', and stamp 1 January of the year.

    Some parts show a whole pool as the amount of each row; allocated_amount is
    always the row's own share."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    for c in TABLE_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None))
    text = ["alloc_type1", "alloc_type2", "process", "model", "team", "pay_team", "pool_team", "branch"]
    out = out.select(
        F.lit(_dt.date(year, 1, 1)).alias("period"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in text[:2]],
        F.coalesce(F.col("material_id").cast("long"), F.lit(0)).alias("material_id"),
        F.coalesce(F.col("item_id").cast("long"), F.lit(0)).alias("item_id"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in text[2:]],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
          ["qty", "amount", "out_qty", "out_kg", "hourly_rate", "tool_life", "per_piece", "per_ton"]],
        F.coalesce("allocated_amount", "amount", F.lit(0.0)).cast("double").alias("allocated_amount"))
    kind = F.concat_ws("/", "alloc_type1", "alloc_type2")
    charges = F.create_map(*[F.lit(x) for t1, t2, pool, driver in CHARGES for x in (f"{t1}/{t2}", f"{pool}/{driver}")])
    charge = F.split(charges[kind], "/")
    # the packaging row of the utilities refers to packaging receipts
    driver = F.when(F.col("team") == utilities.PACKAGING_ROW, F.lit("packaging")).otherwise(charge[1])
    return out.withColumn("pool", charge[0]).withColumn("driver", driver).select(*TABLE_COLUMNS)


def allocation_table(inputs: YearInputs) -> DataFrame:
    return stamp([p for ps in inputs.parts().values() for p in ps], inputs.year)


def allocation_drivers(drivers: Drivers) -> DataFrame:
    """All drivers in one table: (driver, key, out_qty, out_kg)."""
    def tagged(df, name, key):
        return df.select(F.lit(name).alias("driver"), F.col(key).cast("string").alias("key"),
                         F.col("out_qty").cast("decimal(38,6)").alias("out_qty"),
                         F.col("out_kg").cast("double").alias("out_kg"))
    processes = [p for p, _ in INDIRECT_PROCESS_SHARES]
    return (tagged(drivers.team_y, "team_y", "team")
            .unionByName(tagged(drivers.team_2y, "team_2y", "team"))
            .unionByName(tagged(drivers.forming, "forming", "team"))
            .unionByName(tagged(drivers.tools(), "tool", "material_id"))
            .unionByName(tagged(drivers.process_output(processes), "process", "process")))


def annual_overhead_allocation(spark: SparkSession, data_dir: str, target: str,
                               year: int = A.DEFAULT_YEAR,
                               bom: DataFrame | None = None, extra: dict | None = None) -> DataFrame:
    """The yearly job: allocate every pool and replace the year's period in the target."""
    from threadmill.sources import sinks
    table = allocation_table(YearInputs(spark, data_dir, year, bom, extra))
    period = _dt.date(year, 1, 1)
    sinks.replace_partitions(spark, table, target, "period", [period])
    return spark.read.parquet(target).where(F.col("period") == F.lit(period)).select(*TABLE_COLUMNS)


# ---------------------------------------------------------------- table-level jobs

def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def part_of_year(spark: SparkSession, data_dir: str, name: str, year: int = A.DEFAULT_YEAR,
                 bom: DataFrame | None = None) -> DataFrame:
    """One allocation part (e.g. "tooling_by_team") of a year."""
    return _union(YearInputs(spark, data_dir, year, bom).part(name))


def tooling_by_team_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return part_of_year(spark, data_dir, "tooling_by_team")


def tooling_by_process_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return part_of_year(spark, data_dir, "tooling_by_process")


def tooling_residual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return part_of_year(spark, data_dir, "tooling_residual")


def chemical_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return part_of_year(spark, data_dir, "chemical_rates")


def allocation_drivers_job(spark: SparkSession, data_dir: str, year: int = A.DEFAULT_YEAR,
                           bom: DataFrame | None = None) -> DataFrame:
    """All output drivers of a year; those of single tools need their bill of material."""
    t = Tables(spark, data_dir)
    y_lo, y_hi = A.year_bounds(year)
    daily = marts.work_report_daily(t.work_reports, t.machines, t.item_master,
                                    _dt.date(year - 1, 1, 1), y_hi, exact_kg=True)
    bought = marts.purchased_goods(t.po_receipts, t.item_master, lo=y_lo, hi=y_hi, exact_kg=True)
    return allocation_drivers(Drivers(A.driver_base(daily, bought, year), year,
                                      tooling_bom(bom) if bom is not None else None))


# ------------------------------------------------------- DuckDB statements of the same

# Drivers of 2024 without a tool bill of material (so no tool driver rows).
ALLOCATION_DRIVERS_SQL = (
    "WITH td AS (" + A.TEAM_OUTPUT_DRIVERS_SQL + "), wrd AS (" + marts.WORK_REPORT_DAILY_SQL + """),
p AS (
  SELECT process, CAST(sum(out_qty) AS DECIMAL(38,6)) AS out_qty, CAST(sum(out_kg) AS DOUBLE) AS out_kg
  FROM wrd WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND process IN ('N', 'S')
  GROUP BY process)
SELECT driver, team AS key, out_qty, out_kg FROM td
UNION ALL
SELECT 'process', process, out_qty, out_kg FROM p
""")

CHEMICAL_RATES_SQL = (
    "WITH td AS (" + A.TEAM_OUTPUT_DRIVERS_SQL + "), chem AS (" + costing.CHEMICAL_COST_SQL + """),
pool AS (
  SELECT material_id,
         CASE WHEN team IN ('P11', 'P12', 'P13', 'P14') THEN 'P01' WHEN team = 'R02' THEN 'R01'
              ELSE team END AS team,
         amount
  FROM chem WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND team <> 'L02'),
ty AS (SELECT team, out_qty, out_kg FROM td WHERE driver = 'team_y' AND team <> ''),
g AS (SELECT material_id, team, sum(amount) AS amount FROM pool GROUP BY ALL),
res AS (SELECT material_id, sum(amount) AS amount FROM g WHERE team NOT IN (SELECT team FROM ty) GROUP BY ALL),
j AS (SELECT NULL AS alloc_type2, material_id, team, CAST(amount AS DOUBLE) AS amount, out_qty, out_kg
      FROM g JOIN ty USING (team)
      UNION ALL
      SELECT '无组别', material_id, f.team,
             CAST(amount AS DOUBLE) * f.out_kg / sum(f.out_kg) OVER (PARTITION BY material_id), f.out_qty, f.out_kg
      FROM res CROSS JOIN (SELECT * FROM td WHERE driver = 'forming') f)
SELECT '化学品分摊' AS alloc_type1, CAST(alloc_type2 AS VARCHAR) AS alloc_type2, material_id,
       CAST(NULL AS VARCHAR) AS process, team, CAST(NULL AS DECIMAL(38,6)) AS qty, amount, out_qty,
       out_kg, CAST(NULL AS DOUBLE) AS tool_life,
       coalesce(amount / nullif(CAST(out_qty AS DOUBLE), 0), 0) AS per_piece,
       coalesce(amount * 1000 / nullif(out_kg, 0), 0) AS per_ton
FROM j
""")

# Tooling tiers of 2024 without tool bills: every tool falls to the team, process or residual tier.
_TOOLING_BASE_SQL = (
    "WITH td AS (" + A.TEAM_OUTPUT_DRIVERS_SQL + "), wrd AS (" + marts.WORK_REPORT_DAILY_SQL
    + "), tc AS (" + costing.TOOLING_COST_SQL + """),
cost AS (SELECT material_id, team, process, amount FROM tc
         WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'),
teams AS (SELECT team FROM td WHERE driver = 'team_2y' AND team <> ''),
has_team AS (SELECT * FROM cost WHERE team IN (SELECT team FROM teams)),
no_team AS (SELECT * FROM cost WHERE team NOT IN (SELECT team FROM teams)),
pt AS (SELECT DISTINCT process, team FROM wrd
       WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
         AND process IS NOT NULL AND process <> '' AND team <> '')
"""
)


def _tooling_select(alloc_type2: str) -> str:
    return f"""
SELECT 'abc分摊' AS alloc_type1, '{alloc_type2}' AS alloc_type2, material_id, process, team,
       CAST(NULL AS DECIMAL(38,6)) AS qty, amount, out_qty, out_kg, CAST(NULL AS DOUBLE) AS tool_life,
       coalesce(amount / nullif(CAST(out_qty AS DOUBLE), 0), 0) AS per_piece,
       coalesce(amount * 1000 / nullif(out_kg, 0), 0) AS per_ton
FROM r
"""


TOOLING_BY_TEAM_SQL = _TOOLING_BASE_SQL + """,
g AS (SELECT material_id, team, sum(amount) AS amount FROM has_team GROUP BY ALL HAVING sum(amount) > 0),
r AS (SELECT g.material_id, CAST(NULL AS VARCHAR) AS process, g.team, CAST(g.amount AS DOUBLE) AS amount,
             d.out_qty, d.out_kg
      FROM g LEFT JOIN td d ON d.driver = 'team_2y' AND d.team = g.team)
""" + _tooling_select(TOOLING_BY_TEAM)

TOOLING_BY_PROCESS_SQL = _TOOLING_BASE_SQL + """,
g AS (SELECT material_id, process, sum(amount) AS amount FROM no_team
      GROUP BY ALL HAVING sum(amount) > 0),
s AS (SELECT g.material_id, g.process, pt.team, g.amount, d.out_qty, d.out_kg
      FROM g JOIN pt USING (process) LEFT JOIN td d ON d.driver = 'team_2y' AND d.team = pt.team),
r AS (SELECT material_id, process, team,
             CAST(amount AS DOUBLE) * out_kg / sum(out_kg) OVER (PARTITION BY material_id, process) AS amount,
             out_qty, out_kg FROM s)
""" + _tooling_select(TOOLING_BY_PROCESS)

TOOLING_RESIDUAL_SQL = _TOOLING_BASE_SQL + """,
g AS (SELECT material_id, sum(amount) AS amount FROM no_team
      WHERE process NOT IN (SELECT process FROM pt)
      GROUP BY ALL HAVING sum(amount) > 0),
s AS (SELECT g.material_id, d.team, g.amount, d.out_qty, d.out_kg
      FROM g CROSS JOIN (SELECT * FROM td WHERE driver = 'forming') d),
r AS (SELECT material_id, CAST(NULL AS VARCHAR) AS process, team,
             CAST(amount AS DOUBLE) * out_kg / sum(out_kg) OVER (PARTITION BY material_id) AS amount,
             out_qty, out_kg FROM s)
""" + _tooling_select(TOOLING_RESIDUAL)
