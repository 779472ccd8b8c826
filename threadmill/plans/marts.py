"""Operational marts: production output, receipts, shipments, purchases and ledger costs.

Each mart is a pure function of typed DataFrames and an optional closed date
range; the filter on the fact table's date column reaches the Parquet scan.
Text from the ERP is blank-padded, so codes are trimmed before comparison.
Quantities are summed as decimals and weights as exact decimal products,
converted to double only at the end, so totals do not depend on task order.

Dimension joins use plain joins: the item master grows with the catalogue, so
Spark decides between broadcast and shuffle from its size (adaptive execution
re-plans at run time).  Only the machine list, a fixed table of a few dozen
rows, is broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.dates import in_closed_range
from threadmill.functions.text import trimmed
from threadmill.operators.allocation import attach_total
from threadmill.operators.ordered import first_per_key
from threadmill.operators.rules import Rule, recode, tag_by_rules
from threadmill.sources.tables import Tables

# Machines and codes of the plant's team corrections.
EXCLUDED_MACHINES = ["TN-01", "TS-01"]
PRESS_MACHINES = ["PS-11", "PS-21", "PS-32"]     # unassigned presses belong to team P01
INSPECTION_MACHINE = "SX-04"                      # unassigned, it belongs to QC-100001
SCRAP_PROCESS = "B"                               # unassigned process B is scrap team XP0
OUTBOUND_ORDER_TYPES = ["S6", "SO", "S2", "ST", "S1", "EB", "ED", "SR", "SJ", "EJ", "EF",
                        "EY", "EH", "S3", "SZ", "SY"]
DEFAULT_PURCHASE_SUPPLIER = 8000007


def _unit_weights(items: DataFrame) -> DataFrame:
    return items.select("item_id", "unit_kg")


def work_report_daily(reports: DataFrame, machines: DataFrame, items: DataFrame,
                      lo=None, hi=None, exact_kg: bool = False) -> DataFrame:
    """Daily output per (item, step, process, team, raw team, model) in pieces and kg.

    With ``exact_kg`` the weight stays an exact decimal, for jobs that sum it further.
    """
    r = reports.where(in_closed_range("report_date", lo, hi)).select(
        "report_date", "item_id", "op_seq", "qty",
        trimmed("branch").alias("branch"), trimmed("status").alias("status"),
        trimmed("process").alias("process"), trimmed("machine").alias("machine"))
    r = r.where((F.col("branch") == "P1") & (F.col("status") == "A2")
                & F.col("process").isNotNull() & (F.col("process") != "C")
                & F.col("machine").isNotNull() & ~F.col("machine").isin(EXCLUDED_MACHINES))
    m = machines.select(trimmed("machine").alias("machine"), trimmed("raw_team").alias("raw_team"),
                        trimmed("model").alias("model"))
    r = r.join(m, "machine", "left")
    base_team = recode(F.col("raw_team"), [(F.col("raw_team") == "B05", "B03")])
    unassigned = base_team.isNull()
    scrap = unassigned & (F.col("process") == SCRAP_PROCESS)
    team = recode(base_team, [
        (scrap, "XP0"),
        (unassigned & F.col("machine").isin(PRESS_MACHINES), "P01"),
        (unassigned & (F.col("machine") == INSPECTION_MACHINE), "QC-100001"),
    ])
    r = (r.withColumn("team", team).withColumn("_scrap", scrap)
         .where(F.col("team").isNotNull())
         .join(_unit_weights(items), "item_id", "inner"))
    kg = F.when(F.col("_scrap"), F.col("qty")).otherwise(
        F.col("qty") * F.coalesce(F.col("unit_kg"), F.lit(0)))
    qty = F.when(F.col("_scrap"), F.lit(0)).otherwise(F.col("qty"))
    return (r.groupBy(F.col("report_date").alias("date"), "item_id", "op_seq", "process", "team",
                      F.coalesce("raw_team", F.lit("")).alias("raw_team"),
                      F.coalesce("model", F.lit("")).alias("model"))
            .agg(F.sum(qty).cast("decimal(38,6)").alias("out_qty"),
                 _kg_sum(kg, exact_kg).alias("out_kg")))


def _kg_sum(kg, exact: bool):
    return F.sum(kg) if exact else F.sum(kg).cast("double")


def _receipts_by_item(moves: DataFrame, items: DataFrame, branches, doc_types,
                      lo=None, hi=None, exact_kg: bool = False) -> DataFrame:
    m = (moves.where(in_closed_range("move_date", lo, hi))
         .where(trimmed("branch").isin(branches) & trimmed("doc_type").isin(doc_types))
         .select("move_date", "item_id", "qty1")
         .join(_unit_weights(items), "item_id", "left"))
    return (m.groupBy(F.col("move_date").alias("date"), "item_id")
            .agg(F.sum("qty1").cast("decimal(38,6)").alias("qty"),
                 F.coalesce(_kg_sum(F.col("qty1") * F.col("unit_kg"), exact_kg),
                            F.lit(0)).alias("kg")))


def production_receipts(moves: DataFrame, items: DataFrame, lo=None, hi=None,
                        exact_kg: bool = False) -> DataFrame:
    """Finished goods received from production at the main plant, per day and item."""
    return _receipts_by_item(moves, items, ["P1"], ["IC", "I3"], lo, hi, exact_kg)


def packaging_receipts(moves: DataFrame, items: DataFrame, lo=None, hi=None,
                       exact_kg: bool = False) -> DataFrame:
    """Receipts into the packaging branches, per day and item."""
    return _receipts_by_item(moves, items, ["PP", "PT"], ["IC", "I4"], lo, hi, exact_kg)


def warehouse_outbound(moves: DataFrame, items: DataFrame, lo=None, hi=None,
                       exact_kg: bool = False) -> DataFrame:
    """Shipments as positive quantities, for items with a known unit weight."""
    m = (moves.where(in_closed_range("move_date", lo, hi))
         .where(trimmed("branch").isin("P1", "PT", "PP")
                & trimmed("order_type").isin(OUTBOUND_ORDER_TYPES))
         .select("move_date", "item_id", (-F.col("qty1")).alias("q"))
         .join(_unit_weights(items).where(F.col("unit_kg").isNotNull()), "item_id", "inner"))
    return (m.groupBy(F.col("move_date").alias("date"), "item_id")
            .agg(F.sum("q").cast("decimal(38,6)").alias("qty"),
                 _kg_sum(F.col("q") * F.col("unit_kg"), exact_kg).alias("kg")))


def purchased_goods(receipts: DataFrame, items: DataFrame, supplier: int = DEFAULT_PURCHASE_SUPPLIER,
                    lo=None, hi=None, exact_kg: bool = False) -> DataFrame:
    """Finished goods bought from one supplier, per received date, item and unit."""
    r = (receipts.where(F.col("received_date").isNotNull()
                        & in_closed_range("received_date", lo, hi)
                        & (F.col("supplier_id") == F.lit(supplier))
                        & trimmed("order_type").isin("OP", "OG") & (trimmed("doc_type") == "OV")
                        & trimmed("branch").isin("P1", "GZ", "SZ"))
         .select("received_date", "item_id", trimmed("uom").alias("uom"), "qty")
         .where(F.col("uom").isin("MP", "PC", "KG"))
         .join(_unit_weights(items), "item_id", "left"))
    pieces = F.when(F.col("uom") == "MP", F.col("qty") * 1000).otherwise(F.col("qty"))
    kg = F.when(F.col("uom") == "KG", F.col("qty")).otherwise(
        pieces * F.coalesce(F.col("unit_kg"), F.lit(0)))
    return (r.groupBy(F.col("received_date").alias("date"), "item_id", "uom")
            .agg(F.sum(pieces).cast("decimal(38,6)").alias("qty"),
                 _kg_sum(kg, exact_kg).alias("kg")))


# Ledger tagging rules: account, branch and subaccount conditions with their labels.
# (cost_type1, cost_type2): sludge disposal, depreciation, R&D, other overhead,
# water and power, steam.
LEDGER_OTHER_SUBACCOUNTS = ["04", "06", "08", "11", "13", "16", "17", "18", "19", "22"]
LEDGER_RD_SUBACCOUNTS = ["280489", "280490", "280491", "280492", "280493", "280494"]


def ledger_rules() -> list[Rule]:
    acc, br, sub = F.col("account"), F.col("branch"), F.col("subaccount")
    return [
        Rule((acc == "4201") & (br == "P1") & (sub == "20"), ("环保", "财报污泥处置")),
        Rule((acc == "4201") & (sub == "05"), ("折旧", "折旧明细")),
        Rule((acc == "5141") & (br == "11000") & sub.isin(LEDGER_RD_SUBACCOUNTS), ("研发", "研发明细")),
        Rule((acc == "4201") & sub.isin(LEDGER_OTHER_SUBACCOUNTS) & (br != "PW"), ("其他", None)),
        Rule((acc == "4201") & (sub == "03"), ("水电蒸汽", "水电")),
        Rule((acc == "4201") & (sub == "07"), ("水电蒸汽", "蒸汽")),
    ]


def ledger_costs(ledger: DataFrame, lo=None, hi=None) -> DataFrame:
    """Overhead ledger lines, one row per cost-type rule they match."""
    g = ledger.where(in_closed_range("post_date", lo, hi)).select(
        "entry_id", F.col("post_date").alias("date"),
        *[trimmed(c).alias(c) for c in ["branch", "doc_type", "account", "subaccount"]],
        "amount", trimmed("memo").alias("memo"))
    return tag_by_rules(g, ledger_rules(), ["cost_type1", "cost_type2"])


# Routing step descriptions counted in a second-plant route signature.
DRAWING_STEP = "线材伸线"
ANNEALING_STEP = "线材退火"
SPECIAL_STEP = "倒立式SX1-03"
LARGE_SIZE_FROM = 450


def route_signature(routing: DataFrame) -> DataFrame:
    """Per second-plant item: '<n>抽<m>退' from its drawing and annealing steps.

    A single drawing without annealing is suffixed 大 or 小 by the item's size
    (characters 5-8 of its code) against 450.
    """
    r = (routing.where((trimmed("branch") == "PW") & (trimmed("route_type") == "M"))
         .select(trimmed("item_code").alias("item_code"), trimmed("description").alias("d"))
         .where(~F.col("d").eqNullSafe(SPECIAL_STEP)))
    counts = (r.groupBy("item_code")
              .agg(F.count(F.when(F.col("d") == DRAWING_STEP, 1)).alias("n"),
                   F.count(F.when(F.col("d") == ANNEALING_STEP, 1)).alias("m"))
              .where(F.col("n") + F.col("m") > 0))
    base = F.concat(F.col("n").cast("string"), F.lit("抽"), F.col("m").cast("string"), F.lit("退"))
    size = F.expr("try_cast(substring(item_code, 5, 4) AS INT)")
    suffix = F.when(size >= LARGE_SIZE_FROM, F.lit("大")).otherwise(F.lit("小"))
    sig = F.when((F.col("n") == 1) & (F.col("m") == 0), F.concat(base, suffix)).otherwise(base)
    return counts.select("item_code", sig.alias("signature"))


def receipt_item_repair(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Receipt lines booked on item id 0, resolved to an item through their code.

    When several items share one trimmed code, the smallest item id is taken.
    """
    codes = (items.groupBy(trimmed("item_code").alias("code"))
             .agg(F.min("item_id").alias("resolved_id")))
    r = receipts.where(F.col("item_id") == 0).select(
        "receipt_id", "item_code", trimmed("item_code").alias("code"))
    return r.join(codes, "code", "left").select(
        "receipt_id", "item_code", F.col("resolved_id").alias("item_id"))


def duplicate_move_lines(moves: DataFrame) -> DataFrame:
    """Move ids occurring more than once, and whether all their copies are equal."""
    row = F.struct(*[F.col(c) for c in moves.columns])
    return (moves.groupBy("move_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("move_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


OUTSOURCING_ORDER_TYPE = "OO"
OUTSOURCING_COLUMNS = ["received_date", "item_service_key", "item_id", "service_code", "op_seq",
                       "uom", "qty", "unit_cost", "unit_kg", "kg", "amount", "per_ton", "per_piece"]


def outsourcing_detail(receipts: DataFrame, work_orders: DataFrame, services: DataFrame,
                       items: DataFrame, lo=None, hi=None) -> DataFrame:
    """Outsourced processing received per day, item, service and step.

    A receipt's reference names (first 8 characters) a main-plant work order,
    whose item is the product processed; ``services`` maps (product code,
    step) to the service bought.  Rows without a step or a unit weight drop.
    KG: kg = q, per ton 1000 p, per piece p w.  PC: kg = q w, per ton
    1000 p / w, per piece p.  MP (thousands): q * 1000 and p / 1000, then as
    PC.  amount = q p.  Other units are dropped.  Both the filter and the
    range use the received date.

    ``work_orders``: (work_order string, item_id); ``services``:
    (item_code, op_seq, service_code).
    """
    r = (receipts.where(F.col("received_date").isNotNull() & in_closed_range("received_date", lo, hi)
                        & (trimmed("doc_type") == "OV") & (trimmed("branch") == "P1")
                        & (trimmed("order_type") == OUTSOURCING_ORDER_TYPE)
                        & (trimmed("match_type") == "1") & (F.col("qty") > 0))
         .select("received_date", F.substring(trimmed("reference"), 1, 8).alias("work_order"),
                 trimmed("item_code").alias("service_code"), trimmed("uom").alias("uom"),
                 "qty", "unit_cost")
         .where(F.col("uom").isin("KG", "PC", "MP")))
    products = (work_orders.select(trimmed("work_order").alias("work_order"), "item_id")
                .join(items.select("item_id", trimmed("item_code").alias("item_code"), "unit_kg"),
                      "item_id", "inner"))
    steps = services.select(trimmed("item_code").alias("item_code"), "op_seq",
                            trimmed("service_code").alias("service_code"))
    r = (r.join(products, "work_order", "inner")
         .join(steps, ["item_code", "service_code"], "inner")
         .where(F.col("op_seq").isNotNull() & F.col("unit_kg").isNotNull()))
    g = (r.groupBy("received_date", "item_id", "service_code", "uom", "op_seq", "unit_cost", "unit_kg")
         .agg(F.sum("qty").alias("q")))
    mp = F.col("uom") == "MP"
    q = F.when(mp, F.col("q") * 1000).otherwise(F.col("q")).cast("decimal(38,6)")
    p = F.when(mp, F.col("unit_cost").cast("double") / 1000).otherwise(F.col("unit_cost").cast("double"))
    w = F.col("unit_kg").cast("double")
    kg_unit = F.col("uom") == "KG"
    return (g.withColumns({"qty": q, "p": p})
            .select("received_date",
                    F.concat(F.col("item_id").cast("string"), F.col("service_code")).alias("item_service_key"),
                    "item_id", "service_code", "op_seq", "uom", "qty",
                    F.col("p").alias("unit_cost"), w.alias("unit_kg"),
                    F.when(kg_unit, F.col("qty").cast("double"))
                    .otherwise(F.col("qty").cast("double") * w).alias("kg"),
                    (F.col("qty").cast("double") * F.col("p")).alias("amount"),
                    F.when(kg_unit, F.col("p") * 1000).otherwise(F.try_divide(F.col("p") * 1000, w))
                    .alias("per_ton"),
                    F.when(kg_unit, F.col("p") * w).otherwise(F.col("p")).alias("per_piece")))


def outsourcing_latest(detail: DataFrame) -> DataFrame:
    """The latest received row per (item, service) over all history."""
    return first_per_key(detail, ["item_id", "service_code"],
                         [F.desc("received_date"), "op_seq", "uom", "unit_cost"])


def routing_mismatch(daily: DataFrame, routing: DataFrame, work_centers: DataFrame,
                     lo=None, hi=None, limit: float = 80.0,
                     exempt: tuple = ("QC-100001",)) -> DataFrame:
    """Per raw team, the percentage of output weight whose routed team differs or is missing.

    The routed team is the team of the work centre on the item's main-plant
    type-M routing step.  At ``limit`` percent or more a team is unreliable
    (except the exempt ones) and its output is rated as a whole elsewhere.
    """
    routed = (routing.where((trimmed("branch") == "P1") & (trimmed("route_type") == "M"))
              .select("item_id", "op_seq", trimmed("work_center").alias("work_center"))
              .join(work_centers.select(trimmed("work_center").alias("work_center"),
                                        trimmed("team").alias("routed_team")), "work_center", "left")
              .select("item_id", "op_seq", "routed_team").distinct())
    d = (daily.where(in_closed_range("date", lo, hi) & (F.col("raw_team") != ""))
         .join(routed, ["item_id", "op_seq"], "left"))
    miss = ~F.col("raw_team").eqNullSafe(F.col("routed_team"))
    out = (d.groupBy("raw_team")
           .agg(F.sum(F.when(miss, F.col("out_kg")).otherwise(F.lit(0.0))).alias("mismatch_kg"),
                F.sum("out_kg").alias("total_kg")))
    pct = F.try_divide(F.col("mismatch_kg") * 100.0, F.col("total_kg"))
    return out.select("raw_team", "mismatch_kg", "total_kg", pct.alias("percent"),
                      ((pct >= limit) & ~F.col("raw_team").isin(list(exempt))).alias("unreliable"))


SPECIAL_RATE_FROM = "2020-01-01"
MONTH_LABEL_PATTERN = "M月yyyy"


def coating_cost(bom: DataFrame, routing: DataFrame, special_rate: DataFrame,
                 process_costs: DataFrame) -> DataFrame:
    """Coating cost per ton for each coated component of a main-plant product.

    ``bom`` rows of type O link a P1 parent to a component made in M1 or PW.
    A component whose second-plant route has the special step costs the
    latest special rate (entered 2020 or later).  Other components cost the
    latest monthly cost (``process_costs``: month label like 3月2021,
    signature, cost per ton) of their route signature; without one they drop.
    """
    b = (bom.where((trimmed("bom_type") == "O") & (trimmed("branch") == "P1")
                   & trimmed("component_branch").isin("M1", "PW"))
         .select(trimmed("parent_code").alias("parent_code"),
                 trimmed("component_code").alias("component_code"), "component_id", "parent_id"))
    special_items = (routing.where((trimmed("branch") == "PW") & (trimmed("route_type") == "M")
                                   & (trimmed("description") == SPECIAL_STEP))
                     .select(trimmed("item_code").alias("component_code")).distinct())
    rate = (special_rate.where(F.col("date") >= F.lit(SPECIAL_RATE_FROM))
            .orderBy(F.desc("date")).limit(1).select(F.col("cost_per_ton").cast("double").alias("rate")))
    special = attach_total(b.join(special_items, "component_code", "left_semi"), rate, "cost_per_ton") \
        .withColumn("description", F.lit(SPECIAL_STEP))
    latest = first_per_key(
        process_costs.select(F.to_date(trimmed("month_label"), MONTH_LABEL_PATTERN).alias("month"),
                             trimmed("signature").alias("signature"),
                             F.col("cost_per_ton").cast("double").alias("cost_per_ton")),
        ["signature"], [F.desc("month"), F.desc("cost_per_ton")])
    signed = (b.join(special_items, "component_code", "left_anti")
              .join(route_signature(routing).withColumnRenamed("item_code", "component_code"),
                    "component_code", "inner")
              .join(latest.select("signature", "cost_per_ton"), "signature", "inner")
              .withColumnRenamed("signature", "description"))
    cols = ["parent_code", "component_code", "component_id", "parent_id", "description", "cost_per_ton"]
    return special.select(*cols).unionByName(signed.select(*cols))


# ---------------------------------------------------------------- table-level jobs

def work_report_daily_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return work_report_daily(t.work_reports, t.machines, t.item_master, lo, hi)


def production_receipts_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return production_receipts(t.stock_moves, t.item_master, lo, hi)


def packaging_receipts_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return packaging_receipts(t.stock_moves, t.item_master, lo, hi)


def warehouse_outbound_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return warehouse_outbound(t.stock_moves, t.item_master, lo, hi)


def purchased_goods_job(spark: SparkSession, data_dir: str, lo=None, hi=None,
                        supplier: int = DEFAULT_PURCHASE_SUPPLIER) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchased_goods(t.po_receipts, t.item_master, supplier, lo, hi)


def ledger_costs_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    return ledger_costs(Tables(spark, data_dir).gl_entries, lo, hi)


def route_signature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_signature(Tables(spark, data_dir).routings)


def receipt_item_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return receipt_item_repair(t.po_receipts, t.item_master)


def duplicate_move_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_move_lines(Tables(spark, data_dir).stock_moves)


# ------------------------------------------------------- DuckDB statements of the same

WORK_REPORT_DAILY_SQL = """
WITH r AS (
  SELECT w.report_date, w.item_id, w.op_seq, w.qty, trim(w.process) AS process,
         trim(w.machine) AS machine, trim(m.raw_team) AS raw_team, trim(m.model) AS model
  FROM work_reports w LEFT JOIN machines m ON trim(m.machine) = trim(w.machine)
  WHERE trim(w.branch) = 'P1' AND trim(w.status) = 'A2' AND w.process IS NOT NULL
    AND trim(w.process) <> 'C' AND w.machine IS NOT NULL
    AND trim(w.machine) NOT IN ('TN-01', 'TS-01')),
t AS (
  SELECT *, CASE WHEN raw_team = 'B05' THEN 'B03' ELSE raw_team END AS t0 FROM r),
u AS (
  SELECT *, (t0 IS NULL AND process = 'B') AS scrap,
         CASE WHEN t0 IS NOT NULL THEN t0
              WHEN process = 'B' THEN 'XP0'
              WHEN machine IN ('PS-11', 'PS-21', 'PS-32') THEN 'P01'
              WHEN machine = 'SX-04' THEN 'QC-100001' END AS team
  FROM t)
SELECT u.report_date AS date, u.item_id, u.op_seq, u.process, u.team,
       coalesce(u.raw_team, '') AS raw_team, coalesce(u.model, '') AS model,
       CAST(sum(CASE WHEN scrap THEN 0 ELSE u.qty END) AS DECIMAL(38,6)) AS out_qty,
       CAST(sum(CASE WHEN scrap THEN u.qty ELSE u.qty * coalesce(i.unit_kg, 0) END) AS DOUBLE)
         AS out_kg
FROM u JOIN item_master i ON i.item_id = u.item_id
WHERE u.team IS NOT NULL
GROUP BY ALL
"""


def _receipts_sql(branches: str, docs: str) -> str:
    return f"""
SELECT m.move_date AS date, m.item_id, CAST(sum(m.qty1) AS DECIMAL(38,6)) AS qty,
       coalesce(CAST(sum(m.qty1 * i.unit_kg) AS DOUBLE), 0.0) AS kg
FROM stock_moves m LEFT JOIN item_master i ON i.item_id = m.item_id
WHERE trim(m.branch) IN ({branches}) AND trim(m.doc_type) IN ({docs})
GROUP BY ALL
"""


PRODUCTION_RECEIPTS_SQL = _receipts_sql("'P1'", "'IC', 'I3'")
PACKAGING_RECEIPTS_SQL = _receipts_sql("'PP', 'PT'", "'IC', 'I4'")

WAREHOUSE_OUTBOUND_SQL = """
SELECT m.move_date AS date, m.item_id, CAST(sum(-m.qty1) AS DECIMAL(38,6)) AS qty,
       CAST(sum(-m.qty1 * i.unit_kg) AS DOUBLE) AS kg
FROM stock_moves m JOIN item_master i ON i.item_id = m.item_id
WHERE i.unit_kg IS NOT NULL AND trim(m.branch) IN ('P1', 'PT', 'PP')
  AND trim(m.order_type) IN ('S6','SO','S2','ST','S1','EB','ED','SR','SJ','EJ','EF','EY','EH',
                             'S3','SZ','SY')
GROUP BY ALL
"""

PURCHASED_GOODS_SQL = """
WITH r AS (
  SELECT p.received_date, p.item_id, trim(p.uom) AS uom, p.qty, i.unit_kg
  FROM po_receipts p LEFT JOIN item_master i ON i.item_id = p.item_id
  WHERE p.supplier_id = 8000007 AND trim(p.order_type) IN ('OP', 'OG') AND trim(p.doc_type) = 'OV'
    AND trim(p.branch) IN ('P1', 'GZ', 'SZ') AND p.received_date IS NOT NULL
    AND trim(p.uom) IN ('MP', 'PC', 'KG'))
SELECT received_date AS date, item_id, uom,
       CAST(sum(CASE WHEN uom = 'MP' THEN CAST(qty AS DECIMAL(24,6)) * 1000 ELSE qty END)
         AS DECIMAL(38,6)) AS qty,
       CAST(sum(CASE WHEN uom = 'KG' THEN qty
                     WHEN uom = 'MP' THEN CAST(qty AS DECIMAL(24,6)) * 1000 * coalesce(unit_kg, 0)
                     ELSE qty * coalesce(unit_kg, 0) END) AS DOUBLE) AS kg
FROM r GROUP BY ALL
"""

LEDGER_COSTS_SQL = """
WITH g AS (
  SELECT entry_id, post_date AS date, trim(branch) AS branch, trim(doc_type) AS doc_type,
         trim(account) AS account, trim(subaccount) AS subaccount, amount, trim(memo) AS memo
  FROM gl_entries),
tagged AS (
  SELECT *, CASE
    WHEN account = '4201' AND branch = 'P1' AND subaccount = '20' THEN ['环保', '财报污泥处置']
    WHEN account = '4201' AND subaccount = '05' THEN ['折旧', '折旧明细']
    WHEN account = '5141' AND branch = '11000'
         AND subaccount IN ('280489','280490','280491','280492','280493','280494')
      THEN ['研发', '研发明细']
    WHEN account = '4201' AND subaccount IN ('04','06','08','11','13','16','17','18','19','22')
         AND branch <> 'PW' THEN ['其他', NULL]
    WHEN account = '4201' AND subaccount = '03' THEN ['水电蒸汽', '水电']
    WHEN account = '4201' AND subaccount = '07' THEN ['水电蒸汽', '蒸汽'] END AS tag
  FROM g)
SELECT entry_id, date, branch, doc_type, account, subaccount, amount, memo,
       tag[1] AS cost_type1, tag[2] AS cost_type2
FROM tagged WHERE tag IS NOT NULL
"""

ROUTE_SIGNATURE_SQL = """
WITH c AS (
  SELECT trim(item_code) AS item_code,
         count(*) FILTER (WHERE trim(description) = '线材伸线') AS n,
         count(*) FILTER (WHERE trim(description) = '线材退火') AS m
  FROM routings
  WHERE trim(branch) = 'PW' AND trim(route_type) = 'M'
    AND trim(description) IS DISTINCT FROM '倒立式SX1-03'
  GROUP BY 1)
SELECT item_code,
       CASE WHEN n = 1 AND m = 0
            THEN '1抽0退' || CASE WHEN TRY_CAST(substr(item_code, 5, 4) AS INTEGER) >= 450
                                 THEN '大' ELSE '小' END
            ELSE n || '抽' || m || '退' END AS signature
FROM c WHERE n + m > 0
"""

RECEIPT_ITEM_REPAIR_SQL = """
WITH codes AS (SELECT trim(item_code) AS code, min(item_id) AS id FROM item_master GROUP BY 1)
SELECT p.receipt_id, p.item_code, c.id AS item_id
FROM po_receipts p LEFT JOIN codes c ON c.code = trim(p.item_code)
WHERE p.item_id = 0
"""

DUPLICATE_MOVE_LINES_SQL = """
SELECT move_id, count(*) AS copies,
       count(DISTINCT (move_id, move_date, item_id, item_code, branch, doc_type, order_type, lot,
                       raw_team, qty1, qty2)) = 1 AS identical
FROM stock_moves GROUP BY move_id HAVING count(*) > 1
"""
