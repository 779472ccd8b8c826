"""Material issues, consumable receipts and their actual cost.

* ``material_issues``: daily warehouse (W1) issues of dies, tools and
  consumables with their process, classification and team.
* ``material_receipts``: daily consumable purchase receipts with repaired item
  ids, classification and the team of the purchase-order line.
* ``priced_issues``: issues priced by the first usable of (1) the earliest
  receipt of the same material and lot, (2) the W1 standard cost, (3) the
  material's latest receipt (lowest price on that date); each tier picks its
  row first and is then skipped if that price is zero or missing.  Unpriced
  issues are dropped.
* ``tooling_cost``, ``chemical_cost``: costed issues; ``indirect_material_cost``,
  ``packaging_material_cost``: costed receipts; ``material_actuals`` unites
  them with three label levels.

Each cost table is one tagging pass (a row is copied once per label it
earns, ``threadmill.operators.rules.tag_by_rules``) and one aggregate, with
the key parts a label does not group by blanked to ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.dates import in_closed_range
from threadmill.functions.text import trimmed
from threadmill.operators.ordered import first_per_key
from threadmill.operators.rules import Rule, tag_by_rules
from threadmill.sources.tables import Tables

WAREHOUSE_BRANCH = "W1"
ISSUE_DOC_TYPES = ["IG", "IL", "IM", "IY", "IC"]
EXCLUDED_LOT_ORDER_TYPES = ["A1", "IK"]
SCRAP_LOT_SUFFIX = "Z"
CONSUMABLE_STOCK_CLASSES = ["SM", "PM"]
EXCLUDED_SUBCATEGORY = "FM"
RECEIPT_ORDER_TYPES = ["OM", "ON", "OW"]
CHEMICALS = "W12"
OIL = "LLO"
MOULD_SUBCATEGORY = "MMJ"
INDIRECT_CATEGORY = "DM"
PACKAGING_CATEGORIES = ["PM", "PL"]
TOOLING_CATEGORIES = ["AM", "BM"]          # costed on the primary quantity
TOOLING_SECONDARY_CATEGORY = "CM"          # costed on the secondary quantity
WAREHOUSE_TEAM = "K01"
PACKAGING_TEAM = "Z01"
EXCLUDED_TEAM = "L04"
ENV_TEAMS = ["L01", "L02"]
CHEMICAL_ENV_TEAM = "L02"
GENERAL_EXCLUDED_TEAMS = ["LLO", "K01", "Z01", "L01", "L02"]

ISSUE_COLUMNS = ["date", "material_id", "lot", "category", "raw_team", "team", "doc_type", "process",
                 "order_type", "qty1", "qty2"]
PRICED_COLUMNS = ISSUE_COLUMNS + ["subcategory", "unit_cost", "price_tier"]
ACTUALS_KEYS = ["date", "material_id", "lot", "oil_process", "process", "raw_team", "team",
                "category", "subcategory", "unit_cost"]
ACTUALS_COLUMNS = ACTUALS_KEYS + ["qty", "amount", "cost_type1", "cost_type2", "cost_type3"]


def consumables(items: DataFrame) -> DataFrame:
    """Classification of consumable items (stock class SM or PM, subcategory not FM)."""
    return (items.where(trimmed("stock_class").isin(CONSUMABLE_STOCK_CLASSES)
                        & (trimmed("subcategory") != EXCLUDED_SUBCATEGORY))
            .select(F.col("item_id").alias("material_id"),
                    trimmed("category").alias("category"),
                    trimmed("subcategory").alias("subcategory"),
                    trimmed("oil_process").alias("oil_process")))


def _blank(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def material_issues(moves: DataFrame, items: DataFrame, item_branch: DataFrame,
                    lo=None, hi=None) -> DataFrame:
    """Daily W1 issues summed by (date, material, lot, category, raw team, team,
    document type, process, lot order type); quantities issued are positive.

    The process is the letter of the material's W1 process key; a lot's order
    type is the order type of its stock move.
    """
    m = (moves.where(in_closed_range("move_date", lo, hi))
         .where((trimmed("branch") == WAREHOUSE_BRANCH) & trimmed("doc_type").isin(ISSUE_DOC_TYPES))
         .select(F.col("move_date").alias("date"), F.col("item_id").alias("material_id"),
                 trimmed("lot").alias("lot"), trimmed("raw_team").alias("raw_team"),
                 trimmed("doc_type").alias("doc_type"), trimmed("order_type").alias("order_type"),
                 (-F.col("qty1")).alias("qty1"), (-F.col("qty2")).alias("qty2"))
         .withColumn("team", F.when(F.col("raw_team") == "B05", F.lit("B03"))
                     .otherwise(F.col("raw_team")))
         .where(~F.coalesce(F.col("lot").endswith(SCRAP_LOT_SUFFIX), F.lit(False)))
         .where(~F.coalesce(F.col("order_type").isin(EXCLUDED_LOT_ORDER_TYPES), F.lit(False))))
    process = (item_branch.where(trimmed("branch") == WAREHOUSE_BRANCH)
               .select(F.col("item_id").alias("material_id"),
                       F.substring(trimmed("process_key"), 1, 1).alias("process")))
    m = (m.join(process, "material_id", "left")
         .join(consumables(items).select("material_id", "category"), "material_id", "left"))
    keys = ["date", "material_id", "lot", "category", "raw_team", "team", "doc_type", "process",
            "order_type"]
    return (m.groupBy(*[F.col(k) if k in ("date", "material_id") else _blank(k).alias(k)
                        for k in keys])
            .agg(F.coalesce(F.sum("qty1"), F.lit(0)).cast("decimal(38,6)").alias("qty1"),
                 F.coalesce(F.sum("qty2"), F.lit(0)).cast("decimal(38,6)").alias("qty2")))


def repaired_item_id(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Receipts with ``material_id``: the item id, or, where it is 0, the id of the
    item with the same trimmed code (smallest id if several); null if none."""
    codes = (items.groupBy(trimmed("item_code").alias("_code"))
             .agg(F.min("item_id").alias("_by_code")))
    r = receipts.withColumn("_code", trimmed("item_code"))
    return (r.join(codes, "_code", "left")
            .withColumn("material_id", F.when(F.col("item_id") == 0, F.col("_by_code"))
                        .otherwise(F.col("item_id")))
            .drop("_code", "_by_code"))


def consumable_receipts(receipts: DataFrame) -> DataFrame:
    """W1 consumable receipts (OV of orders OM, ON, OW, match type 1, quantity > 0)."""
    return receipts.where((trimmed("doc_type") == "OV") & (trimmed("branch") == WAREHOUSE_BRANCH)
                          & trimmed("order_type").isin(RECEIPT_ORDER_TYPES)
                          & (trimmed("match_type") == "1") & (F.col("qty") > 0))


def material_receipts(receipts: DataFrame, items: DataFrame, po_lines: DataFrame | None = None,
                      lo=None, hi=None) -> DataFrame:
    """Daily consumable receipts summed by (order date, material, lot, oil process,
    subcategory, category, team, unit cost).

    ``po_lines`` (company, order_no, order_type, line_no, team) gives the team
    of each purchase-order line; without it the team is ''.
    """
    r = repaired_item_id(consumable_receipts(receipts).where(in_closed_range("order_date", lo, hi)),
                         items).where(F.col("material_id").isNotNull())
    r = r.select(F.col("order_date").alias("date"), "material_id", trimmed("lot").alias("lot"),
                 trimmed("company").alias("company"), "order_no",
                 trimmed("order_type").alias("order_type"), "line_no", "qty", "unit_cost")
    r = r.join(consumables(items), "material_id", "left")
    line_key = ["company", "order_no", "order_type", "line_no"]
    if po_lines is not None:
        teams = po_lines.select(*[trimmed(c).alias(c) if c in ("company", "order_type") else F.col(c)
                                  for c in line_key], trimmed("team").alias("team")).distinct()
        r = r.join(teams, line_key, "left")
    else:
        r = r.withColumn("team", F.lit(None).cast("string"))
    keys = ["date", "material_id", "lot", "oil_process", "subcategory", "category", "team"]
    return (r.groupBy(*[F.col(k) if k in ("date", "material_id") else _blank(k).alias(k)
                        for k in keys],
                      F.coalesce(F.col("unit_cost"), F.lit(0)).cast("decimal(18,4)").alias("unit_cost"))
            .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(38,6)").alias("qty")))


def priced_issues(issues: DataFrame, receipts: DataFrame, items: DataFrame,
                  item_branch: DataFrame, subcategory_via: str = "material") -> DataFrame:
    """Issues with ``unit_cost`` and ``price_tier`` (lot, standard, latest); unpriced dropped.

    Receipts are the consumable receipts over all history, less scrap lots;
    their item id is used as booked (no repair), as the price lookups are by id.
    The subcategory comes from the material (``subcategory_via="material"``,
    as the daily actual cost does) or only through a matched lot receipt
    (``"lot_receipt"``, as the annual allocation does: an issue without a lot
    match then never counts as a chemical).
    """
    rc = (consumable_receipts(receipts)
          .select("receipt_id", "order_date", F.col("item_id").alias("material_id"),
                  F.coalesce(trimmed("lot"), F.lit("")).alias("lot"), "unit_cost")
          .where(~F.col("lot").endswith(SCRAP_LOT_SUFFIX)))
    by_lot = (first_per_key(rc, ["material_id", "lot"], ["order_date", "receipt_id"])
              .select("material_id", "lot", F.col("unit_cost").alias("lot_price"),
                      F.lit(True).alias("_lot_match")))
    latest = (first_per_key(rc, ["material_id"], [F.desc("order_date"),
                                                  F.asc_nulls_first("unit_cost"), "receipt_id"])
              .select("material_id", F.col("unit_cost").alias("latest_price")))
    standard = (item_branch.where(trimmed("branch") == WAREHOUSE_BRANCH)
                .select(F.col("item_id").alias("material_id"), F.col("std_cost").alias("std_price")))
    sub = consumables(items).select("material_id", "subcategory")
    p = (issues.join(by_lot, ["material_id", "lot"], "left")
         .join(standard, "material_id", "left")
         .join(latest, "material_id", "left")
         .join(sub, "material_id", "left"))

    def usable(c):
        return F.col(c).isNotNull() & (F.col(c) != 0)

    tier = (F.when(usable("lot_price"), F.lit("lot"))
            .when(usable("std_price"), F.lit("standard"))
            .when(usable("latest_price"), F.lit("latest")))
    price = (F.when(usable("lot_price"), F.col("lot_price"))
             .when(usable("std_price"), F.col("std_price"))
             .when(usable("latest_price"), F.col("latest_price")))
    sub_col = _blank("subcategory")
    if subcategory_via == "lot_receipt":
        sub_col = F.when(F.col("_lot_match").isNotNull(), sub_col).otherwise(F.lit(""))
    elif subcategory_via != "material":
        raise ValueError("subcategory_via must be 'material' or 'lot_receipt'")
    return (p.withColumn("price_tier", tier)
            .withColumn("unit_cost", price.cast("decimal(18,4)"))
            .withColumn("subcategory", sub_col)
            .where(F.col("price_tier").isNotNull())
            .select(*PRICED_COLUMNS))


def _tagged_cost(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Tag rows, then aggregate by the actuals key with per-tag blanking.

    Each rule's labels are (cost_type1, cost_type2, cost_type3, measure, keep)
    where measure names the quantity column and keep lists the optional keys
    (lot, oil_process, process, raw_team) that label groups by.
    """
    tagged = tag_by_rules(rows, rules, ["cost_type1", "cost_type2", "cost_type3", "measure", "keep"])
    keep = F.split(F.col("keep"), ",")
    optional = {c: F.when(F.array_contains(keep, c), _blank(c)).otherwise(F.lit(""))
                for c in ["lot", "oil_process", "process", "raw_team"]}
    qty = F.when(F.col("measure") == "qty2", F.col("qty2")).otherwise(F.col("qty1"))
    staged = tagged.withColumns(optional).withColumn("_q", qty)
    out = (staged.groupBy(*ACTUALS_KEYS, "cost_type1", "cost_type2", "cost_type3")
           .agg(F.sum("_q").cast("decimal(38,6)").alias("qty"),
                F.sum(F.col("_q") * F.col("unit_cost")).cast("decimal(38,6)").alias("amount")))
    return out.select(*ACTUALS_COLUMNS).na.fill("", ["cost_type1", "cost_type2", "cost_type3"])


def _issue_rows(priced: DataFrame) -> DataFrame:
    return priced.select(
        "date", "material_id", "lot", F.lit("").alias("oil_process"), "process", "raw_team",
        "team", _blank("category").alias("category"), "subcategory", "unit_cost", "qty1", "qty2")


def tooling_rules() -> list[Rule]:
    cat, sub = F.col("category"), F.col("subcategory")
    return [
        Rule((sub != CHEMICALS) & cat.isin(TOOLING_CATEGORIES),
             ("ABC物料", None, None, "qty1", "lot,process,raw_team")),
        Rule((sub != CHEMICALS) & (cat == TOOLING_SECONDARY_CATEGORY),
             ("ABC物料", None, None, "qty2", "lot,process,raw_team")),
    ]


def chemical_rules() -> list[Rule]:
    sub, team = F.col("subcategory"), F.col("team")
    return [
        Rule((sub == CHEMICALS) & (team != CHEMICAL_ENV_TEAM),
             ("化学品", None, None, "qty2", "raw_team")),
        Rule((sub == CHEMICALS) & (team == CHEMICAL_ENV_TEAM),
             ("化学品", "化学品_环保", None, "qty2", "")),
    ]


TOOLING_LABEL, CHEMICAL_LABEL = "ABC物料", "化学品"


def tooling_cost(priced: DataFrame) -> DataFrame:
    """Tools and dies (categories AM, BM on primary quantity; CM on secondary)."""
    return _tagged_cost(_issue_rows(priced), tooling_rules())


def chemical_cost(priced: DataFrame) -> DataFrame:
    """Chemicals (subcategory W12) on the secondary quantity; team L02 is environmental."""
    return _tagged_cost(_issue_rows(priced), chemical_rules())


def issue_costs(priced: DataFrame) -> DataFrame:
    """Tooling and chemical cost in one tagging pass and one aggregate."""
    return _tagged_cost(_issue_rows(priced), tooling_rules() + chemical_rules())


def _receipt_rows(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        "date", "material_id", F.lit("").alias("lot"), "oil_process", F.lit("").alias("process"),
        F.lit("").alias("raw_team"), "team", "category", "subcategory", "unit_cost",
        F.col("qty").alias("qty1"), F.col("qty").alias("qty2"))


def _class_d():
    return ((F.col("category") == INDIRECT_CATEGORY) & (F.col("subcategory") != MOULD_SUBCATEGORY)
            & (F.col("team") != EXCLUDED_TEAM))


def indirect_material_cost(receipts: DataFrame) -> DataFrame:
    """Class D consumables costed on receipt: oil, warehouse, environmental, general."""
    d, sub, team = _class_d(), F.col("subcategory"), F.col("team")
    rules = [
        Rule(d & (sub == OIL) & (team != WAREHOUSE_TEAM), ("油", None, None, "qty1", "oil_process")),
        Rule(d & (sub == OIL) & (team == WAREHOUSE_TEAM),
             ("油", None, "仓储物料", "qty1", "oil_process")),
        Rule(d & (team == WAREHOUSE_TEAM) & (sub != OIL), ("D类物料", "仓储物料", None, "qty1", "")),
        Rule(d & ~team.isin(GENERAL_EXCLUDED_TEAMS) & (sub != OIL), ("D类物料", None, None, "qty1", "")),
        Rule(d & team.isin(ENV_TEAMS) & (sub != OIL), ("D类物料", "环保", None, "qty1", "")),
    ]
    return _tagged_cost(_receipt_rows(receipts), rules)


def is_packaging():
    """Packaging (categories PM, PL outside team L04) plus class D of team Z01, whose oil counts as oil."""
    return ((F.col("category").isin(PACKAGING_CATEGORIES) & (F.col("team") != EXCLUDED_TEAM))
            | (_class_d() & (F.col("team") == PACKAGING_TEAM) & (F.col("subcategory") != OIL)))


def packaging_material_cost(receipts: DataFrame) -> DataFrame:
    """Packaging material and the indirect consumables of the packaging team."""
    rules = [Rule(is_packaging(), ("包装材料", None, None, "qty1", ""))]
    return _tagged_cost(_receipt_rows(receipts), rules)


def material_actuals(priced: DataFrame, receipts: DataFrame) -> DataFrame:
    """Tooling, chemical, indirect and packaging actual cost in one daily table."""
    return (issue_costs(priced)
            .unionByName(indirect_material_cost(receipts))
            .unionByName(packaging_material_cost(receipts)))


# ---------------------------------------------------------------- table-level jobs

def issues_job(t: Tables, lo=None, hi=None) -> DataFrame:
    return material_issues(t.stock_moves, t.item_master, t.item_branch, lo, hi)


def priced_issues_from(t: Tables, lo=None, hi=None, subcategory_via: str = "material") -> DataFrame:
    return priced_issues(issues_job(t, lo, hi), t.po_receipts, t.item_master, t.item_branch,
                         subcategory_via)


def material_issues_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    return issues_job(Tables(spark, data_dir), lo, hi)


def priced_issues_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    return priced_issues_from(Tables(spark, data_dir), lo, hi)


def tooling_cost_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    return tooling_cost(priced_issues_job(spark, data_dir, lo, hi))


def chemical_cost_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    return chemical_cost(priced_issues_job(spark, data_dir, lo, hi))


def receipts_job(t: Tables, lo=None, hi=None) -> DataFrame:
    return material_receipts(t.po_receipts, t.item_master, t.po_lines, lo, hi)


def material_receipts_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    return receipts_job(Tables(spark, data_dir), lo, hi)


def indirect_material_cost_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    return indirect_material_cost(material_receipts_job(spark, data_dir, lo, hi))


def packaging_material_cost_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    return packaging_material_cost(material_receipts_job(spark, data_dir, lo, hi))


def material_actuals_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return material_actuals(priced_issues_from(t, lo, hi), receipts_job(t, lo, hi))


# ------------------------------------------------------- DuckDB statements of the same

MATERIAL_ISSUES_SQL = """
WITH m AS (
  SELECT move_date AS date, item_id AS material_id, trim(lot) AS lot, trim(raw_team) AS raw_team,
         trim(doc_type) AS doc_type, trim(order_type) AS order_type, -qty1 AS qty1, -qty2 AS qty2,
         CASE WHEN trim(raw_team) = 'B05' THEN 'B03' ELSE trim(raw_team) END AS team
  FROM stock_moves
  WHERE trim(branch) = 'W1' AND trim(doc_type) IN ('IG', 'IL', 'IM', 'IY', 'IC')
    AND NOT coalesce(trim(lot) LIKE '%Z', false)
    AND NOT coalesce(trim(order_type) IN ('A1', 'IK'), false)),
p AS (SELECT item_id AS material_id, substr(trim(process_key), 1, 1) AS process
      FROM item_branch WHERE trim(branch) = 'W1'),
c AS (SELECT item_id AS material_id, trim(category) AS category FROM item_master
      WHERE trim(stock_class) IN ('SM', 'PM') AND trim(subcategory) <> 'FM')
SELECT date, material_id, coalesce(lot, '') AS lot, coalesce(category, '') AS category,
       coalesce(raw_team, '') AS raw_team, coalesce(team, '') AS team,
       coalesce(doc_type, '') AS doc_type, coalesce(process, '') AS process,
       coalesce(order_type, '') AS order_type,
       CAST(coalesce(sum(qty1), 0) AS DECIMAL(38,6)) AS qty1,
       CAST(coalesce(sum(qty2), 0) AS DECIMAL(38,6)) AS qty2
FROM m LEFT JOIN p USING (material_id) LEFT JOIN c USING (material_id)
GROUP BY ALL
"""

PRICED_ISSUES_SQL = "WITH issues AS (" + MATERIAL_ISSUES_SQL + """),
rc AS (
  SELECT receipt_id, order_date, item_id AS material_id, coalesce(trim(lot), '') AS lot, unit_cost
  FROM po_receipts
  WHERE trim(doc_type) = 'OV' AND trim(branch) = 'W1' AND trim(order_type) IN ('OM', 'ON', 'OW')
    AND trim(match_type) = '1' AND qty > 0 AND NOT coalesce(trim(lot), '') LIKE '%Z'),
by_lot AS (
  SELECT material_id, lot, unit_cost AS lot_price, true AS lot_match FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id, lot ORDER BY order_date, receipt_id) AS rn
    FROM rc) WHERE rn = 1),
latest AS (
  SELECT material_id, unit_cost AS latest_price FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id
                                 ORDER BY order_date DESC, unit_cost ASC NULLS FIRST, receipt_id) AS rn
    FROM rc) WHERE rn = 1),
std AS (SELECT item_id AS material_id, std_cost AS std_price FROM item_branch WHERE trim(branch) = 'W1'),
sub AS (SELECT item_id AS material_id, trim(subcategory) AS subcategory FROM item_master
        WHERE trim(stock_class) IN ('SM', 'PM') AND trim(subcategory) <> 'FM'),
p AS (
  SELECT i.*, b.lot_price, s.std_price, l.latest_price,
         {subcategory} AS subcategory
  FROM issues i LEFT JOIN by_lot b USING (material_id, lot) LEFT JOIN std s USING (material_id)
       LEFT JOIN latest l USING (material_id) LEFT JOIN sub USING (material_id))
SELECT date, material_id, lot, category, raw_team, team, doc_type, process, order_type, qty1, qty2,
       subcategory,
       CAST(CASE WHEN coalesce(lot_price, 0) <> 0 THEN lot_price
                 WHEN coalesce(std_price, 0) <> 0 THEN std_price
                 ELSE latest_price END AS DECIMAL(18,4)) AS unit_cost,
       CASE WHEN coalesce(lot_price, 0) <> 0 THEN 'lot'
            WHEN coalesce(std_price, 0) <> 0 THEN 'standard' ELSE 'latest' END AS price_tier
FROM p
WHERE coalesce(lot_price, 0) <> 0 OR coalesce(std_price, 0) <> 0 OR coalesce(latest_price, 0) <> 0
"""
# Subcategory through the matched lot receipt only (the annual allocation's variant).
PRICED_ISSUES_BY_LOT_SQL = PRICED_ISSUES_SQL.replace(
    "{subcategory}", "CASE WHEN b.lot_match THEN coalesce(sub.subcategory, '') ELSE '' END")
PRICED_ISSUES_SQL = PRICED_ISSUES_SQL.replace("{subcategory}", "coalesce(sub.subcategory, '')")

_COSTED_ISSUES_SQL = "WITH priced AS (" + PRICED_ISSUES_SQL + """),
tagged AS (
  SELECT date, material_id, lot, process, raw_team, team, category, subcategory, unit_cost,
         CASE WHEN category = 'CM' THEN qty2 ELSE qty1 END AS q, 'ABC物料' AS t1, '' AS t2,
         'lot,process,raw_team' AS keep
  FROM priced WHERE subcategory <> 'W12' AND category IN ('AM', 'BM', 'CM') AND {tooling}
  UNION ALL
  SELECT date, material_id, lot, process, raw_team, team, category, subcategory, unit_cost, qty2,
         '化学品', CASE WHEN team = 'L02' THEN '化学品_环保' ELSE '' END,
         CASE WHEN team = 'L02' THEN '' ELSE 'raw_team' END
  FROM priced WHERE subcategory = 'W12' AND {chemical})
SELECT date, material_id,
       CASE WHEN contains(keep, 'lot') THEN lot ELSE '' END AS lot, '' AS oil_process,
       CASE WHEN contains(keep, 'process') THEN process ELSE '' END AS process,
       CASE WHEN contains(keep, 'raw_team') THEN raw_team ELSE '' END AS raw_team,
       team, category, subcategory, unit_cost,
       CAST(sum(q) AS DECIMAL(38,6)) AS qty,
       CAST(sum(CAST(q AS DOUBLE) * CAST(unit_cost AS DOUBLE)) AS DECIMAL(38,6)) AS amount,
       t1 AS cost_type1, t2 AS cost_type2, '' AS cost_type3
FROM tagged GROUP BY ALL
"""

TOOLING_COST_SQL = _COSTED_ISSUES_SQL.format(tooling="true", chemical="false")
CHEMICAL_COST_SQL = _COSTED_ISSUES_SQL.format(tooling="false", chemical="true")
# The same over issues priced with the subcategory of the matched lot receipt.
TOOLING_COST_BY_LOT_SQL = TOOLING_COST_SQL.replace(PRICED_ISSUES_SQL, PRICED_ISSUES_BY_LOT_SQL)
CHEMICAL_COST_BY_LOT_SQL = CHEMICAL_COST_SQL.replace(PRICED_ISSUES_SQL, PRICED_ISSUES_BY_LOT_SQL)

MATERIAL_RECEIPTS_SQL = """
WITH codes AS (SELECT trim(item_code) AS code, min(item_id) AS id FROM item_master GROUP BY 1),
r AS (
  SELECT p.order_date AS date,
         CASE WHEN p.item_id = 0 THEN c.id ELSE p.item_id END AS material_id,
         trim(p.lot) AS lot, trim(p.company) AS company, p.order_no, trim(p.order_type) AS order_type,
         p.line_no, p.qty, p.unit_cost
  FROM po_receipts p LEFT JOIN codes c ON c.code = trim(p.item_code)
  WHERE trim(p.doc_type) = 'OV' AND trim(p.branch) = 'W1' AND trim(p.order_type) IN ('OM', 'ON', 'OW')
    AND trim(p.match_type) = '1' AND p.qty > 0),
cons AS (SELECT item_id AS material_id, trim(category) AS category, trim(subcategory) AS subcategory,
                trim(oil_process) AS oil_process
         FROM item_master WHERE trim(stock_class) IN ('SM', 'PM') AND trim(subcategory) <> 'FM'),
lines AS (SELECT DISTINCT trim(company) AS company, order_no, trim(order_type) AS order_type, line_no,
                 trim(team) AS team FROM po_lines)
SELECT r.date, r.material_id, coalesce(r.lot, '') AS lot, coalesce(cons.oil_process, '') AS oil_process,
       coalesce(cons.subcategory, '') AS subcategory, coalesce(cons.category, '') AS category,
       coalesce(l.team, '') AS team, CAST(coalesce(r.unit_cost, 0) AS DECIMAL(18,4)) AS unit_cost,
       CAST(coalesce(sum(r.qty), 0) AS DECIMAL(38,6)) AS qty
FROM r LEFT JOIN cons USING (material_id)
     LEFT JOIN lines l ON l.company = r.company AND l.order_no = r.order_no
                      AND l.order_type = r.order_type AND l.line_no = r.line_no
WHERE r.material_id IS NOT NULL
GROUP BY ALL
"""

_RECEIPT_COST_SQL = "WITH mr AS (" + MATERIAL_RECEIPTS_SQL + """),
d AS (SELECT *, category = 'DM' AND subcategory <> 'MMJ' AND team <> 'L04' AS class_d FROM mr),
tagged AS (
{parts}),
g AS (
  SELECT date, material_id, '' AS lot, CASE WHEN keep_oil THEN oil_process ELSE '' END AS oil_process,
         '' AS process, '' AS raw_team, team, category, subcategory, unit_cost,
         CAST(sum(qty) AS DECIMAL(38,6)) AS qty,
         CAST(sum(CAST(qty AS DOUBLE) * CAST(unit_cost AS DOUBLE)) AS DECIMAL(38,6)) AS amount,
         t1 AS cost_type1, t2 AS cost_type2, t3 AS cost_type3
  FROM tagged GROUP BY ALL)
SELECT * FROM g
"""


def _part(cond: str, t1: str, t2: str = "", t3: str = "", keep_oil: bool = False) -> str:
    return (f"  SELECT *, '{t1}' AS t1, '{t2}' AS t2, '{t3}' AS t3, {str(keep_oil).lower()} AS keep_oil "
            f"FROM d WHERE {cond}")


INDIRECT_MATERIAL_COST_SQL = _RECEIPT_COST_SQL.format(parts="\n  UNION ALL\n".join([
    _part("class_d AND subcategory = 'LLO' AND team <> 'K01'", "油", keep_oil=True),
    _part("class_d AND subcategory = 'LLO' AND team = 'K01'", "油", t3="仓储物料", keep_oil=True),
    _part("class_d AND team = 'K01' AND subcategory <> 'LLO'", "D类物料", "仓储物料"),
    _part("class_d AND team NOT IN ('LLO', 'K01', 'Z01', 'L01', 'L02') AND subcategory <> 'LLO'", "D类物料"),
    _part("class_d AND team IN ('L01', 'L02') AND subcategory <> 'LLO'", "D类物料", "环保"),
]))

PACKAGING_MATERIAL_COST_SQL = _RECEIPT_COST_SQL.format(parts=_part(
    "(category IN ('PM', 'PL') AND team <> 'L04') OR (class_d AND team = 'Z01' AND subcategory <> 'LLO')", "包装材料"))

MATERIAL_ACTUALS_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + q + ")" for q in
    [TOOLING_COST_SQL, CHEMICAL_COST_SQL, INDIRECT_MATERIAL_COST_SQL,
     PACKAGING_MATERIAL_COST_SQL])
