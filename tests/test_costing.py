import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, odd_dir, sf_dir
from threadmill.plans import costing as C
from threadmill.sources.tables import SCHEMAS

JOBS = [
    (C.material_issues_job, C.MATERIAL_ISSUES_SQL),
    (C.priced_issues_job, C.PRICED_ISSUES_SQL),
    (C.tooling_cost_job, C.TOOLING_COST_SQL),
    (C.chemical_cost_job, C.CHEMICAL_COST_SQL),
    (C.material_receipts_job, C.MATERIAL_RECEIPTS_SQL),
    (C.indirect_material_cost_job, C.INDIRECT_MATERIAL_COST_SQL),
    (C.packaging_material_cost_job, C.PACKAGING_MATERIAL_COST_SQL),
    (C.material_actuals_job, C.MATERIAL_ACTUALS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = odd_dir() if where == "odd" else sf_dir(where)
    assert assert_matches_sql(job(spark, d), sql, d) > 0


def _receipt(rid, day, item, lot, cost):
    return (rid, day, day, "00001", 1, "OM", 1, "OV", "1", "  W1", 9, item, "X", lot, "PC", None,
            Decimal("1"), None if cost is None else Decimal(str(cost)))


def _issue(item, lot, qty=1):
    return (dt.date(2024, 4, 1), item, lot, "AM", "B01", "B01", "IG", "N", "S2",
            Decimal(qty), Decimal(qty))


ISSUE_SCHEMA = ("date date, material_id long, lot string, category string, raw_team string, "
                "team string, doc_type string, process string, order_type string, "
                "qty1 decimal(38,6), qty2 decimal(38,6)")


def test_price_tiers(spark):
    j, f, m = dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 1)
    receipts = spark.createDataFrame([
        _receipt(1, j, 1, "A", 10), _receipt(2, f, 1, "A", 12),
        _receipt(3, m, 1, "B", 9), _receipt(4, m, 1, "C", 8),
        _receipt(5, m, 2, "B", 9), _receipt(6, m, 2, "C", 8),
        _receipt(7, m, 3, "Q", 0),                      # only a zero price
    ], SCHEMAS["po_receipts"])
    items = spark.createDataFrame(
        [(i, "X", "d", "AM", "S1", None, "SM", None, None, None) for i in (1, 2, 3)],
        SCHEMAS["item_master"])
    branch = spark.createDataFrame(
        [(1, "  W1", "N1", Decimal("5"), None, None), (2, "  W1", "N1", Decimal("0"), None, None)],
        SCHEMAS["item_branch"])
    issues = spark.createDataFrame(
        [_issue(1, "A"), _issue(1, "Z9"), _issue(2, "Z9"), _issue(3, "Q")], ISSUE_SCHEMA)
    got = sorted((r.material_id, r.lot, float(r.unit_cost), r.price_tier)
                 for r in C.priced_issues(issues, receipts, items, branch).collect())
    assert got == [(1, "A", 10.0, "lot"), (1, "Z9", 5.0, "standard"), (2, "Z9", 8.0, "latest")]


def _receipt_row(team, category, sub, oil="", qty=2, cost=3):
    return (dt.date(2024, 4, 1), 7, "", oil, sub, category, team, Decimal(cost), Decimal(qty))


RECEIPT_SCHEMA = ("date date, material_id long, lot string, oil_process string, subcategory string, "
                  "category string, team string, unit_cost decimal(18,4), qty decimal(38,6)")


def test_each_receipt_is_costed_under_one_tag(spark):
    rows = [_receipt_row("L01", "DM", "LLO", oil="N"),   # oil, also of an environmental team
            _receipt_row("K01", "DM", "X"),              # warehouse
            _receipt_row("B01", "DM", "X"),              # general
            _receipt_row("L04", "DM", "X"),              # excluded team
            _receipt_row("Z01", "DM", "X"),              # packaging only
            _receipt_row("Z01", "DM", "LLO"),            # oil, also of the packaging team
            _receipt_row("B01", "PM", "X")]              # packaging
    r = spark.createDataFrame(rows, RECEIPT_SCHEMA)
    ind = sorted((x.team, x.cost_type1, x.cost_type2, x.oil_process, float(x.amount))
                 for x in C.indirect_material_cost(r).collect())
    assert ind == [("B01", "D类物料", "", "", 6.0), ("K01", "D类物料", "仓储物料", "", 6.0),
                   ("L01", "油", "", "N", 6.0), ("Z01", "油", "", "", 6.0)]
    pack = sorted((x.team, x.category) for x in C.packaging_material_cost(r).collect())
    assert pack == [("B01", "PM"), ("Z01", "DM")]


def test_tooling_and_chemicals(spark):
    priced = spark.createDataFrame([
        (dt.date(2024, 4, 1), 1, "L1", "AM", "B01", "B01", "IG", "N", "S2", Decimal(2), Decimal(5),
         "X", Decimal(3), "lot"),
        (dt.date(2024, 4, 1), 2, "L1", "CM", "B01", "B01", "IG", "N", "S2", Decimal(2), Decimal(5),
         "X", Decimal(3), "lot"),
        (dt.date(2024, 4, 1), 3, "L1", "DM", "L02", "L02", "IG", "N", "S2", Decimal(2), Decimal(5),
         "W12", Decimal(3), "lot"),
        (dt.date(2024, 4, 1), 3, "L1", "DM", "", "", "IG", "N", "S2", Decimal(2), Decimal(5),
         "W12", Decimal(3), "lot"),
    ], ISSUE_SCHEMA + ", subcategory string, unit_cost decimal(18,4), price_tier string")
    tool = sorted((r.material_id, float(r.qty), float(r.amount)) for r in C.tooling_cost(priced).collect())
    assert tool == [(1, 2.0, 6.0), (2, 5.0, 15.0)]
    chem = sorted((r.team, r.cost_type2, float(r.amount)) for r in C.chemical_cost(priced).collect())
    assert chem == [("", "", 15.0), ("L02", "化学品_环保", 15.0)]


def test_actual_cost_amount_is_qty_times_price(spark):
    priced = C.priced_issues_job(spark, sf_dir("sf0.01"))
    tools = C.tooling_cost(priced)
    assert tools.count() > 0
    bad = tools.where(F.abs(F.col("amount") - F.col("qty") * F.col("unit_cost")) > 1e-4).count()
    assert bad == 0



def test_lot_receipt_subcategory_variant_matches_sql(spark):
    from conftest import duck
    d = sf_dir("sf0.01")
    from threadmill.sources.tables import Tables
    df = C.priced_issues_from(Tables(spark, d), subcategory_via="lot_receipt")
    assert assert_matches_sql(df, C.PRICED_ISSUES_BY_LOT_SQL, d) > 0
    by_material = duck(d).execute(
        "SELECT count(*) FROM (" + C.PRICED_ISSUES_SQL + ") WHERE subcategory = 'W12'").fetchone()[0]
    by_lot = df.where("subcategory = 'W12'").count()
    assert by_lot <= by_material
