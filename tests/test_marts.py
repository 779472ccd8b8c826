import datetime as dt
from decimal import Decimal

import pytest

from conftest import assert_matches_sql, odd_dir, sf_dir
from threadmill.plans import marts as M
from threadmill.sources.tables import SCHEMAS

JOBS = [
    (M.work_report_daily_job, M.WORK_REPORT_DAILY_SQL),
    (M.production_receipts_job, M.PRODUCTION_RECEIPTS_SQL),
    (M.packaging_receipts_job, M.PACKAGING_RECEIPTS_SQL),
    (M.warehouse_outbound_job, M.WAREHOUSE_OUTBOUND_SQL),
    (M.purchased_goods_job, M.PURCHASED_GOODS_SQL),
    (M.ledger_costs_job, M.LEDGER_COSTS_SQL),
    (M.route_signature_job, M.ROUTE_SIGNATURE_SQL),
    (M.receipt_item_repair_job, M.RECEIPT_ITEM_REPAIR_SQL),
    (M.duplicate_move_lines_job, M.DUPLICATE_MOVE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = odd_dir() if where == "odd" else sf_dir(where)
    assert assert_matches_sql(job(spark, d), sql, d) > 0


def _report(rid, machine, process, qty, item=1, status="A2", branch="  P1"):
    return (rid, None, dt.date(2024, 1, 2), "080000", branch, status, "F1", item, 1000, process,
            "WC", machine, Decimal(qty), None, None, None)


def test_team_corrections(spark):
    reports = spark.createDataFrame([
        _report(1, "PS-11", "B", "40"),      # unassigned press with process B: scrap team
        _report(2, "ZZ-99", "N", "10"),      # unknown machine, ordinary process: dropped
        _report(3, "PS-21 ", "N", "5"),      # unassigned press: team P01
        _report(4, "SX-04", "N", "7"),       # inspection machine
        _report(5, "HT-01", "N", "3"),       # team B05 is read as B03
        _report(6, "TN-01", "N", "3"),       # excluded machine
        _report(7, "HT-01", "C", "3"),       # excluded process
        _report(8, "HT-01", "N", "3", item=2),  # item without master row
    ], SCHEMAS["work_reports"])
    machines = spark.createDataFrame(
        [("PS-11", None, "RL"), ("PS-21", None, None), ("SX-04", None, "Q"), ("HT-01 ", "B05", "H")],
        SCHEMAS["machines"])
    items = spark.createDataFrame(
        [(1, "ABCD0001XY", "d", "FG", None, None, None, None, None, Decimal("0.5"))],
        SCHEMAS["item_master"])
    rows = {r.team: r for r in M.work_report_daily(reports, machines, items).collect()}
    assert set(rows) == {"XP0", "P01", "QC-100001", "B03"}
    assert (rows["XP0"].out_qty, rows["XP0"].out_kg) == (Decimal("0"), 40.0)
    assert (rows["P01"].out_qty, rows["P01"].out_kg, rows["P01"].model) == (Decimal("5"), 2.5, "")
    assert rows["B03"].raw_team == "B05"


def test_route_signature_cases(spark):
    rows = [(1, "ABCD0450XY", "  PW", "M", 10, "W", "线材伸线"),
            (2, "ABCD0449XY", "  PW", "M", 10, "W", "线材伸线"),
            (3, "ABCD0100XY", "  PW", "M", 10, "W", "线材伸线"),
            (3, "ABCD0100XY", "  PW", "M", 20, "W", "线材伸线"),
            (3, "ABCD0100XY", "  PW", "M", 30, "W", "线材退火"),
            (4, "ABCD0100ZZ", "  PW", "M", 10, "W", "倒立式SX1-03"),
            (5, "ABCD0100QQ", "  P1", "M", 10, "W", "线材伸线")]
    df = spark.createDataFrame(rows, SCHEMAS["routings"])
    got = {r.item_code: r.signature for r in M.route_signature(df).collect()}
    assert got == {"ABCD0450XY": "1抽0退大", "ABCD0449XY": "1抽0退小", "ABCD0100XY": "2抽1退"}


def test_ledger_rules_are_disjoint_and_null_subaccount_matches_none(spark):
    rows = [(1, dt.date(2024, 1, 1), "  P1", "JE", "4201", "20", Decimal("1"), " a"),
            (2, dt.date(2024, 1, 1), "  PW", "JE", "4201", "04", Decimal("1"), None),
            (3, dt.date(2024, 1, 1), "  P1", "JE", "4201", None, Decimal("1"), None),
            (4, dt.date(2024, 1, 1), "11000", "JE", "5141", "280494", Decimal("1"), None),
            (5, dt.date(2024, 1, 1), "  P1", "JE", "4201", "04", Decimal("1"), None)]
    df = spark.createDataFrame(rows, SCHEMAS["gl_entries"])
    got = sorted((r.entry_id, r.cost_type1, r.cost_type2, r.memo) for r in M.ledger_costs(df).collect())
    assert got == [(1, "环保", "财报污泥处置", "a"), (4, "研发", "研发明细", None), (5, "其他", None, None)]


def test_duplicate_moves_with_nulls_compare_equal(spark):
    base = (1, dt.date(2024, 1, 1), 5, "X", "P1", "IC", "S", None, None, Decimal("1"), None)
    other = (2, dt.date(2024, 1, 1), 5, "X", "P1", "IC", "S", None, None, Decimal("1"), None)
    changed = (2, dt.date(2024, 1, 1), 5, "X", "P1", "IC", "S", "L", None, Decimal("1"), None)
    df = spark.createDataFrame([base, base, other, changed, (3,) + base[1:]], SCHEMAS["stock_moves"])
    got = sorted((r.move_id, r.copies, r.identical) for r in M.duplicate_move_lines(df).collect())
    assert got == [(1, 2, True), (2, 2, False)]


def _oo(rid, uom, qty, cost):
    return (rid, dt.date(2024, 3, 1), dt.date(2024, 3, 5), "00001", rid, "OO", 1, "OV", "1", "  P1",
            9, 55, "SVC1", None, uom, "12345678-01", Decimal(str(qty)), Decimal(str(cost)))


def test_outsourcing_units_convert_to_the_same_rates(spark):
    # unit weight 0.02: 100 KG at 3, 5 MP at 60 and 5,000 PC at 0.06 are the same purchase
    receipts = spark.createDataFrame([_oo(1, "KG", 100, 3), _oo(2, "MP", 5, 60), _oo(3, "PC", 5000, 0.06),
                                      _oo(4, "EA", 1, 1)], SCHEMAS["po_receipts"])
    items = spark.createDataFrame([(7, "ABCD0001XY", "d", "FG", None, None, None, None, None,
                                    Decimal("0.02"))], SCHEMAS["item_master"])
    wo = spark.createDataFrame([("12345678", 7)], "work_order string, item_id long")
    services = spark.createDataFrame([("ABCD0001XY", 3000, "SVC1")],
                                     "item_code string, op_seq int, service_code string")
    rows = M.outsourcing_detail(receipts, wo, services, items).collect()
    assert sorted(r.uom for r in rows) == ["KG", "MP", "PC"]
    for r in rows:
        assert (round(r.kg, 9), round(r.amount, 9), round(r.per_ton, 9), round(r.per_piece, 9)) == (
            100.0, 300.0, 3000.0, 0.06), r
    latest = M.outsourcing_latest(M.outsourcing_detail(receipts, wo, services, items)).collect()
    assert len(latest) == 1 and latest[0].item_service_key == "7SVC1"


def test_routing_mismatch_threshold_is_80_percent(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 1, 1000, "A1", 80.0), (dt.date(2024, 1, 2), 2, 1000, "A1", 20.0),
         (dt.date(2024, 1, 2), 1, 1000, "B1", 79.0), (dt.date(2024, 1, 2), 2, 1000, "B1", 21.0)],
        "date date, item_id long, op_seq int, raw_team string, out_kg double")
    routing = spark.createDataFrame(
        [(1, "X", "  P1", "M", 1000, "WC1", None), (2, "Y", "  P1", "M", 1000, "WC2", None)],
        SCHEMAS["routings"])
    centres = spark.createDataFrame([("WC1", "Z9"), ("WC2", "A1")], "work_center string, team string")
    got = {r.raw_team: (round(r.percent, 6), r.unreliable)
           for r in M.routing_mismatch(daily, routing, centres).collect()}
    assert got["A1"] == (80.0, True)
    centres2 = spark.createDataFrame([("WC1", "Z9"), ("WC2", "B1")], "work_center string, team string")
    got2 = {r.raw_team: (round(r.percent, 6), r.unreliable)
            for r in M.routing_mismatch(daily, routing, centres2).collect()}
    assert got2["B1"] == (79.0, False)


def test_coating_cost_special_step_and_latest_signature_cost(spark):
    routing = spark.createDataFrame([
        (1, "ABCD0450XY", "  PW", "M", 10, "W", "倒立式SX1-03"),
        (2, "ABCD0100XY", "  PW", "M", 10, "W", "线材伸线"),
        (3, "ABCD0200XY", "  PW", "M", 10, "W", "线材退火")], SCHEMAS["routings"])
    bom = spark.createDataFrame([("P", "ABCD0450XY", 1, 9, "O", "P1", "PW"),
                                 ("P", "ABCD0100XY", 2, 9, "O", "P1", "M1"),
                                 ("P", "ABCD0200XY", 3, 9, "O", "P1", "PW")],
                                "parent_code string, component_code string, component_id long, "
                                "parent_id long, bom_type string, branch string, component_branch string")
    rates = spark.createDataFrame([(dt.date(2019, 1, 1), 1.0), (dt.date(2021, 3, 1), 95.0)],
                                  "date date, cost_per_ton double")
    costs = spark.createDataFrame([("3月2021", "1抽0退小", 10.0), ("12月2021", "1抽0退小", 12.0)],
                                  "month_label string, signature string, cost_per_ton double")
    got = sorted((r.component_code, r.description, r.cost_per_ton)
                 for r in M.coating_cost(bom, routing, rates, costs).collect())
    assert got == [("ABCD0100XY", "1抽0退小", 12.0), ("ABCD0450XY", "倒立式SX1-03", 95.0)]
