import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import assert_matches_sql, odd_dir, sf_dir
from threadmill.plans import allocation as A
from threadmill.plans import overhead as O


def _drivers(spark, rows, year=2024):
    """Driver base rows: (date, item_id, op_seq, process, team, out_qty, out_kg)."""
    base = spark.createDataFrame(
        [(d, i, s, p, t, Decimal(q), Decimal(w)) for d, i, s, p, t, q, w in rows],
        "date date, item_id long, op_seq int, process string, team string, "
        "out_qty decimal(38,6), out_kg decimal(38,13)")
    return O.Drivers(base, year)


def test_tool_bill_variants(spark):
    rows = [(1, 10, 1000, "R1"), (2, 10, 1000, "R"), (2, 10, 1000, "R3"),
            (3, 10, 1000, "R1"), (3, 10, 1000, "R3"), (4, 10, 1000, "R1"), (4, 10, 1000, "R2")]
    bom = spark.createDataFrame([(p, c, s, t, "P1", "W1") for p, c, s, t in rows],
                                "parent_id long, component_id long, op_seq int, bom_type string, "
                                "branch string, component_branch string")
    got = sorted((r.item_id, r.bom_type) for r in O.tooling_bom(bom).collect())
    assert got == [(1, "R1"), (2, "R"), (3, "R3")]


def test_tool_with_bill_is_rated_on_its_products(spark):
    # cost 200 for 4 tools; the products made 1,000 pieces and 50 kg with it
    d = _drivers(spark, [(dt.date(2024, 5, 1), 7, 1000, "N", "A01", "1000", "50")])
    d.tool_bom = spark.createDataFrame([(7, 1000, 99)], "item_id long, op_seq int, material_id long")
    cost = spark.createDataFrame([(99, "A01", "N", Decimal("4"), Decimal("200"))],
                                 "material_id long, team string, process string, qty decimal(38,6), "
                                 "amount decimal(38,6)")
    r = O.tooling_pools(cost, d)["tooling_by_bom"].first()
    assert (r.per_piece, r.tool_life, r.per_ton) == (0.2, 250.0, 4000.0)
    w = O.tooling_pools(cost, d, bom_per_ton_on_weight=False)["tooling_by_bom"].first()
    assert w.per_ton == 200.0


def test_indirect_without_team_goes_60_40_to_n_and_s(spark):
    d = _drivers(spark, [(dt.date(2024, 5, 1), 7, 1000, "N", "A01", "100", "10"),
                         (dt.date(2024, 5, 1), 7, 2000, "S", "A01", "50", "5")])
    receipts = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 5, "", "", "X", "DM", "ZZZ", Decimal("10"), Decimal("100"))],
        "date date, material_id long, lot string, oil_process string, subcategory string, "
        "category string, team string, unit_cost decimal(18,4), qty decimal(38,6)")
    parts = O.indirect_material_rates(receipts, d)
    got = sorted((r.process, r.amount, r.alloc_type2) for r in parts[1].collect())
    assert got == [("N", 600.0, "D类无组别N"), ("S", 400.0, "D类无组别S")]


def test_environmental_split_of_1000(spark):
    d = _drivers(spark, [(dt.date(2024, 5, 1), 7, 1000, "N", "A01", "10", "300"),
                         (dt.date(2024, 5, 1), 8, 1000, "N", "P01", "10", "100")])
    chem = spark.createDataFrame([(5, "L02", Decimal("1000"))],
                                 "material_id long, team string, amount decimal(38,6)")
    receipts = spark.createDataFrame(
        [], "date date, material_id long, lot string, oil_process string, subcategory string, "
            "category string, team string, unit_cost decimal(18,4), qty decimal(38,6)")
    fixed, forming, _, _ = O.environmental_rates(chem, receipts, d)
    assert {r.team: round(r.amount, 6) for r in fixed.collect()} == {
        "P01": 165.0, "P03": 6.6, "P04": 138.6, "R01": 224.4, "G01": 66.0, "XP0": 59.4}
    assert {r.team: round(r.amount, 6) for r in forming.collect()} == {"A01": 255.0, "P01": 85.0}
    zero = {r.team: (r.per_piece, r.per_ton) for r in fixed.collect()}["R01"]
    assert zero == (0.0, 0.0)


def test_year_parts_reconcile_and_table_is_filled(spark):
    inputs = O.YearInputs(spark, sf_dir("sf0.01"), 2024)
    parts = inputs.parts()
    residual = parts["tooling_residual"][0].agg(F.sum("amount")).first()[0]
    pools = O.tooling_pools(inputs.tooling, inputs.drivers)
    assert pools["tooling_residual"].count() > 0 and residual > 0
    table = O.allocation_table(inputs)
    assert table.columns == O.TABLE_COLUMNS
    assert table.where(F.col("per_ton").isNull() | F.col("alloc_type1").isNull()).count() == 0
    assert {r.period for r in table.select("period").distinct().collect()} == {dt.date(2024, 1, 1)}
    sludge = table.where(F.col("alloc_type1") == A.ENV_ALLOCATION).where(
        F.col("alloc_type2").isin(A.SLUDGE_FIXED_PART, A.SLUDGE_FORMING_PART)).agg(
        F.sum("amount")).first()[0]
    ledger = A.marts.ledger_costs_job(spark, sf_dir("sf0.01")).where(
        (F.col("cost_type2") == A.SLUDGE_COST_TYPE) & (F.year("date") == 2024)).agg(
        F.sum("amount")).first()[0]
    assert abs(sludge - float(ledger)) < 1e-6 * float(ledger)



def test_allocation_drivers_match_sql(spark):
    for d in (sf_dir("sf0.01"), odd_dir()):
        assert assert_matches_sql(O.allocation_drivers_job(spark, d), O.ALLOCATION_DRIVERS_SQL, d) > 0



def test_chemical_rates_match_sql(spark):
    d = sf_dir("sf0.01")
    assert assert_matches_sql(O.chemical_rates_job(spark, d), O.CHEMICAL_RATES_SQL, d, tol=1e-6) > 0



def test_tooling_tiers_match_sql(spark):
    d = sf_dir("sf0.01")
    for job, sql in [(O.tooling_by_team_job, O.TOOLING_BY_TEAM_SQL),
                     (O.tooling_by_process_job, O.TOOLING_BY_PROCESS_SQL),
                     (O.tooling_residual_job, O.TOOLING_RESIDUAL_SQL)]:
        assert assert_matches_sql(job(spark, d), sql, d) > 0
