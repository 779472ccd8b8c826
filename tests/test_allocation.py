import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, odd_dir, sf_dir
from threadmill.operators.allocation import allocate_fixed, with_unit_rates
from threadmill.plans import allocation as A

JOBS = [
    (A.team_output_drivers_job, A.TEAM_OUTPUT_DRIVERS_SQL),
    (A.sludge_rates_job, A.SLUDGE_RATES_SQL),
    (A.other_overhead_rates_job, A.OTHER_OVERHEAD_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = odd_dir() if where == "odd" else sf_dir(where)
    assert assert_matches_sql(job(spark, d), sql, d) > 0


def test_sludge_parts_reconcile_to_the_pool(spark):
    d = sf_dir("sf0.01")
    rates = A.sludge_rates_job(spark, d).groupBy("alloc_type2").agg(F.sum("amount").alias("a"))
    parts = {r.alloc_type2: r.a for r in rates.collect()}
    ledger = A.marts.ledger_costs_job(spark, d).where(
        (F.col("cost_type2") == A.SLUDGE_COST_TYPE) & (F.year("date") == 2024))
    pool = float(ledger.agg(F.sum("amount")).first()[0])
    assert abs(parts[A.SLUDGE_FIXED_PART] + parts[A.SLUDGE_FORMING_PART] - pool) < 1e-6 * pool


def test_fixed_split_of_1000(spark):
    # pool 1,000 with the sludge percentages; 66% goes by fixed share
    pool = spark.createDataFrame([(1000.0,)], "amount double")
    got = {r.team: round(r.amount, 6)
           for r in allocate_fixed(pool, A.SLUDGE_FIXED_SHARES, 0.66).collect()}
    assert got == {"P01": 165.0, "P03": 6.6, "P04": 138.6, "R01": 224.4, "G01": 66.0, "XP0": 59.4}


def test_undefined_rates_are_zero(spark):
    df = spark.createDataFrame([(200.0, Decimal("1000"), 50.0), (5.0, Decimal("0"), None)],
                               "amount double, out_qty decimal(38,6), out_kg double")
    got = [(r.per_piece, r.per_ton) for r in with_unit_rates(df).collect()]
    assert got == [(0.2, 4000.0), (0.0, 0.0)]


def test_purchases_count_once_as_team_p04(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 1, 1000, "N", "A01", Decimal("10"), Decimal("5")),
         (dt.date(2023, 3, 1), 1, 1000, "N", "A01", Decimal("4"), Decimal("2"))],
        "date date, item_id long, op_seq int, process string, team string, "
        "out_qty decimal(38,6), out_kg decimal(38,13)")
    bought = spark.createDataFrame([(dt.date(2024, 5, 1), 7, "PC", Decimal("3"), Decimal("1"))],
                                   "date date, item_id long, uom string, qty decimal(38,6), "
                                   "kg decimal(38,13)")
    got = sorted((r.driver, r.team, float(r.out_qty)) for r in
                 A.team_output_drivers(A.driver_base(daily, bought, 2024), 2024).collect())
    assert got == [("forming", "A01", 10.0), ("team_2y", "A01", 14.0), ("team_2y", "P04", 3.0),
                   ("team_y", "A01", 10.0), ("team_y", "P04", 3.0)]
