import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from threadmill.plans import depreciation as D


def _register(spark, rows):
    return spark.createDataFrame(rows, "asset_id long, team string, start date, end date, years double, "
                                       "cost double, salvage double")


def test_register_end_date(spark):
    # start 2020-01-01, life 18 months: 547 days, ending 2021-07-01
    assets = spark.createDataFrame([(1, dt.date(2020, 1, 1), "A01", "4201", "05")],
                                   "asset_id long, start date, team string, account string, subaccount string")
    balances = spark.createDataFrame(
        [(1, 2019, "1601", 18, 500.0, 0.0), (1, 2020, "1601", 18, 900.0, 10.0), (1, 2020, "1601", 18, 100.0, 0.0)],
        "asset_id long, fiscal_year int, account string, life_months int, cost double, salvage double")
    r = D.asset_register(assets, balances).first()
    assert (r.end, r.years, r.cost) == (dt.date(2021, 7, 1), 1.5, 900.0)


def test_month_charges_scaled_to_the_ledger(spark):
    # March 2020, ledger 500; base 3,650 over 1 year from 21 March, and 9,000 over 10 years
    reg = _register(spark, [(1, "A01", dt.date(2020, 3, 21), dt.date(2021, 3, 21), 1.0, 3650.0, 0.0),
                            (2, "B02", dt.date(2015, 1, 1), dt.date(2025, 1, 1), 10.0, 9000.0, 0.0)])
    tb = spark.createDataFrame([("A01", "P1"), ("B02", "PW")], "team string, branch string")
    ledger = spark.createDataFrame([(dt.date(2020, 3, 10), "折旧", 500.0)],
                                   "date date, cost_type1 string, amount double")
    got = {r.team: (round(r.amount, 6), r.cost_type2)
           for r in D.monthly_depreciation(reg, tb, ledger).collect()}
    # ten days at 10 a day against a twelfth of 900
    assert got == {"A01": (285.714286, "一期"), "B02": (214.285714, "二期")}


def test_accrual_flag(spark):
    df = spark.createDataFrame([("暂估 x",), ("预估费用",), ("运费",), (None,)], "memo string")
    got = [r.f for r in df.select(D.accrual_flag(F.col("memo")).alias("f")).collect()]
    assert got == ["暂估", "预估", "", ""]


def test_rates_fold_teams_and_rate_the_rest_on_receipts(spark):
    annual = spark.createDataFrame([("C03", 100.0), ("C04", 50.0), ("K01", 30.0), ("Z9", 20.0), ("D02", 7.0)],
                                   "team string, amount double")
    mismatch = spark.createDataFrame([], "raw_team string, unreliable boolean")
    daily = spark.createDataFrame([("C03", 10, 1.0)], "raw_team string, out_qty long, out_kg double")
    qk = "qty decimal(38,6), kg double"
    pack = spark.createDataFrame([(Decimal(3), 3.0)], qk)
    out = spark.createDataFrame([], qk)
    prod = spark.createDataFrame([(Decimal(40), 4.0)], qk)
    got = {(r.alloc_type1, r.alloc_type2, r.team): round(r.amount, 6)
           for r in D.depreciation_rates(annual, mismatch, daily, pack, out, prod).collect()}
    assert got == {("折旧分摊", "有组别折旧", "C03"): 150.0, ("折旧分摊", "包装折旧", "K01"): 30.0,
                   ("整体折旧", None, None): 27.0}


def test_whole_year_charge_option(spark):
    reg = _register(spark, [(1, "A01", dt.date(2020, 3, 21), dt.date(2021, 3, 21), 1.0, 3650.0, 0.0),
                            (2, "B02", dt.date(2015, 1, 1), dt.date(2025, 1, 1), 10.0, 9000.0, 0.0)])
    tb = spark.createDataFrame([("A01", "P1"), ("B02", "PW")], "team string, branch string")
    ledger = spark.createDataFrame([(dt.date(2020, 3, 10), "折旧", 500.0)],
                                   "date date, cost_type1 string, amount double")
    got = {r.team: round(r.amount, 6)
           for r in D.monthly_depreciation(reg, tb, ledger, monthly_full_charge=False).collect()}
    assert got == {"A01": 50.0, "B02": 450.0}



def test_ledger_accrual_summary_matches_sql(spark):
    from conftest import assert_matches_sql, odd_dir, sf_dir
    for d in (sf_dir("sf0.01"), odd_dir()):
        assert assert_matches_sql(D.ledger_accrual_summary_job(spark, d), D.LEDGER_ACCRUAL_SUMMARY_SQL, d) > 0


def test_accruals_are_split_from_postings(spark):
    # made-up ledger lines: one accrual memo, one ordinary memo, one without memo
    lc = spark.createDataFrame([(dt.date(2024, 3, 5), "其他", None, 100.0, "暂估运费"),
                                (dt.date(2024, 3, 9), "其他", None, 300.0, "运费"),
                                (dt.date(2024, 3, 9), "其他", None, 100.0, None)],
                               "date date, cost_type1 string, cost_type2 string, amount double, memo string")
    r = D.ledger_accrual_summary(lc).first()
    assert (float(r.accrued), float(r.booked), r.accrual_lines, r.accrual_share) == (100.0, 400.0, 1, 0.2)
