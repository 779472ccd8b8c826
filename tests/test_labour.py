import datetime as dt
from decimal import Decimal

import pytest

from conftest import assert_matches_sql, odd_dir, sf_dir
from threadmill.plans import labour as L

JOBS = [
    (L.payroll_actuals_job, L.PAYROLL_ACTUALS_SQL),
    (L.standard_hours_job, L.STANDARD_HOURS_SQL),
    (L.labor_by_hours_job, L.LABOR_BY_HOURS_SQL),
    (L.labor_by_team_job, L.LABOR_BY_TEAM_SQL),
    (L.labor_pools_job, L.LABOR_POOLS_SQL),
]

PAYROLL = ("date date, pay_team string, wage double, pension double, medical double, "
           "unemployment double, injury double, housing double, bonus double, headcount double, "
           "regular_hours double, weekday_overtime double, weekend_overtime double, holiday_overtime double")
ORG = "pay_team string, team_name string, section string, department string"


def _pay(day, team, wage, bonus=0.0):
    return (day, team, wage, 0.0, 0.0, 0.0, 0.0, 0.0, bonus, 1.0, 100.0, 1.0, 0.0, 0.0)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = odd_dir() if where == "odd" else sf_dir(where)
    assert assert_matches_sql(job(spark, d), sql, d) > 0


def test_production_pay_is_allocated_exactly_once(spark):
    d = sf_dir()
    pay = L.payroll_actuals_job(spark, d).where("year(date) = 2024 and (cost_type2 <> '' or pay_team <> 'F02')")
    paid = pay.selectExpr("sum(total_pay)").first()[0]
    by_hours = L.labor_by_hours_job(spark, d).selectExpr("allocated_amount as amount")
    allocated = sum(df.selectExpr("sum(amount)").first()[0] for df in
                    (by_hours, L.labor_by_team_job(spark, d), L.labor_pools_job(spark, d)))
    assert allocated == pytest.approx(paid)


def test_payroll_tags_overlap_and_null_part_nulls_the_total(spark):
    pay = spark.createDataFrame([_pay(dt.date(2024, 1, 25), "T01", 100.0),
                                 _pay(dt.date(2024, 1, 25), "W01", 50.0, None),
                                 _pay(dt.date(2024, 1, 25), "F02", 30.0)], PAYROLL)
    org = spark.createDataFrame([("T01", "T01", "生产课", "生产一部"), ("W01", "一期仓管组", "仓储课", "物流部"),
                                 ("F02", "废料组", "生产课", "生产一部")], ORG)
    got = sorted((r.pay_team, r.cost_type2, r.total_pay) for r in L.payroll_actuals(pay, org).collect())
    assert got == [("F02", "", 30.0), ("F02", "废料薪资", 30.0), ("T01", "", 100.0), ("W01", "仓储薪资", None)]


def test_split_team_pay_follows_its_hours(spark):
    # T01 alone: pay 1,000, 30 standard hours in N and 10 in S; the item needs 2 hours per 1,000
    daily = spark.createDataFrame(
        [(dt.date(2024, 2, 1), 7, "M", "N", "T01", Decimal(15000), 1.0),
         (dt.date(2024, 2, 1), 7, "M", "S", "T01", Decimal(5000), 1.0)],
        "date date, item_id long, model string, process string, team string, out_qty decimal(38,6), "
        "out_kg double")
    std = spark.createDataFrame([(7, "M", "N", 2.0), (7, "M", "S", 2.0)],
                                "item_id long, model string, process string, hours_per_thousand double")
    hours = L.standard_hours(daily, std)
    pay = spark.createDataFrame([_pay(dt.date(2024, 3, 25), "T01", 1000.0)], PAYROLL)
    org = spark.createDataFrame([("T01", "T01", "生产课", "生产一部")], ORG)
    actuals = L.payroll_actuals(pay, org)
    got = {r.process: (round(r.amount, 6), round(r.hourly_rate, 6), round(r.per_piece, 6))
           for r in L.labor_by_hours(actuals, hours, std, daily, 2024).collect()}
    assert got == {"N": (750.0, 25.0, 0.05), "S": (250.0, 25.0, 0.05)}


def test_team_without_standard_hours_is_rated_on_its_output(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 2, 1), 7, "M", "B", "E02", Decimal(1000), 50.0)],
        "date date, item_id long, model string, process string, team string, out_qty decimal(38,6), "
        "out_kg double")
    std = spark.createDataFrame([], "item_id long, model string, process string, hours_per_thousand double")
    hours = L.standard_hours(daily, std)
    pay = spark.createDataFrame([_pay(dt.date(2024, 3, 25), "YT1", 200.0)], PAYROLL)
    org = spark.createDataFrame([("YT1", "YT1", "生产课", "生产一部")], ORG)
    bought = spark.createDataFrame([], "qty decimal(38,6), kg double")
    r = L.labor_by_team(L.payroll_actuals(pay, org), hours, bought, 2024).collect()
    assert [(x.pay_team, x.per_piece, x.per_ton) for x in r] == [("YT1", 0.2, 4000.0)]
