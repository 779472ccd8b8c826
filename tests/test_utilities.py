import datetime as dt
from decimal import Decimal

from threadmill.plans import utilities as U


def test_utility_pool_formula(spark):
    # made-up readings: every power meter reads 10, steam meters 5, the site steam meter 20
    codes = {c for f, c, _ in U.METER_FORMULAS}
    rows = [(dt.date(2024, 3, 1), c, 20.0 if c == "ZQZ1" else (5.0 if c.startswith("ZQ") else 10.0))
            for c in codes]
    rows.append((dt.date(2024, 12, 31), "DL01", 1000.0))     # 31 December is not read
    meters = spark.createDataFrame(rows, "date date, code string, usage double")
    ledger = spark.createDataFrame([(dt.date(2024, 5, 1), "水电", 800.0), (dt.date(2024, 6, 1), "蒸汽", 100.0)],
                                   "date date, cost_type2 string, amount double")
    r = U.utility_pool(meters, ledger, 2024).first()
    own_power = 11 * 10 - 2 * 10 - 0.05 * 20
    assert abs(r.power_amount - 800 * own_power / 80) < 1e-9
    assert abs(r.steam_amount - 100 * (5 + 5 + 5 - 5) / 20) < 1e-9


def test_utility_rates_split(spark):
    # pool 900; only A01 (5,000 kg) and A04 (1,000 kg) have output
    pool = spark.createDataFrame([(900.0,)], "amount double")
    team_y = spark.createDataFrame([("A01", Decimal(100), 5000.0), ("A04", Decimal(10), 1000.0)],
                                   "team string, out_qty decimal(38,6), out_kg double")
    pack = spark.createDataFrame([], "qty decimal(38,6), kg double")
    got = {r.team: (round(r.per_ton, 9), r.amount, round(r.allocated_amount, 9))
           for r in U.utility_rates(pool, team_y, pack).collect() if r.out_kg}
    assert got == {"A01": (60.0, 900.0, 300.0), "A04": (600.0, 900.0, 600.0)}
