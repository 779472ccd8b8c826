import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, odd_dir, sf_dir
from threadmill.plans import mix as X

JOBS = [
    (X.product_spec_job, X.PRODUCT_SPEC_SQL),
    (X.material_usage_job, X.MATERIAL_USAGE_SQL),
    (X.material_shares_job, X.MATERIAL_SHARES_SQL),
    (X.recent_material_shares_job, X.RECENT_MATERIAL_SHARES_SQL),
    (X.standard_mix_job, X.STANDARD_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = odd_dir() if where == "odd" else sf_dir(where)
    assert assert_matches_sql(job(spark, d), sql, d) > 0


USAGE_SCHEMA = "spec string, raw_code string, date date, kg decimal(37,12)"


def _usage(spark, rows):
    return spark.createDataFrame([(s, r, d, Decimal(str(k))) for s, r, d, k in rows], USAGE_SCHEMA)


def test_recent_shares_keep_latest_six_active_months(spark):
    # active in months 1, 2, 4, 6, 8, 10 and 12 of 2024: only month 1 falls out
    rows = [("S", "A" if m % 4 else "B", dt.date(2024, m, 10), 10) for m in (1, 2, 4, 6, 8, 10, 12)]
    rows.append(("S", "C", dt.date(2024, 1, 20), 30))
    out = X.recent_material_shares(_usage(spark, rows), as_of=dt.date(2025, 1, 15)).collect()
    months = sorted({r.month.month for r in out})
    assert months == [2, 4, 6, 8, 10, 12]
    assert "C" not in {r.raw_code for r in out}


def test_standard_mix_dominant_and_renormalised(spark):
    rows = [("D", "A", dt.date(2024, 5, 1), 85), ("D", "B", dt.date(2024, 5, 1), 15),
            ("R", "A", dt.date(2024, 5, 1), 60), ("R", "B", dt.date(2024, 5, 1), 35),
            ("R", "C", dt.date(2024, 5, 1), 5)]
    out = X.standard_mix(_usage(spark, rows), as_of=dt.date(2025, 1, 15))
    got = sorted((r.period, r.spec, r.raw_code, r.ratio) for r in out.collect())
    p = dt.date(2024, 12, 1)
    assert got == [(p, "D", "A", 100.0), (p, "R", "A", 63.16), (p, "R", "B", 36.84)]


def test_half_even_rounding_of_scaled_double(spark):
    df = spark.range(1).select(X.round2_half_even(F.lit(1.015)).alias("r"))
    assert df.first().r == 1.01


def test_mix_sums_to_100_per_spec(spark):
    d = sf_dir("sf0.01")
    mix = X.standard_mix_job(spark, d)
    sums = mix.groupBy("spec").agg(F.sum("ratio").alias("s"), F.count("*").alias("n")).collect()
    assert sums and all(abs(r.s - 100) <= 0.01 * r.n for r in sums)


def test_material_order_dense_ranks_known_numbers(spark):
    # sequence numbers 3, 3, 7 and none give 1, 1, 2 and 99
    rows = [("S", code, dt.date(2024, 5, 1), 1) for code in ("AAA0000001", "BBB0000001", "CCC0000001",
                                                              "DDD0000001")]
    prio = spark.createDataFrame([(3, "AAA", "", "01"), (3, "BBB", " ", "01"), (7, "CCC", "", "01")],
                                 "seq int, seg1 string, seg4 string, seg5 string")
    got = {r.raw_code: r.use_order for r in X.material_order(_usage(spark, rows), prio).collect()}
    assert got == {"AAA0000001": 1, "BBB0000001": 1, "CCC0000001": 2, "DDD0000001": 99}


def test_standard_mix_can_carry_the_use_order(spark):
    rows = [("R", "AAA0000001", dt.date(2024, 5, 1), 60), ("R", "BBB0000001", dt.date(2024, 5, 1), 35),
            ("R", "CCC0000001", dt.date(2024, 5, 1), 5)]
    prio = spark.createDataFrame([(4, "BBB", "", "01"), (9, "AAA", "", "01")],
                                 "seq int, seg1 string, seg4 string, seg5 string")
    got = sorted((r.raw_code, r.ratio, r.use_order)
                 for r in X.standard_mix(_usage(spark, rows), priorities=prio).collect())
    assert got == [("AAA0000001", 63.16, 2), ("BBB0000001", 36.84, 1)]



def test_short_codes_resolve_through_the_only_work_order_component(spark):
    from threadmill.sources.tables import SCHEMAS
    # a 9-character code whose work order has 0, 1 or 2 components: dropped, replaced, dropped
    def report(rid, lot, code):
        return (rid, None, dt.date(2024, 5, 1), "080000", "  P1", "A2", "F1", 1, 1000, "N", "W", "M",
                Decimal("10"), Decimal("0.5"), lot, code)
    reports = spark.createDataFrame([report(1, "11111111A", "ABC123456"), report(2, "22222222A", "ABC123456"),
                                     report(3, "33333333A", "ABC123456"), report(4, "44444444A", "ABCD123456")],
                                    SCHEMAS["work_reports"])
    parts = spark.createDataFrame([("22222222", "WW", "RAW0000001"), ("33333333", "WW", "RAW0000002"),
                                   ("33333333", "WW", "RAW0000003")],
                                  "work_order string, order_type string, component_code string")
    items = spark.createDataFrame([(1, "X", "d", "FG", None, None, None, None, None, None)], SCHEMAS["item_master"])
    branch = spark.createDataFrame([], SCHEMAS["item_branch"])
    routing = spark.createDataFrame([], SCHEMAS["routings"])
    got = sorted((r.report_id, r.raw_code) for r in
                 X.material_usage(reports, items, branch, routing, wo_parts=parts).collect())
    assert got == [(2, "RAW0000001"), (4, "ABCD123456")]
    without = sorted(r.report_id for r in X.material_usage(reports, items, branch, routing).collect())
    assert without == [4]
