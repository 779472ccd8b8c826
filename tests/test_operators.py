import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from threadmill.functions import codes
from threadmill.functions.numbers import safe_rate
from threadmill.functions.text import trimmed_or_null
from threadmill.operators import relational as R
from threadmill.operators.ordered import exclusive_running_sum, gapless_row_number, next_in_order
from threadmill.plans import marts
from threadmill.sources.tables import SCHEMAS


def test_grouping_drops_null_keys_and_empty_sums_are_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, 5)], "k string, v int")
    assert sorted(tuple(r) for r in R.group_totals(df, ["k"], ["v"]).collect()) == [("a", 0)]
    assert R.group_totals(df, ["k"], ["v"], drop_null_keys=False).count() == 2


def test_negated_membership_keeps_or_drops_nulls(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "v string")
    assert R.exclude_values(df, "v", ["x"]).count() == 2
    assert R.exclude_values(df, "v", ["x"], keep_nulls=False).count() == 1


def test_null_safe_lookup_matches_null_to_null(spark):
    fact = spark.createDataFrame([(None, 1), ("a", 2)], "k string, f int")
    dim = spark.createDataFrame([(None, "n"), ("a", "A")], "k string, label string")
    got = sorted((r.f, r.label) for r in R.lookup_join(fact, dim, ["k"], null_safe=True).collect())
    assert got == [(1, "n"), (2, "A")]
    plain = sorted((r.f, r.label) for r in R.lookup_join(fact, dim, ["k"]).collect())
    assert plain == [(1, None), (2, "A")]


def test_blank_text_is_null_and_division_by_zero_is_zero(spark):
    row = spark.range(1).select(trimmed_or_null(F.lit("   ")).alias("t"),
                                safe_rate(F.lit(5), F.lit(0)).alias("r"),
                                codes.finite_or_zero(F.lit(float("inf"))).alias("i")).first()
    assert (row.t, row.r, row.i) == (None, 0.0, 0.0)


def test_union_by_name_pads_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, 3.0)], "id int, b double")
    got = sorted(tuple(r) for r in R.union_by_name([a, b]).collect())
    assert got == [(1, "x", None), (2, None, 3.0)]


def test_separate_key_columns_do_not_collide(spark):
    df = spark.createDataFrame([("A", "BC", 1), ("AB", "C", 2)], "x string, y string, v int")
    assert R.group_totals(df, ["x", "y"], ["v"]).count() == 2
    assert df.groupBy(F.concat("x", "y")).count().count() == 1


def test_zero_based_slices(spark):
    row = spark.range(1).select(codes.slice_(F.lit("ABCD0450XY"), 4, 8).alias("s"),
                                codes.slice_(F.lit("ABCD0450XY"), 0, 3).alias("p"),
                                codes.embedded_number(F.lit("ABCD0450XY"), 4, 8).alias("n")).first()
    assert (row.s, row.p, row.n) == ("ABCD0450XY"[4:8], "ABC", 450)


def test_empty_input_gives_typed_empty_output(spark):
    empty = spark.createDataFrame([], SCHEMAS["work_reports"])
    machines = spark.createDataFrame([], SCHEMAS["machines"])
    items = spark.createDataFrame([], SCHEMAS["item_master"])
    out = marts.work_report_daily(empty, machines, items)
    assert out.count() == 0 and out.schema["out_qty"].dataType.simpleString() == "decimal(38,6)"


def test_source_dates_times_and_month_labels(spark):
    row = spark.range(1).select(codes.decode_source_date(F.lit(124001)).alias("a"),
                                codes.decode_source_date(F.lit(100060)).alias("b"),
                                codes.encode_source_date(F.lit(dt.date(2024, 12, 31))).alias("c"),
                                codes.decode_source_time(F.lit(51234)).alias("t"),
                                codes.parse_month_label(F.lit("3月2021")).alias("m")).first()
    assert (row.a, row.b, row.c, row.t, row.m) == (
        dt.date(2024, 1, 1), dt.date(2000, 2, 29), 124366, "05:12:34", dt.date(2021, 3, 1))


@pytest.mark.parametrize("v,edge", [(10.0, 10), (10.0001, 20), (0.0, None), (1440.0, 1440), (1441.0, None)])
def test_right_closed_bins(spark, v, edge):
    got = spark.range(1).select(codes.right_closed_bin(F.lit(v), 10, 1440).alias("b")).first().b
    assert got == edge


def test_scalar_lookup_null_for_none_error_for_several(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    dim = spark.createDataFrame([(1, "a")], "k int, v string")
    assert sorted((r.k, r.v) for r in R.scalar_lookup(df, dim, "k", "v").collect()) == [(1, "a"), (2, None)]
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(Exception):
        R.scalar_lookup(df, dup, "k", "v").collect()


def test_interval_join_is_strict(spark):
    iv = spark.createDataFrame([(1, dt.date(2020, 1, 10), dt.date(2020, 3, 1)),
                                (2, dt.date(2020, 3, 31), dt.date(2020, 5, 1))], "id int, s date, e date")
    per = spark.createDataFrame([(dt.date(2020, 3, 1), dt.date(2020, 3, 31))], "ps date, pe date")
    assert [r.id for r in R.interval_join(iv, per, "s", "e", "ps", "pe").collect()] == []
    per2 = spark.createDataFrame([(dt.date(2020, 2, 1), dt.date(2020, 2, 29))], "ps date, pe date")
    assert [r.id for r in R.interval_join(iv, per2, "s", "e", "ps", "pe").collect()] == [1]


def test_unique_match_join_needs_exactly_one_partner(spark):
    # a 9-character code whose work order has 0, 1 or 2 components: dropped, replaced, dropped
    a = spark.createDataFrame([("W0",), ("W1",), ("W2",)], "wo string")
    b = spark.createDataFrame([("W1", "C1"), ("W2", "C1"), ("W2", "C2")], "wo string, comp string")
    assert [tuple(r) for r in R.unique_match_join(a, b, "wo", "comp").collect()] == [("W1", "C1")]


def test_prefer_variant_cases(spark):
    rows = [(1, "R1"), (2, "R"), (2, "R3"), (3, "R1"), (3, "R3"), (4, "R1"), (4, "R2")]
    df = spark.createDataFrame(rows, "k int, v string")
    got = sorted(tuple(r) for r in R.prefer_variant(df, ["k"], "v", ["R", "R3"]).collect())
    assert got == [(1, "R1"), (2, "R"), (3, "R3")]


def test_last_active_periods_and_rank_default(spark):
    df = spark.createDataFrame([("s", m) for m in (1, 2, 4, 6, 8, 10, 12)], "k string, m int")
    assert sorted(r.m for r in R.last_active_periods(df, ["k"], "m", 6).collect()) == [2, 4, 6, 8, 10, 12]
    seq = spark.createDataFrame([("s", 3), ("s", 3), ("s", 7), ("s", None)], "k string, q int")
    assert sorted((r.q is None, r.o) for r in R.rank_with_default(seq, ["k"], "q", "o").collect()) == [
        (False, 1), (False, 1), (False, 2), (True, 99)]


def test_ordered_concat_scale_and_share(spark):
    df = spark.createDataFrame([("a", 2, "y"), ("a", 1, "x"), ("b", 1, "z")], "k string, o int, t string")
    assert {r.k: r.s for r in R.ordered_concat(df, ["k"], "o", "t", "s", "-").collect()} == {"a": "x-y", "b": "z"}
    m = spark.createDataFrame([("m", "A", 100.0, 500.0), ("m", "B", 900.0, 500.0)],
                              "month string, team string, v double, control double")
    assert {r.team: r.v for r in R.scale_to_control(m, "v", "control", ["month"]).collect()} == {
        "A": 50.0, "B": 450.0}


# -------------------------------------------- the two-level scans against a plain window

timelines = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3 * 3600)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(timelines)
def test_two_level_scans_equal_a_plain_window(spark, events):
    base = dt.datetime(2024, 7, 1)
    rows = sorted({(k, base + dt.timedelta(seconds=s)) for k, s in events})
    df = spark.createDataFrame([(k, t, i % 3) for i, (k, t) in enumerate(rows)],
                               "k int, t timestamp_ntz, v int").repartition(3)
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumn("n", F.lead("t").over(w)).withColumn(
        "c", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    got = exclusive_running_sum(next_in_order(df, ["k"], "t", "n", bucket_micros=600_000_000),
                                ["k"], "t", "v", "c", bucket_micros=600_000_000)
    assert sorted(((r.k, r.t, r.n, r.c) for r in got.collect()), key=lambda x: x[:2]) == \
        sorted(((r.k, r.t, r.n, r.c) for r in want.collect()), key=lambda x: x[:2])
    numbered = gapless_row_number(df.withColumn("blk", F.floor(F.unix_micros(F.col("t").cast("timestamp")) / 6e8)),
                                  ["k"], ["blk"], ["t"], "rn")
    plain = df.withColumn("rn", F.row_number().over(w) - 1)
    assert sorted((r.k, r.t, r.rn) for r in numbered.collect()) == sorted((r.k, r.t, r.rn) for r in plain.collect())


def test_interval_join_keeps_repeated_rows(spark):
    iv = spark.sql("SELECT 1 AS id, DATE'2024-01-10' AS s, DATE'2024-04-10' AS e FROM range(2)")
    per = spark.sql("SELECT DATE'2024-02-01' AS ps, DATE'2024-03-31' AS pe")
    assert [r.id for r in R.interval_join(iv, per, "s", "e", "ps", "pe").collect()] == [1, 1]
