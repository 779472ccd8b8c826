"""Raw-material mix: which wire each product specification is formed from, and in what share.

1. ``product_spec`` builds a specification key per main-plant item.
2. ``material_usage`` lists the raw material consumed by each forming report.
3. ``material_shares`` gives each material's share of a spec's formed weight
   over about two years and per month; ``recent_material_shares`` recomputes
   it on each spec's latest six active months.
4. ``standard_mix`` turns the recent shares into the standard mix: a dominant
   material alone, otherwise the significant materials renormalised to 100.

Weights are carried as exact decimal products (quantity times unit weight) and
summed exactly, so shares are computed from the same totals whatever the task
layout.  Windows only run over per-pair and per-month aggregates, which are
bounded by the number of materials and months of a spec, never over reports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.functions.dates import as_date, first_of_month, in_closed_range
from threadmill.functions.numbers import round2_half_even
from threadmill.functions.text import clean_segment, squash_blanks, trimmed
from threadmill.operators.relational import unique_match_join
from threadmill.session import checkpoint_root
from threadmill.sources.tables import Tables

FORMING_STEP = 1000
FORMING_ORDER_TYPES = ["F1", "FT", "C1", "WW", "CW", "WL"]
RAW_CODE_LENGTH = 10
HISTORY_DAYS = 725          # the share window starts in the month of as_of - 725 days
ACTIVE_MONTHS = 6           # recent shares keep a spec's latest six active months
DOMINANT_SHARE = 85.0       # a material at or above this share stands alone
MINOR_SHARE = 5.0           # materials at or below this share leave the mix
PERIOD_LAG_DAYS = 25        # the mix is stamped with the month of as_of - 25 days
DEFAULT_AS_OF = _dt.date(2025, 1, 15)


def product_spec(items: DataFrame, item_branch: DataFrame, routing: DataFrame) -> DataFrame:
    """Spec key per main-plant item: material class, grade, thread segment,
    thread type and the first 7 characters of its forming work centre."""
    ib = (item_branch.where(trimmed("branch") == "P1")
          .select("item_id", "material_class", "thread_type"))
    im = items.select("item_id", squash_blanks("item_code").alias("code"), "seg1", "seg6")
    forming = (routing.where((trimmed("branch") == "P1") & (trimmed("route_type") == "M")
                             & (F.col("op_seq") == FORMING_STEP))
               .select(squash_blanks("item_code").alias("code"),
                       F.substring(trimmed("work_center"), 1, 7).alias("wc7")))
    joined = ib.join(im, "item_id", "left").join(forming, "code", "left")
    spec = F.concat(*[clean_segment(c) for c in
                      ["material_class", "seg1", "seg6", "thread_type", "wc7"]])
    return joined.select("item_id", spec.alias("spec")).distinct()


RESOLVED_CODE_LENGTHS = [9, 14]   # codes replaced through the work order's component
COMPONENT_ORDER_TYPE = "WW"


def _usage(reports: DataFrame, items: DataFrame, item_branch: DataFrame, routing: DataFrame,
           lo=None, hi=None, wo_parts: DataFrame | None = None) -> DataFrame:
    """Forming reports with their raw material, spec and exact formed weight ``kg``.

    ``wo_parts`` (work_order, order_type, component_code), when given, resolves
    9- and 14-character codes: the report's lot names the work order in its
    first 8 characters, and a code is replaced only when that WW work order has
    exactly one distinct component; otherwise, and without the table, the row
    is dropped.
    """
    r = (reports.where(in_closed_range("report_date", lo, hi) & (F.col("op_seq") == FORMING_STEP))
         .where((squash_blanks("branch") == "P1") & (squash_blanks("status") == "A2")
                & squash_blanks("order_type").isin(FORMING_ORDER_TYPES))
         .withColumn("raw_code", squash_blanks("raw_code")))
    kept = r.where(F.length("raw_code") == RAW_CODE_LENGTH)
    if wo_parts is not None:
        parts = (wo_parts.where(squash_blanks("order_type") == COMPONENT_ORDER_TYPE)
                 .select(squash_blanks(F.col("work_order").cast("string")).alias("work_order"),
                         squash_blanks("component_code").alias("component")))
        odd = (r.where(F.length("raw_code").isin(RESOLVED_CODE_LENGTHS))
               .withColumn("work_order", F.substring(squash_blanks("lot"), 1, 8)))
        resolved = (unique_match_join(odd, parts, "work_order", "component")
                    .withColumn("raw_code", F.col("component")).drop("work_order", "component"))
        kept = kept.unionByName(resolved)
    r = kept
    t = squash_blanks("report_time")
    specs = (product_spec(items, item_branch, routing)
             .groupBy("item_id").agg(F.min("spec").alias("spec")))
    codes = items.select("item_id", squash_blanks("item_code").alias("item_code"))
    return (r.join(codes, "item_id", "left").join(specs, "item_id", "left")
            .select(F.col("report_date").alias("date"),
                    F.concat_ws(":", F.substring(t, 1, 2), F.substring(t, 3, 2),
                                F.substring(t, 5, 2)).alias("time"),
                    "card_no", "report_id", "item_code",
                    (F.col("op_seq") / 100).cast("int").alias("op_no"),
                    "spec", "raw_code",
                    (F.col("qty") * F.col("report_unit_kg")).alias("kg")))


def material_usage(reports, items, item_branch, routing, lo=None, hi=None,
                   wo_parts: DataFrame | None = None) -> DataFrame:
    """Raw material consumed by each forming report, with spec and kilograms formed.

    A raw code is kept when it has exactly 10 characters once blanks are
    removed.  Codes of 9 or 14 characters are resolved through the components
    of the work order when ``wo_parts`` is given; otherwise they are dropped
    with the other lengths.
    """
    u = _usage(reports, items, item_branch, routing, lo, hi, wo_parts)
    return u.withColumn("out_kg", F.col("kg").cast("double")).drop("kg")


def share_window(as_of) -> tuple[_dt.date, _dt.date]:
    """[first day of the month of as_of - 725 days, first day of as_of's month)."""
    as_of = as_date(as_of)
    return first_of_month(as_of - _dt.timedelta(days=HISTORY_DAYS)), first_of_month(as_of)


def _window_usage(u: DataFrame, as_of) -> DataFrame:
    lo, hi = share_window(as_of)
    return (u.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi))
                    & F.col("spec").isNotNull() & F.col("kg").isNotNull())
            .select("spec", "raw_code", "date", "kg"))


def _monthly(u: DataFrame, as_of, materialize: bool = False) -> DataFrame:
    """Window usage summed per (spec, raw code, month): everything after this
    step works on these few rows (the recent-month cutoff is a month start).

    With ``materialize`` the aggregate is computed once and checkpointed below
    the shared checkpoint folder, so the reports are scanned a single time
    however often the later steps reuse it.
    """
    m = (_window_usage(u, as_of)
         .groupBy("spec", "raw_code", F.trunc("date", "month").alias("month"))
         .agg(F.sum("kg").alias("wm")))
    if materialize:
        checkpoint_root(m.sparkSession)
        m = m.checkpoint()
    return m


def _share(part, whole):
    """Percent to 2 places, half-even on the double; 0 and undefined become null."""
    s = round2_half_even(F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double")))
    return F.when(s != 0, s)


def _pair_shares(m: DataFrame) -> DataFrame:
    """(spec, raw_code, weight, overall_share) over the given monthly rows."""
    pairs = m.groupBy("spec", "raw_code").agg(F.sum("wm").alias("w"))
    total = F.sum("w").over(Window.partitionBy("spec"))
    return pairs.withColumn("overall_share", _share(F.col("w"), total))


def _shares(m: DataFrame) -> DataFrame:
    pairs = _pair_shares(m).where(F.col("overall_share").isNotNull())
    month_total = F.sum("wm").over(Window.partitionBy("spec", "month"))
    months = m.withColumn("month_share", _share(F.col("wm"), month_total))
    return months.join(pairs.select("spec", "raw_code", "overall_share"),
                       ["spec", "raw_code"], "inner").select(
        "spec", "raw_code", "month", "overall_share", "month_share")


def material_shares(usage_rows: DataFrame, as_of=DEFAULT_AS_OF, materialize: bool = False) -> DataFrame:
    """Share of each material in each spec's formed weight, overall and per month.

    ``usage_rows`` is the output of ``_usage`` (it needs the exact ``kg``).
    """
    return _shares(_monthly(usage_rows, as_of, materialize))


def _recent_monthly(usage_rows: DataFrame, as_of, materialize: bool = False) -> DataFrame:
    """Monthly usage cut to each spec's latest six active months."""
    m = _monthly(usage_rows, as_of, materialize)
    active = (_shares(m).where(F.col("month_share").isNotNull())
              .select("spec", "month").distinct())
    ranked = active.withColumn(
        "k", F.row_number().over(Window.partitionBy("spec").orderBy(F.desc("month"))))
    cutoff = (ranked.groupBy("spec")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.max(F.when(F.col("k") == ACTIVE_MONTHS, F.col("month"))).alias("cutoff"))
              .where(F.col("n") > ACTIVE_MONTHS).select("spec", "cutoff"))
    return (m.join(cutoff, "spec", "left")
            .where(F.col("cutoff").isNull() | (F.col("month") >= F.col("cutoff")))
            .drop("cutoff"))


def recent_material_shares(usage_rows: DataFrame, as_of=DEFAULT_AS_OF,
                           materialize: bool = False) -> DataFrame:
    """Material shares recomputed on each spec's latest six active months."""
    return _shares(_recent_monthly(usage_rows, as_of, materialize))


def standard_mix(usage_rows: DataFrame, as_of=DEFAULT_AS_OF, materialize: bool = False,
                 priorities: DataFrame | None = None) -> DataFrame:
    """Standard mix per spec: a dominant material alone, else significant ones renormalised.

    With ``priorities`` the rows also carry ``use_order``, the material's rank
    from ``material_order`` over the same window.
    """
    pairs = _pair_shares(_recent_monthly(usage_rows, as_of, materialize))
    by_spec = Window.partitionBy("spec")
    dominant = F.max(F.when(F.col("overall_share") >= DOMINANT_SHARE, F.lit(True))).over(by_spec)
    pairs = pairs.withColumn("_dominant_spec", F.coalesce(dominant, F.lit(False)))
    alone = (pairs.where(F.col("overall_share") >= DOMINANT_SHARE)
             .select("spec", "raw_code", F.lit(100.0).alias("ratio")))
    rest = pairs.where(~F.col("_dominant_spec")
                       & ~F.coalesce(F.col("overall_share") <= MINOR_SHARE, F.lit(False)))
    rest = rest.withColumn("ratio", _share(F.col("w"), F.sum("w").over(by_spec)))
    rest = rest.where(F.col("ratio").isNotNull()).select("spec", "raw_code", "ratio")
    period = first_of_month(as_date(as_of) - _dt.timedelta(days=PERIOD_LAG_DAYS))
    mix = alone.unionByName(rest).select(F.lit(period).alias("period"), "spec", "raw_code", "ratio")
    if priorities is None:
        return mix
    order = material_order(usage_rows, priorities, as_of).select("spec", "raw_code", "use_order")
    return mix.join(order, ["spec", "raw_code"], "left")


UNKNOWN_ORDER = 99


def material_key(code):
    """Priority key of a raw code: its first 3 and last 2 characters."""
    c = squash_blanks(code)
    return F.concat(F.substring(c, 1, 3), F.substring(c, -2, 2))


def material_order(usage_rows: DataFrame, priorities: DataFrame, as_of=DEFAULT_AS_OF,
                   components: DataFrame | None = None) -> DataFrame:
    """Per (spec, raw code) of the window's usage, the dense-ranked usage order.

    ``priorities`` (seq, seg1, seg4, seg5) give a sequence number per key
    seg1 + seg4 + seg5 (blanks removed); a raw code takes the number of its
    key, the smallest if several.  Within a spec, known numbers are dense-ranked
    from 1; a code without a number gets 99.  ``components`` (raw_code), when
    given, limits the codes that can have a number to bill-of-material
    components.
    """
    pairs = _monthly(usage_rows, as_of).select("spec", "raw_code").distinct()
    keys = priorities.select(
        F.concat(*[F.coalesce(squash_blanks(c), F.lit("")) for c in ["seg1", "seg4", "seg5"]]).alias("key"),
        F.col("seq").cast("int").alias("seq"))
    codes = pairs.select("raw_code").distinct()
    if components is not None:
        codes = codes.join(components.select(squash_blanks("raw_code").alias("raw_code")).distinct(),
                           "raw_code", "left_semi")
    seq = (codes.withColumn("key", material_key(F.col("raw_code"))).join(keys, "key", "inner")
           .groupBy("raw_code").agg(F.min("seq").alias("seq")))
    ranked = pairs.join(seq, "raw_code", "left").withColumn(
        "_rank", F.dense_rank().over(Window.partitionBy("spec").orderBy(F.asc_nulls_last("seq"))))
    order = F.when(F.col("seq").isNull(), F.lit(UNKNOWN_ORDER)).otherwise(F.col("_rank"))
    return ranked.select("spec", "raw_code", "seq", order.cast("int").alias("use_order"))


# ---------------------------------------------------------------- table-level jobs

def _usage_from(spark, data_dir, lo=None, hi=None):
    t = Tables(spark, data_dir)
    return _usage(t.work_reports, t.item_master, t.item_branch, t.routings, lo, hi)


def product_spec_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return product_spec(t.item_master, t.item_branch, t.routings)


def material_usage_job(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return material_usage(t.work_reports, t.item_master, t.item_branch, t.routings, lo, hi)


def material_shares_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lo, hi = share_window(as_of)
    return material_shares(_usage_from(spark, data_dir, lo, hi), as_of, materialize=True)


def recent_material_shares_job(spark: SparkSession, data_dir: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    lo, hi = share_window(as_of)
    return recent_material_shares(_usage_from(spark, data_dir, lo, hi), as_of, materialize=True)


def standard_mix_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lo, hi = share_window(as_of)
    return standard_mix(_usage_from(spark, data_dir, lo, hi), as_of, materialize=True)


# ------------------------------------------------------- DuckDB statements of the same

PRODUCT_SPEC_SQL = """
WITH ib AS (SELECT item_id, material_class, thread_type FROM item_branch WHERE trim(branch) = 'P1'),
im AS (SELECT item_id, replace(item_code, ' ', '') AS code, seg1, seg6 FROM item_master),
rt AS (SELECT replace(item_code, ' ', '') AS code, left(trim(work_center), 7) AS wc7 FROM routings
       WHERE trim(branch) = 'P1' AND trim(route_type) = 'M' AND op_seq = 1000)
SELECT DISTINCT ib.item_id,
  coalesce(replace(replace(material_class, ' ', ''), '空白', ''), '') ||
  coalesce(replace(replace(seg1, ' ', ''), '空白', ''), '') ||
  coalesce(replace(replace(seg6, ' ', ''), '空白', ''), '') ||
  coalesce(replace(replace(thread_type, ' ', ''), '空白', ''), '') ||
  coalesce(replace(replace(wc7, ' ', ''), '空白', ''), '') AS spec
FROM ib LEFT JOIN im USING (item_id) LEFT JOIN rt ON rt.code = im.code
"""

_USAGE_ROWS_SQL = "WITH spec_rows AS (" + PRODUCT_SPEC_SQL + """),
spec AS (SELECT item_id, min(spec) AS spec FROM spec_rows GROUP BY item_id),
usage AS (
  SELECT w.report_date AS date,
         substr(replace(w.report_time, ' ', ''), 1, 2) || ':' ||
           substr(replace(w.report_time, ' ', ''), 3, 2) || ':' ||
           substr(replace(w.report_time, ' ', ''), 5, 2) AS time,
         w.card_no, w.report_id, replace(i.item_code, ' ', '') AS item_code,
         CAST(w.op_seq // 100 AS INTEGER) AS op_no, s.spec,
         replace(w.raw_code, ' ', '') AS raw_code, w.qty * w.report_unit_kg AS kg
  FROM work_reports w LEFT JOIN item_master i USING (item_id) LEFT JOIN spec s USING (item_id)
  WHERE replace(w.branch, ' ', '') = 'P1' AND replace(w.status, ' ', '') = 'A2'
    AND replace(w.order_type, ' ', '') IN ('F1', 'FT', 'C1', 'WW', 'CW', 'WL')
    AND w.op_seq = 1000 AND length(replace(w.raw_code, ' ', '')) = 10)
"""

MATERIAL_USAGE_SQL = _USAGE_ROWS_SQL + """
SELECT date, time, card_no, report_id, item_code, op_no, spec, raw_code,
       CAST(kg AS DOUBLE) AS out_kg FROM usage
"""

# Shares over the window of as_of 2025-01-15: [2023-01-01, 2025-01-01).
_SHARES_SQL = _USAGE_ROWS_SQL + """,
win AS (SELECT spec, raw_code, date, kg FROM usage
        WHERE date >= DATE '2023-01-01' AND date < DATE '2025-01-01'
          AND spec IS NOT NULL AND kg IS NOT NULL),
{kept},
pairs AS (
  SELECT spec, raw_code, sum(kg) AS w,
         nullif(round_even(100 * CAST(sum(kg) AS DOUBLE)
                / nullif(CAST(sum(sum(kg)) OVER (PARTITION BY spec) AS DOUBLE), 0) * 100, 0)
                / 100, 0) AS overall_share
  FROM kept GROUP BY spec, raw_code),
months AS (
  SELECT spec, raw_code, date_trunc('month', date)::DATE AS month,
         nullif(round_even(100 * CAST(sum(kg) AS DOUBLE)
                / nullif(CAST(sum(sum(kg)) OVER (PARTITION BY spec, date_trunc('month', date))
                         AS DOUBLE), 0) * 100, 0) / 100, 0) AS month_share
  FROM kept GROUP BY spec, raw_code, date_trunc('month', date))
"""

_ALL_KEPT = "kept AS (SELECT * FROM win)"

_RECENT_KEPT = """all_pairs AS (
  SELECT spec, raw_code,
         nullif(round_even(100 * CAST(sum(kg) AS DOUBLE)
                / nullif(CAST(sum(sum(kg)) OVER (PARTITION BY spec) AS DOUBLE), 0) * 100, 0)
                / 100, 0) AS s
  FROM win GROUP BY spec, raw_code),
all_months AS (
  SELECT spec, raw_code, date_trunc('month', date)::DATE AS month,
         nullif(round_even(100 * CAST(sum(kg) AS DOUBLE)
                / nullif(CAST(sum(sum(kg)) OVER (PARTITION BY spec, date_trunc('month', date))
                         AS DOUBLE), 0) * 100, 0) / 100, 0) AS ms
  FROM win GROUP BY spec, raw_code, date_trunc('month', date)),
active AS (
  SELECT DISTINCT m.spec, m.month FROM all_months m JOIN all_pairs p USING (spec, raw_code)
  WHERE p.s IS NOT NULL AND m.ms IS NOT NULL),
ranked AS (SELECT spec, month, row_number() OVER (PARTITION BY spec ORDER BY month DESC) AS k,
                  count(*) OVER (PARTITION BY spec) AS n FROM active),
cut AS (SELECT spec, month AS cutoff FROM ranked WHERE n > 6 AND k = 6),
kept AS (SELECT w.* FROM win w LEFT JOIN cut c USING (spec)
         WHERE c.cutoff IS NULL OR w.date >= c.cutoff)"""

_SHARES_SELECT = """
SELECT m.spec, m.raw_code, m.month, p.overall_share, m.month_share
FROM months m JOIN pairs p USING (spec, raw_code) WHERE p.overall_share IS NOT NULL
"""

MATERIAL_SHARES_SQL = _SHARES_SQL.format(kept=_ALL_KEPT) + _SHARES_SELECT
RECENT_MATERIAL_SHARES_SQL = _SHARES_SQL.format(kept=_RECENT_KEPT) + _SHARES_SELECT

STANDARD_MIX_SQL = _SHARES_SQL.format(kept=_RECENT_KEPT) + """,
flag AS (SELECT *, bool_or(coalesce(overall_share >= 85, false)) OVER (PARTITION BY spec) AS dom
         FROM pairs),
rest AS (SELECT spec, raw_code,
                nullif(round_even(100 * CAST(w AS DOUBLE)
                       / nullif(CAST(sum(w) OVER (PARTITION BY spec) AS DOUBLE), 0) * 100, 0)
                       / 100, 0) AS ratio
         FROM flag WHERE NOT dom AND NOT coalesce(overall_share <= 5, false))
SELECT DATE '2024-12-01' AS period, spec, raw_code, 100.0::DOUBLE AS ratio
FROM flag WHERE overall_share >= 85
UNION ALL
SELECT DATE '2024-12-01' AS period, spec, raw_code, ratio FROM rest WHERE ratio IS NOT NULL
"""
