"""Relational operators used across the jobs, with the null and order rules they need.

Reporting code written against data frames tends to rely on behaviour that
differs from SQL: grouping drops rows with a null key, an empty sum is 0,
a negated membership test keeps nulls, merges match null to null, a
composite key joined as text can collide, "first" depends on fetch order.
These operators make each rule explicit, so a job states which one it wants.
All are built from DataFrame calls and Spark built-in functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.text import col_, null_safe_not_in, trimmed
from threadmill.operators.allocation import attach_total
from threadmill.operators.ordered import first_per_key, gapless_row_number

# ---------------------------------------------------------------- projections, filters


def project_derive(df: DataFrame, exprs: Mapping[str, Column | str], drop: Sequence[str] = (),
                   rename: Mapping[str, str] | None = None) -> DataFrame:
    """Add or replace derived columns, drop and rename in one projection."""
    out = df.withColumns({k: col_(v) for k, v in exprs.items()}).drop(*drop)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is true (null counts as false)."""
    return df.where(predicate)


def exclude_values(df: DataFrame, column: str, values: Iterable, keep_nulls: bool = True) -> DataFrame:
    """NOT IN: with ``keep_nulls`` (frame semantics) a null value is kept; without
    it (SQL semantics) a null value is dropped."""
    values = list(values)
    cond = null_safe_not_in(column, values) if keep_nulls else ~F.col(column).isin(values)
    return df.where(cond)


def handle_nulls(df: DataFrame, required: Sequence[str] = (), defaults: Mapping[str, object] | None = None,
                 zero_as_null: Sequence[str] = (), min_present: int | None = None) -> DataFrame:
    """Drop rows missing a required column (or with fewer than ``min_present``
    non-null values), fill defaults, and turn zeros into nulls."""
    out = df
    if required:
        out = out.na.drop(subset=list(required))
    if min_present is not None:
        out = out.na.drop(thresh=min_present)
    if defaults:
        out = out.na.fill(dict(defaults))
    for c in zero_as_null:
        out = out.withColumn(c, F.when(F.col(c) != 0, F.col(c)))
    return out


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


# ------------------------------------------------------------------------------ joins

def _on(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool):
    if not null_safe:
        return list(keys)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def lookup_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left join; duplicate dimension rows fan out.  ``null_safe`` matches null to null."""
    if not null_safe:
        return fact.join(dim, list(keys), "left")
    renamed = dim.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in dim.columns])
    cond = None
    for k in keys:
        c = fact[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return fact.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def inner_join(a: DataFrame, b: DataFrame, on) -> DataFrame:
    return a.join(b, on, "inner")


def semi_join(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``a`` whose key occurs in ``b``."""
    return a.join(b.select(*keys), list(keys), "left_semi")


def anti_join(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``a`` whose key does not occur in ``b``."""
    return a.join(b.select(*keys), list(keys), "left_anti")


def decode_codes(df: DataFrame, codes: DataFrame, system: str, kind: str, key_col: str,
                 out_col: str, label: str = "label1") -> DataFrame:
    """Decode ``key_col`` through one slice (system, kind) of a shared code table.

    A code listed twice has the first of its labels in alphabetical order.
    """
    sl = (codes.where((trimmed("system") == system) & (trimmed("kind") == kind))
          .groupBy(trimmed("key").alias("_code_key")).agg(F.min(label).alias(out_col)))
    return df.join(sl, trimmed(key_col) == F.col("_code_key"), "left").drop("_code_key")


def scalar_lookup(df: DataFrame, dim: DataFrame, key: str, value: str, out_col: str | None = None) -> DataFrame:
    """Correlated scalar lookup: null when no row matches, an error when several do."""
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
    checked = per_key.withColumn(
        "_v", F.when(F.col("_n") == 1, F.col("_v")).otherwise(
            F.raise_error(F.concat(F.lit("more than one row for key "), F.col(key).cast("string")))))
    return df.join(checked.select(key, F.col("_v").alias(out_col or value)), key, "left")


def cross_attach(df: DataFrame, one_row: DataFrame, name: str) -> DataFrame:
    """Attach a one-row, one-column total to every row (a scalar subquery, no join)."""
    return attach_total(df, one_row, name)


def interval_join(intervals: DataFrame, periods: DataFrame, start: str, end: str,
                  p_start: str, p_end: str) -> DataFrame:
    """Pairs with strict overlap: end > period start and start < period end.

    Both sides list the months they span, meet on the month (an equi-join, so
    no nested-loop range join) and are tested exactly.  A pair counts in the later
    of its two first months alone, so repeated rows stay repeated.
    """
    step = F.expr("INTERVAL 1 MONTH")
    i = intervals.withColumn("_m", F.explode(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), step)))
    p = periods.withColumn("_m", F.explode(F.sequence(F.trunc(p_start, "month"), F.trunc(p_end, "month"), step)))
    pairs = i.join(p, "_m").where((F.col(end) > F.col(p_start)) & (F.col(start) < F.col(p_end)))
    first = F.greatest(F.trunc(start, "month"), F.trunc(p_start, "month"))
    return pairs.where(F.col("_m") == first).drop("_m")


def repair_key(df: DataFrame, dim: DataFrame, key: str, alt_key: str, missing=0) -> DataFrame:
    """Where ``key`` holds the missing marker, find it through ``alt_key`` (trimmed);
    several candidates give the smallest key, none gives null."""
    alt = dim.groupBy(trimmed(alt_key).alias("_alt")).agg(F.min(key).alias("_found"))
    j = df.withColumn("_alt", trimmed(alt_key)).join(alt, "_alt", "left")
    return j.withColumn(key, F.when(F.col(key) == F.lit(missing), F.col("_found")).otherwise(F.col(key))) \
        .drop("_alt", "_found")


def fallback_lookup(df: DataFrame, tiers: Sequence[tuple[str, DataFrame, Sequence[str], str]],
                    out_col: str, tier_col: str = "tier") -> DataFrame:
    """Try lookups in order; the first non-null, non-zero value wins.

    ``tiers`` are (name, dim, keys, value column); each dimension has at most
    one row per key.
    """
    out = df
    usable = []
    for i, (name, dim, keys, value) in enumerate(tiers):
        col = f"_t{i}"
        out = out.join(dim.select(*keys, F.col(value).alias(col)), list(keys), "left")
        usable.append((name, col))
    value = F.lit(None)
    tier = F.lit(None).cast("string")
    for name, col in reversed(usable):
        ok = F.col(col).isNotNull() & (F.col(col) != 0)
        value = F.when(ok, F.col(col)).otherwise(value)
        tier = F.when(ok, F.lit(name)).otherwise(tier)
    return out.withColumn(out_col, value).withColumn(tier_col, tier).drop(*[c for _, c in usable])


def unique_match_join(a: DataFrame, b: DataFrame, key: str, value: str) -> DataFrame:
    """Attach ``value`` from ``b`` only where the key has exactly one distinct value."""
    one = (b.groupBy(key).agg(F.countDistinct(value).alias("_n"), F.min(value).alias(value))
           .where(F.col("_n") == 1).drop("_n"))
    return a.join(one, key, "inner")


# -------------------------------------------------------------------------- aggregates

def group_totals(df: DataFrame, keys: Sequence[str], sums: Sequence[str] = (),
                 counts: Sequence[str] = (), drop_null_keys: bool = True) -> DataFrame:
    """Grouped sums (0 for an empty or all-null group) and non-null counts.

    ``drop_null_keys`` drops rows with a null key first, as frame grouping does.
    """
    src = df.na.drop(subset=list(keys)) if drop_null_keys else df
    aggs = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums] + \
        [F.count(c).alias(f"{c}_count") for c in counts]
    return src.groupBy(*keys).agg(*aggs)


def grand_totals(df: DataFrame, sums: Sequence[str] = (), maxes: Sequence[str] = ()) -> DataFrame:
    return df.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums],
                  *[F.max(c).alias(c) for c in maxes])


def pivot_periods(df: DataFrame, keys: Sequence[str], period: str, value: str, periods: Sequence) -> DataFrame:
    """One column per listed period (explicit values, so no extra pass to find them)."""
    return df.groupBy(*keys).pivot(period, list(periods)).agg(F.sum(value))


def ordered_concat(df: DataFrame, keys: Sequence[str], order: str, token: str, out_col: str,
                   sep: str = "") -> DataFrame:
    """A group's tokens joined in order.  Meant for small groups (a route's steps)."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(token).alias("t"))))
    return df.groupBy(*keys).agg(F.array_join(F.transform(ordered, lambda x: x["t"]), sep).alias(out_col))


def scale_to_control(df: DataFrame, value: str, control: str, by: Sequence[str]) -> DataFrame:
    """Rescale ``value`` so that it sums to ``control`` within each ``by`` group."""
    share = F.try_divide(F.col(value), F.sum(value).over(Window.partitionBy(*by)))
    return df.withColumn(value, share * F.col(control))


# ----------------------------------------------------------------------------- windows

def neighbor_gap(df: DataFrame, keys: Sequence[str], order: str, col: str, out_col: str,
                 direction: str = "next") -> DataFrame:
    """Difference to the next (or previous) row of the key, ordered by ``order``."""
    w = Window.partitionBy(*keys).orderBy(order)
    other = F.lead(col).over(w) if direction == "next" else F.lag(col).over(w)
    diff = other - F.col(col) if direction == "next" else F.col(col) - other
    return df.withColumn(out_col, diff)


def share_of_group(df: DataFrame, keys: Sequence[str], measure: str, out_col: str,
                   percent: bool = False) -> DataFrame:
    scale = 100.0 if percent else 1.0
    total = F.sum(measure).over(Window.partitionBy(*keys))
    return df.withColumn(out_col, F.try_divide(F.col(measure).cast("double") * scale, total.cast("double")))


def rank_with_default(df: DataFrame, keys: Sequence[str], order: str, out_col: str,
                      default: int = 99) -> DataFrame:
    """Dense rank of known values; a null value gets ``default``."""
    r = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last(order)))
    return df.withColumn(out_col, F.when(F.col(order).isNull(), F.lit(default)).otherwise(r))


def prefer_variant(df: DataFrame, keys: Sequence[str], variant: str, preferences: Sequence[str]) -> DataFrame:
    """Keep a lone row; otherwise the rows of the first listed variant present."""
    w = Window.partitionBy(*keys)
    rank = F.lit(len(preferences))
    for i, p in reversed(list(enumerate(preferences))):
        rank = F.when(F.col(variant) == p, F.lit(i)).otherwise(rank)
    staged = (df.withColumn("_pref", rank).withColumn("_n", F.count(F.lit(1)).over(w))
              .withColumn("_best", F.min("_pref").over(w)))
    keep = (F.col("_n") == 1) | ((F.col("_pref") == F.col("_best")) & (F.col("_pref") < len(preferences)))
    return staged.where(keep).drop("_pref", "_n", "_best")


def last_active_periods(df: DataFrame, keys: Sequence[str], period: str, n: int) -> DataFrame:
    """Rows of each key from its n-th latest period that has data onwards."""
    active = df.select(*keys, period).distinct()
    ranked = active.withColumn("_k", F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc(period))))
    cut = ranked.where(F.col("_k") == n).select(*keys, F.col(period).alias("_cut"))
    return (df.join(cut, list(keys), "left")
            .where(F.col("_cut").isNull() | (F.col(period) >= F.col("_cut"))).drop("_cut"))


# ---------------------------------------------------------------- sorts and top-k

def sort_and_number(df: DataFrame, keys: Sequence[str], blocks: Sequence[str], within: Sequence[str],
                    out_col: str = "row_no") -> DataFrame:
    """0-based row numbers per key without gaps (see ``gapless_row_number``)."""
    return gapless_row_number(df, keys, blocks, within, out_col)


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The first row of each key in the given total order."""
    return first_per_key(df, keys, order)


def latest_overall(df: DataFrame, col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The single row at the table's latest ``col`` (the top-1 is the point)."""
    return df.orderBy(F.desc(col), *tiebreak).limit(1)


# ------------------------------------------------------------------------- set operations

def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of frames with different columns; missing columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def key_set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).distinct()


def key_set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)
