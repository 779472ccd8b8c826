"""Cost allocation operators: unit rates, pro-rata splits and fixed-share splits.

Pools are rows of (keys..., amount) and drivers rows of (keys..., weight); a
split is a join followed by a window sum over the pool's driver rows, so many
pools are allocated in one pass.  Drivers are aggregates with one row per
cost centre and are small, but nothing here assumes it: Spark picks the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.numbers import safe_rate
from threadmill.functions.text import col_


def per_piece(amount, out_qty) -> Column:
    """amount / pieces; 0 where undefined."""
    return safe_rate(amount, out_qty)


def per_ton(amount, out_kg) -> Column:
    """amount * 1000 / kilograms; 0 where undefined."""
    return safe_rate(amount, out_kg, 1000.0)


def with_unit_rates(df: DataFrame, amount: str = "amount", out_qty: str = "out_qty",
                    out_kg: str = "out_kg") -> DataFrame:
    """Add per_piece and per_ton columns."""
    return df.withColumns({"per_piece": per_piece(amount, out_qty),
                           "per_ton": per_ton(amount, out_kg)})


def allocate_pro_rata(pools: DataFrame, drivers: DataFrame, on: Sequence[str],
                      weight: str, amount: str = "amount", pool_keys: Sequence[str] = ()) -> DataFrame:
    """Split each pool over its matching driver rows as amount * w / sum(w).

    ``pool_keys`` identify a pool (beyond ``on``); the weight sum runs over the
    driver rows joined to that pool.  A pool whose weights sum to zero or null
    gets null amounts, which callers report as unallocated.
    """
    keys = list(on) + [k for k in pool_keys if k not in on]
    joined = pools.join(drivers, list(on), "inner")
    total = F.sum(col_(weight)).over(Window.partitionBy(*keys))
    share = F.try_divide(col_(weight).cast("double"), total.cast("double"))
    return joined.withColumn(amount, col_(amount).cast("double") * share)


def allocate_fixed(pools: DataFrame, shares: Sequence[tuple[str, float]], fraction: float,
                   amount: str = "amount", key: str = "team") -> DataFrame:
    """Give each listed key fraction * percent / 100 of every pool.

    The share table is a literal list, so it is attached as an exploded array
    of structs: a projection, with no join.
    """
    rows = F.array(*[F.struct(F.lit(k).alias(key), F.lit(float(p)).alias("_tm_pct"))
                     for k, p in shares])
    out = pools.select("*", F.inline(rows))
    return out.withColumn(amount, col_(amount).cast("double") * F.lit(fraction)
                          * F.col("_tm_pct") / 100.0).drop("_tm_pct")


def attach_total(df: DataFrame, one_row: DataFrame, name: str) -> DataFrame:
    """Attach the single value of a one-row, one-column aggregate to every row.

    Planned as a scalar subquery: the aggregate runs once and its value is
    inlined, with no join.
    """
    return df.withColumn(name, one_row.scalar())


def spread_over_teams(pools: DataFrame, team_rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pair every pool row with every row of a per-team driver.

    Team drivers hold one row per cost centre, and cost centres come from the
    fixed machine list and a few fixed corrections, so the driver is small by
    construction.  It is gathered once as an array in a scalar subquery and
    inlined into each pool row: a projection, not a join.
    """
    arr = team_rows.agg(F.collect_list(F.struct(*[F.col(c) for c in cols])).alias("a"))
    return pools.select("*", F.inline(arr.scalar()))
