"""Number finishing: half-even rounding, safe rates and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.text import col_


def round2_half_even(x) -> Column:
    """Round a double to 2 places half-even on the scaled value: rint(100 x) / 100.

    ``bround`` works on the decimal expansion and rounds 1.015 up; the reports
    round the binary double, which gives 1.01.
    """
    return F.rint(col_(x).cast("double") * 100.0) / 100.0


def zero_to_null(x) -> Column:
    return F.when(col_(x) != 0, col_(x))


def safe_rate(num, den, scale: float = 1.0) -> Column:
    """num * scale / den as a double; 0 where the divisor is 0 or null."""
    n = col_(num).cast("double") * F.lit(float(scale))
    d = col_(den).cast("double")
    return F.coalesce(F.try_divide(n, F.when(d != 0, d)), F.lit(0.0))


def sum_or_zero(x) -> Column:
    """Sum that is 0 (not null) over an empty or all-null group."""
    return F.coalesce(F.sum(col_(x)), F.lit(0))


def dec(x, p: int = 38, s: int = 6) -> Column:
    return col_(x).cast(f"decimal({p},{s})")
