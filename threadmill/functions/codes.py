"""Column functions for ERP codes, encoded dates, calendar fields, bins and number finishing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.text import BLANK_PLACEHOLDER, col_


def clean_string(c, tokens=(BLANK_PLACEHOLDER,)) -> Column:
    """Trim, remove every blank and the listed placeholder tokens; '' becomes null."""
    out = F.regexp_replace(col_(c), " ", "")
    for t in tokens:
        out = F.replace(out, F.lit(t), F.lit(""))
    return F.nullif(out, F.lit(""))


def slice_(c, start: int, stop: int | None = None) -> Column:
    """Zero-based, end-exclusive slice like x[start:stop] (start >= 0)."""
    if stop is None:
        return F.substr(col_(c), F.lit(start + 1))
    return F.substring(col_(c), start + 1, stop - start)


def last_char(c) -> Column:
    return F.substring(col_(c), -1, 1)


def embedded_number(c, start: int, stop: int) -> Column:
    """The integer in characters [start, stop) of a code, or null."""
    return slice_(c, start, stop).try_cast("int")


def decode_fixed_point(c, places: int, precision: int = 38, negate: bool = False) -> Column:
    """An integer with implied decimal places as an exact decimal (places=6 for millionths)."""
    out = (col_(c).cast(f"decimal({precision - places},0)") * F.lit(Decimal(1).scaleb(-places))).cast(
        f"decimal({precision},{places})")
    return -out if negate else out


def decode_source_date(c) -> Column:
    """A (year - 1900) * 1000 + day-of-year number as a date."""
    n = col_(c).cast("int")
    return F.date_add(F.make_date(F.lit(1900) + F.floor(n / 1000).cast("int"), F.lit(1), F.lit(1)),
                      (n % 1000 - 1).cast("int"))


def encode_source_date(c) -> Column:
    return (F.year(col_(c)) - 1900) * 1000 + F.dayofyear(col_(c))


def decode_source_time(c) -> Column:
    """An HHMMSS number as HH:MM:SS text."""
    t = F.lpad(col_(c).cast("string"), 6, "0")
    return F.concat_ws(":", F.substring(t, 1, 2), F.substring(t, 3, 2), F.substring(t, 5, 2))


def parse_month_label(c) -> Column:
    """A label such as 3月2021 as the first day of that month."""
    return F.to_date(col_(c), "M月yyyy")


def is_tuesday_to_saturday(c) -> Column:
    return F.dayofweek(col_(c)).isin(3, 4, 5, 6, 7)


def month_bounds(c) -> tuple[Column, Column]:
    return F.trunc(col_(c), "month"), F.last_day(col_(c))


def right_closed_bin(c, width: float, upper: float) -> Column:
    """Upper edge of the bin (k*width - width, k*width] holding the value; null outside (0, upper]."""
    v = col_(c)
    return F.when((v > 0) & (v <= upper), F.ceil(v / width) * width)


def finite_or_zero(c) -> Column:
    """Replace null, NaN and infinities with 0."""
    v = col_(c).cast("double")
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v)
