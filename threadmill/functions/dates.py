"""Calendar helpers: local portal time, month bounds and microsecond gaps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.text import col_

# The portal logs in UTC; the plant's local day is UTC+8.
LOCAL_OFFSET_HOURS = 8
MICROS_PER_MINUTE = 60_000_000


def to_local(ts) -> Column:
    """UTC timestamp shifted to plant local time (UTC+8)."""
    return col_(ts) + F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")


def micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp (NTZ or LTZ, session UTC)."""
    return F.unix_micros(col_(ts).cast("timestamp"))


def gap_micros(start, end) -> Column:
    """end - start in integer microseconds (exact, unlike double seconds)."""
    return micros(end) - micros(start)


def month_start(d) -> Column:
    return F.trunc(col_(d), "month")


def first_of_month(d: _dt.date) -> _dt.date:
    return d.replace(day=1)


def add_months(d: _dt.date, n: int) -> _dt.date:
    y, m = divmod(d.year * 12 + (d.month - 1) + n, 12)
    return _dt.date(y, m + 1, 1).replace(day=min(d.day, _days_in_month(y, m + 1)))


def _days_in_month(y: int, m: int) -> int:
    nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
    return (nxt - _dt.timedelta(days=1)).day


def as_date(value) -> _dt.date:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def in_closed_range(c, lo, hi) -> Column:
    """lo <= c <= hi with either bound optional."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col_(c) >= F.lit(as_date(lo)))
    if hi is not None:
        cond = cond & (col_(c) <= F.lit(as_date(hi)))
    return cond
