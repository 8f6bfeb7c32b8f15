"""Aggregate and arithmetic expressions with exact, order-free results.

Sums of doubles depend on the order in which partitions are combined, so the
same query could return different last digits on different cluster layouts.
Money and measures are therefore summed as ``decimal(28,12)``: exact addition,
independent of partitioning, cast back to double at the end.  Means are such a
sum divided by the count.  Time differences are summed as whole microseconds.

Every formula here has a SQL twin in the SQL statements kept beside each
report, so both engines perform the same IEEE operations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(28,12)"
MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c: str | Column) -> Column:
    """A measure as an exact decimal, ready to be summed."""
    return col_(c).cast(SUM_TYPE)


def dec_sum(c: str | Column) -> Column:
    """Exact decimal sum (keep it decimal while partial sums are combined)."""
    return F.sum(dec(c))


def exact_sum(c: str | Column) -> Column:
    """Sum of a double measure, exact and independent of partitioning."""
    return F.sum(dec(c)).cast("double")


def exact_avg(c: str | Column) -> Column:
    """Mean of the non-null values of a double measure; null when none."""
    return F.try_divide(exact_sum(c), F.count(col_(c)))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den)


def round_half_away(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals.

    ``sign(x) * floor(|x| * 10^p + 0.5) / 10^p``; adding 0.0 turns a negative
    zero into zero.  Spelled out so that SQL engines give the same digits.
    """
    x = col_(c)
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale + 0.0


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def floor_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days of 24 hours, floored (negative spans go down)."""
    return F.floor(micros_between(start, end) / float(MICROS_PER_DAY)).cast("bigint")


def micros_sum(c: str | Column) -> Column:
    """Overflow-safe exact sum of a microsecond count."""
    return F.sum(col_(c).cast("decimal(20,0)"))


def clock_hour(c: str | Column) -> Column:
    """The clock hour of a time without a zone, whatever the session's time zone."""
    t = col_(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))
