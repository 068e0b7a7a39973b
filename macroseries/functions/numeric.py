"""Arithmetic of the indicators.

All ratios and percentages divide first and multiply by 100 afterwards, and
round to two decimals by scaling: ``x * 100`` rounded half away from zero,
then divided by 100. A zero or NULL divisor gives NULL instead of an error or
an infinity. Everything here is a built-in Spark expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column) -> Column:
    """Round to a whole number, halves away from zero, as ``round(x, 0)`` does.

    ``round`` writes each double as decimal text first. Here halves are told by
    exact arithmetic, which costs a fraction of that.
    """
    nearest, sign = F.rint(x), F.signum(x)  # rint takes halves to the even neighbour
    return nearest + F.when((x - nearest) * sign == F.lit(0.5), sign).otherwise(F.lit(0.0))


def round2(x: Column) -> Column:
    """Round to two decimals: ``x * 100`` half away from zero, then ``/ 100``.

    Spark's ``round(x, 2)`` works on the decimal text of ``x`` and rounds
    1.005 up; scaling first rounds 100.49999999999999 down, as the indicator
    definition requires. A negative zero result is returned as 0.0.
    """
    return round_half_away(x * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def ratio(x: Column, base: Column) -> Column:
    """``x / base`` rounded to two decimals; NULL for a zero or NULL base."""
    return round2(F.try_divide(x, base))


def pct_change(x: Column, base: Column) -> Column:
    """Signed premium or growth of ``x`` over ``base`` in percent:
    ``(x - base) / base * 100``, rounded to two decimals."""
    return round2(F.try_divide(x - base, base) * F.lit(100.0))


def share_of_total(part: Column, total: Column) -> Column:
    """``part / total * 100`` rounded to two decimals."""
    return round2(F.try_divide(part, total) * F.lit(100.0))


def add_left_to_right(columns) -> Column:
    """Sum of columns added left to right; any NULL makes it NULL."""
    return reduce(add, list(columns))


def exact_mean_of_round2(x: Column) -> Column:
    """Mean of two-decimal values, summed exactly as integer hundredths.

    Summing doubles in whatever order the partitions arrive changes the last
    bits of a mean; summing the integer hundredths and dividing once gives the
    correctly rounded mean regardless of partitioning. NULL values are skipped.
    """
    hundredths = F.round(x * F.lit(100.0), 0).cast("long")
    return F.sum(hundredths) / (F.count(x) * F.lit(100))
