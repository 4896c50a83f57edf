"""Exact money, return and mean arithmetic.

Amounts in the catalogue are millions of dollars with two decimal places.
Arithmetic that must round "half away from zero" is done on exact integers
(hundredths, ten-thousandths, millionths) or decimals so that the result
does not depend on binary floating point, on ANSI mode or on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def units(c: str | Column, scale: int) -> Column:
    """A double as an exact integer count of 10**-scale units (decimal(38,0))."""
    return F.round(_col(c) * F.lit(10**scale)).cast(_BIG)


def _idiv(x: Column, y: Column) -> Column:
    """Exact floor division of a non-negative decimal by a positive one."""
    return ((x - F.pmod(x, y)) / y).cast(_BIG)


def round_units(total: Column, divisor: Column, scale: int, places: int) -> Column:
    """total / divisor (both integer units at `scale`) rounded half away from zero.

    Returns a double with `places` decimals; null when divisor is 0 or null.
    """
    d = divisor.cast(_BIG) * F.lit(10 ** (scale - places)).cast(_BIG)
    t = total.cast(_BIG)
    q = _idiv(F.abs(t) * 2 + d, d * 2)
    val = (F.signum(t).cast(_BIG) * q / F.lit(10**places)).cast("double")
    return F.when(d > 0, val)


def exact_mean(c: str | Column, places: int, scale: int = 6) -> Column:
    """Aggregate: exact mean of non-null values rounded half away from zero."""
    c = _col(c)
    return round_units(F.sum(units(c, scale)), F.count(c), scale, places)


def exact_sum(c: str | Column, places: int = 2, scale: int = 2) -> Column:
    """Aggregate: exact sum of non-null values, rounded; null if none."""
    c = _col(c)
    return round_units(F.sum(units(c, scale)), F.lit(1), scale, places)


def dollars_to_musd(dollars: str | Column) -> Column:
    """Whole dollars to millions, rounded half away from zero to 2 places."""
    d = _col(dollars).cast(_BIG)
    return round_units(d, F.lit(1), 6, 2)


def profit_musd(revenue: str | Column, budget: str | Column) -> Column:
    """revenue - budget on the 2-place values; null if either is null."""
    return round_units(units(revenue, 2) - units(budget, 2), F.lit(1), 2, 2)


def roi(revenue: str | Column, budget: str | Column) -> Column:
    """revenue / budget rounded to 4 places; null unless budget > 0.

    A gross multiple: 1.0 is break-even.
    """
    b = _col(budget)
    r_units = units(revenue, 2) * F.lit(10**4)
    return F.when(b > 0, round_units(r_units, units(b, 2), 4, 4))
