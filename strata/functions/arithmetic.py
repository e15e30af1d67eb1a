"""Exact ratios and rounding.

Spark divides two ``decimal(38, 4)`` values to six places and then rounds
again, which can round twice (12.344995 -> 12.345 -> 12.35).  Doubles are no
better.  The helpers here compute ``round(num / den, places)`` half away from
zero in integer arithmetic on ``decimal(38, 0)``, so the result is exact and
equal in every engine that can do integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(amount: str | Column, scale: int = 4) -> Column:
    """A decimal with ``scale`` places as the integer ``amount * 10**scale``."""
    return (_col(amount) * F.lit(10**scale)).cast("decimal(38,0)")


def exact_round_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` must be integral (``bigint`` or ``decimal(p, 0)``).
    The result is ``decimal(38, places)``; NULL when either side is NULL or the
    denominator is zero, never an error under ANSI mode.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    abs_d = F.abs(d)
    doubled = F.abs(n) * F.lit(2 * 10**places).cast("decimal(20,0)")
    # (2|n|10^k + |d|) div (2|d|) is |n/d| * 10^k rounded half up.
    q = _integral_div(doubled + abs_d, abs_d * F.lit(2).cast("decimal(1,0)"))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    scaled = signed.cast("decimal(38,0)") / F.lit(10**places).cast("decimal(38,0)")
    return F.when(d != 0, scaled.cast(f"decimal(38,{places})"))


def _integral_div(a: Column, b: Column) -> Column:
    """Integer division ``a div b`` for non-negative integral decimals."""
    # Decimal division may round the quotient up across an integer, so the
    # floor is corrected by one when it overshoots.
    f = F.floor(a / b).cast("decimal(38,0)")
    return f - F.when(f * b > a, F.lit(1)).otherwise(F.lit(0))


def percent_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``100 * num / den`` for two amounts of scale 4, exactly rounded."""
    return exact_round_ratio(unscaled(num) * F.lit(100), unscaled(den), places)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed calendar days from ``start`` to ``end``; negatives are kept."""
    return F.datediff(_col(end), _col(start))
