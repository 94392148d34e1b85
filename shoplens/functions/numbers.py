"""Money rounding and percentages, computed exactly.

Totals are summed as decimals, rounded half away from zero to cents and only
then turned into doubles.  Percentages and ratios are rounded with integer
arithmetic on counts or cents: ``round(m x n / d)`` half away from zero is
``sign(n) sign(d) floor((2 m |n| + |d|) / (2 |d|))``, and the floor is taken
with a remainder, so no quotient is ever cut to a fixed number of digits
first (which can turn 78.99499... into 78.995 and then 79.00).  A zero or
NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money after rounding to cents; wide enough for any sum of order lines.
CENTS = "decimal(32,2)"
# Integer counts used in percentages.
COUNT = "count"
WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(amount: Column | str) -> Column:
    """Round a decimal amount half away from zero to cents."""
    return F.round(_col(amount), 2).cast(CENTS)


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def _whole(c: Column, kind: str) -> Column:
    """A count, or a cent-rounded amount as whole cents, as an exact integer decimal."""
    if kind == COUNT:
        return c.cast(WHOLE)
    return (c.cast(CENTS) * F.lit(100)).cast(WHOLE)


def rounded_ratio(n: Column, d: Column, multiplier: int) -> Column:
    """round(multiplier x n / d) half away from zero, as a long; NULL when d is 0 or NULL."""
    an, ad = F.abs(n), F.abs(d)
    a = an * F.lit(2 * multiplier).cast(WHOLE) + ad
    b = ad * F.lit(2).cast(WHOLE)
    q = ((a - a % b) / b).cast("long")
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, (q * sign).cast("long"))


def percent(part: Column | str, whole: Column | str, kind: str = COUNT) -> Column:
    """round(100 x part / whole, 2) half away from zero, as a double; NULL when whole is 0 or NULL.

    ``kind`` says what the operands are: ``COUNT`` for integer counts,
    ``CENTS`` for amounts already rounded to cents.
    """
    n, d = _whole(_col(part), kind), _whole(_col(whole), kind)
    return rounded_ratio(n, d, 10_000).cast("double") / F.lit(100.0)


def change_percent(current: Column | str, previous: Column | str, kind: str = CENTS) -> Column:
    """round((current / previous - 1) x 100, 2); NULL when previous is 0 or NULL.

    Computed as 100 x (current - previous) / previous, the same value.
    """
    c, p = _whole(_col(current), kind), _whole(_col(previous), kind)
    return rounded_ratio(c - p, p, 10_000).cast("double") / F.lit(100.0)


def money_per(amount: Column | str, count: Column | str) -> Column:
    """round(amount / count, 2) for a cent-rounded amount and a count, as a double."""
    return rounded_ratio(_whole(_col(amount), CENTS), _whole(_col(count), COUNT), 1).cast("double") \
        / F.lit(100.0)
