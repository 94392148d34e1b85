"""Ages in whole years and the two age-band rules the analyses use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The day ages are taken on in every age-based analysis.
AS_OF_DATE = dt.date(2024, 6, 30)

# Age bands, inclusive on both ends, in the order they are tested.
AGE_BANDS = (("18-30", 18, 30), ("31-40", 31, 40), ("41-50", 41, 50), ("51-60", 51, 60))
# Label for ages above the last band.
OLDEST_BAND = "60+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(date_of_birth: Column | str, as_of: dt.date | Column = AS_OF_DATE) -> Column:
    """Whole years completed from ``date_of_birth`` to ``as_of``.

    A birthday counts once its month and day have been reached, so a 29
    February birthday completes on 1 March in years without that day.
    """
    dob = _col(date_of_birth)
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of)
    before_birthday = (F.month(ref) * 100 + F.dayofmonth(ref)) < (F.month(dob) * 100 + F.dayofmonth(dob))
    return (F.year(ref) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(age: Column | str, fallback: str | None = None) -> Column:
    """Band label of an age; ages over 60 are ``60+``.

    ``fallback`` labels everything else - under 18 or unknown.  The funnel
    analyses leave those NULL; the sales analyses fold them into ``60+``.
    """
    a = _col(age)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = a.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when(a > AGE_BANDS[-1][2], OLDEST_BAND)
    return expr.otherwise(F.lit(fallback).cast("string"))
