"""Strict parsing of the text dates and event times the raw tables carry.

A value is valid only when it is written exactly in the layout and names a
real calendar day and time; everything else (NULL, empty text, ``0000-00-00``,
``2023-02-29``, ``20230305``, ``dd/MM/yyyy``) becomes NULL.  The regular
expression pins the layout and Spark's native string cast (``try_cast``)
checks the calendar; the cast is several times faster than pattern-based
parsing and, behind the layout check, accepts exactly the same values.  No
value can raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day written yyyy-MM-dd: four-digit year, two-digit month and day, and nothing after it.
DAY_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An event time yyyy-MM-dd HH:mm:ss with an optional dot and 1 to 6 digits.
EVENT_TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_day(text: Column | str) -> Column:
    """True when ``text`` is a real calendar day written yyyy-MM-dd."""
    return parse_day(text).isNotNull()


def parse_day(text: Column | str) -> Column:
    """DATE of a yyyy-MM-dd text, NULL when the text is not a valid day."""
    t = _col(text)
    return F.when(t.rlike(DAY_LAYOUT), t.try_cast("date"))


def parse_event_time(text: Column | str) -> Column:
    """TIMESTAMP of a yyyy-MM-dd HH:mm:ss[.ffffff] text read as UTC wall time.

    The zone designator appended before parsing makes the result independent
    of the session time zone; fractions are kept to the microsecond.
    """
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_LAYOUT), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def month_text(day: Column | str) -> Column:
    """yyyy-MM of a DATE or TIMESTAMP column."""
    return F.date_format(_col(day), "yyyy-MM")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_month(ts: Column | str) -> Column:
    """yyyy-MM of a TIMESTAMP's UTC date."""
    return month_text(utc_day(ts))
