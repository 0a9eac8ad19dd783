"""Date parsing and guards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_to_date(c, strict: bool = False) -> Column:
    """Parse a ``yyyymmdd`` integer.

    NULL when the value is missing, not positive or not eight digits long.
    An impossible calendar day (Feb 30, month 13) gives NULL, or raises when
    ``strict`` is set.  The date is built from its integer parts, which is
    several times cheaper than formatting the number as text and parsing it.
    The expression is short on purpose: filters repeat it for every date they
    compare, and the JVM does not compile very long generated methods.
    """
    c = _col(c)
    eight_digits = c.between(10_000_000, 99_999_999)
    if strict:
        return F.when(eight_digits, F.to_date(c.cast("string"), "yyyyMMdd"))
    year, month, day = F.call_function("div", c, F.lit(10_000)), F.call_function("div", c, F.lit(100)) % 100, c % 100
    midnight = F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(eight_digits, midnight.cast("date"))


def null_future_date(c, as_of) -> Column:
    """Keep dates up to ``as_of``; later ones become NULL."""
    c = _col(c)
    return F.when(c.cast("timestamp_ntz") <= F.lit(as_of).cast("timestamp_ntz"), c)


def to_day(c) -> Column:
    """Drop the time of day."""
    return _col(c).cast("date")


def whole_years(born, on) -> Column:
    """Completed years between two dates (an age)."""
    born, on = _col(born), _col(on)
    years = F.year(on) - F.year(born)
    birthday_ahead = ((F.month(on) < F.month(born))
                      | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))))
    return years - F.when(birthday_ahead, 1).otherwise(0)
