"""Calendar parts of zoneless reading times.

Times are ``timestamp_ntz``: the functions here never pass through the
session time zone, so a reading at 01:30 stays in hour 1 on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English day names, Monday first (day_of_week 1 to 7).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Full English month names, January first (month 1 to 12).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts) -> Column:
    """The reading time truncated to its clock hour, still zoneless."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def day_of_week(d) -> Column:
    """Monday 1 ... Sunday 7 (not Spark's ``dayofweek``, where Sunday is 1)."""
    return (F.weekday(_col(d)) + 1).cast("int")


def weekday0(d) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(_col(d)).cast("int")


def is_weekend(d) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.weekday(_col(d)) >= 5, F.lit(1)).otherwise(F.lit(0))


def day_name(d) -> Column:
    """Full English name of the weekday."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), day_of_week(d))


def month_name(month) -> Column:
    """Full English name of a month number."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(month))


def season(month) -> Column:
    """Winter (Dec-Feb), Spring (Mar-May), Summer (Jun-Aug), else Autumn."""
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").otherwise("Autumn"))


def month_key(ts) -> Column:
    """year * 100 + month, the month partition key of stored tables."""
    ts = _col(ts)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def with_calendar(df, ts: str = "reading_datetime", date: str | None = None):
    """Add year, month, day, hour, day_of_week, is_weekend, day_name,
    month_name and season columns derived from ``ts`` (or from ``date``)."""
    base = _col(ts) if date is None else _col(date)
    d = base.cast("date")
    cols = {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_week": day_of_week(d),
        "is_weekend": is_weekend(d),
        "day_name": day_name(d),
        "month_name": month_name(F.month(d)),
        "season": season(F.month(d)),
    }
    if date is None:
        cols["hour"] = F.hour(_col(ts)).cast("int")
    return df.withColumns(cols)
