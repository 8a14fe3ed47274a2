"""Calendar arithmetic on DateType columns, built from Spark's date functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lit_date(value: dt.date | str) -> Column:
    """A date literal from a date or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def shift_months(d: dt.date, months: int) -> dt.date:
    """A Python date moved by whole calendar months, the day clamped to the month's end."""
    index = d.year * 12 + d.month - 1 + months
    year, month = divmod(index, 12)
    following = dt.date(year + (month + 1) // 12, (month + 1) % 12 + 1, 1)
    return dt.date(year, month + 1, min(d.day, (following - dt.timedelta(days=1)).day))


def month_start(d: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(d, "month")


def calendar_months(start: Column, end: Column) -> Column:
    """Calendar months from start's month to end's month, ignoring the days."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def whole_months(start: Column, end: Column) -> Column:
    """Whole months elapsed from start to end.

    12 times the year difference plus the month difference, less one when end's day of month is
    below start's. Negative when end is before start.
    """
    return calendar_months(start, end) - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)


def months_after(start: Column, k: Column, step: str = "cumulative") -> Column:
    """The k-th monthly date after start.

    ``cumulative``: each date is the previous one plus a month with the day clamped to the month's
    end, so a clamped day never recovers (Jan 31, Feb 28, Mar 28). ``anchored``: start plus k
    months, clamped afresh each time (Jan 31, Feb 28, Mar 31).

    The cumulative day is the smallest month length met on the way, capped by start's day. Only
    starts on the 29th to 31st can clamp, and within 24 months a 28-day February has been met,
    after which the day is fixed; so at most 25 month lengths are compared.
    """
    anchored = F.add_months(start, k)
    if step == "anchored":
        return anchored
    if step != "cumulative":
        raise ValueError(f"unknown step {step!r}")
    day = F.aggregate(
        F.sequence(F.lit(0), F.least(k, F.lit(24))),
        F.dayofmonth(start),
        lambda acc, j: F.least(acc, F.dayofmonth(F.last_day(F.add_months(start, j)))),
    )
    return F.when(F.dayofmonth(start) <= 28, anchored).otherwise(
        F.make_date(F.year(anchored), F.month(anchored), day)
    )


def expand_monthly(
    df: DataFrame,
    start: Column,
    stop: Column,
    index_name: str,
    date_name: str,
    step: str = "cumulative",
) -> DataFrame:
    """One row per monthly date of each row's period, start and stop both inclusive.

    A row whose stop is before its start, or that has a NULL bound, gives no rows. The expansion
    is a narrow ``explode``: no shuffle, and rows stay in their partitions.
    """
    n = calendar_months(start, stop)
    ks = F.when(start <= stop, F.sequence(F.lit(0), n))
    out = df.select("*", F.explode(ks).alias(index_name))
    out = out.withColumn(date_name, months_after(start, F.col(index_name), step))
    return out.where(F.col(date_name) <= stop)
