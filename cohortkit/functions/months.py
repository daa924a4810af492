"""Month arithmetic: month keys, 'yyyy/MM' labels, month ages, clock shifts.

Grouping and joining use first-of-month dates; the text label is applied only
for output, so Spark groups on compact dates rather than on formatted strings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

#: Report date of the billing jobs, as a UTC wall-clock time.
REPORT_AS_OF = dt.datetime(2018, 5, 30, 12, 0, 0)


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: ColumnLike) -> Column:
    """First day of the month of a date or timestamp, as a date; NULL stays NULL."""
    return F.trunc(_col(c), "month")


def month_label(c: ColumnLike) -> Column:
    """The month of a date or timestamp written 'yyyy/MM'; NULL stays NULL."""
    return F.date_format(month_start(c), "yyyy/MM")


def month_age(start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``.

    31 January to 1 February is 1, and a later day in the same month is 0.
    """
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-free timestamp literal of a wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_of_literal(as_of: dt.datetime | Column) -> Column:
    """The report clock as a zone-free timestamp: a literal, or the column itself where rows have clocks of their own."""
    return as_of if isinstance(as_of, Column) else ntz_literal(as_of)


def shift(c: ColumnLike, months: int = 0, days: int = 0) -> Column:
    """Add whole months first (clamping the day to the month's end), then days.

    The time of day is kept. From 30 May, minus 3 months then plus 1 day is
    1 March; the other order would give 28 February.
    """
    out = _col(c)
    if months:
        out = out + F.make_ym_interval(F.lit(0), F.lit(months))
    if days:
        out = out + F.make_dt_interval(F.lit(days))
    return out


def grace_cutoff(as_of: dt.datetime | Column) -> Column:
    """Oldest subscription end still inside the three-month grace period."""
    return shift(as_of_literal(as_of), months=-3, days=1)


def local_date_text(as_of: dt.datetime, zone: str = "UTC") -> Column:
    """The report date in time zone ``zone`` as 'yyyy-MM-dd' text, for comparisons with stored date text.

    ``as_of`` is a UTC wall-clock time; the date is taken after converting it
    to ``zone``, as a server clock in that zone would print it.
    """
    if zone == "UTC":
        return F.lit(as_of.strftime("%Y-%m-%d"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), as_of_literal(as_of))
    return F.date_format(local, "yyyy-MM-dd")


def month_sequence(start: ColumnLike, end: ColumnLike) -> Column:
    """Array of first-of-month dates from ``start``'s month to ``end``'s month inclusive.

    Callers must drop rows where the start month is after the end month first,
    because ``sequence`` rejects a positive step that cannot reach the end.
    """
    return F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))
