"""Parsers for spreadsheet cells: status words, entry dates, quantities, month headers.

Each parser is a Spark expression, so it runs inside whole-stage code generation
and never calls Python per row. Unparseable text becomes NULL (or 0 for
quantities), and the validation job reports where that would stop a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.months import ColumnLike, _col

# Status codes of a contract.
ACTIVE, CANCELLED, WITHDRAWN = 1, 2, 3

# Upper-cased status words and the codes they map to; any other text is active.
CANCELLED_WORDS = ("CANCELADO",)
WITHDRAWN_WORDS = ("DESISTENCIA", "DESISTÊNCIA")

# Portuguese month abbreviations, January to December, as used in sheet headers.
MONTH_NAMES = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")

# A whole number as the sheet load accepts it: optional white space, optional sign,
# ASCII digits, optional white space.
INTEGER_TEXT = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$"

# Day-first dates (d/M/yyyy or d/M/yy) and ISO dates, each with an optional time.
_TIME = r"( [0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})" + _TIME + r"\z"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME + r"\z"

#: Two-digit years below this value are read as 20yy, others as 19yy (1930-2029).
TWO_DIGIT_YEAR_PIVOT = 30


def status_code(c: ColumnLike) -> Column:
    """Contract status from its sheet text: upper-cased, not trimmed.

    'CANCELADO' is cancelled, 'DESISTENCIA' or 'DESISTÊNCIA' withdrawn, and
    everything else, including blank text and 'cancelado ', is active.
    """
    u = F.upper(_col(c))
    return (
        F.when(u.isin(list(CANCELLED_WORDS)), F.lit(CANCELLED))
        .when(u.isin(list(WITHDRAWN_WORDS)), F.lit(WITHDRAWN))
        .otherwise(F.lit(ACTIVE))
        .cast("int")
    )


def parse_int_text(c: ColumnLike) -> Column:
    """The text as a 32-bit integer, or NULL when it is not a whole number that fits."""
    x = _col(c)
    digits = F.regexp_extract(x, INTEGER_TEXT, 1)
    return F.when(x.rlike(INTEGER_TEXT), digits.try_cast("int"))


def parse_quantity(c: ColumnLike) -> Column:
    """Monthly quantity of a cell: the whole number it holds, else 0."""
    return F.coalesce(parse_int_text(c), F.lit(0)).cast("int")


def parse_entry_date(c: ColumnLike) -> Column:
    """Entry date of a contract from its sheet text, as a zone-free timestamp.

    Accepts d/M/yyyy, d/M/yy (years 1930-2029) and yyyy-MM-dd, each optionally
    followed by ' HH:mm' or ' HH:mm:ss'. Blank text and anything else give NULL;
    ``bad_entry_date`` tells the two apart. The day-first form is rewritten to
    year-month-day text, then a checked cast rejects impossible dates and times.
    """
    x = _col(c)
    year = F.regexp_extract(x, DAY_FIRST_DATE, 3)
    century = F.when(year.try_cast("int") < TWO_DIGIT_YEAR_PIVOT, F.lit("20")).otherwise(F.lit("19"))
    full_year = F.when(F.length(year) == 2, F.concat(century, year)).otherwise(year)
    day_first = F.concat(full_year, F.lit("-"), F.regexp_extract(x, DAY_FIRST_DATE, 2), F.lit("-"),
                         F.regexp_extract(x, DAY_FIRST_DATE, 1), F.regexp_extract(x, DAY_FIRST_DATE, 4))
    ts = (F.when(x.rlike(DAY_FIRST_DATE), day_first.try_cast("timestamp_ntz"))
          .when(x.rlike(ISO_DATE), x.try_cast("timestamp_ntz")))
    return F.when(F.year(ts) >= 1, ts)


def bad_entry_date(c: ColumnLike) -> Column:
    """The text is not blank, yet no accepted date form reads it."""
    from cohortkit.functions.text import is_blank

    return ~is_blank(c) & parse_entry_date(c).isNull()


def header_year(header: ColumnLike) -> Column:
    """Year of a month header '<year>/<mon>': the integer before the first '/', from 1 to 9999."""
    year = parse_int_text(F.split(_col(header), "/", -1).getItem(0))
    return F.when(year.between(1, 9999), year)


def header_month(header: ColumnLike) -> Column:
    """Month number of a month header from its second '/'-part, any case, untrimmed."""
    part = F.lower(F.get(F.split(_col(header), "/", -1), 1))
    mapping = F.create_map(*[x for i, m in enumerate(MONTH_NAMES) for x in (F.lit(m), F.lit(i + 1))])
    return F.when(part.isin(list(MONTH_NAMES)), F.try_element_at(mapping, part))


def header_period(header: ColumnLike) -> Column:
    """First day of the month a month header names, or NULL if it names none."""
    y, m = header_year(header), header_month(header)
    return F.when(y.isNotNull() & m.isNotNull(), F.make_date(y, m, F.lit(1)))
