"""Date texts from extracts and reporting periods.

Extract files write days in three layouts: ``yyyy-MM-dd``, ``dd.MM.yyyy`` and
``dd-MM-yyyy``.  A text is trimmed of spaces and tabs, must match one layout
exactly (two-digit day and month, four-digit year) and be a real calendar
day; anything else is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted day layouts: (shape of the trimmed text, Spark datetime pattern).
DAY_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z", "dd.MM.yyyy"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Leading and trailing spaces and tabs removed; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(" \t"))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty after trimming."""
    t = strip_blanks(c)
    return t.isNull() | (t == "")


def date_layout(c: Column | str) -> Column:
    """The layout whose shape the trimmed text has, else NULL (shape only)."""
    t = strip_blanks(c)
    expr = None
    for shape, layout in DAY_LAYOUTS:
        expr = (F.when(t.rlike(shape), F.lit(layout)) if expr is None
                else expr.when(t.rlike(shape), F.lit(layout)))
    return expr


def parse_day(c: Column | str) -> Column:
    """The day a text names in one of the accepted layouts, else NULL."""
    t = strip_blanks(c)
    expr = None
    for shape, layout in DAY_LAYOUTS:
        parsed = F.try_to_date(t, layout)
        expr = (F.when(t.rlike(shape), parsed) if expr is None
                else expr.when(t.rlike(shape), parsed))
    return expr


def reporting_period(report_date: Column | str) -> tuple[Column, Column, Column]:
    """(from_date, to_date, balance_in_date) of the month before the report date.

    Any day of a month gives the previous calendar month: its first day, its
    last day, and the day before its first day.
    """
    r = _col(report_date)
    this_month = F.trunc(r, "month")
    from_date = F.add_months(this_month, -1)
    to_date = F.date_sub(this_month, 1)
    return from_date, to_date, F.date_sub(from_date, 1)


def period_of(report_date: dt.date) -> tuple[dt.date, dt.date]:
    """Python form of :func:`reporting_period` for job parameters."""
    first = report_date.replace(day=1)
    to_date = first - dt.timedelta(days=1)
    return to_date.replace(day=1), to_date


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
