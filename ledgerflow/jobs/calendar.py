"""The reporting calendar the standard jobs run for.

The ledger jobs close January 2018: the balance seed is the snapshot of the
last day of 2017 and Form 101 is reported on the first day of February.
"""

from __future__ import annotations

import datetime as dt

SEED_DAY = dt.date(2017, 12, 31)
MONTH_FIRST = dt.date(2018, 1, 1)
MONTH_LAST = dt.date(2018, 1, 31)
REPORT_DATE = dt.date(2018, 2, 1)


def month_days(first: dt.date = MONTH_FIRST, last: dt.date = MONTH_LAST) -> list[dt.date]:
    n = (last - first).days + 1
    return [first + dt.timedelta(days=i) for i in range(n)]
