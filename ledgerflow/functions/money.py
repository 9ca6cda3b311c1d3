"""Money arithmetic.

Money is ``decimal(23,8)``.  Source amounts and rates arrive as doubles; a
double becomes money by rounding its decimal text half away from zero.  A
rate is taken as ``decimal(14,8)`` so that money times rate fits Spark's
38-digit limit exactly (``decimal(38,16)``) before it is rounded back to 8
places; no digit is lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)


def to_money(col: Column | str) -> Column:
    """A double or decimal amount as ``decimal(23,8)``, half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def convert(amount: Column, rate: Column) -> Column:
    """``amount * rate`` rounded to 8 places; NULL if either is NULL."""
    return (amount.cast(MONEY) * rate.cast(RATE)).cast(MONEY)
