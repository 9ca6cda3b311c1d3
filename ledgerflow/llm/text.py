"""Text and array expressions that run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"
_SEPARATOR_RUN = r"[\x20\x09-\x0D]+"
_BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words between separator runs; NULL and blank text have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SEPARATOR_RUN), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words, as a long; 0 for NULL."""
    return F.size(words(text)).cast("long")


def total(values: Column) -> Column:
    """Sum of an array of longs; 0 when it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def _running_from(values: Column, start: Column) -> Column:
    steps = F.aggregate(values, F.array(start),
                        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
    return F.slice(steps, 2, F.greatest(F.size(values), F.lit(1)))


def running_sum(values: Column) -> Column:
    """Running totals of an array of longs.

    Works in blocks, so that arrays of a million entries don't take quadratic time.
    """
    def in_blocks(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(v), F.lit(_BLOCK)),
                             lambda at: F.slice(v, at, _BLOCK))
        def joined(b: Column) -> Column:
            ends = _running_from(F.transform(b, total), F.lit(0).cast("long"))
            return F.flatten(F.zip_with(b, ends, lambda one, end: _running_from(one, end - total(one))))
        return bind(blocks, joined)

    return bind(values, lambda v: F.when(F.size(v) > 0, in_blocks(v))
                .otherwise(F.array().cast("array<bigint>")))
