"""Typing and validating raw extract lines.

Extract lines arrive as text.  Typing binds each column by name: dates go
through the three accepted layouts, identifiers must be digits that fit 64
bits, amounts become money, an empty field is NULL and other text is kept
exactly.  Validation marks each line against the target table's rules
(required columns and maximum text lengths) so that invalid lines are kept
apart with their line numbers rather than failing the whole read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType)

from ledgerflow.functions.codes import empty_to_null, parse_id, parse_number
from ledgerflow.functions.dates import parse_day, strip_blanks
from ledgerflow.schemas import ACCOUNTS, DEAL_INFO, TableSpec


def typed_value(raw: Column, dtype) -> Column:
    """One raw text field as a value of the table type."""
    if isinstance(dtype, DateType):
        return parse_day(raw)
    if isinstance(dtype, LongType):
        return parse_id(raw)
    if isinstance(dtype, IntegerType):
        return parse_id(raw).try_cast("int")
    if isinstance(dtype, DoubleType):
        return parse_number(raw)
    if isinstance(dtype, DecimalType):
        t = strip_blanks(raw)
        return F.when(t != "", t.try_cast(dtype))
    if isinstance(dtype, StringType):
        return empty_to_null(raw)
    return empty_to_null(raw).try_cast(dtype)


def conform(lines: DataFrame, spec: TableSpec, keep: list[str] | None = None,
            defaults: dict | None = None) -> DataFrame:
    """The spec's columns typed from same-named text columns, plus ``keep``.

    Column names match case-insensitively.  A column the lines lack takes
    its default from ``defaults``, else NULL; a column present but empty is
    NULL.  A text column the spec does not know is an error.
    """
    keep = keep or []
    defaults = defaults or {}
    by_name = {c.lower(): c for c in lines.columns}
    known = {f.name for f in spec.schema.fields} | {k.lower() for k in keep}
    unknown = sorted(set(by_name) - known)
    if unknown:
        raise ValueError(f"columns {unknown} are not in {spec.qualified}")
    typed = []
    for f in spec.schema.fields:
        if f.name in by_name:
            value = typed_value(F.col(by_name[f.name]), f.dataType)
        else:
            value = F.lit(defaults.get(f.name)).cast(f.dataType)
        typed.append(value.alias(f.name))
    return lines.select(*[F.col(by_name.get(k.lower(), k)).alias(k) for k in keep], *typed)


def rule_checks(spec: TableSpec) -> Column:
    """True when a typed row meets the spec's required and length rules."""
    ok = F.lit(True)
    for c in spec.required:
        ok = ok & F.col(c).isNotNull()
    for c, n in spec.max_lengths.items():
        ok = ok & (F.col(c).isNull() | (F.length(c) <= n))
    return ok


def readable_numbers(lines: DataFrame, spec: TableSpec) -> Column:
    """True unless a filled field of a number column holds something else, such as ``12,50``."""
    by_name = {c.lower(): c for c in lines.columns}
    ok = F.lit(True)
    for f in spec.schema.fields:
        if f.name in by_name and not isinstance(f.dataType, (StringType, DateType)):
            raw = F.col(by_name[f.name])
            blank = F.coalesce(strip_blanks(raw) == "", F.lit(True))
            ok = ok & (blank | typed_value(raw, f.dataType).isNotNull())
    return ok


def conform_account_lines(feed: DataFrame) -> DataFrame:
    """Account extract lines typed, with ``valid`` per line."""
    typed = conform(feed, ACCOUNTS, keep=["line_no", "file_name"])
    return typed.withColumn("valid", F.coalesce(rule_checks(ACCOUNTS), F.lit(False)))


def conform_deal_lines(feed: DataFrame) -> DataFrame:
    """Deal extract lines typed to the deal table."""
    return conform(feed, DEAL_INFO, keep=["line_no", "file_name"])


def file_verdicts(checked: DataFrame, order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Per file: line count, whether every line is valid, and the first bad line."""
    return (checked.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows_processed"),
                 F.bool_and("valid").alias("file_valid"),
                 F.min(F.when(~F.col("valid"), F.struct(*order))).alias("first_invalid"),
                 F.count_if(~F.col("valid")).alias("invalid_lines")))
