"""Helpers comparing Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` with every ``<name>.parquet`` of ``data_dir`` as a view ``<name>``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.quantize(Decimal("0.00000001"))) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("dec", str(Decimal(repr(v)).quantize(Decimal("0.00000001"))))
    if isinstance(v, int):
        return ("dec", str(Decimal(v).quantize(Decimal("0.00000001"))))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff_report(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"rows got={sum(got.values())} want={sum(want.values())}\n"
            f"only in Spark: {extra}\nonly in SQL: {missing}")


def compare_with_sql(df, sql: str, data_dir: str) -> tuple[bool, str]:
    """(equal, report) for a Spark DataFrame against SQL over the same tables."""
    cols, want_rows = duck_rows(sql, data_dir)
    got_rows = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    got, want = multiset(got_rows), multiset(want_rows)
    return got == want, diff_report(got, want)
