"""Properties checked against brute-force versions on generated small inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_day
from ledgerflow.operators.running import running_with_restarts
from ledgerflow.plans.clients import global_positions

BASE = dt.date(2018, 1, 1)
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

cells = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 12),
              st.one_of(st.none(), st.integers(-500, 500).map(lambda v: Decimal(v) / 4))),
    max_size=40, unique_by=lambda t: (t[0], t[1]))


def brute_force(rows):
    """Day by day: t(d) = coalesce(t(d-1), 0) + x(d); a missing day restarts."""
    out = {}
    for key in {r[0] for r in rows}:
        days = {d: x for k, d, x in rows if k == key}
        for d in sorted(days):
            prev = out.get((key, d - 1)) if (d - 1) in days else None
            x = days[d]
            out[(key, d)] = None if x is None else (prev or 0) + x
    return out


@SLOW
@given(cells)
def test_running_total_matches_a_day_loop(spark, rows):
    df = spark.createDataFrame([(k, BASE + dt.timedelta(days=d), x) for k, d, x in rows],
                               "k int, day date, x decimal(20,2)")
    got = {(r["k"], (r["day"] - BASE).days): r["t"]
           for r in running_with_restarts(df, "k", "day", {"x": "t"}).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert (got[key] is None and value is None) or Decimal(got[key]) == Decimal(value)


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 10 ** 6)),
                max_size=60, unique_by=lambda t: t[1]))
def test_positions_follow_the_sort_order(spark, rows):
    df = spark.createDataFrame(rows, "a int, id long").repartition(3)
    got = {r["id"]: r["position"] for r in
           global_positions(df, [F.col("a").asc_nulls_last(), F.col("id").asc()]).collect()}
    ordered = sorted(rows, key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0, t[1]))
    assert got == {row_id: i + 1 for i, (_, row_id) in enumerate(ordered)}


LAYOUTS = ("%Y-%m-%d", "%d.%m.%Y", "%d-%m-%Y")


@SLOW
@given(st.lists(st.tuples(st.dates(dt.date(1900, 1, 1), dt.date(2999, 12, 31)),
                          st.sampled_from(LAYOUTS), st.sampled_from(["", " ", "\t", " \t"])),
                min_size=1, max_size=30))
def test_every_layout_parses_back_to_its_day(spark, items):
    texts = [(pad + d.strftime(fmt) + pad, d) for d, fmt, pad in items]
    df = spark.createDataFrame(texts, "raw string, want date")
    assert all(r["got"] == r["want"] for r in
               df.select("want", parse_day("raw").alias("got")).collect())
