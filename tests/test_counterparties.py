"""Counterparty sketches, the correspondence matrix, linked clients and joins on heavy keys."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerflow.jobs import counterparties as jobs
from ledgerflow.operators.skew import heavy_keys, join_by_weight
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans.clients import linked_clients
from ledgerflow.plans.counterparties import correspondence_matrix, counterparty_counts
from ledgerflow.schemas import DAILY_COUNTERPARTIES
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import SourceTables
from tests.builders import D, posting, postings


def test_counts_are_close_in_every_range(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = defaultdict(set)
    for r in SourceTables(spark, folder).postings.select("oper_date", "credit_account_rk", "debet_account_rk").distinct().collect():
        for first, last in jobs.RANGES:
            if first <= r[0] <= last:
                exact[first, last, r[1]].add(r[2])
                exact[first, last, r[2]].add(r[1])
    got = {tuple(r)[:3]: r[3] for r in jobs.counterparty_counts(spark, folder).collect()}
    assert got.keys() == exact.keys()
    off = {k: abs(got[k] - len(v)) for k, v in exact.items()}
    assert all(n <= max(1, 0.15 * len(exact[k])) for k, n in off.items())
    assert sum(n <= max(1, 0.05 * len(exact[k])) for k, n in off.items()) >= 0.99 * len(off)
    assert max(map(len, exact.values())) > 1000


def test_a_new_day_leaves_the_others_alone(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-counterparties"))
    jobs.add_counterparty_days(wh, postings(spark, [posting(D(2018, 1, 1), 1, 2, 1.0, 1.0), posting(D(2018, 1, 1), 1, 3, None, 1.0)]))
    jobs.add_counterparty_days(wh, postings(spark, [posting(D(2018, 1, 2), 2, 1, 1.0, 1.0), posting(D(2018, 1, 2), 4, 4, 1.0, 1.0)]))
    days = [(D(2018, 1, 1), D(2018, 1, 2)), (D(2018, 1, 2), D(2018, 1, 2)), (D(2018, 2, 1), D(2018, 2, 2))]
    got = {(r[0].day, r[2]): r[3] for r in counterparty_counts(wh.read(DAILY_COUNTERPARTIES), days).collect()}
    assert got == {(1, 1): 2, (1, 2): 1, (1, 3): 1, (1, 4): 1, (2, 1): 1, (2, 2): 1, (2, 4): 1}


def test_matrix_adds_up_to_the_pairs(spark, small_dir):
    pairs = jobs.ledger_correspondence(spark, small_dir)
    matrix = correspondence_matrix(pairs)
    cells = [v for r in matrix.collect() for v in tuple(r)[1:] if v is not None]
    assert sum(cells) == pairs.agg(F.sum("debet_amount_rub")).first()[0]
    assert matrix.count() == pairs.select("debet_ledger_account").distinct().count()


def test_clients_link_through_long_chains_and_common_values(spark):
    rng = random.Random(6)
    # made-up clients: a chain by accounts, a crowd at one address, and random links
    rows = [(i, i // 2, None, None) for i in range(300)] + [(i, (i + 1) // 2, None, "") for i in range(300)]
    rows += [(i, None, 7, f"id{i}") for i in range(1000, 3000)] + [(None, 3, 7, "x"), (5000, None, None, " \t"), (5001, None, None, " \t")]
    rows += [(rng.randrange(6000, 6300), rng.randrange(7000, 7250), None, None) for _ in range(300)]
    group = {c: c for c, *_ in rows if c is not None}

    def root(c):
        while group[c] != c:
            c = group[c]
        return c

    first = {}
    for c, *values in rows:
        for kind, value in enumerate(values):
            if c is not None and value is not None and str(value).strip():
                a, b = sorted((root(c), root(first.setdefault((kind, value), c))))
                group[b] = a
    sizes = defaultdict(int)
    for c in group:
        sizes[root(c)] += 1
    table = spark.createDataFrame(rows, "client_rk long, account_rk long, address_rk long, client_id string")
    got = [tuple(r) for r in linked_clients(table.select("client_rk", "account_rk"), table).collect()]
    assert sorted(got) == sorted((c, root(c), sizes[root(c)]) for c in group)


def test_heavy_keys_join_like_others(spark):
    rows = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(3000)] + [(None, -1)], "k int, v int")
    lookup = spark.createDataFrame([(1, "one"), (9, "nine"), (9, "neuf"), (None, "none")], "k int, name string")
    assert heavy_keys(rows, "k", 100) == [1]
    want = rows.join(lookup, "k", "left")
    for heavy in (None, [1], []):
        assert sorted(map(str, join_by_weight(rows, lookup, "k", heavy=heavy).collect())) == sorted(map(str, want.collect()))
