"""A worked example of the ledger marts, computed by hand, in both meanings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.plans import ledger as L
from tests.builders import D, account, accounts, ledger, posting, postings, rate, rates, snapshot

FIRST, LAST, SEED, REPORT = D(2018, 1, 1), D(2018, 1, 31), D(2017, 12, 31), D(2018, 2, 1)
# Made-up accounts: a rouble asset, a dollar liability and a rouble asset under
# the old rouble code.
ACCOUNTS = [account(1, "30102810000000000001", "А", 1, "810"),
            account(2, "40702840000000000002", "П", 2, "840"),
            account(3, "20202643000000000003", "А", 1, "643")]


@pytest.fixture(scope="module")
def golden(spark):
    acc = accounts(spark, ACCOUNTS)
    snap = snapshot(spark, [{"on_date": SEED, "account_rk": 1, "currency_rk": 1, "balance_out": 1000.0},
                            {"on_date": SEED, "account_rk": 2, "currency_rk": 2, "balance_out": 10.0},
                            {"on_date": SEED, "account_rk": 3, "currency_rk": 1, "balance_out": 5.0}])
    rts = rates(spark, [rate(2, D(2017, 12, 1), D(2018, 1, 9), 50.0),
                        rate(2, D(2018, 1, 10), D(2018, 1, 31), 60.0)])
    posts = postings(spark, [posting(D(2018, 1, 9), 2, 1, 2.0, 100.0),
                             posting(D(2018, 1, 9), 2, 1, 4.0, 200.0),
                             posting(D(2018, 1, 9), 1, 2, 50.0, 1.0),
                             posting(D(2018, 1, 15), 2, 1, 1.0, 60.0)])
    chart = ledger(spark, [{"chapter": "А", "ledger_account": n, "start_date": D(2014, 1, 1)}
                           for n in (30102, 40702, 20202)])
    return acc, snap, rts, posts, chart


def _money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.00000001"))


def _by_key(df, key, cols):
    return {tuple(r[k] for k in key): tuple(_money(r[c]) for c in cols) for r in df.collect()}


def test_turnover_documented(golden):
    acc, _, rts, posts, _ = golden
    got = _by_key(L.account_turnover(posts, acc, rts, FIRST, LAST), ["on_date", "account_rk"],
                  ["credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"])
    m = _money
    assert got == {
        (D(2018, 1, 9), 1): (m(50), m(50), m(300), m(300)),
        (D(2018, 1, 9), 2): (m(6), m(300), m(1), m(50)),
        (D(2018, 1, 15), 1): (None, None, m(60), m(60)),
        (D(2018, 1, 15), 2): (m(1), m(60), None, None),
    }


def test_balance_documented(golden):
    acc, snap, rts, posts, _ = golden
    seed = L.opening_balance(snap, acc, rts, SEED)
    bal = L.account_balance(posts, acc, rts, seed, FIRST, LAST)
    assert bal.count() == 93
    got = _by_key(bal.where("on_date = DATE'2018-01-31'"), ["account_rk"],
                  ["balance_out", "balance_out_rub"])
    assert got == {(1,): (_money(1310), _money(1310)), (2,): (_money(16), _money(810)),
                   (3,): (_money(5), _money(5))}


F101_COLS = [f"{m}_{c}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
             for c in ("rub", "val", "total")]


def _f101(df):
    return {r["ledger_account"]: tuple(_money(r[c]) for c in F101_COLS) for r in df.collect()}


def _row(*values):
    return tuple(None if v is None else _money(v) for v in values)


def test_f101_documented(golden):
    acc, snap, rts, posts, chart = golden
    seed = L.opening_balance(snap, acc, rts, SEED)
    turn = L.account_turnover(posts, acc, rts, FIRST, LAST)
    bal = L.account_balance(posts, acc, rts, seed, FIRST, LAST)
    got = _f101(L.f101_report(acc, chart, seed.unionByName(bal), turn, REPORT))
    assert got == {
        "20202": _row(5, 0, 5, 0, 0, 0, 0, 0, 0, 5, 0, 5),
        "30102": _row(1000, 0, 1000, 360, 0, 360, 50, 0, 50, 1310, 0, 1310),
        "40702": _row(0, 500, 500, 0, 50, 50, 0, 360, 360, 0, 810, 810),
    }


def test_period_of_report_dates():
    from ledgerflow.functions.dates import period_of
    assert period_of(D(2018, 2, 15)) == (D(2018, 1, 1), D(2018, 1, 31))
    assert period_of(D(2018, 1, 1)) == (D(2017, 12, 1), D(2017, 12, 31))
    assert period_of(D(2020, 3, 1)) == (D(2020, 2, 1), D(2020, 2, 29))
    assert isinstance(period_of(dt.date(2018, 2, 1))[0], dt.date)
