"""Overdraft alerts while made-up postings arrive, late ones included."""

from __future__ import annotations

import os
from decimal import Decimal

from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans.ledger import balance_from_turnover
from ledgerflow.schemas import ACCOUNT_BALANCE, ACCOUNT_TURNOVER
from ledgerflow.streaming.overdrafts import OverdraftStream, overdraft_starts
from ledgerflow.streaming.turnover import TurnoverStream
from tests.builders import D, account, accounts, posting, postings, rates


def _day(n):
    return D(2018, 1, n)


def test_late_postings_raise_correct_and_withdraw_alerts(spark, scratch):
    # account 1 is an asset account and grows by debits; account 2 is a liability and grows by credits
    versions = accounts(spark, [account(1, "40817", "А", 1, "810"), account(2, "40817", "П", 1, "810"), account(3, "40817", "П", 1, "810")])
    opening = spark.createDataFrame([(1, Decimal(10), Decimal(10), D(2017, 12, 31)), (3, Decimal(-5), Decimal(-5), D(2017, 12, 31))],
                                    ACCOUNT_BALANCE.schema)

    def stream():
        return OverdraftStream(spark, Warehouse(spark, f"{scratch}/warehouse"), versions, rates(spark, []), opening,
                               _day(1), _day(5), f"{scratch}/checkpoint")

    def arrive(*rows):
        postings(spark, [*rows]).coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        own = stream()  # a new one each time: it goes on from the checkpoint
        own.run(f"{scratch}/incoming")
        return {(r[0], r[1].day, int(r[2])) for r in own.alerts().collect()}

    assert arrive(posting(_day(3), 1, 2, 15.0, 4.0)) == {(1, 3, -5), (2, 3, -4)}
    assert arrive(posting(_day(2), 1, 9, 1.0, 1.0)) == {(1, 3, -6), (2, 3, -4)}
    assert arrive(posting(_day(1), 2, 1, 4.0, 0.5), posting(_day(2), 1, 3, 11.0, 1.0)) == {(1, 2, -1)}
    assert arrive() == {(1, 2, -1)}
    events = sorted((r["batch_id"], r["account_rk"], r["on_date"].day, r["event"]) for r in stream().events().collect())
    assert events == [(0, 1, 3, "raised"), (0, 2, 3, "raised"), (1, 1, 3, "corrected"),
                      (2, 1, 2, "raised"), (2, 1, 3, "withdrawn"), (2, 2, 3, "withdrawn")]


def test_an_alert_needs_a_fall_below_zero(spark):
    rows = [(1, 1, -1), (1, 2, -2), (1, 4, -2), (1, 5, None), (1, 6, -1), (1, 7, 0), (1, 8, -3), (2, 9, -1)]
    table = spark.createDataFrame([(rk, _day(d), None if b is None else Decimal(b)) for rk, d, b in rows],
                                  "account_rk long, on_date date, balance_out decimal(23,8)")
    assert {(r[0], r[1].day) for r in overdraft_starts(table).collect()} == {(1, 1), (1, 4), (1, 6), (1, 8), (2, 9)}


def test_totals_are_stored_per_batch_and_a_replay_counts_once(spark, scratch):
    versions = accounts(spark, [account(1, "40817", "А", 1, "810")])
    stream = TurnoverStream(spark, Warehouse(spark, f"{scratch}/warehouse"), versions, rates(spark, []),
                            _day(1), _day(5), f"{scratch}/checkpoint")
    made_up = postings(spark, [posting(_day(3), 1, 2, 15.0, 4.0)])
    for _ in range(2):
        made_up.coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        stream.run(f"{scratch}/incoming")
    stream.apply_batch(made_up, 1)
    assert [(r["account_rk"], r["on_date"], r["credit_amount"], r["debet_amount"]) for r in stream.mart().collect()] == [
        (1, _day(3), 30, None)]
    assert not os.path.exists(f"{scratch}/checkpoint/state")


def test_balances_from_turnover_keep_all_decimals(spark):
    amount = Decimal("0.12345678")
    turnover = spark.createDataFrame([(_day(2), 1, None, None, amount, amount)], ACCOUNT_TURNOVER.schema)
    rows = balance_from_turnover(accounts(spark, [account(1, "40817", "А", 1, "810")]), turnover,
                                 spark.createDataFrame([], ACCOUNT_BALANCE.schema), _day(1), _day(3))
    assert {r["on_date"].day: r["balance_out_rub"] for r in rows.collect()} == {1: 0, 2: amount, 3: amount}
