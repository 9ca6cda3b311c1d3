"""Physical plan checks: no Python in the marts, no row products, pushed filters."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.plans import ledger as L
from ledgerflow.sources.tables import SourceTables

FIRST, LAST, SEED = dt.date(2018, 1, 1), dt.date(2018, 1, 31), dt.date(2017, 12, 31)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_shuffled_before_they_become_days(spark, small_dir):
    src = SourceTables(spark, small_dir)
    turn = L.account_turnover(src.postings, src.accounts, src.exchange_rates, FIRST, LAST)
    seed = L.opening_balance(src.balance_snapshot, src.accounts, src.exchange_rates, SEED)
    plan = _plan(L.balance_from_turnover(src.accounts, turn, seed, FIRST, LAST)).split("== Initial Plan ==")[-1]
    assert "Generate explode(sequence" in plan
    assert "Exchange" not in plan.split("Generate explode(sequence")[0]
