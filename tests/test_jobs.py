"""Job behaviour: reruns change nothing, a failing step stops the close."""

from __future__ import annotations

import pytest

from ledgerflow.jobs import ledger as J
from ledgerflow.operators.audit import FAILED, SUCCESS, RunLog
from ledgerflow.operators.writes import Warehouse
from ledgerflow.schemas import ACCOUNT_BALANCE, ACCOUNT_TURNOVER, F101_REPORT
from ledgerflow.session import new_run_dir


def _snapshot(wh):
    return {spec.name: sorted(map(tuple, wh.read(spec).collect()), key=repr)
            for spec in (ACCOUNT_TURNOVER, ACCOUNT_BALANCE, F101_REPORT)}


def test_close_twice_leaves_identical_tables(spark, small_dir):
    wh = Warehouse(spark, new_run_dir(spark, "close-twice"))
    close = J.LedgerClose(spark, small_dir, wh)
    close.run()
    first = _snapshot(wh)
    close.run()
    assert _snapshot(wh) == first
    log = RunLog(wh).read().collect()
    assert len(log) == 8 and all(r["status"] == SUCCESS and r["rows_processed"] > 0 for r in log)


def test_failing_step_is_logged_and_later_marts_stay_untouched(spark, small_dir, monkeypatch):
    wh = Warehouse(spark, new_run_dir(spark, "close-fails"))
    close = J.LedgerClose(spark, small_dir, wh)

    def broken(*args, **kwargs):
        raise RuntimeError("turnover source unavailable")

    monkeypatch.setattr(J.L, "account_turnover", broken)
    with pytest.raises(RuntimeError):
        close.run()
    statuses = {r["task_name"]: r["status"] for r in RunLog(wh).read().collect()}
    assert statuses == {"opening_balance": SUCCESS, "account_turnover": FAILED}
    days = {r["on_date"] for r in wh.read(ACCOUNT_BALANCE).select("on_date").distinct().collect()}
    assert days == {J.SEED_DAY}
    assert not wh.exists(F101_REPORT)


def test_declared_tables_register_in_the_catalog(spark, scratch):
    from ledgerflow.schemas import ALL_TABLES

    wh = Warehouse(spark, scratch)
    wh.declare_all()
    wh.declare_all()
    wh.register(prefix="declared_")
    for spec in ALL_TABLES:
        table = spark.table(f"declared_{spec.layer}.{spec.name}")
        assert sorted(table.columns) == sorted(spec.columns)
        assert table.count() == 0


def test_shared_folder_comes_from_the_session(spark):
    from ledgerflow.session import shared_dir

    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
