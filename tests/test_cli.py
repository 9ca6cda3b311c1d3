"""The command line lists every job and runs one."""

from __future__ import annotations

from ledgerflow.__main__ import jobs, main
from ledgerflow.operators.writes import Warehouse
from ledgerflow.schemas import ACCOUNTS, F101_REPORT


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs()) >= 70
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job(spark, small_dir, capsys):
    assert main(["agg_count", small_dir]) == 0
    assert capsys.readouterr().out.strip().startswith("agg_count: ")


def test_closes_one_month_after_the_other(spark, small_dir, scratch, capsys):
    warehouse = f"{scratch}/wh"
    for day in ("2018-02-01", "2018-03-01"):
        assert main(["close", small_dir, day, "--warehouse", warehouse]) == 0
        assert capsys.readouterr().out.startswith(f"Form 101 reported on {day}: ")
    rows = Warehouse(spark, warehouse).read(F101_REPORT).collect()
    sums = {}
    for r in rows:
        total = sums.setdefault(r["from_date"].month, [0, 0])
        total[0] += r["balance_in_total"]
        total[1] += r["balance_out_total"]
    assert sorted(sums) == [1, 2]
    assert sums[1][1] != 0 and sums[2][0] == sums[1][1]
    assert main(["export", "f101_report", f"{scratch}/out", "--warehouse", warehouse]) == 0
    path, _, count = capsys.readouterr().out.rpartition(": ")
    with open(path.removeprefix("file:"), encoding="utf-8-sig") as fh:
        lines = fh.read().splitlines()
    assert len(lines) - 1 == int(count.split()[0]) == len(rows)


def test_loads_files(spark, scratch, capsys):
    # made-up extracts: the second lacks an account number, written as a marker
    for name, number in (("good 1.csv", "40702"), ("bad.csv", "NA")):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write(";".join(ACCOUNTS.columns) + f"\n2018-01-01;2050-12-31;7;{number};А;1;810\n")
    files = [f"{scratch}/good 1.csv", f"{scratch}/bad.csv"]
    assert main(["load", "accounts", *files, "--warehouse", f"{scratch}/wh", "--missing", "NA", "-"]) == 1
    out = capsys.readouterr().out
    assert "good 1.csv: SUCCESS, 1 lines" in out and "bad.csv: FAILED" in out
    assert [r["account_number"] for r in Warehouse(spark, f"{scratch}/wh").read(ACCOUNTS).collect()] == ["40702"]
