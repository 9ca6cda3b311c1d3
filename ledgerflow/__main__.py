"""Command line: run one job over a folder of source tables, or work on a lasting warehouse.

    python -m ledgerflow month_end_close /data/bank --show 20
    python -m ledgerflow account_turnover /data/bank --output /data/out/turnover
    python -m ledgerflow --list

    python -m ledgerflow load accounts /in/acc_1.csv /in/acc_2.csv --warehouse /shared/wh --missing NA
    python -m ledgerflow close /data/bank 2018-03-01 --warehouse /shared/wh
    python -m ledgerflow export f101_report /out/f101 --warehouse /shared/wh
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from ledgerflow.jobs import (balances, checks, clients, counterparties, files, history, ledger, loads, loans,
                             operators, versions)
from ledgerflow.operators.writes import Warehouse
from ledgerflow.schemas import ALL_TABLES
from ledgerflow.session import build_session
from ledgerflow.sources.csv_files import write_csv

MODULES = (ledger, loads, loans, clients, files, operators, checks, history, balances, counterparties, versions)


def jobs() -> dict:
    """Every public job function ``(spark, data_dir) -> DataFrame`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _warehouse_command(argv: list[str]) -> int:
    """``load``, ``close`` or ``export``."""
    tables = {spec.name: spec for spec in ALL_TABLES}
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("load", help="load CSV extracts into a detail table")
    load.add_argument("table", choices=[spec.name for spec in loads.DETAIL_TABLES])
    load.add_argument("paths", nargs="+", help="files, or folders of files")
    load.add_argument("--sep", default=";")
    load.add_argument("--charset", help="default: the first that reads the file")
    load.add_argument("--missing", nargs="*", default=[], help="texts that stand for a missing value")
    close = commands.add_parser("close", help="close a month and report it")
    close.add_argument("data_dir", help="folder holding <table>.parquet")
    close.add_argument("report_date", type=dt.date.fromisoformat, help="a day of the month after")
    export = commands.add_parser("export", help="write a table to one CSV file")
    export.add_argument("table", choices=sorted(tables))
    export.add_argument("folder")
    for command in (load, close, export):
        command.add_argument("--warehouse", required=True, help="folder of the stored tables")
        command.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "load":
        status = loads.load_table_files(warehouse, tables[args.table], args.paths, args.sep, args.charset,
                                        tuple(args.missing)).orderBy("source_file").collect()
        for r in status:
            print(f"{r['source_file']}: {r['status']}, {r['rows_processed']} lines {r['error_message'] or ''}".rstrip())
        return int(any(r["status"] != "SUCCESS" for r in status))
    if args.command == "close":
        rows = ledger.close_month(spark, args.data_dir, warehouse, args.report_date)
        print(f"Form 101 reported on {args.report_date}: {rows.count()} rows")
    else:
        path, lines = write_csv(warehouse.read(tables[args.table]), args.folder, bom=True)
        print(f"{path}: {lines} rows")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in ("load", "close", "export"):
        return _warehouse_command(argv)
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="also write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
