"""CSV extracts: per-file charsets, header binding and the Form 101 round trip."""

from __future__ import annotations

import os
from decimal import Decimal

from ledgerflow.schemas import ACCOUNTS, F101_REPORT
from ledgerflow.sources.csv_files import (file_profiles, read_csv_fields, read_extract_files,
                                          read_extract_lines, read_typed_csv, write_csv)
from tests.builders import D

# Made-up extract lines with Cyrillic characteristics and padded fields.
LINES = [["2018-01-01", "31.12.2050", "1", "40702810000000000001", "А", "1", "810"],
         [" 01.02.2018", "", "2", "40702810000000000002", "П", "1", "643 "]]


def _write(path, header, rows, encoding, sep=";"):
    text = "\n".join([sep.join(header)] + [sep.join(r) for r in rows]) + "\n"
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def test_charsets_are_detected_per_file(spark, scratch):
    for name, enc in (("a.csv", "utf-8"), ("b.csv", "utf-8-sig"), ("c.csv", "cp1251")):
        _write(os.path.join(scratch, name), ACCOUNTS.columns, LINES, enc)
    with open(os.path.join(scratch, "d.csv"), "wb") as fh:  # 0x98 is undefined in cp1251
        fh.write(";".join(ACCOUNTS.columns).encode() + b"\n2018-01-01;2050-12-31;3;x\x98;A;1;810\n")
    profiles = {r["file_name"]: r["charset"] for r in file_profiles(spark, [scratch]).collect()}
    assert profiles == {"a.csv": "UTF-8", "b.csv": "UTF-8", "c.csv": "windows-1251",
                        "d.csv": "ISO-8859-1"}
    df = read_extract_files(spark, [scratch], ACCOUNTS.columns, sep=";")
    by_file = {}
    for r in df.where("file_name <> 'd.csv'").collect():
        by_file.setdefault(r["file_name"], []).append(tuple(r[c] for c in ACCOUNTS.columns))
    expected = sorted(tuple(v if v != "" else None for v in line) for line in LINES)
    assert all(sorted(v) == expected for v in by_file.values()) and len(by_file) == 3


def test_any_file_name_and_extracts_in_parts(spark, scratch):
    names = ["my file.csv", "a%20b.csv", "a+b [1]*.csv", "счета.csv"]
    for name in names:
        _write(os.path.join(scratch, name), ACCOUNTS.columns, LINES, "utf-8")
    folder = os.path.join(scratch, "file_name=big%3A1.csv")
    os.mkdir(folder)
    for part, line in enumerate(LINES):
        _write(os.path.join(folder, f"part-{part}.csv"), ACCOUNTS.columns, [line], "utf-8")
    rows = read_extract_lines(spark, [scratch], ACCOUNTS.columns, sep=";").collect()
    got = {name: [r["account_rk"] for r in sorted(rows, key=lambda r: (r["part"], r["block"], r["seq"]))
                  if r["file_name"] == name] for name in {r["file_name"] for r in rows}}
    assert got == {name: ["1", "2"] for name in [*names, "big:1.csv"]}


def test_headers_bind_by_lower_cased_name(spark, scratch):
    order = list(reversed(ACCOUNTS.columns))
    _write(os.path.join(scratch, "x.csv"), [c.upper() for c in order],
           [list(reversed(line)) for line in LINES], "utf-8")
    _write(os.path.join(scratch, "y.csv"), ACCOUNTS.columns, LINES, "utf-8")
    df = read_extract_files(spark, [scratch], ACCOUNTS.columns, sep=";")
    got = sorted(tuple(r[c] for c in ACCOUNTS.columns) for r in df.collect())
    expected = [tuple(v if v != "" else None for v in line) for line in LINES]
    assert got == sorted(expected + expected)


def test_f101_export_and_import_are_lossless(spark, scratch):
    cols = F101_REPORT.columns
    values = {c: None for c in cols}
    values.update({"from_date": D(2018, 1, 1), "to_date": D(2018, 1, 31), "chapter": "А",
                   "ledger_account": "40702", "characteristic": "П",
                   "balance_in_rub": Decimal("0E-8"), "turn_deb_val": Decimal("-12.34567891")})
    df = spark.createDataFrame([tuple(values[c] for c in cols)], F101_REPORT.schema)
    path, lines = write_csv(df, os.path.join(scratch, "out"), bom=True)
    assert lines == 1
    with open(path.removeprefix("file:"), "rb") as fh:
        head = fh.read(13)
    assert head.startswith(b"\xef\xbb\xbffrom_date,")
    fields = read_csv_fields(spark, path, cols).collect()[0]
    assert fields["balance_in_rub"] == "0.00000000" and fields["r_balance_in_rub"] == ""
    back = read_typed_csv(spark, path, F101_REPORT.schema).collect()[0]
    assert tuple(back) == tuple(values[c] for c in cols)
