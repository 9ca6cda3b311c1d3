"""Loading detail tables from extract lines: repeated keys, cut codes and
rejected files."""

from __future__ import annotations

from ledgerflow.functions.codes import parse_id
from ledgerflow.functions.dates import date_layout
from ledgerflow.jobs import loads
from ledgerflow.operators.writes import Warehouse
from ledgerflow.schemas import BALANCE_SNAPSHOT, CURRENCIES, EXCHANGE_RATES, POSTINGS


def test_repeated_keys_cut_codes_and_rejected_files(spark, scratch):
    cols = ["file_name", "line_no"]
    # made-up extract lines: a rate key given twice (the later line wins), a
    # four-letter currency code (cut to three), and a balance file whose
    # second line has no account id
    rates = spark.createDataFrame(
        [("rates.csv", 1, "2018-01-01", "2018-01-31", "5", "60.5", "840"),
         ("rates.csv", 2, "2018-01-01", "2018-01-31", "5", "61.25", "840"),
         ("rates.csv", 3, "2018-01-02", "2018-01-31", "6", "70", "978")],
        cols + EXCHANGE_RATES.columns)
    currencies = spark.createDataFrame(
        [("cur.csv", 1, "5", "2018-01-01", "2050-12-31", "840", "USD"),
         ("cur.csv", 2, "6", "2018-01-01", "2050-12-31", "9780", "EURO")],
        cols + CURRENCIES.columns)
    balances = spark.createDataFrame(
        [("bal.csv", 1, "2017-12-31", "1", "5", "10.5"),
         ("bal.csv", 2, "2017-12-31", "", "5", "3")],
        cols + BALANCE_SNAPSHOT.columns)
    wh = Warehouse(spark, scratch)
    result = {r["table_name"]: r for r in loads.load_detail_tables(
        wh, {"exchange_rates": rates, "currencies": currencies,
             "balance_snapshot": balances}).collect()}
    assert result["exchange_rates"]["status"] == "SUCCESS"
    assert result["exchange_rates"]["stored_rows"] == 2
    got = {r["currency_rk"]: r["reduced_cource"] for r in wh.read(EXCHANGE_RATES).collect()}
    assert got == {5: 61.25, 6: 70.0}
    assert result["currencies"]["status"] == "SUCCESS"
    codes = {r["currency_rk"]: (r["currency_code"], r["code_iso_char"])
             for r in wh.read(CURRENCIES).collect()}
    assert codes == {5: ("840", "USD"), 6: ("978", "EUR")}
    assert result["balance_snapshot"]["status"] == "FAILED"
    assert "line_no 2" in result["balance_snapshot"]["error_message"]
    assert result["balance_snapshot"]["stored_rows"] == 0


def test_unreadable_numbers_reject_a_file_and_the_last_good_extract_stays(spark, scratch):
    # made-up extract lines: two complete posting files, then one with a decimal comma
    cols = ["file_name", "line_no", *POSTINGS.columns]
    lines = spark.createDataFrame(
        [("p1.csv", 1, "2018-01-09", "1", "2", "10", "10"), ("p2.csv", 2, "2018-01-10", "1", "2", "", "7"),
         ("p2.csv", 3, "2018-01-10", "1", "3", "5", "5"), ("p3.csv", 4, "2018-01-11", "1", "2", "12,50", "1")],
        cols)
    wh = Warehouse(spark, scratch)
    status = {r["source_file"]: r["status"] for r in loads.load_table_extract(wh, POSTINGS, lines).collect()}
    assert status == {"p1.csv": "SUCCESS", "p2.csv": "SUCCESS", "p3.csv": "FAILED"}
    assert sorted(r["debet_account_rk"] for r in wh.read(POSTINGS).collect()) == [2, 3]


def test_a_line_break_after_a_value_is_not_part_of_its_form(spark):
    row = spark.createDataFrame([("123\n", "2018-01-09\n")], ["id", "day"]).select(
        parse_id("id").alias("id"), date_layout("day").alias("day")).first()
    assert row["id"] is None and row["day"] is None
