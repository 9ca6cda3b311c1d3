"""Balances over any range, monthly reports, restated months and posting coverage."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.jobs import history, ledger, loads, operators
from ledgerflow.jobs.calendar import REPORT_DATE, SEED_DAY, month_days
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans import ledger as L
from ledgerflow.plans.loads import compare_extract
from ledgerflow.schemas import EXCHANGE_RATES, F101_REPORT, PRODUCTS
from ledgerflow.sources.tables import SourceTables
from tests.builders import D


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_restated_month_equals_a_close_from_all_postings(spark, small_dir):
    src = SourceTables(spark, small_dir)
    seed = L.opening_balance(src.balance_snapshot, src.accounts, src.exchange_rates, SEED_DAY)
    before, after = (L.f101_from_postings(p, src.accounts, src.exchange_rates, src.ledger_accounts, seed,
                                          REPORT_DATE)
                     for p in (src.postings, src.postings.unionByName(src.later_postings)))
    want = _rows(history.changed_figures(before, after))
    assert want and _rows(history.f101_restatement(spark, small_dir)) == want


def test_january_in_the_history_is_the_january_report(spark, small_dir):
    report = history.f101_report_history(spark, small_dir).select(F101_REPORT.columns)
    firsts = {r[0] for r in report.select("from_date").distinct().collect()}
    assert firsts == {D(2018, 1, 1), D(2018, 2, 1), D(2018, 3, 1)}
    january = report.where(F.col("from_date") == F.lit(D(2018, 1, 1)))
    assert _rows(january) == _rows(ledger.f101_report_rows(spark, small_dir).select(F101_REPORT.columns))


def test_only_whole_months_count():
    days = set(month_days(D(2017, 12, 31), D(2018, 2, 27)))
    assert history.complete_months(days) == [D(2018, 1, 1)]


def test_coverage_adds_up_to_the_posted_totals(spark, small_dir):
    got = {(r["oper_date"], r["side"]): (r["n"], r["amount"]) for r in history.posting_coverage(
        spark, small_dir).groupBy("oper_date", "side").agg(F.sum("n_rows").alias("n"),
                                                          F.sum("amount").alias("amount")).collect()}
    january = operators.agg_sum(spark, small_dir).where("oper_date BETWEEN '2018-01-01' AND '2018-01-31'")
    want = {}
    for r in january.collect():
        want[r["oper_date"], "credit"] = r["n_rows"], r["credit_total"]
        want[r["oper_date"], "debit"] = r["n_rows"], r["debet_total"]
    assert got == want


def test_equal_rows_of_an_extract_count_as_often_as_both_sides_have_them(spark):
    # made-up products: one stored twice and delivered once, one on a date that the extract lacks
    stored = spark.createDataFrame([(1, "A ", D(2023, 1, 1), None)] * 2 + [(2, None, None, None)],
                                   PRODUCTS.schema)
    extract = spark.createDataFrame([(1, "A ", D(2023, 1, 1), None), (1, "A", D(2023, 1, 1), None)],
                                    PRODUCTS.schema)
    assert _rows(compare_extract(stored, extract, PRODUCTS)) == Counter([
        ("products", D(2023, 1, 1), 2, 2, 1, "partial"), ("products", None, 1, 0, 0, "partial")])


def test_a_file_changes_only_the_columns_that_it_has(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    day, end = D(2018, 1, 1), D(2018, 1, 31)
    wh.full_refresh(EXCHANGE_RATES, spark.createDataFrame(
        [(day, end, 5, 60.5, "840"), (day, end, 6, 70.0, "978")], EXCHANGE_RATES.schema))
    # made-up extracts: the first lacks end date and code, the second delivers them empty
    for name, text in (("a.csv", "CURRENCY_RK;data_actual_date;reduced_cource\n5;2018-01-01;1\n5;01.01.2018;61\n"),
                       ("b.csv", ";".join(EXCHANGE_RATES.columns) + "\n2018-01-01;;6;71;\n"),
                       ("c.csv", ";".join(EXCHANGE_RATES.columns) + "\n2018-01-01;;6;12,50;\n")):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    status = loads.load_table_files(wh, EXCHANGE_RATES, [f"{scratch}/{n}.csv" for n in "abc"])
    assert {r["source_file"]: r["status"] for r in status.collect()} == {
        "a.csv": "SUCCESS", "b.csv": "SUCCESS", "c.csv": "FAILED"}
    assert _rows(wh.read(EXCHANGE_RATES)) == Counter([(day, end, 5, 61.0, "840"), (day, None, 6, 71.0, None)])
