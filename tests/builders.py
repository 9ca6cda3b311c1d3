"""Small hand-built source tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import (ACCOUNTS, BALANCE_SNAPSHOT, EXCHANGE_RATES, LEDGER_ACCOUNTS,
                                POSTINGS)

D = dt.date
OPEN_END = D(2050, 12, 31)


def frame(spark: SparkSession, spec, rows: list[dict]) -> DataFrame:
    cols = spec.columns
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], spec.schema)


def accounts(spark, rows):
    return frame(spark, ACCOUNTS, rows)


def postings(spark, rows):
    return frame(spark, POSTINGS, rows)


def snapshot(spark, rows):
    return frame(spark, BALANCE_SNAPSHOT, rows)


def rates(spark, rows):
    return frame(spark, EXCHANGE_RATES, rows)


def ledger(spark, rows):
    return frame(spark, LEDGER_ACCOUNTS, rows)


def account(rk, number, char_type, currency_rk, code, start=D(2017, 1, 1), end=OPEN_END):
    return {"data_actual_date": start, "data_actual_end_date": end, "account_rk": rk,
            "account_number": number, "char_type": char_type, "currency_rk": currency_rk,
            "currency_code": code}


def posting(day, credit_rk, debit_rk, credit_amount, debit_amount):
    return {"oper_date": day, "credit_account_rk": credit_rk, "debet_account_rk": debit_rk,
            "credit_amount": credit_amount, "debet_amount": debit_amount}


def rate(currency_rk, start, end, value):
    return {"data_actual_date": start, "data_actual_end_date": end, "currency_rk": currency_rk,
            "reduced_cource": value, "code_iso_num": None}
