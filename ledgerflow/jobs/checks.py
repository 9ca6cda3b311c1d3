"""Reconciliation jobs for the month close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.calendar import MONTH_FIRST, MONTH_LAST, SEED_DAY
from ledgerflow.jobs.ledger_sql import (ACCOUNT_BALANCE_SQL, ACCOUNT_TURNOVER_SQL,
                                        OPENING_BALANCE_SQL)
from ledgerflow.plans import checks as K
from ledgerflow.plans import ledger as L
from ledgerflow.plans import ledger_as_written as W
from ledgerflow.sources.tables import SourceTables


def turnover_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """January account-days where the current and the legacy turnover disagree."""
    src = SourceTables(spark, data_dir)
    current = L.account_turnover(src.postings, src.accounts, src.exchange_rates,
                                 MONTH_FIRST, MONTH_LAST)
    legacy = W.account_turnover_as_written(src.postings, src.accounts, src.exchange_rates,
                                           MONTH_FIRST, MONTH_LAST, wide=True)
    return K.reconcile_turnover(current, legacy)


_AMOUNTS = ["credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]


def balance_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts valid all January: does closing = opening + signed January turnover?"""
    src = SourceTables(spark, data_dir)
    seed = L.opening_balance(src.balance_snapshot, src.accounts, src.exchange_rates, SEED_DAY)
    turnover = L.account_turnover(src.postings, src.accounts, src.exchange_rates,
                                  MONTH_FIRST, MONTH_LAST)
    balances = L.account_balance(src.postings, src.accounts, src.exchange_rates, seed,
                                 MONTH_FIRST, MONTH_LAST)
    return K.balance_identity(src.accounts, seed, turnover, balances, MONTH_FIRST, MONTH_LAST)


BALANCE_IDENTITY_CHECK_SQL = f"""
WITH seed AS ({OPENING_BALANCE_SQL}), t AS ({ACCOUNT_TURNOVER_SQL}), b AS ({ACCOUNT_BALANCE_SQL}),
days AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-01-31', INTERVAL 1 DAY)) AS DATE) AS d),
cover AS (
  SELECT a.account_rk, COUNT(DISTINCT days.d) AS n_days,
         MIN(CASE WHEN a.char_type = 'А' THEN 1 WHEN a.char_type = 'П' THEN -1 END) AS sign,
         MAX(CASE WHEN a.char_type = 'А' THEN 1 WHEN a.char_type = 'П' THEN -1 END) AS max_sign,
         SUM(CASE WHEN a.char_type IN ('А', 'П') THEN 0 ELSE 1 END) AS unknown
  FROM accounts a JOIN days ON a.data_actual_date <= days.d AND days.d <= a.data_actual_end_date
  GROUP BY a.account_rk),
valid AS (SELECT account_rk, sign FROM cover WHERE n_days = 31 AND unknown = 0 AND sign = max_sign),
s AS (SELECT v.account_rk, v.sign,
        (SELECT SUM(balance_out) FROM seed x WHERE x.account_rk = v.account_rk) AS open,
        (SELECT SUM(balance_out_rub) FROM seed x WHERE x.account_rk = v.account_rk) AS open_rub,
        (SELECT SUM(COALESCE(debet_amount, 0) - COALESCE(credit_amount, 0)) FROM t
          WHERE t.account_rk = v.account_rk) AS net,
        (SELECT SUM(COALESCE(debet_amount_rub, 0) - COALESCE(credit_amount_rub, 0)) FROM t
          WHERE t.account_rk = v.account_rk) AS net_rub,
        (SELECT SUM(balance_out) FROM b WHERE b.account_rk = v.account_rk
          AND b.on_date = DATE '2018-01-31') AS close,
        (SELECT SUM(balance_out_rub) FROM b WHERE b.account_rk = v.account_rk
          AND b.on_date = DATE '2018-01-31') AS close_rub
      FROM valid v)
SELECT account_rk,
  CAST(COALESCE(open, 0) AS DECIMAL(23,8)) AS opening,
  CAST(COALESCE(net, 0) AS DECIMAL(23,8)) AS debit_minus_credit,
  CAST(close AS DECIMAL(23,8)) AS closing,
  CAST(COALESCE(open, 0) + sign * COALESCE(net, 0) AS DECIMAL(23,8)) AS expected_closing,
  CAST(COALESCE(open_rub, 0) AS DECIMAL(23,8)) AS opening_rub,
  CAST(COALESCE(net_rub, 0) AS DECIMAL(23,8)) AS debit_minus_credit_rub,
  CAST(close_rub AS DECIMAL(23,8)) AS closing_rub,
  CAST(COALESCE(open_rub, 0) + sign * COALESCE(net_rub, 0) AS DECIMAL(23,8)) AS expected_closing_rub,
  (CAST(close AS DECIMAL(23,8)) IS NOT DISTINCT FROM CAST(COALESCE(open, 0) + sign * COALESCE(net, 0) AS DECIMAL(23,8)))
  AND (CAST(close_rub AS DECIMAL(23,8)) IS NOT DISTINCT FROM
       CAST(COALESCE(open_rub, 0) + sign * COALESCE(net_rub, 0) AS DECIMAL(23,8))) AS holds
FROM s
"""
