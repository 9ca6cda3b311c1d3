"""Correspondence of ledger accounts, and counterparties of accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.calendar import MONTH_FIRST, MONTH_LAST
from ledgerflow.jobs.ledger_sql import money, rate
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans import counterparties as C
from ledgerflow.schemas import DAILY_COUNTERPARTIES, LEDGER_CORRESPONDENCE
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import SourceTables

RANGES = [(MONTH_FIRST, MONTH_LAST), (dt.date(2018, 1, 8), dt.date(2018, 1, 14)),
          (dt.date(2017, 12, 18), dt.date(2018, 2, 5))]


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ledger accounts were debited against which in January, also written as a matrix."""
    src = SourceTables(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "ledger-correspondence"))
    wh.full_refresh(LEDGER_CORRESPONDENCE, C.ledger_correspondence(
        src.postings, src.accounts, src.exchange_rates, MONTH_FIRST, MONTH_LAST))
    pairs = wh.read(LEDGER_CORRESPONDENCE)
    C.correspondence_matrix(pairs).write.parquet(f"{wh.root}/dm/ledger_correspondence_matrix")
    return pairs


def _side(side: str) -> str:
    return f"CAST({money(f'{side}_amount')} * {rate(f'COALESCE({side}.reduced_cource, 1)')} AS DECIMAL(23,8))"


#: Looks every posting's two accounts up by ranges of days.
LEDGER_CORRESPONDENCE_SQL = f"""
WITH month AS (SELECT * FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'),
days AS (SELECT DISTINCT oper_date AS day FROM month),
rates AS (
    SELECT day, currency_rk, reduced_cource FROM days JOIN exchange_rates
      ON data_actual_date <= day AND (data_actual_end_date IS NULL OR data_actual_end_date >= day)
    QUALIFY row_number() OVER (PARTITION BY day, currency_rk ORDER BY data_actual_date DESC) = 1),
versions AS (
    SELECT day, account_rk, currency_rk, account_number[1:5] AS ledger_account FROM days JOIN accounts
      ON day BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY day, account_rk ORDER BY data_actual_date DESC) = 1),
known AS (SELECT v.*, reduced_cource FROM versions v LEFT JOIN rates USING (day, currency_rk))
SELECT debet.ledger_account AS debet_ledger_account, credit.ledger_account AS credit_ledger_account,
       count(*) AS n_postings, sum({_side('debet')}) AS debet_amount_rub, sum({_side('credit')}) AS credit_amount_rub
FROM month LEFT JOIN known debet ON debet.account_rk = debet_account_rk AND debet.day = oper_date
LEFT JOIN known credit ON credit.account_rk = credit_account_rk AND credit.day = oper_date
GROUP BY 1, 2
"""


def add_counterparty_days(warehouse: Warehouse, postings: DataFrame) -> None:
    """Stores the sketches of the days in ``postings``; other stored days stay as they are."""
    warehouse.replace_values(DAILY_COUNTERPARTIES, C.daily_counterparties(postings), "on_date")


def counterparty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparties per account in three ranges of days, from sketches stored per day."""
    wh = Warehouse(spark, new_run_dir(spark, "counterparties"))
    postings = SourceTables(spark, data_dir).postings
    closed = F.col("oper_date") <= F.lit(MONTH_LAST)
    for days in (postings.where(closed), postings.where(~closed)):
        add_counterparty_days(wh, days)
    return C.counterparty_counts(wh.read(DAILY_COUNTERPARTIES), RANGES)
