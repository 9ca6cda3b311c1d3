"""Building-block jobs: filters, joins, aggregates, windows and scalar functions.

Each job applies one operation of the ledger, client or loan jobs to the
whole source tables, so it can be checked and timed on its own.  The SQL
constants beside them state the same results in plain SQL over tables
registered under their source names; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codes import (char_sign, currency_class, ledger_prefix,
                                        truncate_code)
from ledgerflow.functions.dates import (date_layout, is_blank, parse_day, reporting_period,
                                        strip_blanks)
from ledgerflow.functions.money import MONEY, to_money
from ledgerflow.jobs.calendar import MONTH_FIRST, MONTH_LAST
from ledgerflow.operators.postings import daily_posting_totals
from ledgerflow.operators.temporal import (END, START, daily_rates, expand_days, interval_rates,
                                           latest_version, valid_on, valid_strictly_on)
from ledgerflow.plans import clients as C
from ledgerflow.plans import ledger as L
from ledgerflow.plans import loans as LN
from ledgerflow.sources.tables import SourceTables

MID_MONTH = dt.date(2018, 1, 15)


def _src(spark: SparkSession, data_dir: str) -> SourceTables:
    return SourceTables(spark, data_dir)


# -- aggregates ----------------------------------------------------------------

def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily credit and debit totals over all postings."""
    return (_src(spark, data_dir).postings.groupBy("oper_date")
            .agg(F.sum(to_money("credit_amount")).cast(MONEY).alias("credit_total"),
                 F.sum(to_money("debet_amount")).cast(MONEY).alias("debet_total"),
                 F.count(F.lit(1)).alias("n_rows")))


AGG_SUM_SQL = """
SELECT oper_date,
       CAST(SUM(CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8))) AS DECIMAL(23,8)) AS credit_total,
       CAST(SUM(CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8))) AS DECIMAL(23,8)) AS debet_total,
       COUNT(*) AS n_rows
FROM postings GROUP BY oper_date
"""


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting rows per day, repeated rows included."""
    return _src(spark, data_dir).postings.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("cnt_rows"))


AGG_COUNT_SQL = "SELECT oper_date, COUNT(*) AS cnt_rows FROM postings GROUP BY oper_date"


def agg_conditional_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot balances pivoted by ledger prefix, snapshot day and currency class."""
    src = _src(spark, data_dir)
    snap = src.balance_snapshot.select("account_rk", "on_date", "balance_out")
    versions = src.accounts.select("account_rk", START, END, "account_number", "currency_code")
    joined = (snap.join(versions, "account_rk")
              .where((F.col(START) <= F.col("on_date")) & (F.col("on_date") <= F.col(END))))
    current = (joined.groupBy("account_rk", "on_date")
               .agg(F.max_by(F.struct("account_number", "currency_code", "balance_out"),
                             START).alias("v"))
               .select("account_rk", "on_date", "v.*"))
    rub = currency_class("currency_code") == "rub"
    amount = to_money("balance_out")

    def cond_sum(day: dt.date, cls) -> F.Column:
        return F.sum(F.when(cls & (F.col("on_date") == F.lit(day)), amount)
                     .otherwise(F.lit(0).cast(MONEY))).cast(MONEY)

    d30, d31 = dt.date(2017, 12, 30), dt.date(2017, 12, 31)
    return (current.groupBy(ledger_prefix("account_number").alias("prefix"))
            .agg(cond_sum(d30, rub).alias("b1230_rub"), cond_sum(d30, ~rub).alias("b1230_val"),
                 cond_sum(d31, rub).alias("b1231_rub"), cond_sum(d31, ~rub).alias("b1231_val")))


AGG_CONDITIONAL_SUM_SQL = """
WITH cur AS (
  SELECT b.on_date, b.balance_out, a.account_number, a.currency_code,
         ROW_NUMBER() OVER (PARTITION BY b.account_rk, b.on_date ORDER BY a.data_actual_date DESC) AS rn
  FROM balance_snapshot b JOIN accounts a ON a.account_rk = b.account_rk
   AND a.data_actual_date <= b.on_date AND b.on_date <= a.data_actual_end_date)
SELECT SUBSTRING(account_number, 1, 5) AS prefix,
  CAST(SUM(CASE WHEN currency_code IN ('810','643') AND on_date = DATE '2017-12-30'
           THEN CAST(CAST(balance_out AS VARCHAR) AS DECIMAL(23,8)) ELSE 0 END) AS DECIMAL(23,8)) AS b1230_rub,
  CAST(SUM(CASE WHEN currency_code NOT IN ('810','643') AND on_date = DATE '2017-12-30'
           THEN CAST(CAST(balance_out AS VARCHAR) AS DECIMAL(23,8)) ELSE 0 END) AS DECIMAL(23,8)) AS b1230_val,
  CAST(SUM(CASE WHEN currency_code IN ('810','643') AND on_date = DATE '2017-12-31'
           THEN CAST(CAST(balance_out AS VARCHAR) AS DECIMAL(23,8)) ELSE 0 END) AS DECIMAL(23,8)) AS b1231_rub,
  CAST(SUM(CASE WHEN currency_code NOT IN ('810','643') AND on_date = DATE '2017-12-31'
           THEN CAST(CAST(balance_out AS VARCHAR) AS DECIMAL(23,8)) ELSE 0 END) AS DECIMAL(23,8)) AS b1231_val
FROM cur WHERE rn = 1 GROUP BY 1
"""


def agg_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client keys occurring more than once, NULL parts grouped as one value."""
    return C.duplicated_keys(_src(spark, data_dir).client_versions)


AGG_HAVING_SQL = """
SELECT client_rk, effective_from_date, COUNT(*) AS cnt_rows FROM client_versions
GROUP BY client_rk, effective_from_date HAVING COUNT(*) > 1
"""


def agg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stored row id per client key."""
    return C.first_row_ids(_src(spark, data_dir).client_versions)


AGG_MIN_SQL = """
SELECT client_rk, effective_from_date, MIN(row_id) AS min_row_id FROM client_versions
GROUP BY client_rk, effective_from_date
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed effectivity dates of the deal extract."""
    return (_src(spark, data_dir).deal_feed
            .select(parse_day("effective_from_date").alias("effective_from_date")).distinct())


# -- windows and sorts ---------------------------------------------------------

def window_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-starting version of every account, unchanged."""
    accounts = _src(spark, data_dir).accounts
    cols = [c for c in accounts.columns if c != "account_rk"]
    return latest_version(accounts, ["account_rk"], START, cols).select(accounts.columns)


WINDOW_LATEST_PER_KEY_SQL = """
SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type,
       currency_rk, currency_code
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn
      FROM accounts) WHERE rn = 1
"""


def window_number_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row numbers within each client key, latest end date first."""
    return C.number_in_key(_src(spark, data_dir).client_versions).select(
        "row_id", "client_rk", "effective_from_date", "effective_to_date", "rn")


WINDOW_NUMBER_IN_GROUP_SQL = """
SELECT row_id, client_rk, effective_from_date, effective_to_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY client_rk, effective_from_date
            ORDER BY effective_to_date DESC NULLS FIRST, row_id) AS INTEGER) AS rn
FROM client_versions
"""


def window_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row after the first of its client key, with its rank."""
    return C.surplus_rows(_src(spark, data_dir).client_versions)


WINDOW_SURPLUS_ROWS_SQL = """
SELECT row_id, rn FROM (
  SELECT row_id, CAST(ROW_NUMBER() OVER (PARTITION BY client_rk, effective_from_date
         ORDER BY effective_to_date DESC NULLS FIRST, row_id) AS INTEGER) AS rn
  FROM client_versions) WHERE rn > 1
"""


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client row's position in a mixed-direction multi-key order."""
    return C.sort_positions(_src(spark, data_dir).client_versions)


SORT_MULTI_KEY_SQL = """
SELECT row_id, ROW_NUMBER() OVER (ORDER BY client_rk ASC NULLS LAST,
       effective_from_date ASC NULLS LAST, effective_to_date DESC NULLS FIRST, row_id) AS position
FROM client_versions
"""


def window_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running signed turnover per account over January, restarting after gaps."""
    src = _src(spark, data_dir)
    deltas = L.balance_days(src.postings, src.accounts, src.exchange_rates, MONTH_FIRST, MONTH_LAST)
    empty_seed = deltas.select("account_rk", "on_date", F.col("delta").alias("balance_out"),
                               F.col("delta_rub").alias("balance_out_rub")).limit(0)
    return (L.carry_balances(deltas, empty_seed)
            .select("account_rk", "on_date", F.col("balance_out").alias("running")))


# -- filters -------------------------------------------------------------------

def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of 10-20 January 2018, or of 29 December 2017 or 2 February 2018."""
    p = _src(spark, data_dir).postings
    return p.where(F.col("oper_date").between(F.lit(dt.date(2018, 1, 10)), F.lit(dt.date(2018, 1, 20)))
                   | F.col("oper_date").isin(dt.date(2017, 12, 29), dt.date(2018, 2, 2)))


FILTER_DATES_SQL = """
SELECT * FROM postings WHERE oper_date BETWEEN DATE '2018-01-10' AND DATE '2018-01-20'
   OR oper_date = DATE '2017-12-29' OR oper_date = DATE '2018-02-02'
"""


def valid_on_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account versions valid on 15 January 2018, both ends included."""
    return valid_on(_src(spark, data_dir).accounts, MID_MONTH)


VALID_ON_INCLUSIVE_SQL = """
SELECT * FROM accounts WHERE data_actual_date <= DATE '2018-01-15'
  AND DATE '2018-01-15' <= data_actual_end_date
"""


def valid_on_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate intervals holding 15 January 2018 strictly inside."""
    return valid_strictly_on(_src(spark, data_dir).exchange_rates, MID_MONTH)


VALID_ON_STRICT_SQL = """
SELECT * FROM exchange_rates WHERE data_actual_date < DATE '2018-01-15'
  AND DATE '2018-01-15' < data_actual_end_date
"""


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with their currency class, rouble by exact code."""
    return _src(spark, data_dir).accounts.withColumn("currency_class",
                                                     currency_class("currency_code"))


FILTER_IN_LIST_SQL = """
SELECT *, CASE WHEN currency_code IN ('810','643') THEN 'rub' ELSE 'val' END AS currency_class
FROM accounts
"""


def scan_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal rows projected, renamed, with a constant and typed NULL columns."""
    return _src(spark, data_dir).deal_info.select(
        "deal_rk", F.col("deal_num").alias("deal_number"), "deal_sum", "effective_from_date",
        F.lit("rd.deal_info").alias("source"),
        F.lit(None).cast("string").alias("loan_holiday_type_cd"),
        F.lit(None).cast("date").alias("loan_holiday_start_date"))


SCAN_PROJECT_SQL = """
SELECT deal_rk, deal_num AS deal_number, deal_sum, effective_from_date,
       'rd.deal_info' AS source, CAST(NULL AS VARCHAR) AS loan_holiday_type_cd,
       CAST(NULL AS DATE) AS loan_holiday_start_date
FROM deal_info
"""


# -- joins ---------------------------------------------------------------------

def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with every version of their account, unmatched kept."""
    src = _src(spark, data_dir)
    versions = src.accounts.select("account_rk", START, "char_type",
                                   F.col("currency_rk").alias("account_currency_rk"))
    return (src.balance_snapshot.join(versions, "account_rk", "left")
            .select("on_date", "account_rk", "balance_out", "currency_rk", START, "char_type",
                    "account_currency_rk"))


JOIN_LEFT_SQL = """
SELECT b.on_date, b.account_rk, b.balance_out, b.currency_rk, a.data_actual_date, a.char_type,
       a.currency_rk AS account_currency_rk
FROM balance_snapshot b LEFT JOIN accounts a ON a.account_rk = b.account_rk
"""


def join_same_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal rows with holidays of the same deal and effectivity start."""
    src = _src(spark, data_dir)
    return LN.same_version_holidays(src.deal_info, src.loan_holidays)


JOIN_SAME_VERSION_SQL = """
SELECT d.deal_rk, d.effective_from_date, d.deal_num, h.loan_holiday_type_cd,
       h.loan_holiday_start_date, h.effective_to_date AS holiday_to_date
FROM deal_info d LEFT JOIN loan_holidays h
  ON h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date
"""


def join_left_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account versions with their debit postings of 10-12 January 2018."""
    src = _src(spark, data_dir)
    posts = (src.postings
             .where(F.col("oper_date").between(F.lit(dt.date(2018, 1, 10)), F.lit(dt.date(2018, 1, 12))))
             .select(F.col("debet_account_rk").alias("account_rk"), "oper_date", "debet_amount"))
    return (src.accounts.select("account_rk", START).join(posts, "account_rk", "left")
            .select("account_rk", START, "oper_date", "debet_amount"))


JOIN_LEFT_DATE_RANGE_SQL = """
SELECT a.account_rk, a.data_actual_date, p.oper_date, p.debet_amount
FROM accounts a LEFT JOIN postings p ON p.debet_account_rk = a.account_rk
 AND p.oper_date BETWEEN DATE '2018-01-10' AND DATE '2018-01-12'
"""


def _account_currencies_by_day(accounts: DataFrame) -> DataFrame:
    """Each distinct account currency on every day of the month."""
    return (accounts.select("currency_rk").distinct()
            .select("currency_rk", F.explode(F.sequence(F.lit(MONTH_FIRST), F.lit(MONTH_LAST)))
                    .alias("on_date")))


def join_interval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate row valid per January day and account currency; 1 when none."""
    src = _src(spark, data_dir)
    base = _account_currencies_by_day(src.accounts)
    rates = (interval_rates(src.exchange_rates, MONTH_FIRST, MONTH_LAST))
    joined = base.join(rates, ["on_date", "currency_rk"], "left")
    return joined.select("on_date", "currency_rk", "rate_start",
                         F.coalesce("rate", F.lit(1.0)).alias("rate"))


JOIN_INTERVAL_RATE_SQL = """
WITH cd AS (SELECT currency_rk, CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-01-31',
                    INTERVAL 1 DAY)) AS DATE) AS on_date FROM (SELECT DISTINCT currency_rk FROM accounts))
SELECT d.on_date, d.currency_rk, r.data_actual_date AS rate_start,
       COALESCE(r.reduced_cource, 1.0) AS rate
FROM cd d LEFT JOIN exchange_rates r ON r.currency_rk = d.currency_rk
 AND r.data_actual_date <= d.on_date
 AND (r.data_actual_end_date IS NULL OR d.on_date <= r.data_actual_end_date)
"""


def join_asof_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rate per January day and account currency: the latest-starting valid one, else 1."""
    src = _src(spark, data_dir)
    base = _account_currencies_by_day(src.accounts)
    rates = (daily_rates(src.exchange_rates, MONTH_FIRST, MONTH_LAST))
    return (base.join(rates, ["on_date", "currency_rk"], "left")
            .select("on_date", "currency_rk", F.coalesce("rate", F.lit(1.0)).alias("rate")))


JOIN_ASOF_RATE_SQL = """
WITH cd AS (SELECT currency_rk, CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-01-31',
                    INTERVAL 1 DAY)) AS DATE) AS on_date FROM (SELECT DISTINCT currency_rk FROM accounts)),
m AS (SELECT d.on_date, d.currency_rk, r.reduced_cource,
             ROW_NUMBER() OVER (PARTITION BY d.on_date, d.currency_rk
                                ORDER BY r.data_actual_date DESC NULLS LAST) AS rn
      FROM cd d LEFT JOIN exchange_rates r ON r.currency_rk = d.currency_rk
       AND r.data_actual_date <= d.on_date
       AND (r.data_actual_end_date IS NULL OR d.on_date <= r.data_actual_end_date))
SELECT on_date, currency_rk, COALESCE(reduced_cource, 1.0) AS rate FROM m WHERE rn = 1
"""


def join_posting_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and account: postings as debit side and as credit side, in one pass."""
    t = daily_posting_totals(_src(spark, data_dir).postings)
    return t.select(F.col("on_date").alias("oper_date"), "account_rk",
                    F.col("n_debit").cast("long").alias("n_debit"),
                    F.col("n_credit").cast("long").alias("n_credit"),
                    F.col("debet_sum").cast(MONEY).alias("debet_sum"),
                    F.col("credit_sum").cast(MONEY).alias("credit_sum"))


JOIN_POSTING_ROLES_SQL = """
WITH legs AS (
  SELECT oper_date, debet_account_rk AS account_rk, 1 AS d, 0 AS c,
         CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8)) AS da, CAST(NULL AS DECIMAL(23,8)) AS ca
  FROM postings
  UNION ALL
  SELECT oper_date, credit_account_rk, 0, 1, NULL, CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8))
  FROM postings)
SELECT oper_date, account_rk, CAST(SUM(d) AS BIGINT) AS n_debit, CAST(SUM(c) AS BIGINT) AS n_credit,
       CAST(SUM(da) AS DECIMAL(23,8)) AS debet_sum, CAST(SUM(ca) AS DECIMAL(23,8)) AS credit_sum
FROM legs GROUP BY oper_date, account_rk
"""


def join_computed_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts matched to ledger accounts by number prefix against the code as text."""
    src = _src(spark, data_dir)
    chart = (src.ledger_accounts.select(
        F.col("ledger_account").cast("string").alias("ledger_account"), "chapter", "start_date"))
    acc = src.accounts.select("account_rk", START, ledger_prefix("account_number").alias("prefix"))
    return (acc.join(chart, F.col("prefix") == F.col("ledger_account"))
            .select("account_rk", START, "ledger_account", "chapter", "start_date"))


JOIN_COMPUTED_KEY_SQL = """
SELECT a.account_rk, a.data_actual_date, CAST(l.ledger_account AS VARCHAR) AS ledger_account,
       l.chapter, l.start_date
FROM accounts a JOIN ledger_accounts l ON SUBSTRING(a.account_number, 1, 5) = CAST(l.ledger_account AS VARCHAR)
"""


def join_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client rows whose complete key occurs more than once."""
    return C.rows_with_duplicated_key(_src(spark, data_dir).client_versions)


JOIN_DUPLICATE_KEYS_SQL = """
SELECT * FROM client_versions WHERE client_rk IS NOT NULL AND effective_from_date IS NOT NULL
QUALIFY COUNT(*) OVER (PARTITION BY client_rk, effective_from_date) >= 2
"""


def join_anti_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that keep-first deduplication deletes."""
    return C.rows_dropped_by_keep_first(_src(spark, data_dir).client_versions)


JOIN_ANTI_NOT_IN_SQL = """
SELECT * FROM client_versions WHERE row_id NOT IN (
  SELECT MIN(row_id) FROM client_versions GROUP BY client_rk, effective_from_date)
"""


def join_semi_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that keep-latest deduplication deletes."""
    return C.rows_dropped_by_keep_latest(_src(spark, data_dir).client_versions)


JOIN_SEMI_IN_SQL = """
SELECT * FROM client_versions WHERE row_id IN (
  SELECT row_id FROM (SELECT row_id, ROW_NUMBER() OVER (PARTITION BY client_rk, effective_from_date
         ORDER BY effective_to_date DESC NULLS FIRST, row_id) AS rn FROM client_versions)
  WHERE rn > 1)
"""


# -- scalar functions ------------------------------------------------------------

def fn_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rate row's rate, or 1 when missing."""
    return _src(spark, data_dir).exchange_rates.select(
        START, "currency_rk", F.coalesce("reduced_cource", F.lit(1.0)).alias("rate_or_one"))


FN_COALESCE_SQL = """
SELECT data_actual_date, currency_rk, COALESCE(reduced_cource, 1.0) AS rate_or_one
FROM exchange_rates
"""


def fn_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign of each account version: asset 1, liability -1, otherwise NULL."""
    return _src(spark, data_dir).accounts.select(START, "account_rk",
                                                 char_sign("char_type").alias("sign"))


FN_CASE_SQL = """
SELECT data_actual_date, account_rk,
       CAST(CASE WHEN char_type = 'А' THEN 1 WHEN char_type = 'П' THEN -1 END AS INTEGER) AS sign
FROM accounts
"""


def fn_money_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted amounts as money, their difference and a negation."""
    p = _src(spark, data_dir).postings
    credit, debit = to_money("credit_amount"), to_money("debet_amount")
    return p.select("oper_date", "credit_account_rk", "debet_account_rk",
                    credit.alias("credit_money"), debit.alias("debet_money"),
                    (debit - credit).cast(MONEY).alias("diff"), (-credit).cast(MONEY).alias("neg_credit"))


FN_MONEY_ARITHMETIC_SQL = """
WITH m AS (SELECT oper_date, credit_account_rk, debet_account_rk,
                  CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8)) AS credit_money,
                  CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8)) AS debet_money FROM postings)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_money, debet_money,
       CAST(debet_money - credit_money AS DECIMAL(23,8)) AS diff,
       CAST(-credit_money AS DECIMAL(23,8)) AS neg_credit
FROM m
"""


def fn_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger prefix of every account number."""
    return _src(spark, data_dir).accounts.select(START, "account_rk",
                                                 ledger_prefix("account_number").alias("prefix"))


FN_SUBSTRING_SQL = """
SELECT data_actual_date, account_rk, SUBSTRING(account_number, 1, 5) AS prefix FROM accounts
"""


def fn_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger codes and start dates as text."""
    return _src(spark, data_dir).ledger_accounts.select(
        "ledger_account", "start_date", F.col("ledger_account").cast("string").alias("ledger_text"),
        F.date_format("start_date", "yyyy-MM-dd").alias("start_text"))


FN_CAST_SQL = """
SELECT ledger_account, start_date, CAST(ledger_account AS VARCHAR) AS ledger_text,
       strftime(start_date, '%Y-%m-%d') AS start_text FROM ledger_accounts
"""


def fn_reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting period of every posting day taken as a report date."""
    days = _src(spark, data_dir).postings.select(F.col("oper_date").alias("report_date")).distinct()
    from_date, to_date, in_date = reporting_period("report_date")
    return days.select("report_date", from_date.alias("from_date"), to_date.alias("to_date"),
                       in_date.alias("balance_in_date"))


FN_REPORTING_PERIOD_SQL = """
SELECT report_date,
       CAST(date_trunc('month', report_date) - INTERVAL 1 MONTH AS DATE) AS from_date,
       CAST(date_trunc('month', report_date) - INTERVAL 1 DAY AS DATE) AS to_date,
       CAST(date_trunc('month', report_date) - INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS balance_in_date
FROM (SELECT DISTINCT oper_date AS report_date FROM postings)
"""


def fn_trim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw start-date texts trimmed, tested for blank and matched to a layout."""
    feed = _src(spark, data_dir).account_feed
    return feed.select("line_no", strip_blanks("data_actual_date").alias("trimmed"),
                       is_blank("data_actual_date").alias("is_blank"),
                       date_layout("data_actual_date").alias("layout"))


FN_TRIM_MATCH_SQL = """
WITH t AS (SELECT line_no, regexp_replace(data_actual_date, '^[ \\t]+|[ \\t]+$', '', 'g') AS trimmed
           FROM account_feed)
SELECT line_no, trimmed, (trimmed IS NULL OR trimmed = '') AS is_blank,
  CASE WHEN regexp_full_match(trimmed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'yyyy-MM-dd'
       WHEN regexp_full_match(trimmed, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}') THEN 'dd.MM.yyyy'
       WHEN regexp_full_match(trimmed, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN 'dd-MM-yyyy' END AS layout
FROM t
"""


def fn_date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account versions expanded into their valid days of January 2018."""
    acc = _src(spark, data_dir).accounts.select("account_rk", START, END)
    return expand_days(acc, MONTH_FIRST, MONTH_LAST).select("account_rk", START, "on_date")


FN_DATE_SERIES_SQL = """
SELECT a.account_rk, a.data_actual_date, CAST(d.d AS DATE) AS on_date
FROM accounts a JOIN range(DATE '2018-01-01', DATE '2018-02-01', INTERVAL 1 DAY) d(d)
  ON a.data_actual_date <= CAST(d.d AS DATE) AND CAST(d.d AS DATE) <= a.data_actual_end_date
"""


def fn_duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole seconds from client opening time to the start of its effectivity day."""
    c = _src(spark, data_dir).client_versions
    midnight = F.col("effective_from_date").cast("timestamp_ntz")
    return c.select("row_id", F.timestamp_diff("SECOND", F.col("client_open_dttm"), midnight)
                    .alias("seconds"))


FN_DURATION_SECONDS_SQL = """
SELECT row_id, CAST(trunc(epoch(CAST(effective_from_date AS TIMESTAMP)) - epoch(client_open_dttm))
       AS BIGINT) AS seconds
FROM client_versions
"""


def truncate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency rows with codes cut to three characters."""
    c = _src(spark, data_dir).currencies
    return c.withColumns({"currency_code": truncate_code("currency_code"),
                          "code_iso_char": truncate_code("code_iso_char")})


TRUNCATE_CODES_SQL = """
SELECT currency_rk, data_actual_date, data_actual_end_date,
       SUBSTRING(currency_code, 1, 3) AS currency_code, SUBSTRING(code_iso_char, 1, 3) AS code_iso_char
FROM currencies
"""
