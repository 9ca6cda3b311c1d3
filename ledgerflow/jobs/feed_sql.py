"""Cross-check SQL for the extract parsing and load jobs, run by DuckDB in the tests.

Dates are parsed with strptime after the same shape checks; identifiers
must be digits that fit 64 bits; an empty field is NULL.
"""

from __future__ import annotations

from ledgerflow.jobs.ledger_sql import ACCOUNT_BALANCE_SQL, ACCOUNT_TURNOVER_SQL, OPENING_BALANCE_SQL

_TRIM = "regexp_replace({x}, '^[ \\t]+|[ \\t]+$', '', 'g')"


def trimmed(x: str) -> str:
    return _TRIM.format(x=x)


def day(x: str) -> str:
    t = trimmed(x)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d.%m.%Y') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END")


def ident(x: str) -> str:
    t = trimmed(x)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def text(x: str) -> str:
    return f"NULLIF({x}, '')"


ACCOUNT_COLUMNS = ("data_actual_date, data_actual_end_date, account_rk, account_number, char_type, "
                   "currency_rk, currency_code")

_ACCOUNT_LINES = f"""
  SELECT line_no, file_name,
         {day('data_actual_date')} AS data_actual_date,
         {day('data_actual_end_date')} AS data_actual_end_date,
         {ident('account_rk')} AS account_rk,
         {text('account_number')} AS account_number,
         {text('char_type')} AS char_type,
         {ident('currency_rk')} AS currency_rk,
         {text('currency_code')} AS currency_code
  FROM account_feed"""

_CHECKED = f"""
  SELECT *, COALESCE(data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL
                     AND account_rk IS NOT NULL AND account_number IS NOT NULL AND char_type IS NOT NULL
                     AND currency_rk IS NOT NULL AND currency_code IS NOT NULL
                     AND length(account_number) <= 20 AND length(char_type) <= 1
                     AND length(currency_code) <= 3, false) AS valid
  FROM ({_ACCOUNT_LINES})"""

PARSE_DATE_COLUMNS_SQL = f"""
SELECT line_no, {day('data_actual_date')} AS data_actual_date,
       {day('data_actual_end_date')} AS data_actual_end_date
FROM account_feed
"""

CONFORM_SCHEMA_SQL = f"SELECT line_no, {ACCOUNT_COLUMNS}, valid FROM ({_CHECKED})"


def _upsert(incoming: str) -> str:
    return f"""
WITH checked AS ({_CHECKED}),
incoming AS ({incoming}),
last AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY data_actual_date, account_rk
                        ORDER BY file_name DESC, line_no DESC) AS rn FROM incoming) WHERE rn = 1)
SELECT {ACCOUNT_COLUMNS} FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.data_actual_date = a.data_actual_date
                  AND l.account_rk = a.account_rk)
UNION ALL
SELECT {ACCOUNT_COLUMNS} FROM last
"""


LOAD_DETAIL_LAYER_SQL = _upsert("""SELECT * FROM checked WHERE file_name IN (
    SELECT file_name FROM checked GROUP BY file_name HAVING bool_and(valid))""")

WRITE_UPSERT_SQL = _upsert("SELECT * FROM checked WHERE valid")

DISTINCT_VALUES_SQL = f"SELECT DISTINCT {day('effective_from_date')} AS effective_from_date FROM deal_feed"

DEAL_COLUMNS = ("deal_rk, deal_num, deal_name, deal_sum, client_rk, account_rk, agreement_rk, "
                "deal_start_date, department_rk, product_rk, deal_type_cd, effective_from_date, "
                "effective_to_date")

_DEAL_BATCH = f"""
  SELECT {ident('deal_rk')} AS deal_rk, {text('deal_num')} AS deal_num, {text('deal_name')} AS deal_name,
         CASE WHEN {trimmed('deal_sum')} <> '' THEN TRY_CAST({trimmed('deal_sum')} AS DECIMAL(23,8)) END
           AS deal_sum,
         {ident('client_rk')} AS client_rk, {ident('account_rk')} AS account_rk,
         {ident('agreement_rk')} AS agreement_rk, {day('deal_start_date')} AS deal_start_date,
         {ident('department_rk')} AS department_rk, {ident('product_rk')} AS product_rk,
         {text('deal_type_cd')} AS deal_type_cd, {day('effective_from_date')} AS effective_from_date,
         {day('effective_to_date')} AS effective_to_date
  FROM deal_feed"""

LOAD_LOAN_SOURCES_SQL = f"""
WITH batch AS ({_DEAL_BATCH})
SELECT {DEAL_COLUMNS} FROM deal_info
WHERE effective_from_date NOT IN (SELECT effective_from_date FROM batch)
UNION ALL
SELECT {DEAL_COLUMNS} FROM batch
"""

WRITE_REPLACE_BATCH_DATES_SQL = LOAD_LOAN_SOURCES_SQL

WRITE_FULL_REFRESH_SQL = "SELECT product_rk, product_name, effective_from_date, effective_to_date FROM products"

WRITE_APPEND_SQL = f"""
WITH t AS ({ACCOUNT_TURNOVER_SQL})
SELECT * FROM t UNION ALL SELECT * FROM t WHERE on_date = DATE '2018-01-15'
"""

WRITE_REPLACE_SLICE_SQL = f"""
SELECT * FROM ({ACCOUNT_TURNOVER_SQL}) WHERE on_date <> DATE '2018-01-21'
"""

ACCOUNT_BALANCE_RESTART_SQL = f"""
SELECT account_rk, balance_out, balance_out_rub, on_date FROM ({OPENING_BALANCE_SQL})
UNION ALL
SELECT account_rk, balance_out, balance_out_rub, on_date FROM ({ACCOUNT_BALANCE_SQL})
"""
