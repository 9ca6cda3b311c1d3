"""Cross-check SQL for the ledger marts, in the style of the legacy warehouse SQL.

These statements compute the same results as :mod:`ledgerflow.jobs.ledger`
by another route: range joins instead of day expansion, for instance.  They run on DuckDB over the source tables registered under
their names, and the test suite compares them with the Spark jobs.

A double becomes money by rounding its shortest decimal text half away from
zero, the same rule Spark's cast applies.
"""

from __future__ import annotations

import datetime as dt

FIRST = dt.date(2018, 1, 1)
LAST = dt.date(2018, 1, 31)
SEED = dt.date(2017, 12, 31)


def money(x: str) -> str:
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(23,8))"


def rate(x: str) -> str:
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(14,8))"


def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def _days() -> list[dt.date]:
    return [FIRST + dt.timedelta(days=i) for i in range((LAST - FIRST).days + 1)]


_OPENING = f"""
  SELECT s.account_rk, {money('s.balance_out')} AS balance_out,
         CAST({money('s.balance_out')} * {rate('COALESCE(r.reduced_cource, 1)')} AS DECIMAL(23,8))
           AS balance_out_rub, s.on_date
  FROM balance_snapshot s
  LEFT JOIN (SELECT account_rk, currency_rk, ROW_NUMBER() OVER (PARTITION BY account_rk
               ORDER BY data_actual_date DESC) AS rn
             FROM accounts WHERE data_actual_date <= {_d(SEED)} AND {_d(SEED)} <= data_actual_end_date) v
    ON v.account_rk = s.account_rk AND v.rn = 1
  LEFT JOIN (SELECT currency_rk, reduced_cource, ROW_NUMBER() OVER (PARTITION BY currency_rk
               ORDER BY data_actual_date DESC) AS rn
             FROM exchange_rates WHERE data_actual_date <= {_d(SEED)}
              AND (data_actual_end_date IS NULL OR {_d(SEED)} <= data_actual_end_date)) r
    ON r.currency_rk = COALESCE(v.currency_rk, s.currency_rk) AND r.rn = 1
  WHERE s.on_date = {_d(SEED)}"""

OPENING_BALANCE_SQL = _OPENING

_DAYS_CTE = f"""days AS (SELECT CAST(unnest(generate_series({_d(FIRST)}, {_d(LAST)}, INTERVAL 1 DAY)) AS DATE)
              AS on_date)"""

_VALID_LATEST = f"""valid AS MATERIALIZED (
  SELECT on_date, account_rk, char_type, currency_rk FROM (
    SELECT d.on_date, a.account_rk, a.char_type, a.currency_rk,
           ROW_NUMBER() OVER (PARTITION BY d.on_date, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
    FROM days d JOIN accounts a ON a.data_actual_date <= d.on_date AND d.on_date <= a.data_actual_end_date)
  WHERE rn = 1)"""

_TURNOVER_CTES = f"""{_DAYS_CTE},
{_VALID_LATEST},
legs AS (
  SELECT oper_date AS on_date, debet_account_rk AS account_rk, {money('debet_amount')} AS deb,
         CAST(NULL AS DECIMAL(23,8)) AS cre FROM postings WHERE oper_date BETWEEN {_d(FIRST)} AND {_d(LAST)}
  UNION ALL
  SELECT oper_date, credit_account_rk, NULL, {money('credit_amount')}
  FROM postings WHERE oper_date BETWEEN {_d(FIRST)} AND {_d(LAST)}),
tot AS (SELECT on_date, account_rk, SUM(deb) AS deb, SUM(cre) AS cre FROM legs GROUP BY 1, 2),
rates AS (
  SELECT on_date, currency_rk, reduced_cource FROM (
    SELECT d.on_date, r.currency_rk, r.reduced_cource,
           ROW_NUMBER() OVER (PARTITION BY d.on_date, r.currency_rk ORDER BY r.data_actual_date DESC) AS rn
    FROM days d JOIN exchange_rates r ON r.data_actual_date <= d.on_date
     AND (r.data_actual_end_date IS NULL OR d.on_date <= r.data_actual_end_date)) WHERE rn = 1),
turnover AS MATERIALIZED (
  SELECT t.on_date, t.account_rk,
         CAST(t.cre AS DECIMAL(23,8)) AS credit_amount,
         CAST(CAST(t.cre AS DECIMAL(23,8)) * {rate('COALESCE(r.reduced_cource, 1)')} AS DECIMAL(23,8)) AS credit_amount_rub,
         CAST(t.deb AS DECIMAL(23,8)) AS debet_amount,
         CAST(CAST(t.deb AS DECIMAL(23,8)) * {rate('COALESCE(r.reduced_cource, 1)')} AS DECIMAL(23,8)) AS debet_amount_rub
  FROM tot t JOIN valid v ON v.on_date = t.on_date AND v.account_rk = t.account_rk
  LEFT JOIN rates r ON r.on_date = t.on_date AND r.currency_rk = v.currency_rk)"""

ACCOUNT_TURNOVER_SQL = f"""
WITH {_TURNOVER_CTES}
SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub FROM turnover
"""


def _running(side: str, opening: str) -> str:
    """Running balance of a measure: restarts after a missing day and after an unknown sign."""
    return (f"CASE WHEN sign IS NOT NULL THEN CAST(SUM(sign * {side}) OVER stretch + CASE WHEN broken = 0 "
            f"AND first_day = {_d(FIRST)} THEN {opening} ELSE 0 END AS DECIMAL(23,8)) END")


def _balances(seeded: bool) -> str:
    """CTEs ending in ``balances``: closing balances of every valid account and day."""
    seed = "seed" if seeded else "(SELECT * FROM seed WHERE false)"
    return f"""
seed AS MATERIALIZED ({_OPENING}),
moves AS (
  SELECT v.account_rk, v.on_date, CASE v.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS sign,
         COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0) AS net,
         COALESCE(t.debet_amount_rub, 0) - COALESCE(t.credit_amount_rub, 0) AS net_rub,
         v.on_date - CAST(ROW_NUMBER() OVER (PARTITION BY v.account_rk ORDER BY v.on_date) AS INTEGER) AS run
  FROM valid v LEFT JOIN turnover t USING (account_rk, on_date)),
placed AS (
  SELECT *, COUNT(*) FILTER (sign IS NULL) OVER (PARTITION BY account_rk, run ORDER BY on_date) AS broken,
         MIN(on_date) OVER (PARTITION BY account_rk, run) AS first_day
  FROM moves),
balances AS MATERIALIZED (
  SELECT p.account_rk, {_running('net', 'COALESCE(s.balance_out, 0)')} AS balance_out,
         {_running('net_rub', 'COALESCE(s.balance_out_rub, 0)')} AS balance_out_rub, p.on_date
  FROM placed p LEFT JOIN {seed} s ON s.account_rk = p.account_rk
  WINDOW stretch AS (PARTITION BY p.account_rk, run, broken ORDER BY p.on_date))"""


ACCOUNT_BALANCE_SQL = f"""
WITH {_TURNOVER_CTES},{_balances(True)}
SELECT * FROM balances
"""

WINDOW_RUNNING_BALANCE_SQL = f"""
WITH {_TURNOVER_CTES},{_balances(False)}
SELECT account_rk, on_date, balance_out AS running FROM balances
"""

JOIN_PREVIOUS_DAY_SQL = f"""
WITH {_TURNOVER_CTES},{_balances(True)},
mart AS (SELECT account_rk, balance_out, on_date FROM seed UNION ALL
         SELECT account_rk, balance_out, on_date FROM balances)
SELECT m.account_rk, m.on_date, m.balance_out, p.balance_out AS prev_balance_out
FROM mart m LEFT JOIN mart p ON p.account_rk = m.account_rk AND p.on_date = m.on_date - INTERVAL 1 DAY
WHERE m.on_date >= {_d(FIRST)}
"""

_F101_TAIL = """
  SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, chapter,
         SUBSTRING(account_number, 1, 5) AS ledger_account, char_type AS characteristic,
{measures}
  FROM per_account GROUP BY chapter, SUBSTRING(account_number, 1, 5), char_type"""


def _f101_measures() -> str:
    src = {"balance_in": "b_in", "turn_deb": "t_deb", "turn_cre": "t_cre", "balance_out": "b_out"}
    cls = {"rub": "currency_code IN ('810', '643')", "val": "currency_code NOT IN ('810', '643')",
           "total": "true"}
    out = []
    for m, s in src.items():
        for c, cond in cls.items():
            out.append(f"    CAST(COALESCE(SUM(CASE WHEN {cond} THEN {s} END), 0) AS DECIMAL(23,8)) AS {m}_{c}")
            out.append(f"    CAST(NULL AS DECIMAL(23,8)) AS r_{m}_{c}")
    return ",\n".join(out)


F101_REPORT_SQL = f"""
WITH {_TURNOVER_CTES},{_balances(True)},
mart AS MATERIALIZED (SELECT * FROM seed UNION ALL SELECT * FROM balances),
acc AS (SELECT * FROM (SELECT a.*, ROW_NUMBER() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn
                       FROM accounts a WHERE data_actual_date <= DATE '2018-01-31'
                        AND data_actual_end_date >= DATE '2018-01-01') WHERE rn = 1),
led AS (SELECT * FROM (SELECT l.*, ROW_NUMBER() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) AS rn
                       FROM ledger_accounts l WHERE start_date <= DATE '2018-01-31') WHERE rn = 1),
per_account AS (
  SELECT a.account_rk, a.account_number, a.char_type, a.currency_code, l.chapter,
    (SELECT SUM(balance_out_rub) FROM mart m WHERE m.account_rk = a.account_rk AND m.on_date = DATE '2017-12-31') AS b_in,
    (SELECT SUM(balance_out_rub) FROM mart m WHERE m.account_rk = a.account_rk AND m.on_date = DATE '2018-01-31') AS b_out,
    (SELECT SUM(debet_amount_rub) FROM turnover t WHERE t.account_rk = a.account_rk) AS t_deb,
    (SELECT SUM(credit_amount_rub) FROM turnover t WHERE t.account_rk = a.account_rk) AS t_cre
  FROM acc a JOIN led l ON SUBSTRING(a.account_number, 1, 5) = CAST(l.ledger_account AS VARCHAR))
{_F101_TAIL.format(measures=_f101_measures())}
"""

_F101_SUMS = ", ".join(f"sum({m}_{c})::DECIMAL(23,8) AS {m}_{c}"
                       for m in ("balance_in", "turn_deb", "turn_cre", "balance_out") for c in ("rub", "val", "total"))

#: Each level is added up by a query of its own.
F101_SUBTOTALS_SQL = f"""
WITH report AS ({F101_REPORT_SQL}),
chart AS (
    SELECT ledger_account::VARCHAR AS ledger_account, section_number, ledger1_account FROM ledger_accounts
    WHERE start_date <= DATE '2018-01-31'
    QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1),
placed AS (SELECT * FROM report JOIN chart USING (ledger_account))
SELECT from_date, to_date, 'ledger1_account' AS level, chapter, section_number, ledger1_account, characteristic,
       {_F101_SUMS} FROM placed GROUP BY ALL
UNION ALL
SELECT from_date, to_date, 'section', chapter, section_number, NULL, characteristic, {_F101_SUMS}
FROM placed GROUP BY ALL
UNION ALL
SELECT from_date, to_date, 'chapter', chapter, NULL, NULL, characteristic, {_F101_SUMS}
FROM placed GROUP BY ALL
"""
