"""The loan-holiday mart, its refresh from a fresh deal extract, and period checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.feed_sql import LOAD_LOAN_SOURCES_SQL
from ledgerflow.jobs.loads import load_deal_batch
from ledgerflow.operators.audit import RunLog
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans import loans as LN
from ledgerflow.schemas import LOAN_HOLIDAY_INFO, MISSING_PERIODS, PERIOD_PROFILE
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import SourceTables


def _sources(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    mart = LN.loan_holiday_info(deals, holidays, products)
    return {"deal_info": deals, "loan_holidays": holidays, "products": products,
            "loan_holiday_info": mart}


def loan_holiday_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan-holiday mart, replaced as a whole and read back."""
    src = SourceTables(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "loan-holiday-info"))
    wh.full_refresh(LOAN_HOLIDAY_INFO,
                    LN.loan_holiday_info(src.deal_info, src.loan_holidays, src.products))
    return wh.read(LOAN_HOLIDAY_INFO)


LOAN_HOLIDAY_INFO_SQL = """
SELECT d.deal_rk, h.effective_from_date, h.effective_to_date, d.agreement_rk, d.client_rk,
       d.account_rk, d.department_rk, d.product_rk, p.product_name, d.deal_type_cd,
       d.deal_start_date, d.deal_name, d.deal_num AS deal_number, d.deal_sum,
       h.loan_holiday_type_cd, h.loan_holiday_start_date, h.loan_holiday_finish_date,
       h.loan_holiday_fact_finish_date, h.loan_holiday_finish_flg, h.loan_holiday_last_possible_date
FROM deal_info d
LEFT JOIN loan_holidays h ON d.deal_rk = h.deal_rk AND d.effective_from_date = h.effective_from_date
LEFT JOIN products p ON p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date
"""


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per effectivity period in each loan source and the mart."""
    src = SourceTables(spark, data_dir)
    return LN.period_profile(_sources(src.deal_info, src.loan_holidays, src.products))


PERIOD_PROFILE_SQL = """
WITH mart AS (""" + LOAN_HOLIDAY_INFO_SQL + """)
SELECT 'deal_info' AS source, effective_from_date, effective_to_date, COUNT(*) AS cnt_rows
FROM deal_info GROUP BY 2, 3
UNION ALL SELECT 'loan_holidays', effective_from_date, effective_to_date, COUNT(*) FROM loan_holidays GROUP BY 2, 3
UNION ALL SELECT 'products', effective_from_date, effective_to_date, COUNT(*) FROM products GROUP BY 2, 3
UNION ALL SELECT 'loan_holiday_info', effective_from_date, effective_to_date, COUNT(*) FROM mart GROUP BY 2, 3
"""


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods seen in some loan source but absent from another or from the mart."""
    src = SourceTables(spark, data_dir)
    return LN.missing_periods(_sources(src.deal_info, src.loan_holidays, src.products))


MISSING_PERIODS_SQL = """
WITH mart AS (""" + LOAN_HOLIDAY_INFO_SQL + """),
present AS (
  SELECT DISTINCT 'deal_info' AS source, effective_from_date, effective_to_date FROM deal_info
  UNION SELECT DISTINCT 'loan_holidays', effective_from_date, effective_to_date FROM loan_holidays
  UNION SELECT DISTINCT 'products', effective_from_date, effective_to_date FROM products
  UNION SELECT DISTINCT 'loan_holiday_info', effective_from_date, effective_to_date FROM mart),
periods AS (SELECT DISTINCT effective_from_date, effective_to_date FROM present
            WHERE effective_from_date IS NOT NULL AND effective_to_date IS NOT NULL),
sources AS (SELECT * FROM (VALUES ('deal_info'), ('loan_holidays'), ('products'),
                                  ('loan_holiday_info')) s(source))
SELECT s.source, p.effective_from_date, p.effective_to_date
FROM sources s, periods p
WHERE NOT EXISTS (SELECT 1 FROM present x WHERE x.source = s.source
                  AND x.effective_from_date = p.effective_from_date
                  AND x.effective_to_date = p.effective_to_date)
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring more than once in the products and loan-holiday sources."""
    src = SourceTables(spark, data_dir)
    return LN.duplicate_key_report({"products": (src.products, "product_rk"),
                                    "loan_holidays": (src.loan_holidays, "deal_rk")})


DUPLICATE_KEY_REPORT_SQL = """
SELECT 'products' AS source, product_rk AS key_rk, effective_from_date, COUNT(*) AS cnt_rows
FROM products GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'loan_holidays', deal_rk, effective_from_date, COUNT(*) FROM loan_holidays
GROUP BY 2, 3 HAVING COUNT(*) > 1
"""


def loan_holiday_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload deals from the fresh extract, rebuild the mart, report missing periods."""
    src = SourceTables(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "loan-holiday-refresh"))
    deals = load_deal_batch(wh, src.deal_info, src.deal_feed)
    log = RunLog(wh)
    with log.step("refresh_loan_holiday_info", LOAN_HOLIDAY_INFO.qualified) as info:
        info["rows"] = wh.full_refresh(LOAN_HOLIDAY_INFO,
                        LN.loan_holiday_info(deals, src.loan_holidays, src.products))
    mart = wh.read(LOAN_HOLIDAY_INFO)
    sources = {"deal_info": deals, "loan_holidays": src.loan_holidays,
               "products": src.products, "loan_holiday_info": mart}
    with log.step("period_profile", PERIOD_PROFILE.qualified) as info:
        info["rows"] = wh.full_refresh(PERIOD_PROFILE, LN.period_profile(sources))
    with log.step("missing_periods", MISSING_PERIODS.qualified) as info:
        info["rows"] = wh.full_refresh(MISSING_PERIODS, LN.missing_periods(sources))
    return mart


LOAN_HOLIDAY_REFRESH_SQL = LOAN_HOLIDAY_INFO_SQL.replace(
    "FROM deal_info d", "FROM (" + LOAD_LOAN_SOURCES_SQL + ") d")
