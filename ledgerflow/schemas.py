"""Table specifications of the warehouse layers.

``ds`` holds the detail layer loaded from extracts, ``rd`` the loan
sources, ``dm`` the marts and reports, ``logs`` the run log.  Each spec
gives the column types, the business key, the partition columns and how the
table is loaded.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

MONEY = DecimalType(23, 8)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    load_mode: str = "append"
    required: tuple[str, ...] = ()
    max_lengths: dict = field(default_factory=dict)
    # > 0: rows are stored in that many hash buckets of the key (folders
    # ``key_bucket=N``), so an upsert rewrites only the buckets it touches
    buckets: int = 0

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


ACCOUNTS = TableSpec(
    "ds", "accounts",
    _struct(("data_actual_date", DateType()), ("data_actual_end_date", DateType()),
            ("account_rk", LongType()), ("account_number", StringType()),
            ("char_type", StringType()), ("currency_rk", LongType()),
            ("currency_code", StringType())),
    key=("data_actual_date", "account_rk"), load_mode="upsert", buckets=32,
    required=("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
              "char_type", "currency_rk", "currency_code"),
    max_lengths={"account_number": 20, "char_type": 1, "currency_code": 3})

POSTINGS = TableSpec(
    "ds", "postings",
    _struct(("oper_date", DateType()), ("credit_account_rk", LongType()),
            ("debet_account_rk", LongType()), ("credit_amount", DoubleType()),
            ("debet_amount", DoubleType())),
    partition_by=("oper_date",), load_mode="full_refresh",
    required=("oper_date", "credit_account_rk", "debet_account_rk"))

BALANCE_SNAPSHOT = TableSpec(
    "ds", "balance_snapshot",
    _struct(("on_date", DateType()), ("account_rk", LongType()), ("currency_rk", LongType()),
            ("balance_out", DoubleType())),
    key=("on_date", "account_rk"), load_mode="upsert", required=("on_date", "account_rk"))

EXCHANGE_RATES = TableSpec(
    "ds", "exchange_rates",
    _struct(("data_actual_date", DateType()), ("data_actual_end_date", DateType()),
            ("currency_rk", LongType()), ("reduced_cource", DoubleType()),
            ("code_iso_num", StringType())),
    key=("data_actual_date", "currency_rk"), load_mode="upsert",
    required=("data_actual_date", "currency_rk"), max_lengths={"code_iso_num": 3})

CURRENCIES = TableSpec(
    "ds", "currencies",
    _struct(("currency_rk", LongType()), ("data_actual_date", DateType()),
            ("data_actual_end_date", DateType()), ("currency_code", StringType()),
            ("code_iso_char", StringType())),
    key=("currency_rk", "data_actual_date"), load_mode="upsert",
    required=("currency_rk", "data_actual_date"),
    max_lengths={"currency_code": 3, "code_iso_char": 3})

_LEDGER_FLAGS = ("is_resident", "is_reserve", "is_reserved", "is_loan", "is_reserved_assets",
                 "is_overdue", "is_interest", "is_rub_only")
LEDGER_ACCOUNTS = TableSpec(
    "ds", "ledger_accounts",
    _struct(("chapter", StringType()), ("chapter_name", StringType()),
            ("section_number", IntegerType()), ("section_name", StringType()),
            ("subsection_name", StringType()), ("ledger1_account", IntegerType()),
            ("ledger1_account_name", StringType()), ("ledger_account", IntegerType()),
            ("ledger_account_name", StringType()), ("characteristic", StringType()),
            ("is_resident", IntegerType()), ("is_reserve", IntegerType()),
            ("is_reserved", IntegerType()), ("is_loan", IntegerType()),
            ("is_reserved_assets", IntegerType()), ("is_overdue", IntegerType()),
            ("is_interest", IntegerType()), ("pair_account", StringType()),
            ("start_date", DateType()), ("end_date", DateType()), ("is_rub_only", IntegerType()),
            ("min_term", StringType()), ("min_term_measure", StringType()),
            ("max_term", StringType()), ("max_term_measure", StringType()),
            ("ledger_acc_full_name_translit", StringType()), ("is_revaluation", StringType()),
            ("is_correct", StringType())),
    key=("ledger_account", "start_date"), load_mode="upsert",
    required=("ledger_account", "start_date"),
    max_lengths={"chapter": 1, "chapter_name": 16, "section_name": 22, "subsection_name": 21,
                 "ledger1_account_name": 47, "ledger_account_name": 153, "characteristic": 1,
                 "pair_account": 5, "min_term": 1, "min_term_measure": 1, "max_term": 1,
                 "max_term_measure": 1, "ledger_acc_full_name_translit": 1, "is_revaluation": 1,
                 "is_correct": 1})

# Integer flags of the chart of accounts default to 0 when a file omits them.
LEDGER_DEFAULTS = {flag: 0 for flag in _LEDGER_FLAGS}

ACCOUNT_TURNOVER = TableSpec(
    "dm", "account_turnover",
    _struct(("on_date", DateType()), ("account_rk", LongType()), ("credit_amount", MONEY),
            ("credit_amount_rub", MONEY), ("debet_amount", MONEY), ("debet_amount_rub", MONEY)),
    key=("on_date", "account_rk"), partition_by=("on_date",), load_mode="replace_slice")

ACCOUNT_BALANCE = TableSpec(
    "dm", "account_balance",
    _struct(("account_rk", LongType()), ("balance_out", MONEY), ("balance_out_rub", MONEY),
            ("on_date", DateType())),
    key=("account_rk", "on_date"), partition_by=("on_date",), load_mode="replace_slice")

# Spans of days with an unchanged balance.  A span lies in the partition of its last day's month,
# so a further month rewrites only the spans that reach it.
BALANCE_SPANS = TableSpec(
    "dm", "balance_spans",
    _struct(("account_rk", LongType()), ("from_date", DateType()), ("to_date", DateType()),
            ("balance_out", MONEY), ("balance_out_rub", MONEY), ("last_month", DateType())),
    key=("account_rk", "from_date"), partition_by=("last_month",), load_mode="replace_slice")

LEDGER_CORRESPONDENCE = TableSpec(
    "dm", "ledger_correspondence",
    _struct(("debet_ledger_account", StringType()), ("credit_ledger_account", StringType()),
            ("n_postings", LongType()), ("debet_amount_rub", MONEY), ("credit_amount_rub", MONEY)),
    key=("debet_ledger_account", "credit_ledger_account"), load_mode="full_refresh")

DAILY_COUNTERPARTIES = TableSpec(
    "dm", "daily_counterparties",
    _struct(("on_date", DateType()), ("account_rk", LongType()), ("counterparties", BinaryType())),
    key=("on_date", "account_rk"), partition_by=("on_date",), load_mode="replace_slice")

OVERDRAFT_ALERTS = TableSpec(
    "dm", "overdraft_alerts",
    _struct(("account_rk", LongType()), ("on_date", DateType()), ("balance_out", MONEY)),
    key=("account_rk", "on_date"), load_mode="full_refresh")

_F101_FIELDS = [("from_date", DateType()), ("to_date", DateType()), ("chapter", StringType()),
                ("ledger_account", StringType()), ("characteristic", StringType())] + [
    (f"{p}{m}_{c}", MONEY) for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for c in ("rub", "val", "total") for p in ("", "r_")]

F101_REPORT = TableSpec(
    "dm", "f101_report", _struct(*_F101_FIELDS),
    key=("from_date", "to_date", "chapter", "ledger_account", "characteristic"),
    partition_by=("from_date", "to_date"), load_mode="replace_slice")

F101_REPORT_COPY = TableSpec(
    "dm", "f101_report_copy", _struct(*_F101_FIELDS),
    key=("from_date", "to_date", "chapter", "ledger_account", "characteristic"),
    partition_by=("from_date", "to_date"), load_mode="replace_slice")

CLIENT = TableSpec(
    "dm", "client",
    _struct(("client_rk", LongType()), ("effective_from_date", DateType()),
            ("effective_to_date", DateType()), ("client_id", StringType()),
            ("card_type_code", StringType()), ("counterparty_type_cd", StringType()),
            ("black_list_flag", BooleanType()), ("client_open_dttm", TimestampNTZType()),
            ("bankruptcy_rk", LongType()), ("account_rk", LongType()),
            ("address_rk", LongType()), ("department_rk", LongType()), ("row_id", LongType())),
    key=("client_rk", "effective_from_date"), load_mode="full_refresh")

DEAL_INFO = TableSpec(
    "rd", "deal_info",
    _struct(("deal_rk", LongType()), ("deal_num", StringType()), ("deal_name", StringType()),
            ("deal_sum", MONEY), ("client_rk", LongType()), ("account_rk", LongType()),
            ("agreement_rk", LongType()), ("deal_start_date", DateType()),
            ("department_rk", LongType()), ("product_rk", LongType()),
            ("deal_type_cd", StringType()), ("effective_from_date", DateType()),
            ("effective_to_date", DateType())),
    key=("deal_rk", "effective_from_date"), partition_by=("effective_from_date",),
    load_mode="replace_batch_dates", required=("effective_from_date",))

LOAN_HOLIDAYS = TableSpec(
    "rd", "loan_holidays",
    _struct(("deal_rk", LongType()), ("loan_holiday_type_cd", StringType()),
            ("loan_holiday_start_date", DateType()), ("loan_holiday_finish_date", DateType()),
            ("loan_holiday_fact_finish_date", DateType()),
            ("loan_holiday_finish_flg", BooleanType()),
            ("loan_holiday_last_possible_date", DateType()),
            ("effective_from_date", DateType()), ("effective_to_date", DateType())),
    key=("deal_rk", "effective_from_date"), load_mode="full_refresh")

PRODUCTS = TableSpec(
    "rd", "products",
    _struct(("product_rk", LongType()), ("product_name", StringType()),
            ("effective_from_date", DateType()), ("effective_to_date", DateType())),
    key=("product_rk", "effective_from_date"), load_mode="full_refresh")

LOAN_HOLIDAY_INFO = TableSpec(
    "dm", "loan_holiday_info",
    _struct(("deal_rk", LongType()), ("effective_from_date", DateType()),
            ("effective_to_date", DateType()), ("agreement_rk", LongType()),
            ("client_rk", LongType()), ("account_rk", LongType()),
            ("department_rk", LongType()), ("product_rk", LongType()),
            ("product_name", StringType()), ("deal_type_cd", StringType()),
            ("deal_start_date", DateType()), ("deal_name", StringType()),
            ("deal_number", StringType()), ("deal_sum", MONEY),
            ("loan_holiday_type_cd", StringType()), ("loan_holiday_start_date", DateType()),
            ("loan_holiday_finish_date", DateType()),
            ("loan_holiday_fact_finish_date", DateType()),
            ("loan_holiday_finish_flg", BooleanType()),
            ("loan_holiday_last_possible_date", DateType())),
    load_mode="full_refresh")

PERIOD_PROFILE = TableSpec(
    "dm", "period_profile",
    _struct(("source", StringType()), ("effective_from_date", DateType()),
            ("effective_to_date", DateType()), ("cnt_rows", LongType())),
    load_mode="full_refresh")

MISSING_PERIODS = TableSpec(
    "dm", "missing_periods",
    _struct(("source", StringType()), ("effective_from_date", DateType()),
            ("effective_to_date", DateType())),
    load_mode="full_refresh")

LOAD_LOG = TableSpec(
    "logs", "load_log",
    _struct(("id", StringType()), ("task_name", StringType()), ("table_name", StringType()),
            ("source_file", StringType()), ("start_time", TimestampNTZType()),
            ("end_time", TimestampNTZType()), ("status", StringType()),
            ("rows_processed", LongType()), ("error_message", StringType()),
            ("duration_seconds", IntegerType())),
    key=("id",), load_mode="append")

FILE_STATUS = TableSpec(
    "logs", "file_status",
    _struct(("source_file", StringType()), ("status", StringType()),
            ("rows_processed", LongType()), ("error_message", StringType())),
    load_mode="full_refresh")

ALL_TABLES = (ACCOUNTS, POSTINGS, BALANCE_SNAPSHOT, EXCHANGE_RATES, CURRENCIES, LEDGER_ACCOUNTS,
              ACCOUNT_TURNOVER, ACCOUNT_BALANCE, BALANCE_SPANS, LEDGER_CORRESPONDENCE,
              DAILY_COUNTERPARTIES, OVERDRAFT_ALERTS, F101_REPORT, F101_REPORT_COPY, CLIENT,
              DEAL_INFO, LOAN_HOLIDAYS, PRODUCTS, LOAN_HOLIDAY_INFO, PERIOD_PROFILE,
              MISSING_PERIODS, LOAD_LOG)
