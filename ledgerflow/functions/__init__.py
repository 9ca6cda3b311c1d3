"""Column expressions used across the jobs; all are Spark built-ins."""

from ledgerflow.functions.codes import (ASSET, LIABILITY, ROUBLE_CODES, char_sign,
                                        currency_class, empty_to_null, is_rouble,
                                        ledger_prefix, parse_id, truncate_code)
from ledgerflow.functions.dates import (date_layout, is_blank, parse_day, reporting_period,
                                        strip_blanks)
from ledgerflow.functions.money import MONEY, RATE, convert, to_money

__all__ = [
    "ASSET", "LIABILITY", "ROUBLE_CODES", "MONEY", "RATE", "char_sign", "convert",
    "currency_class", "date_layout", "empty_to_null", "is_blank", "is_rouble",
    "ledger_prefix", "parse_day", "parse_id", "reporting_period", "strip_blanks",
    "to_money", "truncate_code",
]
