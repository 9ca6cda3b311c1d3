"""Codes, identifiers and account classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account characteristics as stored: Cyrillic capital A (asset) and Cyrillic
# capital Pe (liability).  The Latin look-alikes are not accepted.
ASSET = "А"
LIABILITY = "П"

# Currency codes of the rouble: the current ISO numeric code and the old one.
ROUBLE_CODES = ("810", "643")

_DIGITS = r"^[0-9]+\z"
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """An empty text field is missing; any other text is kept as it is."""
    c = _col(c)
    return F.when(c != "", c)


def parse_id(c: Column | str) -> Column:
    """Identifier text, trimmed of spaces and tabs, as a 64-bit integer.

    NULL unless the text is digits only and fits in a signed 64-bit integer.
    """
    t = F.btrim(_col(c), F.lit(" \t"))
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def parse_number(c: Column | str) -> Column:
    """Number text, trimmed of spaces and tabs, as a double.

    NULL unless it is digits, maybe with a minus before them and decimals after a point.
    """
    t = F.btrim(_col(c), F.lit(" \t"))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def truncate_code(c: Column | str, length: int = 3) -> Column:
    """The first ``length`` characters of a code; NULL stays NULL, no trimming."""
    return F.substring(_col(c), 1, length)


def ledger_prefix(account_number: Column | str) -> Column:
    """The second-order ledger account: the first five characters of the number."""
    return F.substring(_col(account_number), 1, 5)


def char_sign(char_type: Column | str) -> Column:
    """1 for an asset account, -1 for a liability account, NULL otherwise."""
    c = _col(char_type)
    return F.when(c == ASSET, F.lit(1)).when(c == LIABILITY, F.lit(-1))


def is_rouble(currency_code: Column | str) -> Column:
    """True when the code is exactly one of the rouble codes."""
    return _col(currency_code).isin(*ROUBLE_CODES)


def currency_class(currency_code: Column | str) -> Column:
    """'rub' for rouble accounts, 'val' for every other currency."""
    return F.when(is_rouble(currency_code), F.lit("rub")).otherwise(F.lit("val"))
