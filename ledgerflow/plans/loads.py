"""Loading extracts into the detail layer and the loan sources.

Account extracts upsert the versioned accounts table by key
``(data_actual_date, account_rk)``; a file with any invalid line is
rejected whole.  Deal extracts replace, in the deal table, every
effectivity date that the batch contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.feeds import conform_account_lines, conform_deal_lines, file_verdicts
from ledgerflow.operators.writes import last_per_key
from ledgerflow.schemas import ACCOUNTS, DEAL_INFO, TableSpec

ORDER = ["file_name", "line_no"]


def file_status(checked: DataFrame, order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Per extract file: status, line count and error text, which names the first invalid line."""
    v = file_verdicts(checked, order)
    failed = ~F.col("file_valid")
    first = F.concat_ws(", ", *[F.format_string(f"{c} %s", F.col(f"first_invalid.{c}")) for c in order])
    return v.select(
        F.col("file_name").alias("source_file"),
        F.when(failed, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
        "rows_processed",
        F.when(failed, F.format_string("%d invalid line(s), first at %s", F.col("invalid_lines"), first))
        .alias("error_message"))


def accepted_lines(checked: DataFrame, status: DataFrame) -> DataFrame:
    """Lines of the files that ``status`` accepts."""
    good = status.where(F.col("status") == "SUCCESS").select(F.col("source_file").alias("file_name"))
    return checked.join(good, "file_name", "left_semi")


def upsert_accounts(accounts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Accounts after applying typed lines in (file_name, line_no) order.

    Per key the last line wins and replaces every column of an existing
    version; keys without lines keep their rows.
    """
    key = list(ACCOUNTS.key)
    latest = last_per_key(incoming.select(*ACCOUNTS.columns, *ORDER), key, ORDER)
    latest = latest.select(ACCOUNTS.columns)
    keys = latest.select(*key)
    kept = accounts.select(ACCOUNTS.columns).join(keys, key, "left_anti")
    return kept.unionByName(latest)


def load_accounts(accounts: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accounts after loading every valid file, per-file status)."""
    accepted, status = checked_account_files(feed)
    return upsert_accounts(accounts, accepted), status


def checked_account_files(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed lines of the files whose every line is valid, per-file status).

    The lines keep ``file_name`` and ``line_no``, the order an upsert of
    them applies.
    """
    checked = conform_account_lines(feed)
    status = file_status(checked)
    return accepted_lines(checked, status), status


def upsert_valid_lines(accounts: DataFrame, feed: DataFrame) -> DataFrame:
    """Accounts after applying every valid line, skipping invalid ones singly."""
    checked = conform_account_lines(feed)
    return upsert_accounts(accounts, checked.where(F.col("valid")))


def parse_deal_batch(feed: DataFrame) -> DataFrame:
    """Typed deal rows of an extract, one per line, repeated lines kept."""
    return conform_deal_lines(feed).select(DEAL_INFO.columns)


class MissingEffectiveDate(ValueError):
    """A batch row has no effectivity start date, so its slice is unknown."""


def check_batch_dates(batch: DataFrame) -> None:
    """Raises when a batch row has a NULL effective_from_date."""
    bad = batch.where(F.col("effective_from_date").isNull()).limit(1).count()
    if bad:
        raise MissingEffectiveDate("deal batch holds a row without effective_from_date")


def replace_batch_dates(target: DataFrame, batch: DataFrame,
                        column: str = "effective_from_date") -> DataFrame:
    """Target rows on dates the batch lacks, plus every batch row."""
    dates = batch.select(column).distinct()
    kept = target.join(dates, [column], "left_anti")
    return kept.select(batch.columns).unionByName(batch)


def compare_extract(stored: DataFrame, extract: DataFrame, spec: TableSpec) -> DataFrame:
    """Row counts per effectivity date of a table and its fresh extract, and how many are equal.

    Rows are counted as a whole on each side, so a row stored ``a`` times and delivered ``b``
    times is the same ``min(a, b)`` times.  NULL equals NULL, also as a date.
    """
    def side(df: DataFrame, stored: int) -> DataFrame:
        return df.select(*spec.columns, F.lit(stored).alias("stored"), F.lit(1 - stored).alias("extract"))

    date = "effective_from_date"
    rows = side(stored, 1).unionByName(side(extract, 0)).groupBy(*spec.columns).agg(
        F.sum("stored").alias("a"), F.sum("extract").alias("b"))
    dates = rows.groupBy(date).agg(F.sum("a").alias("n_stored"), F.sum("b").alias("n_extract"),
                                   F.sum(F.least("a", "b")).alias("n_same"))
    lost = F.bool_or((F.col("n_stored") > 0) & (F.col("n_extract") == 0)).over(Window.partitionBy("source"))
    return dates.select(F.lit(spec.name).alias("source"), "*").withColumn(
        "reload", F.when(lost, "partial").otherwise("full"))


def extract_changes(stored: DataFrame, extract: DataFrame, spec: TableSpec) -> DataFrame:
    """What replacing the extract's effectivity dates would change: a row per key that differs.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names the columns whose values differ
    within a changed key, in table order.  Stored rows of dates that the extract lacks are left alone.  A
    key's rows are compared as sets, so repeated rows count once, and NULL equals NULL.

    Rows meet in one aggregation that drops those on both sides.  Only keys that differ are looked at
    column by column.
    """
    date, key = "effective_from_date", list(spec.key)
    replaced = extract.select(date).distinct()
    known = stored.join(replaced, stored[date].eqNullSafe(replaced[date]), "left_semi")

    def side(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select(*spec.columns, F.lit(not is_new).alias("old"), F.lit(is_new).alias("new"))

    sides = [F.bool_or("old").alias("old"), F.bool_or("new").alias("new")]
    rows = side(known, False).unionByName(side(extract, True)).groupBy(*spec.columns).agg(*sides)
    # a key whose sets are equal has no row on one side only
    keys = (rows.groupBy(*key).agg(*sides, F.bool_or(F.col("old") != F.col("new")).alias("differs"))
            .where("differs"))
    values = [c for c in spec.columns if c not in key]
    names = {f"_{c}": c for c in key}
    changed = keys.where("old AND new").select(*[F.col(c).alias(n) for n, c in names.items()])
    same_key = [F.col(n).eqNullSafe(rows[c]) for n, c in names.items()]
    cells = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value"))
                      for i, c in enumerate(values)])
    columns = (rows.join(changed, same_key, "left_semi").select(*key, "old", "new", F.inline(cells))
               .groupBy(*key, "place", "value").agg(*sides).where("old != new")
               .groupBy(*key).agg(F.sort_array(F.collect_set("place")).alias("places"))
               .select(*[F.col(c).alias(n) for n, c in names.items()], F.concat_ws(",", F.transform(
                   "places", lambda i: F.element_at(F.array(*map(F.lit, values)), i + 1))).alias("named")))
    joined = keys.join(columns, [F.col(n).eqNullSafe(keys[c]) for n, c in names.items()], "left")
    change = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").otherwise("changed")
    return joined.select(*key, change.alias("change"), F.when(F.col("old") & F.col("new"), F.coalesce(
        "named", F.lit(""))).alias("changed_columns"))
