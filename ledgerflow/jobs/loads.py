"""Extract loads: the detail-layer extracts (accounts, balances, rates, currencies, chart of
accounts, postings) into the detail layer, the deal feed into the loan sources."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codes import truncate_code
from ledgerflow.operators.audit import RunLog, now
from ledgerflow.operators.feeds import (conform, conform_account_lines, readable_numbers,
                                        rule_checks)
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans import loads as LD
from ledgerflow.schemas import (ACCOUNTS, BALANCE_SNAPSHOT, CURRENCIES, DEAL_INFO, EXCHANGE_RATES,
                                FILE_STATUS, LEDGER_ACCOUNTS, LEDGER_DEFAULTS, LOAD_LOG, POSTINGS,
                                PRODUCTS, TableSpec)
from ledgerflow.session import enough_tasks, new_run_dir
from ledgerflow.sources.csv_files import read_extract_files, read_extract_lines
from ledgerflow.sources.tables import SourceTables


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date column of the account extract parsed from its three layouts."""
    typed = conform_account_lines(SourceTables(spark, data_dir).account_feed)
    return typed.select("line_no", "data_actual_date", "data_actual_end_date")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account extract lines typed by column name, each flagged valid or not."""
    typed = conform_account_lines(SourceTables(spark, data_dir).account_feed)
    return typed.select("line_no", *ACCOUNTS.columns, "valid")


def load_account_files(spark: SparkSession, warehouse: Warehouse, accounts: DataFrame,
                       feed: DataFrame) -> DataFrame:
    """Loads the account extract files into the stored accounts table.

    A file with an invalid line changes nothing.  The accepted lines upsert by
    key, the last line winning, and one log row per file records the outcome.
    """
    if not warehouse.exists(ACCOUNTS):
        warehouse.full_refresh(ACCOUNTS, accounts)
    load_table_extract(warehouse, ACCOUNTS, feed)
    return warehouse.read(ACCOUNTS)


# The detail tables loaded from extracts, in load order, and the values a
# column takes when a file omits it.
DETAIL_TABLES = (ACCOUNTS, BALANCE_SNAPSHOT, EXCHANGE_RATES, CURRENCIES, LEDGER_ACCOUNTS, POSTINGS)
DETAIL_DEFAULTS = {LEDGER_ACCOUNTS.name: LEDGER_DEFAULTS}
# Code columns cut to their first three characters before validation.
DETAIL_CUT_CODES = {CURRENCIES.name: ("currency_code", "code_iso_char")}


def load_table_extract(warehouse: Warehouse, spec: TableSpec, feed: DataFrame,
                       order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Loads one detail table from its extract lines and returns the per-file status.

    ``feed`` holds ``file_name``, the columns of ``order`` and the table's
    columns as text; ``delivered``, if it is there, lists the columns that the
    line's file has.  Currency codes are cut to three characters.  A file with an
    invalid line changes nothing.  The lines of the
    accepted files upsert a keyed table (last line per key wins, columns that a file
    lacks stay as they are).  A full-refresh
    table takes the last accepted file, since each is a complete extract; with
    none it stays as it was.  One log row per file records the outcome.
    """
    start = now()
    if "delivered" not in feed.columns:
        feed = feed.withColumn("delivered", F.array(*[
            F.lit(c.lower()) for c in feed.columns if c.lower() in spec.columns]))
    warehouse.declare(spec)
    numbers = feed.withColumn("numbers_ok", readable_numbers(feed, spec))
    typed = conform(numbers, spec, keep=["file_name", "delivered", *order, "numbers_ok"])
    typed = typed.withColumns({c: truncate_code(c) for c in DETAIL_CUT_CODES.get(spec.name, ())})
    # typed once; the verdicts and the load read the stored lines
    checked = warehouse.stage_lines(typed.withColumn(
        "valid", F.coalesce(rule_checks(spec), F.lit(False)) & F.col("numbers_ok")).drop("numbers_ok"),
        spec.name)
    rows = warehouse.last_rows + warehouse.read(spec).count()
    status = warehouse.stage(LD.file_status(checked, order), FILE_STATUS)
    accepted = LD.accepted_lines(checked, status)
    with RunLog(warehouse).files("load_table", spec.name, status, start), enough_tasks(warehouse.spark, rows):
        place = ["file_name", *order]
        if spec.load_mode != "upsert":
            last = status.where(F.col("status") == "SUCCESS").agg(F.max("source_file")).first()[0]
            if last is not None:
                warehouse.full_refresh(spec, accepted.where(F.col("file_name") == last)
                                       .select(spec.columns))
        elif set(spec.required) == set(spec.columns):  # accepted lines have all columns
            warehouse.upsert(spec, accepted, place)
        else:
            warehouse.merge(spec, accepted, place, "delivered", DETAIL_DEFAULTS.get(spec.name))
    return status


def load_table_files(warehouse: Warehouse, spec: TableSpec, paths: list[str], sep: str = ";",
                     charset: str | None = None, missing: tuple[str, ...] = ()) -> DataFrame:
    """Loads one detail table from CSV files and returns the per-file status.

    See :func:`load_table_extract` for the rules and
    :func:`~ledgerflow.sources.csv_files.read_extract_lines` for the files' form.
    """
    lines = read_extract_lines(warehouse.spark, paths, spec.columns, sep, charset, missing)
    return load_table_extract(warehouse, spec, lines, ("part", "block", "seq"))


def load_product_files(warehouse: Warehouse, paths: list[str], sep: str = ",") -> DataFrame:
    """Replaces the product dictionary with the lines of a complete extract; returns the table.

    Without a file, or with a line that has no readable ``product_rk``, the load is logged as
    FAILED and the table keeps its rows.
    """
    warehouse.declare(PRODUCTS)
    try:
        with RunLog(warehouse).step("load_table", PRODUCTS.name) as info:
            lines = read_extract_files(warehouse.spark, paths, PRODUCTS.columns, sep)
            batch = warehouse.stage(conform(lines.drop("file_name"), PRODUCTS), PRODUCTS)
            info["rows"] = warehouse.last_rows
            if not batch.where(F.col("product_rk").isNull()).isEmpty():
                raise InvalidExtract("the product extract holds a line without a readable product_rk")
            warehouse.full_refresh(PRODUCTS, batch)
    except (FileNotFoundError, InvalidExtract) as exc:
        warnings.warn(f"products not loaded: {exc}", RuntimeWarning, stacklevel=2)
    return warehouse.read(PRODUCTS)


class InvalidExtract(ValueError):
    """An extract breaks the rules of its table."""


def load_detail_tables(warehouse: Warehouse, feeds: dict[str, DataFrame]) -> DataFrame:
    """Loads each detail table that ``feeds`` (table name to extract lines) holds.

    Returns one row per table and file: status, lines read, error text and
    the table's stored row count after its load.
    """
    out = None
    for spec in DETAIL_TABLES:
        if spec.name not in feeds:
            continue
        status = load_table_extract(warehouse, spec, feeds[spec.name])
        stored = warehouse.read(spec).count()
        rows = status.select(
            F.lit(spec.layer).alias("layer"), F.lit(spec.name).alias("table_name"),
            "source_file", "status", "rows_processed", "error_message",
            F.lit(stored).cast("long").alias("stored_rows"))
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("no extract lines for any detail table")
    return out


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts after loading every account extract file."""
    src = SourceTables(spark, data_dir)
    wh = _warehouse(spark, "load-detail-layer")
    return load_account_files(spark, wh, src.accounts, src.account_feed)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-log rows that loading the account extract files appends."""
    src = SourceTables(spark, data_dir)
    wh = _warehouse(spark, "load-audit")
    load_account_files(spark, wh, src.accounts, src.account_feed)
    return wh.read(LOAD_LOG)


def write_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts merged with every valid extract line, invalid lines skipped singly."""
    src = SourceTables(spark, data_dir)
    wh = _warehouse(spark, "write-upsert")
    wh.full_refresh(ACCOUNTS, src.accounts)
    incoming = conform_account_lines(src.account_feed).where(F.col("valid"))
    wh.upsert(ACCOUNTS, incoming, ["file_name", "line_no"])
    return wh.read(ACCOUNTS)


def load_deal_batch(warehouse: Warehouse, deal_info: DataFrame, feed: DataFrame) -> DataFrame:
    """Replaces in the stored deal table every effectivity date of the extract.

    Fails before writing when a line has no parsable effective_from_date.
    """
    log = RunLog(warehouse)
    if not warehouse.exists(DEAL_INFO):
        warehouse.full_refresh(DEAL_INFO, deal_info)
    with log.step("load_table", DEAL_INFO.qualified) as info:
        batch = warehouse.stage(LD.parse_deal_batch(feed), DEAL_INFO)
        info["rows"] = warehouse.last_rows
        LD.check_batch_dates(batch)
        warehouse.replace_values(DEAL_INFO, batch, "effective_from_date")
    return warehouse.read(DEAL_INFO)


def load_loan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """deal_info after loading the fresh deal extract."""
    src = SourceTables(spark, data_dir)
    return load_deal_batch(_warehouse(spark, "load-loan-sources"), src.deal_info, src.deal_feed)


def write_replace_batch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """deal_info with every date of the parsed deal batch replaced."""
    src = SourceTables(spark, data_dir)
    wh = _warehouse(spark, "replace-batch-dates")
    wh.full_refresh(DEAL_INFO, src.deal_info)
    batch = wh.stage(LD.parse_deal_batch(src.deal_feed), DEAL_INFO)
    LD.check_batch_dates(batch)
    wh.replace_values(DEAL_INFO, batch, "effective_from_date")
    return wh.read(DEAL_INFO)


def write_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dictionary replaced by the delivered product rows."""
    src = SourceTables(spark, data_dir)
    wh = _warehouse(spark, "full-refresh")
    # an earlier state of the table that the refresh must replace entirely
    wh.full_refresh(PRODUCTS, src.products.unionByName(src.products))
    wh.full_refresh(PRODUCTS, src.products)
    return wh.read(PRODUCTS)


def reload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored deals and products beside their fresh extracts, per effectivity date.

    Tells how many rows each side has, how many are the same, and whether a full reload would
    lose dates (``reload`` is then ``partial``).
    """
    src = SourceTables(spark, data_dir)
    products = src.dictionary_feed.where(F.col("table_name") == PRODUCTS.name).select(PRODUCTS.columns)
    deals = LD.compare_extract(src.deal_info, LD.parse_deal_batch(src.deal_feed), DEAL_INFO)
    return deals.unionByName(LD.compare_extract(src.products, conform(products, PRODUCTS), PRODUCTS))


def deal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which deals the fresh extract would add, change or remove if it were loaded."""
    src = SourceTables(spark, data_dir)
    return LD.extract_changes(src.deal_info, LD.parse_deal_batch(src.deal_feed), DEAL_INFO)
