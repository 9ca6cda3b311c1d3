"""Daily turnover, daily balances, the balance seed and the Form 101 report.

All four are built from one account-day frame: valid account versions are
expanded into the days of the range, postings are split into legs, and both
are unioned and grouped by ``(account_rk, on_date)`` in a single aggregate.
The aggregate combines map-side, so a correspondent account that sits on one
side of a large share of postings reaches the shuffle as a handful of rows.
Balances then run as window sums per account (see ``operators.running``);
there is no day-by-day loop.

Rates and the chart of accounts are fixed-size dictionaries.  Money is ``decimal(23,8)`` throughout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import char_sign, is_rouble, ledger_prefix
from ledgerflow.functions.dates import period_of
from ledgerflow.functions.money import MONEY, convert
from ledgerflow.operators.postings import daily_posting_totals, leg_totals, posting_legs
from ledgerflow.operators.running import running_with_restarts
from ledgerflow.operators.temporal import (END, START, daily_rates, expand_days,
                                           latest_version, valid_on)

TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub",
                    "debet_amount", "debet_amount_rub"]
BALANCE_COLUMNS = ["account_rk", "balance_out", "balance_out_rub", "on_date"]
F101_MEASURES = ["balance_in", "turn_deb", "turn_cre", "balance_out"]
F101_CLASSES = ["rub", "val", "total"]
F101_KEY = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
F101_COLUMNS = F101_KEY + [f"{p}{m}_{c}" for m in F101_MEASURES for c in F101_CLASSES
                           for p in ("", "r_")]

#: Days of accounts whose balances one task adds up: at most, and at least if there are idle cores.
TASK_DAYS, SMALL_TASK_DAYS = 1_000_000, 50_000


def _none(dtype) -> F.Column:
    return F.lit(None).cast(dtype)


def account_days(postings: DataFrame, accounts: DataFrame, first: dt.date,
                 last: dt.date) -> DataFrame:
    """Per (account_rk, on_date) of the range: version and posting totals.

    Columns: ``account_rk, on_date, n_versions`` (valid versions that day),
    ``sign`` and ``currency_rk`` of the latest-starting valid version (sign 1
    for an asset, -1 for a liability, NULL for any other characteristic or
    without a version), and ``n_debit, n_credit, debet_sum, credit_sum`` of
    the postings (sums NULL when no amount).
    """
    return merge_activity(posting_legs(postings, first, last), accounts, first, last)


def merge_activity(activity: DataFrame, accounts: DataFrame, first: dt.date,
                   last: dt.date) -> DataFrame:
    """Valid versions and posting activity per account-day.

    Both are unioned and grouped once.  Every aggregate carries fixed-width
    values only (the version's start, currency and a sign code), so Spark
    runs a hash aggregate that combines map-side: raw legs of a very active
    account collapse before the shuffle and nothing is sorted.
    """
    versions = expand_days(accounts.select("account_rk", START, END, "char_type", "currency_rk"),
                           first, last)
    money = "decimal(23,8)"
    version_rows = versions.select(
        "account_rk", "on_date", F.col(START).alias("v_start"),
        F.col("currency_rk").alias("v_currency"),
        F.coalesce(char_sign("char_type"), F.lit(0)).alias("v_sign"),
        F.lit(1).alias("n_versions"),
        F.lit(0).cast("long").alias("n_debit"), F.lit(0).cast("long").alias("n_credit"),
        _none(money).alias("debet_sum"), _none(money).alias("credit_sum"))
    activity_rows = (activity.where(F.col("on_date").between(F.lit(first), F.lit(last)))
                     .select("account_rk", "on_date", _none("date").alias("v_start"),
                             _none("bigint").alias("v_currency"), _none("int").alias("v_sign"),
                             F.lit(0).alias("n_versions"),
                             F.col("n_debit").cast("long").alias("n_debit"),
                             F.col("n_credit").cast("long").alias("n_credit"),
                             F.col("debet_sum").cast(money).alias("debet_sum"),
                             F.col("credit_sum").cast(money).alias("credit_sum")))
    merged = (version_rows.unionByName(activity_rows)
              .groupBy("account_rk", "on_date")
              .agg(F.max_by("v_currency", "v_start").alias("currency_rk"),
                   F.max_by("v_sign", "v_start").alias("v_sign"),
                   F.sum("n_versions").alias("n_versions"), *leg_totals()))
    return merged.select("account_rk", "on_date", "n_versions",
                         F.when(F.col("v_sign") != 0, F.col("v_sign")).alias("sign"),
                         "currency_rk", "n_debit", "n_credit", "debet_sum", "credit_sum")


def active_days(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Days with postings on which the account has a valid version; columns as :func:`account_days`.

    ``totals`` holds one row per account and day.  Versions meet them whole, not day by day, so
    accounts without postings cost one row each.
    """
    versions = accounts.select("account_rk", START, END, "currency_rk",
                               F.coalesce(char_sign("char_type"), F.lit(0)).alias("v_sign"))
    valid = totals.join(versions.hint("merge"), "account_rk").where(F.col("on_date").between(F.col(START), F.col(END)))
    sums = ["n_debit", "n_credit", "debet_sum", "credit_sum"]
    days = valid.groupBy("account_rk", "on_date").agg(
        F.max_by("currency_rk", START).alias("currency_rk"), F.max_by("v_sign", START).alias("v_sign"),
        F.count("*").cast("int").alias("n_versions"), *[F.first(c).alias(c) for c in sums])
    return days.select("account_rk", "on_date", "n_versions", F.when(F.col("v_sign") != 0, F.col("v_sign")).alias("sign"),
                       "currency_rk", *sums)


def turnover_from_totals(totals: DataFrame, accounts: DataFrame, rates: DataFrame, first: dt.date,
                         last: dt.date) -> DataFrame:
    """Turnover rows from the posting totals of each account and day."""
    return turnover_amounts(with_rates(active_days(totals, accounts), rates, first, last)).select(TURNOVER_COLUMNS)


def priced_days(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                first: dt.date, last: dt.date) -> DataFrame:
    """Every valid account-day with its turnover amounts (NULL without postings).

    Both the turnover mart (days with postings) and the balance deltas (all
    valid days) derive from this one frame, so one aggregation feeds both.
    """
    days = account_days(postings, accounts, first, last).where(F.col("n_versions") > 0)
    return turnover_amounts(with_rates(days, rates, first, last))


def turnover_from_priced(priced: DataFrame) -> DataFrame:
    """The turnover rows of a :func:`priced_days` frame."""
    return (priced.where((F.col("n_debit") + F.col("n_credit")) > 0).select(TURNOVER_COLUMNS))


def deltas_from_priced(priced: DataFrame) -> DataFrame:
    """Signed daily movement per valid account-day of a :func:`priced_days` frame.

    An asset moves by debit minus credit, a liability by credit minus debit;
    a missing side counts 0; any other characteristic gives NULL.
    """
    return priced.select("account_rk", "on_date",
                         *[c.alias(n) for n, c in _signed_deltas().items()])


def with_rates(frame: DataFrame, rates: DataFrame, first: dt.date, last: dt.date,
                currency: str = "currency_rk") -> DataFrame:
    """Adds ``rate``: the currency's rate that day, 1 when it has none."""
    day_rates = (daily_rates(rates, first, last)
                                   .withColumnRenamed("currency_rk", "_rate_currency")
                                   .withColumnRenamed("on_date", "_rate_day"))
    joined = frame.join(day_rates, (F.col(currency) == F.col("_rate_currency"))
                        & (F.col("on_date") == F.col("_rate_day")), "left")
    return (joined.withColumn("rate", F.coalesce(F.col("rate"), F.lit(1.0)))
            .drop("_rate_currency", "_rate_day"))


def turnover_amounts(frame: DataFrame) -> DataFrame:
    credit = F.col("credit_sum").cast(MONEY)
    debit = F.col("debet_sum").cast(MONEY)
    return frame.withColumns({
        "credit_amount": credit,
        "credit_amount_rub": convert(credit, F.col("rate")),
        "debet_amount": debit,
        "debet_amount_rub": convert(debit, F.col("rate")),
    })


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                     first: dt.date, last: dt.date) -> DataFrame:
    """Debit and credit turnover per account and day, in account currency and roubles.

    A row exists for a day on which the account has a valid version and is on
    either side of a posting.  A side without amounts is NULL.  The rouble
    amounts use the rate of the latest-starting valid version's currency.
    """
    return turnover_from_totals(daily_posting_totals(postings, first, last), accounts, rates, first, last)


def opening_balance(snapshot: DataFrame, accounts: DataFrame, rates: DataFrame,
                    on_date: dt.date) -> DataFrame:
    """The balance seed: each snapshot row of ``on_date`` with its rouble value.

    The currency is that of the account's latest-starting version valid on
    the day, else the snapshot's own.
    """
    snap = snapshot.where(F.col("on_date") == F.lit(on_date))
    current = latest_version(valid_on(accounts, on_date), ["account_rk"], START,
                             ["currency_rk"]).withColumnRenamed("currency_rk", "account_currency")
    # there are as many accounts as snapshot rows, too many to broadcast
    joined = (snap.join(current.hint("merge"), "account_rk", "left")
              .withColumn("currency", F.coalesce("account_currency", "currency_rk")))
    priced = with_rates(joined, rates, on_date, on_date, currency="currency")
    balance = F.col("balance_out").cast(MONEY)
    return priced.select("account_rk", balance.alias("balance_out"),
                         convert(balance, F.col("rate")).alias("balance_out_rub"), "on_date")


def balance_days(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                 first: dt.date, last: dt.date) -> DataFrame:
    """Per valid account-day: the signed turnover ``delta`` and ``delta_rub``."""
    return deltas_from_priced(priced_days(postings, accounts, rates, first, last))


def carry_balances(deltas: DataFrame, seed: DataFrame, keep: list[str] | None = None,
                   include_seed: bool = False) -> DataFrame:
    """Balances from daily deltas and the balances of the day before the range.

    ``balance(d) = coalesce(balance(d-1), 0) + delta(d)`` per account; a day
    without a row or with a NULL balance restarts the next day from 0.  The
    seed rows take part as the first day.  ``keep`` lists further columns of
    ``deltas`` to pass through (NULL on seed rows); ``include_seed`` also
    returns the seed rows, marked by ``is_seed``.
    """
    keep = keep or []
    extra = {c: deltas.schema[c].dataType for c in keep}
    seed_rows = seed.select("account_rk", "on_date",
                            F.col("balance_out").alias("delta"),
                            F.col("balance_out_rub").alias("delta_rub"),
                            *[F.lit(None).cast(t).alias(c) for c, t in extra.items()],
                            F.lit(True).alias("is_seed"))
    rows = (deltas.select("account_rk", "on_date", "delta", "delta_rub", *keep)
            .withColumn("is_seed", F.lit(False)).unionByName(seed_rows))
    run = running_with_restarts(rows, "account_rk", "on_date",
                                {"delta": "balance_out", "delta_rub": "balance_out_rub"})
    if not include_seed:
        run = run.where(~F.col("is_seed"))
    return run.select("account_rk", F.col("balance_out").cast(MONEY).alias("balance_out"),
                      F.col("balance_out_rub").cast(MONEY).alias("balance_out_rub"), "on_date",
                      *keep, *(["is_seed"] if include_seed else []))


def account_balance(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                    seed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Closing balance per valid account and day of ``[first, last]``.

    ``seed`` holds the balances of the day before ``first`` (the opening
    balance, or stored mart rows when resuming).  An asset account moves by
    debit minus credit, a liability account by credit minus debit; any other
    characteristic gives NULL that day.  Rouble balances run the same
    recurrence on rouble turnover and are never revalued.
    """
    prev = first - dt.timedelta(days=1)
    deltas = balance_days(postings, accounts, rates, first, last)
    return carry_balances(deltas, seed.where(F.col("on_date") == F.lit(prev)))


def balance_tasks(accounts: DataFrame, first: dt.date, last: dt.date) -> int:
    """How many tasks share the balances of a range, so that the memory of each stays the same."""
    days = accounts.count() * ((last - first).days + 1)
    cores = accounts.sparkSession.sparkContext.defaultParallelism
    return max(-(-days // TASK_DAYS), min(cores, -(-days // SMALL_TASK_DAYS)), 1)


def balance_from_turnover(accounts: DataFrame, turnover: DataFrame, seed: DataFrame,
                          first: dt.date, last: dt.date, tasks: int | None = None) -> DataFrame:
    """Closing balances from a stored turnover mart, as :func:`account_balance`.

    Versions, turnover and seed are shuffled by account as they are.  Only then do versions become
    days, which are grouped and added up where they are.  ``tasks`` is that of :func:`balance_tasks`.
    """
    prev = first - dt.timedelta(days=1)
    tasks = tasks or balance_tasks(accounts, first, last)
    money = "decimal(24,8)"  # a difference of two amounts

    def net(suffix: str) -> F.Column:
        zero = F.lit(0).cast(MONEY)
        return (F.coalesce(f"debet_amount{suffix}", zero) - F.coalesce(f"credit_amount{suffix}", zero)).cast(money)

    version_rows = accounts.select("account_rk", START, END, F.coalesce(char_sign("char_type"), F.lit(0)).alias("v_sign"),
                                   _none(money).alias("net"), _none(money).alias("net_rub"))
    # a turnover row is one day long and no version
    turnover_rows = (turnover.where(F.col("on_date").between(F.lit(first), F.lit(last)))
                     .select("account_rk", F.col("on_date").alias(START), F.col("on_date").alias(END),
                             _none("int").alias("v_sign"), net("").alias("net"), net("_rub").alias("net_rub")))
    rows = version_rows.where((F.col(START) <= F.lit(last)) & (F.col(END) >= F.lit(first))).unionByName(turnover_rows)
    version_start = F.when(F.col("v_sign").isNotNull(), F.col(START))
    days = (expand_days(rows.repartition(tasks, "account_rk"), first, last)
            .groupBy("account_rk", "on_date")
            .agg(F.max_by("v_sign", version_start).alias("v_sign"), F.count("v_sign").alias("n_versions"),
                 F.sum("net").cast(money).alias("net"), F.sum("net_rub").cast(money).alias("net_rub"))
            .where(F.col("n_versions") > 0))
    sign = F.when(F.col("v_sign") != 0, F.col("v_sign"))
    deltas = days.select("account_rk", "on_date", *[
        (sign * F.coalesce(n, F.lit(0))).cast("decimal(30,8)").alias(delta)
        for n, delta in (("net", "delta"), ("net_rub", "delta_rub"))])
    return carry_balances(deltas, seed.where(F.col("on_date") == F.lit(prev)).repartition(tasks, "account_rk"))


def f101_report(accounts: DataFrame, ledger: DataFrame, balances: DataFrame,
                turnover: DataFrame, report_date: dt.date) -> DataFrame:
    """The monthly trial balance for the month before ``report_date``.

    Each account with a version overlapping the month counts once, with its
    latest-starting such version; its ledger prefix must match a ledger
    account (latest version starting by the month end), else it is dropped.
    Measures are rouble amounts split by currency class; empty sums are 0.
    """
    from_date, to_date = period_of(report_date)
    in_date = from_date - dt.timedelta(days=1)
    money = "decimal(23,8)"
    bal = (balances.where(F.col("on_date").isin(in_date, to_date))
           .select("account_rk",
                   F.when(F.col("on_date") == F.lit(in_date), F.col("balance_out_rub")).alias("b_in"),
                   F.when(F.col("on_date") == F.lit(to_date), F.col("balance_out_rub")).alias("b_out"),
                   _none(money).alias("t_deb"), _none(money).alias("t_cre")))
    turn = (turnover.where(F.col("on_date").between(F.lit(from_date), F.lit(to_date)))
            .select("account_rk", _none(money).alias("b_in"), _none(money).alias("b_out"),
                    F.col("debet_amount_rub").alias("t_deb"),
                    F.col("credit_amount_rub").alias("t_cre")))
    return _f101_from_rows(accounts, ledger, bal.unionByName(turn), from_date, to_date)


def chart_of(ledger: DataFrame, day: dt.date, columns: list[str]) -> DataFrame:
    """The chart of accounts as of ``day``: ``ledger_text`` and the columns of its latest version."""
    return (latest_version(ledger.where(F.col("start_date") <= F.lit(day)), ["ledger_account"],
                           "start_date", columns)
            .select(F.col("ledger_account").cast("string").alias("ledger_text"), *columns))


def reported_accounts(accounts: DataFrame, ledger: DataFrame, from_date: dt.date,
                      to_date: dt.date) -> DataFrame:
    """The accounts that Form 101 of a period counts, each once, with ``prefix`` and ``chapter``.

    An account counts with its latest-starting version that overlaps the period, if the chart of
    accounts knows the version's prefix.
    """
    versions = latest_version(
        accounts.where((F.col(START) <= F.lit(to_date)) & (F.col(END) >= F.lit(from_date))),
        ["account_rk"], START, ["account_number", "char_type", "currency_code"])
    chart = chart_of(ledger, to_date, ["chapter"])
    return (versions.withColumn("prefix", ledger_prefix("account_number"))
            .join(chart, F.col("prefix") == F.col("ledger_text")).drop("ledger_text"))


def _f101_from_rows(accounts: DataFrame, ledger: DataFrame, rows: DataFrame,
                    from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Form 101 from per-account rows of ``b_in, b_out, t_deb, t_cre`` amounts."""
    money = "decimal(23,8)"
    sums = (rows.groupBy("account_rk")
            .agg(*[F.sum(c).cast(money).alias(c) for c in ("b_in", "b_out", "t_deb", "t_cre")]))
    rows = reported_accounts(accounts, ledger, from_date, to_date).join(sums, "account_rk", "left")
    rub = is_rouble("currency_code")
    classes = {"rub": rub, "val": ~rub, "total": F.lit(True)}
    sources = {"balance_in": "b_in", "turn_deb": "t_deb", "turn_cre": "t_cre", "balance_out": "b_out"}
    aggs = []
    for measure, src in sources.items():
        for cls, cond in classes.items():
            total = F.coalesce(F.sum(F.when(cond, F.col(src))), F.lit(0)).cast(MONEY)
            aggs.append(total.alias(f"{measure}_{cls}"))
    grouped = rows.groupBy("chapter", F.col("prefix").alias("ledger_account"),
                           F.col("char_type").alias("characteristic")).agg(*aggs)
    return _f101_layout(grouped, from_date, to_date)


def f101_from_postings(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                       ledger: DataFrame, seed: DataFrame, report_date: dt.date) -> DataFrame:
    """Form 101 straight from postings, in one pass over the month's account-days.

    The balance window carries each day's rouble turnover and the seed rows
    along, so closing balances, opening balances and turnover sums all come
    from one frame; the account-day aggregate is computed once.  Results
    equal :func:`f101_report` over the marts of the same month.
    """
    from_date, to_date = period_of(report_date)
    in_date = from_date - dt.timedelta(days=1)
    priced = priced_days(postings, accounts, rates, from_date, to_date)
    deltas = priced.select("account_rk", "on_date",
                           *[c.alias(n) for n, c in _signed_deltas().items()],
                           "debet_amount_rub", "credit_amount_rub")
    month = carry_balances(deltas, seed.where(F.col("on_date") == F.lit(in_date)),
                           keep=["debet_amount_rub", "credit_amount_rub"], include_seed=True)
    rows = month.select(
        "account_rk",
        F.when(F.col("is_seed"), F.col("balance_out_rub")).alias("b_in"),
        F.when(F.col("on_date") == F.lit(to_date), F.col("balance_out_rub")).alias("b_out"),
        F.col("debet_amount_rub").alias("t_deb"), F.col("credit_amount_rub").alias("t_cre"))
    return _f101_from_rows(accounts, ledger, rows, from_date, to_date)


def _signed_deltas() -> dict[str, F.Column]:
    def signed(debit: str, credit: str) -> F.Column:
        net = F.coalesce(F.col(debit), F.lit(0)) - F.coalesce(F.col(credit), F.lit(0))
        return F.col("sign") * net

    return {"delta": signed("debet_amount", "credit_amount"),
            "delta_rub": signed("debet_amount_rub", "credit_amount_rub")}


def _f101_layout(grouped: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    out = []
    for c in F101_COLUMNS:
        if c == "from_date":
            out.append(F.lit(from_date).alias(c))
        elif c == "to_date":
            out.append(F.lit(to_date).alias(c))
        elif c.startswith("r_"):
            out.append(_none(MONEY).alias(c))
        else:
            out.append(F.col(c))
    return grouped.select(out)


def f101_subtotals(report: DataFrame, ledger: DataFrame, report_date: dt.date) -> DataFrame:
    """Form 101 added up by first-order account, section and chapter, per characteristic.

    ``level`` tells what a row adds up: ``ledger1_account``, ``section`` or ``chapter``.  Columns
    below a row's level are NULL.  Sections and first-order accounts come from the version of the
    chart that the report took the chapter from.  One pass over the report gives all levels.
    """
    from_date, to_date = period_of(report_date)
    rows = (report.where((F.col("from_date") == F.lit(from_date)) & (F.col("to_date") == F.lit(to_date)))
            .join(chart_of(ledger, to_date, ["section_number", "ledger1_account"]),
                  F.col("ledger_account") == F.col("ledger_text")))
    parts = ["chapter", "section_number", "ledger1_account"]
    levels = {"chapter": 3, "section": 1, "ledger1_account": 0}  # which of the last two are left out
    measures = [f"{m}_{c}" for m in F101_MEASURES for c in F101_CLASSES]
    left_out = F.grouping("section_number") * 2 + F.grouping("ledger1_account")
    level = F.coalesce(*[F.when(left_out == bits, name) for name, bits in levels.items()])
    summed = (rows.groupingSets([[*map(F.col, [*parts[:n], "characteristic"])] for n in (1, 2, 3)],
                                *parts, "characteristic")
              .agg(level.alias("level"), *[F.sum(m).cast(MONEY).alias(m) for m in measures]))
    return summed.select(F.lit(from_date).alias("from_date"), F.lit(to_date).alias("to_date"), "level",
                         *parts, "characteristic", *measures)


def fx_revaluation(balances: DataFrame, accounts: DataFrame, rates: DataFrame, first: dt.date,
                   last: dt.date) -> DataFrame:
    """Foreign balances at each day's own rate, and how far the stored rouble balances are off.

    An account is foreign on a day by its latest-starting version valid that day.  Without a rate
    for that day there is nothing to revalue by, and ``rate``, ``revalued_rub`` and ``difference`` are NULL.
    """
    versions = (expand_days(accounts, first, last).groupBy("account_rk", "on_date")
                .agg(F.max_by(F.struct("currency_rk", "currency_code"), START).alias("version"))
                .select("account_rk", "on_date", "version.*").where(~is_rouble("currency_code")))
    known = (expand_days(rates, first, last, open_end=True).groupBy("currency_rk", "on_date")
             .agg(F.max_by("reduced_cource", START).cast(MONEY).alias("rate")))
    rows = (balances.join(versions, ["account_rk", "on_date"])
            .join(known, ["currency_rk", "on_date"], "left")
            .withColumn("revalued_rub", convert(F.col("balance_out"), F.col("rate"))))
    return rows.select("on_date", "account_rk", "balance_out", "balance_out_rub", "rate", "revalued_rub",
                       (F.col("revalued_rub") - F.col("balance_out_rub")).cast(MONEY).alias("difference"))
