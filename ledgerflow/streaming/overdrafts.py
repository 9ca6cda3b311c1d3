"""Alerts on accounts that fall below zero, while postings arrive as a stream.

The stream keeps the turnover mart current.  After each micro-batch the accounts that it touched
get their balances again, and with them their alerts, so a late posting also withdraws or corrects
earlier alerts.  Two tables come out: the alerts that hold now, and the events that led there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans.ledger import balance_from_turnover, balance_tasks
from ledgerflow.schemas import ACCOUNT_TURNOVER, OVERDRAFT_ALERTS
from ledgerflow.streaming.turnover import TurnoverStream

EVENTS = "account_rk bigint, on_date date, event string, balance_out decimal(23,8), batch_id bigint"


def overdraft_starts(balances: DataFrame) -> DataFrame:
    """The days on which a balance is below 0 and was not on the calendar day before.

    A missing or NULL balance counts as 0.
    """
    in_order = Window.partitionBy("account_rk").orderBy("on_date")
    was_below = ((F.lag("on_date").over(in_order) == F.date_sub("on_date", 1))
                 & (F.lag("balance_out").over(in_order) < 0))
    return (balances.withColumn("was_below", F.coalesce(was_below, F.lit(False)))
            .where("balance_out < 0 AND NOT was_below").select("account_rk", "on_date", "balance_out"))


class OverdraftStream(TurnoverStream):
    """Streams postings into the turnover mart and keeps the overdraft alerts of its days."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, accounts: DataFrame, rates: DataFrame,
                 opening: DataFrame, first: dt.date, last: dt.date, checkpoint: str):
        """``opening`` holds the balances of the day before ``first``."""
        super().__init__(spark, warehouse, accounts, rates, first, last, checkpoint)
        self.opening = opening

    def _events_path(self, batch_id: int) -> str:
        return f"{self.wh.root}/dm/overdraft_events/batch_id={batch_id}"

    def apply_batch(self, changed: DataFrame, batch_id: int) -> DataFrame | None:
        """Updates the mart, then the alerts of the accounts in the batch.

        A batch replayed after a failure computes the same alerts again.  Its events were written
        before the alerts changed, and are then left as they are.
        """
        totals = super().apply_batch(changed, batch_id)
        if totals is None:
            return None
        touched = self.wh.stage_lines(totals.select("account_rk").distinct(), "touched_accounts")

        def own(rows: DataFrame) -> DataFrame:
            return rows.join(touched, "account_rk", "left_semi")

        opening = own(self.opening)
        balances = balance_from_turnover(own(self.accounts), own(self.wh.read(ACCOUNT_TURNOVER)), opening,
                                         self.first, self.last, balance_tasks(self.accounts, self.first, self.last))
        alerts = self.wh.stage(overdraft_starts(opening.unionByName(balances))
                               .where(F.col("on_date") >= F.lit(self.first)), OVERDRAFT_ALERTS)
        stored = self.wh.read(OVERDRAFT_ALERTS)
        if not self.wh._exists(f"{self._events_path(batch_id)}/_SUCCESS"):
            self._changes(own(stored), alerts).write.mode("overwrite").parquet(self._events_path(batch_id))
        self.wh.full_refresh(OVERDRAFT_ALERTS, stored.join(touched, "account_rk", "left_anti").unionByName(alerts))
        return totals

    @staticmethod
    def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
        """Alerts raised, corrected (another balance) and withdrawn."""
        both = before.withColumnRenamed("balance_out", "before").join(after, ["account_rk", "on_date"], "full_outer")
        event = (F.when(F.col("before").isNull(), "raised").when(F.col("balance_out").isNull(), "withdrawn")
                 .when(F.col("before") != F.col("balance_out"), "corrected"))
        return both.select("account_rk", "on_date", event.alias("event"), "balance_out").where("event IS NOT NULL")

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Processes every file available now, then stops; resumes from the checkpoint."""
        self.wh.declare(OVERDRAFT_ALERTS)
        return super().run(source_dir, max_files_per_trigger)

    def alerts(self) -> DataFrame:
        """The alerts that hold by all postings so far."""
        return self.wh.read(OVERDRAFT_ALERTS)

    def events(self) -> DataFrame:
        """Every alert raised, corrected or withdrawn, with the micro-batch that did it."""
        return self.spark.read.schema(EVENTS).parquet(f"{self.wh.root}/dm/overdraft_events")
