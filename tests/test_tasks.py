"""Large tables get more tasks, not larger ones."""

from __future__ import annotations

import pytest

from ledgerflow import session
from ledgerflow.jobs.ledger import LedgerClose
from ledgerflow.jobs.loads import load_table_extract
from ledgerflow.session import enough_tasks
from tests.builders import  accounts, postings, rates

SHUFFLED = "spark.sql.shuffle.partitions"


def test_tasks_grow_with_the_rows_and_settings_come_back(spark):
    before = spark.conf.get(SHUFFLED)
    with enough_tasks(spark, 1):
        assert spark.conf.get(SHUFFLED) == before
    with pytest.raises(ValueError), enough_tasks(spark, 100 * session.TASK_ROWS + 1):
        assert spark.conf.get(SHUFFLED) == "101"
        raise ValueError
    assert spark.conf.get(SHUFFLED) == before
