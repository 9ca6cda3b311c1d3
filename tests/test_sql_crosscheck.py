"""Each job against the SQL stated beside it, on the small and the odd tables."""

from __future__ import annotations

import pytest

from ledgerflow.jobs import (checks, feed_sql, files,
                             loads)
from tests.compare import compare_with_sql


def test_deal_load_fails_before_writing_when_a_date_is_missing(spark, odd_dir):
    """The odd deal extract holds a line whose effectivity date does not parse."""
    from pyspark.sql import functions as F

    from ledgerflow.jobs.loads import load_deal_batch
    from ledgerflow.operators.writes import Warehouse
    from ledgerflow.plans.loads import MissingEffectiveDate, parse_deal_batch
    from ledgerflow.schemas import DEAL_INFO
    from ledgerflow.session import new_run_dir
    from ledgerflow.sources.tables import SourceTables

    src = SourceTables(spark, odd_dir)
    if parse_deal_batch(src.deal_feed).where(F.col("effective_from_date").isNull()).count() == 0:
        pytest.skip("the odd deal extract has no undated line")
    wh = Warehouse(spark, new_run_dir(spark, "odd-deal-load"))
    wh.full_refresh(DEAL_INFO, src.deal_info)
    before = sorted(map(tuple, wh.read(DEAL_INFO).collect()), key=repr)
    with pytest.raises(MissingEffectiveDate):
        load_deal_batch(wh, src.deal_info, src.deal_feed)
    assert sorted(map(tuple, wh.read(DEAL_INFO).collect()), key=repr) == before


AUDIT_SQL = """
WITH lines AS (""" + feed_sql.CONFORM_SCHEMA_SQL.replace("SELECT line_no,", "SELECT line_no, file_name,", 1) + """)
SELECT file_name AS source_file, CASE WHEN bool_and(valid) THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       COUNT(*) AS rows_processed
FROM lines GROUP BY file_name
"""


def test_load_audit_rows(spark, small_dir):
    log = loads.load_audit(spark, small_dir)
    ok, report = compare_with_sql(log, AUDIT_SQL, small_dir)
    assert ok, report
    rows = log.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    for r in rows:
        assert r["task_name"] == "load_table" and r["table_name"] == "accounts"
        assert (r["error_message"] is not None) == (r["status"] == "FAILED")
        assert r["start_time"] <= r["end_time"]
        assert r["duration_seconds"] == int((r["end_time"] - r["start_time"]).total_seconds())


def test_balance_identity_holds_for_every_account(spark, small_dir):
    rows = checks.balance_identity_check(spark, small_dir).collect()
    assert rows and all(r["holds"] for r in rows)
