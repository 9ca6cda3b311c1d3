"""What a deal extract would change, against a comparison in plain Python."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from ledgerflow.jobs.loads import deal_changes, load_deal_batch
from ledgerflow.operators.writes import Warehouse
from ledgerflow.plans.loads import extract_changes, parse_deal_batch
from ledgerflow.schemas import DEAL_INFO, PRODUCTS
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import SourceTables
from tests.builders import D


def _expected(stored, extract, spec):
    columns, key = spec.columns, [spec.columns.index(c) for c in spec.key]
    dates = {r[columns.index("effective_from_date")] for r in extract}
    sides = defaultdict(lambda: (set(), set()))
    for side, rows in enumerate((stored, extract)):
        for r in rows:
            if r[columns.index("effective_from_date")] in dates:
                sides[tuple(r[i] for i in key)][side].add(tuple(r))
    found = set()
    for k, (old, new) in sides.items():
        if old != new:
            named = ",".join(c for i, c in enumerate(columns) if {r[i] for r in old} != {r[i] for r in new})
            change = "added" if not old else "removed" if not new else "changed"
            found.add((*k, change, named if change == "changed" else None))
    return found


def test_rows_compare_as_sets(spark):
    a, b, c = D(2023, 1, 1), D(2023, 3, 15), D(2023, 7, 1)
    # made-up products: repeated, swapped between rows, only stored, only delivered, without a key
    stored = [(1, "A", a, None), (1, "A", a, None), (2, "B", a, b), (2, "C", a, c), (3, "D", a, None), (4, "E", c, None),
              (None, "N", a, None), (5, None, a, None), (6, "F", None, None)]
    extract = [(1, "A", a, None), (2, "B", a, c), (2, "C", a, b), (None, "M", a, None), (5, "", a, b), (7, "G", a, None)]
    frames = [spark.createDataFrame(rows, PRODUCTS.schema) for rows in (stored, extract)]
    got = {tuple(r) for r in extract_changes(*frames, PRODUCTS).collect()}
    assert got == _expected(stored, extract, PRODUCTS)
    assert (2, a, "changed", "") in got and (None, a, "changed", "product_name") in got
    assert extract_changes(frames[0], frames[1].limit(0), PRODUCTS).collect() == []


def test_a_loaded_extract_changes_nothing_more(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        src = SourceTables(spark, folder)
        extract = parse_deal_batch(src.deal_feed)
        want = _expected([tuple(r) for r in src.deal_info.select(DEAL_INFO.columns).collect()],
                         [tuple(r) for r in extract.collect()], DEAL_INFO)
        assert want and {tuple(r) for r in deal_changes(spark, folder).collect()} == want
    src = SourceTables(spark, small_dir)
    wh = Warehouse(spark, new_run_dir(spark, "test-deal-changes"))
    loaded = load_deal_batch(wh, src.deal_info, src.deal_feed)
    assert extract_changes(loaded, parse_deal_batch(src.deal_feed), DEAL_INFO).where(F.lit(True)).count() == 0
