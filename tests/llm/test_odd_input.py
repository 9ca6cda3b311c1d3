"""Every operator on an empty table, and on missing, empty, repeated and very long made-up texts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.chat import format_turns, read_back
from ledgerflow.llm.classifier import score, train
from ledgerflow.llm.divergence import source_divergence

#: Names that operators use for columns of their own.
CLASHING = ("row", "size", "spot", "bits", "gone", "band", "target", "kept", "ids", "grade", "line_no", "component")


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n", "one", "one", "a line of text\n" * 40_000, "word " * 300_000, "x" * 1_000_000]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web", 1.5, *("?" * len(CLASHING))) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:5], "doc_id long, text string, lang string, source string, x double, "
                                 + ", ".join(f"{c} string" for c in CLASHING))


def test_sources(docs):
    assert {r["source"] for r in source_divergence(docs, min_docs=1).collect()} == {"", "web"}


def test_classifier(spark, docs):
    rated = spark.createDataFrame([(i, i % 3) for i in range(8)], "doc_id long, grade int")
    model = train(docs, rated)
    assert score(docs, model).count() == docs.count()
    assert score(docs.limit(0), model).count() == 0


def test_chat(spark):
    turns = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, None, None), (None, 1, "assistant", "x " * 500_000)]
    table = spark.createDataFrame([(*t, "?", "?") for t in turns], "conv_id long, turn long, role string, text string, formatted string, loss_start string")
    assert {(r["conv_id"], r["n_turns"]) for r in read_back(format_turns(table)).collect()} == {(1, 3), (None, 1)}
    assert read_back(format_turns(table.where(F.lit(False)))).collect() == []
