"""From raw documents to piece ids for training a language model.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)`` and works on all
documents that the one before kept; its result is written as Parquet and read again, so a
failure costs one step.  All but the last return the columns of ``documents``; mixing adds ``copy``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.classifier import grade_of_labels, score, train
from ledgerflow.llm.lines import without_repeated_lines
from ledgerflow.llm.mixing import mix
from ledgerflow.llm.near_duplicates import without_near_duplicates
from ledgerflow.llm.pieces import encode_pieces
from ledgerflow.llm.staging import staged
from ledgerflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects; fitted on the rated ones."""
    graded = read_table(spark, data_dir, "labels").withColumn("grade", grade_of_labels())
    return score(docs, train(docs, graded)).where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops every line that an earlier line of any document matches."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Brings the sources to their target shares; a document may come up to three times."""
    return mix(docs, copy="copy")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document; the model lies in the folder that ``TOKENIZER_DIR`` names."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
