"""Entry points over the stored tables of one folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.classifier import grade_of_labels, score, train
from ledgerflow.llm.divergence import source_divergence
from ledgerflow.llm.lines import without_repeated_lines
from ledgerflow.llm.mixing import mixture_report
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.nearest import top_k, whole_numbers
from ledgerflow.llm.pieces import encode_pieces
from ledgerflow.llm.pii import find_personal_data
from ledgerflow.llm.posting_lists import nearest
from ledgerflow.llm.quality import quality_rules
from ledgerflow.llm.secrets import find_secrets, secret_report
from ledgerflow.sources.tables import read_table


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by pattern and by randomness."""
    return secret_report(find_secrets(read_table(spark, data_dir, "documents")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixture_report(read_table(spark, data_dir, "documents"))


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, plain or disguised."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether the classifier keeps it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    graded = read_table(spark, data_dir, "labels").withColumn("grade", grade_of_labels())
    return score(docs, train(docs, graded)).select("row.doc_id", "expected_grade", "tails", "kept")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with merge-dropout, and the digest of the text they decode to.

    The folder of the model file comes from the environment variable ``TOKENIZER_DIR``.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, data_dir, "documents"), model, digest=True)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches by inner product for every 50th embedding, among all embeddings."""
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(rows, F.col("vec_id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their pairs of neighbouring words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that an earlier line matches."""
    return without_repeated_lines(read_table(spark, data_dir, "documents"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language use other words, and which."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest by inner product for every 20th embedding, among all embeddings."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(rows, F.col("vec_id") % 20 == 0)
