"""Operators over whole corpora, against brute-force versions on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm.classifier import fit_ordinal, features, score, slot, train
from ledgerflow.llm.mixing import mix, mixture_report, shuffle_position
from ledgerflow.llm.near_duplicates import near_duplicates, without_near_duplicates
from ledgerflow.llm.nearest import top_k, whole_numbers
from ledgerflow.llm.pieces import Encoder, PieceModel, decode_pieces, encode_pieces

SCHEMA = "doc_id long, text string, source string, component string, taken string"


@pytest.fixture(scope="module")
def copies():
    """Made-up documents in groups of near copies, and missing, empty and one-word texts."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "one", "ONE", "two words"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=60)
        for _ in range(rng.choice([1, 2, 9])):
            words = [w if rng.random() > 0.03 else rng.choice(vocabulary) for w in base]
            texts.append("\n".join(" ".join(words[i:i + 20]) for i in range(0, 60, 20)))
    texts.append(texts[-1])
    return texts


@pytest.fixture(scope="module")
def docs(spark, copies):
    return spark.createDataFrame([(i, t, [None, "a", "b", "c"][i % 4], "x", "y")
                                  for i, t in enumerate(copies)], SCHEMA)


def _runs(text, width):
    w = (text or "").split()
    return frozenset(tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))) if w else frozenset()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, copies, width):
    sets = [_runs((t or "").lower(), width) for t in copies]
    group = [*range(len(sets))]
    for _ in sets:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    rows = {r["doc_id"]: r for r in near_duplicates(docs, width).collect()}
    assert [rows[i]["component_id"] for i in range(len(sets))] == group
    assert [rows[i]["n_shingles"] for i in range(len(sets))] == [*map(len, sets)]
    left = {r["doc_id"] for r in without_near_duplicates(docs, width).collect()}
    assert left == {i for i, g in enumerate(group) if i == g}
    assert near_duplicates(docs.limit(0), width).count() == 0


def test_a_large_group_of_near_copies(spark):
    """Most members differ from each other by about as much as two linked documents may."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(400):
        words = [*base, *(f"more{k}" for k in range(rng.choice([0, 0, 12])))]
        for at in rng.sample(range(len(words)), rng.choice([3, 6, 7, 8, 9, 12])):
            words[at] = f"own{i}" if rng.random() < 0.6 else rng.choice(["x", "y", ""])
        texts.append(" ".join(words))
    sets = [_runs(t, 2) for t in texts]
    group = [*range(len(sets))]

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    want = [root(i) for i in range(len(sets))]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(table, 2).collect()}
    assert len({*want}) > 20
    assert [got[i] for i in range(len(texts))] == want


def test_mixture(spark):
    # made-up sources: one holds most documents, one is far smaller than its target
    rows = [(i, "w " * (i % 7), "big" if i % 3 else None if i % 2 else "a") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9999, "w w w", "a0")], "doc_id long, text string, source string")
    found = mixture_report(docs).toPandas()
    everything = found["size"].sum()
    by = found.merge(docs.select("doc_id", "source").toPandas()).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by["target"].sum() - everything) < 1
    assert by.loc["a0", "target"] == 9 and by.loc["a0", "taken"] == 9
    assert (abs(by["taken"] - by["target"]) <= 7).all()
    assert (found["taken"] <= 3 * found["size"]).all()
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    numbered = mix(docs, copy="copy").groupBy("doc_id").agg(F.array_sort(F.collect_list("copy")).alias("copies"))
    assert all(r["copies"] == [*range(1, len(r["copies"]) + 1)] for r in numbered.collect())
    assert mixed.select(F.sum(F.size(F.split(F.trim("text"), " ")) * (F.trim("text") != "").cast("int"))
                        ).first()[0] == found["taken"].sum()
    assert mixture_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sources", [
    {"a": [1] * 100, "b": [260], "c": [126]}, {"a": [1, 2, 3] * 50, None: [90, 40, 0, 7], "b": [500], "c": [3]},
    {"x": [5] * 7, "y": [11] * 90, "z": [400, 1]}])
def test_mixture_equals_one_queue(spark, sources):
    """All copies in the order of their finish times, taken as long as the words last."""
    rows = [(s, "w " * n) for s, sizes in sources.items() for n in sizes]
    docs = spark.createDataFrame([(i, t, s, "x") for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string, spot string")
    found = {r["doc_id"]: r for r in mixture_report(docs).collect()}
    place = {r[0]: r[1] for r in docs.select("doc_id", shuffle_position(17)).collect()}
    copies = []
    for source in sources:
        ids = sorted((i for i, (s, _) in enumerate(rows) if s == source), key=place.get)
        up_to = 0
        for again in range(3):
            for i in ids:
                up_to += found[i]["size"]
                copies.append((up_to / found[i]["target"], i))
    left, taken = sum(r["size"] for r in found.values()), dict.fromkeys(found, 0)
    for _, i in sorted(copies):
        left -= found[i]["size"]
        if left < 0:
            break
        taken[i] += found[i]["size"]
    assert {i: r["taken"] for i, r in found.items()} == taken


def test_top_k(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9050, [1.0, None] * 4), (9100, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    found = {(r[0], r[1]): (r[2], r[3]) for r in top_k(
        table, F.col("vec_id") % 50 == 0, shard_rows=250, block_rows=7).collect()}
    whole = np.floor(vectors * 256).astype(int)
    for q in range(0, 900, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(900) if i != q)[:5]
        assert [found[q, n] for n in range(1, 6)] == [(i, -s) for s, i in best]
    assert len(found) == 18 * 5
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_classifier_on_held_out_documents(spark):
    # made-up grades: poor texts repeat one word, middling ones hold a word from a short list
    rng = random.Random(1)
    vocabulary = [f"word{i}" for i in range(300)]

    def text(grade):
        words = rng.choices(vocabulary, k=60)
        return " ".join([words[0]] * 60 if grade == 0 else words + ["awful"] * (grade == 1))

    rows = [(i, text(i % 3), i % 3) for i in range(1500)]
    table = spark.createDataFrame([*rows, (5000, None, 2), (None, "x", 1)], "doc_id long, text string, grade int")
    model = train(table.select("doc_id", "text"), table.where("doc_id < 1000").select("doc_id", "grade"))
    judged = score(table, model).select("row.*", "expected_grade", "kept").where("doc_id >= 1000").collect()
    known = [r for r in judged if r["text"]]
    right = sum(round(r["expected_grade"]) == r["grade"] for r in known)
    assert right >= 0.95 * len(known)
    assert [r["kept"] for r in judged if not r["text"]] == [False]
    assert slot("a") in {slot(f) for f in features("a b")}
    assert len(fit_ordinal([], np.empty(0, int), 3).thresholds) == 2


def test_classifier_with_few_ratings(spark):
    # made-up grades: every tenth text holds two words from a short list
    rng = random.Random(4)
    vocabulary, marks = [f"word{i}" for i in range(300)], ["awful", "nasty", "vile", "foul"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=40) + rng.sample(marks, 2) * (i % 10 == 0)),
             0 if i % 10 == 1 else 1 if i % 10 == 0 else 2) for i in range(1200)]
    rows = [(i, "same " * 40 if g == 0 else t, g) for i, t, g in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = train(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "grade"))
    judged = score(table, model).select("row.*", "kept").where("doc_id >= 300").collect()
    kept = [np.mean([r["kept"] for r in judged if r["grade"] == g]) for g in range(3)]
    assert kept[0] == 0 and kept[1] <= 0.1 and kept[2] >= 0.95


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_decode_to_the_text(spark, docs, copies, model_path):
    sentencepiece = pytest.importorskip("sentencepiece")
    odd = [" two  spaces\n", "▁ sign", "日本語 \U0001f600", "", None, "lines\n\n of\n▁\n text", "long" * 300_000, "a long text\n" * 100_000]
    # an unrelated column of text has the name of the one that numbers copies
    table = spark.createDataFrame([(i, t, "no") for i, t in enumerate(copies + odd)], "doc_id long, text string, copy string")
    assert encode_pieces(table.limit(0), model_path, digest=True).collect() == []
    encoded = encode_pieces(table, model_path, dropout=0.3, digest=True)
    back = {r["doc_id"]: r["text"] for r in decode_pieces(encoded, model_path).collect()}
    assert back == {i: t or "" for i, t in enumerate(copies + odd)}
    digests = {r["doc_id"]: r["text_sha256"] for r in encoded.collect()}
    assert digests == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in back.items()}
    model, own = sentencepiece.SentencePieceProcessor(model_file=model_path), PieceModel(model_path)
    text = "The quick brown fox, über 12 lazy dogs."
    assert Encoder(own, 0, 1).encode(text) == model.encode(text)
    varied = {tuple(Encoder(own, 0.3, seed).encode(text)) for seed in range(5)}
    assert len(varied) > 1 and {own.decode(v) for v in varied} == {" " + text}


def test_every_occurrence_draws_its_own_merges(spark, model_path):
    model = PieceModel(model_path)
    encoder = Encoder(model, 0.1, 1)
    whole = len(model.encode_chunk(" house")[0])
    assert whole == 1
    # the word's last merge is skipped or not in each of many places
    words = [tuple(encoder.encode("house", doc, copy)) for doc in range(2000) for copy in (1, 2)]
    assert len(set(words)) > 4
    assert abs(np.mean([len(w) > 1 for w in words]) - _share_split(model, " house", 0.1)) < 0.04
    assert words[::2] != words[1::2]
    # side by side or one by one, the same draws give the same ids
    chunks, starts = [" house", " segmentation", "über"] * 300, np.arange(900, dtype=np.uint64) * 977
    ids, sizes, merges = model.encode_chunks(chunks, 2 ** 30, starts)
    alone = [model.encode_chunk(c, 2 ** 30, int(start)) for c, start in zip(chunks, starts, strict=True)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [own for own, _ in alone]
    assert merges.tolist() == [n for _, n in alone]
    # what is remembered for one occurrence is right for the others
    many = Encoder(model, 0.4, 1).encode("segmentation house " * 500, 7)
    key = xxhash.xxh32_intdigest("1 7 1")
    assert many[:-1] == [i for at in range(1000) for i in model.encode_chunk(
        (" segmentation", " house")[at % 2], int(0.4 * 2 ** 32), key + at * 0x9E3779B1)[0]]
    rows = spark.createDataFrame([(1, "a house on a hill " * 20, c) for c in (1, 2)],
                                 "doc_id long, text string, copy int")
    one, two = (r["ids"] for r in encode_pieces(rows, model_path).collect())
    assert one != two


def _share_split(model, chunk, dropout):
    """How often a word falls into several pieces, with draws of Python's own generator."""
    rng = random.Random(5)
    return np.mean([len(model.encode_chunk(chunk, int(dropout * 2 ** 32), rng.getrandbits(32))[0]) > 1
                    for _ in range(20_000)])
