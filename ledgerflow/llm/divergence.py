"""How far the sources of a language use other words than the rest of it.

Two passes read the texts.  The first finds the vocabulary: per language, the terms that enough
documents hold.  It becomes a transducer, through which the second pass streams every text to
count each source's terms by their number in the sorted vocabulary.  Sources are then compared by
whole-number shares, so that results don't depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged
from ledgerflow.llm.transducer import Transducer
from ledgerflow.plans.clients import global_positions

#: ASCII letters to lower case, all other ASCII to spaces; longer characters stay letters.
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32
                 for b in range(256))
_HELD = 250_000  # entries that a task counts before it passes them on
_STREAMED = 4_000_000  # bytes of text that move through the transducer at once
_CELLS = 100_000  # sources times terms compared in one task
_SCALE = (1000, 1000, 1000)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, str, bytes]]:
    return zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
               (text.as_py().translate(_LETTERS) for text in batch.column("text").cast(pa.binary())),
               strict=True)


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per language and term, added up as far as memory allows."""
    held: dict[str, Counter[bytes]] = defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()),
                 pa.array([*counts], pa.binary()).cast(pa.string()), pa.array([*counts.values()], pa.int64())],
                names=["lang", "term", "docs"])
        held.clear()

    for batch in batches:
        for lang, _, text in _texts(batch):
            held[lang].update(set(text.split()))
            if sum(map(len, held.values())) > _HELD:
                yield from passed_on()
    yield from passed_on()


def _machine(rows: pd.DataFrame) -> pd.DataFrame:
    """The transducer of one slice of the vocabulary."""
    rows = rows.sort_values("position")
    built = Transducer.of_sorted(key.encode() for key in rows["key"])
    return pd.DataFrame({"slice": rows["slice"][:1], "machine": [built.packed()]})


def _term_counts(docs: DataFrame, packed: bytes, first: int) -> DataFrame:
    """Occurrences per language, source and number of a term, for one slice of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Transducer.unpacked(shared.value)
        waiting: dict[tuple[str, str], list[bytes]] = defaultdict(list)
        held: dict[tuple[str, str], np.ndarray] = {}

        def stream() -> None:
            for group, texts in waiting.items():
                entry = machine.enter(f"{group[0]}\0".encode())
                if entry:
                    # pairs of number and count, ascending by number
                    numbers, counts = np.unique(machine.numbers_in(b" ".join(texts), entry), return_counts=True)
                    new = np.stack([numbers, counts])
                    held[group] = _added(held[group], new) if group in held else new
            waiting.clear()

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (numbers, counts) in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(numbers), pa.string()), pa.array([source] * len(numbers), pa.string()),
                     pa.array(numbers + first), pa.array(counts)], names=["lang", "source", "number", "n"])
            held.clear()

        size = 0
        for batch in batches:
            for lang, source, text in _texts(batch):
                waiting[lang, source].append(text)
                size += len(text)
                if size > _STREAMED:
                    stream()
                    size = 0
                    if sum(counts.size for counts in held.values()) > 8 * _HELD:
                        yield from passed_on()
        stream()
        yield from passed_on()

    partial = docs.mapInArrow(count, "lang string, source string, number bigint, n bigint")
    counted = staged(partial.groupBy("lang", "source", "number").agg(F.sum("n").alias("n")), "term-counts")
    shared.destroy()
    return counted


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    numbers, at = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    counts = np.zeros(len(numbers), np.int64)
    np.add.at(counts, at, np.concatenate([a[1], b[1]]))
    return np.stack([numbers, counts])


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / total)``, exact for totals up to 9 * 10**15."""
    share, rest = np.zeros_like(counts), counts + 2
    for digits in _SCALE:
        share = share * digits + rest * digits // total
        rest = rest * digits % total
    return share + 1


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a - b) ** 2 // (a + b)


def _compared(best: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Compares all sources of a language over one stretch of its vocabulary."""
    def compare(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(groups):
            groups = groups.sort_values("source", ignore_index=True)
            lang, first, width = groups.loc[0, ["lang", "first", "width"]]
            sources = groups["source"].to_numpy()
            occurrences = np.zeros((len(groups), width), np.int64)
            rows = pd.Index(sources).get_indexer(counts["source"])
            occurrences[rows, counts["number"].to_numpy() - first] = counts["n"]
            size = 2 * groups["terms"].to_numpy()[:, None]
            share = shares(occurrences, groups["total"].to_numpy()[:, None] + size)
            whole = shares(occurrences.sum(0), groups.loc[0, "lang_total"] + size[0])
            for i, source in enumerate(sources):
                apart = _distances(share[i], share[i + 1:]).sum(1)
                found += [row for other, value in zip(sources[i + 1:], apart, strict=True)
                          for row in ((lang, source, other, None, value), (lang, other, source, None, value))]
                own = np.flatnonzero((occurrences[i] > 0) & (share[i] > whole))
                values = _distances(share[i][own], whole[own])
                found += [(lang, source, None, first + own[k], values[k])
                          for k in np.lexsort([own, -values])[:best]]
        return pd.DataFrame(found, columns=["lang", "source", "other", "number", "value"]).astype(
            {"number": "Int64", "value": "int64"})

    return compare


def source_divergence(docs: DataFrame, min_docs: int = 10, best: int = 10,
                      slice_terms: int = 500_000) -> DataFrame:
    """Compares every source of a language with the others, and names its typical terms.

    ``docs`` holds ``text``, ``lang`` and ``source``, NULL read as empty; other columns are
    ignored.  A language's vocabulary is the terms (runs of ASCII letters, whatever their case,
    and of non-ASCII characters) in at least ``min_docs`` of its documents.  A term's share in a
    source is its smoothed part of the source's terms, in billionths.  The result has ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: the distance to each other source of the language, the farthest first;
    * part ``term``: the ``best`` terms that the source uses more than its language as a whole.

    Ties go to the item that sorts first.  A source without terms still has its distances; a
    language without a vocabulary has distances of 0.  No documents give no rows.

    The vocabulary is cut into slices of ``slice_terms``, so that neither the driver nor a task
    ever holds more than one transducer of that size; each slice costs one more pass.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                          for c in ("lang", "source", "text")])
    kept = (texts.mapInArrow(_document_counts, "lang string, term string, docs bigint")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
            .select("lang", "term", F.concat("lang", F.lit("\0"), "term").alias("key")))
    vocabulary = staged(global_positions(kept, [F.col("key")]).withColumn(
        "slice", F.floor((F.col("position") - 1) / slice_terms)), "vocabulary")
    machines = staged(vocabulary.select("key", "position", "slice").groupBy("slice").applyInPandas(
        _machine, "slice bigint, machine binary"), "transducers")
    slices = sorted(row[0] for row in machines.select("slice").collect())
    counts = [_term_counts(texts, machines.where(F.col("slice") == s).first()["machine"], s * slice_terms)
              for s in slices]

    languages = vocabulary.groupBy("lang").agg(F.min("position").alias("start"), F.count("*").alias("terms"))
    occurring = texts.select("lang", "source").distinct()
    none = docs.sparkSession.createDataFrame([], "lang string, source string, number bigint, n bigint")
    counted = reduce(DataFrame.unionByName, counts or [none])
    totals = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    # a language's sources meet in stretches of its vocabulary, at least in one
    in_language = Window.partitionBy("lang")
    groups = (occurring.join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
              .fillna({"total": 0, "terms": 0, "start": 1})
              .withColumns({"lang_total": F.sum("total").over(in_language),
                            "stretch": F.greatest(F.lit(1), F.floor(_CELLS / F.count("*").over(in_language)))}))
    stretches = (groups.withColumn("part", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.greatest(F.lit(0), F.floor((F.col("terms") - 1) / F.col("stretch"))))))
        .withColumns({"first": F.col("start") - 1 + F.col("part") * F.col("stretch"),
                      "width": F.least("stretch", F.col("terms") - F.col("part") * F.col("stretch"))}))
    placed = (counted.join(groups.select("lang", "source", "start", "stretch"), ["lang", "source"])
              .select("lang", F.floor((F.col("number") - F.col("start") + 1) / F.col("stretch")).alias("part"),
                      "source", "number", "n"))
    found = staged(placed.groupBy("lang", "part").cogroup(stretches.groupBy("lang", "part")).applyInPandas(
        _compared(best), "lang string, source string, other string, number bigint, value bigint"), "distances")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (found.where("number IS NULL").groupBy("lang", "source", F.col("other").alias("item"))
             .agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(by_value)))
    by_number = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "number")
    terms = (found.where("number IS NOT NULL").withColumn("rank", F.row_number().over(by_number))
             .where(F.col("rank") <= best)
             .join(vocabulary.select((F.col("position") - 1).alias("number"), F.col("term").alias("item")), "number"))
    return reduce(DataFrame.unionByName, [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
                                          for part, rows in (("pair", pairs), ("term", terms))])
