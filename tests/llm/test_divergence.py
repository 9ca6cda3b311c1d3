"""Source divergence against a count of all terms in plain Python, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm.divergence import shares, source_divergence
from ledgerflow.llm.transducer import Transducer

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, min_docs, best):
    docs, counts, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)

    def distance(a, b):
        return (a - b) * (a - b) // (a + b)

    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        sources = [s for own, s in counts if own == lang]

        def share(own, kept=kept):
            total = sum(own[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (own[t] + 2) // total for t in kept}

        of = {s: share(counts[lang, s]) for s in sources}
        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(distance(of[s][t], of[o][t]) for t in kept), o.encode())
                           for o in sources if o != s)
            terms = sorted((-distance(of[s][t], whole[t]), t.encode()) for t in kept
                           if counts[lang, s][t] and of[s][t] > whole[t])[:best]
            found |= {(lang, s, part, item.decode(), -value, rank) for part, rows in (("pair", pairs), ("term", terms))
                      for rank, (value, item) in enumerate(rows, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [*"abcdefgh", "Straße", "STRASSE", "strasse", "naïve", "日本語", "don't", "a1b", "x_y", "É", "é"]
    made = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None, ""]),
             rng.choice(["web", "Books", None, "é", "z"])) for _ in range(400)]
    return [*made, (None, "en", "web"), ("", "fr", "a"), ("  \n", "fr", "b"), ("w " * 200_000, "en", "long"), made[0], made[0]]


@pytest.mark.parametrize("slice_terms", [500_000, 7])
def test_equals_a_plain_count(spark, rows, slice_terms):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, total long, item string")
    got = [tuple(r) for r in source_divergence(docs, min_docs=10, best=3, slice_terms=slice_terms).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(rows, 10, 3)


def test_no_documents_and_no_vocabulary(spark):
    schema = "text string, lang string, source string"
    assert source_divergence(spark.createDataFrame([], schema)).collect() == []
    two = spark.createDataFrame([("one", "en", "a"), ("two", "en", "b")], schema)
    assert {tuple(r) for r in source_divergence(two).collect()} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}


def test_transducer_numbers_terms_in_order():
    rng = random.Random(2)
    terms = sorted({"".join(rng.choices("abcé", k=rng.randrange(1, 7))).encode() for _ in range(2000)})
    machine = Transducer.unpacked(Transducer.of_sorted(terms).packed())
    text = [*rng.choices(terms, k=500), b"abcabcabcabc", b"q"]  # the last two are no terms
    assert sorted(machine.numbers_in(b" ".join(text), machine.enter(b""))) == sorted(map(terms.index, text[:500]))
    assert [machine.numbers_in(t, machine.enter(b"")).tolist() for t in terms] == [[i] for i in range(len(terms))]
    assert len(machine.final) < len(terms)
    with pytest.raises(ValueError):
        Transducer.of_sorted([b"b", b"a"])


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 10 ** 15, 3 * 10 ** 15]), np.array(4 * 10 ** 15 + 9)
    assert shares(counts, total).tolist() == [1 + 10 ** 9 * (int(c) + 2) // int(total) for c in counts]
