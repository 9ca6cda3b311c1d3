"""Secret scan: credentials by their written form, and other strings by their randomness.

Three patterns find what announces itself: assignments such as ``password = ...``,
access key ids, and long hexadecimal strings.  Keys without such a sign are found
by what sets them apart from words, names and paths: they are random.  A token is a run of
letters, digits and signs, or one of its parts between slashes and plus signs.  It has an encoding inferred from its characters and then has to pass three tests
of randomness over that encoding's alphabet:

* chi-squared: all characters of the alphabet are equally likely;
* runs: characters of the upper and lower half of the alphabet alternate as by chance;
* serial correlation: a character says nothing about the next one.

A short token passes them easily.  So each token also gets a likelihood ratio of
"random string" against "ordinary text", which grows with its length.  The tokens
of a text are then selected by the e-value form of the Benjamini-Hochberg procedure:
the more tokens a text holds, the larger the ratio that each needs, and the expected
share of false finds stays under ``false_share``.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import bind, running_sum, total

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
#: Maximal runs; a shorter run can't hold a long enough match, so the lengths stand in the patterns.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_-]{16,}"
#: What a longer token may hold between slashes and plus signs, as a path holds a key.
TOKEN_PART = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}(?![A-Za-z0-9_-])"

#: Encodings in the order in which they are tried: name, form, alphabet.
ENCODINGS = (
    ("hex", r"^[0-9a-f]+$", "0123456789abcdef"),
    ("upper hex", r"^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base62", r"^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", r"^[A-Za-z0-9+/]+$",
     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", r"^[A-Za-z0-9_-]+$",
     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)

#: Letters of European text by how often they occur, in classes of about equal frequency.
_LETTERS_BY_FREQUENCY = (("etaoinsr", 0.078), ("hldcumfpgwyb", 0.027), ("vkxjqz", 0.006))
_CAPITAL, _DIGIT, _SIGN = 0.04, 0.002, 0.004


def found(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern``: array of ``(start, end, hit)``.

    Positions are code points, the end is exclusive.
    """
    def located(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        steps = F.zip_with(gaps, hits, lambda g, h: (F.length(g) + F.length(h)).cast("long"))
        return F.when(F.size(hits) > 0, F.zip_with(running_sum(steps), hits, lambda end, h: F.struct(
            (end - F.length(h)).alias("start"), end.alias("end"), h.alias("hit"))))

    none = F.array().cast("array<struct<start:bigint,end:bigint,hit:string>>")
    return F.coalesce(bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located), none)


def text_likelihoods() -> dict[str, float]:
    """How likely each character is in ordinary tokens: words, names and paths."""
    lower = {c: p for group, p in _LETTERS_BY_FREQUENCY for c in group}
    return (lower | {c.upper(): _CAPITAL * p for c, p in lower.items()}
            | {c: _DIGIT for c in "0123456789"} | {c: _SIGN for c in "+/_-"})


def _log_ratio(chars: Column, size: int) -> Column:
    """Log of the likelihood ratio of a uniform choice from ``size`` characters to ordinary text."""
    gain: dict[float, str] = {}
    for c, p in text_likelihoods().items():
        value = -math.log(size) - math.log(p)
        gain[value] = gain.get(value, "") + c
    return F.aggregate(chars, F.lit(0.0), lambda a, c: a + F.coalesce(
        *[F.when(F.lit(cs).contains(c), F.lit(v)) for v, cs in gain.items()], F.lit(0.0)))


def _chi_squared(index: Column, size: int) -> Column:
    """Standard score of the chi-squared statistic (Wilson-Hilferty)."""
    n = F.size(index)
    squares = total(F.transform(F.array_distinct(index), lambda x: bind(
        F.size(F.filter(index, lambda y: y == x)).cast("long"), lambda c: c * c)))
    spread = 2.0 / (9 * (size - 1))
    return (F.cbrt((squares * size / n - n) / (size - 1)) - (1 - spread)) / math.sqrt(spread)


def _runs(index: Column, size: int) -> Column:
    """Standard score of the number of runs in the upper and the lower half of the alphabet."""
    n = F.size(index).cast("double")
    high = F.size(F.filter(index, lambda x: x >= size // 2)).cast("double")
    changes = F.size(F.filter(F.transform(index, lambda x, k: (x >= size // 2)
                                          != (F.get(index, k + 1) >= size // 2)), lambda x: x))
    return bind(F.struct((2 * high * (n - high) / n + 1).alias("mean"), (changes + 1).alias("runs")),
                lambda s: F.when(s["mean"] > 2, (s["runs"] - s["mean"]) / F.sqrt(
                    (s["mean"] - 1) * (s["mean"] - 2) / (n - 1))).otherwise(F.lit(99.0)))


def _serial_correlation(index: Column) -> Column:
    """Standard score of the correlation of neighbouring characters."""
    n = F.size(index).cast("double")

    def around(mean: Column) -> Column:
        top = F.aggregate(F.transform(index, lambda x, k: F.coalesce(
            (x - mean) * (F.get(index, k + 1) - mean), F.lit(0.0))), F.lit(0.0), lambda a, x: a + x)
        below = F.aggregate(index, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
        return F.when(below > 0, (top / below + 1 / n) * F.sqrt(n)).otherwise(F.lit(99.0))

    return bind(total(index) / n, around)


def randomness(token: Column, limit: float) -> Column:
    """Log likelihood ratio of a token that passes all three tests; NULL for any other.

    ``limit`` is the largest standard score that still passes.  Tokens of digits
    alone are numbers, not secrets.
    """
    def tested(alphabet: str, chars: Column) -> Column:
        size = len(alphabet)
        index = F.transform(chars, lambda c: (F.instr(F.lit(alphabet), c) - 1).cast("long"))
        passed = bind(index, lambda x: (_chi_squared(x, size) <= limit)
                      & (F.abs(_runs(x, size)) <= limit)
                      & (F.abs(_serial_correlation(x)) <= limit))
        return F.when(passed, _log_ratio(chars, size))

    chars = F.filter(F.split(token, ""), lambda c: c != "")
    by_encoding = F.when(token.rlike("^[0-9]+$"), F.lit(None).cast("double"))
    for _, form, alphabet in ENCODINGS:
        by_encoding = by_encoding.when(token.rlike(form), bind(chars, partial(tested, alphabet)))
    return by_encoding


def _selected(scores: Column, false_share: float) -> Column:
    """The smallest score that the false-discovery procedure accepts; NULL if it accepts none."""
    def threshold(ordered: Column) -> Column:
        accepted = F.transform(ordered, lambda x, k: F.when(
            x >= F.log(F.size(scores) / F.lit(false_share)) - F.log(k + 1.0), x))
        return F.array_min(accepted)

    ordered = F.sort_array(F.filter(scores, lambda x: x.isNotNull()), asc=False)
    return bind(ordered, threshold)


def _listed(spans: Column, order: list[str]) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in (
        *order, "end", "kind")])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, limit: float = 3.3, false_share: float = 0.001) -> DataFrame:
    """Finds the secrets of every text; one row per input row with the spans of both ways.

    ``stated``: spans of the patterns.  ``random``: spans of further tokens selected
    by their randomness, none of which overlaps a stated one.  A span is ``(start,
    rank, end, kind)`` in code points, end exclusive; ``rank`` orders the kinds.  A
    NULL text is treated as empty, and other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(found(text, ASSIGNMENT), lambda h: F.length(
        F.regexp_extract(h["hit"], ASSIGNMENT, 2)) >= 12)
    kinds = {"assign": assigned, "access": found(text, ACCESS_KEY), "hex": found(text, HEX)}

    def spans(hits: Column, rank: int, kind: str) -> Column:
        return F.transform(hits, lambda h: F.struct(
            h["start"].alias("start"), F.lit(rank).alias("rank"), h["end"].alias("end"),
            F.lit(kind).alias("kind")))

    stated = [spans(hits, rank, kind) for rank, (kind, hits) in enumerate(kinds.items())]
    rows = docs.select("doc_id", text.alias("text"), F.concat(*stated).alias("stated"))

    def chosen(scored: Column) -> Column:
        kept = bind(_selected(F.transform(scored, lambda s: s["score"]), false_share),
                    lambda least: F.filter(scored, lambda s: s["score"] >= least))
        # a part goes if the whole token is chosen too
        return bind(kept, lambda k: F.filter(k, lambda t: ~F.exists(k, lambda s: (
            s["start"] <= t["start"]) & (t["end"] <= s["end"]) & (s["end"] - s["start"] > t["end"] - t["start"]))))

    def scored(tokens: Column, known: Column) -> Column:
        new = F.filter(tokens, lambda t: ~F.exists(known, lambda s: (s["start"] < t["end"])
                                                   & (t["start"] < s["end"])))
        return bind(F.transform(new, lambda t: F.struct(
            t["start"].alias("start"), t["end"].alias("end"),
            randomness(t["hit"], limit).alias("score"))), chosen)

    tokens = F.array_distinct(F.concat(found(F.col("text"), TOKEN), found(F.col("text"), TOKEN_PART)))
    random = bind(F.col("stated"), lambda known: scored(tokens, known))
    return rows.select("doc_id", "stated", spans(random, len(kinds), "random").alias("random"))


def secret_report(secrets: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the stated spans, and all spans as text, ordered by start."""
    def count(kind: str) -> Column:
        return F.size(F.filter("stated", lambda s: s["kind"] == kind)).cast("long")

    order = ["start", "rank"]
    return secrets.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(_listed(F.col("stated"), order), 256).alias("base_sha256"),
        _listed(F.concat("stated", "random"), order).alias("spans"),
        F.size("random").cast("long").alias("n_random"))
