"""Quality rules: fixed text measures and the distance from a language's usual text.

Two histograms of every document are compared with those of its language: how
its characters fall into classes, and how often it uses the language's most
common words.  The references are the mean histograms of all documents in the
language, or stored ones of a corpus that is known to be good.  The Jensen-Shannon distance (0: alike, 1: nothing in common) of
either must stay under its limit.  A histogram of a short text is noise, so
texts under a minimum length are not judged by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged
from ledgerflow.llm.text import SEPARATORS, bind, total, words

SYMBOLS = "#*$%&|<>"

#: Function words that make up a large share of any ordinary text in the language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por"),
}

#: One regular expression per character class; what none of them matches is the last class.
CHARACTER_CLASSES = (r"\p{Ll}+", r"\p{Lu}+", r"\p{Nd}+", r"[\x20\x09-\x0D]+", r"[.,;:'\"()?-]+")


def repeated_window_words(w: Column, width: int = 5) -> Column:
    """Words covered by windows of ``width`` words that occur twice or more in the text.

    Windows are compared by a 64-bit hash, within one text only.
    """
    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda p, k: F.least(
            F.lit(width), F.coalesce(F.get(starts, k + 1) - p, F.lit(width))).cast("long")))

    def repeated(ordered: Column) -> Column:
        starts = F.transform(ordered, lambda s, k: F.when(
            (F.get(ordered, k - 1)["window"] == s["window"])
            | (F.get(ordered, k + 1)["window"] == s["window"]), s["at"]))
        return bind(F.array_sort(F.filter(starts, lambda p: p.isNotNull())), covered)

    def of_windows(h: Column) -> Column:
        ordered = F.array_sort(F.transform(
            h, lambda x, k: F.struct(x.alias("window"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            bind(ordered, repeated))

    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.size(h) - (width - 1)), lambda x, k: F.xxhash64(
            x, *[F.get(h, k + i) for i in range(1, width)]))

    hashed = F.transform(w, lambda x: F.xxhash64(x))
    return F.when(F.size(w) > width, bind(bind(hashed, windows), of_windows)).otherwise(
        F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SEPARATORS, "")) > 0)
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of counts, from 0 to 1; NULL if either is empty."""
    def half(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    def shares(counts: Column) -> Column:
        return bind(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x),
                    lambda n: F.when(n > 0, F.transform(counts, lambda x: x / n)))

    terms = F.zip_with(shares(p), shares(q), lambda x, y: (half(x, y) + half(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def _class_counts(text: Column) -> Column:
    counts = F.array(*[(F.length(text) - F.length(F.regexp_replace(text, c, ""))).cast("double")
                       for c in CHARACTER_CLASSES])
    return bind(counts, lambda c: F.concat(c, F.array(
        F.length(text) - F.aggregate(c, F.lit(0.0), lambda a, x: a + x))))


def _common_word_counts(w: Column, lang: Column, common: dict[str, tuple[str, ...]]) -> Column:
    """Counts of the language's common words, then of all others; NULL for a language without a list.

    Words count as written, so those that begin a sentence are among the others.
    """
    lists = F.create_map(*[x for k, v in common.items()
                           for x in (F.lit(k), F.array(*[F.lit(c) for c in v]))])
    any_language = sorted({c for v in common.values() for c in v})

    def counts(c: Column) -> Column:
        found = F.filter(w, lambda x: x.isin(any_language) & F.array_contains(c, x))
        return bind(found, lambda f: F.concat(
            F.transform(c, lambda x: F.size(F.filter(f, lambda y: y == x)).cast("double")),
            F.array((F.size(w) - F.size(f)).cast("double"))))

    return bind(F.try_element_at(lists, lang), lambda c: F.when(c.isNotNull(), counts(c)))


def measures(docs: DataFrame, common: dict[str, tuple[str, ...]] = COMMON_WORDS) -> DataFrame:
    """The text measures and both histograms of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"))

    def measured(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_window_words(w).alias("n_repeat_words"),
            _common_word_counts(w, F.col("lang"), common).alias("common_words"))

    t = F.col("text")
    return rows.select(
        "doc_id", "lang", bind(words(t), measured).alias("m"),
        F.length(F.translate(t, SEPARATORS, "")).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(t).alias("n_dup_lines"),
        _class_counts(t).alias("characters"),
    ).select("doc_id", "lang", "m.*", "word_chars", "n_symbols", "n_dup_lines", "characters")


def language_references(measured: DataFrame, common: dict[str, tuple[str, ...]] = COMMON_WORDS
                        ) -> DataFrame:
    """Per language the sum over all its documents of each document's shares."""
    sizes = {"characters": len(CHARACTER_CLASSES) + 1,
             "common_words": max(map(len, common.values())) + 1}
    sums, arrays = [], []
    for name, n in sizes.items():
        whole = F.aggregate(F.col(name), F.lit(0.0), lambda a, x: a + x)
        for i in range(n):
            sums.append(F.sum(F.when(F.col(f"{name}_all") > 0, F.get(name, F.lit(i))
                                     / F.col(f"{name}_all"))).alias(f"{name}_{i}"))
        measured = measured.withColumn(f"{name}_all", whole)
        arrays.append(F.filter(F.array(*[F.col(f"{name}_{i}") for i in range(n)]),
                               lambda x: x.isNotNull()).alias(f"usual_{name}"))
    return measured.groupBy("lang").agg(*sums).select("lang", *arrays)


def quality_rules(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
                  judged_from_words: int = 50, max_character_distance: float = 0.28,
                  max_word_distance: float = 0.4,
                  common: dict[str, tuple[str, ...]] = COMMON_WORDS,
                  references: DataFrame | None = None) -> DataFrame:
    """Measures every document (``doc_id``, ``text``, ``lang``) and says whether it is kept.

    One row per input row, repeated rows included.  A NULL or empty text has no
    words and fails the base rules.  A document without a language is compared
    with the others that have none.  A language without a list of common words
    is judged by characters alone.  Other columns of ``docs`` are ignored.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent``
    percent of them in repeated windows.  The distances are NULL where a
    histogram is missing, and count only from ``judged_from_words`` words on.

    ``references`` may hold :func:`language_references` of another corpus, made with the same
    ``common`` words.  Where most texts of a language are poor, its own mean would be poor too.
    """
    measured = staged(measures(docs, common), "quality-measures")
    usual = staged(language_references(measured, common), "quality-languages") if references is None else references
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    compared = (measured.join(usual, "lang", "left")
                .withColumn("character_distance", jensen_shannon(
                    F.col("characters"), F.col("usual_characters")))
                .withColumn("word_distance", jensen_shannon(
                    F.col("common_words"), F.col("usual_common_words"))))
    unlike = ((F.col("n_words") >= judged_from_words)
              & ((F.coalesce("character_distance", F.lit(0.0)) > max_character_distance)
                 | (F.coalesce("word_distance", F.lit(0.0)) > max_word_distance)))
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~unlike).alias("kept"),
        "character_distance", "word_distance")
