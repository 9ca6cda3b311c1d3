"""Near-duplicate documents by b-bit MinHash, confirmed on their full sets of word shingles.

1. Every document gets its set of shingles as 64-bit hashes, the minima of the set under many
   hash functions, and of each minimum the lowest bits, packed.  Documents with equal sets form
   a class with one representative; only representatives go on.
2. Bands of minima put similar representatives into common buckets.  In every bucket one
   member, chosen by a hash, is the hub, and each representative is tried against the hub that
   its packed bits say is most like it.  So a group of any size is joined by as many trials
   as it has members, not by all pairs.
3. What a small bucket still holds apart after that is tried against the rest of the bucket,
   unless the packed bits rule the pair out.  In a crowded bucket, every member is compared with
   one document of the component that has most of them.  Two members that are alike, and not both like that
   document, must differ from it in the same shingles, and only such members are tried.

Every link is confirmed on the whole sets before it counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.staging import staged

BANDS, ROWS, BITS = 32, 5, 4
_MINIMA = BANDS * ROWS
_SAME_BY_CHANCE = 2.0 ** -BITS
#: Capital letters to small ones, and every separator to a space.
_PLAIN = {c: c + 32 for c in range(65, 91)} | dict.fromkeys(range(9, 14), " ")
_MEMORY = 1_000_000  # words whose hash a worker remembers
_STEP = 2048
_CROWD = 32  # members of a bucket, up to which all are tried against those left apart

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2 ** 31, _MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2 ** 32, _MINIMA, np.uint32)
_BAND_FACTORS = _random.integers(0, 2 ** 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_OFFSETS = _random.integers(0, 2 ** 63, BANDS, np.uint64)
_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > _MEMORY:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_hashes = _Hashes()


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct hashes, ascending, of all runs of ``width`` words.

    A text with fewer words is one run; one without words has none.  Case of A-Z is ignored.
    """
    words = [w for w in (text or "").translate(_PLAIN).split(" ") if w]
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = (runs ^ hashed[i:len(words) - width + 1 + i]) * _WORD_FACTOR
        runs ^= runs >> np.uint64(29)
    return np.unique(runs + np.uint64(width))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of a non-empty set under each hash function."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(_MINIMA, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(short), _STEP):
        np.minimum(least, (np.multiply.outer(_FACTORS, short[at:at + _STEP])
                           + _OFFSETS[:, None]).min(axis=1), out=least)
    return least


def _packed(least: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima as longs: one plane of bits after the other."""
    planes = [(least >> np.uint32(i)) & np.uint32(1) for i in range(BITS)]
    padded = np.zeros((BITS, -(-_MINIMA // 64) * 64), np.uint8)
    padded[:, :_MINIMA] = planes
    return np.packbits(padded).view(np.int64)


_SIGNATURE = ("doc_id bigint, n_shingles bigint, set_id string, bands array<bigint>, "
              "bits array<bigint>")


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit digest of the set, band keys and packed bits; NULL for an empty set."""
    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py(), width)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                least = minima(found)
                bands = (least.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                bands = (bands ^ (bands >> np.uint64(31))) * _WORD_FACTOR + _BAND_OFFSETS
                rows.append((len(found), xxhash.xxh128_hexdigest(found.tobytes()),
                             bands.view(np.int64), _packed(least)))
            sizes, digests, bands, bits = [*zip(*rows, strict=True)] or [()] * 4
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(bands, longs), pa.array(bits, longs)],
                names=["doc_id", "n_shingles", "set_id", "bands", "bits"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(signed, _SIGNATURE)


def estimate(x: str, y: str) -> Column:
    """Estimated similarity from packed bits, corrected for bits that agree by chance."""
    longs = -(-_MINIMA // 64)
    differ = [F.lit(0).cast("bigint")] * longs
    for i in range(longs):
        for plane in range(BITS):
            at = plane * longs + i
            differ[i] = differ[i].bitwiseOR(F.get(x, F.lit(at)).bitwiseXOR(F.get(y, F.lit(at))))
    agree = F.lit(_MINIMA) - sum((F.bit_count(d) for d in differ[1:]), F.bit_count(differ[0]))
    return (agree / _MINIMA - _SAME_BY_CHANCE) / (1 - _SAME_BY_CHANCE)


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids with both texts."""
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(first, "a").join(other, "b").select("a", "b", "text_a", "text_b")


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose full sets are at least ``percent`` alike."""
    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=64)(lambda text: shingles(text, width))
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                one, other = shingles(x.as_py(), width), known(y.as_py())
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _with_texts(pairs, docs).mapInArrow(alike, "a bigint, b bigint")


def differences(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """How the set of ``a`` differs from that of ``b``, its group's reference.

    ``size`` is the set's, ``differing`` the number of shingles that only one of the two has, and
    ``excess`` how many of these are too many for a link with the reference: above 0, there is none.
    ``first`` holds those differences of which any partner of ``a`` must share one: shingles that the
    reference lacks come first, since hardly another document has them.

    Let q be the part of both sizes in which linked sets may differ.  Members u and v with D(u) and
    D(v) differences are linked if D(u) + D(v) less twice those they share is at most q times
    their sizes.  As v is no larger than the reference and D(v), u has to share at least
    excess(u) / (1 + q) of its differences, and v more than (1 - q) / 2 of its own.
    """
    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=64)(lambda text: shingles(text, width))
        q = (100 - percent) / (100 + percent)
        for batch in batches:
            rows = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                one, other = shingles(x.as_py(), width), known(y.as_py())
                own = np.concatenate([np.setdiff1d(one, other, True), np.setdiff1d(other, one, True)])
                excess = len(own) - q * (len(one) + len(other))
                shared = len(own) * (1 - q) / 2
                if excess > 1e-6:
                    shared = min(shared, excess / (1 + q))
                rows.append((len(one), len(own), excess, own[:len(own) - int(np.ceil(shared - 1e-6)) + 1].view(np.int64)))
            sizes, differing, excess, first = [*zip(*rows, strict=True)] or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(sizes, pa.int64()), pa.array(differing, pa.int64()),
                 pa.array(excess, pa.float64()), pa.array(first, pa.list_(pa.int64()))],
                names=["a", "b", "size", "differing", "excess", "first"])

    return _with_texts(pairs, docs).mapInArrow(
        compared, "a bigint, b bigint, size bigint, differing bigint, excess double, first array<bigint>")


def _sharing_differences(found: DataFrame, percent: int) -> DataFrame:
    """Pairs of members that may be alike by the differences that they share."""
    q = (100 - percent) / (100 + percent)
    entries = found.select("b", "a", "a_in", "size", "differing", "excess", F.posexplode("first").alias("at", "shingle"))
    partners = entries.select("b", "shingle", *[F.col(c).alias(f"other_{c}") for c in (
        "a", "a_in", "size", "differing", "at")])
    needed = (F.col("differing") + F.col("other_differing") - q * (F.col("size") + F.col("other_size"))) / 2
    # the first difference that two share has all others behind it
    left = F.least(F.col("differing") - F.col("at"), F.col("other_differing") - F.col("other_at"))
    return (entries.where("excess > 1e-6 AND a_in != b").join(partners, ["b", "shingle"])
            .where((F.col("a_in") != F.col("other_a_in")) & (left >= needed - 1e-6))
            .select(F.greatest("a", "other_a").alias("a"), F.least("a", "other_a").alias("b")).distinct())


def _placed(rows: DataFrame, joined: DataFrame, node: str) -> DataFrame:
    """``rows`` with the component of ``node`` in ``<node>_in``; a node without links is its own."""
    found = joined.select(F.col("id").alias(node), F.col("component").alias("_component"))
    return (rows.join(found, node, "left")
            .withColumn(f"{node}_in", F.coalesce("_component", node)).drop("_component"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, margin: float = 0.13
                    ) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` percent.

    Returns ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the least id reachable over
    links, the own one included) and ``kept`` (it is the own one); one row per input row.  NULL
    and blank texts have no shingles and are linked with nothing, as are rows without an id.
    Rows that repeat a ``doc_id`` should repeat its text.  Other columns are ignored.

    A pair is tried if the packed bits estimate at most ``margin`` less than the limit, which is
    four standard errors.  Two documents just at 80 percent share no bucket with a chance of
    3 in a million; more similar ones with less.
    """
    signed = staged(signatures(docs, width), "signatures")
    classes = staged(signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")),
        "classes")
    least = percent / 100 - margin
    entries = staged(classes.select("id", F.explode("bands").alias("band")), "bands")
    # a bucket's hub differs from band to band, so a group is tried around many members
    hubs = staged(entries.groupBy("band").agg(F.min_by("id", F.xxhash64("band", "id")).alias("hub"),
                                              F.count("*").alias("members")).where("members > 1"), "hubs")
    bits = classes.select("id", "bits")
    tried = staged(entries.join(hubs, "band").where("id != hub").select("id", "hub").distinct()
                   .join(bits, "id")
                   .join(bits.select(F.col("id").alias("hub"), F.col("bits").alias("hub_bits")), "hub")
                   .select("id", "hub", estimate("bits", "hub_bits").alias("likeness"))
                   .where(F.col("likeness") >= least), "tried")

    def link(pairs: DataFrame) -> DataFrame:
        return staged(confirmed(staged(pairs, "pairs"), docs, width, percent), "links")

    links = link(tried.groupBy("id").agg(F.max_by("hub", F.struct("likeness", "hub")).alias("b"))
                 .select(F.col("id").alias("a"), "b"))
    # the members nearest to each other form components around several hubs; these are tied
    # together by the best pair of every component and every hub outside it
    joined = components(links)
    outside = _placed(_placed(tried, joined, "id"), joined, "hub").where("id_in != hub_in")
    links = links.unionByName(link(
        outside.groupBy("id_in", "hub").agg(F.max_by("id", F.struct("likeness", "id")).alias("a"))
        .select("a", F.col("hub").alias("b"))))
    joined = components(links)

    # buckets whose members are not all in one component yet
    placed = _placed(entries.join(hubs.select("band", "hub"), "band"), joined, "id")
    inside = placed.groupBy("band", "id_in").agg(F.count("*").alias("n"))
    split = inside.groupBy("band").agg(
        F.min("id_in").alias("low"), F.max("id_in").alias("high"),
        F.max_by("id_in", F.struct("n", "id_in")).alias("main")).where("low != high").select("band", "main")
    rest = staged(placed.join(split, "band").join(hubs.select("band", "members"), "band")
                  .join(classes.select("id", "bits", "bands"), "id").select(
        "band", "members", "id", "id_in", "main", "bits",
        # the bands before this one: a pair counts only in the first that it shares
        F.slice("bands", 1, F.array_position("bands", F.col("band")).cast("int") - 1).alias("before")),
        "open")
    few = rest.where(F.col("members") <= _CROWD).drop("members")
    apart = few.where("id_in != main").drop("main")
    few = few.select("band", *[F.col(c).alias(f"other_{c}") for c in ("id", "id_in", "bits", "before")])
    more = (apart.join(few, "band").where("id_in != other_id_in")
            .where(estimate("bits", "other_bits") >= least)
            .where(~F.arrays_overlap("before", "other_before"))
            .select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct())
    crowd = rest.where(F.col("members") > _CROWD).select(
        F.col("id").alias("a"), F.col("main").alias("b"), F.col("id_in").alias("a_in")).distinct()
    differing = staged(differences(crowd, docs, width, percent).join(crowd, ["a", "b"]), "differences")
    links = links.unionByName(differing.where("excess <= 1e-6 AND a != b").select("a", "b"))
    more = more.unionByName(_sharing_differences(differing, percent)).distinct()
    links = links.unionByName(link(more))
    final = components(links)
    groups = classes.select("set_id", "id").join(final, "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with all columns, less every document that is not the first of its group."""
    gone = staged(near_duplicates(docs, width, percent).where("NOT kept").select("doc_id").distinct(),
                  "near-duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
