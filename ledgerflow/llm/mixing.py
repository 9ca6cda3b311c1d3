"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish time is
the number of its source's words up to its end, divided by the source's target.  One
order by finish time over all sources, cut off where the word budget is used up,
gives every source its target.  A source that is smaller than its target starts
again from the front, up to ``max_repeats`` times in all.

No queue is ever sorted in one place.  Documents are shuffled by a 64-bit hash whose
high bits name one of ``_CELLS`` cells; a running total is the total of the cells
before plus the running total within the cell, so a source that holds most documents
is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged
from ledgerflow.llm.text import word_count

_CELLS = 4096
_BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Target words of every source (``source``, ``source_size``): its share of all words.

    Weights go to the sources in code point order, NULL last, and repeat.  A target
    stops at ``max_repeats`` times the source's size, and the others share the excess
    by weight.  The sources below that limit all get the same words per unit of weight:
    in order of limit per weight, it is what is left after the full ones.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]),
                   (F.row_number().over(by_name) - 1) % len(weights))
    everything = Window.partitionBy()
    fullest = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(max_repeats))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("limit_per_weight", limit / F.col("weight"))
              .withColumn("left_words", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum(limit).over(fullest.rowsBetween(*_BEFORE)), F.lit(0.0)))
              .withColumn("left_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(fullest.rowsBetween(*_BEFORE)), F.lit(0.0))))
    # it is greatest at the first source that its limit doesn't hold back
    level = F.max(F.when(F.col("left_words") / F.col("left_weight") <= F.col("limit_per_weight"),
                         F.col("left_words") / F.col("left_weight"))).over(everything)
    return ranked.select("source", "source_size", F.least(
        limit, F.coalesce(level * F.col("weight"), limit)).alias("target"))


def _queues(sized: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Distinct shuffle positions with their source's size and target, and the words up to each."""
    cell = F.shiftrightunsigned("spot", 52)
    spots = sized.groupBy("source", "spot").agg(F.sum("size").alias("size")).withColumn("cell", cell)
    cells = staged(sized.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("cell_size")),
                   "mixing-cells")
    targets = staged(source_targets(cells.groupBy("source").agg(
        F.sum("cell_size").alias("source_size")), weights, max_repeats), "mixing-targets")
    before = F.sum("cell_size").over(
        Window.partitionBy("source").orderBy("cell").rowsBetween(*_BEFORE))
    placed = (cells.withColumn("before", F.coalesce(before, F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"),
                    F.col("source").eqNullSafe(F.col("of"))).drop("of", "cell_size")
              .withColumnsRenamed({"source": "in_source", "cell": "in_cell"}))
    within = F.sum("size").over(Window.partitionBy("source", "cell").orderBy("spot"))
    return (spots.withColumn("within", within)
            .join(placed, F.col("source").eqNullSafe(F.col("in_source"))
                  & (F.col("cell") == F.col("in_cell")))
            .select("source", "spot", "size", "source_size", "target",
                    (F.col("before") + F.col("within")).alias("up_to")))


def _last_finish(copies: DataFrame, budget: int) -> float:
    """The latest finish time within the budget, found by cells of finish time.

    Cells are even up to time 2 and then grow with the time, so very late ones don't add many.
    """
    late = F.floor((F.log2(F.greatest("finish", F.lit(2.0))) + 1) * _CELLS)
    cell = F.when(F.col("finish") < 2, F.floor(F.col("finish") * _CELLS)).otherwise(late).cast("long")
    copies = copies.withColumn("cell", cell)
    sums = copies.groupBy("cell").agg(F.sum("size").alias("cell_size"), F.max("finish").alias("last"))
    running = staged(sums.withColumn("up_to", F.sum("cell_size").over(Window.orderBy("cell"))),
                     "mixing-finish")
    whole = running.where(F.col("up_to") <= budget).agg(
        F.max("last").alias("last"), F.max("cell").alias("cell"), F.max("up_to").alias("up_to")).first()
    after = running.where(F.col("up_to") > budget).agg(F.min("cell")).first()[0]
    if after is None:
        return whole["last"] if whole["last"] is not None else 0.0
    inside = copies.where(F.col("cell") == after).withColumn(
        "up_to", F.sum("size").over(Window.partitionBy("cell").orderBy("finish")))
    last = inside.where(F.col("up_to") + (whole["up_to"] or 0) <= budget).agg(F.max("finish")).first()[0]
    return max(x for x in (last, whole["last"], 0.0) if x is not None)


def mixture(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
            seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Sized documents (``doc_id``, ``source``, ``size``, ``spot``) and the cut of every source.

    The cuts hold, per ``source`` (may be NULL), ``source_size``, ``target`` and
    ``cuts``: for each repeat the last shuffle position taken, NULL for none.  A
    document is taken once for every cut that its position does not exceed.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               shuffle_position(seed).alias("spot")), "mixing-sizes")
    queues = staged(_queues(sized, weights, max_repeats), "mixing-queues")
    rounds = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    finish = (F.col("up_to") + F.col("round") * F.col("source_size")) / F.col("target")
    copies = queues.where(F.col("target") > 0).withColumn("round", rounds).withColumn("finish", finish)
    budget = queues.agg(F.sum("size")).first()[0] or 0
    last = _last_finish(copies, budget)
    cuts = F.array(*[F.max(F.when((F.col("up_to") + r * F.col("source_size")) / F.col("target") <= last,
                                  F.struct(F.col("up_to"), F.col("spot"))))["spot"]
                     for r in range(max_repeats)])
    return sized, staged(queues.groupBy("source").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.when(F.max("target") > 0, cuts).alias("cuts")), "mixing-cuts")


def shuffle_position(seed: int) -> Column:
    """A document's place in its source's queue, from 0 to 2**63 - 1; the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def _with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` with their source's cut and how often each is taken."""
    cut = cuts.withColumnRenamed("source", "cut_source")
    taken = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<bigint>")),
                            lambda c: F.col("spot") <= c))
    return (rows.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .withColumn("repeats", taken).drop("cut_source", "cuts"))


def mixture_report(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
                   seed: int = 17) -> DataFrame:
    """Words that the mix takes from every document; one row per input row.

    A NULL text has no words.  Documents without a source are a source of their own.
    Rows that repeat a ``doc_id`` share one place in the queue.  Other columns of
    ``docs`` are ignored.
    """
    sized, cuts = mixture(docs, weights, max_repeats, seed)
    return _with_cuts(sized, cuts).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("repeats")).alias("taken"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
        seed: int = 17, copy: str | None = None) -> DataFrame:
    """The mixed documents with all their columns, a row for each time that one is taken.

    ``copy`` names a further column, which numbers the rows of one document from 1.
    """
    _, cuts = mixture(docs, weights, max_repeats, seed)
    rows = docs.select("source", shuffle_position(seed).alias("spot"), F.struct("*").alias("row"))
    return (_with_cuts(rows, cuts).where(F.col("repeats") > 0)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy"))
            .select("row.*", *([F.col("copy").alias(copy)] if copy else [])))
