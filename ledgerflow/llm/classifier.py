"""Quality classifier: ordinal regression on graded ratings of documents.

Grades are ordered, so one set of weights over hashed text features gives every document a
single score, and ordered thresholds cut the scores into grades (the cumulative-link or
proportional-odds model): ``P(grade >= k) = sigmoid(score - threshold[k])``.  From these tail
probabilities come the expected grade and the decision.

The model is fitted on a bounded sample of rated documents.  Its size does not depend on the
data; scoring runs over all documents where they lie.  How much evidence a feature needs before
it counts, and the score under which a document is rejected, depend on how many ratings there
are.  Both are chosen by how models fitted without a part of the rated documents judge that part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1 << 20
_MEMORY = 400_000  # words whose weight a task remembers
_STEM = 4
_FOLDS = 5
#: Standard errors that a feature may have to show before it gets a weight.
_EVIDENCE = (9.0, 7.0, 6.0, 5.0, 4.0, 3.0, 2.5)
_SYMBOLS = "#*$%&|<>!"
_PUNCTUATION = str.maketrans(dict.fromkeys("#*$%&|<>!?.,;:'\"()[]{}-/", " "))


def slot(feature: str) -> int:
    """The weight that a feature shares with all features of the same hash."""
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % DIMENSIONS


def _level(share: float) -> int:
    """A share from 0 to 1 as one of 11 levels."""
    return min(10, int(share * 10))


def features(text: str) -> set[str]:
    """Distinct words without case and punctuation, their stems, and levels of how the text looks.

    A stem is a word's first letters, which its inflected and compound forms share.
    """
    words = text.split()
    distinct = set(text.lower().translate(_PUNCTUATION).split())
    distinct |= {w[:_STEM] + "\0" for w in distinct if len(w) > _STEM}
    n = len(words)
    if n:
        marks = sum(map(text.count, _SYMBOLS))
        distinct |= {f"\0distinct {_level(len(set(words)) / n)}", f"\0marks {_level(marks / n)}",
                     f"\0capitals {_level(sum(map(str.isupper, words)) / n)}",
                     f"\0length {n.bit_length()}"}
    return distinct


@dataclass(frozen=True)
class OrdinalModel:
    """Hashed-text weights and the ascending thresholds between the grades.

    A document is rejected if its probability of the best grade is under ``reject_under``.
    """

    weights: np.ndarray
    thresholds: np.ndarray
    reject_under: float = 0.5

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for every grade above the lowest, a column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))


def _balance(grades: np.ndarray, n_grades: int) -> np.ndarray:
    """What each document counts, so that a rare grade is not lost among the others; 1 in all."""
    balance = 1 / np.sqrt(np.bincount(grades, minlength=n_grades)[grades])
    return balance / balance.sum()


def fit_ordinal(documents: list[np.ndarray], grades: np.ndarray, n_grades: int, least_score: float = 3.0,
                steps: int = 200, rate: float = 0.1, shrink: float = 0.1) -> OrdinalModel:
    """Penalised maximum likelihood by Adam over all rated documents in every step.

    ``documents`` holds each one's feature slots, ``grades`` runs from 0 to ``n_grades - 1``.
    A slot gets a weight only if the share of some grade or better among the documents that use
    it lies at least ``least_score`` standard errors from the share in all: the many others
    would fit chance.  The fewer documents use a slot, the more its weight is shrunk.
    """
    weights = np.zeros(DIMENSIONS, np.float32)
    if not documents:
        return OrdinalModel(weights, np.arange(n_grades - 1, dtype=float))
    used = np.concatenate(documents).astype(np.int64)
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    count = np.bincount(used, minlength=DIMENSIONS)
    users = np.sqrt(count)
    telling = np.zeros(len(used), bool)
    for grade in range(1, n_grades):
        above = grades >= grade
        away = np.bincount(used, (above - above.mean())[owner], DIMENSIONS)
        telling |= np.abs(away[used]) >= least_score * users[used] * max(above.std(), 1e-9)
    slots, used = np.unique(used[telling], return_inverse=True)
    owner, n = owner[telling], len(slots)
    pull = shrink / len(grades) * (1 + 10 / count[slots])
    rows = np.arange(len(grades))
    balance = _balance(grades, n_grades)
    # after the weights: the first threshold, then the logs of the gaps to the next ones
    x = np.zeros(n + n_grades - 1)
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        gaps = np.exp(x[n + 1:])
        cuts = np.cumsum(np.concatenate([x[n:n + 1], gaps]))
        tails = OrdinalModel(x, cuts).tails(np.bincount(owner, x[used], len(documents)))
        # P(grade = k) = tail[k] - tail[k + 1]; a tail's slope is tail * (1 - tail)
        full = np.pad(tails, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        slope = full * (1 - full)
        exact = np.maximum(full[rows, grades] - full[rows, grades + 1], 1e-12)
        upper, lower = balance * slope[rows, grades] / exact, balance * slope[rows, grades + 1] / exact
        by_cut = (np.bincount(grades, upper, n_grades + 1)
                  - np.bincount(grades + 1, lower, n_grades + 1))[1:-1]
        by_cut = np.cumsum(by_cut[::-1])[::-1]
        slopes = np.concatenate([np.bincount(used, (lower - upper)[owner], n) + pull * x[:n],
                                 by_cut[:1], by_cut[1:] * gaps])
        mean = 0.9 * mean + 0.1 * slopes
        spread = 0.99 * spread + 0.01 * slopes ** 2
        x -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    weights[slots] = x[:n]
    return OrdinalModel(weights, np.cumsum(np.concatenate([x[n:n + 1], np.exp(x[n + 1:])])))


def _held_out_tails(documents: list[np.ndarray], grades: np.ndarray, folds: np.ndarray, n_grades: int,
                    least_score: float) -> np.ndarray:
    """Tail probabilities of every document by a model fitted on the other folds."""
    tails = np.empty((len(grades), n_grades - 1))
    for fold in np.unique(folds):
        rest, own = np.flatnonzero(folds != fold), np.flatnonzero(folds == fold)
        model = fit_ordinal([documents[i] for i in rest], grades[rest], n_grades, least_score)
        tails[own] = model.tails(np.array([model.weights[documents[i]].sum() for i in own]))
    return tails


def _best_cut(chances: np.ndarray, best: np.ndarray, balance: np.ndarray) -> float:
    """The cut that loses least: worse documents kept and best ones rejected, each by its balance."""
    order = np.argsort(chances, kind="stable")
    ordered = chances[order]
    # the k lowest are rejected; a cut can't part equal chances
    gain = np.concatenate([[0.0], np.cumsum(np.where(best, -balance, balance)[order])])
    gain[1:-1][ordered[1:] == ordered[:-1]] = -np.inf
    k = int(gain[:-1].argmax())  # rejecting every document is no judgement
    return float(ordered[k] + ordered[k - 1]) / 2 if k else 0.0


def fit_held_out(documents: list[np.ndarray], grades: np.ndarray, folds: np.ndarray,
                 n_grades: int) -> OrdinalModel:
    """The model with the evidence and the rejection cut that do best on held-out documents.

    The evidence is that of the highest held-out likelihood.  Less and less is asked for, until
    the features that come in fit chance and make the likelihood clearly worse.  The cut weighs
    the worse documents that it catches against the best ones that it loses.
    """
    if len(np.unique(folds)) < 2:
        return fit_ordinal(documents, grades, n_grades)
    balance, rows = _balance(grades, n_grades), np.arange(len(grades))

    least_loss, least_score, chances = np.inf, _EVIDENCE[0], np.empty(0)
    for evidence in _EVIDENCE:
        tails = _held_out_tails(documents, grades, folds, n_grades, evidence)
        full = np.pad(tails, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        loss = -balance @ np.log(np.maximum(full[rows, grades] - full[rows, grades + 1], 1e-12))
        if loss > 1.1 * least_loss:
            break
        if loss < least_loss:
            least_loss, least_score, chances = loss, evidence, tails[:, -1]
    return replace(fit_ordinal(documents, grades, n_grades, least_score),
                   reject_under=_best_cut(chances, grades == n_grades - 1, balance))


def grade_of_labels() -> Column:
    """Grades from the ratings: 0 poor, 1 well written but toxic, 2 good; NULL if not rated."""
    return (F.when(F.col("quality") == 0, 0)
            .when((F.col("quality") == 1) & (F.col("toxic") == 1), 1)
            .when(F.col("quality") == 1, 2))


def _slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted({slot(f) for f in features(t or "")}) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("grade"), batch.column("fold"),
             pa.array(found, pa.list_(pa.int32()))], names=["doc_id", "grade", "fold", "slots"])


def train(docs: DataFrame, graded: DataFrame, sample: int = 8_000, n_grades: int = 3) -> OrdinalModel:
    """Fits the model on at most ``sample`` rated documents, chosen by a hash of ``doc_id``.

    ``graded`` holds ``doc_id`` and ``grade``.  Rows without either, and ids without a
    document, are left out; a document rated more than once takes part with its lowest grade.
    """
    chosen = (graded.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id")
              .agg(F.min("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # the sample's bound is the broadcast's bound
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(_FOLDS)).cast("int")
    rated = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(chosen), "doc_id").select("doc_id", "grade", fold.alias("fold"), "text")
    rows = rated.mapInArrow(_slots, "doc_id long, grade int, fold int, slots array<int>").toArrow()
    rows = rows.sort_by("doc_id")  # so that a rerun adds the same floats alike
    slots = [np.asarray(x.values, np.int64) for x in rows.column("slots")]
    grades, folds = (np.asarray(rows.column(c), np.int64) for c in ("grade", "fold"))
    return fit_held_out(slots, grades, folds, n_grades)


class _Weights(dict):
    """Weights by feature; computed once for each and forgotten when there are too many."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self._by_slot = weights

    def __missing__(self, feature: str) -> float:
        if len(self) > _MEMORY:
            self.clear()
        weight = self[feature] = float(self._by_slot[slot(feature)])
        return weight


def score(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """All columns of ``docs`` in ``row``, with ``expected_grade``, ``tails`` and ``kept``.

    ``tails[k]`` is the probability of a grade above ``k``.  A document is rejected if that of
    the best grade is under the model's ``reject_under``.  One row per input row.  A NULL text is
    treated as empty and, like any text without words, rejected: there is nothing to learn from it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))
    reject_under = model.reject_under

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        known, cut = _Weights(weights), OrdinalModel(weights, thresholds)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            # summed in sorted order, so that a rerun adds the same floats alike
            scores = np.array([sum(sorted(map(known.__getitem__, features(t)))) for t in texts])
            tails = cut.tails(scores) if texts else np.empty((0, len(thresholds)))
            kept = [bool(t[-1] >= reject_under and x.strip()) for t, x in zip(tails, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(tails.sum(axis=1)),
                 pa.array(tails.tolist(), pa.list_(pa.float64())), pa.array(kept, pa.bool_())],
                names=["row", "expected_grade", "tails", "kept"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, expected_grade double, " \
             "tails array<double>, kept boolean"
    return rows.mapInArrow(judged, schema)
