"""SentencePiece byte-pair encoding with seeded merge-dropout, and its decoding.

A word's merges wait in an agenda, best piece first.  With dropout, every merge whose turn comes
may be skipped.  A hash of the seed, the document, its copy, the word's position and the turn
decides, so each occurrence of a word has draws of its own that are the same in every run.  All
segmentations decode to the same text.

A task remembers how words are encoded without a skipped merge, and encodes by themselves only the
occurrences that skip one.  Ids stay in flat arrays, a group of texts at a time.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

SPACE = "▁"
# no piece has a space behind a letter, so merges never cross from one chunk to the next
# in the text itself, the sign for a space is no symbol but bytes; nor does a piece join two lines
_CHUNK = re.compile(f"{SPACE}|\n| *[^ {SPACE}\n]+| +")
_MEMORY = 32_000_000  # bytes of encoded words that a task remembers
_GROUP = 1_000_000  # characters that are encoded together
_SLOTS = 2 ** 20
_ROWS, _LONGEST = 8192, 32  # words merged side by side, and the longest of them


def _drawn[T: (int, np.ndarray)](start: T, turn: int) -> T:
    """An occurrence's draw for a merge, evenly spread over 32 bits; also of many at once."""
    x = (start + turn * 0x85EBCA77) & 0xFFFFFFFF
    x = ((x ^ x >> 15) * 0x2C1B3C6D) & 0xFFFFFFFF
    x = ((x ^ x >> 12) * 0x297A2D39) & 0xFFFFFFFF
    return x ^ x >> 15


def _any_skipped(starts: np.ndarray, merges: np.ndarray, limit: int) -> np.ndarray:
    """Whether each occurrence skips one of its first ``merges`` turns, which are all if it doesn't."""
    skips, rows = np.zeros(len(starts), bool), np.flatnonzero(merges)
    turn = 0
    while len(rows):
        drawn = _drawn(starts[rows], turn) < limit
        skips[rows[drawn]] = True
        turn += 1
        rows = rows[~drawn]
        rows = rows[merges[rows] > turn]
    return skips


def _cut(source: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``source`` of these starts and sizes, one after the other."""
    before = np.cumsum(sizes) - sizes
    return source[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class PieceModel:
    """Pieces, merge ranks and bytes of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.score = {p: (model.get_score(i), i) for i, p in enumerate(self.pieces)
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if len(set(self.byte_ids)) != 256 or model.is_unknown(self.byte_ids[0]):
            raise ValueError("the model has no byte pieces, so it can't encode every text")
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError("a piece joins two words")
        if any("\n" in p for p in self.score if len(p) > 1):
            raise ValueError("a piece joins two lines")
        self._bytes = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            self._bytes[i] = bytes([byte])
        self._byte_text = np.frombuffer(b"".join(self._bytes), np.uint8)
        self._byte_ends = np.cumsum([*map(len, self._bytes)])
        self._byte_starts = self._byte_ends - [*map(len, self._bytes)]
        # the same merges as arrays: two pieces side by side and the one that they make
        self._none = len(self.pieces)  # stands where no symbol is
        self._price = np.array([-self.score.get(p, (0.0,))[0] for p in self.pieces] + [np.inf], np.float32)
        made = {self._pair(self.score[p[:i]][1], self.score[p[i:]][1]): at
                for p, (_, at) in self.score.items() for i in range(1, len(p))
                if p[:i] in self.score and p[i:] in self.score}
        self._pairs, self._made = self._table(made)
        self._letters = np.full(0x110000, self._none, np.int32)
        for p, (_, at) in self.score.items():
            if len(p) == 1:
                self._letters[ord(p)] = at

    def _table(self, made: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs and what they make, each at its slot or the next free one behind it."""
        pairs = np.full(_SLOTS + len(made), -1, np.int64)
        results = np.full(len(pairs), self._none, np.int32)
        for pair, at in made.items():
            slot = self._slot(pair)
            while pairs[slot] >= 0:
                slot += 1
            pairs[slot], results[slot] = pair, at
        return pairs, results

    @staticmethod
    def _slot[T: (int, np.ndarray)](pair: T) -> T:
        return (pair * 0x9E3779B1 >> 12) % _SLOTS

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces that the pairs make, if any."""
        pairs = self._pair(left.astype(np.int64), right)
        slots = self._slot(pairs)
        there = self._pairs[slots]
        results = np.where(there == pairs, self._made[slots], self._none)
        open_ = np.nonzero((there != pairs) & (there >= 0))
        while len(open_[0]):
            slots[open_] += 1
            there = self._pairs[slots[open_]]
            hit = there == pairs[open_]
            results[tuple(i[hit] for i in open_)] = self._made[slots[open_][hit]]
            open_ = tuple(i[~hit & (there >= 0)] for i in open_)
        return results

    def _pair[T: (int, np.ndarray)](self, left: T, right: T) -> T:
        return left * (self._none + 1) + right

    def encode_chunks(self, chunks: Sequence[str], limit: int = 0, starts: np.ndarray | None = None
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids that :meth:`encode_chunk` gives for each chunk, as one array; their numbers; merges.

        Short words go through their agendas side by side, as rows of one array.
        """
        n = len(chunks)
        starts = np.zeros(n, np.uint64) if starts is None else starts
        lengths = np.fromiter(map(len, chunks), np.int64, n)
        sizes, places, merges = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        found, held = [], 0
        apart = lengths > _LONGEST
        if SPACE in chunks:
            apart |= np.array([c == SPACE for c in chunks])
        alone, short = [*np.flatnonzero(apart)], np.flatnonzero(~apart)
        short = short[np.argsort(lengths[short], kind="stable")]
        for at in range(0, len(short), _ROWS):
            numbers = short[at:at + _ROWS]
            symbols = self._symbols([chunks[i] for i in numbers.tolist()], lengths[numbers])
            known = (symbols != self._none).sum(axis=1) == lengths[numbers]
            alone += [*numbers[~known]]  # letters without a piece become bytes
            numbers = numbers[known]
            symbols = self._merged(symbols[known], limit, starts[numbers])
            left = symbols != self._none
            sizes[numbers] = own = left.sum(axis=1)
            merges[numbers] = lengths[numbers] - own
            places[numbers] = held + np.cumsum(own) - own
            found.append(symbols[left].astype(np.int32))
            held += len(found[-1])
        for i in alone:
            ids, merges[i] = self.encode_chunk(chunks[i], limit, int(starts[i]))
            sizes[i], places[i] = len(ids), held
            found.append(np.array(ids, np.int32))
            held += len(ids)
        return _cut(np.concatenate([*found, np.empty(0, np.int32)]), places, sizes), sizes, merges

    def _symbols(self, rows: list[str], lengths: np.ndarray) -> np.ndarray:
        """One row of letter ids for each chunk; at least the last column is empty."""
        codes = np.frombuffer("".join(rows).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = np.full((len(rows), lengths.max() + 1), self._none, np.int32)
        symbols[np.arange(symbols.shape[1]) < lengths[:, None]] = self._letters[codes]
        return symbols

    def _merged(self, symbols: np.ndarray, limit: int, starts: np.ndarray) -> np.ndarray:
        """Merges each row's best pair, leftmost first, until no row has a pair left."""
        n, width = symbols.shape
        after = np.tile(np.arange(1, width + 1) % width, (n, 1))
        before = np.tile(np.arange(-1, width - 1), (n, 1))

        merges = np.full_like(symbols, self._none)
        merges[:, :-1] = self._joined(symbols[:, :-1], symbols[:, 1:])
        prices = self._price[merges]
        waiting, turn = np.arange(n), 0
        while len(waiting):
            left = prices[waiting].argmin(axis=1)
            open_ = merges[waiting, left] != self._none
            rows = waiting = waiting[open_]
            left = left[open_]
            if limit:
                skipped = _drawn(starts[rows], turn) < limit
                merges[rows[skipped], left[skipped]] = self._none
                prices[rows[skipped], left[skipped]] = np.inf
                rows, left = rows[~skipped], left[~skipped]
                turn += 1
            right = after[rows, left]
            symbols[rows, left] = merges[rows, left]
            symbols[rows, right] = merges[rows, right] = self._none
            prices[rows, right] = np.inf
            following, previous = after[rows, right], before[rows, left]
            after[rows, left], before[rows, following] = following, left
            # the empty last column stands before the first symbol and behind the last
            for one, other in ((left, following), (previous, left)):
                new = self._joined(symbols[rows, one], symbols[rows, other])
                merges[rows, one], prices[rows, one] = new, self._price[new]
        return symbols

    def encode_chunk(self, chunk: str, limit: int = 0, start: int = 0) -> tuple[list[int], int]:
        """Ids of one word with the spaces before it, and how many merges made them.

        A merge is skipped if its draw is under ``limit``.
        """
        if chunk == SPACE:
            return [self.byte_ids[b] for b in SPACE.encode()], 0
        symbols = [*chunk.replace(" ", SPACE)]
        n, known, turn = len(symbols), self.score.get, 0
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        agenda: list[tuple[float, int, int, str]] = []
        push, pop = heapq.heappush, heapq.heappop

        def propose(left: int, right: int) -> None:
            merged = symbols[left] + symbols[right]
            found = known(merged)
            if found:
                push(agenda, (-found[0], left, right, merged))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, merged = pop(agenda)
            # a merge is void once one of its sides has changed
            if after[left] != right or not symbols[left] or symbols[left] + symbols[right] != merged:
                continue
            turn += 1
            if limit and _drawn(start, turn - 1) < limit:
                continue
            symbols[left], symbols[right] = merged, ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                propose(left, following)
            if before[left] >= 0:
                propose(before[left], left)
        ids: list[int] = []
        for symbol in filter(None, symbols):
            found = known(symbol)
            if found:
                ids.append(found[1])
            else:
                ids += [self.byte_ids[b] for b in symbol.encode("utf-8", "surrogatepass")]
        return ids, n - sum(map(bool, symbols))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids: spaces for their sign, and bytes joined to characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "surrogatepass")

    def decoded(self, ids: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
        """The UTF-8 text of every stretch of ``ids``."""
        lengths = self._byte_ends - self._byte_starts
        text = _cut(self._byte_text, self._byte_starts[ids], lengths[ids]).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(sizes)])]
        for start, end in pairwise(ends.tolist()):
            yield text[start:end]


class _Words(dict):
    """Numbers the words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []


class Encoder:
    """Encodes whole texts; the same text, document and copy give the same ids in every run."""

    def __init__(self, model: PieceModel, dropout: float, seed: int):
        self._model, self._limit, self._seed = model, int(dropout * 2 ** 32), seed
        self._forget()

    def _forget(self) -> None:
        self._words = _Words()
        self._ids = np.empty(0, np.int32)
        self._starts = self._sizes = self._merges = np.empty(0, np.int64)

    def encode(self, text: str, doc_id: int = 0, copy: int = 1) -> list[int]:
        """Ids of ``text``.  A space is set before it, as the model expects; decoding gives it back."""
        return next(self.encode_all([(text, doc_id, copy)]))[0].tolist()

    def encode_all(self, texts: Iterable[tuple[str, int | None, int | None]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts, given with their document and copy, and the number of ids of each.

        They come a group of texts at a time.
        """
        group, size = [], 0
        for text, doc_id, copy in texts:
            group.append((_CHUNK.findall(" " + text) if text else [],
                          xxhash.xxh32_intdigest(f"{self._seed} {doc_id} {copy}")))
            size += len(text)
            if size > _GROUP:
                yield self._encode_group(group)
                group, size = [], 0
        if group:
            yield self._encode_group(group)

    def _learn(self) -> None:
        """Encodes the words that were not met before, without dropout."""
        ids, sizes, merges = self._model.encode_chunks(self._words.new)
        self._words.new = []
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
        self._ids = np.concatenate([self._ids, ids])
        self._sizes, self._merges = np.concatenate([self._sizes, sizes]), np.concatenate([self._merges, merges])

    def _encode_group(self, group: list[tuple[list[str], int]]) -> tuple[np.ndarray, np.ndarray]:
        if 200 * len(self._words) + self._ids.nbytes > _MEMORY:
            self._forget()
        counts = np.array([len(own) for own, _ in group])
        words = np.fromiter(map(self._words.__getitem__, chain.from_iterable(own for own, _ in group)),
                            np.int64, counts.sum())
        self._learn()
        ids, starts, sizes = self._ids, self._starts[words], self._sizes[words]
        if self._limit:
            keys = np.concatenate([key + np.arange(len(own), dtype=np.uint64) * 0x9E3779B1 for own, key in group])
            rows = np.flatnonzero(_any_skipped(keys, self._merges[words], self._limit))
            chunks = [*chain.from_iterable(own for own, _ in group)]
            varied, sizes[rows], _ = self._model.encode_chunks([chunks[i] for i in rows.tolist()], self._limit, keys[rows])
            starts[rows] = len(ids) + np.cumsum(sizes[rows]) - sizes[rows]
            ids = np.concatenate([ids, varied])
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        return _cut(ids, starts, sizes), np.diff(ends, prepend=0)


@lru_cache(maxsize=2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


@lru_cache(maxsize=1)
def _encoder(path: str, dropout: float, seed: int) -> Encoder:
    """One encoder for all tasks that a Python worker runs, with the words it remembers."""
    return Encoder(_model(path), dropout, seed)


def _local(path: str) -> str:
    """The model's file on this machine: where it is installed, or as Spark sent it."""
    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


def encode_pieces(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 1,
                  digest: bool = False) -> DataFrame:
    """Encodes every text: ``doc_id``, ``ids`` and ``n_pieces``; one row per input row.

    ``model_path`` is a SentencePiece BPE model with byte pieces, which Spark sends to all
    executors.  A NULL or empty text has no ids.  Rows that repeat a document get segmentations of
    their own if a whole-number column ``copy`` numbers them.  Other columns of ``docs`` are ignored.
    ``digest`` adds ``text_sha256``, the digest of the text that the ids decode to.
    """
    docs.sparkSession.sparkContext.addFile(model_path)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, model = _encoder(_local(model_path), dropout, seed), _model(_local(model_path))
        for batch in batches:
            doc_ids, done = batch.column("doc_id"), 0
            texts = ((text.as_py() or "", doc_id.as_py(), copy.as_py()) for text, doc_id, copy in zip(
                batch.column("text"), doc_ids, batch.column("copy"), strict=True))
            for ids, sizes in encoder.encode_all(texts):
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                columns = {"doc_id": doc_ids.slice(done, len(sizes)), "ids": pa.ListArray.from_arrays(ends, ids),
                           "n_pieces": pa.array(sizes)}
                if digest:
                    columns["text_sha256"] = pa.array(
                        [hashlib.sha256(text[1:]).hexdigest() for text in model.decoded(ids, sizes)], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
                done += len(sizes)

    numbered = "copy" in docs.columns and isinstance(docs.schema["copy"].dataType, IntegralType)
    rows = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text",
                           f"CAST({'copy' if numbered else '1'} AS BIGINT) AS copy")
    return rows.mapInArrow(encoded, "doc_id bigint, ids array<int>, n_pieces bigint"
                           + ", text_sha256 string" * digest)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts of ``encoded``: ``doc_id`` and ``text``; no ids give an empty text."""
    encoded.sparkSession.sparkContext.addFile(model_path)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(_local(model_path))
        for batch in batches:
            texts = [model.decode(ids or ())[1:] for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, text string")
