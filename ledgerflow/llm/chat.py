"""Chat turns rendered to training text that parses back to exactly the same turns.

A turn is its role's opening mark, the text, and the closing mark.  A text may hold such
marks itself.  So every rendered turn is parsed again and compared with its source; where
they differ, the marks in the text get an escape sign, which the parser takes off again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Opening and closing mark of the usual roles; any other role is named in its opening mark.
MARKS = {"system": ("<<SYS>> ", " <</SYS>>\n"), "user": ("<s>[INST] ", " [/INST]\n"),
         "assistant": ("[OUT] ", " </s>\n")}
_OTHER = ("[ROLE {}] ", " [/ROLE]\n")
_CONTROL = r"<</?SYS>>|</?s>|\[/?INST\]|\[/?OUT\]|\[/?ROLE\b"
_TO_ESCAPE = re.compile(rf"(\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"\\(\\*)({_CONTROL})")
_OPEN = re.compile(r"<<SYS>> |<s>\[INST\] |\[OUT\] |\[ROLE ([^\]\s]*)\] ")


class TurnSyntaxError(ValueError):
    """The text is not a sequence of rendered turns."""


def parse_turn(text: str, at: int = 0) -> tuple[str, str, int, int, int]:
    """Role, text, start and end of the escaped text, and end of the turn at ``at``."""
    opening = _OPEN.match(text, at)
    if not opening:
        raise TurnSyntaxError(f"no turn begins at {at}")
    role = next((r for r, marks in MARKS.items() if marks[0] == opening[0]), None)
    closing = MARKS[role][1] if role else _OTHER[1]
    role = role or unquote(opening[1])
    start = opening.end()
    end = text.find(closing, start)
    if end < 0:
        raise TurnSyntaxError(f"the turn at {at} does not end")
    body = text[start:end]
    inner = _TO_ESCAPE.search(body)
    while inner and inner[1]:
        inner = _TO_ESCAPE.search(body, inner.end())
    if inner:
        raise TurnSyntaxError(f"an unescaped mark stands in the turn at {at}")
    return role, _ESCAPED.sub(r"\1\2", body), start, end, end + len(closing)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn and the span of its text, escaped only if it doesn't parse back as it is."""
    opening, closing = MARKS.get(role) or (_OTHER[0].format(quote(role, safe="")), _OTHER[1])
    for body in (text, _TO_ESCAPE.sub(r"\\\1\2", text)):
        rendered = opening + body + closing
        try:
            back = parse_turn(rendered)
        except TurnSyntaxError:
            continue
        if back[:2] == (role, text) and back[4] == len(rendered):
            return rendered, back[2], back[3]
    raise TurnSyntaxError(f"a turn of role {role!r} does not survive the round trip")


def _render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [render_turn(role or "", text or "") for role, text in
                 zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]
        loss = [role == "assistant" for role in batch.column("role").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), batch.column("role"),
             pa.array([t[0] for t in turns], pa.string()),
             pa.array([t[1] if x else None for t, x in zip(turns, loss, strict=True)], pa.int64()),
             pa.array([t[2] if x else None for t, x in zip(turns, loss, strict=True)], pa.int64())],
            names=["conv_id", "turn", "role", "formatted", "loss_start", "loss_end"])


def format_turns(turns: DataFrame) -> DataFrame:
    """Renders every turn (``conv_id``, ``turn``, ``role``, ``text``); one row per input row.

    A conversation's text is its ``formatted`` parts by turn; it stays in parts, so a
    conversation of any length needs no more memory than its longest turn.  ``loss_start``
    and ``loss_end`` span the assistant's text within its part, to be unescaped after
    cutting.  NULL texts and roles are treated as empty.  Other columns are ignored.
    """
    rows = turns.selectExpr("CAST(conv_id AS BIGINT) AS conv_id", "CAST(turn AS BIGINT) AS turn",
                            "CAST(role AS STRING) AS role", "text")
    return rows.mapInArrow(_render, "conv_id bigint, turn bigint, role string, formatted string, "
                                    "loss_start bigint, loss_end bigint")


_DIGEST = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
           "loss_sha256 string, formatted_chars bigint")


class _Digest:
    """Running digests of the turns read back from one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        at = 0
        while at < len(formatted):
            role, text, _, _, at = parse_turn(formatted, at)
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        if loss_start is not None:
            masked = _ESCAPED.sub(r"\1\2", formatted[loss_start:loss_end])
            self.loss_chars += len(masked)
            self.loss.update(masked.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _DIGEST.split(", ")]
    types = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
    columns = [*zip(*rows, strict=True)] or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conv_id, *part in zip(*[batch.column(c).to_pylist() for c in (
                "conv_id", "formatted", "loss_start", "loss_end")], strict=True):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Digest(conv_id)
            current.add(*part)
        yield _digest_rows(done)
    if current:
        yield _digest_rows([current.row()])


def read_back(formatted: DataFrame) -> DataFrame:
    """Parses the formatted conversations again: one row of counts and digests for each.

    Parts are read in the order of ``turn``, NULL last, ties by role and text, and streamed
    through, so a conversation is never held whole.
    """
    parts = (formatted.repartition(F.col("conv_id"))
             .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(),
                                   F.col("role").asc_nulls_last(), "formatted"))
    return parts.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(_read_back, _DIGEST)
