"""Repairs the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  Iterative-deepening A* finds the cheapest way there: a depth-first search
tries the edits in the order of their initials, first within a low bound on the cost, then within
the next one.  The first way that it finds is the cheapest, and the first by spelling among equals.

The search sees one byte per turn.  Texts only pass by afterwards, so a conversation of any length
costs a task a few bytes per turn.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = b"DIKR"
_COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
_ROLES = {"u": "user", "a": "assistant"}

# What has been said so far, and which role then comes next.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = "uuau"
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}

# One byte per turn: its role's initial, or a full stop for any other; marks that it must go, or is cut off.
_OTHER, _MUST_GO, _CUT_OFF = ".", 0x80, 0x100


def _least_costs(turns: array) -> tuple[array, array]:
    """Costs from every turn on if only the change of speakers counted, by who is next."""
    n = len(turns)
    user, assistant = array("q", [0]) * (n + 1), array("q", [0]) * (n + 1)
    assistant[n] = _COST[INSERT]
    for i in range(n - 1, -1, -1):
        turn = turns[i]
        for_user, for_assistant = user[i + 1] + 3, assistant[i + 1] + 3
        if not turn & _MUST_GO:
            fault, role = turn >> 8 & 1, chr(turn & 0x7F)
            for_user = min(for_user, assistant[i + 1] + fault + (0 if role == "u" else 2))
            for_assistant = min(for_assistant, user[i + 1] + fault + (0 if role == "a" else 2))
        user[i] = min(for_user, for_assistant + 2)
        assistant[i] = min(for_assistant, for_user + 2)
    return user, assistant


def cheapest_edits(turns: array) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make the turns a sound conversation."""
    user, assistant = _least_costs(turns)
    n = len(turns)

    def ahead(i: int, said: int) -> int:
        """Never more than the true cost; a system turn may save deleting it at the start."""
        if said == _USER:
            return assistant[i]
        return user[i] if said else max(0, user[i] - _COST[DELETE])

    def step(i: int, said: int, edit: int) -> tuple[int, int, int] | None:
        """Turn, speakers and cost after an edit; None if it can't be made."""
        expected = _NEXT[said]
        if edit == INSERT:
            return i, _AFTER[expected], 2
        if i == n:
            return None
        if edit == DELETE:
            return i + 1, said, 3
        turn = turns[i]
        if turn & _MUST_GO:
            return None
        fault, role = turn >> 8 & 1, chr(turn & 0x7F)
        if edit == REROLE:
            return i + 1, _AFTER[expected], 2 + fault
        if role == expected or (role == "s" and said == _NOTHING):
            return i + 1, _AFTER[role], fault
        return None

    bound = ahead(0, _NOTHING)
    failed = array("q", [-1]) * (4 * n + 4)  # the largest budget that did not get a state to the end
    while True:
        following = None
        way = bytearray()
        # turn, speakers, cost so far, edits tried
        agenda = [[0, _NOTHING, 0, 0]]
        while agenda:
            here = agenda[-1]
            i, said, cost, tried = here
            if tried == 0:
                least = cost + max(ahead(i, said), failed[4 * i + said] + 1)
                if least > bound:  # too dear for now: it may set the next bound
                    following = min(following or least, least)
                    tried = 4
                elif i == n and said in (_NOTHING, _ASSISTANT):
                    return cost, way.decode()
            if tried == 4:
                failed[4 * i + said] = max(failed[4 * i + said], bound - cost)
                agenda.pop()
                if way:
                    way.pop()
                continue
            here[3] += 1
            edit = b"DIKR"[tried]
            after = step(i, said, edit)
            if after:
                way.append(edit)
                agenda.append([after[0], after[1], cost + after[2], 0])
        bound = following


_PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
_LEGAL = ("su", "ua", "au")


class _Faults:
    """Adds up the faults of one conversation and remembers a few bytes per turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = array("H")
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.distinct = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn
        if fault:
            self.counts[fault] += 1
        self.illegal += self.before is not None and self.before + initial not in _LEGAL
        self.before = initial
        self.turns.append(ord(initial if initial in _AFTER else _OTHER)
                          | _MUST_GO * (fault in ("blank", "duplicate")) | _CUT_OFF * (fault == "truncated"))

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, *self.counts.values(), self.illegal, *cheapest_edits(self.turns))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = [*zip(*rows, strict=True)] or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.string() if kind == "string" else pa.int64())
         for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def _planned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*[batch.column(c).to_pylist() for c in (
                "conv_id", "turn", "initial", "fault")], strict=True):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Faults(conv_id)
            current.add(*turn)
        yield _batch(done, f"conv_id bigint, {_PLAN}")
    if current:
        yield _batch([current.row()], f"conv_id bigint, {_PLAN}")


def _in_order(rows: DataFrame, *before: str) -> DataFrame:
    """Every conversation in one task, its turns in order; ties by what they say."""
    return rows.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", *before, "turn", "digest")


def _turns(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"),
                        text.alias("text"), F.unhex(F.sha2(F.concat_ws("\n", role, text), 256)).alias("digest"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and the edits that repair it; one row for each.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns
    count by ``turn``, NULL first, ties by what they say.  NULL roles and texts are empty.

    Each turn has at most one fault: ``blank`` (no text), ``duplicate`` (role and text came
    before) or ``truncated`` (no full stop, question or exclamation mark at its end).  ``illegal``
    counts neighbours whose roles may not follow each other, ``gaps`` the numbers that ``turn``
    leaves out.  ``audit`` spells the edits: D deletes a turn (3), I inserts an empty one (2), K
    keeps one (0) and R gives it another role (2); ``cost`` adds these up, and 1 for each truncated
    turn that stays.
    """
    rows = _turns(turns).select(
        "conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"),
        F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("last"))
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    faults = rows.withColumn("fault", F.when(F.col("last") == "", "blank").when(again, "duplicate")
                             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return _in_order(faults).select("conv_id", "turn", "initial", "fault").mapInArrow(
        _planned, f"conv_id bigint, {_PLAN}")


def _repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn after the edits."""
    said = _NOTHING
    for edit in edits.encode():
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = _ROLES[_NEXT[said]]
        said = _AFTER[role[0]]
        yield role, text


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str]]]]:
    """Each plan with the turns behind it, which must be used up before the next plan is asked for."""
    rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in (
        "conv_id", "plan", "role", "text")], strict=True))
    waiting = next(rows, None)
    while waiting:
        conv_id, plan, *_ = waiting
        waiting = None

        def turns() -> Iterator[tuple[str, str]]:
            nonlocal waiting
            for row in rows:
                if row[1] is not None:
                    waiting = row
                    return
                yield row[2], row[3]

        own = turns()
        yield {"conv_id": conv_id, **plan}, own
        for _ in own:
            raise ValueError(f"the plan of conversation {conv_id} does not cover all its turns")


def _plans_and_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's plan followed by its turns, in one stream."""
    plan = F.struct(*[c for c in plans.columns if c != "conv_id"])
    rows = _turns(turns)
    return _in_order(rows.withColumn("plan", F.lit(None).cast(plans.select(plan.alias("p")).schema["p"].dataType))
                     .unionByName(plans.select("conv_id", plan.alias("plan")), allowMissingColumns=True)
                     .withColumn("is_turn", F.col("plan").isNull()), "is_turn").select("conv_id", "plan", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plans``: ``conv_id``, ``turn`` from 0, ``role`` and ``text``."""
    schema = "conv_id bigint, turn bigint, role string, text string"

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for plan, own in _by_conversation(batches):
            for at, (role, text) in enumerate(_repaired(plan["audit"], own)):
                done.append((plan["conv_id"], at, role, text))
                if len(done) == 1000:
                    yield _batch(done, schema)
                    done = []
        yield _batch(done, schema)

    return _plans_and_turns(turns, plans).mapInArrow(repaired, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`repair_plans` with ``repaired_sha256``, the digest of the repaired turns.

    The digest covers ``role:text`` of every turn, joined by newlines.
    """
    schema = f"conv_id bigint, {_PLAN}, repaired_sha256 string"

    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for plan, own in _by_conversation(batches):
            digest, joint = hashlib.sha256(), ""
            for role, text in _repaired(plan["audit"], own):
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            done.append((*plan.values(), digest.hexdigest()))
            if len(done) == 1000:
                yield _batch(done, schema)
                done = []
        yield _batch(done, schema)

    return _plans_and_turns(turns, repair_plans(turns)).mapInArrow(digested, schema)
