"""Conversation repair against a search through all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from array import array

from ledgerflow.llm.repair import cheapest_edits, repair_plans, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, plan string, cost string"


def _cheapest(turns):
    """Least cost, then least spelling, from all states in order; ``turns`` holds role, fault."""
    agenda, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, said = heapq.heappop(agenda)
        if i == len(turns) and said in ("", "a"):
            return cost, audit
        if (i, said) in done:
            continue
        done.add((i, said))
        expected = "a" if said == "u" else "u"
        heapq.heappush(agenda, (cost + 2, audit + "I", i, expected))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(agenda, (cost + 3, audit + "D", i + 1, said))
            if fault in (None, "truncated"):
                cost += fault == "truncated"
                heapq.heappush(agenda, (cost + 2, audit + "R", i + 1, expected))
                if role[:1] == expected or (role[:1], said) == ("s", ""):
                    heapq.heappush(agenda, (cost, audit + "K", i + 1, role[0]))


def test_search_finds_the_least_spelling_of_the_least_cost():
    rng = random.Random(4)
    marks = {None: 0, "truncated": 0x100, "blank": 0x80}
    for _ in range(1500):
        turns = [(rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice([None, None, *marks]))
                 for _ in range(rng.randrange(11))]
        packed = array("H", [ord(r[0] if r[:1] in ("s", "u", "a") else ".") | marks[f] for r, f in turns])
        assert cheapest_edits(packed) == _cheapest(turns), turns


def test_long_conversation():
    cost, audit = cheapest_edits(array("H", map(ord, "us" * 50_000)))
    assert (cost, len(audit)) == (2 * 49_999 + 2, 100_000)


def _report(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0,
                   hashlib.sha256(f"{t[1]}\n{t[2]}".encode()).digest()))
    faults, seen = [], set()
    for _, role, text in turns:
        end = re.findall("[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else None if end[0] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len({*numbers}) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit = _cheapest([(role, fault) for (_, role, _), fault in zip(turns, faults, strict=True)])
    left, rest = [], iter(turns)
    for edit in audit:
        expected = "assistant" if left and left[-1][0][0] == "u" else "user"
        _, role, text = (0, expected, "") if edit == "I" else next(rest)
        left += [] if edit == "D" else [(expected if edit == "R" else role, text)]
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), left


def test_equals_a_plain_repair(spark):
    rng = random.Random(8)
    made = {c: [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", None, "tool"]),
                 rng.choice(["Hi.", "Why?", "cut off", " \n", "", None, "Well then! ", "日本", "x" * 50_000]))
                for _ in range(rng.randrange(1, 14))] for c in [None, *range(80)]}
    turns = spark.createDataFrame([(c, *t, "p", "q") for c, own in made.items() for t in own], SCHEMA)
    expected = {c: _report(own) for c, own in made.items()}
    assert {r[0]: tuple(r)[1:] for r in repair_report(turns).collect()} == {
        c: (*row, hashlib.sha256("\n".join(map(":".join, left)).encode()).hexdigest()) for c, (row, left) in expected.items()}
    out = {c: [] for c in made}
    for c, _, role, text in sorted(repaired_turns(turns, repair_plans(turns)).collect(), key=lambda r: r[1]):
        out[c].append((role, text))
    assert out == {c: left for c, (_, left) in expected.items()}


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
