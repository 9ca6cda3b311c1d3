"""A sorted vocabulary as a minimal acyclic transducer.

The machine reads the bytes of a term and gives the term's place in the sorted vocabulary.  Terms
share their beginnings and their endings, and one walk both recognises a term and numbers it.
"""

from __future__ import annotations

import io
from collections.abc import Iterable

import numpy as np

_SPACE = 32


class Transducer:
    """States and arcs as arrays, so that all words of a text move on together."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, steps: np.ndarray, final: np.ndarray):
        #: state and byte of each arc in one number, ascending
        self.keys = keys
        self.targets = targets
        #: what an arc adds to the number: the terms that sort before all those behind it
        self.steps = steps
        self.final = final

    @classmethod
    def of_sorted(cls, terms: Iterable[bytes]) -> Transducer:
        """Built in one pass over ascending, distinct terms; equal endings become one state."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []
        # the states along the last term that may still grow: whether a term ends here, and the arcs
        path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
        last = b""

        def close() -> int:
            (ends,), arcs = path.pop()
            state = known.setdefault((ends, *arcs), len(known))
            if state == len(sizes):
                sizes.append(ends + sum(sizes[target] for _, target in arcs))
            return state

        for term in terms:
            if term <= last and (last or path[0][0][0]):
                raise ValueError(f"{term!r} does not sort after {last!r}")
            shared = 0
            while shared < min(len(term), len(last)) and term[shared] == last[shared]:
                shared += 1
            while len(path) > shared + 1:
                state = close()
                path[-1][1].append((last[len(path) - 1], state))
            path += [([False], []) for _ in term[shared:]]
            path[-1][0][0] = True
            last = term
        while len(path) > 1:
            state = close()
            path[-1][1].append((last[len(path) - 1], state))
        close()

        keys, targets, steps = [], [], []
        for state, (ends, *arcs) in enumerate(known):
            before = int(ends)
            for byte, target in arcs:
                keys.append(state << 8 | byte)
                targets.append(target)
                steps.append(before)
                before += sizes[target]
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(steps, np.int32),
                   np.array([state[0] for state in known], bool))

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, keys=self.keys, targets=self.targets, steps=self.steps, final=self.final)
        return out.getvalue()

    @classmethod
    def unpacked(cls, packed: bytes) -> Transducer:
        with np.load(io.BytesIO(packed)) as parts:
            return cls(parts["keys"], parts["targets"], parts["steps"], parts["final"])

    def _follow(self, states: np.ndarray, numbers: np.ndarray, read: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which walks have an arc for their byte, and where these get."""
        if not len(self.keys):
            return np.zeros(len(states), bool), states[:0], numbers[:0]
        wanted = states.astype(np.int64) << 8 | read
        arcs = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[arcs] == wanted
        return found, self.targets[arcs[found]], numbers[found] + self.steps[arcs[found]]

    def enter(self, prefix: bytes) -> tuple[int, int] | None:
        """State and number after ``prefix``; None if no term begins so."""
        states, numbers = np.array([len(self.final) - 1]), np.zeros(1, np.int64)
        for byte in prefix:
            found, states, numbers = self._follow(states, numbers, np.array([byte]))
            if not found[0]:
                return None
        return int(states[0]), int(numbers[0])

    def numbers_in(self, text: bytes, entry: tuple[int, int]) -> np.ndarray:
        """The number of every word of ``text`` that is a term behind ``entry``; spaces part words."""
        data = np.frombuffer(text + b" ", np.uint8)
        letter = data != _SPACE
        at = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
        states, numbers = np.full(len(at), entry[0], np.int32), np.full(len(at), entry[1], np.int64)
        recognised = []
        while len(at):
            read = data[at]
            ended = read == _SPACE
            recognised.append(numbers[ended & self.final[states]])
            at, states, numbers, read = at[~ended], states[~ended], numbers[~ended], read[~ended]
            found, states, numbers = self._follow(states, numbers, read)
            at = at[found] + 1
        return np.concatenate([*recognised, np.empty(0, np.int64)])
