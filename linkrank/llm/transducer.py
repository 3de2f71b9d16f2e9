"""Minimal acyclic transducers: from the terms of a sorted list to their places in it.

Terms that end alike share their last states, and every arc carries the number
of terms that come before all those behind it. Adding up the numbers along a
term's path gives its lexicographic ordinal, and the way back from an ordinal
spells the term, so the transducer is the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """Arcs sorted by state and byte; ``arcs`` holds ``state * 256 + byte``. The last state is the start."""

    arcs: np.ndarray
    targets: np.ndarray
    before: np.ndarray
    final: np.ndarray

    @classmethod
    def of_sorted(cls, terms: Iterable[bytes]) -> Transducer:
        """Build from distinct terms in byte order, closing states as soon as no later term can reach them."""
        # A state is (is final, byte, target, byte, target, ...); equal states are one.
        states: dict[tuple[int, ...], int] = {}
        path, last = [[0]], b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = tuple(path.pop())
                path[-1].append(states.setdefault(state, len(states)))

        for term in terms:
            shared, most = 0, min(len(last), len(term))
            while shared < most and last[shared] == term[shared]:
                shared += 1
            close(shared)
            for byte in term[shared:]:
                path[-1].append(byte)
                path.append([0])
            path[-1][0], last = 1, term
        close(0)
        states.setdefault(tuple(path[0]), len(states))
        reached: list[int] = []
        arcs, targets, before = [], [], []
        for number, state in enumerate(states):
            total = state[0]
            for byte, target in zip(state[1::2], state[2::2]):
                arcs.append(number << 8 | byte)
                targets.append(target)
                before.append(total)
                total += reached[target]
            reached.append(total)
        return cls(
            np.array(arcs, np.int64),
            np.array(targets, np.int32),
            np.array(before, np.int32),
            np.array([state[0] for state in states], np.bool_),
        )

    def ordinals(self, words: list[bytes]) -> np.ndarray:
        """The place of each word among the terms, -1 where it is none; all words advance together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        found = np.full(len(words), -1, np.int64)
        word, state = np.arange(len(words)), np.full(len(words), len(self.final) - 1, np.int64)
        passed, depth = np.zeros(len(words), np.int64), 0
        while len(word):
            ended = lengths[word] == depth
            terms = ended & self.final[state]
            found[word[terms]] = passed[terms]
            word, state, passed = word[~ended], state[~ended], passed[~ended]
            wanted = state << 8 | text[starts[word] + depth]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), max(0, len(self.arcs) - 1))
            known = self.arcs[arc] == wanted if len(self.arcs) else np.zeros(len(word), np.bool_)
            word, arc = word[known], arc[known]
            state, passed = self.targets[arc].astype(np.int64), passed[known] + self.before[arc]
            depth += 1
        return found

    def term(self, ordinal: int) -> bytes:
        """The term at a place: from each state, the last arc that doesn't pass it."""
        state, out = len(self.final) - 1, bytearray()
        while ordinal or not self.final[state]:
            low, high = np.searchsorted(self.arcs, (state << 8, state + 1 << 8))
            arc = low + np.searchsorted(self.before[low:high], ordinal, "right") - 1
            out.append(int(self.arcs[arc]) & 255)
            ordinal -= int(self.before[arc])
            state = int(self.targets[arc])
        return bytes(out)

    def to_row(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in FIELDS}

    @classmethod
    def from_row(cls, row) -> Transducer:
        """From a row or dictionary holding the bytes that :meth:`to_row` gave."""
        return cls(**{name: np.frombuffer(row[name], dtype) for name, dtype in FIELDS.items()})


FIELDS = {"arcs": np.int64, "targets": np.int32, "before": np.int32, "final": np.bool_}
