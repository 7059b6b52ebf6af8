"""A sorted list of words as a minimal acyclic transducer that gives each word its place in the list."""

from __future__ import annotations

import numpy as np


class Transducer:
    """States with transitions by byte.

    ``keys`` holds state * 256 + byte of every transition in ascending order,
    ``targets`` the state it leads to and ``skipped`` how many words of the list
    come before those that take it.  ``ends`` tells the states in which a word
    ends.  The last state is the root.
    """

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skipped: np.ndarray, ends: np.ndarray):
        self.keys, self.targets, self.skipped, self.ends = keys, targets, skipped, ends

    @classmethod
    def of(cls, words: list[bytes]) -> Transducer:
        """Build from different words in ascending order.

        A state is finished once the next word leaves its branch.  Finished
        states with equal ends and transitions become one.
        """
        known: dict[tuple, int] = {}
        sizes: list[int] = []
        branch: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]

        def finish(depth: int, last: bytes) -> None:
            while len(branch) > depth:
                end, ways = branch.pop()
                state = known.setdefault((end[0], *ways), len(known))
                if state == len(sizes):
                    sizes.append(end[0] + sum(sizes[to] for _, to in ways))
                if branch:
                    branch[-1][1].append((last[len(branch) - 1], state))

        before = b""
        for word in words:
            shared = next((k for k, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            finish(shared + 1, before)
            branch.extend(([False], []) for _ in word[shared:])
            branch[-1][0][0] = True
            before = word
        finish(0, before)
        keys, targets, skipped = [], [], []
        for state, (end, *ways) in enumerate(known):
            passed = int(end)
            for byte, to in ways:
                keys.append(state * 256 + byte)
                targets.append(to)
                skipped.append(passed)
                passed += sizes[to]
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(skipped, np.int32),
                   np.array([end for end, *_ in known], bool))

    def places(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the list from 0, or -1.  All words step through the states side by side."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        start = np.cumsum(length) - length
        state = np.full(len(words), len(self.ends) - 1, np.int64)
        place = np.zeros(len(words), np.int64)
        going = np.flatnonzero(length > 0)
        step = 0
        while len(going) and len(self.keys):
            key = state[going] * 256 + letters[start[going] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            state[going[~found]] = -1
            going, at = going[found], at[found]
            state[going] = self.targets[at]
            place[going] += self.skipped[at]
            step += 1
            going = going[length[going] > step]
        if not len(self.keys):
            state[length > 0] = -1
        return np.where((state >= 0) & self.ends[state], place, -1)

    def packed(self) -> list[bytes]:
        return [self.keys.tobytes(), self.targets.tobytes(), self.skipped.tobytes(), self.ends.tobytes()]

    @classmethod
    def unpacked(cls, parts: list[bytes]) -> Transducer:
        return cls(*[np.frombuffer(part, kind) for part, kind in
                     zip(parts, (np.int64, np.int32, np.int32, bool), strict=True)])
