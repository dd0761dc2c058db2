"""Maximal repeats of short texts by an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _rank(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the distinct keys, from 0."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
    return ranks


class SuffixArray:
    """The suffixes of several short texts that are at least ``least`` bytes long, in order, with common-prefix lengths.

    ``at`` holds their starts in the joined texts (each text is followed by a
    zero byte), ``shared`` the bytes that each has in common with the one before.
    """

    def __init__(self, texts: list[bytes], least: int):
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(sizes + 1) - 1
        joined = np.frombuffer(b"\0".join(texts) + b"\0" * 9, dtype=np.uint8)
        n = int(ends[-1]) + 1
        self.text_of = np.repeat(np.arange(len(texts)), sizes + 1)
        self.starts = ends - sizes
        self.bytes = joined
        room = ends[self.text_of] - np.arange(n)
        levels = {8: _rank(np.lib.stride_tricks.sliding_window_view(joined, 8)[:n].copy().view(">u8").ravel().astype(np.uint64))}
        width = 8
        while 2 * width <= min(32, max(8, int(sizes.max()))):
            last = levels[width]
            levels[2 * width] = _rank((last << 32) | np.append(last[width:], np.zeros(min(width, n), dtype=np.int64))[:n])
            width *= 2
        at, widest = np.flatnonzero(room >= least), levels[width]
        looks = range(width, max(width + 1, int(sizes.max())), width)  # further blocks of a suffix that decide its order
        order = widest[at]
        for i, block in enumerate(looks):
            order = (_rank(order) if i else order) << 32 | widest[np.minimum(at + block, n - 1)]
        self.at = at[np.argsort(order)]
        a, b = self.at[:-1], self.at[1:]
        shared = np.zeros(len(a), dtype=np.int64)
        limit = np.minimum(room[a], room[b])
        for step in (*(width for _ in looks), *sorted(levels, reverse=True)):
            i, j = np.minimum(a + shared, n - 1), np.minimum(b + shared, n - 1)
            shared += np.where(levels[step][i] == levels[step][j], step, 0)
        for _ in range(7):
            shared += joined[np.minimum(a + shared, n)] == joined[np.minimum(b + shared, n)]
        self.shared = np.append(0, np.minimum(shared, limit)) if len(at) else shared

    def maximal_repeats(self, least: int) -> Iterator[tuple[int, np.ndarray]]:
        """(length, starts) of each repeat of at least ``least`` bytes that cannot grow to either side with all its occurrences.

        One pass with a stack visits the tree of common-prefix intervals. An
        interval is already as long as it can be to the right; it counts if its
        occurrences are preceded by different bytes or one starts a text.
        """
        first = np.isin(self.at, self.starts)
        before = np.where(first, -1, self.bytes[self.at - 1].astype(np.int64)).tolist()
        runs = np.flatnonzero(self.shared >= least)
        if not len(runs):
            return
        shared = self.shared.tolist()
        breaks = np.flatnonzero(np.append(True, np.diff(runs) > 1))
        for start, stop in zip(runs[breaks].tolist(), [*(runs[breaks[1:] - 1] + 1).tolist(), int(runs[-1]) + 1]):
            stack: list[list[int]] = []  # length, first suffix, byte before all of them (-1: not the same)
            for i in range(start, stop + 1):
                length = shared[i] if i < stop else 0
                left, lead = i - 1, before[i - 1]
                while stack and stack[-1][0] > length:
                    top, low, same = stack.pop()
                    same = same if same == lead else -1
                    if same == -1:
                        yield top, self.at[low:i]
                    left, lead = low, same
                if length >= least:
                    if stack and stack[-1][0] == length:
                        stack[-1][2] = stack[-1][2] if stack[-1][2] == lead else -1
                    else:
                        stack.append([length, left, lead])
