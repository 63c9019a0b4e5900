"""Sorted suffixes and their common prefixes, by induced sorting on whole buckets.

A suffix starting with a larger symbol than its successor follows from the order of the
shorter suffix behind it.  So it is enough to sort the suffixes at local minima, those
where symbols begin to rise; scanning the buckets of first symbols upwards induces the
order of the falling suffixes, scanning them downwards that of the rising ones.  The
minima are sorted by the same induction on the stretches between them, whose names are
then ranked as a shorter text.

Each bucket is a queue of suffixes in final order, together with what each has in common
with the one before it.  Whole blocks of a queue are handled by array operations; a
range minimum carries the common prefixes along.
"""

from __future__ import annotations

import numpy as np

from treeline.llm.text_arrays import SequenceHasher, mix

FAR = 1 << 30


class _Scan:
    """Induces suffixes from scanned ones, into a queue for each first symbol."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, cap: int, with_common: bool) -> None:
        self.text, self.wanted, self.cap, self.with_common = text, wanted, cap, with_common
        self.queues: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        # The least common prefix seen since each queue got its last suffix; -1: it has none yet.
        self.since = np.full(int(text.max()) + 1, -1)

    def scan(self, at: np.ndarray, common: np.ndarray) -> None:
        """Queue the suffixes one symbol longer than those at ``at``, which are in order."""
        if not len(at):
            return
        before = at - 1
        place = np.flatnonzero((at > 0) & self.wanted[before])
        symbol = self.text[before[place]]
        order = np.argsort(symbol, kind="stable")
        place, symbol = place[order], symbol[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(symbol, prepend=-1))
        ends = np.append(starts[1:], len(place))
        values = np.zeros(len(place), np.int64)
        if self.with_common:
            since = np.where(self.since < 0, -1, np.minimum(self.since, common.min()))
            if len(place):
                padded = np.append(common, FAR)
                after = np.append(0, place[:-1] + 1)
                after[starts] = 0
                values = np.minimum.reduceat(padded, np.stack([after, place + 1], 1).ravel())[::2]
                own = symbol[starts]
                values[starts] = np.minimum(values[starts], self.since[own])
                values = np.minimum(values + 1, self.cap)
                rest = np.minimum.accumulate(padded[::-1])[::-1]
                since[own] = rest[place[ends - 1] + 1]
            self.since = since
        for start, end in zip(starts.tolist(), ends.tolist(), strict=False):
            self.queues.setdefault(int(symbol[start]), []).append((before[place[start:end]], values[start:end]))

    def drain(self, symbol: int) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes of a queue, scanning them too; those may add to the same queue."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while blocks := self.queues.pop(symbol, None):
            at, common = (np.concatenate(x) for x in zip(*blocks, strict=True))
            done.append((at, common))
            self.scan(at, common)
        if not done:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, common = (np.concatenate(x) for x in zip(*done, strict=True))
        return at, common


def _induce(
    text: np.ndarray, rising: np.ndarray, run: np.ndarray, minima: np.ndarray, common: np.ndarray, cap: int, with_common: bool
) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, from the minima in order; the sentinel comes first."""
    symbols = np.unique(text)
    bounds = np.searchsorted(text[minima], np.append(symbols, symbols[-1] + 1))
    seam = lambda a, b: min(int(run[a]), int(run[b]), cap)
    up, falling = _Scan(text, ~rising, cap, with_common), {}
    for symbol, a, b in zip(symbols.tolist(), bounds[:-1], bounds[1:], strict=True):
        falling[symbol] = at, _ = up.drain(symbol)
        if b > a:
            first = common[a:b].copy()
            first[0] = seam(at[-1], minima[a]) if len(at) else 0
            up.scan(minima[a:b], first)
    down, parts = _Scan(text, rising, cap, with_common), []
    for symbol in symbols[::-1].tolist():
        at, right = down.drain(symbol)
        low, left = falling[symbol]
        if len(low):
            back = np.append(left[1:], seam(low[-1], at[-1]) if len(at) else 0)[::-1]
            down.scan(low[::-1], back)
        if len(at):
            joint = seam(low[-1], at[-1]) if len(low) else 0
            parts.append((at[::-1], np.append(joint, right[::-1][:-1])))
        if len(low):
            parts.append((low, left))
    order = np.concatenate([[len(text) - 1], *[at for at, _ in reversed(parts)]]).astype(np.int64)
    return order, np.concatenate([[0], *[c for _, c in reversed(parts)]])


def _rank(names: np.ndarray, reach: int) -> np.ndarray:
    """The order of the suffixes of ``names``, as far as ``reach`` names decide it."""
    rank, width = names.astype(np.int64), 1
    while width < reach and rank.max() + 1 < len(rank):
        behind = np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64))[: len(rank)]
        rank = np.unique((rank << 32) | behind, return_inverse=True)[1].ravel()
        width *= 2
    return np.argsort(rank, kind="stable")


def sort_suffixes(text: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order, and each one's common prefix with the one before.

    ``text`` ends with its only 0.  Order and common prefixes are exact up to ``cap`` symbols.
    """
    n = len(text)
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    lengths = np.diff(starts, append=n)
    rising = np.repeat(np.append(text[starts[:-1]] < text[starts[1:]], True), lengths)
    run = np.repeat(starts + lengths, lengths) - np.arange(n)
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(minima) > 1:
        seeds = minima[np.argsort(text[minima], kind="stable")]
        order, _ = _induce(text, rising, run, seeds, np.zeros(len(seeds), np.int64), cap, False)
        is_minimum = np.zeros(n, bool)
        is_minimum[minima] = True
        order = order[is_minimum[order]]
        hasher = SequenceHasher()
        sums = hasher.sums(mix(text.astype(np.uint64) + np.uint64(1)))
        ends = np.zeros(n, np.int64)
        ends[minima] = np.append(minima[1:] + 1, n)
        stretch = hasher.between(sums, order, ends[order]) + (ends[order] - order).astype(np.uint64)
        names = np.zeros(n, np.int64)
        names[order] = np.cumsum(np.append(False, stretch[1:] != stretch[:-1]))
        minima = minima[_rank(names[minima], cap)]
        common = np.zeros(len(minima), np.int64)
        one, other = minima[1:], minima[:-1]
        for step in (1 << k for k in range(cap.bit_length() - 1, -1, -1)):
            a, b = one + common[1:], other + common[1:]
            inside = np.maximum(a, b) + step <= n
            same = hasher.between(sums, np.where(inside, a, 0), np.where(inside, a + step, 0)) == hasher.between(
                sums, np.where(inside, b, 0), np.where(inside, b + step, 0)
            )
            common[1:] += step * (inside & same)
        common = np.minimum(common, cap)
    else:
        common = np.zeros(len(minima), np.int64)
    return _induce(text, rising, run, minima, common, cap, True)
