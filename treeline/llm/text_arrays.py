"""Texts as numpy arrays: slices of bounded size, and hashes of many sequences at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batch: pa.RecordBatch, column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``max_bytes`` of text; a longer text has a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes, prepend=0))
    for start, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def joined_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in one array, and the offsets of the texts in it, the end included."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer(b"".join(texts), np.uint8), offsets


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the joined texts starts and ends; ASCII space stands between words."""
    word = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before, after = np.append(False, word[:-1]), np.append(word[1:], False)
    return np.flatnonzero(word & (~before | first[:-1])), np.flatnonzero(word & (~after | first[1:])) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each 64-bit number, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_numbers() -> np.ndarray:
    """A 64-bit number for each byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class SequenceHasher:
    """64-bit hashes of sequences within one array, in time independent of their lengths.

    A sequence's hash is a polynomial in a fixed odd base modulo 2 to the 64th, read off
    running sums; it depends on the sequence alone, not on where it stands.
    """

    BASE = 0xD6E8FEB86659FD93

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def sums(self, symbols: np.ndarray) -> np.ndarray:
        """The running sums that :meth:`between` reads hashes off."""
        n = len(symbols)
        if n >= len(self.powers):
            size = max(n + n // 4, 1 << 16)
            one = np.ones(1, np.uint64)
            powers = lambda base: np.concatenate([one, np.cumprod(np.full(size, base, np.uint64))])
            self.powers, self.inverses = powers(self.BASE), powers(pow(self.BASE, -1, 1 << 64))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * self.powers[:n], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of the symbols from each start up to its end."""
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def __call__(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.between(self.sums(symbols), starts, ends)
