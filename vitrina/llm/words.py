"""Word hashes of many texts at once.

A word is a run of bytes that are not separators. Each gets a 64-bit hash of its
bytes, computed over the whole buffer: with random values ``v[b]`` for the bytes and
an odd base ``B``, the running sum of ``v[b_i] * B**i`` gives every word's polynomial
as a difference of two sums, divided by ``B**start``. Nothing runs per word in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The white space that separates words: space and the controls from tab to return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: All ASCII but letters; leaves runs of letters, with every non-ASCII character taken as one.
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of some texts in order: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  #: the texts' bytes, each text followed by a line end
    text_at: np.ndarray  #: where each text begins in data, and the end of all
    hash: np.ndarray
    start: np.ndarray  #: where each word begins and ends in data
    end: np.ndarray
    first: np.ndarray
    values: np.ndarray  #: a random number for each byte

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes; a shorter word has its own hash."""
        out = self.hash.copy()
        long = np.flatnonzero(self.end - self.start >= size)
        part = np.full(len(long), size, np.uint64)
        for i in range(size):
            part = mixed(part + self.values[self.data[self.start[long] + i]])
        out[long] = part
        return out

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a text, and the index of each one's first word."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        out = np.zeros(n, np.uint64)
        for i in range(size):
            out = mixed(out + self.hash[i : i + n])
        last = np.repeat(self.first[1:], np.diff(self.first))[:n]
        at = np.flatnonzero(np.arange(n) + size <= last)
        return out[at], at


def words(texts: list[str | None], separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    """The words of ``texts``; None counts as empty. ``lower``: A-Z equal a-z."""
    parts = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    text_at = np.concatenate([[0], np.cumsum([len(x) + 1 for x in parts], dtype=np.int64)])
    gap = np.zeros(256, bool)
    gap[[*separators, 10]] = True
    values = _VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    is_gap = np.concatenate([[True], gap[data]])
    change = np.flatnonzero(is_gap[1:] != is_gap[:-1])
    start, end = change[::2], change[1::2]
    hashed = np.empty(len(start), np.uint64)
    longest = int((end - start).max(initial=0))
    power = _powers(_BASE, _PIECE + longest + 1)
    inverse = _powers(pow(_BASE, -1, 1 << 64), _PIECE + 1)
    i = 0
    while i < len(start):
        k = max(i + 1, int(np.searchsorted(start, start[i] + _PIECE)))
        low, high = start[i], end[k - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[: high - low], out=sums[1:])
        hashed[i:k] = (sums[end[i:k] - low] - sums[start[i:k] - low]) * inverse[start[i:k] - low]
        i = k
    return Words(data, text_at, mixed(hashed), start, end, np.searchsorted(start, text_at), values)
