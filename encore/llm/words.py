"""Hashed words of many texts at once, as flat numpy arrays.

A polynomial hash over prefix sums gives every word of a buffer its 64-bit code
without a Python loop over words. ASCII bytes decide where words end; all bytes of
non-ASCII characters belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1 << 18
_RADIX = 0x9E3779B97F4A7C17 | 3
_WHITE = [0x20, *range(0x09, 0x0E)]


def _byte_set(keep) -> np.ndarray:
    table = np.ones(256, bool)
    table[:128] = [keep(b) for b in range(128)]
    return table


#: Everything but blanks, tabs and line ends.
SPACED = _byte_set(lambda b: b not in _WHITE)
#: Letters and digits.
ALNUM = _byte_set(lambda b: chr(b).isalnum())
_ASCII = np.arange(256) < 128


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit codes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(4)
def _byte_codes(fold: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(n, base & (2**64 - 1), np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return of(_RADIX), of(pow(_RADIX, -1, 2**64))


@dataclass
class Words:
    """first[i]:first[i + 1] are the words of text i; starts and ends are places in data."""

    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per word, for each text."""
        return sums(flags, self.first)

    def bytes_per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte, for each text."""
        return sums(flags, self.text_at)


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def split(texts: list[str | None], word_bytes: np.ndarray, fold: bool, marks: np.ndarray | None = None) -> Words:
    """Words of the texts; fold: A-Z count as a-z. A null text has no words. With marks, a set of
    bytes, words are also cut between an ASCII letter or digit and a mark."""
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    text_at = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)])
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if marks is not None:
        kind = (ALNUM & _ASCII).astype(np.int8)[data] - marks[data]
        cuts = np.flatnonzero(kind[1:] * kind[:-1] == -1) + 1
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    size = max(CHUNK_BYTES * 2, 1 << int(len(data) + 1).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes(fold)[data] * up[: len(data)], out=total[1:])
    codes = mix((total[ends] - total[starts]) * down[starts])
    return Words(data, text_at, starts, ends, codes, np.searchsorted(starts, text_at))


def chunks(texts: list[str | None], most: int = CHUNK_BYTES) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about so many characters; each text stays whole."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text or "") > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "") + 1
    if part:
        yield part


def window_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for every n neighbouring words; windows may run over the end of a text."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(codes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(_RADIX) + codes[k : k + len(out)]
    return mix(out)


def inner_windows(words: Words, n: int) -> np.ndarray:
    """Starts of the windows of n words that lie inside one text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(last)) + n <= last)
