"""Words of a text as 64-bit hashes, computed with array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which in UTF-8 equals such a run of characters. Its
hash is a polynomial over random byte values modulo 2**64: prefix sums over
the text give the hash of every word at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

WHITE = b" \t\n\x0b\x0c\r"
_WHITE_RUN = re.compile(rb"[ \t\n\x0b\x0c\r]")
#: Bytes hashed at once; longer texts are cut at white space.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, every output bit depending on
    every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE)] = False
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the base or of its inverse."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 14), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def _pieces(text: bytes) -> Iterator[bytes]:
    start = 0
    while len(text) - start > PIECE:
        cut = _WHITE_RUN.search(text, start + PIECE)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:] if start else text


def _piece_hashes(text: bytes, values: np.ndarray) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power("up", len(data)), dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", len(data))[starts])


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One hash per word, in order; with ``lower``, A-Z count as a-z."""
    values = _BYTE_LOWER if lower else _BYTE
    if len(text) <= PIECE:
        return _piece_hashes(text, values) if text else np.zeros(0, np.uint64)
    return np.concatenate([_piece_hashes(x, values) for x in _pieces(text) if x]
                          or [np.zeros(0, np.uint64)])


def rolling_hashes(text: bytes, size: int) -> np.ndarray:
    """A hash for each run of ``size`` bytes."""
    found = []
    for start in range(0, max(1, len(text) - size + 1), PIECE):
        data = np.frombuffer(text[start:start + PIECE + size - 1], np.uint8)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _power("up", len(data)), dtype=np.uint64, out=sums[1:])
        found.append(mixed((sums[size:] - sums[:-size]) * _power("down", len(data))[:max(0, len(data) - size + 1)]))
    return np.concatenate(found)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + words[k:n + k]
    return mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingles(text: bytes, size: int = 5) -> np.ndarray:
    """The sorted set of lower-cased word shingles of a text.

    A text with fewer than ``size`` words has its whole sequence as its only
    shingle; one without words has none.
    """
    words = word_hashes(text, lower=True)
    if 0 < len(words) < size:
        return windows(words, len(words)) ^ np.uint64(len(words))
    return distinct(windows(words, size))
