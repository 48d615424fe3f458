"""Hashes of words and word n-grams of whole texts, computed with numpy.

A word is a run of ASCII letters, digits and characters beyond ASCII, in lower case;
punctuation and white space only separate words.  Every word gets a 64-bit polynomial
hash of its bytes, and every n-gram one of its word hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

WORDS = 5

_M64 = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.uint64(0xD6E8FEB86659FD93)
_PIECE = 1 << 20
_IS_WORD = bytes(b >= 128 or chr(b).isalnum() for b in range(256))
_SEPARATOR = re.compile(rb"[^0-9a-z\x80-\xff]")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` (uint64) over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, _PIECE + 4096)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base & _M64, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about a megabyte that end between two words."""
    at = 0
    while len(data) - at > _PIECE:
        cut = _SEPARATOR.search(data, at + _PIECE)
        if not cut:
            break
        yield data[at:cut.start()]
        at = cut.start()
    yield data[at:]


def word_hashes(text: str) -> np.ndarray:
    """The hash of every word of ``text``, in order (uint64)."""
    found = []
    for piece in _pieces(text.lower().encode("utf-8", "replace")):
        inside = np.frombuffer(b"\0" + piece.translate(_IS_WORD) + b"\0", np.uint8)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if len(edges):
            up, down = _Powers.of(len(piece) + 1)
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum((np.frombuffer(piece, np.uint8) + _BYTE) * up[:len(piece)], out=sums[1:])
            first, end = edges[::2], edges[1::2]
            found.append(mix((sums[end] - sums[first]) * down[first]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def gram_hashes(words: np.ndarray, n: int = WORDS) -> np.ndarray:
    """The hash of every run of ``n`` words, in order; of all words together where there are fewer."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i:len(words) - n + 1 + i]
    return mix(total)


def run_hashes(values: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` values from each place in ``first`` on."""
    up, down = _Powers.of(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[first + length] - sums[first]) * down[first])
