"""Word hashing shared by the text operators.

``word_hashes`` splits a text at the bytes a table marks as separators and
hashes every word with array arithmetic, so a task spends a few nanoseconds
on each byte and creates no object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Maps ASCII white space to a space and keeps every other byte.
WHITE_SPACE = bytes(32 if b in b" \t\n\v\f\r" else b for b in range(256))
#: Lower-cases A-Z, keeps digits and all bytes of non-ASCII characters, and turns the rest into spaces.
ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SEGMENT = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _segments(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Parts of about a megabyte, cut at spaces, each with its start."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _SEGMENT)
        end = len(data) if end < 0 else end
        yield start, data[start:end]
        start = end


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word of ``data``, words being runs without a space."""
    parts = []
    for at, part in _segments(data):
        buf = np.frombuffer(part, np.uint8)
        inside = np.zeros(len(buf) + 2, bool)
        np.not_equal(buf, 32, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        sizes = ends - starts
        first = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        powers = np.cumprod(np.full(int(sizes.max()), _BASE))
        letters = buf[inside[1:-1]].astype(np.uint64) + np.uint64(1)
        parts.append((starts + at, ends + at, mix(np.add.reduceat(letters * powers[place], first))))
    if not parts:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; none when there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.full(n, np.uint64(size))
    for k in range(size):
        h = mix(h * _BASE + words[k:k + n])
    return h
