"""Vectorised word hashing.

Words are maximal runs of bytes other than ASCII white space (0x20 and
0x09-0x0D); A-Z counts as a-z.  A text is hashed with a few numpy passes over
its UTF-8 bytes, without a Python object per word: a running sum of byte
values weighted by powers of an odd base gives every word's polynomial hash
modulo 2**64 as one difference.
"""

from __future__ import annotations

import re

import numpy as np

_SLICE = 1 << 20
_SPACE = re.compile(rb"[\x09-\x0d\x20]")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes outside letter runs: everything but ASCII letters and the bytes of
#: longer UTF-8 sequences.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = False

_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]

_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: spreads every input bit over the output."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def word_bounds(data: bytes, breaks: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of ``data`` start and end; ``breaks``
    marks the byte values between words."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = breaks[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def _prefix_sums(data: bytes) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = _BYTE_VALUE[np.frombuffer(data, dtype=np.uint8)]
    np.cumsum(values * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def range_hasher(data: bytes):
    """A function of start and end offsets that gives 64-bit hashes of those
    byte ranges of ``data``; equal ranges hash alike anywhere."""
    sums = _prefix_sums(data)
    undo = _power_table(_INVERSE, len(data) + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * undo[starts])


def slices(data: bytes):
    """Consecutive pieces of about 1 MiB, cut at white space only."""
    start = 0
    while len(data) - start > _SLICE:
        gap = _SPACE.search(data, start + _SLICE)
        if gap is None:
            break
        yield data[start:gap.start()]
        start = gap.start()
    yield data[start:] if start else data


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's words in order (none for null)."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    parts = [range_hasher(piece)(*word_bounds(piece)) for piece in slices(text.encode())]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole sequence when it
    is shorter than that."""
    width = min(width, len(words))
    if width == 0:
        return words
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for offset in range(width):
        total = total * np.uint64(_BASE) + words[offset:len(words) - width + 1 + offset]
    return mix(total + np.uint64(width))


def copy_key(text: str | None) -> int:
    """A value that near copies of a text mostly share: its lowest hash of
    three words in a row, as a signed 64-bit integer."""
    return int(ngram_hashes(word_hashes(text), 3).min(initial=2 ** 64 - 1).astype(np.int64))
