"""Words of whole texts as NumPy arrays, one block of texts at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 never uses these bytes inside a longer
character, so scanning bytes gives the same words as scanning characters.
Words and word windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
STEP = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

_POWERS: dict[int, np.ndarray] = {STEP: np.ones(1, np.uint64), pow(STEP, -1, 1 << 64): np.ones(1, np.uint64)}


class Texts(NamedTuple):
    """Consecutive rows ``first_row ..`` of a batch: their bytes and the offsets between them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges and hashes of all words; the words of text ``i`` are ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Blocks of whole texts of about ``size`` bytes; a longer text is a block of its own. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        _POWERS[base] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
    return _POWERS[base][:n]


def find_words(texts: Texts, lower: bool = True) -> Words:
    """All words of a block; ``lower`` compares A-Z as a-z."""
    data = LOWER[texts.data] if lower else texts.data
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    before[cuts] = False
    after[cuts - 1] = False
    inside = inside[1:-1]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    # A word's hash is a polynomial over its bytes: the difference of two running
    # sums, scaled back by the inverse of the step's power at the word's start.
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(STEP, n), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _powers(pow(STEP, -1, 1 << 64), n)[starts])
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words; fewer words than that are one window, none are none."""
    n = len(hashes)
    width = min(width, n)
    if not n:
        return hashes
    out = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(STEP) + hashes[k : n - width + 1 + k]
    return mix(out)


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct windows of ``width`` lower-cased words of each text of a block."""
    words = find_words(texts)
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        found = np.sort(window_hashes(words.hashes[lo:hi], width))
        yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
