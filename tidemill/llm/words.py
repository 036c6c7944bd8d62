"""Vectorised word hashing over Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  ``blocks`` cuts a string column into runs of whole
texts of a few megabytes and yields their bytes, so the memory a task needs
does not depend on the batch size; ``hash_words`` turns such a block into one
64-bit hash per word with a handful of numpy passes instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
#: A random 64-bit value for each byte; a word's hash is the sum of these times powers of an odd base.
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: White space adds nothing to a word.
_VALUES = np.where(_IS_SPACE, np.uint64(0), BYTE_VALUES)
_LOWER_VALUES = _VALUES[LOWER]


@dataclass
class Block:
    """Rows ``first`` to ``first + len(starts) - 2`` of a batch: their bytes and where each text starts."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """The words of a block: hash, byte span, and the first word of each text (``len(texts) + 1`` entries)."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def owner(self) -> np.ndarray:
        """The text, counted from the block's first, that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole texts in runs of about ``block_bytes``; a null is an empty text, a longer text is a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, n)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_RUN = 1 << 12
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_POWERS, _INVERSES = _powers(BASE, _RUN), _powers(_INVERSE, _RUN)


def hash_words(block: Block, lower: bool = True) -> Words:
    """Hash every word of a block; with ``lower`` the letters A-Z count as a-z."""
    data = block.data
    inside = ~_IS_SPACE[data]
    # a word also ends where its text does
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    cut = block.starts[:-1]
    cut = cut[cut < len(data)]
    begin[cut] = inside[cut]
    begins = np.flatnonzero(begin)
    firsts = np.searchsorted(begins, block.starts)
    if not len(begins):
        return Words(np.zeros(0, np.uint64), begins, begins, firsts)
    end = inside
    end[:-1] &= ~inside[1:] | begin[1:]
    ends = np.flatnonzero(end) + 1
    # weigh each byte by its place in the block, then divide a word's sum by the power of its first place
    values = (_LOWER_VALUES if lower else _VALUES)[data]
    runs = len(data) // _RUN + 1
    far, back = (_powers(np.uint64(pow(int(base), _RUN, 1 << 64)), runs) for base in (BASE, _INVERSE))
    for i in range(runs):
        run = values[i * _RUN : (i + 1) * _RUN]
        run *= _POWERS[: len(run)] * far[i]
    sums = np.add.reduceat(values, begins) * _INVERSES[begins % _RUN] * back[begins // _RUN]
    return Words(mix(sums + (ends - begins).astype(np.uint64)), begins, ends, firsts)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each text's first run.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    h, firsts = words.hashes, words.firsts
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    total = int(begins[-1])
    if not total:
        return np.zeros(0, np.uint64), begins
    first_word = np.arange(total) - np.repeat(begins[:-1], runs) + np.repeat(firsts[:-1], runs)
    room = np.repeat(firsts[1:], runs) - first_word
    out = np.zeros(total, dtype=np.uint64)
    for i in range(size):
        here = i < room
        picked = h[np.minimum(first_word + i, len(h) - 1)]
        out = np.where(here, mix(out * BASE + picked + np.uint64(i + 1)), out)
    return out, begins
