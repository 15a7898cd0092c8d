"""Words of Arrow text columns as byte positions and 64-bit hashes, without Python strings.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed and return.
UTF-8 never uses those bytes inside another character, so this equals splitting the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_BASE = 0x9E3779B97F4A7C15            # any odd number works; its powers weigh the positions
_BACK = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20
_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, _BLOCK + 1), base & (2**64 - 1), np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; one-to-one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows on end, and each row's first byte with the total last."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = 4 * _BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes together; a longer row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, marks: bytes = b"") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each row how many words stand before it.

    Where one of the ``marks`` follows a letter from A to Z or a to z, a new word begins.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    if marks:
        mark = np.zeros(256, bool)
        mark[list(marks)] = True
        cuts = np.flatnonzero(mark[data[1:]] & _LETTER[data[:-1]]) + 1
        first[cuts] = last[cuts - 1] = True
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; with ``lower``, A-Z count as a-z."""
    values, out, at = _LOWER_VALUES if lower else _VALUES, np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        origin = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, origin + _BLOCK, "right")))
        size = int(ends[end - 1] - origin)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[origin:origin + size]] * _power(_BASE, size), out=sums[1:])
        a, b = starts[at:end] - origin, ends[at:end] - origin
        out[at:end] = mix((sums[b] - sums[a]) * _power(_BACK, size + 1)[a])
        at = end
    return out


class WordTable:
    """Numbers words by their hash in a fixed-size open-addressing table.

    ``find`` gives each hash its number, or -1; ``add`` stores new, distinct hashes. The
    table holds half as many words as it has slots; the caller starts a new one when full.
    """

    def __init__(self, bits: int = 22):
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.numbers = np.full(1 << bits, -1, np.int32)
        self.size, self.room = 0, 1 << (bits - 1)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(_BASE) >> self.shift).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        slot = self._slots(hashes)
        found = self.numbers[slot]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slot] != hashes))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            found[open_] = self.numbers[slot[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[slot[open_]] != hashes[open_])]
        return found

    def add(self, hashes: np.ndarray) -> None:
        left, slot = np.arange(len(hashes)), self._slots(hashes)
        while len(left):
            free = left[self.numbers[slot[left]] < 0]
            self.numbers[slot[free]] = self.size + free      # of those meeting in a slot, one stays
            self.keys[slot[free]] = hashes[free]
            taken = self.numbers[slot[left]] == self.size + left
            self.keys[slot[left[taken]]] = hashes[left[taken]]
            left = left[~taken]
            slot[left] = (slot[left] + 1) & self.mask
        self.size += len(hashes)
