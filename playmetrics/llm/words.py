"""Words and word hashes of text columns, computed on whole Arrow buffers.

A word is a run of bytes that are not separators, so multi-byte characters
stay whole.  A-Z are lower-cased, other letters are left as they are.  Words
are known by 64-bit hashes; every later step (shingles, phrases) works on
those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; bounds the memory of the temporary arrays.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[0] = 0
_powers: dict[int, np.ndarray] = {}


def _byte_table(separators: set[int]) -> np.ndarray:
    """For each byte: 0 for a separator, else the byte, A-Z lower-cased.

    The zero byte, where it is no separator, becomes 0xFF, which UTF-8 never holds.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 0xFF
    table[sorted(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = _byte_table({0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = _byte_table({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64, at least ``size`` of them."""
    table = _powers.get(base, np.ones(1, np.uint64))
    while len(table) < size:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a text column; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [first, last) of about ``limit`` bytes each; a longer row stands alone."""
    offsets = text_buffers(column)[1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_hashes(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and word offsets by row."""
    data, offsets = text_buffers(column)
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and table[data[end]] and not row_start[end]:
            end += 1
        letters = table[data[at:end]]
        inside = letters != 0
        breaks = row_start[at : end + 1].copy()
        breaks[0] = breaks[-1] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | breaks[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | breaks[1:-1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[letters] * _power_table(_BASE, end - at)[: end - at], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _power_table(_BASE_INVERSE, end - at)[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(column: pa.Array, words: int, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``words`` consecutive words by row, sorted, and row offsets.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    hashes, offsets = word_hashes(column, table)
    counts = np.diff(offsets)
    rows = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - offsets[:-1][rows]
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        shifted = np.zeros(len(hashes), np.uint64)
        shifted[: len(hashes) - k] = hashes[k:]
        shifted[place + k >= counts[rows]] = 0
        rolled = mix(rolled + shifted + np.uint64(k + 1))
    kept = (place + words <= counts[rows]) | (place == 0)
    rows, rolled = rows[kept], rolled[kept]
    order = np.lexsort((rolled, rows))
    rows, rolled = rows[order], rolled[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (rolled[1:] != rolled[:-1])
    return rolled[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))
