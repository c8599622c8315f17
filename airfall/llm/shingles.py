"""Hashes of words and word shingles, computed for many texts at once.

Words are the runs of characters other than ASCII white space; A-Z count as
a-z.  A text becomes an array of 64-bit shingle hashes, so later steps compare
sets of integers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.Generator(np.random.PCG64(20240917))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SHINGLE_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
#: Texts are hashed in slices of about this many bytes, which stay in the CPU's cache.
SLICE_BYTES = 1 << 18
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _BASE_INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to at least ``n``."""
    table = _powers[base]
    while len(table) <= n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 2**64))])
    _powers[base] = table
    return table


def utf8_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for runs of whole texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and, per text, the index of its first word (plus the end)."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    starts = solid[1:] & ~solid[:-1]
    inner = offsets[1:-1]
    joined = inner[solid[inner] & solid[inner + 1]]  # a word ends and another begins where texts meet
    ends = solid[:-1] & ~solid[1:]
    starts[joined] = True
    ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and where each text's hashes begin.

    A text of fewer words, but not none, has one shingle: its whole sequence.
    """
    counts = np.diff(firsts)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for j in range(width):
        runs += padded[j : j + len(words)] * _SHINGLE_FACTORS[j]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[firsts[i] : firsts[i + 1]]
        runs[firsts[i]] = (own * _SHINGLE_FACTORS[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    keep = np.repeat(firsts[:-1] - begins[:-1], sizes) + np.arange(begins[-1])
    return mix(runs[keep]), begins


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles."""
    for _, data, offsets in utf8_slices(texts):
        hashes, begins = shingle_hashes(*word_hashes(data, offsets), width)
        for a, b in zip(begins[:-1], begins[1:]):
            yield np.unique(hashes[a:b])


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have 100 * |intersection| >= percent * |union|."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    shared = int(np.count_nonzero(b[at] == a))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
