"""Words of text as 64-bit hashes, computed on Arrow buffers without a Python loop over words.

A word is a run of bytes other than space and the controls 9 to 13, so any
other character, a no-break space too, belongs to words. Hashes come from a
polynomial over random byte values, mixed at the end: two different words
share one with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once; the arrays over it take some 40 bytes a byte of text.
SLICE_BYTES = 1 << 20

SPACES = (9, 10, 11, 12, 13, 32)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SEED = 20240229


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word; one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return values


_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, bytes, row offsets within them).

    Null texts are empty. A run holds at most ``limit`` bytes, or one longer text.
    """
    texts = texts.cast(pa.large_string()).fill_null("") if len(texts) else texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_bounds(raw: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words of a slice, and where each row's words begin in them."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = _IS_WORD[raw]
    after = np.zeros(len(raw) + 1, dtype=bool)
    after[1:] = inside[:-1]
    starts, ends = inside & ~after, after & ~inside
    cut = rows[1:-1]
    cut = cut[inside[cut] & after[cut]]  # a word that ends where the next row's begins
    starts[cut] = ends[cut] = True
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends), np.searchsorted(begin, rows)


def word_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """A hash of each word; with ``lower``, A to Z count as a to z."""
    powers, inverse = _powers(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[lower][raw] * powers[: len(raw)], out=total[1:])
    return mix((total[end] - total[begin]) * inverse[begin])


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, kept for the next slice unless a text is huge."""
    if n <= len(_POWERS[0]):
        return _POWERS[0], _POWERS[1]
    inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
    n = max(n, SLICE_BYTES + 1)
    made = []
    for factor in (_FACTOR, inverse):
        steps = np.full(n, factor, dtype=np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps))
    if n <= 4 * SLICE_BYTES:
        _POWERS[:] = made
    return made[0], made[1]


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has its whole sequence as the only one, a row without words none.
    """
    factor = np.uint64(0xC2B2AE3D27D4EB4F)
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs = runs * factor + words[k : k + len(runs)]
    runs = mix(runs)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = np.uint64((int(whole) * int(factor) + int(w)) & 0xFFFFFFFFFFFFFFFF)
            found.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found
