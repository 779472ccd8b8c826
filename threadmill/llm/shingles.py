"""Word and shingle hashes of many texts at once, with array operations on their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from threadmill.llm.batches import text_bytes

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)  # a random value for each byte
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_PART = 1 << 18


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64) -> np.ndarray:
    return np.append(np.uint64(1), np.cumprod(np.full(_PART - 1, base, np.uint64), dtype=np.uint64))


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, with A-Z as a-z, and the bounds of each text's words.

    Words are runs of anything but ASCII white space.  A word's hash is a
    polynomial in its bytes, taken from running sums over the block.
    """
    data, at = text_bytes(text)
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = at[:-1][at[:-1] < at[1:]]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    # powers repeat every _PART bytes; a word that crosses such a border is summed apart
    for p in range(0, len(data), _PART):
        part = data[p:p + _PART]
        sums[p + 1:p + 1 + len(part)] = np.cumsum(_LETTERS[part] * _UP[:len(part)], dtype=np.uint64)
    low = np.where(starts % _PART == 0, np.uint64(0), sums[starts])
    hashes = (sums[ends] - low) * _DOWN[starts % _PART]
    for i in np.flatnonzero(starts // _PART != (ends - 1) // _PART):
        total, power = 0, 1
        for b in data[starts[i]:ends[i]].tolist():
            total, power = (total + int(_LETTERS[b]) * power) & 0xFFFFFFFFFFFFFFFF, power * int(_BASE) & 0xFFFFFFFFFFFFFFFF
        hashes[i] = total
    return mixed(hashes), np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of size words; of the whole text if it has fewer; nothing without words."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    h = np.full(n, size, np.uint64)
    for i in range(size):
        h = mixed(h * _BASE + words[i:i + n])
    return h
