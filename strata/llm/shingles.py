"""Hashes of words and word shingles, computed for many texts at once.

A word is a run of bytes other than the ASCII white spaces (0x20, 0x09-0x0D);
A-Z count as a-z. A text's shingles are its runs of five words; a shorter text
is one shingle, and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from strata.llm.columns import distinct, ranges, utf8

WIDTH = 5
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64

_random = np.random.default_rng(7)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 1 << 63, WIDTH, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, count: int) -> np.ndarray:
    """base^0 ... base^(count-1) modulo 2^64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full((1 + (count >> 20)) << 20, base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:count]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` finds the hash of any run of bytes."""
    return np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(_BYTE[data] * _power(BASE, len(data)), dtype=np.uint64)])


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``data[start:end]``; equal runs have equal hashes wherever they lie."""
    back = _power(pow(BASE, -1, 1 << 64), len(prefix))
    return mix((prefix[ends] - prefix[starts]) * back[starts])


def words(texts: pa.Array, signs: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and the n + 1 offsets of the texts.

    Without ``signs``, ASCII punctuation separates words like white space.
    """
    data, offsets = utf8(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    if signs:
        blank = (data == 32) | ((data >= 9) & (data <= 13))
    else:
        blank = (data < 48) | ((data > 57) & (data < 97)) | ((data > 122) & (data < 128))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.append(True, blank)[:-1] | edge[:-1]
    after = np.append(blank, True)[1:] | edge[1:]
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    return span_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, offsets)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle of all texts, repeats included, and the n + 1 offsets."""
    hashes, offsets = words(texts)
    count = np.diff(offsets)
    shingled = np.where(count > 0, np.maximum(1, count - WIDTH + 1), 0)
    starts = ranges(offsets[:-1], shingled)
    stops = np.repeat(offsets[1:], shingled)
    hashes = np.append(hashes, np.zeros(WIDTH, np.uint64))
    total = np.zeros(len(starts), np.uint64)
    for place in range(WIDTH):
        total += np.where(starts + place < stops, hashes[starts + place] * _PLACE[place], 0)
    return mix(total), np.append(0, np.cumsum(shingled))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    hashes, offsets = shingles(texts)
    return [distinct(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
