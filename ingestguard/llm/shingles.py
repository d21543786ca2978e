"""Hashed sets of five-word shingles, and min-max signatures of them, for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ingestguard.llm.token_ids import text_bytes

#: Words of a shingle.
WORDS = 5
#: Bands of a signature and values in a band.  Two sets with similarity s share a band with
#: probability 1 - (1 - s ** 6) ** 50: 0.99994 at 0.75, and 0.04 at 0.3.
BANDS, BAND_VALUES = 50, 6
#: Each hash function gives two values, the least and the greatest.
HASHES = BANDS * BAND_VALUES // 2

_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z as a-z
_PLACES = _RANDOM.integers(0, 1 << 64, WORDS + 1, np.uint64) | np.uint64(1)
_FLIPS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
_IN_BAND = _RANDOM.integers(0, 1 << 64, BAND_VALUES, np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all texts' shingles, repeats included, and where each text's end.

    Words stand between ASCII white space, with A-Z lower-cased.  A text of
    one to four words is one shingle; one without words has none.
    """
    data, ends = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    letter = ~_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    at_edge = ends[:-1][ends[:-1] < len(data)]
    begins[at_edge] = letter[at_edge]  # a text that goes on where another ends
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    values = _BYTE_VALUES[data] * powers[place]
    values[~letter] = 0
    words = _mixed(np.add.reduceat(values, starts))
    first = np.searchsorted(starts, ends)  # the number of words before each text's end
    n = np.diff(first)
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    whole = _mixed(sum((padded[i:i + len(words)] * _PLACES[i] for i in range(WORDS)), np.zeros(len(words), np.uint64)))
    owner = np.repeat(np.arange(len(n)), n)
    number = np.arange(len(words)) - first[owner]
    keep = number <= np.maximum(n[owner] - WORDS, 0)
    for text in np.flatnonzero((n > 0) & (n < WORDS)):
        own = words[first[text]:first[text + 1]]
        whole[first[text]] = _mixed((own * _PLACES[:len(own)]).sum(keepdims=True) + _PLACES[-1] * np.uint64(len(own)))[0]
    return whole[keep], np.append(0, np.cumsum(np.where(n > 0, np.maximum(n - WORDS + 1, 1), 0)))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    hashes, ends = shingle_hashes(texts)
    return [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def band_keys(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of band keys for every text with shingles (texts without any are left out).

    A band takes its least and greatest values from different hash functions,
    so they agree independently.
    """
    starts = ends[:-1][np.diff(ends) > 0]
    if not len(starts):
        return np.zeros((0, BANDS), np.int64)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.empty((HASHES, len(starts)), np.uint64)
    greatest = np.empty_like(least)
    for i in range(HASHES):
        permuted = (short ^ _FLIPS[i]) * _FACTORS[i]
        least[i] = np.minimum.reduceat(permuted, starts)
        greatest[i] = np.maximum.reduceat(permuted, starts)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(starts), axis=1) * _STEP
    for i in range(BAND_VALUES // 2):
        group = slice(i * BANDS, (i + 1) * BANDS)
        keys += least[group] * _IN_BAND[2 * i] + np.roll(greatest[group], 1, axis=0) * _IN_BAND[2 * i + 1]
    return _mixed(keys).T.view(np.int64)
