"""Word shingles of texts as sorted sets of 64-bit hashes, worked out for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Words in a shingle.
WORDS = 5
_RANDOM = np.random.default_rng(0x5EED)
#: A random number for every byte; capital A-Z share those of a-z.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = int(_RANDOM.integers(1 << 62, 1 << 63)) | 1
_PLACE = _RANDOM.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, case folded for A-Z, and the number of words of each text.

    Words are runs of bytes other than space and the five control characters
    from tab to carriage return.
    """
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    up, down = _powers(1 << max(20, int(len(raw) - 1).bit_length()))
    gap = _GAP[raw]
    before = np.concatenate(([True], gap[:-1]))
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
    sums = np.cumsum(_BYTE[raw] * up[: len(raw)], dtype=np.uint64)
    words = (sums[ends - 1] - np.where(starts > 0, sums[starts - 1], np.uint64(0))) * down[starts]
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return mixed(words), np.diff(np.searchsorted(starts, bounds), prepend=0)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts one after another, and the number for each text.

    A text of fewer than WORDS words has one shingle, its whole sequence; a
    text without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    padded = np.concatenate((words, np.zeros(WORDS, np.uint64)))
    hashes = sum(padded[k : k + len(words)] * _PLACE[k] for k in range(WORDS)) if len(words) else words
    sizes = np.where(counts > WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    for i in np.flatnonzero((counts > 0) & (counts < WORDS)):
        own = words[ends[i] - counts[i] : ends[i]]
        hashes[ends[i] - counts[i]] = (own * _PLACE[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    rows = []
    for start, size in zip((ends - counts).tolist(), sizes.tolist()):
        own = hashes[start : start + size]
        own.sort()
        rows.append(own)
    out = mixed(np.concatenate(rows)) if rows else hashes
    text = np.repeat(np.arange(len(texts)), sizes)
    fresh = np.concatenate(([True], (out[1:] != out[:-1]) | (text[1:] != text[:-1]))) if len(out) else np.zeros(0, bool)
    return out[fresh], np.bincount(text[fresh], minlength=len(texts))
