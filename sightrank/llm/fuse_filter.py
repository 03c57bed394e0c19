"""Static binary-fuse filters: about nine bits a key, no false negatives, one false positive in 256."""

from __future__ import annotations

import struct

import numpy as np

from sightrank.llm.shingles import mixed

_HEADER = "<QII"


def _places(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places in neighbouring segments for every key, and the key's 8-bit print."""
    h = mixed(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(length * segments)) >> np.uint64(32)
    low = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ ((h >> np.uint64(18)) & low)
    third = (first + np.uint64(2 * length)) ^ (h & low)
    return np.stack((first, second, third)).astype(np.int64), mixed(h).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A filter over some 64-bit keys, repeated ones allowed."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    length = 1 << min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, -(-int(n * factor) // length) - 2)
    for seed in range(1, 1000):
        places, prints = _places(keys, seed, length, segments)
        size = length * (segments + 2)
        counts = np.bincount(places.ravel(), minlength=size)
        owners = np.bincount(places.ravel(), np.tile(np.arange(n), 3), size).astype(np.int64)
        steps, left, single = [], n, np.flatnonzero(counts == 1)
        while len(single):
            own, at = np.unique(owners[single], return_index=True)
            steps.append((own, single[at]))
            left -= len(own)
            touched = places[:, own].ravel()
            np.subtract.at(counts, touched, 1)
            np.subtract.at(owners, touched, np.tile(own, 3))
            touched = np.unique(touched)
            single = touched[counts[touched] == 1]
        if left == 0:
            cells = np.zeros(size, np.uint8)
            for own, at in reversed(steps):
                cells[at] = prints[own] ^ np.bitwise_xor.reduce(cells[places[:, own]], axis=0) ^ cells[at]
            return struct.pack(_HEADER, seed, length, segments) + cells.tobytes()
    raise RuntimeError("no seed spreads these keys")


def may_contain(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; never False for a key that is."""
    seed, length, segments = struct.unpack_from(_HEADER, filter_)
    cells = np.frombuffer(filter_, np.uint8, offset=struct.calcsize(_HEADER))
    places, prints = _places(keys.astype(np.uint64), seed, length, segments)
    return np.bitwise_xor.reduce(cells[places], axis=0) == prints
