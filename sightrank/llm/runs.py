"""Stretches of words that repeat with a short period, such as a loop that a generator fell into.

A run is a longest stretch in which every word equals the one a period before.
Texts are searched at scales of 1, 2, 4, ... words. At each scale the hashes
of word sequences select positions by their surroundings only, so a repeated
stretch has them in the same places every time round. Neighbouring selected
positions with equal surroundings propose a period, whose stretch is then
extended word by word. Regions that repeat at a much smaller period select no
positions; their runs are known from the smaller scales. All texts of a slice
are searched together, with a word between them that occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sightrank.llm.shingles import mixed
from sightrank.llm.words import ragged, slices

#: A run is at least so long: in words, and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Periods below this are found by comparing words directly.
SMALL = 4
_NONE = np.zeros((0, 3), np.int64)
_LAST = np.uint64(2**64 - 1)


def _stretches(same: np.ndarray, period: int) -> np.ndarray:
    """``(start, end, period)`` of the longest stretches whose words i and i + period are ``same`` throughout."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False]))))
    starts, ends = edges[::2], edges[1::2] + period
    rows = np.stack((starts, ends, np.full(len(starts), period)), axis=1)
    return rows[ends - starts >= LEAST_PERIODS * period]


def _small_periods(words: np.ndarray) -> np.ndarray:
    found = _NONE
    for period in range(1, SMALL):
        rows = _stretches(words[:-period] == words[period:], period)
        for divisor in range(1, period):  # the same stretch at a smaller period
            if period % divisor == 0:
                known = found[found[:, 2] == divisor]
                at = np.searchsorted(known[:, 0], rows[:, 0], "right") - 1
                inside = (at >= 0) & (rows[:, 1] <= np.append(known[:, 1], 0)[at])
                rows = rows[~inside]
        found = np.concatenate((found, rows))
    return found


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, in two running minima over blocks."""
    n = len(values)
    blocks = np.concatenate((values, np.full(-n % width, _LAST))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def _selected(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose sequence of ``scale`` words has the smallest hash up to the position ``scale`` on, or ties with that of the latter."""
    masked = hashes.copy()
    small = runs[runs[:, 2] * LEAST_PERIODS <= scale]
    small = small[small[:, 1] - small[:, 0] >= scale]
    if len(small):  # sequences that repeat at a small period take no part
        masked[ragged(small[:, 0], small[:, 1] - small[:, 0] - scale + 1)] = _LAST
    if len(masked) <= scale:
        return np.zeros(0, np.int64)
    least = _least_of(masked, scale + 1)
    return np.flatnonzero((least != _LAST) & ((least == masked[: len(least)]) | (least == masked[scale:])))


def _extended(words: np.ndarray, start: np.ndarray, period: np.ndarray, scale: int) -> np.ndarray:
    """The longest stretches around ``[start, start + period + 2 * scale)`` that keep their period."""
    end = start + period + 2 * scale
    begins, moving = start.copy(), np.arange(len(start))
    while len(moving):
        at = begins[moving] - 1
        moving = moving[(at >= 0) & (words[at] == words[at + period[moving]])]
        begins[moving] -= 1
    moving = np.arange(len(start))
    while len(moving):
        at = np.minimum(end[moving], len(words) - 1)
        moving = moving[(end[moving] < len(words)) & (words[at] == words[at - period[moving]])]
        end[moving] += 1
    return np.stack((begins, end, period), axis=1)


def find_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``(start, end, period)`` of every run in texts that lie one after another in ``words``, in order.

    ``words`` has a number for each word, equal for equal words. Each text ends
    with a number of its own, which ``counts`` includes.
    """
    runs, scale = _small_periods(words), SMALL
    hashes = mixed(words.astype(np.uint64))
    for step in (1, 2):
        hashes = mixed(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]) if len(hashes) > step else hashes[:0]
    while (counts >= LEAST_PERIODS * scale).any():
        wider = mixed(hashes[:-scale] * np.uint64(0x9E3779B97F4A7C15) + hashes[scale:]) if len(hashes) > scale else hashes[:0]
        places = _selected(hashes, scale, runs)
        places = places[places < len(wider)]
        order = np.argsort(wider[places], kind="stable")
        near, far = places[order[:-1]], places[order[1:]]
        period = far - near
        proposed = (wider[near] == wider[far]) & (period >= scale) & (period < 2 * scale)
        near, period = near[proposed], period[proposed]
        if len(near):
            in_order = np.lexsort((near, period))
            near, period = near[in_order], period[in_order]
            # A run proposes its period once for every time round: extend the first of each chain only.
            chained = (np.diff(period, prepend=-1) == 0) & (np.diff(near, prepend=-1) <= period)
            first = np.flatnonzero(~chained)
            found = np.unique(_extended(words, near[first], period[first], scale), axis=0)
            runs = np.concatenate((runs, found[found[:, 1] - found[:, 0] >= LEAST_PERIODS * found[:, 2]]))
        hashes, scale = wider, 2 * scale
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _search(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """``(start, length, period)`` of all runs, the number for each text, and the texts with every run cut to its first period."""
    split = [t.encode().split() for t in texts]  # at space and the control characters from tab to carriage return
    counts = np.array([len(x) + 1 for x in split], np.int64)
    ends = np.cumsum(counts)
    words = np.zeros(int(counts.sum()), np.int64)
    own, numbers = np.ones(len(words), bool), _Numbers()
    own[ends - 1] = False
    words[own] = np.fromiter((numbers[w] for x in split for w in x), np.int64, int(own.sum()))
    words[~own] = len(numbers) + np.arange(len(texts))
    runs = find_runs(words, counts)
    text = np.searchsorted(ends, runs[:, 0], "right")
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
    np.add.at(marks, runs[:, 1], -1)
    kept = np.cumsum(marks[:-1]) == 0
    left = []
    for i, found in enumerate(np.bincount(text, minlength=len(texts)).tolist()):
        keep = compress(split[i], kept[ends[i] - counts[i] : ends[i] - 1].tolist()) if found else split[i]
        left.append(b" ".join(keep).decode())
    rows = np.stack((runs[:, 0] - (ends - counts)[text], runs[:, 1] - runs[:, 0], runs[:, 2]), axis=1)
    return rows, np.bincount(text, minlength=len(texts)), left


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists ``(start, length, period)``, in words counted from 0, by start
    and then period: stretches of LEAST_WORDS words and LEAST_PERIODS periods
    or more. Words are whatever stands between spaces and the control
    characters from tab to carriage return; case counts. ``collapsed`` has the
    words joined by single spaces, less those that lie in any run after its
    first period. Null and empty texts have no runs and collapse to an empty
    text. Repeated ids stay rows of their own; other columns are dropped.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    fields = ["start", "length", "period"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                runs, counts, left = _search(texts)
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                found = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], fields)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(offsets, found), pa.array(left, pa.string())], ["id", "runs", "collapsed"])

    run = "struct<start: bigint, length: bigint, period: bigint>"
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, runs array<{run}>, collapsed string").withColumnRenamed("id", id_col)
