"""Per-word results kept between texts, so that each worker works out a repeated word once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_kept: list = [None, None, None]


def kept(make: Callable[[bytes], object], raw: bytes) -> object:
    """``make(raw)``, held for the worker's next tasks until another operator asks for its own.

    Workers live on between jobs, so tables of earlier operators would add up.
    """
    if _kept[:2] != [make, raw]:
        _kept[:] = None, None, None  # the old table goes before the new one comes
        _kept[:] = make, raw, make(raw)
    return _kept[2]


#: Text handed to one numpy pass, in characters: bounds a worker's memory whatever the batch holds.
SLICE_CHARS = 800_000


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every row, one row after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each consecutive run of ``lengths`` values; empty runs give 0."""
    totals = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(lengths)
    return totals[ends] - totals[ends - lengths]


class Slots(dict):
    """Numbers its keys from 0 in the order in which they are first asked for."""

    def __missing__(self, word):
        slot = self[word] = len(self)
        return slot


class WordTable:
    """Integer rows of words, worked out once per distinct word.

    ``resolve(words)`` returns the concatenated rows of some distinct words and
    the length of each row (a negative length marks a word for the caller and
    has no values). The table empties itself before it holds more than
    ``max_words`` words or ``max_chars`` characters, so memory is bounded and
    results never depend on what a worker has seen before.
    """

    def __init__(self, resolve: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_words: int = 400_000, max_chars: int = 16_000_000):
        self.resolve, self.max_words, self.max_chars = resolve, max_words, max_chars
        self._clear()

    def _clear(self) -> None:
        self.slots, self.chars, self.used = Slots(), 0, 0
        self.starts, self.lengths = np.zeros(1024, np.int64), np.zeros(1024, np.int32)
        self.values = np.zeros(4096, np.int32)

    def find(self, words: Sequence[str]) -> np.ndarray:
        """The slot of every word, resolving those not seen before."""
        if len(self.slots) > self.max_words or self.chars > self.max_chars:
            self._clear()
        known = len(self.slots)
        found = np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))
        if len(self.slots) > known:
            fresh = found >= known
            places, first = np.unique(found[fresh], return_index=True)
            where = np.flatnonzero(fresh)[first]
            new = [words[i] for i in where]
            values, lengths = self.resolve(new)
            self._add(known, values, lengths)
            self.chars += sum(map(len, new))
        return found

    def _add(self, known: int, values: np.ndarray, lengths: np.ndarray) -> None:
        n, used = known + len(lengths), self.used + len(values)
        if n > len(self.starts):
            self.starts, self.lengths = (np.resize(x, 2 * n) for x in (self.starts, self.lengths))
        if used > len(self.values):
            self.values = np.resize(self.values, 2 * used)
        self.lengths[known:n] = lengths
        lengths = np.maximum(lengths, 0)
        self.starts[known:n] = self.used + np.cumsum(lengths) - lengths
        self.values[self.used : used] = values
        self.used = used

    def rows(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated rows of some slots, and their lengths."""
        lengths = self.lengths[slots].astype(np.int64)
        return self.values[ragged(self.starts[slots], lengths)], lengths


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive parts of a batch with their texts (null: empty), each of about SLICE_CHARS."""
    texts = batch.column(column)
    start = size = 0
    sizes = texts.cast(pa.large_string()).cast(pa.large_binary())
    for i, n in enumerate(pc.binary_length(sizes).to_pylist()):
        size += n or 0
        if size > SLICE_CHARS:
            part = batch.slice(start, i + 1 - start)
            yield part, [x or "" for x in part.column(column).to_pylist()]
            start, size = i + 1, 0
    if start < batch.num_rows:
        part = batch.slice(start)
        yield part, [x or "" for x in part.column(column).to_pylist()]
    pa.default_memory_pool().release_unused()  # workers live on, and would keep the largest batch's memory
