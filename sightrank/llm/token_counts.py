"""Token counts by heap-and-linked-list byte-pair merging, without building any token ids.

A word's symbols form a linked list and its adjacent pairs a heap by merge
rank. Popping the best pair joins two symbols and pushes the new neighbours;
the count is the number of first symbols less the number of merges. Each
worker merges a repeated word once.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from sightrank.llm.pieces import read_model
from sightrank.llm.words import WordTable, kept, row_sums, slices
from sightrank.sources import table_path

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def _printable_bytes() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the tokenizers library does for a byte-level BPE with word ends.

    Takes vocabularies that lower-case their text, drop white space and split
    words by one pattern. Special strings inside a text count as one token.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        model, steps = spec["model"], [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or (split.get("behavior"), split.get("invert")) != ("Removed", True):
            raise ValueError("needs a BPE vocabulary that lower-cases text and keeps only what its pattern matches")
        self.end = model["end_of_word_suffix"] or ""
        self.bytes = _printable_bytes()
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        names = {}
        number = lambda text: names.setdefault(text, len(names))
        self.merges = {(number(a), number(b)): (rank, number(a + b)) for rank, (a, b) in enumerate(pairs)}
        self.first = [number(c) for c in self.bytes]
        self.last = [number(c + self.end) for c in self.bytes]
        self.pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = regex.compile("|".join(regex.escape(x["content"]) for x in spec["added_tokens"]) or r"(?!)")
        self.table = WordTable(self._count_new, max_words=1_000_000)

    def merged_length(self, word: str) -> int:
        """Number of tokens of one word."""
        raw = word.encode("utf-8", "replace")
        symbols = [self.first[b] for b in raw]
        symbols[-1] = self.last[raw[-1]]
        merges, n = self.merges, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = []
        for i in range(n - 1):
            found = merges.get((symbols[i], symbols[i + 1]))
            if found:
                heap.append((found[0], i, found[1]))
        heapq.heapify(heap)
        count = n
        while heap:
            rank, i, made = heapq.heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= n or merges.get((symbols[i], symbols[j]), (-1,))[0] != rank:
                continue  # one of the two symbols has merged since
            symbols[i], symbols[j] = made, -1
            count -= 1
            j = after[i] = after[j]
            if j < n:
                before[j] = i
                found = merges.get((made, symbols[j]))
                if found:
                    heapq.heappush(heap, (found[0], i, found[1]))
            h = before[i]
            if h >= 0:
                found = merges.get((symbols[h], made))
                if found:
                    heapq.heappush(heap, (found[0], h, found[1]))
        return count

    def count_words(self, text: str) -> int:
        """Tokens of a text without special strings."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return sum(map(self.merged_length, self.pattern.findall(text.lower())))

    def _count_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.fromiter(map(self.count_words, words), np.int32, len(words))
        return counts, np.ones(len(words), np.int32)

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        words, sizes, more = [], [], []
        for text in texts:
            specials = 0
            if "<|" in text or self.special.search(text):
                text, specials = self.special.subn(" ", text)
            own = text.split(" ")
            words += own
            sizes.append(len(own))
            more.append(specials)
        slots = self.table.find(words)
        return row_sums(self.table.values[slots].astype(np.int64), np.array(sizes, np.int64)) + np.array(more, np.int64)


def count_tokens(docs: DataFrame, vocabulary: bytes, limit: int = CONTEXT_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every text, and whether it is over ``limit``.

    Returns one row per row of ``docs``: the id, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit``. A null or empty text has no bytes and no
    tokens. Rows with a null or repeated id stay; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept(TokenCounter, shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                counts = counter.count(texts)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_bytes"), pa.array(counts), pa.array(counts > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    text = docs[text_col]
    rows = docs.select(docs[id_col].alias("id"), text.alias("text")).selectExpr("id", "coalesce(octet_length(text), 0) + 0L AS n_bytes", "text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, to plan context windows and budgets."""
    return count_tokens(spark.read.parquet(table_path(tables_dir, "documents")), read_model(VOCABULARY))
