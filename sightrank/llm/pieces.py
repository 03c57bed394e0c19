"""SentencePiece encoding and decoding by vectorised merge rounds.

All new words of a slice of texts are merged together: their characters lie in
one flat symbol array, every round takes the best pair of each segment,
merges all its leftmost occurrences at once and compacts the array, until no
pair is left. Decoding gathers the bytes of all ids in one step.
"""

from __future__ import annotations

import codecs
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sightrank.llm.words import WordTable, kept, ragged, row_sums, slices
from sightrank.sources import table_path

SPACE = "▁"
#: A character without a piece of its own is the symbol CHAR + its code point.
CHAR, WIDTH = 1 << 21, 1 << 22
NONE = np.iinfo(np.int32).max
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
MODEL = "piece_bpe_32k.model"


def _one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-byte", _one_byte)


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does for a BPE model.

    Takes models with byte fallback, the identity normaliser, a dummy prefix
    and no user-defined pieces; any other is refused.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        norm, pieces = spec.normalizer_spec, list(spec.pieces)
        kinds = np.array([p.type for p in pieces])
        if (
            spec.trainer_spec.model_type != spec.trainer_spec.BPE
            or not spec.trainer_spec.byte_fallback
            or spec.trainer_spec.treat_whitespace_as_suffix
            or norm.precompiled_charsmap
            or not norm.add_dummy_prefix
            or norm.remove_extra_whitespaces
            or not norm.escape_whitespaces
            or np.isin(kinds, (USER_DEFINED, UNUSED)).any()
        ):
            raise ValueError("needs a BPE model with byte fallback, a dummy prefix, no normalisation and no user-defined pieces")
        self.begin, self.end = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        self.ids = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
        scores = np.array([p.score for p in pieces])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.byte_ids = np.array([i for _, i in sorted((int(p.piece[1:-1], 16), i) for i, p in enumerate(pieces) if p.type == BYTE)], np.int32)

        pairs, inside = {}, set()
        for text, i in self.ids.items():
            inside.update(zip(text, text[1:]))
            for cut in range(1, len(text)):
                left, right = self._symbol(text[:cut]), self._symbol(text[cut:])
                if left is not None and right is not None:
                    pairs[left * WIDTH + right] = i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.inside = np.array(sorted(self._symbol(a) * WIDTH + self._symbol(b) for a, b in inside), np.int64)
        self.chars = np.arange(CHAR, CHAR + 0x110000, dtype=np.int32)
        for text, i in self.ids.items():
            if len(text) == 1:
                self.chars[ord(text)] = i
        self.chars[ord(" ")] = self.chars[ord(SPACE)]
        self.splits_at_spaces = not any(b == SPACE and a != SPACE for a, b in inside)

        surface = [b"" if p.type == CONTROL else bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else (spec.trainer_spec.unk_surface if p.type == UNKNOWN else p.piece.replace(SPACE, " ")).encode() for p in pieces]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_lengths = np.array([len(x) for x in surface], np.int64)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.table = WordTable(self._merge_words, max_words=200_000)

    def _symbol(self, text: str) -> int | None:
        return self.ids.get(text, CHAR + ord(text) if len(text) == 1 else None)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of the piece that each pair of symbols makes, or -1."""
        keys = left.astype(np.int64) * WIDTH + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ids[at], -1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        made = self._pair(left, right)
        return np.where(made < 0, NONE, self.rank[made])

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that already hold their leading spaces, and the number for each word."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.chars[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        if not len(symbols):
            return np.zeros(0, np.int32), sizes.astype(np.int32)
        word = np.repeat(np.arange(len(words)), sizes)
        # No piece holds these two characters side by side, so no merge ever joins them.
        keys = symbols[:-1].astype(np.int64) * WIDTH + symbols[1:]
        at = np.minimum(np.searchsorted(self.inside, keys), len(self.inside) - 1)
        first = np.concatenate(([True], (word[1:] != word[:-1]) | (self.inside[at] != keys)))
        segment = np.cumsum(first) - 1
        place = np.arange(len(symbols))
        final = symbols.copy()
        alive = np.ones(len(symbols), bool)

        ranks = np.full(len(symbols), NONE, np.int32)
        joined = np.flatnonzero(~first[1:])
        ranks[joined] = self._ranks(symbols[joined], symbols[joined + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(ranks, starts)
            open_ = best < NONE
            if not open_.all():
                keep = np.repeat(open_, lengths)
                gone = ~keep
                final[place[gone]] = symbols[gone]
                symbols, segment, place, ranks = (x[keep] for x in (symbols, segment, place, ranks))
                best, lengths = best[open_], lengths[open_]
                if not len(symbols):
                    break
            hit = np.flatnonzero(ranks == np.repeat(best, lengths))
            hit = self._leftmost(hit, symbols, segment, ranks)
            made = self._pair(symbols[hit], symbols[hit + 1])
            symbols[hit] = made
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            alive[place[hit + 1]] = False
            now = np.cumsum(keep)[hit] - 1
            symbols, segment, place, ranks = (x[keep] for x in (symbols, segment, place, ranks))
            for left in (now - 1, now):
                left = left[(left >= 0) & (left + 1 < len(symbols))]
                same = segment[left] == segment[left + 1]
                ranks[left[same]] = self._ranks(symbols[left[same]], symbols[left[same] + 1])
            last = now[(now + 1 == len(symbols)) | (segment[np.minimum(now + 1, len(symbols) - 1)] != segment[now])]
            ranks[last] = NONE
        return self._emit(final[alive], word[alive], len(words))

    def _leftmost(self, hit: np.ndarray, symbols: np.ndarray, segment: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Occurrences that can merge together; only the first of a segment where one merge could make a better pair."""
        run = np.concatenate(([True], hit[1:] != hit[:-1] + 1))
        begin = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
        hit = hit[(np.arange(len(hit)) - begin) % 2 == 0]
        of = segment[hit]
        again = np.concatenate(([False], of[1:] == of[:-1]))
        if not again.any():
            return hit
        many = np.isin(of, of[again])
        some, rank = hit[many], ranks[hit[many]]
        made = self._pair(symbols[some], symbols[some + 1])
        better = self._ranks(made, made) < rank
        before, after = np.maximum(some - 1, 0), np.minimum(some + 2, len(symbols) - 1)
        better |= (segment[before] == segment[some]) & (self._ranks(symbols[before], made) < rank)
        better |= (segment[after] == segment[some]) & (self._ranks(made, symbols[after]) < rank)
        return hit[~(again & np.isin(of, segment[some[better]]))]

    def _emit(self, symbols: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, with the UTF-8 bytes of characters that have no piece."""
        raw = symbols >= CHAR
        if raw.any():
            codes, which = np.unique(symbols[raw] - CHAR, return_inverse=True)
            spelt = [chr(c).encode("utf-8", "replace") for c in codes.tolist()]
            sizes = np.array([len(x) for x in spelt], np.int64)
            flat = self.byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]
            lengths = np.ones(len(symbols), np.int64)
            lengths[raw] = sizes[which]
            out = np.repeat(symbols, lengths)
            out[np.repeat(raw, lengths)] = flat[ragged((np.cumsum(sizes) - sizes)[which], sizes[which])]
            symbols, word = out, np.repeat(word, lengths)
        return symbols, np.bincount(word, minlength=words).astype(np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each with its begin and end id, and the number for each text."""
        plain = np.array([self.splits_at_spaces and bool(t) and SPACE not in t and "  " not in t and t[0] != " " and t[-1] != " " for t in texts], bool)
        words, counts = [], []
        for text in (t for t, simple in zip(texts, plain) if simple):
            own = text.split(" ")
            words += own
            counts.append(len(own))
        ids, lengths = self.table.rows(self.table.find(words))
        sizes = row_sums(lengths, np.array(counts, np.int64))
        if not plain.all():  # runs of spaces can merge with each other, so these texts stay whole
            more, own_sizes = self._merge_words([t for t, simple in zip(texts, plain) if not simple])
            order = np.argsort(np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain))))
            sizes = np.concatenate((sizes, own_sizes.astype(np.int64)))
            starts = np.cumsum(sizes) - sizes
            ids, sizes = np.concatenate((ids, more))[ragged(starts[order], sizes[order])], sizes[order]
        sizes = sizes + 2
        ends = np.cumsum(sizes)
        out = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
        inner = np.ones(len(out), bool)
        inner[ends - sizes] = inner[ends - 1] = False
        out[ends - sizes], out[ends - 1], out[inner] = self.begin, self.end, ids
        return out, sizes

    def _merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.merge([SPACE + w if w else w for w in words])

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """UTF-8 text of each consecutive run of ids."""
        lengths = self.surface_lengths[ids]
        flat = self.surface[ragged(self.surface_starts[ids], lengths)].tobytes()
        ends = np.cumsum(row_sums(lengths, sizes)).tolist()
        texts = []
        for start, end in zip([0, *ends], ends):
            raw = flat[start:end]
            raw = raw[1:] if raw[:1] == b" " else raw
            try:
                raw.decode()
            except UnicodeDecodeError:
                raw = raw.decode("utf-8", "one-byte").encode()
            texts.append(raw)
        return texts


def read_model(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def round_trip(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Returns one row per row of ``docs``: the id, ``n_tokens`` (with begin and
    end id), ``ids array<int>`` and ``decoded string``. A null text counts as
    empty and has the two outer ids. Rows with a null or repeated id are kept
    as they are; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept(PieceCodec, shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                ids, sizes = codec.encode(texts)
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                decoded = pa.array(codec.decode(ids, sizes), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), decoded], ["id", "n_tokens", "ids", "decoded"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, n_tokens bigint, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def piece_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``round_trip``, with the sha256 of ids and decoded text in place of both, so that neither leaves the task."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept(PieceCodec, shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                ids, sizes = codec.encode(texts)
                raw, ends = memoryview(ids.astype("<u4").tobytes()), (4 * np.cumsum(sizes)).tolist()
                of_ids = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip([0, *ends], ends)]
                of_text = [hashlib.sha256(x).hexdigest() for x in codec.decode(ids, sizes)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.array(of_ids), pa.array(of_text)], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return piece_digests(spark.read.parquet(table_path(tables_dir, "documents")), read_model(MODEL))
