"""Token-id files: every document's ids in ORC, ordered by document id.

ORC stores the integer ids with run-length encoding, keeps minimum and maximum
document id for each stripe and row group, and a Bloom filter on the document
id, so a reader takes stripes in parallel and skips those without its ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sightrank.llm.pieces import read_model
from sightrank.llm.words import Slots, WordTable, kept, ragged, row_sums, slices
from sightrank.sources import shared_scratch_path, table_path
from sightrank.sources.tables import checkpoint_root

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: How a byte-level vocabulary writes a space.
SPACE = "Ġ"
#: Characters of plain words: Latin letters, digits and signs, without those of contractions and special strings.
_PLAIN = "!-&(-;=-~À-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f"[{_PLAIN}]+(?:\n[{_PLAIN}]+)*")
#: What the usual pattern cuts plain words into.
PIECE = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+|\n| ?[^ \nA-Za-zÀ-ÖØ-öø-ÿ0-9]+")
#: Rows for each entry of the row index and its Bloom filter.
INDEX_ROWS = 1_000
#: Text bytes for each output file, so that a file holds a few stripes.
FILE_BYTES = 32_000_000


class WordEncoder:
    """The library's ids of a text, from the ids of its words.

    Byte-level vocabularies with the usual pattern never join a character to
    a single space that follows it, so a text falls apart at such spaces. The
    library encodes each new word once, and a text with other runs of white
    space around a space as a whole. Plain words go to its model piece by
    piece, which takes half the time of its way through a text.
    """

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        by_id = {i: token for token, i in self.tokenizer.get_vocab().items()}
        self.model = self.tokenizer.model
        signs = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.byte_names = np.arange(256, dtype="<u4")
        others = np.setdiff1d(np.arange(256), signs)
        self.byte_names[others[1:]] = 256 + np.arange(1, len(others))  # byte 0 separates pieces
        self.after_space = np.array([by_id.get(i, "").startswith(SPACE) for i in range(max(by_id) + 1)])
        self.table = WordTable(self._encode_new, max_words=450_000)

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def _after_spaces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that each follow a space, read as one text: every word's first id, and no other, begins with the space."""
        ids, _ = self._library([" " + " ".join(words)] if words else [])
        starts = np.flatnonzero(self.after_space[ids])
        if len(starts) != len(words):
            return self._library([" " + w for w in words])
        return ids, np.diff(starts, append=len(ids))

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words that each follow a space."""
        slots = Slots()
        places = [slots[x] for x in PIECE.findall(" " + " ".join(words))] if words else []
        raw = np.frombuffer("\0".join(slots).encode(), np.uint8)
        found = list(map(self.model.tokenize, self.byte_names[raw].tobytes().decode("utf-32-le").split("\0") if words else []))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts, places = np.cumsum(sizes) - sizes, np.array(places, np.int64)
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(found)), np.int32)[ragged(starts[places], sizes[places])]
        return ids, np.diff(np.flatnonzero(self.after_space[ids]), append=len(ids))

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A word that begins with a space opens its text; any other follows a space. Length -1: the text must stay whole."""
        plain = np.array([x is not None for x in map(PLAIN_WORD.fullmatch, words)], bool)
        rest = [words[i] for i in np.flatnonzero(~plain).tolist()]
        opens, whole = np.zeros((2, len(words)), bool)
        opens[~plain] = [w[:1] == " " for w in rest]
        whole[~plain] = [not w or w[w[0] == " " :] != w[w[0] == " " :].strip() for w in rest]
        lengths, found = np.where(whole, -1, 0), []
        readers = (plain, self._plain), (opens & ~whole, lambda own: self._library([w[1:] for w in own])), (~(opens | whole | plain), self._after_spaces)
        for chosen, read in readers:
            at = np.flatnonzero(chosen)
            own, lengths[at] = read([words[i] for i in at.tolist()])
            found.append((at, own))
        sizes = np.maximum(lengths, 0)
        starts = np.cumsum(sizes) - sizes
        ids = np.zeros(int(sizes.sum()), np.int32)
        for at, own in found:
            ids[ragged(starts[at], sizes[at])] = own
        return ids, lengths

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each closed by ``end_id``, and the number for each text."""
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()  # a word is looked up once for all its places
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        found = self.table.find([*words, *(" " + text.partition(" ")[0] for text in texts)])
        slots = found[coded.indices.to_numpy()]
        slots[np.cumsum(counts) - counts] = found[len(words) :]
        whole = row_sums(self.table.lengths[slots] < 0, counts) > 0
        ids, lengths = self.table.rows(slots[~np.repeat(whole, counts)])
        sizes = np.zeros(len(texts), np.int64)
        sizes[~whole] = row_sums(lengths, counts[~whole])
        more, sizes[whole] = self._library([texts[i] for i in np.flatnonzero(whole)])
        ends = np.cumsum(sizes + 1)
        out = np.full(int(ends[-1]) if len(ends) else 0, end_id, np.int32)
        starts = ends - sizes - 1
        out[ragged(starts[~whole], sizes[~whole])] = ids
        out[ragged(starts[whole], sizes[whole])] = more
        return out, sizes + 1


def encode_texts(docs: DataFrame, vocabulary: bytes, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens array<int>)`` for every row, in the order of each partition. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(WordEncoder, shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                ids, sizes = encoder.encode(texts, end_id)
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(offsets, pa.array(ids))], ["id", "tokens"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>").withColumnRenamed("id", id_col)


def write_token_files(docs: DataFrame, path: str, vocabulary: bytes, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``(id, part, tokens)`` to ORC files whose ids ascend within and between files.

    ``part`` numbers the files' id ranges. Rows with a null id come first, and
    rows that share an id are ordered by their text. An empty table gives a
    folder without rows.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["id", F.xxhash64("text")]
    ranged = rows.repartitionByRange(1 + size // FILE_BYTES, *order).sortWithinPartitions(*order)
    encoded = encode_texts(ranged, vocabulary, end_id, "id", "text")
    (
        encoded.select("id", F.spark_partition_id().alias("part"), "tokens")
        .write.option("orc.create.index", "true")
        .option("orc.row.index.stride", INDEX_ROWS)
        .option("orc.bloom.filter.columns", "id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Read token files; a condition on ``id`` skips the stripes and row groups that can't hold it."""
    files = spark.read.schema("id bigint, part int, tokens array<int>").orc(path)
    return files if where is None else files.where(where)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        raw = memoryview(tokens.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes())
        sizes = pc.list_value_length(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = (4 * np.cumsum(sizes)).tolist()
        sums = [zlib.crc32(raw[a:b]) for a, b in zip([0, *ends], ends)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), pa.array(sizes), pa.array(sums, pa.int64())], ["id", "part", "n_tokens", "ids_crc32"])


def token_file_index(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Where each document lies in the stream of all ids: its id, ``start``, ``n_tokens`` and ``ids_crc32``.

    The tokens before a part come from one total for each part, so no task
    runs through all documents. The files are read once, and their sums are
    kept in the checkpoint folder.
    """
    checkpoint_root(files.sparkSession)
    rows = files.mapInArrow(_checksums, "id bigint, part int, n_tokens bigint, ids_crc32 bigint").checkpoint()
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(offsets), "part").select(
        F.col("id").alias(id_col), (F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents to shared storage and index them from what was written."""
    path = shared_scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), path, read_model(VOCABULARY))
    return token_file_index(read_token_files(spark, path))
