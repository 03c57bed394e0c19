"""Removal of passages that an earlier text, or an earlier place, already has.

A passage is a run of whole lines. Every line starts a chunk, the shortest run
from it that is long enough to count, and ends another. Where a chunk begins
and ends depends on its own lines only, so a shared passage is covered by the
same chunks whatever stands around it. Of chunks that occur more than once
anywhere, the first stays; the lines of the others go once their bytes have
been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.operators.joins import broadcast_if_small
from sightrank.sources import table_path
from sightrank.sources.tables import checkpoint_root

#: Shorter runs of lines repeat by chance and stay.
LEAST_CHARS = 80
#: A single line counts as a passage from so many words on, or so many characters where words aren't spaced.
LINE_WORDS, LINE_CHARS = 50, 400


def line_chunks(text: Column, least_chars: int = LEAST_CHARS, upwards: bool = False) -> Column:
    """For each line in order, the chunk that starts with it; empty if the text ends before the chunk is long enough.

    ``upwards`` gives the chunks that end with each line, from the last line
    to the first and with their characters reversed. Long lines, which are
    chunks of their own, are then left out.
    """
    long_line = rf"(?:[^\S\n]*+\S++){{{LINE_WORDS}}}|[^\n]{{{LINE_CHARS}}}"
    several = rf"[^\n]{{{least_chars},}}+\n[^\n]*+|(?![^\n]{{{least_chars}}})(?s:.{{{least_chars},}}?)(?![^\n])"
    chunk = rf"(?!{long_line})(?:{several})" if upwards else rf"(?={long_line})[^\n]++|{several}"
    each_line = rf"(?<![^\n])(?=({chunk})|)[^\n]*+\n?+"
    return F.regexp_extract_all(F.reverse(text) if upwards else text, F.lit(each_line), 1)


def _placed_chunks(docs: DataFrame, least_chars: int) -> DataFrame:
    """``(id, version, start, end, chunk, hash)`` of all chunks of ``(id, version, text)``; start and end are line numbers."""
    ways = F.array(*[F.struct(F.lit(up).alias("up"), line_chunks(docs["text"], least_chars, up).alias("chunks")) for up in (False, True)])
    rows = docs.select("id", "version", F.inline(ways)).select("id", "version", "up", F.size("chunks").alias("lines"), F.posexplode("chunks").alias("place", "chunk"))
    more = F.octet_length("chunk") - F.octet_length(F.replace("chunk", F.lit("\n"), F.lit("")))
    start = F.when(F.col("up"), F.col("lines") - 1 - F.col("place") - more).otherwise(F.col("place"))
    return rows.where("chunk <> ''").select("id", "version", start.alias("start"), (start + more).alias("end"), "chunk", F.xxhash64("up", "chunk").alias("hash"))


def drop_repeated_chunks(docs: DataFrame, least_chars: int = LEAST_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the repeated passages of its texts, and ``removed_chunks``, how many repeated chunks each text has lost.

    A passage is a run of several lines with ``least_chars`` characters or
    more, or a single line of LINE_WORDS words or LINE_CHARS characters. The
    occurrence with the smallest id, then the first place in its text, stays.
    Every line that goes stays in one place at least. Null and empty texts
    come back as they are; a text that consists of repeated passages becomes
    empty. A row with a null id keeps its passages. Rows that share both id
    and text count as one. Different chunks with one hash all stay. A column
    named removed_chunks is replaced.
    """
    checkpoint_root(docs.sparkSession)
    version = F.xxhash64(docs[text_col])
    chunks = _placed_chunks(docs.select(docs[id_col].alias("id"), version.alias("version"), docs[text_col].alias("text")), least_chars)
    places = chunks.drop("chunk").checkpoint()
    repeated = places.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    repeated, _ = broadcast_if_small(repeated)
    place = F.struct("id", "version", "start", "end")
    same = (
        chunks.join(repeated, "hash", "left_semi")
        .groupBy("hash")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"), F.min(place).alias("first"))
        .where("low = high")
        .select("hash", "first")
    )
    same, _ = broadcast_if_small(same)
    gone = places.join(same, "hash").where(F.col("id").isNotNull() & ~place.eqNullSafe(F.col("first")))
    gone = gone.groupBy("id", "version").agg(F.collect_set(F.struct("start", "end", "hash")).alias("gone"))
    lines = F.flatten(F.transform("gone", lambda x: F.sequence(x["start"], x["end"])))
    gone, _ = broadcast_if_small(gone.select(F.col("id").alias("__id"), F.col("version").alias("__version"), F.array_distinct(lines).alias("__gone"), F.size("gone").alias("__n")))

    # Split before the join, so that a line is looked up by its number in a finished array.
    names = [c for c in docs.columns if c != "removed_chunks"]
    split = docs.select(*[F.split(docs[c], "\n", -1).alias(c) if c == text_col else docs[c] for c in names], version.alias("__of"))
    joined = split.join(gone, (split[id_col] == F.col("__id")) & (F.col("__of") == F.col("__version")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size(text_col) - 1), "__gone")
    kept = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.transform(left, lambda i: F.col(text_col)[i]))
    return joined.select(*[F.array_join(kept, "\n").alias(c) if c == text_col else F.col(c) for c in names], F.coalesce("__n", F.lit(0)).alias("removed_chunks"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return drop_repeated_chunks(spark.read.parquet(table_path(tables_dir, "documents")))
