"""Document fingerprints that subtract: invertible Bloom lookup sketches of paragraph digests.

Each paragraph's digest falls into three cells of a small table, which holds
the exclusive or of its digests. Taking one table from another leaves only
the digests that differ between both texts. Peeling recovers them: a cell with
one digest is known by the checksum inside the digest, and taking that digest
out of its other cells opens further ones. Where too many digests differ,
both texts are sketched again in pages of cells that grow until each page peels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.operators.joins import broadcast_if_small
from sightrank.operators.numbering import number_rows
from sightrank.sources import table_path
from sightrank.sources.tables import checkpoint_root

#: Longer paragraphs count as several, cut after so many words.
PARAGRAPH_WORDS = 16
#: Cells in each of a fingerprint's three rows.
WIDTH = 8
#: Digests of both texts for each page of a retry, and the row widths it tries.
PAGE_DIGESTS, RETRY_WIDTHS = 8, (8, 32, 512)
_PEELS = 12
#: Low bits of a digest that check the others.
CHECK_BITS = 28


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, not at every place that reads it."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs: 36 bits of hash over 28 bits of checksum."""
    paragraph = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"(?:[^\s]+[ \t]*){{1,{PARAGRAPH_WORDS}}}"), F.lit(0))
    return F.array_distinct(F.transform(paragraph, lambda p: _signed(F.shiftrightunsigned(F.xxhash64(p), CHECK_BITS))))


def _signed(high: Column) -> Column:
    return F.shiftleft(high, CHECK_BITS).bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))


def _is_digest(cell: Column, place: Column, width: int) -> Column:
    """Whether a cell holds a single digest: the checksum is right, and the digest belongs here."""
    here = _column_of(cell, (place / width).cast("int"), width) == place % width
    return (cell != 0) & here & (cell == _signed(F.shiftrightunsigned(cell, CHECK_BITS)))


def _xor(values: Column, start: Column) -> Column:
    return F.aggregate(values, start, lambda total, value: total.bitwiseXOR(value))


def _column_of(digest: Column, row: Column | int, width: int) -> Column:
    """Where in a row of cells the digest falls; rows use different bits. ``width`` is a power of two, at most 4096."""
    shift = row * 12 + CHECK_BITS
    return F.call_function("shiftrightunsigned", digest, F.lit(shift)).bitwiseAND(F.lit(width - 1))


def sketch(digests: Column, width: int = WIDTH) -> Column:
    """The three rows of cells that hold these digests."""
    zero, columns = F.lit(0).cast("bigint"), F.sequence(F.lit(0), F.lit(width - 1))

    def row(number: int) -> Column:
        return F.transform(columns, lambda c: _xor(F.filter(digests, lambda d: _column_of(d, number, width) == c), zero))

    return F.concat(row(0), row(1), row(2))


def subtract(one: Column, other: Column) -> Column:
    """The table of the digests that only one of two tables holds."""
    return F.zip_with(one, other, lambda a, b: a.bitwiseXOR(b))


def peel(table: Column, width: int) -> Column:
    """How many digests a table holds, or null if it doesn't come apart."""

    def step(state: Column, _: Column) -> Column:
        def take(single: Column) -> Column:
            left = F.transform(state["cells"], lambda cell, i: _xor(F.filter(single, lambda d: _column_of(d, (i / width).cast("int"), width) == i % width), cell))
            return F.when(F.size(single) == 0, state).otherwise(F.struct(left.alias("cells"), (state["found"] + F.size(single)).alias("found")))

        return _let(F.array_distinct(F.filter(state["cells"], lambda cell, i: _is_digest(cell, i, width))), take)

    start = F.struct(table.alias("cells"), F.lit(0).alias("found"))
    finish = lambda state: F.when(F.forall(state["cells"], lambda cell: cell == 0), state["found"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(_PEELS)), start, step, finish)


def _differing(one: Column, other: Column) -> Column:
    """How many digests differ between two texts, page by page, in tables that grow where they don't peel."""
    pages = F.ceil((F.size(one) + F.size(other)) / PAGE_DIGESTS).cast("bigint")

    def count(page: Column) -> Column:
        own = lambda digests: F.filter(digests, lambda d: F.pmod(F.xxhash64(d), pages) == page)
        tried = lambda a, b: F.coalesce(*[peel(subtract(sketch(a, w), sketch(b, w)), w) for w in RETRY_WIDTHS], F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))
        return _let(own(one), lambda a: _let(own(other), lambda b: tried(a, b)))

    return F.aggregate(F.sequence(F.lit(1).cast("bigint"), pages), F.lit(0), lambda total, page: total + count(page - 1))


def likeness(one: Column, other: Column) -> Column:
    """Shared part of two texts' paragraphs, 0 to 1, from structs of their ``digests`` and sketched ``cells``. Two empty texts are alike."""
    total = F.size(one["digests"]) + F.size(other["digests"])
    differ = F.coalesce(peel(subtract(one["cells"], other["cells"]), WIDTH), _differing(one["digests"], other["digests"]))
    return F.when(total == 0, 1.0).otherwise(_let(differ, lambda d: (total - d) / (total + d)))


def described(text: Column) -> Column:
    """A text's ``digests`` and the ``cells`` of its fingerprint."""
    return _let(paragraph_digests(text), lambda d: F.struct(d.alias("digests"), sketch(d).alias("cells")))


def as_text(description: Column) -> Column:
    """A fingerprint as text: the number of digests and the cells in hexadecimal."""
    return F.concat_ws("-", F.size(description["digests"]).cast("string"), F.array_join(F.transform(description["cells"], lambda c: F.lower(F.hex(c))), "."))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edit of it, and compare both, and the text with the next one.

    The edit replaces the last quarter of the characters, rounded down, by as
    many first characters of the next text in the order of ids, the first
    following the last. Returns one row per row of ``docs``: the id,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. A null text counts as empty. Of rows
    that share an id, the one with the smallest text is the next text of
    others. A row with a null id is followed by an empty text. Other columns
    are dropped.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    ids = rows.where("id IS NOT NULL").groupBy("id").agg(F.max(F.char_length("text")).alias("longest"))
    placed = number_rows(ids, [F.col("id")], "place")
    last = placed.count()
    after = placed.select((F.col("place") % F.lit(last) + 1).alias("place"), F.col("id").alias("before"), F.floor(F.col("longest") / 4).cast("int").alias("needed"))
    after, _ = broadcast_if_small(placed.select("id", "place").join(after, "place").select("id", "before", "needed"))

    follower = F.struct(F.col("text").substr(F.lit(1), F.col("needed")).alias("head"), described(F.col("text")).alias("description"))
    following = rows.join(after, "id").select(F.col("before").alias("id"), follower.alias("next")).groupBy("id").agg(F.min("next").alias("next"))
    joined = rows.join(following, "id", "left").withColumn("n_chars", F.char_length("text").cast("bigint"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.col("n_chars").cast("int") - quarter), F.coalesce(F.col("next.head").substr(F.lit(1), quarter), F.lit("")))

    def compare(own: Column, edit: Column) -> Column:
        none = F.struct(F.array().cast("array<bigint>").alias("digests"), F.array_repeat(F.lit(0).cast("bigint"), 3 * WIDTH).alias("cells"))
        return F.struct(
            as_text(own).alias("fingerprint"),
            as_text(edit).alias("edited_fingerprint"),
            likeness(own, edit).alias("near_edited"),
            likeness(own, F.coalesce(F.col("next.description"), none)).alias("near_next"),
        )

    def outcome(text: Column) -> Column:
        compared = _let(described(F.col("text")), lambda own: _let(described(text), lambda edit: compare(own, edit)))
        return F.struct(F.sha2(text, 256).alias("edited_sha256"), compared.alias("compared"))

    result = joined.select("id", "n_chars", F.explode(F.transform(F.array(edited), outcome)).alias("outcome"))
    return result.select(F.col("id").alias(id_col), "n_chars", "outcome.edited_sha256", "outcome.compared.*")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return compare_with_edits(spark.read.parquet(table_path(tables_dir, "documents")))
