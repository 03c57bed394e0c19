"""Language identification that weighs the text against what its page and host declare.

Four kinds of evidence meet by Bayes' rule: the likelihood of the text's
letter triples in every language, the language that the markup declares, the
suffix of the address, and the host. Triples are counted over all texts that
declare a language. Host priors come from grouped counts of declared
languages: a host's shares are smoothed by its suffix's, and those by the
shares of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightrank.llm.counters import packed, total_counts
from sightrank.llm.words import kept, row_sums, slices
from sightrank.operators.joins import broadcast_if_small
from sightrank.sources import table_path

#: Texts that must declare a language before others are compared with it. Where none has so many, one is enough.
LEAST_TEXTS = 10
#: What a text is called that is like none of the languages.
UNKNOWN = "und"
TRIPLES = 1 << 16
#: Neighbouring triples tell much the same, so each counts for less than a whole observation.
TRIPLE_WEIGHT = 0.3
#: Weight of a suffix's or of all texts' shares, in texts, when a host or suffix has few of its own.
SMOOTHING = 20.0
#: How often a declared language is the right one.
DECLARED_RIGHT = 0.9
UNKNOWN_PRIOR = 1e-6
_LETTER = np.zeros(256, np.uint32)
_LETTER[65:91] = _LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all letter triples with a letter in the middle, and how many each text has."""
    raw = [t.encode() for t in texts]
    letters = _LETTER[np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)]
    middle = np.flatnonzero(letters[1:-1]) + 1
    codes = letters[middle - 1] * np.uint32(0x9E3779B1) + letters[middle] * np.uint32(0x85EBCA77) + letters[middle + 1] * np.uint32(0xC2B2AE3D)
    bounds = np.cumsum([len(t) + 1 for t in raw]) + 1
    return codes >> np.uint32(16), np.diff(np.searchsorted(middle, bounds), prepend=0)


def declared_languages(docs: DataFrame, least: int = LEAST_TEXTS) -> list[str]:
    """The two-letter codes that at least ``least`` rows of ``docs`` name in ``declared``, in order. There are 676 codes at most."""
    counts = docs.where(F.col("declared").rlike("^[a-z]{2}$")).groupBy("declared").agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted(r["declared"] for r in counts if r["n"] >= least) or sorted(r["declared"] for r in counts)


def fit_text_model(docs: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """Log-likelihood of every triple in each language and, last, in no language, from all texts that declare one."""
    number = {name: i for i, name in enumerate(languages)}
    size = len(languages) * TRIPLES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for part, texts in slices(batch):
                codes, sizes = _triples(texts)
                language = np.array([number[x] for x in part.column("declared").to_pylist()])
                counts += np.bincount(np.repeat(language * TRIPLES, sizes) + codes, minlength=size)
        yield pa.RecordBatch.from_arrays([*packed(np.minimum(counts, 1 << 31))], ["chunk", "counts"])

    declared = docs.where(F.col("declared").isin(*languages)).select("text", "declared")
    counts = total_counts(declared.mapInArrow(count, "chunk int, counts binary"), size).reshape(-1, TRIPLES) + 0.1
    known = np.log(counts / counts.sum(axis=1, keepdims=True))
    return np.vstack((known, np.full(TRIPLES, -np.log(TRIPLES)))).astype(np.float32)


def _model(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.float32).reshape(-1, TRIPLES)


def host_priors(docs: DataFrame, languages: Sequence[str]) -> DataFrame:
    """``(host, prior)``: every host's share of each language, in their order, smoothed by its suffix and by all texts."""
    counts = [F.sum(F.when(F.col("declared") == x, 1).otherwise(0)).alias(x) for x in languages]
    hosts = docs.groupBy("suffix", "host").agg(*counts)
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(x).alias(f"suffix_{x}") for x in languages])
    everything = Window.partitionBy(F.lit(0))  # one row for each suffix
    total = lambda names: sum((F.col(n) for n in names), F.lit(0))
    overall = {f"all_{x}": F.sum(f"suffix_{x}").over(everything) for x in languages}
    suffixes = suffixes.withColumns(overall).withColumns({f"all_{x}": (F.col(f"all_{x}") + 1) / (total(f"all_{y}" for y in languages) + len(languages)) for x in languages})
    suffixes = suffixes.withColumns({f"suffix_{x}": (F.col(f"suffix_{x}") + SMOOTHING * F.col(f"all_{x}")) / (total(f"suffix_{y}" for y in languages) + SMOOTHING) for x in languages})
    shares = [(F.col(x) + SMOOTHING * F.col(f"suffix_{x}")) / (total(languages) + SMOOTHING) for x in languages]
    return hosts.join(suffixes, "suffix").select("host", F.array(*shares).alias("prior"))


def identify_languages(docs: DataFrame, text: Column, declared: Column | None = None, host: Column | None = None, keep: Sequence[str] | None = None, languages: Sequence[str] | None = None) -> DataFrame:
    """The ``keep`` columns of every row (all by default) with ``language`` and ``certainty``, its posterior probability.

    ``languages`` are those that enough of the rows declare, unless given.
    Without any, every text is of language ``und``.
    A text without letters, null or empty, is of language ``und`` with
    certainty 1, and so is one that resembles none of ``languages``, with its
    own certainty. A null or unlisted declaration says nothing. A null host is
    a host of its own. Columns that are named like the new ones are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("language", "certainty")]
    host = F.coalesce(F.lower(host), F.lit("")) if host is not None else F.lit("")
    declared = F.lower(F.substring(declared.cast("string"), 1, 2)) if declared is not None else F.lit(None).cast("string")
    evidence = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), text.alias("text"), declared.alias("declared"), host.alias("host"))
    slim = evidence.select("text", "declared", "host", F.substring_index("host", ".", -1).alias("suffix"))
    languages = declared_languages(slim) if languages is None else languages
    if not languages:
        return evidence.select("row.*", F.lit(UNKNOWN).alias("language"), F.lit(1.0).alias("certainty"))
    priors, _ = broadcast_if_small(host_priors(slim, languages))
    model = docs.sparkSession.sparkContext.broadcast(fit_text_model(slim, languages).tobytes())

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = kept(_model, model.value)
        for column in columns:
            found = [np.zeros((0, len(table)))]
            for _, texts in slices(pa.RecordBatch.from_arrays([column], ["text"])):
                codes, sizes = _triples(texts)
                found.append(np.stack([row_sums(row[codes].astype(np.float64), sizes) for row in table], axis=1) * TRIPLE_WEIGHT)
            flat = pa.array(np.concatenate(found).ravel())
            yield pa.FixedSizeListArray.from_arrays(flat, len(table)).cast(pa.list_(pa.float64()))

    # Only the text goes to Python and only the scores come back; the row stays in Spark.
    scored = evidence.select("row", "declared", "host", score("text").alias("scores")).join(priors, "host", "left")
    has_letters = F.col("scores")[0] < 0
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
    agrees = lambda x: F.when(F.col("declared").isin(*languages), F.when(F.col("declared") == x, DECLARED_RIGHT).otherwise(wrong)).otherwise(1.0)
    totals = [F.col("scores")[i] + F.log(F.coalesce(F.col("prior")[i], F.lit(1 / len(languages))) * agrees(x)) for i, x in enumerate(languages)]
    totals.append(F.col("scores")[len(languages)] + float(np.log(UNKNOWN_PRIOR)))
    chances = F.array(*[F.struct(t.alias("total"), F.lit(x).alias("language")) for t, x in zip(totals, [*languages, UNKNOWN])])
    scored = scored.select("row", has_letters.alias("has_letters"), chances.alias("chances")).withColumn("best", F.array_max("chances"))
    spread = F.aggregate("chances", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x["total"] - F.col("best.total")))
    return scored.select(
        "row.*",
        F.when(F.col("has_letters"), F.col("best.language")).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("has_letters"), 1 / spread).otherwise(1.0).alias("certainty"),
    )


def markup_language(html: Column) -> Column:
    """The language that a page's html element declares."""
    return F.nullif(F.regexp_extract(html, "(?i)<html[^>]*\\slang=[\"']?([a-z]+)", 1), F.lit(""))


def visible_text(html: Column) -> Column:
    """A page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, "(?is)<(script|style)\\b.*?</\\1>|<!--.*?-->|<[^>]*>", " ")


def page_and_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and web page, identified together.

    Documents declare theirs in ``lang`` and have their source as host. One
    of ``doc_id`` and ``page_id`` is null in each row.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).selectExpr("doc_id", "CAST(NULL AS BIGINT) AS page_id", "text", "lang AS declared", "source AS host")
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select(
        F.lit(None).cast("bigint").alias("doc_id"), F.col("page_id").cast("bigint"), visible_text(F.col("html")).alias("text"),
        markup_language(F.col("html")).alias("declared"), F.regexp_extract("url", "^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1).alias("host"),
    )
    rows = docs.union(pages)
    return identify_languages(rows, rows["text"], rows["declared"], rows["host"], keep=["doc_id", "page_id", "declared", "host"])
