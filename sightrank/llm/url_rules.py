"""URL rules matched all at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL, host before path. All globs are
packed into one row of machine words, a bit for each state, and one byte of a
URL moves every state of every glob: a shift enters the next state where the
byte fits, and the states at a ``*`` also keep the bytes they allow. Many URLs
go through the automaton together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.sources import table_path

ALLOW, BLOCK = "allow", "block"
#: (verdict, host, path): the host and its subdomains, and the paths that begin so.
SITE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
#: Hosts that are blocked where no site rule fits: ``*`` stands for any bytes and ``?`` for one character.
JUNK_HOSTS = ("*casino*", "*free-bets*", "*cheap-pills*")
#: URLs that go through the automaton together.
ROWS = 4_096


@dataclass(frozen=True)
class Glob:
    """A pattern for host and path as a whole.

    ``*`` stands for any bytes and ``?`` for one character; before the first
    ``/`` of the pattern neither leaves the host.
    """

    pattern: str
    #: Only a ``*`` at the start or the end is a wildcard.
    literal: bool = False


class GlobAutomaton:
    """Which of some globs fits a URL first, in the order given."""

    def __init__(self, globs: Sequence[Glob]):
        enter, stay, begin, final = [], [], [], []
        any_byte, later = np.ones(256, bool), np.arange(256) & 0xC0 == 0x80  # ``later``: all but a character's first byte
        in_host = np.arange(256) != ord("/")
        for glob in globs:
            begin.append(len(enter))
            enter.append(np.zeros(256, bool))
            stay.append(np.zeros(256, bool))
            inside, pattern = True, glob.pattern.encode()
            for k, byte in enumerate(pattern):
                if byte == ord("*") and (not glob.literal or k in (0, len(pattern) - 1)):
                    stay[-1] = stay[-1] | (in_host if inside else any_byte)
                    continue
                inside = inside and byte != ord("/")
                one = byte == ord("?") and not glob.literal
                enter.append(~later & (in_host if inside else any_byte) if one else np.arange(256) == byte)
                stay.append(later if one else np.zeros(256, bool))
            final.append(len(enter) - 1)
        self.words = -(-max(len(enter), 1) // 64)
        self.enter, self.stay = self._packed(enter), self._packed(stay)
        self.begin, self.final = self._marked(begin), self._marked(final)
        self.glob_of = np.zeros(self.words * 64, np.int64)
        self.glob_of[final] = np.arange(len(final))

    def _packed(self, states: list[np.ndarray]) -> np.ndarray:
        """For each byte a row of words with a bit for every state."""
        bits = np.zeros((256, self.words * 64), bool)
        if states:
            bits[:, : len(states)] = np.array(states).T
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")

    def _marked(self, states: list[int]) -> np.ndarray:
        bits = np.zeros(self.words * 64, bool)
        bits[states] = True
        return np.packbits(bits, bitorder="little").view("<u8")

    def first_match(self, urls: Sequence[str]) -> np.ndarray:
        """The number of the first glob that fits each URL as a whole; -1 for none."""
        out = np.full(len(urls), -1, np.int64)
        raw = [u.encode() for u in urls]
        longest_first = np.argsort([-len(u) for u in raw], kind="stable")
        for at in range(0, len(raw), ROWS):
            rows = longest_first[at : at + ROWS]
            out[rows] = self._run([raw[i] for i in rows.tolist()])
        return out

    def _run(self, urls: list[bytes]) -> np.ndarray:
        """``urls`` come with the longest first, so those still running are a prefix."""
        sizes = np.array([len(u) for u in urls])
        text, starts = np.frombuffer(b"".join(urls), np.uint8), np.cumsum(sizes) - sizes
        states = np.tile(self.begin, (len(urls), 1))
        for k in range(int(sizes[0])):
            n = int(np.searchsorted(-sizes, -k))
            byte, now = text[starts[:n] + k], states[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:n] = moved & self.enter[byte] | now & self.stay[byte]
        ends = np.unpackbits((states & self.final).view(np.uint8), axis=1, bitorder="little")
        return np.where(ends.any(axis=1), self.glob_of[ends.argmax(axis=1)], -1)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path. Both are empty for a null or a URL without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], junk_hosts: Sequence[str] = (), url_col: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    The longest rule that fits decides; of equally long ones the first given.
    Without one, ``rule`` is null, a host that fits a glob of ``junk_hosts``
    is blocked and any other URL allowed. Null, empty and odd URLs have an
    empty host and path, which no rule fits. Columns of ``pages`` that have
    the names of results are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    globs = [Glob(f"*.{host}{path}*", literal=True) for _, host, path in ranked]
    automaton = GlobAutomaton([*globs, *(Glob(f"{x}/*") for x in junk_hosts), *(Glob(x) for x in junk_hosts)])
    shared = pages.sparkSession.sparkContext.broadcast(automaton)

    @F.pandas_udf("int")
    def first_match(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in urls:
            yield pd.Series(shared.value.first_match(batch.tolist()), dtype="int32")

    host, path = split_url(pages[url_col])
    kept = [pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, host.alias("host"), path.alias("path"))
    found = split.withColumn("__found", first_match(F.concat(F.lit("."), "host", "path")))
    names = F.array(*[F.lit(h + p) for _, h, p in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(v) for v, _, _ in ranked], F.lit(BLOCK))
    place = F.least(F.col("__found"), F.lit(len(ranked)))
    return found.withColumns({
        "rule": F.when(place >= 0, F.get(names, place)),
        "verdict": F.when(place >= 0, F.get(verdicts, place)).otherwise(ALLOW),
    }).drop("__found")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, by the default rules."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, SITE_RULES, JUNK_HOSTS).select("page_id", "host", "path", "rule", "verdict")
