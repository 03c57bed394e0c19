"""URL rules, periodic runs and prefix tries against brute force. All URLs, texts and chat turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from sightrank.llm import prefix_trie, runs, url_rules

ODD_URLS = [
    None, "", "no address", "://", "http://", "https://Example.ORG/en/1x", "http://notexample.org/es/", "http://a.example.org/es/?q=1", "http://org",
    "http://org/", "http://x.com/a.org/fr/", "HTTP://a.b.com/fr/é漢", "http://shop.com/FR/", "http://com/fr/x://org/", "ftp://user:1@free-bets.net#/", "http://é.org/" + "y" * 3000,
]


def test_site_rules_equal_a_plain_reading(spark):
    draw = random.Random(1)
    urls = ODD_URLS + ["".join(draw.choice(["http", "://", "example.", "a.", "org", "com", "/", "/es/", "/en/1", "/fr/", "/de/", "?", "#", "Casino"]) for _ in range(9)) for _ in range(600)]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id bigint, url string, rule string").repartition(3)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.SITE_RULES, url_rules.JUNK_HOSTS).collect()}
    for i, url in enumerate(urls):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
        host = re.sub("[A-Z]+", lambda m: m.group().lower(), host)
        fits = [(len(h + p), h + p, v) for v, h, p in url_rules.SITE_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        junk = any(word in host for word in ("casino", "free-bets", "cheap-pills"))
        want = max(fits, default=(0, None, "block" if junk else "allow"))[1:]
        assert got[i] == (host, path, *want), url


def test_many_globs_equal_regular_expressions():
    draw = random.Random(2)
    text = lambda symbols, n: "".join(draw.choice(symbols) for _ in range(draw.randrange(n)))
    globs = [text("ab.é*?/", 9) for _ in range(120)]
    urls = [text("ab.é/", 14) for _ in range(700)]
    found = url_rules.GlobAutomaton([url_rules.Glob(g) for g in globs]).first_match(urls)
    rules = []
    for glob in globs:
        host, slash, path = glob.partition("/")
        parts = [re.escape(x).replace(r"\*", star).replace(r"\?", one) for x, star, one in ((host, "[^/]*", "[^/]"), (slash + path, ".*", "."))]
        rules.append(re.compile("".join(parts), re.S))
    for url, i in zip(urls, found.tolist()):
        assert i == next((k for k, rule in enumerate(rules) if rule.fullmatch(url)), -1), url


def runs_by_hand(words):
    """Every run, by trying all periods."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q) and not any(words[start + d : end] == words[start : end - d] for d in range(1, q)):
                found.add((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    draw, texts = random.Random(3), [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é\u00a0x " * 40, "no " * 20000, "漢字\t\n" * 7]
    for _ in range(150):
        words, size = [], draw.choice([1, 2, 3, 50])
        for _ in range(draw.randrange(6)):
            loop = [f"w{draw.randrange(size)}" for _ in range(draw.randrange(1, 25))]
            words += (loop * 9)[: draw.randrange(1, 7 * len(loop) + 1)]
        texts.append(draw.choice([" ", "\t", "\r\n "]).join(words))
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string").repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in runs.collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = [(0, 20000, 1)] if text == "no " * 20000 else runs_by_hand(words)
        gone = {k for start, length, q in want for k in range(start + q, start + length)}
        assert got[i] == (want, " ".join(w for k, w in enumerate(words) if k not in gone)), i


@pytest.mark.parametrize("limits", [{}, {"large": 3, "piece": 40}])
def test_prefix_trie_equals_brute_force(spark, limits):
    draw = random.Random(4)
    chats = {c: [(draw.choice(["user", None]), draw.choice(["hi", "", None, "go on", "漢字"])) for _ in range(draw.randrange(9))] for c in range(90)}
    chats[7] = [("user", "again")] * 300
    chats |= {c: chats[7][:250] for c in range(200, 210)}
    rows = [(c, k or None, role, text, 1) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int").repartition(5)
    trie = prefix_trie.build_trie(turns, spark.createDataFrame([(c,) for c in chats], "conv_id bigint"), **limits)
    members = {}
    for c, turns in chats.items():
        plain = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(plain) + 1):
            members.setdefault(plain[:d], []).append(c)
    children, leaves, saved = {}, {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children.get(prefix, [])
        leaves[prefix] = sum(leaves[x] for x in below) or 1
        saved[prefix] = sum(saved[x] for x in below) + (len(members[prefix]) - 1) * len(prefix[-1][1] if prefix else "")
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    want = {
        (min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), len(children.get(p, [])), leaves[p], saved[p]) for p, m in members.items()
    }
    names = {r.node: (r.conv_id, r.depth) for r in trie.nodes.collect()}
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars) for r in trie.nodes.collect()}
    assert got == want and len(names) == len(want)
    ends = {r.conv_id: names[r.node] for r in trie.ends.collect()}
    assert ends == {c: (min(members[tuple((x or "", y or "") for x, y in turns)]), len(turns)) for c, turns in chats.items()}


def test_empty_inputs(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    trie = prefix_trie.build_trie(turns)
    pages = spark.createDataFrame([], "page_id bigint, url string")
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    for found in (trie.nodes, trie.ends, url_rules.judge_urls(pages, url_rules.SITE_RULES), runs.collapse_runs(docs)):
        assert found.count() == 0
