"""Corpus operators against the tokenizer libraries and brute force. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import weakref
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from sightrank.llm import exact_dedup, fingerprints, fuse_filter, language, line_chunks, mixing, ngram_join, pieces, token_counts, token_files, toxicity
from sightrank.llm.words import kept

ODD = [
    None, "", " ", "   two  spaces ", "\n\n", "a", "aaaa" * 400, "x\ty\r\nz", "漢字 かな 🎉", "naïve café é", "\0nul", "▁ ▁▁x",
    "it's 1234 I'LL", "<|endoftext|> and <|startoftext|>", "ΟΔΟΣ Σ", "word " * 3000, "no" * 20000,
]
DDL = "doc_id bigint, text string, lang string, source string, score double, id string"


def documents(spark, texts):
    """One row for each text, with columns whose names could clash with an operator's own."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DDL).repartition(3)


def words(seed, n, size=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(size)}" for _ in range(n)]


def test_pieces_equal_the_library(spark):
    import sentencepiece

    model = pieces.read_model(pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice("the an  in▁\n.é漢0") for _ in range(draw.randrange(80))) for _ in range(400)]
    got = {r.doc_id: r for r in pieces.round_trip(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert (got[i].ids, got[i].decoded, got[i].n_tokens) == (want, library.decode(want), len(want)), repr(text)


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    vocabulary = pieces.read_model(token_counts.VOCABULARY)
    library = Tokenizer.from_str(vocabulary.decode())
    got = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, ODD), vocabulary, limit=2).collect()}
    for i, text in enumerate(ODD):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (want, len((text or "").encode()), want > 2), repr(text)


def test_worker_holds_one_table_at_a_time():
    first = kept(np.frombuffer, bytes(8))
    gone = weakref.ref(first)
    assert kept(np.frombuffer, bytes(8)) is first
    del first
    assert kept(bytearray, bytes(8)) == bytes(8) and gone() is None


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    vocabulary = pieces.read_model(token_files.VOCABULARY)
    library = Tokenizer.from_str(vocabulary.decode())
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(documents(spark, ODD), path, vocabulary)
    files = token_files.read_token_files(spark, path)
    start = 0
    for i, row in enumerate(token_files.token_file_index(files).orderBy("doc_id").collect()):
        ids = [*library.encode(ODD[i] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [r.id for r in token_files.read_token_files(spark, path, F.col("id") == 3).collect()] == [3]


def test_words_of_all_kinds_encode_as_in_the_library():
    from tokenizers import Tokenizer

    vocabulary = pieces.read_model(token_files.VOCABULARY)
    library, draw = Tokenizer.from_str(vocabulary.decode()), random.Random(8)
    signs = [*"aZé9ß×÷µªº²_'<|>.,!-~", "the", "'ll", "\n", "\n\n", "\t", "\r", "\xa0", "\xad", "\x85", "\0", " ", " ", "漢", "<|endoftext|>"]
    texts = [f"{a}{b}" for a in map(chr, range(384)) for b in ("x", "\n7", " !")]
    texts = [*texts, *("".join(draw.choice(signs) for _ in range(draw.randrange(30))) for _ in range(3000))]
    ids, sizes = token_files.WordEncoder(vocabulary).encode([f"{t[:1]} {t}" for t in texts], 2)
    for text, own in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert own.tolist() == [*library.encode(f"{text[:1]} {text}", add_special_tokens=False).ids, 2], repr(text)


def test_token_files_are_read_once(spark, scratch):
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(documents(spark, ODD), path, pieces.read_model(token_files.VOCABULARY))
    index = token_files.token_file_index(token_files.read_token_files(spark, path))
    assert index.count() == len(ODD) and index.inputFiles() == []


def linked(texts):
    """Number of 5-word shingles and smallest text reachable by links of 75 % likeness, by brute force."""
    sets = []
    for text in texts:
        own = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 120)
    texts = [*ODD, " ".join(base), " ".join(base).upper(), *(" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(0, 120, 4))]
    texts += [" ".join(base[:40] + words(s, 80)) for s in range(5, 15)]  # share a passage only
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == linked(texts)


def test_large_group_of_near_copies_is_settled_by_few_pairs(spark, monkeypatch):
    draw, base, compared = random.Random(4), words(2, 150), []
    exact = ngram_join._exact_links
    monkeypatch.setattr(ngram_join, "MEETING", 32)
    monkeypatch.setattr(ngram_join, "_exact_links", lambda pairs, *more: compared.append(pairs.count()) or exact(pairs, *more))
    texts = [" ".join(w if draw.random() > rate else f"x{draw.randrange(10**6)}" for w in base) for rate in (0.01, 0.02, 0.05) for _ in range(25)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == linked(texts) and len(set(r for _, r in got.values())) > 5
    assert sum(compared) < 4 * len(texts)


def test_near_copies_that_share_many_shingles_meet_once(spark, monkeypatch):
    draw, base, passed_on = random.Random(6), words(3, 150), []
    apply = GroupedData.applyInArrow

    def counted(groups, compare, schema):
        rows = apply(groups, compare, schema)
        passed_on.append(rows.count() if "room" in schema else 0)
        return rows

    monkeypatch.setattr(ngram_join, "MEETING", 16)
    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    texts = [" ".join(w if draw.random() > 0.02 else f"x{draw.randrange(10**6)}" for w in base) for _ in range(60)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == linked(texts)
    assert 0 < sum(passed_on) < 10 * len(texts)


def test_large_sets_at_the_limit_share_a_sample():
    draw, n = np.random.default_rng(5), 4000
    for _ in range(15):  # 324 common shingles of 432 are 75 %
        common, *own = (draw.integers(0, 1 << 64, (n, k), dtype=np.uint64) for k in (324, 54, 54))
        sides = [ngram_join._file_by_samples(np.hstack((common, x)).ravel(), np.full(n, 378), 75) for x in own]
        (keys, owners), (others, _) = sides
        assert len(np.unique(owners[keys == others])) == n


def test_filing_takes_no_more_rows_for_larger_sets():
    sizes = np.array([100, 300, 5000, 40_000])
    sets = np.random.default_rng(6).integers(0, 1 << 64, sizes.sum(), dtype=np.uint64)
    _, owners = ngram_join._file_by_samples(sets, sizes, 75)
    assert np.bincount(owners).tolist() == [0, 64, 64, 64]


def test_texts_that_share_a_passage_only_meet_once(spark, monkeypatch):
    met, meet = [], ngram_join._meet
    monkeypatch.setattr(ngram_join, "_meet", lambda tiles, *more: met.append(tiles.select("node").distinct().count()) or meet(tiles, *more))
    passage = words(9, 150)
    texts = [" ".join(passage + words(s, 150)) for s in range(20, 40)]
    texts += [f"{texts[0]} more", f"{texts[0]} words"]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == linked(texts)
    assert met[0] > 15 and met[1] <= 3


def test_exact_copies_across_and_inside_batches(spark):
    texts = ["a b", "c", "a\n b", None, "", "c", "A b", "a \t b", "d", "d"]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.match_batch(documents(spark, texts), 5).collect()}
    keep = [0, 1, 0, 3, 3, 1, 6, 0, 8, 8]
    assert got == {i: (k, keep.count(k), i == k) for i, k in enumerate(keep)}


def test_large_batch_on_a_small_snapshot_is_screened_in_many_buckets(spark, monkeypatch):
    used, screen = [], exact_dedup.screen
    monkeypatch.setattr(exact_dedup, "BUCKET_KEYS", 10)
    monkeypatch.setattr(exact_dedup, "screen", lambda groups, filters, buckets: used.append(buckets) or screen(groups, filters, buckets))
    texts = ["a", *(f"b {i % 50}" for i in range(60)), "a"]
    got = {r.doc_id: r.keep_id for r in exact_dedup.match_batch(documents(spark, texts), 1).collect()}
    assert used == [6] and got == {i: texts.index(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_fuse_filter_holds_its_keys(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
    built = fuse_filter.build_filter(keys)
    assert fuse_filter.may_contain(built, keys).all()
    assert fuse_filter.may_contain(built, np.arange(20_000, dtype=np.uint64)).mean() < 0.01


def test_repeated_passage_goes_once_and_the_rest_stays(spark):
    passage = "\n".join(" ".join(words(i, 12)) for i in range(20))
    own = ["\n".join(" ".join(words(100 * d + i, 9)) for i in range(5)) for d in range(1, 4)]
    texts = [*ODD, f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", own[2]]
    rows = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(documents(spark, texts)).collect()}
    n = len(ODD)
    assert [rows[i].text for i in range(n + 1)] == texts[: n + 1] and rows[n + 2].text == own[2]
    assert rows[n + 1].removed_chunks > 1 and len(rows[n + 1].text) < len(texts[n + 1]) / 2
    assert rows[n + 1].text.endswith(own[1].rsplit("\n", 1)[1])


@pytest.mark.parametrize("sizes", [[60], [30, 30], [70, 3], [2, 55, 1, 1], [12, 11, 13, 10, 12]])
def test_short_passage_goes_whole_between_any_neighbours(spark, sizes):
    passage = [" ".join(words(i, n)) for i, n in enumerate(sizes)]
    own = [[" ".join(words(100 * d + i, n)) for i, n in enumerate((9, 70, 4, 20))] for d in range(1, 5)]
    texts = ["\n".join([*lines[:d], *passage, *lines[d:]]) for d, lines in enumerate(own)]
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(documents(spark, texts)).collect()}
    assert got == {0: texts[0]} | {d: "\n".join(own[d]) for d in range(1, 4)}


def test_fingerprint_likeness_equals_set_likeness(spark):
    texts = [*ODD, *(" ".join(words(s, 30 + 90 * (s % 4))) for s in range(20, 40))]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(spark, texts)).collect()}
    cut = lambda text: {m.group() for m in re.finditer(r"(?:[^\s]+[ \t]*){1,16}", text, re.A)}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert got[i].near_edited == pytest.approx(alike(cut(text), cut(edited))), i
        assert got[i].near_next == pytest.approx(alike(cut(text), cut(after))), i
    assert got[0].fingerprint == got[1].fingerprint


def test_language_weighs_text_over_a_wrong_declaration(spark):
    english, german = "the ship is on the water with them and that was this thing", "der hund und die katze sind nicht auf dem schiff gewesen"
    rows = [(i, german if i % 2 else english, "de" if i % 2 else "en", "a.example.de") for i in range(40)]
    rows += [(40, german, "en", "a.example.de"), (41, english, None, None), (42, None, "de", "b.org"), (43, "123 !!", "en", "b.org")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, host string")
    got = {r.doc_id: r.language for r in language.identify_languages(docs, docs["text"], docs["lang"], docs["host"]).collect()}
    assert [got[i] for i in (0, 1, 40, 41, 42, 43)] == ["en", "de", "de", "en", "und", "und"]


def test_languages_are_those_that_texts_declare(spark):
    known = {"en": "the ship is on the water with them", "pl": "statek jest na wodzie i nie ma go tutaj wcale", "it": "la nave non è sulla acqua che gli altri"}
    rows = [(i, f"{text} {i}", lang) for lang, text in known.items() for i in range(12)] + [(0, "the ship is on it", "zz"), (0, known["pl"], None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {(r.text, r.lang): r.language for r in language.identify_languages(docs, docs["text"], docs["lang"]).collect()}
    assert got == {(text, lang): lang if lang in known else "pl" if lang is None else "en" for _, text, lang in rows}
    silent = language.identify_languages(docs, docs["text"]).select("language").distinct().collect()
    assert [r.language for r in silent] == [language.UNKNOWN]


def test_shortage_goes_to_siblings_first(spark):
    rows = [("a", "x", 10.0), ("a", "y", 1000.0), ("b", "z", 1000.0)]
    nodes = spark.createDataFrame(rows, "parent string, node string, capacity double").selectExpr("*", "1.0D AS weight", "100.0D AS budget")
    got = {r.node: r.share for r in mixing.share(nodes, ["parent"]).collect()}
    assert got == {"x": 10.0, "y": 90.0, "z": 100.0}


def split_by_hand(tree, budget, weights):
    """Each leaf's part of ``budget``: ``tree`` is a capacity, or children by name."""
    room = lambda node, w=1: 0 if w == 0 else node if isinstance(node, float) else sum(room(x, weights[k]) for k, x in node.items())
    if isinstance(tree, float):
        return [min(budget, tree)]
    parts, free = dict.fromkeys(tree, 0.0), {k for k in tree if weights[k]}
    left = min(budget, room(tree))
    while free:
        unit = left / sum(weights[k] for k in free)
        full = {k for k in free if room(tree[k]) <= unit * weights[k]}
        for k in full or free:
            parts[k] = room(tree[k]) if full else unit * weights[k]
            left -= parts[k] if full else 0
        free = free - full if full else set()
    return [x for k in sorted(tree) for x in split_by_hand(tree[k], parts[k], weights)]


@pytest.mark.parametrize("seed", range(4))
def test_budget_meets_every_branch_that_may_take_it(spark, seed):
    draw = random.Random(seed)
    weights = {k: float(draw.choice([0, 1, 2, 5])) for k in "abcdefghi"} | {"a": 1.0, "d": 1.0, "g": 1.0}
    tree = {x: {y: {z: float(draw.randrange(1, 900)) for z in "ghi"} for y in "def"} for x in "abc"}
    rows = [(x, y, z, int(n)) for x, ys in tree.items() for y, zs in ys.items() for z, n in zs.items()]
    docs = spark.createDataFrame(rows, "domain string, lang string, source string, tokens bigint")
    named = {level: weights for level in mixing.LEVELS}
    for budget in (50.0, 1500.0, 1e6):
        got = mixing.leaf_budgets(docs, budget, named, mixing.LEVELS, 2).orderBy(*mixing.LEVELS).collect()
        doubled = {x: {y: {z: 2 * n for z, n in zs.items()} for y, zs in ys.items()} for x, ys in tree.items()}
        assert [r.budget for r in got] == pytest.approx(split_by_hand(doubled, budget, weights))


def test_mix_keeps_to_its_budget(spark):
    docs = mixing.with_mixing_columns(documents(spark, [*ODD, *(" ".join(words(s, 50)) for s in range(300))]))
    total = docs.agg({"tokens": "sum"}).first()[0]
    chosen = mixing.mix(docs, budget_share=0.5, epochs=2)
    assert 0.3 * total < chosen.agg({"tokens": "sum"}).first()[0] <= 0.5 * total + 1
    assert chosen.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0


def test_toxicity_finds_unseen_texts():
    texts = [" ".join([*words(s, 60, 3000), *(["vilething"] if s % 4 == 0 else []), *words(-s, 40, 3000)]) for s in range(1, 900)]
    labels = np.array([s % 4 == 0 for s in range(1, 900)], float)
    model = toxicity.ToxicityModel().fit(texts[:700], labels[:700])
    assert ((model.score(texts[700:]) >= 0.5) == labels[700:]).mean() > 0.95
    assert np.isfinite(model.score([x or "" for x in ODD])).all()


def test_toxicity_learns_from_different_texts(spark):
    texts = [(" ".join([*words(s, 30), *(["vilething"] if s % 2 else [])]), s % 2) for s in range(60)]
    first = spark.createDataFrame(texts, "text string, toxic int").orderBy(F.xxhash64("text", "toxic")).first()
    copies = spark.createDataFrame([*texts, *[tuple(first)] * 300], "text string, toxic int")
    model = toxicity.train(copies, most=60)
    assert model.slope > 0
    assert (model.score([t for t, _ in texts]) == toxicity.train(copies.distinct()).score([t for t, _ in texts])).all()


def test_held_out_labels_change_no_score(spark, scratch):
    texts = [(i, " ".join([*words(i, 30), *(["vilething"] if i % 2 else [])])) for i in range(120)]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    scores = []
    for turned in (False, True):
        labels = [(i, i % 2 if zlib.crc32(str(i).encode()) % 5 or not turned else 1 - i % 2) for i, _ in texts]
        spark.createDataFrame(labels, "doc_id bigint, toxic int").write.mode("overwrite").parquet(f"{scratch}/labels.parquet")
        scores.append(toxicity.document_toxicity(spark, scratch).orderBy("doc_id").collect())
    assert scores[0] == scores[1] and 10 < sum(r.held_out for r in scores[0]) < 40


def test_toxicity_reads_texts_without_spaces_to_their_end():
    draw = random.Random(5)
    for text in ("".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(3000)), "".join(draw.choice("abcdefgh") for _ in range(3000))):
        _, lengths, places, _ = toxicity.read_words([text])
        assert (lengths[places] - 1).sum() == len(text.encode()) and lengths.max() <= 65
    texts = [" ".join([*words(s, 60, 3000), *(["vilething"] if s % 4 == 0 else [])]) for s in range(1, 900)]
    model = toxicity.ToxicityModel().fit(texts, np.array([s % 4 == 0 for s in range(1, 900)], float))
    joined = model.score([",".join([*words(7, 100, 3000), *end]) for end in ([], ["vilething"])])
    assert joined[0] < 0.5 <= joined[1]


@pytest.mark.parametrize("n", [17, 33, 48, 49, 100])
def test_toxicity_windows_hold_every_phrase_whole(n):
    at, _ = toxicity.windows(np.array([n]))
    assert all(any({*range(i, i + 17)} <= {*row} for row in at.tolist()) for i in range(n - 16))


def test_empty_tables(spark):
    docs = documents(spark, ODD).limit(0)
    model = pieces.read_model(pieces.MODEL)
    found = [
        pieces.round_trip(docs, model), ngram_join.near_duplicate_groups(docs), exact_dedup.match_batch(docs, 0), line_chunks.drop_repeated_chunks(docs),
        fingerprints.compare_with_edits(docs), language.identify_languages(docs, docs["text"], docs["lang"], docs["source"]), mixing.mix(mixing.with_mixing_columns(docs)),
        toxicity.score_toxicity(docs, toxicity.train(docs.selectExpr("text", "1 AS toxic"))),
    ]
    assert [x.count() for x in found] == [0] * len(found)
