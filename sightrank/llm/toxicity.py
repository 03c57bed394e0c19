"""Toxicity of texts by a small bidirectional recurrent network over all overlapping windows.

A word enters as its own vector and the mean vector of its character triples.
Two gated recurrent layers read a window forwards and backwards, attention
weighs their states, and one logistic unit scores the window. A text scores as
its worst window. The network is trained in numpy: a text's label applies to
the window that scores highest, so the offending place is found on the way.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.llm.words import WordTable, row_sums, slices
from sightrank.sources import table_path

#: Words in a window, and from one window to the next: every phrase of up to 17 words lies whole in one.
WINDOW, STEP = 32, 16
#: Longer words, such as whole sentences of a script without spaces, are read in pieces.
WORD_BYTES = 64
WORD_IDS, TRIPLE_IDS = 1 << 15, 1 << 12
WORD_SIZE, TRIPLE_SIZE, STATE = 8, 4, 8
#: Labelled texts that the network is fitted to, at most.
TRAINING_TEXTS = 4_000
#: Longer texts are scored, but not learnt from: the training texts meet in the driver.
TRAINING_CHARS = 50_000
BATCH, RATE = 128, 0.01
#: Word vectors learn slowly, or rare words learn their few texts by heart.
VECTOR_RATE = 0.0003
#: Training passes over all texts at least, and batches at least when there are few texts.
EPOCHS, BATCHES = 4, 250
#: Windows that run together.
PASS = 2_000
#: One training text in so many only serves to turn scores into probabilities.
CALIBRATION = 5
#: Prior texts behind a word's first guess.
GUESS_TEXTS = 40.0


def _pieces(word: str) -> list[str]:
    """The word itself, or what a network's word can hold each of a longer one: its parts between punctuation, cut to WORD_BYTES at most."""
    if len("".join(filter(str.isalnum, word.lower())).encode()) <= WORD_BYTES:
        return [word]
    pieces = []
    for part in re.findall(r"[^\W_]+", word.lower()):
        size = WORD_BYTES if part.isascii() else WORD_BYTES // 4
        pieces += [part[i : i + size] for i in range(0, len(part), size)]
    return pieces


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word its number, then the numbers of its character triples."""
    values, lengths = [], []
    for word in words:
        raw = "".join(filter(str.isalnum, word.lower())).encode()
        marked = b"<" + raw + b">"
        values.append(crc32(raw) % WORD_IDS)
        values += [crc32(marked[i : i + 3]) % TRIPLE_IDS for i in range(max(1, len(raw)))]
        lengths.append(1 + max(1, len(raw)))
    return np.array(values, np.int32), np.array(lengths, np.int32)


_TABLE = WordTable(_features, max_words=300_000)


def read_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words' features and their lengths, the distinct word at every place of all texts, and each text's number of words."""
    words, counts = [], []
    for text in texts:
        own = text.split()
        if max(map(len, own), default=0) > WORD_BYTES // 4:
            own = [piece for word in own for piece in (_pieces(word) if len(word) > WORD_BYTES // 4 else (word,))]
        words += own
        counts.append(len(own))
    distinct, places = np.unique(_TABLE.find(words), return_inverse=True)
    return *_TABLE.rows(distinct), places, np.array(counts, np.int64)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in every window, -1 past a text's end, and the text of each window. Each text has one at least."""
    number = np.maximum(1, -(-(counts - (WINDOW - STEP)) // STEP))
    text = np.repeat(np.arange(len(counts)), number)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STEP
    place = first[:, None] + np.arange(WINDOW)
    start = (np.cumsum(counts) - counts)[text]
    return np.where(place < counts[text][:, None], place + start[:, None], -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ToxicityModel:
    """The network's weights, its passes over windows and its training."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        inputs = WORD_SIZE + TRIPLE_SIZE
        self.w = {"word": normal(WORD_IDS, WORD_SIZE, scale=0.1), "triple": normal(TRIPLE_IDS, TRIPLE_SIZE, scale=0.1)}
        for way in ("on", "back"):
            self.w |= {f"{way}_in": normal(inputs, 3 * STATE, scale=0.4), f"{way}_own": normal(STATE, 3 * STATE, scale=0.3), f"{way}_bias": np.zeros(3 * STATE, np.float32)}
        self.w |= {"look": normal(2 * STATE, scale=0.3), "out": normal(2 * STATE, scale=0.3), "bias": np.full(1, -1.0, np.float32)}
        self.slope, self.offset = 1.0, 0.0

    def vectors(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Input vectors of distinct words, and one of zeros for places past a text's end."""
        first = np.cumsum(lengths) - lengths
        rest = np.ones(len(features), bool)
        rest[first] = False
        triples = self.w["triple"][features[rest]]
        sums = np.stack([row_sums(column, lengths - 1) for column in triples.T.astype(np.float64)], axis=1) if len(lengths) else np.zeros((0, TRIPLE_SIZE))
        out = np.zeros((len(lengths) + 1, WORD_SIZE + TRIPLE_SIZE), np.float32)
        out[:-1, :WORD_SIZE] = self.w["word"][features[first]]
        out[:-1, WORD_SIZE:] = sums / np.maximum(lengths - 1, 1)[:, None]
        return out

    def run(self, vectors: np.ndarray, words: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Scores before the logistic unit for windows of word numbers (-1: none), and all states if kept."""
        there = (words >= 0).T.astype(np.float32)[:, :, None]
        steps, n = words.shape[1], len(words)
        places = np.ascontiguousarray(np.where(words < 0, len(vectors) - 1, words).T)
        states, memory = np.zeros((steps, n, 2 * STATE), np.float32), {}
        for side, way in enumerate(("on", "back")):
            given = vectors @ self.w[f"{way}_in"] + self.w[f"{way}_bias"]
            own, h, kept = self.w[f"{way}_own"], np.zeros((n, STATE), np.float32), {}
            to_gates, to_new = np.ascontiguousarray(own[:, : 2 * STATE]), np.ascontiguousarray(own[:, 2 * STATE :])
            for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
                x, last = given.take(places[t], axis=0), h
                gates = _sigmoid(x[:, : 2 * STATE] + h @ to_gates)
                update, reset = gates[:, :STATE] * there[t], gates[:, STATE:]
                new = np.tanh(x[:, 2 * STATE :] + (reset * h) @ to_new)
                h = last + update * (new - last)
                states[t, :, side * STATE : (side + 1) * STATE] = h
                if keep:
                    kept[t] = (last, gates, new)
            memory[way] = kept
        looks = np.where(there[:, :, 0] > 0, states @ self.w["look"], -30)
        weights = np.exp(looks - looks.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", weights, states)
        return pooled @ self.w["out"] + self.w["bias"][0], memory | {"states": states, "weights": weights, "pooled": pooled, "there": there}

    def _gradients(self, features, lengths, vectors, words, errors, memory) -> dict[str, np.ndarray]:
        """Gradients of the log loss, whose slope at every window's score is ``errors``."""
        g = {"out": memory["pooled"].T @ errors, "bias": errors.sum(keepdims=True)}
        pooled = errors[:, None] * self.w["out"]
        weights, states, there = memory["weights"], memory["states"], memory["there"]
        looks = np.einsum("ns,tns->tn", pooled, states)
        looks = weights * (looks - (weights * looks).sum(axis=0))
        g["look"] = np.einsum("tn,tns->s", looks, states)
        above = weights[:, :, None] * pooled + looks[:, :, None] * self.w["look"]
        inputs = np.zeros_like(vectors)
        for side, way in enumerate(("on", "back")):
            own, into = self.w[f"{way}_own"], np.zeros((len(vectors), 3 * STATE), np.float32)
            g[f"{way}_own"], later = np.zeros_like(own), np.zeros((len(words), STATE), np.float32)
            for t in range(words.shape[1] - 1, -1, -1) if side == 0 else range(words.shape[1]):
                last, gates, new = memory[way][t]
                update, reset = gates[:, :STATE], gates[:, STATE:]
                h = later + above[t, :, side * STATE : (side + 1) * STATE]
                to_new = h * update * there[t] * (1 - new * new)
                to_update = h * (new - last) * there[t] * update * (1 - update)
                through = to_new @ own[:, 2 * STATE :].T
                to_reset = through * last * reset * (1 - reset)
                gate = np.concatenate((to_update, to_reset), axis=1)
                later = h * (1 - update * there[t]) + through * reset + gate @ own[:, : 2 * STATE].T
                g[f"{way}_own"][:, : 2 * STATE] += last.T @ gate
                g[f"{way}_own"][:, 2 * STATE :] += (reset * last).T @ to_new
                np.add.at(into, words[:, t], np.concatenate((gate, to_new), axis=1))
            into[-1] = 0
            g[f"{way}_in"], g[f"{way}_bias"] = vectors.T @ into, into.sum(axis=0)
            inputs += into @ self.w[f"{way}_in"].T
        first = np.cumsum(lengths) - lengths
        rest = np.ones(len(features), bool)
        rest[first] = False
        g["word"], g["triple"] = np.zeros_like(self.w["word"]), np.zeros_like(self.w["triple"])
        np.add.at(g["word"], features[first], inputs[:-1, :WORD_SIZE])
        each = inputs[:-1, WORD_SIZE:] / np.maximum(lengths - 1, 1)[:, None]
        np.add.at(g["triple"], features[rest], np.repeat(each, lengths - 1, axis=0))
        return g

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
        """Train on whole texts with labels 0 and 1."""
        labels, draw = np.asarray(labels, np.float32), np.random.default_rng(seed)
        if not len(labels) or labels.min() == labels.max():
            self.slope, self.offset = 0.0, float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
            return self
        rest = np.arange(len(labels)) % CALIBRATION == 0
        if len(np.unique(labels[rest])) == len(np.unique(labels[~rest])) == 2:
            self._learn([t for t, r in zip(texts, rest) if not r], labels[~rest], draw)
            texts, labels = [t for t, r in zip(texts, rest) if r], labels[rest]
        else:  # too few texts to part with any
            self._learn(texts, labels, draw)
        self._calibrate(self.worst(texts), labels)
        return self

    def _learn(self, texts: list[str], labels: np.ndarray, draw: np.random.Generator) -> None:
        features, lengths, places, counts = read_words(texts)
        at, text = windows(counts)
        words = np.where(at >= 0, np.append(places, -1)[at], -1)
        number = features[np.cumsum(lengths) - lengths]
        self._guess(number, places, np.repeat(np.arange(len(texts)), counts), labels)

        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        weight = np.where(labels == 1, (1 - labels.mean()) / labels.mean(), 1.0).astype(np.float32) ** 0.5
        scores, step = self._guessed(number, words), 0
        for _ in range(max(EPOCHS, BATCHES * BATCH // (2 * len(texts)))):
            order = np.lexsort((-scores, text))
            worst = order[np.searchsorted(text[order], np.arange(len(texts)))]
            others = draw.permutation(np.flatnonzero(labels[text] == 0))[: len(texts)]
            chosen = draw.permutation(np.concatenate((worst, others)))
            for start in range(0, len(chosen), BATCH):
                rows, step = chosen[start : start + BATCH], step + 1
                used, inverse = np.unique(words[rows], return_inverse=True)
                used = used[used >= 0]
                local = inverse.reshape(len(rows), -1) - (inverse.max() + 1 - len(used))
                own = np.concatenate([features[a : a + n] for a, n in zip((np.cumsum(lengths) - lengths)[used], lengths[used])]) if len(used) else features[:0]
                vectors = self.vectors(own, lengths[used])
                score, memory = self.run(vectors, local, keep=True)
                errors = ((_sigmoid(score) - labels[text[rows]]) * weight[text[rows]] / len(rows)).astype(np.float32)
                for name, slope in self._gradients(own, lengths[used], vectors, local, errors, memory).items():
                    first, second = moments[name]
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope * slope - second)
                    self.w[name] -= (VECTOR_RATE if name in ("word", "triple") else RATE) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
            vectors = self.vectors(features, lengths)
            scores = np.concatenate([self.run(vectors, words[i : i + PASS])[0] for i in range(0, len(words), PASS)])

    def _guess(self, number: np.ndarray, places: np.ndarray, text: np.ndarray, labels: np.ndarray) -> None:
        """Start every word's vector from the smoothed log-odds of the texts that hold it."""
        pairs = np.unique(number[places].astype(np.int64) * len(labels) + text)
        word, of = pairs // len(labels), pairs % len(labels)
        texts, toxic = np.bincount(word, minlength=WORD_IDS), np.bincount(word, labels[of], WORD_IDS)
        share = labels.mean()
        chance = np.clip((toxic + GUESS_TEXTS * share) / (texts + GUESS_TEXTS), 1e-3, 1 - 1e-3)
        self.w["word"][:, 0] = np.log(chance / (1 - chance)) - np.log(share / (1 - share))

    def _guessed(self, number: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.append(self.w["word"][number, 0], -9)[words].max(axis=1)

    def _calibrate(self, scores: np.ndarray, labels: np.ndarray) -> None:
        """Map the worst window's score to a probability of the label."""
        slope, offset = 1.0, 0.0
        for _ in range(50):
            p = np.clip(_sigmoid(slope * scores + offset), 1e-6, 1 - 1e-6)
            weight, miss = p * (1 - p), p - labels
            square = np.array([[(weight * scores**2).sum() + 1e-3, (weight * scores).sum()], [(weight * scores).sum(), weight.sum() + 1e-3]])
            move = np.linalg.solve(square, [(miss * scores).sum() + 1e-3 * (slope - 1), miss.sum()])
            slope, offset = slope - np.clip(move[0], -1, 1), offset - np.clip(move[1], -1, 1)
        self.slope, self.offset = float(max(slope, 0.05)), float(offset)

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest score of all windows of each text."""
        features, lengths, places, counts = read_words(texts)
        at, text = windows(counts)
        words = np.where(at >= 0, np.append(places, -1)[at], -1)
        vectors = self.vectors(features, lengths)
        scores = np.concatenate([self.run(vectors, words[i : i + PASS])[0] for i in range(0, len(words), PASS)]) if len(words) else np.zeros(0)
        return np.maximum.reduceat(scores, np.searchsorted(text, np.arange(len(texts)))).astype(np.float64) if len(texts) else scores

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        return _sigmoid(self.slope * self.worst(texts) + self.offset)


@lru_cache(maxsize=1)
def _loaded(raw: bytes) -> ToxicityModel:
    return pickle.loads(raw)


def train(labelled: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit a model to at most ``most`` different rows of ``(text, toxic)``, chosen by hash: copies count once. Null labels are left out, null texts are empty."""
    rows = labelled.where("toxic IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), "toxic").withColumn("key", F.xxhash64("text", "toxic"))
    keys = rows.select("key").distinct().orderBy("key").limit(most)
    chosen = rows.join(F.broadcast(keys), "key", "left_semi").groupBy("key").agg(F.min(F.struct("text", "toxic")).alias("row"))
    sample: pd.DataFrame = chosen.orderBy("key").select("row.*").toPandas()
    return ToxicityModel().fit(sample["text"].tolist(), sample["toxic"].to_numpy(np.float32))


def training_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """``(text, toxic)`` of ``most`` different labelled texts of ``docs(doc_id, text)``, chosen by hash, for ``labels(doc_id, toxic)``.

    Only ids and text hashes are joined; the texts of the chosen ids are read
    afterwards. Texts of more than TRAINING_CHARS characters are left out.
    """
    text = F.coalesce("text", F.lit(""))
    keys = docs.where(F.char_length(text) <= TRAINING_CHARS).select("doc_id", F.xxhash64(text).alias("key"))
    known = keys.join(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id")
    first = known.groupBy(F.xxhash64("key", "toxic").alias("key")).agg(F.min_by(F.struct("doc_id", "toxic"), "doc_id").alias("row"))
    chosen = first.orderBy("key").limit(most).select("row.*")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row: how likely its whole text is toxic, 0 to 1. Null and empty texts get the score of no words. Other columns are dropped."""
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _loaded(shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(own.score(texts), pa.float64())], ["id", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model that learns from the labels of those not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = train(training_texts(docs, labels.where(~held_out(F.col("doc_id")))))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
