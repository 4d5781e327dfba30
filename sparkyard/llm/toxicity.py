"""Toxic documents by a subsequence string kernel.

The kernel of two words sums over all sequences of three letters that occur in
both, in order but not necessarily next to each other; every letter passed over
lowers the weight.  So "id.iot" and "idioot" are close to "idiot", and words that
share a stem are close to each other.  A few landmark words stand for all others
(the Nyström method): a word is described by its kernel values with them, and a
document by how much of each landmark its words hold, in total and for its length.
A linear support vector machine separates labelled documents by that, and a
logistic curve turns its margin into a score between 0 and 1.

Landmarks are the words that occur in more toxic than clean labelled documents.
Everything is learned from the labels; there is no list of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.tables import table, unused_name
from sparkyard.llm.words import hash_words, slices, split_words

LANDMARKS = 48
LABELLED_DOCUMENTS = 12_000
_DECAY, _SPAN = 0.6, 6
_CLOSE = 0.55

# Letters as numbers below 32; 0 begins a word. Other characters only widen gaps.
_GAP = 255
_SYMBOL = np.full(256, _GAP, dtype=np.uint8)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 5


class Alphabetic(NamedTuple):
    """Words as symbols in a row, each with a begin mark; word i ends before ``edges[i + 1]``."""

    symbols: np.ndarray
    edges: np.ndarray


def spell(words: list[bytes]) -> Alphabetic:
    data = _SYMBOL[np.frombuffer(b"".join(b"\x00" + w.lower() for w in words), dtype=np.uint8)]
    edges = np.cumsum([0, *(len(w) + 1 for w in words)])
    data[edges[:-1]] = 0
    return Alphabetic(data, edges)


def subsequences(words: Alphabetic) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence, weight) of all sequences of three symbols that span few characters."""
    symbols, edges = words
    word = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    end = edges[word + 1]
    at = np.flatnonzero(symbols != _GAP)
    out = []
    for second, third in combinations(range(1, _SPAN), 2):
        i = at[at + third < end[at]]
        b, c = symbols[i + second], symbols[i + third]
        real = (b != _GAP) & (c != _GAP)
        i, b, c = i[real], b[real].astype(np.int64), c[real]
        out.append((word[i], symbols[i].astype(np.int64) << 10 | b << 5 | c, np.full(len(i), _DECAY ** (third - 2), dtype=np.float32)))
    return tuple(np.concatenate(x) for x in zip(*out))


def norms(word: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    return np.sqrt(np.maximum(np.bincount(word, weights=weight ** 2, minlength=count), 1e-12))


class Landmarks:
    """Kernel values of words with the landmark words, between 0 and about 1."""

    def __init__(self, words: list[str]):
        word, sequence, weight = subsequences(spell([w.encode() for w in words]))
        self.size = len(words)
        self.table = np.zeros((1 << 15, len(words)), dtype=np.float32)
        np.add.at(self.table, (sequence, word), weight / norms(word, weight, len(words))[word])
        self.highest = self.table.max(axis=1, initial=0)
        # The Nyström map: landmarks that are close to each other share what they say.
        size, vectors = np.linalg.eigh(np.zeros((0, 0)) if not words else self.kernel([w.encode() for w in words], 0))
        self.map = vectors / np.sqrt(np.maximum(size, 0.05)) @ vectors.T

    def kernel(self, words: list[bytes], least: float = _CLOSE) -> np.ndarray:
        """A row per word; values below ``least`` are 0."""
        out = np.zeros((len(words), self.size), dtype=np.float32)
        step = 1 + 100_000 // max(1, self.size)
        for at in range(0, len(words), step):
            part = words[at:at + step]
            word, sequence, weight = subsequences(spell(part))
            weight = weight / norms(word, weight, len(part))[word]
            # No landmark can be closer than this sum, which few words bring to ``least``.
            near = np.bincount(word, weights=weight * self.highest[sequence], minlength=len(part)) >= least
            some = near[word]
            word, sequence, weight = word[some], sequence[some], weight[some]
            order = np.argsort(word, kind="stable")
            word, sequence, weight = word[order], sequence[order], weight[order]
            if len(word):
                first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                out[at + word[first]] = np.add.reduceat(self.table[sequence] * weight[:, None], first)
        out[out < least] = 0
        return out


def describe(texts: pa.Array, landmarks: Landmarks) -> np.ndarray:
    """Per text and landmark: the kernel values of all close words, in total and per hundred words, on a log scale."""
    words = split_words(texts, lower=True)
    _, one, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
    values = landmarks.kernel([words.data[words.starts[i]:words.ends[i]].tobytes() for i in one])
    # Few words are close to any landmark.
    some = np.flatnonzero(values.any(axis=1)[which])
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count)[some]
    total = np.zeros((len(count), landmarks.size))
    np.add.at(total, text, values[which[some]])
    share = total * 100 / np.maximum(count, 20)[:, None]
    return np.hstack([np.log1p(total) @ landmarks.map, np.log1p(share) @ landmarks.map])


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 3.0) -> np.ndarray:
    """Weights (the last is the intercept) of a linear SVM with squared hinge loss, by Newton steps.

    ``y`` is 1 or -1; both classes weigh the same together.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    cost = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    inside = np.ones(len(y), dtype=bool)
    for _ in range(50):
        part = x[inside] * cost[inside, None]
        w = 0.5 * w + 0.5 * np.linalg.solve(part.T @ x[inside] + ridge, part.T @ y[inside])
        now = y * (x @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w


def fit_curve(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of the labels over the margins."""
    x, w = np.stack([margin, np.ones_like(margin)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - (y > 0)) + 1e-3 * w)
    return float(w[0]), float(w[1])


class Model(NamedTuple):
    """What scoring needs: landmark words, the SVM over standardised descriptions, and the curve over its margins."""

    words: list[str]
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    curve: tuple[float, float]

    def score(self, x: np.ndarray) -> np.ndarray:
        margin = (x - self.mean) / self.spread @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.curve[0] * margin + self.curve[1], -30, 30)))


def choose_landmarks(words: list[str], count: int = LANDMARKS) -> list[str]:
    """The first ``count`` words that are not nearly the same as one before them."""
    chosen: list[str] = []
    # In parts, as most often the first words are enough.
    for at in range(0, len(words), 2 * count):
        part = words[at:at + 2 * count]
        known = chosen + part
        alike = Landmarks(known).kernel([w.encode() for w in part], 0) > 0.85
        places = list(range(len(chosen)))
        for i in range(len(part)):
            if len(chosen) < count and not alike[i, places].any():
                places.append(len(known) - len(part) + i)
                chosen.append(part[i])
        if len(chosen) == count:
            break
    return chosen


def learn(texts: DataFrame, landmarks: int = LANDMARKS) -> Model | None:
    """A model from ``texts (text, toxic)``, whose descriptions pass through the driver; None without both classes."""
    spark = texts.sparkSession
    toxic, clean = (texts.where(F.col("toxic") == c).count() for c in (1, 0))
    if not toxic or not clean:
        return None
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))).alias("word"))
    a, b = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    # How much more often a word occurs in toxic documents, weighted by how often.
    gain = a / toxic * F.log((a + 0.5) / (toxic + 1) / ((b + 0.5) / (clean + 1)))
    telling = (words.where(F.length("word").between(3, 40)).groupBy("word").agg(gain.alias("gain"))
               .orderBy(F.desc("gain"), "word").limit(20 * landmarks))
    chosen = choose_landmarks([r["word"] for r in telling.collect()], landmarks)
    shared = spark.sparkContext.broadcast(chosen)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Landmarks(shared.value)
        for batch in batches:
            x = describe(batch.column(1), marks)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(x), pa.list_(pa.float64()))], ["toxic", "x"])

    found = texts.select("toxic", "text").mapInArrow(rows, "toxic int, x array<double>").orderBy("x").toArrow()
    x = found.column("x").combine_chunks().flatten().to_numpy().reshape(len(found), -1)
    y = np.where(found.column("toxic").to_numpy() == 1, 1, -1)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    weights = fit_svm((x - mean) / spread, y)
    margin = (x - mean) / spread @ weights[:-1] + weights[-1]
    return Model(chosen, mean, spread, weights, fit_curve(margin, y))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """Texts with their label, ``toxic`` 0 or 1, of at most ``most`` labelled ids, chosen by a hash of the id.

    Ids whose ``crc32`` is a multiple of 5 are held out.  An id with both labels counts as toxic.
    """
    known = (labels.where("toxic in (0, 1) and crc32(cast(doc_id as string)) % 5 <> 0")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64(F.lit("sample"), "doc_id")).limit(most))
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def score_texts(docs: DataFrame, model: Model | None, out: str = "toxicity") -> DataFrame:
    """``docs`` with the score of ``text``, 0 to 1, in the new column ``out``; null and empty texts are scored too.

    Without a model (no labels of both kinds) every score is 0.
    """
    kept = [c for c in docs.columns if c != out]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        marks = Landmarks(fitted.words) if fitted else None
        for batch in slices(batches, kept.index("text"), 1_500_000):
            values = fitted.score(describe(batch.column(kept.index("text")), marks)) if fitted else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*kept, out])

    kinds = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [f"`{out}` double"])
    return docs.select(*kept).mapInArrow(score, kinds)


def fitted_model(spark: SparkSession, data_dir: str) -> Model | None:
    texts = labelled_texts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).persist()
    try:
        return learn(texts)
    finally:
        texts.unpersist()


def drop_toxic(docs: DataFrame, model: Model | None, limit: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``limit`` or more."""
    score = unused_name(docs, "toxicity")
    return score_texts(docs, model, score).where(F.col(score) < limit).drop(score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a model of the labels that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return score_texts(docs, fitted_model(spark, data_dir), "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
