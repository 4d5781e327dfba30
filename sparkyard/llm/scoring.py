"""Language-model scores of documents from the counts of words and pairs of words.

Words and pairs are counted over all training documents, and the model keeps every
pair that was seen at least twice.  All of them are in a Bloom filter: once for every
level of a logarithmic scale that their count reaches.  To look a count up, a worker
asks for the first level, the second, and so on until the answer is no.  The filter
grows with the corpus.  It is made of segments, each filled by a task from the pairs
whose hashes belong there, and is sent to the workers in slices of bounded size, one
after another.  With each slice the workers go through the texts and score the words
whose pair with the word before belongs to it.

Words are counted exactly.  The most frequent ones, those that make up more than a fixed
share of the text, are sent to the workers; of these there can only be so many.  The
others stay in a table that the words of the texts are joined to.

The model gives a word after another the share that the pair has among all pairs
with that first word, less a discount.  A pair that was not kept gets what its first
word leaves over, shared by the words' own frequencies.  A word never seen weighs as
much as one seen once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.tables import table, text_key
from sparkyard.llm.words import hash_words, mix, split_words
from sparkyard.session import checkpoint_root

# The smallest share of all words that a word needs to be sent to the workers, which bounds what is sent.
WORD_SHARE = 2.0 ** -22
# What a pair's count is lowered by, so that every word leaves something over for pairs not seen.
DISCOUNT = 0.75
# Bits of a segment of the filter, and segments in a slice: 128 MB.
SEGMENT_BITS, SLICE = 1 << 23, 128
_BASE, _BITS = 1.2, 16
# A level of a key sets three bits in each of two 64-bit words, so that a question reads two places. Where a hash holds the three.
_WORDS, _PLACES = 2, [np.uint64(at) for at in (44, 50, 56)]
# The token after the last word of a text; also what comes before the first.
_END = np.uint64(0x5EED)


def _scale() -> np.ndarray:
    """The smallest count of each level: every count at first, then steps of a fifth."""
    least = [2]
    while least[-1] < 1 << 60:
        least.append(max(least[-1] + 1, int(least[-1] * _BASE)))
    return np.array(least)


LEVELS = _scale()


def _first(keys: np.ndarray, level: int) -> np.ndarray:
    """The hash that places a level of each key in its first word; its own hash does so for the next."""
    return mix(keys + np.array([level], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def fill_segment(keys: np.ndarray, counts: np.ndarray, size: int = SEGMENT_BITS) -> np.ndarray:
    """The bytes of a segment of ``size`` bits (a power of two) that holds ``keys``, whose ``counts`` are 2 or more."""
    levels, bits = np.searchsorted(LEVELS, counts, side="right"), np.zeros(size, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at = _first(keys[levels >= level], level)
        for _ in range(_WORDS):
            for place in _PLACES:
                bits[(at & np.uint64(size // 64 - 1)) * np.uint64(64) + (at >> place & np.uint64(63))] = True
            at = mix(at)
    return np.packbits(bits, bitorder="little")


class CountFilter(NamedTuple):
    """A slice of a Bloom filter of quantised counts: of its ``segments``, those from number ``first`` on, a row of ``bits`` each."""

    segments: int
    first: int
    bits: np.ndarray

    def owns(self, keys: np.ndarray) -> np.ndarray:
        """Whether the slice is the one to ask for each key."""
        segment = segment_of(keys, self.segments) - self.first
        return (segment >= 0) & (segment < len(self.bits))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """How often each key was counted, rounded down to its level; 0 for a key that is not in the filter."""
        size, flat = np.uint64(self.bits.shape[1] // 8), self.bits.reshape(-1).view("<u8")
        start = (segment_of(keys, self.segments) - self.first).astype(np.uint64) * size
        levels, asked, level = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys)), 0
        while len(asked):
            level += 1
            at = _first(keys[asked], level)
            for _ in range(_WORDS):
                wanted = np.bitwise_or.reduce([np.uint64(1) << (at >> place & np.uint64(63)) for place in _PLACES])
                there = flat[start[asked] + (at & (size - np.uint64(1)))] & wanted == wanted
                asked, at = asked[there], mix(at[there])
            levels[asked] = level
        return np.append(0, LEVELS)[levels]


class Tokens(NamedTuple):
    """Word hashes of texts in a row, each text closed by the end token; ``text`` says whose they are."""

    token: np.ndarray
    text: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    words = split_words(texts, lower=True)
    token = np.insert(hash_words(words), words.first[1:], _END)
    return Tokens(token, np.repeat(np.arange(len(texts)), np.diff(words.first) + 1))


def pair_key(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + token)


def pair_keys(token: np.ndarray) -> np.ndarray:
    """A key for every token with the one before it."""
    return pair_key(np.concatenate([[_END], token[:-1]]), token)


def _parts(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Batches with some three million bytes of text at most, or one text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()) // 3_000_000
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def _summed(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for keys in parts:
        key, n = np.unique(keys, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])


class Model(NamedTuple):
    """The frequent words, sorted by hash, with their counts and what they leave over for pairs not kept."""

    total: int
    distinct: int
    word: np.ndarray
    count: np.ndarray
    left_over: np.ndarray


def _arrays(counts: DataFrame) -> tuple[np.ndarray, ...]:
    rows = counts.toArrow()
    return tuple(rows.column(c).to_numpy() for c in rows.column_names)


def _stored(rows: DataFrame) -> DataFrame:
    """A checkpoint of the rows; the shuffle files that led to it are freed at once, not with Spark's next clean-up."""
    conf, name = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches, 0):
        token = tokenize(part.column(0)).token
        before = np.concatenate([[_END], token[:-1]])
        _, at, n = np.unique(pair_key(before, token), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(x[at].view(np.int64)) for x in (before, token)] + [pa.array(n)],
                                         ["before", "after", "n"])


def _segments(pairs: DataFrame, size: int) -> tuple[int, DataFrame]:
    """The filter of ``pairs (before, after, n)``: how many segments it has, and a row ``segment, bits`` for each with pairs."""
    levels = pairs.agg(F.sum(1 + F.log(F.col("n") / 2) / math.log(_BASE))).first()[0] or 0
    segments = max(1, math.ceil(levels * _BITS / size))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = pair_key(*(batch.column(c).to_numpy().view(np.uint64) for c in ("before", "after")))
            yield pa.RecordBatch.from_arrays([pa.array(segment_of(key, segments)), pa.array(key.view(np.int64)), batch.column("n")],
                                             ["segment", "key", "n"])

    def fill(held: pa.Table) -> pa.Table:
        bits = fill_segment(held.column("key").to_numpy().view(np.uint64), held.column("n").to_numpy(), size)
        return pa.table({"segment": held.column("segment")[:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    rows = pairs.select("before", "after", "n").mapInArrow(keyed, "segment long, key long, n long")
    return segments, _stored(rows.groupBy("segment").applyInArrow(fill, "segment long, bits binary"))


def slices(segments: int, rows: DataFrame, size: int, together: int) -> Iterator[CountFilter]:
    """The filter of segments of ``size`` bits in slices of ``together`` segments."""
    for first in range(0, segments, together):
        bits = np.zeros((min(together, segments - first), size // 8), dtype=np.uint8)
        found = rows.where(F.col("segment").between(first, first + len(bits) - 1)).toArrow()
        for segment, held in zip(found.column("segment").to_numpy(), found.column("bits")):
            bits[segment - first] = np.frombuffer(held.as_buffer(), dtype=np.uint8)
        yield CountFilter(segments, first, bits)


def train(texts: DataFrame) -> tuple[Model, DataFrame, DataFrame]:
    """The model of the column ``text``: the frequent words, a table ``key, n, left_over`` of all others, and the pairs."""
    checkpoint_root(texts.sparkSession)
    only = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = only.mapInArrow(lambda b: _summed(tokenize(p.column(0)).token for p in _parts(b, 0)), "key long, n long")
    counts = _stored(counted.groupBy("key").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = max(2, math.ceil(total * WORD_SHARE))

    pairs = _stored(only.mapInArrow(_count_pairs, "before long, after long, n long").groupBy("before", "after")
                    .agg(F.sum("n").alias("n")).where(F.col("n") >= 2))
    followed = (pairs.join(counts.select(F.col("key").alias("after"), F.col("n").alias("after_n")), "after")
                .groupBy("before").agg(F.sum(F.col("n") - DISCOUNT).alias("taken"), F.sum("after_n").alias("owned")))
    left_over = (F.greatest(1 - F.col("taken") / F.col("n"), F.lit(1e-6))
                 / F.greatest(1 - F.col("owned") / (total + 1), F.lit(1e-6)))
    words = _stored(counts.join(followed.withColumnRenamed("before", "key"), "key", "left")
                    .select("key", "n", F.coalesce(left_over, F.lit(1.0)).alias("left_over")))
    word, count, left = _arrays(words.where(F.col("n") >= least))
    order = np.argsort(word.view(np.uint64))
    model = Model(total, distinct, word.view(np.uint64)[order], count[order], left[order])
    return model, words.where(F.col("n") < least), pairs


def _find(words: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted word, or -1."""
    if not len(words):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
    return np.where(words[at] == wanted, at, -1)


def _score(batches: Iterator[pa.RecordBatch], model: Model, pairs: CountFilter) -> Iterator[pa.RecordBatch]:
    """Sums over the tokens of each text whose pairs the slice ``pairs`` owns, and the rare words among them.

    log10 of a token's probability is a sum of terms of its pair, of the token and of the one before.
    Terms of frequent words are summed here.  A rare word has a row for each text, with the ``times``
    it occurs, how often log10 of its count is to be added (``counted``), and how often that of what it leaves over (``opens``).
    """
    # Place -1 is that of a word that the model does not hold; its terms are 0 here.
    weight = math.log10(model.total + model.distinct + 1)
    count, known_base = np.append(np.log10(model.count), 0.0), np.append(np.log10(model.count + 1.0), 0.0)
    left_over, most = np.append(np.log10(model.left_over), 0.0), np.append(model.count, np.iinfo(np.int64).max)
    for part in _parts(batches, 3):
        size, (token, text) = len(part), tokenize(part.column(3))
        key, before = pair_keys(token), np.concatenate([[_END], token[:-1]])
        different, same = np.unique(token, return_inverse=True)
        at = _find(model.word, different)[same]
        at_before = np.concatenate([_find(model.word, np.array([_END])), at[:-1]])
        mine = pairs.owns(key)
        token, text, key, before, at, at_before = (x[mine] for x in (token, text, key, before, at, at_before))
        unique, same = np.unique(key, return_inverse=True)
        together = np.minimum(pairs.counts(unique)[same], most[at_before])
        held = together > 0
        chance = np.where(held, np.log10(np.maximum(together, 1) - DISCOUNT) - count[at_before],
                          left_over[at_before] + count[at] - math.log10(model.total + 1))
        summed = lambda values: np.bincount(text, weights=values, minlength=size)
        length = np.bincount(text, minlength=size)
        own = pa.StructArray.from_arrays(
            [part.column(2), pa.array(np.full(size, int(pairs.first == 0))), pa.array(length),
             pa.array(np.bincount(text[at >= 0], minlength=size)), pa.array(summed(known_base[at]) - weight * length),
             pa.array(summed(chance))], ["held_out", "rows", "tokens", "known", "base", "score"])

        rare, rare_before = at < 0, at_before < 0
        word, which = np.unique(np.concatenate([token[rare], before[rare_before]]), return_inverse=True)
        sought, row = np.unique(np.concatenate([text[rare], text[rare_before]]) << 32 | which, return_inverse=True)
        tally = lambda tokens, befores: pa.array(np.concatenate([np.zeros(size, dtype=np.int64), np.bincount(
            row, weights=np.concatenate([tokens, befores]), minlength=len(sought)).astype(np.int64)]))
        leads = held[rare_before].astype(np.int64)
        # A text's own sums have a row too, whose key is no word's and differs from text to text.
        alone = mix(part.column(1).fill_null(0).to_numpy().view(np.uint64) + np.uint64(1))
        yield pa.RecordBatch.from_arrays(
            [*part.select(["doc_id", "text_key"]).take(pa.array(np.concatenate([np.arange(size), sought >> 32]))).columns,
             pa.array(np.concatenate([alone, word[sought & 0xFFFFFFFF]]).view(np.int64)),
             tally(np.ones(rare.sum()), np.zeros(len(leads))), tally(~held[rare], -leads), tally(np.zeros(rare.sum()), 1 - leads),
             pa.concat_arrays([own, pa.nulls(len(sought), own.type)])],
            ["doc_id", "text_key", "key", "times", "counted", "opens", "own"])


def score_documents(docs: DataFrame, held_out: Column, segment_bits: int = SEGMENT_BITS, slice_segments: int = SLICE) -> DataFrame:
    """Score every text of ``docs (doc_id, text)`` by a model of those that are not held out.

    Words are runs of characters other than ASCII white space, A-Z in lower case;
    a null text is empty, and every text ends with a token of its own.  Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    ``n_known`` counts tokens that occur in training; ``base_score`` is log10 of
    the probability under exact word counts plus one; ``score`` is the model's.
    The filter of pairs is sent to the workers in slices of ``slice_segments`` segments of ``segment_bits`` bits.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select("doc_id", text_key().alias("text_key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    model, rare, pairs = train(rows.where(~F.col("held_out")))
    words = sc.broadcast(model)
    own = lambda field: F.coalesce(F.col("own")[field], F.lit(0))
    seen, left_over = F.coalesce("n", F.lit(0)), F.coalesce("left_over", F.lit(1.0))
    sums = {"rows": own("rows"), "tokens": own("tokens"), "known": own("known") + F.when(seen > 0, F.col("times")).otherwise(0),
            "base": own("base") + F.col("times") * F.log10(seen + 1),
            "score": own("score") + F.col("counted") * F.log10(F.greatest(seen, F.lit(1))) + F.col("opens") * F.log10(left_over)}

    def scored(part: Broadcast) -> DataFrame:
        found = rows.mapInArrow(lambda batches: _score(batches, words.value, part.value),
                                "doc_id long, text_key long, key long, times long, counted long, opens long, own struct<held_out: boolean, "
                                "rows: long, tokens: long, known: long, base: double, score: double>")
        return (found.join(rare, "key", "left").where(F.col("own").isNotNull() | F.col("n").isNotNull()).groupBy("doc_id", "text_key")
                .agg(F.max(F.col("own")["held_out"]).alias("held_out"), *(F.sum(value).alias(name) for name, value in sums.items())))

    passes = []
    for part in slices(*_segments(pairs, segment_bits), segment_bits, slice_segments):
        sent = sc.broadcast(part)
        # Stored, so that the workers can forget one slice before the next comes.
        passes.append(_stored(scored(sent)))
        sent.destroy()
    whole = reduce(DataFrame.unionByName, passes).groupBy("doc_id", "text_key").agg(
        F.max("held_out").alias("held_out"), *(F.sum(name).alias(name) for name in sums))
    # Rows equal in id and text were summed together.
    return (whole.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "held_out", F.expr("tokens div rows").alias("n_tokens"), F.expr("known div rows").alias("n_known"),
                    F.lit(model.total).cast("bigint").alias("train_tokens"), (F.col("base") / F.col("rows")).alias("base_score"),
                    (F.col("score") / F.col("rows")).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document; a seventh of them, by a checksum of the id, is held out of training."""
    return score_documents(table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
