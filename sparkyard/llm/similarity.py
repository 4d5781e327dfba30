"""Documents that share most of their word shingles: a Jaccard similarity join.

Texts meet if their MinHash signatures agree on a band.  Those that meet are
compared a few signature values at a time, and a pair is dropped as soon as the
posterior probability that its similarity reaches the threshold, given the values
that agree so far, falls below a tolerance.  What is left connects texts into small
clusters, and inside a cluster the shingle sets of all pairs are compared exactly.

Equal word sequences are one member with a number of copies.  Members are compared
in blocks of bounded size, so one large group is the work of many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.blocks import LINKS, connecting_edges, link_rows, paired_blocks, sides, units
from sparkyard.llm.tables import table, text_key
from sparkyard.llm.vectors import summarise
from sparkyard.llm.words import hash_words, mix, split_words
from sparkyard.operators.graph import connected_components
from sparkyard.session import checkpoint_root

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Two texts at the threshold miss each other in all bands twice in a million times.
BANDS, BAND_VALUES = 25, 4
TOLERANCE = 1e-6
_STEP = 20
_BLOCK = 256

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(1, 1 << 62, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RNG.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest agreeing values out of ``compared`` with which a pair stays.

    With a uniform prior, m agreeing values put the similarity above t with the
    probability that a binomial variable of ``compared + 1`` draws at t is at most m.
    """
    below, n = 0.0, compared + 1
    for m in range(compared + 1):
        below += comb(n, m) * threshold ** m * (1 - threshold) ** (n - m)
        if below >= tolerance:
            return m
    return compared


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, where each text's begin, and a hash of each word sequence.

    A text with fewer than ``size`` words has one shingle of all of them; a text
    without words has none.
    """
    words = split_words(texts)
    hashes, first = hash_words(words), words.first
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(hashes)) - first[text]
    sequence = np.zeros(len(count), dtype=np.uint64)
    np.add.at(sequence, text, mix(hashes + mix(place.astype(np.uint64) + np.uint64(1))))
    total, width = hashes * _PLACES[0], np.minimum(count, size)[text]
    for k in range(1, size):
        following = np.zeros_like(hashes)
        following[:max(0, len(hashes) - k)] = hashes[k:]
        total += np.where(k < width, following * _PLACES[k], np.uint64(0))
    starts = place <= np.maximum(count - size, 0)[text]
    edges = np.concatenate([[0], np.cumsum(np.where(count > 0, np.maximum(count - size, 0) + 1, 0))])
    return mix(total[starts]), edges, mix(sequence)


def signatures(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """MinHash values of each text that has shingles, a row each."""
    starts = edges[:-1][np.diff(edges) > 0]
    out = np.empty((len(starts), len(_FACTORS)), dtype=np.uint32)
    if len(starts):
        for i, factor in enumerate(_FACTORS):
            out[:, i] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), starts)
    return out


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold a few million bytes together."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // 4_000_000
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
    return zip(cuts[:-1], cuts[1:])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in _parts(batch.column(2)):
            part = batch.slice(start, end - start)
            hashes, edges, sequence = shingles(part.column(2))
            worded = np.diff(edges) > 0
            rows = np.cumsum(worded) - 1
            values = signatures(hashes, edges)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(sequence.view(np.int64), mask=~worded),
                 pa.array([values[r].tobytes() if w else None for r, w in zip(rows, worded)], pa.binary())],
                ["doc_id", "text_key", "member", "signature"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32).reshape(-1, BANDS, BAND_VALUES)
        key = np.zeros(values.shape[:2], dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_VALUES):
            key = mix(key + values[:, :, i].astype(np.uint64) * _PLACES[i])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)), pa.array(key.ravel().view(np.int64))], ["member", "band"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members whose signatures leave a similarity above the threshold possible."""
    for unit in units(batches):
        left, right = sides(unit)
        if not len(left) or not len(right):
            continue
        member = unit.column("member").to_numpy()
        values = np.frombuffer(b"".join(unit.column("signature").to_pylist()), dtype=np.uint32).reshape(len(unit), -1)
        i, j = np.nonzero(member[left][:, None] != member[right])
        same = np.zeros(len(i), dtype=np.int64)
        for at in range(0, values.shape[1], _STEP):
            now = slice(at, at + _STEP)
            same += (values[left[i], now] == values[right[j], now]).sum(axis=1)
            stay = same >= fewest_matches(min(at + _STEP, values.shape[1]))
            i, j, same = i[stay], j[stay], same[stay]
        linked = np.zeros((len(left), len(right)), dtype=bool)
        linked[i, j] = True
        ones = np.ones(len(unit), dtype=np.int64)
        found = link_rows(linked, member[left], member[right], ones[left], ones[right], unit.column("side")[0].as_py() == 2)
        if found:
            yield found


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in _parts(batch.column(1)):
            part = batch.slice(start, end - start)
            hashes, edges, _ = shingles(part.column(1))
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(edges[:-1], edges[1:])]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))],
                ["member", "shingles"])


def common(sets: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets ``left`` with the sets ``right``."""
    lengths = sets.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, value, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # Only shingles of several texts can be common to two.
    shared = count[value] > 1
    column = (np.cumsum(count > 1) - 1)[value[shared]]
    owner, width = owner[shared], int((count > 1).sum())
    out = np.zeros((len(left), len(right)), dtype=np.float64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, width, 8192):
        a, b = np.searchsorted(column, [at, at + 8192])
        has = np.zeros((len(sets), min(8192, width - at)), dtype=np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        out += has[left] @ has[right].T
    return out


def near_texts(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between documents whose sets of five-word shingles have a Jaccard similarity of ``threshold`` or more.

    ``docs`` has ``doc_id`` and ``text``.  Returns per row ``doc_id, text_key,
    n_links, component_id, kept``: the number of other documents it links with,
    the lowest id that links lead to (its own included), and whether that is its
    own.  Words are separated by ASCII white space and compared as written.  Equal
    texts link; texts without words link with nothing.  ``threshold`` may be
    raised above 0.8, but not lowered, as the bands would miss pairs.
    """
    if threshold < THRESHOLD:
        raise ValueError(f"the bands are made for similarities of {THRESHOLD} or more")
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    signed = rows.mapInArrow(_sign, "doc_id long, text_key long, member long, signature binary").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key"))
    members = (signed.where("member is not null").groupBy("member")
               .agg(F.count(F.lit(1)).alias("copies"), first.alias("one"), F.first("signature").alias("signature"))
               .select("member", "copies", F.col("one.doc_id").alias("lowest"), "one.text_key", "signature")).checkpoint()
    kinds = members.select("member", "signature")
    bands = kinds.mapInArrow(_bands, "member long, band long")
    likely = paired_blocks(bands, ["band"], "member", kinds, _BLOCK).mapInArrow(_candidates, LINKS)
    clusters = connected_components(connecting_edges(likely).checkpoint()).select(F.col("id").alias("member"), "component")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            left, right = sides(unit)
            if not len(left) or not len(right):
                continue
            member, weight = unit.column("member").to_numpy(), unit.column("copies").to_numpy()
            sets = unit.column("shingles").combine_chunks()
            size, both = sets.value_lengths().to_numpy(), common(sets, left, right)
            either = size[left][:, None] + size[right] - both
            linked = (both >= threshold * either) & (member[left][:, None] != member[right])
            found = link_rows(linked, member[left], member[right], weight[left], weight[right],
                              unit.column("side")[0].as_py() == 2)
            if found:
                yield found

    wanted = clusters.join(members, "member").select("member", "copies", "lowest", "text_key")
    same = [F.col("doc_id").eqNullSafe(F.col("lowest")), F.col("wanted_key") == F.col("text_key")]
    sets = (rows.join(wanted.withColumnRenamed("text_key", "wanted_key"), same).select("member", "text")
            .mapInArrow(_sets, "member long, shingles array<long>").dropDuplicates(["member"])
            .join(members.select("member", "copies"), "member"))
    links = paired_blocks(clusters, ["component"], "member", sets, _BLOCK).mapInArrow(verify, LINKS).checkpoint()
    return summarise(signed.select("doc_id", "text_key", "member"), members.select("member", "copies", "lowest"), links, "doc_id")


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document left of each group that links hold together: the one with the lowest id.

    Of rows equal in id and text one is left.  Documents without words all stay.
    """
    links = near_texts(docs, threshold).where("not kept or n_links > 0").select(
        F.col("doc_id").alias("linked_id"), F.col("text_key").alias("linked_key"), "kept").distinct()
    packed = docs.select(F.struct("*").alias("doc"), "doc_id", text_key().alias("text_key"))
    same = [F.col("doc_id").eqNullSafe(F.col("linked_id")), F.col("text_key") == F.col("linked_key")]
    found = packed.join(links, same, "left").where("coalesce(kept, true)")
    copied = F.col("kept").isNotNull()
    # Rows equal in id and text share their fate, so that the copies among the kept go here.
    one = found.where(copied).dropDuplicates(["doc_id", "text_key"])
    return found.where(~copied).select("doc.*").union(one.select("doc.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all stored documents."""
    return near_texts(table(spark, data_dir, "documents")).select("doc_id", "component_id", "n_links", "kept")
