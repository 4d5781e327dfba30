"""Ranked search: the highest-scoring documents for each of many items.

Documents are indexed in blocks.  The index of a block is a grid with a row for
every term that items use and a column for every document; a filled cell holds
what the term adds to the document's score.  The grid is stored as a compressed
quadtree: a node knows which of its four quarters hold anything and the greatest
value inside.  A search begins with the whole block and follows all of the
item's rows at once.  It always goes on with the document ranges that promise
most, and ends when none left can reach the documents already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.llm.tables import table
from sparkyard.llm.words import hash_words, slices, split_words
from sparkyard.session import scratch_path

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN_TERMS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

# Terms of all items that one pass over the documents looks for, about; they are sent to every worker.
TERMS_A_PASS = 2_000_000
# Filled cells in the grid of one block.
CELLS = 2_000_000
# Document ranges that a search looks into at a time.
_WIDTH = 256
_NO_ID = np.iinfo(np.int64).max
_ONES = np.array([bin(mask).count("1") for mask in range(16)], dtype=np.int8)


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero before every bit of numbers below 2^31."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


class Best(NamedTuple):
    """Scores and document ids found so far, best first."""

    scores: np.ndarray
    ids: np.ndarray

    def with_more(self, scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:k]
        return Best(scores[order], ids[order])


NOTHING = Best(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))


class Grid:
    """A quadtree over (term, document) cells with the greatest value of every quarter."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, ids: np.ndarray):
        """``ids`` are the documents' ids, ascending; ``columns`` are positions in it."""
        row_bits, column_bits = max(1, (n_rows - 1).bit_length()), max(1, (len(ids) - 1).bit_length())
        self.height, self.ids = max(row_bits, column_bits), ids
        # The shorter side is stretched, so that its rows or columns part early.
        self.row_shift, self.column_shift = self.height - row_bits, self.height - column_bits
        place = _spread(rows << self.row_shift) << 1 | _spread(columns << self.column_shift)
        order = np.argsort(place)
        place, most = place[order], values[order]
        # From cells to the root; node 0 stands for an empty quarter.
        levels = [(most, np.zeros(len(most), dtype=np.int64), np.zeros(len(most), dtype=np.uint8))]
        for _ in range(self.height):
            first = np.flatnonzero(np.concatenate([[True], place[1:] >> 2 != place[:-1] >> 2]))
            quarters = np.bitwise_or.reduceat(np.left_shift(1, place & 3).astype(np.uint8), first)
            place, most = place[first] >> 2, np.maximum.reduceat(most, first)
            levels.append((most, first, quarters))
        levels.reverse()
        begins = np.cumsum([1, *[len(level[0]) for level in levels]])
        self.most = np.concatenate([[0], *[most for most, _, _ in levels]])
        self.first = np.concatenate([[0], *[first + begin for (_, first, _), begin in zip(levels, begins[1:])]]).astype(np.int32)
        self.quarters = np.concatenate([[0], *[quarters for _, _, quarters in levels]]).astype(np.uint8)

    def search(self, rows: np.ndarray, k: int, best: Best = NOTHING) -> Best:
        """The ``k`` documents with the greatest sums over ``rows``, together with those already found.

        Equal sums go by ascending id; documents with a sum of 0 don't count.
        """
        rows = rows << self.row_shift
        # A range of documents: the most that it can reach, its level, its number there, and a node for every row.
        reach, level, number = np.array([self.most[1] * len(rows)]), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        nodes = np.ones((1, len(rows)), dtype=np.int32)
        while len(reach):
            if len(reach) > _WIDTH:
                order = np.argpartition(-reach, _WIDTH)
                now, later = order[:_WIDTH], order[_WIDTH:]
            else:
                now, later = slice(None), slice(0, 0)
            down = self.height - 1 - level[now]
            quarters, first = self.quarters[nodes[now]], self.first[nodes[now]]
            lower = (rows >> down[:, None] & 1) << 1
            halves = []
            for right in (0, 1):
                bit = np.left_shift(1, lower | right).astype(np.uint8)
                halves.append(np.where(quarters & bit, first + _ONES[quarters & (bit - 1)], 0))
            new = np.concatenate(halves)
            new_reach, new_level = self.most[new].sum(axis=1), np.tile(level[now] + 1, 2)
            new_number = np.concatenate([number[now] << 1, number[now] << 1 | 1])
            done = (new_level == self.height) & (new_reach > 0)
            if done.any():
                best = best.with_more(new_reach[done], self.ids[new_number[done] >> self.column_shift], k)
            going = (new_level < self.height) & (new_reach > 0)
            reach, level = np.concatenate([reach[later], new_reach[going]]), np.concatenate([level[later], new_level[going]])
            number, nodes = np.concatenate([number[later], new_number[going]]), np.concatenate([nodes[later], new[going]])
            if len(best.scores) == k:
                # Columns go by id, so the first of a range has its lowest.
                lowest = self.ids[np.minimum(number << (self.height - level) >> self.column_shift, len(self.ids) - 1)]
                able = (reach > best.scores[-1]) | (reach == best.scores[-1]) & (lowest < best.ids[-1])
                reach, level, number, nodes = reach[able], level[able], number[able], nodes[able]
        return best


def _item_terms(items: DataFrame) -> DataFrame:
    """Hashes ``term`` of the distinct terms of every item; rows with the same ``item`` are one item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = split_words(batch.column(1), lower=True, outside=_BETWEEN_TERMS)
            item = np.repeat(np.arange(len(batch)), np.diff(words.first))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(item)), pa.array(hash_words(words).view(np.int64))],
                                             ["item", "term"])

    return items.mapInArrow(split, f"item {items.schema[0].dataType.simpleString()}, term long").distinct()


def _occurrences(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For every document its number of terms ``n`` and how often it has each of ``terms`` (positions in it)."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, 1):
            words = split_words(batch.column(1), lower=True, outside=_BETWEEN_TERMS)
            hashes, n = hash_words(words), np.diff(words.first)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            wanted = known[at] == hashes
            pairs, counts = np.unique(np.repeat(np.arange(len(batch)), n)[wanted] * len(known) + at[wanted], return_counts=True)
            edges = pa.array(np.searchsorted(pairs, np.arange(len(batch) + 1) * len(known)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.ListArray.from_arrays(edges, pa.array((pairs % len(known)).astype(np.int32))),
                 pa.ListArray.from_arrays(edges, pa.array(counts.astype(np.int32)))], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, cells = [], 0
    for batch in batches:
        held.append(batch)
        cells += len(batch.column(2).flatten())
        if cells >= CELLS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, cells = [], 0
    if cells:
        yield pa.Table.from_batches(held).combine_chunks()


def _search_blocks(found: DataFrame, items: Sequence[np.ndarray], weights: np.ndarray, documents: int, length: int,
                   k: int) -> DataFrame:
    """The ``k`` best documents of every task for every item (a position in ``items``)."""
    shared = found.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of, weight = shared.value
        best = [NOTHING] * len(rows_of)
        for block in _blocks(batches):
            ids = block.column(0).fill_null(_NO_ID).to_numpy()
            order = np.argsort(ids, kind="stable")
            column = np.empty(len(ids), dtype=np.int64)
            column[order] = np.arange(len(ids))
            terms, counts = (block.column(c).chunk(0) for c in (2, 3))
            sizes = np.diff(terms.offsets.to_numpy())
            rows, times = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            damping = 10 + 90 * block.column(1).to_numpy() * documents // length
            values = weight[rows] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(damping, sizes)))
            grid = Grid(rows, np.repeat(column, sizes), values, len(weight), ids[order])
            best = [grid.search(r, k, b) for r, b in zip(rows_of, best)]
        of_item = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(of_item), pa.array(ids, mask=ids == _NO_ID),
                                          pa.array(np.concatenate([b.scores for b in best]))], ["item", "id", "score"])

    return found.mapInArrow(search, "item long, id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id",
                   text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item_id, rank, doc_id, score``.

    With N documents that have terms, L terms in all of them, n in one document,
    df documents that hold a term and tf occurrences of it in one document, each of
    an item's terms adds ``w * (10^9 tf div (1000 tf + 8 m))``, where ``w`` is
    ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` and ``m`` is ``10 + 90 n N div L``.

    Documents that share no term with an item, or only terms that all documents
    hold, aren't returned for it.  Equal scores go by ascending id, null ids last.
    Null texts have no terms.  Every row is a document, also if ids repeat; rows of
    ``items`` with the same id (null too) are one item with the terms of all.
    Document ids are integers.  Other columns have no effect.

    Items are searched in passes of about ``TERMS_A_PASS`` terms, so that what is
    sent to the workers stays small however many there are.
    """
    spark = docs.sparkSession
    docs, folder = docs.select(F.col(doc_id).cast("long"), text), scratch_path(spark, "search")
    kind = items.schema[item_id].dataType.simpleString()
    _item_terms(items.select(item_id, text)).write.parquet(f"{folder}/items")
    wanted = spark.read.parquet(f"{folder}/items")
    passes = math.ceil(wanted.count() / TERMS_A_PASS)
    results = [spark.createDataFrame([], f"`{item_id}` {kind}, rank int, `{doc_id}` long, score long")]
    for number in range(passes):
        part = wanted.where(F.pmod(F.xxhash64(F.lit("pass"), "item"), F.lit(passes)) == number).toArrow()
        if not len(part):
            continue
        terms, row = np.unique(part.column("term").to_numpy().view(np.uint64), return_inverse=True)
        names = part.column("item").combine_chunks().dictionary_encode(null_encoding="encode")
        of_item = names.indices.to_numpy()
        order = np.argsort(of_item, kind="stable")
        rows_of = np.split(row[order], np.flatnonzero(np.diff(of_item[order])) + 1)

        _occurrences(docs, terms).write.parquet(f"{folder}/{number}")
        found = spark.read.parquet(f"{folder}/{number}").where("n > 0")
        documents, length = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
        holding = np.zeros(len(terms), dtype=np.int64)
        for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)

        best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = (_search_blocks(found, rows_of, weights, documents, length, k)
                  .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))
        named = spark.createDataFrame(pa.table({"item": np.arange(len(rows_of)), item_id: names.dictionary}))
        results.append(ranked.join(F.broadcast(named), "item").select(item_id, "rank", F.col("id").alias(doc_id), "score"))
    whole = results[0]
    for result in results[1:]:
        whole = whole.union(result)
    return whole


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, to see where benchmarks leaked into the corpus."""
    return best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
