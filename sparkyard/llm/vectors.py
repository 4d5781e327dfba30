"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction in space, and a vector belongs to every filter whose
direction it exceeds a threshold with: to a cap of the sphere.  Vectors that
point almost the same way share caps.  The directions form a random product
code: the space is rotated and halved, each half has its own small code, and
every pair of code words is a direction.  So a vector's filters are listed from
its products with two short codes, without visiting all directions.  Vectors
that meet in a filter are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.blocks import LINKS, connecting_edges, link_rows, paired_blocks, sides, units
from sparkyard.llm.tables import table
from sparkyard.operators.graph import connected_components
from sparkyard.session import checkpoint_root

# Two codes, with about this many filters a vector in each and no fewer than half as many.
CODES = 2
FILTERS = 16
_BLOCK = 512
# Products of vectors and code words that a task holds at a time.
_PRODUCTS = 4_000_000


def code_books(dimension: int, words: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The halves of a product code as (dimension, words) matrices; sums of their products have unit variance."""
    rng = np.random.default_rng(seed)
    turned = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
    half = dimension // 2
    return tuple(part @ rng.normal(size=(part.shape[1], words)) for part in (turned[:, :half], turned[:, half:]))


def list_filters(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], wanted: float) -> tuple[np.ndarray, np.ndarray]:
    """(vector, filter) pairs of unit vectors and the directions that they exceed the threshold with.

    The threshold is the one that ``wanted`` filters exceed on average.  It is
    lowered in steps for a vector that exceeds it with fewer than half as many.
    """
    rows, filters = [], []
    words = books[0].shape[1]
    first, second = vectors @ books[0], vectors @ books[1]
    best = second.max(axis=1, initial=-np.inf)
    threshold = -NormalDist().inv_cdf(min(0.4, wanted / words ** 2))
    step = max(1, 2_000_000 // words)
    todo = np.arange(len(vectors))
    while len(todo):
        # Only words of the first book that can still reach the threshold are continued.
        row, word = np.nonzero(first[todo] + best[todo, None] >= threshold)
        row = todo[row]
        found_rows, found = [todo[:0]], [todo[:0]]
        for i in range(0, len(row), step):
            r, w = row[i:i + step], word[i:i + step]
            at, other = np.nonzero(first[r, w][:, None] + second[r] >= threshold)
            found_rows.append(r[at])
            found.append(w[at] * words + other)
        found_rows, found = np.concatenate(found_rows), np.concatenate(found)
        enough = np.bincount(found_rows, minlength=len(vectors)) >= min(wanted / 2, words ** 2)
        rows.append(found_rows[enough[found_rows]])
        filters.append(found[enough[found_rows]])
        todo, threshold = todo[~enough[todo]], threshold - 0.15
    return np.concatenate([todo, *rows]), np.concatenate([todo, *filters])


def near_vectors(vectors: DataFrame, cosine: float = 0.98, filters: float = FILTERS, seed: int = 5) -> DataFrame:
    """Links between rows of ``vectors (vec_id, embedding, label)`` with equal labels and a cosine of ``cosine`` or more.

    Returns ``vec_id, n_links, component_id, kept`` per row: how many other rows
    it links with, the lowest id that links lead to (its own included), and
    whether that is its own.  A null label, and a vector that is null, all zero,
    or holds a null or non-finite component, links with nothing; nor do vectors
    of different lengths.  Equal vectors are compared once, for all their rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    x = F.col("embedding")
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, F.xxhash64("label", x)).alias("member"), "label", x)
    distinct = (rows.where("member is not null").groupBy("member")
                .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"),
                     F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("lowest"))).checkpoint()
    # Several directions for each vector keep the filters small at any size.
    words = max(16, math.ceil(math.sqrt(8 * distinct.count())))

    def in_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            members, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths = lists.value_lengths().to_numpy()
            for n in np.unique(lengths).tolist():
                if n not in books:
                    books[n] = [code_books(n, words, seed + c) for c in range(CODES)]
                chosen = np.flatnonzero(lengths == n)
                values = lists.take(pa.array(chosen)).flatten().to_numpy().astype(np.float64).reshape(-1, n)
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                some = max(1, _PRODUCTS // words)
                for start, (code, book) in product(range(0, len(values), some), enumerate(books[n])):
                    row, found = list_filters(values[start:start + some], book, filters)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(members[chosen][start + row]), pa.array(np.full(len(row), n, dtype=np.int32)),
                         pa.array(found * CODES + code)], ["member", "length", "filter"])

    caps = distinct.select("member", "embedding").mapInArrow(
        in_filters, "member long, length int, filter long").checkpoint()
    lists = caps.groupBy("member").agg(F.sort_array(F.collect_list("filter")).alias("filters"))
    held = distinct.select("member", "embedding", "copies").join(lists, "member")
    spread = caps.join(distinct.select("member", "label"), "member")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            left, right = sides(unit)
            if not len(left) or not len(right):
                continue
            values = unit.column("embedding").combine_chunks()
            values = values.flatten().to_numpy().astype(np.float64).reshape(len(unit), -1)
            values /= np.linalg.norm(values, axis=1, keepdims=True)
            member, weight = unit.column("member").to_numpy(), unit.column("copies").to_numpy()
            linked = (values[left] @ values[right].T >= cosine) & (member[left][:, None] != member[right])
            if not linked.any():
                continue
            # A pair is counted in the first filter that it shares.
            lists, here = unit.column("filters").combine_chunks(), unit.column("filter")[0].as_py()
            owner = np.repeat(np.arange(len(unit)), lists.value_lengths().to_numpy())
            before = lists.flatten().to_numpy()
            owner, before = owner[before < here], before[before < here]
            names, column = np.unique(before, return_inverse=True)
            has = np.zeros((len(unit), len(names)), dtype=np.float32)
            has[owner, column] = 1
            linked &= has[left] @ has[right].T == 0
            found = link_rows(linked, member[left], member[right], weight[left], weight[right],
                              unit.column("side")[0].as_py() == 2)
            if found:
                yield found

    links = paired_blocks(spread, ["label", "length", "filter"], "member", held, _BLOCK).mapInArrow(compare, LINKS).checkpoint()
    return summarise(rows.select("vec_id", "member"), distinct.select("member", "copies", "lowest"), links, "vec_id")


def summarise(rows: DataFrame, members: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with ``n_links``, ``component_id`` (the lowest id reachable) and ``kept`` in place of ``member``.

    ``members (member, copies, lowest)`` says how many rows share a member and their
    lowest id; a row without a member is alone.  ``links`` has the columns ``LINKS``.
    """
    parts = connected_components(connecting_edges(links)).withColumnRenamed("id", "member")
    partners = links.groupBy("member").agg(F.sum("partners").alias("partners"))
    linked = parts.join(members, "member")
    lowest = linked.groupBy("component").agg(F.min("lowest").alias("part_lowest"))
    # Few members link with others; the rest need no component.
    about = (members.join(partners, "member", "left")
             .join(linked.select("member", "component").join(lowest, "component").drop("component"), "member", "left")
             .select("member", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("part_lowest", "lowest").alias("component_id")))
    kept = [c for c in rows.columns if c != "member"]
    alone = rows.where("member is null").select(*kept, F.lit(0).cast("bigint").alias("n_links"),
                                                F.col(id_col).alias("component_id"))
    out = rows.where("member is not null").join(about, "member").select(*kept, "n_links", "component_id").union(alone)
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all stored vectors."""
    return near_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
