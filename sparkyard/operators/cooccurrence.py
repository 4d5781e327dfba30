"""Item-pair statistics over (user, item, value) entries.

For every item pair i < j that shares at least one user this computes

* ``shared`` - users with both items,
* ``dot``    - sum of v_i * v_j over those users,
* ``sq_i``   - sum of v_i^2 over those users, and ``sq_j`` likewise,

which is all the pair-level input that cosine, Jaccard, log-likelihood and
Euclidean measures need.

A user with very many items is dealt into blocks of items, and every pair of
blocks is joined by itself, so that one heavy user is the work of many tasks.
Pairs are summed where they arise before they are shuffled.  That suits few items,
whose pairs recur.  Among many items most pairs are rare: :func:`pair_moments_by_cell`
sends the entries to where their pairs are summed, and no pair is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About as many items of one user are joined with each other in one go.
BLOCK_ITEMS = 1000

# A cell meets two groups of items. Its task holds all entries of both, and sums about CELL_PAIRS pairs, STEP_PAIRS at once.
GROUP_ENTRIES, CELL_PAIRS, STEP_PAIRS = 2_000_000, 50_000_000, 2_000_000

# Groups that keep a cluster busy, unless they would have fewer entries than SMALL_GROUP.
GROUPS, SMALL_GROUP = 16, 25_000

# Entries of a group travel in blocks of about this size.
BLOCK_ENTRIES = 10_000


def item_blocks(entries: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``entries (u, i, ...)`` once for every block that they meet: ``own`` is theirs, ``other`` the one met."""
    heavy = (entries.groupBy("u").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_items)
             .select("u", F.ceil(F.col("_n") / block_items).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    return (entries.join(heavy, "u", "left")
            .select(*entries.columns, F.pmod(F.xxhash64("i"), blocks).cast("int").alias("own"),
                    F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")))


def pair_moments(entries: DataFrame, user: str, item: str, value: str,
                 block_items: int = BLOCK_ITEMS, totals: DataFrame | None = None) -> DataFrame:
    """Pair statistics (item_i < item_j) of (user, item, value) entries.

    Each (user, item) must occur at most once in ``entries``.  With ``totals`` (see
    :func:`item_totals`) each pair also has both items' ``n`` and ``s``.  They are joined to
    the entries, so that the pairs, which are far more, are shuffled only once.
    """
    rows = entries.select(F.col(user).cast("long").alias("u"), F.col(item).cast("long").alias("i"),
                          F.col(value).cast("double").alias("v"))
    kept = []
    if totals is not None:
        rows, kept = rows.join(totals.withColumnRenamed("item", "i"), "i"), ["n", "s"]
    dealt = item_blocks(rows, block_items)
    left = dealt.select("u", F.col("own").alias("a"), F.col("other").alias("b"), F.col("i").alias("item_i"),
                        F.col("v").alias("v_i"), *[F.col(c).alias(f"{c}_i") for c in kept])
    right = dealt.select("u", F.col("other").alias("a"), F.col("own").alias("b"), F.col("i").alias("item_j"),
                         F.col("v").alias("v_j"), *[F.col(c).alias(f"{c}_j") for c in kept])
    return (left.join(right, ["u", "a", "b"]).where(F.col("item_i") < F.col("item_j"))
            .groupBy("item_i", "item_j")
            .agg(F.count(F.lit(1)).alias("shared"), F.sum(F.col("v_i") * F.col("v_j")).alias("dot"),
                 F.sum(F.col("v_i") * F.col("v_i")).alias("sq_i"), F.sum(F.col("v_j") * F.col("v_j")).alias("sq_j"),
                 *[F.max(f"{c}_{side}").alias(f"{c}_{side}") for c in kept for side in "ij"]))


def pair_moments_by_cell(entries: DataFrame, user: str, item: str, value: str, totals: bool = False,
                         cell_pairs: int = CELL_PAIRS) -> DataFrame:
    """The rows of :func:`pair_moments`, summed in cells of two groups of items each.

    Items are dealt into groups by a hash, and each group goes to every cell that it is
    part of.  There are few groups, so the shuffle is a small multiple of the entries,
    however many pairs they make.  With ``totals`` each pair has both items' ``n`` and
    ``s`` (see :func:`item_totals`) in place of ``sq_i`` and ``sq_j``.  Values are not null.
    """
    u, i = F.col(user).cast("long"), F.col(item).cast("long")
    rows = entries.select(u.alias("u"), i.alias("i"), F.col(value).cast("double").alias("v")).where("i is not null")
    size = (rows.groupBy("u").agg(F.count(F.lit(1)).cast("double").alias("n"))
            .agg(F.sum("n").alias("entries"), F.sum(F.col("n") * F.col("n") / 2).alias("pairs")).first())
    count, pairs = size.entries or 0.0, size.pairs or 0.0
    groups = max(math.ceil(count / GROUP_ENTRIES), math.ceil(math.sqrt(2 * pairs / cell_pairs)),
                 min(GROUPS, 1 + int(count / SMALL_GROUP)))
    blocks = math.ceil(count / groups / BLOCK_ENTRIES) or 1
    packed = (rows.groupBy(F.pmod(F.xxhash64("i"), F.lit(groups)).alias("group"), F.pmod(F.xxhash64("u"), F.lit(blocks)))
              .agg(F.array_sort(F.collect_list(F.struct("u", "i", "v"))).alias("e"))
              .select("group", F.col("e.u").alias("u"), F.col("e.i").alias("i"), F.col("e.v").alias("v")))
    met = (packed.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other"))
           .select((F.least("group", "other") * groups + F.greatest("group", "other")).alias("cell"),
                   (F.col("group") > F.col("other")).alias("right"), "u", "i", "v"))

    def moments(cell: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = divmod(cell[0].as_py(), groups)
        return _cell_moments(pa.Table.from_batches(batches), first == second, totals)

    kept = "n_i long, n_j long, s_i double, s_j double" if totals else "sq_i double, sq_j double"
    return (met.repartition(groups * (groups + 1), "cell").groupBy("cell")
            .applyInArrow(moments, f"item_i long, item_j long, shared long, dot double, {kept}"))


def _cell_moments(rows: pa.Table, same: bool, totals: bool) -> Iterator[pa.RecordBatch]:
    """Pair statistics of the items of two groups, or of one group with itself, a few items at a time."""
    def side(part: pa.Table):
        u, i, v = (part.column(c).combine_chunks().flatten() for c in "uiv")
        items, at = np.unique(i.to_numpy(), return_inverse=True)
        v, known = v.to_numpy(), u.is_valid().to_numpy(zero_copy_only=False)
        sums = np.bincount(at, minlength=len(items)), np.bincount(at, v * v, len(items))
        return items, sums, u.drop_null().to_numpy(), at[known], v[known]

    left = side(rows.filter(pc.invert(rows.column("right"))))
    right = left if same else side(rows.filter(rows.column("right")))
    (items, sums, u, row, v), (others, other_sums, other_u, column, w) = left, right
    by_row, by_user = np.argsort(row, kind="stable"), np.argsort(other_u, kind="stable")
    u, row, v, other_u, column, w = u[by_row], row[by_row], v[by_row], other_u[by_user], column[by_user], w[by_user]
    start = np.searchsorted(other_u, u, "left")
    met = np.searchsorted(other_u, u, "right") - start
    # Where each item's entries begin, and how many pairs come before them.
    entry = np.searchsorted(row, np.arange(len(items) + 1))
    before = np.concatenate([[0], np.cumsum(met)])[entry]
    low, width = 0, max(1, len(others))
    while low < len(items):
        high = min(low + max(1, STEP_PAIRS // width), int(np.searchsorted(before, before[low] + STEP_PAIRS, "right")) - 1)
        high = min(max(high, low + 1), len(items))
        own = slice(entry[low], entry[high])
        x = np.repeat(np.arange(entry[low], entry[high]), met[own])
        y = np.arange(len(x)) + np.repeat(start[own] - (np.cumsum(met[own]) - met[own]), met[own])
        pair = (row[x] - low) * width + column[y]
        shared = np.bincount(pair)
        found = np.flatnonzero(shared)
        a, b = found // width + low, found % width
        if same:
            once = items[a] < others[b]
            found, a, b = found[once], a[once], b[once]
        swap = items[a] > others[b]

        def both(of_a: np.ndarray, of_b: np.ndarray) -> list[np.ndarray]:
            return [np.where(swap, of_b, of_a), np.where(swap, of_a, of_b)]

        columns = [*both(items[a], others[b]), shared[found], np.bincount(pair, v[x] * w[y])[found]]
        if totals:
            columns += [c for k in (0, 1) for c in both(sums[k][a], other_sums[k][b])]
        else:
            columns += both(np.bincount(pair, v[x] ** 2)[found], np.bincount(pair, w[y] ** 2)[found])
        names = ["item_i", "item_j", "shared", "dot", *(["n_i", "n_j", "s_i", "s_j"] if totals else ["sq_i", "sq_j"])]
        yield from pa.table(columns, names).to_batches(max_chunksize=100_000)
        low = high


def item_totals(entries: DataFrame, item: str, value: str) -> DataFrame:
    """Per item: number of users and sum of squared values."""
    return (entries.groupBy(F.col(item).cast("long").alias("item"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.pow(F.col(value), 2)).alias("s")))


def mirror(pairs: DataFrame, value_cols: list[str]) -> DataFrame:
    """Both directions of upper-triangle pair rows (item_i, item_j, values)."""
    def row(i: str, j: str):
        return F.struct(F.col(i).alias("movie_i"), F.col(j).alias("movie_j"), *value_cols)
    return pairs.select(F.inline(F.array(row("item_i", "item_j"), row("item_j", "item_i"))))
