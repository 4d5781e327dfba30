"""Comparing the members of groups with each other, whatever the size of a group.

A group is dealt into blocks of bounded size, and every pair of blocks becomes a
unit of work of its own.  A unit does not return its pairs but, for each member,
the number of partners and one link towards the lowest member it is connected to:
as many rows as it has members, and enough to find the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FAR = np.iinfo(np.int64).max


def paired_blocks(rows: DataFrame, key: Sequence[str], member: str, about: DataFrame,
                  size: int) -> DataFrame:
    """Rows of groups with several members, once for every pair of blocks that they are part of.

    Adds ``unit``, by which the rows are partitioned and sorted, and ``side``: 0
    and 1 for the two blocks of a pair, 2 where a block meets itself.  The columns
    of ``about`` are joined by ``member`` to the rows that have somebody to meet.
    """
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    own, other = F.col("_own"), F.col("_other")
    return (rows.join(sizes, list(key))
            .withColumn("_blocks", F.ceil(F.col("_n") / size).cast("int"))
            .withColumn("_own", F.pmod(F.xxhash64(F.lit("block"), member), "_blocks").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .select(*rows.columns, F.xxhash64(*key, F.least(own, other), F.greatest(own, other)).alias("unit"),
                    F.when(own == other, 2).when(own < other, 0).otherwise(1).alias("side"))
            .join(about, member).repartition("unit").sortWithinPartitions("unit"))


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one unit after another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        unit = batch.column(batch.schema.names.index("unit")).to_numpy()
        if held and len(unit) and held[-1].column(batch.schema.names.index("unit"))[-1].as_py() != unit[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1).tolist(), len(unit)]
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        if len(unit):
            held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks to compare; both are all rows where a block meets itself."""
    side = table.column("side").to_numpy()
    return np.flatnonzero(side != 1), np.flatnonzero(side != 0)


def roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest member connected to each, given which of ``left`` and ``right`` are linked."""
    low_left, low_right = left, right
    while True:
        right_now = np.minimum(low_right, np.where(linked, low_left[:, None], _FAR).min(axis=0, initial=_FAR))
        left_now = np.minimum(low_left, np.where(linked, right_now, _FAR).min(axis=1, initial=_FAR))
        if (left_now == low_left).all() and (right_now == low_right).all():
            return low_left, low_right
        low_left, low_right = left_now, right_now


LINKS = "member long, root long, partners long"


def link_rows(linked: np.ndarray, left: np.ndarray, right: np.ndarray, left_weight: np.ndarray,
              right_weight: np.ndarray, itself: bool) -> pa.RecordBatch | None:
    """Rows of ``LINKS`` for members with a partner; a partner counts as its weight says."""
    if not linked.any():
        return None
    low_left, low_right = roots(linked, left, right)
    parts = [(left, low_left, linked @ right_weight)]
    if not itself:
        parts.append((right, low_right, left_weight @ linked))
    member, root, partners = (np.concatenate(c).astype(np.int64) for c in zip(*parts))
    some = partners > 0
    return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (member, root, partners)],
                                      [c.split()[0] for c in LINKS.split(", ")])


def connecting_edges(links: DataFrame) -> DataFrame:
    """Edges ``src, dst`` that hold together what ``links`` (columns ``LINKS``) does, in few rows.

    A member of a large group has a root in every unit that it was part of.  It is
    tied to the lowest, and so are the others, which many members have in common.
    """
    roots = links.groupBy("member").agg(F.collect_set("root").alias("roots"))
    return (roots.select(F.explode(F.array_union("roots", F.array("member"))).alias("src"), F.array_min("roots").alias("dst"))
            .where("src <> dst").distinct())
