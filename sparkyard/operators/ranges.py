"""Global row numbers and running sums over range-partitioned rows.

Rows are range-partitioned and sorted, each partition is counted (or summed),
and the totals of the partitions below are added to the position (or running
sum) inside a partition.  Only one row per partition is ever brought together,
and any orderable type works.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The lower 33 bits of monotonically_increasing_id() are the row's position in its partition.
_POSITION_BITS = (1 << 33) - 1


def _in_order(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Rows in global order with their partition ``_part`` and position ``_pos``.

    Range boundaries come from a sample, so the rows are persisted: both readers
    below must see the same partitions.
    """
    return (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumns({"_part": F.spark_partition_id(),
                          "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS))})
            .persist())


def release(held: list[DataFrame]) -> None:
    """Let go of persisted rows that no later step reads."""
    while held:
        held.pop().unpersist()


def _totals_below(rows: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Per partition, each total summed over the partitions before it."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_part").agg(*[c.alias(n) for n, c in totals.items()])
    return sums.select("_part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in totals])


def with_position(df: DataFrame, order: Sequence[Column | str], out: str = "index",
                  held: list[DataFrame] | None = None) -> DataFrame:
    """Add each row's 0-based position in the global ``order`` (ties in any order).

    The persisted rows are added to ``held``, for :func:`release` once the result is stored.
    """
    rows = _in_order(df, order)
    if held is not None:
        held.append(rows)
    below = _totals_below(rows, {"_below": F.count(F.lit(1))})
    return (rows.join(F.broadcast(below), "_part")
            .select(*df.columns, (F.col("_below") + F.col("_pos")).cast("bigint").alias(out)))


def with_running_sums(df: DataFrame, order: Sequence[Column | str],
                      sums: Mapping[str, str], held: list[DataFrame] | None = None) -> DataFrame:
    """Add running sums over the global ``order``: ``{new column: summed column}``, own row included.

    The persisted rows are added to ``held``, for :func:`release` once the result is stored.
    """
    rows = _in_order(df, order)
    if held is not None:
        held.append(rows)
    below = _totals_below(rows, {f"_below_{n}": F.sum(c) for n, c in sums.items()})
    up_to_here = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(F.broadcast(below), "_part")
            .select(*df.columns, *[(F.sum(c).over(up_to_here) + F.col(f"_below_{n}")).alias(n)
                                   for n, c in sums.items()]))
