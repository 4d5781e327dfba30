"""General relational operators built from native DataFrame operations.

Whole-group statistics are computed with a grouped aggregation (partial
aggregation map-side) and joined back, instead of an unbounded window over
the group: with adaptive execution the join splits a skewed group across
tasks, while a window would put a hot group on a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkyard.operators.ranges import with_position


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def partition_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Hash-partition into ``n`` partitions by ``key``; report each row's partition."""
    return (df.repartition(n, F.col(key))
            .withColumn("partition", F.spark_partition_id().cast("int")))


def dedupe_by_key(df: DataFrame, keys, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key by ``order``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def top_k_per_group(df: DataFrame, keys, order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key in ``order`` with a 1-based rank.

    Spark plans ``row_number() <= k`` as a window group limit that already
    trims each group map-side, so a hot group is cut to k rows before the
    shuffle.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def highest_in_task(df: DataFrame, key: str, value: str, tie: str, k: int, within: float = 0.0,
                    pending: int = 1_000_000) -> DataFrame:
    """Rows that may be among the ``k`` highest by ``value`` of their ``key``, ties by lower ``tie``.

    Values no more than ``within`` apart may yet trade places, as when they are rounded later.
    Each task drops other rows while it reads, so that few are left to sort and shuffle.
    ``key`` and ``tie`` are whole numbers without nulls; a null value is the lowest, NaN the highest.
    """
    def height(rows: pa.Table) -> np.ndarray:
        found = pc.if_else(pc.is_nan(rows.column(value)), np.inf, rows.column(value))
        return pc.fill_null(found, -np.inf).to_numpy()

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, left = [], pending
        full, floor = np.empty(0, np.int64), np.empty(0)

        def best() -> tuple[pa.Table, np.ndarray, np.ndarray]:
            """The rows to keep, the keys that have k of them, and the k-th highest value of each."""
            rows = pa.concat_tables(waiting).combine_chunks()
            keys, values = rows.column(key).to_numpy(), height(rows)
            order = np.lexsort((rows.column(tie).to_numpy(), -values, keys))
            keys, values, at = keys[order], values[order], np.arange(len(order))
            begins = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
            differs = begins | np.concatenate([[True], values[1:] != values[:-1]])[:len(keys)]
            first, equal = (np.maximum.accumulate(np.where(c, at, 0)) for c in (begins, differs))
            last = np.flatnonzero(at - first == k - 1)
            lowest = np.full(len(keys), -np.inf)
            lowest[first[last]] = values[last] - within
            return rows.take(order[(at - equal < k) & (values >= lowest[first])]), keys[last], values[last] - within

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if len(full):
                keys = rows.column(key).to_numpy()
                at = np.minimum(np.searchsorted(full, keys), len(full) - 1)
                rows = rows.filter(pa.array((full[at] != keys) | (height(rows) >= floor[at])))
            waiting.append(rows)
            left -= len(rows)
            if left <= 0:
                held, full, floor = best()
                waiting, left = [held], max(pending, len(held))
        if waiting:
            yield from best()[0].to_batches(max_chunksize=100_000)

    return df.mapInArrow(trim, df.schema)


def with_group_stats(df: DataFrame, keys, aggs: dict[str, Column]) -> DataFrame:
    """Attach per-group aggregates (computed with partial aggregation) to each row."""
    keys = _cols(keys)
    stats = df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    # Null-safe: rows whose key is null form a group of their own.
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return df.join(stats, same).drop(*[f"_key_{k}" for k in keys])


def minmax_per_group(df: DataFrame, keys, col: str, out: str = "scaled") -> DataFrame:
    """``(x - min) / (max - min)`` per group; 0.5 when the group is constant."""
    s = with_group_stats(df, keys, {"_mn": F.min(col), "_mx": F.max(col)})
    return (s.withColumn(out, F.when(F.col("_mx") == F.col("_mn"), F.lit(0.5))
                         .otherwise((F.col(col) - F.col("_mn")) / (F.col("_mx") - F.col("_mn"))))
            .drop("_mn", "_mx"))


def zscore_per_group(df: DataFrame, keys, col: str, out: str = "z") -> DataFrame:
    """``(x - mean) / population sd`` per group; constant groups are dropped."""
    s = with_group_stats(df, keys, {"_mu": F.avg(col), "_sd": F.stddev_pop(col)})
    return (s.where(F.col("_sd") > 0)
            .withColumn(out, (F.col(col) - F.col("_mu")) / F.col("_sd"))
            .drop("_mu", "_sd"))


def lp_normalize_per_group(df: DataFrame, keys, col: str, p: float = 2.0,
                           out: str = "normalized") -> DataFrame:
    """``x / (sum x^p)^(1/p)`` per group, with no absolute value; null for a zero norm."""
    s = with_group_stats(df, keys, {"_norm": F.pow(F.sum(F.pow(F.col(col), p)), 1.0 / p)})
    return (s.withColumn(out, F.when(F.col("_norm") != 0, F.col(col) / F.col("_norm")))
            .drop("_norm"))


def assign_dense_ids(df: DataFrame, col: str, out: str = "index") -> DataFrame:
    """A dense 0-based index per distinct non-null value of ``col`` (any orderable type), ascending."""
    return with_position(df.select(col).where(F.col(col).isNotNull()).distinct(), [col], out)


def hash_unit(cols: Sequence[str], seed: int) -> Column:
    """A deterministic number in [0, 1) from the values of ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def split_rows(df: DataFrame, weights: Sequence[float], key: Sequence[str],
               seed: int = 42, out: str = "split") -> DataFrame:
    """Disjoint weighted splits by a hash of ``key``; reruns give the same assignment."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    u = hash_unit(key, seed)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < bounds[i], F.lit(i)).otherwise(expr)
    return df.withColumn(out, expr.cast("int"))


def keep_fraction(df: DataFrame, fraction: float, key: Sequence[str], seed: int = 7) -> DataFrame:
    """Keep each row with probability ``fraction`` decided by a hash of ``key``."""
    return df.where(hash_unit(key, seed) < fraction)


def sample_n(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` input rows without replacement, the same for the same seed.

    Rows are ordered by a seeded hash of all their values and the first n
    kept; Spark runs this as a per-partition top-n and a merge, not a sort.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_h", order).orderBy("_h", *df.columns).limit(n).drop("_h")


def exclude_seen(candidates: DataFrame, history: DataFrame, keys) -> DataFrame:
    """Candidates whose key is not in the history."""
    return candidates.join(history.select(*_cols(keys)).distinct(), _cols(keys), "left_anti")


def join_with_default(values: DataFrame, keys: DataFrame, on, col: str, default) -> DataFrame:
    """Every key, with its value or ``default`` where it has none."""
    return (keys.join(values, _cols(on), "left")
            .withColumn(col, F.coalesce(F.col(col), F.lit(default))))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sql_over_views(sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run SQL over frames registered as temporary views under the given names."""
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def project_filter(df: DataFrame, columns: dict[str, str], predicate: str | None = None) -> DataFrame:
    """Select ``alias -> SQL expression`` pairs (any column names, spaces included) and filter."""
    out = df.where(predicate) if predicate else df
    return out.select(*[F.expr(expr).alias(alias) for alias, expr in columns.items()])


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Retype named columns; text that does not read as the type becomes null."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def fill_categories(df: DataFrame, cols: Sequence[str], value: str = "__NA__") -> DataFrame:
    """Replace nulls in text columns with a sentinel category."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def align_predictions(predicted: DataFrame, actual: DataFrame, keys=("user", "item")) -> DataFrame:
    """Predictions and actual values side by side on a composite key (inner join)."""
    return predicted.join(actual, list(keys))


def sql_function(spark, name: str, args: str, returns: str, body: str) -> None:
    """Register a named SQL scalar function, e.g. ``sql_function(s, "f", "d STRING", "INT", "...")``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")


def vector_mean(df: DataFrame, keys, col: str) -> DataFrame:
    """Element-wise sum and mean of an array<double> column per key (partial aggregation)."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    keys = _cols(keys)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                Summarizer.sum(array_to_vector(col)).alias("_s"))
    return agg.select(*keys, "n", vector_to_array("_s").alias("sum"),
                      F.transform(vector_to_array("_s"), lambda x: x / F.col("n")).alias("mean"))


def sort_limit(df: DataFrame, order: Sequence[Column], n: int | None = None) -> DataFrame:
    """Global sort; with ``n`` only the first n rows (planned as a top-n, not a full sort)."""
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out
