"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code of ``bits`` bits is cut into m segments and indexed by each.  If two
codes differ in at most m * (r + 1) - 1 bits, some segment differs in at most r
bits.  So once every segment has been searched out to radius r, every code
within that distance has been seen.  The radius grows from 0, for the queries
still open, until the k-th verified distance is covered; ties at the k-th
distance are then covered too, and are settled by the lower id.  A code that is
seen before its distance is covered may not be seen again in time, so it is kept
unless k nearer ones are known.

Equal codes are one index entry that keeps its k lowest ids, so a very common
code costs no more than a rare one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkyard.llm.tables import table
from sparkyard.session import checkpoint_root


def sign_code(vector: str, bits: int = 64) -> Column:
    """Bit i is 1 where component i is positive; null for a null vector or one of another length."""
    ones = [F.when(F.try_element_at(F.col(vector), F.lit(i + 1)) > 0, F.shiftleft(F.lit(1).cast("bigint"), i))
            .otherwise(F.lit(0).cast("bigint")) for i in range(bits)]
    code = ones[0]
    for bit in ones[1:]:
        code = code.bitwiseOR(bit)
    return F.when(F.size(vector) == bits, code)


def _segments(bits: int, m: int) -> list[tuple[int, int]]:
    """(shift, width) of m segments that cover all bits."""
    edges = [bits * i // m for i in range(m + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(code: str, shift: int, width: int) -> Column:
    mask = (1 << width) - 1
    return F.shiftrightunsigned(F.col(code), shift).bitwiseAND(F.lit(mask if width < 64 else -1).cast("bigint"))


def _by_segment(codes: DataFrame, code: str, segments: list[tuple[int, int]]) -> DataFrame:
    parts = F.array(*[F.struct(F.lit(s).alias("segment"), _segment(code, *cut).alias("value"))
                      for s, cut in enumerate(segments)])
    return codes.select("*", F.inline(parts))


def _within(codes: DataFrame, code: str, segments: list[tuple[int, int]], radius: int) -> DataFrame:
    """Per code and segment, every value that differs from the code's own in ``radius`` bits.

    The bits are flipped one after another, each above the last. After the first, the
    rows are dealt to all tasks, as a few codes can have very many such values.
    """
    spark = codes.sparkSession
    width = F.element_at(F.array(*[F.lit(w) for _, w in segments]), F.col("segment") + 1)
    rows = _by_segment(codes, code, segments).withColumn("bit", F.lit(-1))
    for flip in range(radius):
        # Room is left for the bits still to come.
        last = width - (radius - flip)
        rows = (rows.where(F.col("bit") < last)
                .withColumn("bit", F.explode(F.sequence(F.col("bit") + 1, last)))
                .withColumn("value", F.col("value").bitwiseXOR(F.expr("shiftleft(1L, bit)"))))
        if flip == 0:
            rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), code, "segment", "bit")
    return rows.drop("bit")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, bits: int = 64) -> DataFrame:
    """The ``k`` ids nearest to each query in Hamming distance, the query's own id excluded.

    Both inputs have columns ``id`` and ``code`` (bigint, the lowest ``bits``
    bits used).  Rows with a null id or code are left out, repeated rows count
    once, and an id with several codes counts at its nearest.  Returns
    ``query_id, rank, id, distance``; a query gets fewer than ``k`` rows only
    where there are fewer other ids.
    """
    spark = codes.sparkSession
    checkpoint_root(spark)
    rows = codes.where("id is not null and code is not null").select("id", "code").distinct()
    # k + 1 ids are enough, as a query may meet itself among them.
    lowest = Window.partitionBy("code").orderBy("id")
    index = (rows.withColumn("_n", F.row_number().over(lowest)).where(F.col("_n") <= k + 1)
             .groupBy("code").agg(F.collect_list("id").alias("ids"))).checkpoint()
    # Segments of about log2(size) bits keep about one code in a bucket at any size.
    m = max(1, min(bits, round(bits / max(1.0, math.log2(max(index.count(), 2))))))
    segments = _segments(bits, m)
    entries = _by_segment(index.select("code"), "code", segments)

    asked = (queries.where("id is not null and code is not null")
             .select(F.col("id").alias("query_id"), F.col("code").alias("query_code")).distinct())
    # No code beyond ``reach`` can be among the k + 1 nearest ids of its query.
    waiting = asked.select("query_code", F.lit(bits).alias("reach")).distinct().checkpoint()
    distance = F.bit_count(F.col("code").bitwiseXOR(F.col("query_code"))).cast("int")
    found = best = None
    widest = max(width for _, width in segments)
    for radius in range(widest + 1):
        probes = _within(waiting, "query_code", segments, radius)
        covered = bits if radius == widest else m * (radius + 1) - 1
        near = (probes.join(entries, ["segment", "value"]).where(distance <= F.col("reach"))
                .select("query_code", "code", distance.alias("distance")))
        found = (near if found is None else near.union(found)).distinct().checkpoint()
        ids = (found.join(index, "code").select("query_code", "distance", F.explode("ids").alias("id"))
               .groupBy("query_code", "id").agg(F.min("distance").alias("distance")))
        nearest = Window.partitionBy("query_code").orderBy("distance", "id")
        ids = ids.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k + 1).checkpoint()
        known = (ids.groupBy("query_code").agg(F.count(F.lit(1)).alias("_n"), F.max("distance").alias("reach"))
                 .where(F.col("_n") > k).select("query_code", "reach"))
        open_queries = (waiting.select("query_code").join(known, "query_code", "left")
                        .select("query_code", F.coalesce("reach", F.lit(bits)).alias("reach")))
        waiting = open_queries.where(F.lit(radius < widest) & (F.col("reach") > covered)).checkpoint()
        answers = ids.join(waiting, "query_code", "left_anti").select("query_code", "id", "distance").checkpoint()
        best = answers if best is None else best.union(answers)
        if waiting.isEmpty():
            break
        found = (found.join(waiting, "query_code").where(F.col("distance") <= F.col("reach"))
                 .select("query_code", "code", "distance"))
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    return (asked.join(best, "query_code").where("id <> query_id")
            .groupBy("query_id", "id").agg(F.min("distance").alias("distance"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10, every: int = 50) -> DataFrame:
    """The k nearest sign codes, among all vectors, of every vector whose id is a multiple of ``every``."""
    codes = table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % every == 0), k).withColumnsRenamed(
        {"query_id": "vec_id", "id": "neighbour_id"})
