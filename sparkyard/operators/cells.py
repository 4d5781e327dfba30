"""Versioned cells (row key, family, qualifier -> value): upserts and lookups.

A wide-column store's puts and gets restated as table operations: the store
is a table of cells, an upsert keeps the latest non-empty version of each
cell (one grouped aggregation, combined map-side), and a lookup is a left
join of requested cells against it.  ``merge_latest`` applies updates to a
stored table and rewrites only the parts that they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.sinks.tables import is_stored

CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "version")


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], version: str,
                 value: str, buckets: int = 64) -> None:
    """Apply ``updates`` to the table stored at ``path``, which keeps the latest value of each key.

    The table lies in one folder for each hash bucket of its keys. A bucket without
    an update is neither read nor written. Null values never replace a stored one;
    at equal versions the larger value wins, so loads may come in any order, or
    twice. The first load creates the table, and later ones must give the same
    ``buckets``. Two loads must not run at the same time.
    """
    fields = [*keys, value, version]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changes = updates.where(F.col(value).isNotNull()).select(*fields, bucket.alias("bucket"))
    # At most one number for each bucket.
    touched = [r.bucket for r in changes.select("bucket").distinct().collect()]
    if is_stored(spark, path):
        stored = spark.read.parquet(path).where(F.col("bucket").isin(touched))
        changes = stored.select(*fields, "bucket").unionByName(changes)
    latest = (changes.repartition("bucket").groupBy("bucket", *keys)
              .agg(F.max(F.struct(version, value)).alias("latest"))
              .select(*keys, f"latest.{value}", f"latest.{version}", "bucket"))
    (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def wide_to_cells(df: DataFrame, row_key: str, family: str, version: str) -> DataFrame:
    """Unpivot a wide frame into cells, one per non-key column."""
    cols = [c for c in df.columns if c not in (row_key, version)]
    long = df.select(F.col(row_key).cast("string").alias("row_key"), F.col(version).alias("version"),
                     *[F.col(c).cast("string").alias(c) for c in cols])
    return (long.unpivot(["row_key", "version"], cols, "qualifier", "value")
            .withColumn("family", F.lit(family)).select(*CELL_COLUMNS))


def cell_upsert(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """The latest version of every cell after applying ``updates``.

    Empty or null values are skipped (they never replace a stored value);
    a ``table.col`` qualifier is stored as ``col``; at equal versions the
    larger value wins so the result does not depend on arrival order.
    """
    both = cells.select(*CELL_COLUMNS).unionByName(updates.select(*CELL_COLUMNS))
    q = F.col("qualifier")
    cleaned = (both.where(F.col("value").isNotNull() & (F.col("value") != ""))
               .withColumn("qualifier", F.when(F.size(F.split(q, r"\.")) == 2,
                                               F.get(F.split(q, r"\."), 1)).otherwise(q)))
    latest = (cleaned.groupBy("row_key", "family", "qualifier")
              .agg(F.max(F.struct("version", "value")).alias("_l")))
    return latest.select("row_key", "family", "qualifier", F.col("_l.value").alias("value"),
                         F.col("_l.version").alias("version"))


def cell_lookup(cells: DataFrame, requests: DataFrame, family: str, table: str) -> DataFrame:
    """One ``table.qualifier`` and value per requested (row_key, qualifier).

    The value is the text ``null`` when the row key has no cell at all, and
    SQL null when the row exists but the requested cell does not.
    """
    fam = cells.where(F.col("family") == family)
    rows = fam.select("row_key").distinct().withColumn("_row", F.lit(True))
    found = fam.select("row_key", "qualifier", F.col("value").alias("_v"))
    return (requests.select("row_key", "qualifier")
            .join(rows, "row_key", "left").join(found, ["row_key", "qualifier"], "left")
            .select("row_key", F.concat(F.lit(f"{table}."), F.col("qualifier")).alias("cell"),
                    F.when(F.col("_row").isNull(), F.lit("null")).otherwise(F.col("_v")).alias("value")))
