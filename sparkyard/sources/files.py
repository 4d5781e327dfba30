"""File and database readers that turn raw text formats into typed tables.

All parsing is native Spark expressions over ``spark.read.text`` / ``csv``,
so files are split across tasks and no line goes through Python.  Readers
that check field counts take ``on_error="fail"`` (raise on the first bad
line) or ``"drop"`` (skip bad lines).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_scan(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Header CSV with every column read as text, kept exactly (no whitespace trimming).

    ``null_value`` names the marker written for nulls (for example ``\\N``), so
    that nulls and empty text stay distinct.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def csv_scan_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headerless CSV under a declared schema (no inference)."""
    return spark.read.schema(schema).option("header", False).csv(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _check(df: DataFrame, ok: Column, on_error: str) -> DataFrame:
    if on_error == "drop":
        return df.where(ok)
    if on_error == "fail":
        return df.withColumn("_ok", F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.col("line"))))).where("_ok").drop("_ok")
    raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")


def delimited_scan(spark: SparkSession, path: str, sep: str, columns: Sequence[tuple[str, str]],
                   min_fields: int | None = None, defaults: dict[str, object] | None = None,
                   on_error: str = "fail") -> DataFrame:
    """``sep``-separated lines to typed columns.

    ``columns`` lists (name, type) in field order.  A line needs at least
    ``min_fields`` fields (default: all); missing trailing fields take
    ``defaults``.  Fields that do not read as their type make the line bad.
    """
    lines = text_scan(spark, path)
    fields = F.split(F.col("line"), _regex_escape(sep))
    need = min_fields if min_fields is not None else len(columns)
    defaults = defaults or {}
    out, ok = [], (F.size(fields) >= need) & (F.size(fields) <= len(columns))
    for i, (name, typ) in enumerate(columns):
        raw = F.get(fields, i)
        value = raw.try_cast(typ) if typ != "string" else raw
        if name in defaults:
            value = F.coalesce(value, F.lit(defaults[name]).cast(typ))
        ok = ok & (raw.isNull() | value.isNotNull())
        out.append(value.alias(name))
    checked = _check(lines.withColumn("_fields", fields), ok, on_error)
    return checked.select(*out)


def _regex_escape(sep: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def click_log_scan(spark: SparkSession, path: str) -> DataFrame:
    """Whitespace-separated ``user item clicks`` lines; unparsable lines are dropped."""
    f = F.split(F.trim(F.col("line")), r"\s+")
    return (text_scan(spark, path)
            .select(F.get(f, 0).alias("user"), F.get(f, 1).try_cast("long").alias("item"),
                    F.get(f, 2).try_cast("double").alias("clicks"))
            .dropna())


def basket_lines(spark: SparkSession, path: str) -> DataFrame:
    """Basket file lines with a line number, ready for :func:`sparkyard.plans.baskets.parse_baskets`."""
    return text_scan(spark, path).withColumn("line_id", F.monotonically_increasing_id())


def vector_scan(spark: SparkSession, path: str, label_first: bool = False,
                dims: int | None = None) -> DataFrame:
    """Space-separated doubles; optionally a leading label, then the first ``dims`` values."""
    nums = F.transform(F.filter(F.split(F.trim(F.col("line")), r"\s+"), lambda x: x != ""),
                       lambda x: x.try_cast("double"))
    df = text_scan(spark, path).where(F.trim(F.col("line")) != "").select(nums.alias("_v"))
    if label_first:
        df = df.select(F.get("_v", 0).alias("label"), F.slice("_v", 2, F.size("_v")).alias("_v"))
    else:
        df = df.select(F.lit(None).cast("double").alias("label"), "_v")
    feats = F.slice("_v", 1, dims) if dims else F.col("_v")
    return df.select("label", feats.alias("features"))


def labeled_point_scan(spark: SparkSession, path: str) -> DataFrame:
    """``(label,[x1,x2,...])`` lines to label and feature array."""
    line = F.col("line")
    label = F.regexp_extract(line, r"^\s*\(\s*([^,\[]+?)\s*,", 1).try_cast("double")
    inside = F.regexp_extract(line, r"\[([^\]]*)\]", 1)
    feats = F.transform(F.split(inside, ","), lambda x: F.trim(x).try_cast("double"))
    return text_scan(spark, path).select(label.alias("label"), feats.alias("features"))


def libsvm_scan(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse ``label index:value`` rows (compressed files are read transparently)."""
    from pyspark.ml.functions import vector_to_array
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path).select("label", vector_to_array("features").alias("features"))


def numeric_csv_scan(spark: SparkSession, path: str, missing: str = "?", required: int = 6) -> DataFrame:
    """Comma-separated numbers: drop rows whose field ``required`` is missing, drop field 0, cast the rest."""
    fields = F.split(F.col("line"), ",")
    df = text_scan(spark, path).where(F.trim(F.col("line")) != "")
    kept = df.where(F.coalesce(F.trim(F.get(fields, required)) != missing, F.lit(False)))
    values = F.transform(F.slice(fields, 2, F.size(fields)), lambda x: F.trim(x).try_cast("double"))
    return kept.select(values.alias("values"))


def edge_list_scan(spark: SparkSession, path: str, canonical: bool = False, sep: str = r"\s+") -> DataFrame:
    """``src dst`` lines ('#' comments and extra fields ignored); ``canonical`` puts src <= dst."""
    f = F.split(F.trim(F.col("line")), sep)
    edges = (text_scan(spark, path).where(~F.trim(F.col("line")).startswith("#"))
             .select(F.get(f, 0).try_cast("long").alias("src"), F.get(f, 1).try_cast("long").alias("dst"))
             .dropna())
    if canonical:
        edges = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return edges


def weighted_edge_scan(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """``src::dst::weight`` lines; a weight that is missing or unreadable is null."""
    f = F.split(F.trim(F.col("line")), re.escape(sep))
    return (text_scan(spark, path)
            .select(F.get(f, 0).try_cast("long").alias("src"), F.get(f, 1).try_cast("long").alias("dst"),
                    F.get(f, 2).try_cast("long").alias("weight"))
            .dropna(subset=["src", "dst"]))


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a relational table through JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})


def jdbc_split_import(spark: SparkSession, url: str, table: str, split_by: str, lower: int, upper: int,
                      partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a table in ``partitions`` parallel ranges of a numeric split column.

    Spark's range reads put rows outside [lower, upper) into the first and
    last ranges and rows with a null split column into the first, so every
    row is read exactly once.
    """
    return spark.read.jdbc(url, table, column=split_by, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
