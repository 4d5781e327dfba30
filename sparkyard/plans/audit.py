"""Checks of the tables before a load: references that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators.metrics import join_one_row
from sparkyard.session import scratch_path
from sparkyard.sources.tables import load

# Referring table and column, and the table and column that should hold the value.
REFERENCES = [
    ("timecards", "resource_id", "employees", "resource_id"),
    ("timecards", "project_id", "projects", "project_id"),
    ("flights", "Origin", "airports", "iata"),
    ("flights", "Dest", "airports", "iata"),
    ("ratings", "movie_id", "movies", "movie_id"),
]


def broken_values(rows: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """Values of ``column`` that the target column lacks, as text, and the rows ``n`` that have each.

    Rows are counted by value before the join, so that a very common value is one row of it.
    """
    value = F.col(column).cast("string").alias("value")
    held = target.select(F.col(target_column).cast("string").alias("value")).distinct()
    return (rows.where(F.col(column).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
            .join(held, "value", "left_anti"))


def reference_audit(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per reference, the rows that have none and those whose value leads nowhere, with the worst value.

    The broken rows of each table are written to ``quarantine``, a folder for each reference.
    """
    quarantine = quarantine or scratch_path(spark, "broken")
    reports = []
    for name, column, target_name, target_column in REFERENCES:
        rows, target = load(spark, data_dir, name), load(spark, data_dir, target_name)
        broken = broken_values(rows, column, target, target_column)
        (rows.join(broken.select("value"), F.col(column).cast("string") == F.col("value"), "left_semi")
         .write.parquet(f"{quarantine}/{name}.{column}"))
        worst = F.min(F.struct((-F.col("n")).alias("rank"), "value"))["value"]
        counts = broken.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("broken"), F.count(F.lit(1)).alias("broken_values"),
                            worst.alias("worst_value"))
        totals = rows.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(column).isNull()).alias("missing"))
        reports.append(join_one_row(totals, counts).select(
            F.lit(name).alias("source_table"), F.lit(column).alias("source_column"),
            "row_count", "missing", "broken", "broken_values", "worst_value"))
    return reduce(DataFrame.union, reports)


REFERENCE_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS source_table, '{column}' AS source_column, (SELECT count(*) FROM {name}) AS row_count,
       (SELECT count(*) FROM {name} WHERE {column} IS NULL) AS missing, coalesce(sum(n), 0)::BIGINT AS broken,
       count(*) AS broken_values, arg_min(v, (-n, v)) AS worst_value
FROM (SELECT {column}::VARCHAR AS v, count(*) AS n FROM {name} WHERE {column} IS NOT NULL
      AND {column} NOT IN (SELECT {target_column} FROM {target} WHERE {target_column} IS NOT NULL) GROUP BY 1)"""
                                         for name, column, target, target_column in REFERENCES)
