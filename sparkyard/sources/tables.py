"""Loading the raw input tables of a data folder.

Each table is one Parquet dataset named ``<table>.parquet`` inside the data
folder.  Reading goes through ``spark.read.parquet`` so that column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "web_log", "app_log", "employees", "projects", "timecards", "flights",
    "airports", "ratings", "movies", "follows", "baskets", "taxi_points",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
