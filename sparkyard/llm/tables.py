"""Reading the corpus tables and naming rows whose ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words; every other character belongs to one.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_key(text: str = "text") -> Column:
    """A 64-bit hash of the text; with the document id it names a document even where ids repeat."""
    return F.xxhash64(F.lit("text"), F.col(text))


def word_count(text: str = "text") -> Column:
    """Number of words in the text (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores after it while ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
