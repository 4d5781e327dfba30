"""From stored documents to token ids: clean, deduplicate, mix and encode a training corpus.

Each stage takes the documents that the one before it left, and writes what it
leaves to shared storage, so that a stage can be repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm import lines, mixing, similarity, tokens, toxicity
from sparkyard.llm.tables import table, unused_name, word_count
from sparkyard.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the stored labels finds toxic.

    Null and empty texts are scored as texts without insults.  Without labels of both kinds nothing is dropped.
    """
    return toxicity.drop_toxic(docs, toxicity.fitted_model(spark, sf_dir))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that earlier documents hold out of later ones; drop documents that this leaves without words.

    Documents that had no words before stay, null texts too.  Of equal texts that with the lowest id keeps its lines.
    """
    removed = unused_name(docs, "lines_removed")
    rest = lines.drop_repeated_lines(docs, out=removed).where((F.col(removed) == 0) | (word_count() > 0))
    return rest.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that share most of their word shingles.

    Of repeated rows one stays; texts too short for a shingle are equal only to themselves.
    """
    return similarity.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw blocks of words from each source up to its target; a text drawn again is a row of its own.

    Documents without words are in no block and go.  A null source is a source like any other.
    """
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, in place of the text; a null text has none."""
    ranks = spark.sparkContext.broadcast(tokens.read_ranks(spark, tokens.default_vocabulary()))
    return tokens.encode_texts(docs, ranks).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove repeated lines", remove_repeated_lines),
    ("remove near duplicates", remove_near_duplicates),
    ("mix sources", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each is written as Parquet and read again by the next."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
