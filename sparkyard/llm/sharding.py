"""Placement of documents on shards through a permutation-filled lookup table.

The table has a prime number of slots.  Every shard prefers the slots in an
order of its own (a permutation of all slots given by a start and a step
hashed from its name), and the shards take turns claiming their most preferred
free slot, so each owns the same number of slots to within one.  When a shard
joins or leaves, few other slots change hands.  A row is placed by hashing its
key to a slot and reading the slot's owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.tables import table

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def _number(name: str, salt: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{salt}:{name}".encode(), digest_size=8).digest(), "big")


def claim_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner (index into ``shards``) of each of ``size`` slots."""
    if not _is_prime(size):
        raise ValueError(f"the table size {size} is not prime, so steps would not visit every slot")
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and no more than there are slots")
    at = [_number(s, "start") % size for s in shards]
    step = [_number(s, "step") % (size - 1) + 1 for s in shards]
    owner = [-1] * size
    claimed = 0
    while True:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            owner[at[i]] = i
            claimed += 1
            if claimed == size:
                return owner


def assign_shards(df: DataFrame, key: Sequence[str], shards: Sequence[str] = SHARDS,
                  size: int = TABLE_SIZE) -> DataFrame:
    """All rows of ``df`` with ``slot`` and ``shard`` added (columns of those names are replaced).

    Rows with equal keys share a shard; give enough key columns to tell rows
    apart where one key would hold a large part of them.  A null is a key value
    like any other.  The broadcast table has ``size`` rows whatever the input.
    """
    owners = df.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(claim_slots(shards, size))], "slot int, shard string")
    placed = df.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(owners), "slot").select(*placed.columns, "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, by id and source so that documents without an id spread too."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "n_chars")
    return assign_shards(docs, ["doc_id", "source", "n_chars"]).select("doc_id", "slot", "shard")
