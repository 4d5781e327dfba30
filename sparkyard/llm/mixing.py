"""Mixing sources to target weights, block by block.

The words of each source, document after document, are packed into blocks of a
fixed length (to within a word, so that no block is left short).  Every output
shard has a number of slots, and a multinomial draw over what each source is
still owed says how many of them each source fills.  A source's slots are
numbered across shards, and a pseudorandom permutation of its block numbers says
which block goes where: the first pass through the permutation uses each block
once, the second twice, and so on, and the last slot is cut so that a source
gives as many words as its target.  Blocks and slots meet in a join on the
block number.

Only one row per source, and the shards' counts, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.tables import table, text_key, unused_name, word_count
from sparkyard.llm.words import mix, slices, split_words
from sparkyard.operators.ranges import release, with_running_sums
from sparkyard.session import checkpoint_root

BLOCK_WORDS = 1024
SHARDS = 64
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def share_out(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, most: float = MAX_REPEATS) -> list[float]:
    """Target words per source: the total shared by weight, none above ``most`` times its size.

    Weights repeat along ``sizes``.  What sources at their limit leave over is
    shared among the others by weight, until nobody is above the limit.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    total, full = sum(sizes), set()
    while True:
        left = total - sum(most * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weight) if i not in full)
        target = [float(most * s) if i in full else left * w / open_weight
                  for i, (s, w) in enumerate(zip(sizes, weight))]
        above = {i for i, t in enumerate(target) if i not in full and t > most * sizes[i]}
        if not above:
            return target
        full |= above


def draw_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots of each source in each shard: multinomial draws over the slots that are still owed."""
    rng, owed = np.random.default_rng(seed), np.array(slots, dtype=np.int64)
    counts = np.zeros((shards, len(slots)), dtype=np.int64)
    for shard in range(shards):
        left = int(owed.sum())
        if left:
            drawn = rng.multinomial(-(-left // (shards - shard)), owed / left)
            counts[shard] = owed if shard == shards - 1 else np.minimum(drawn, owed)
            owed -= counts[shard]
    return counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each ``key``, one index at a time.

    Four Feistel rounds permute the next power of four; indexes that leave the
    range are permuted again until they are back.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    x, key, size = index.astype(np.uint64), key.astype(np.uint64), size.astype(np.uint64)
    out = np.ones(len(x), dtype=bool)
    while out.any():
        left, right = x[out] >> half[out], x[out] & mask[out]
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(key[out] + np.uint64(turn))) & mask[out])
        x[out] = (left << half[out]) | right
        out = x >= size
    return x.astype(np.int64)


def _block_of(passes: pd.Series, place: pd.Series, blocks: pd.Series, source: pd.Series, seed: pd.Series) -> pd.Series:
    key = (seed.to_numpy(np.uint64) << np.uint64(40)) + (source.to_numpy(np.uint64) << np.uint64(8)) + passes.to_numpy(np.uint64)
    return pd.Series(permute(place.to_numpy(), blocks.to_numpy(), key))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS,
                weights: tuple[float, ...] = WEIGHTS, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Choose the words of ``docs (doc_id, text, source)`` that make up the mix.

    Returns two tables.  Rows: one per row of ``docs``, ``row, doc_id, text_key,
    source, size, source_size, target``, where ``row`` is new and tells repeated
    rows apart.  Spans: ``row, shard, slot, repeat, first, words`` - words
    ``first`` to ``first + words - 1`` (from 0) of the text fill part of a slot,
    in the ``repeat``-th use (from 0) of that part.  Sources weigh ``weights`` in
    the order of their names, a null source last.  Texts without words are in
    no span.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", text_key().alias("text_key"), "source", word_count().alias("size"))
    totals = sorted((r["source"] is None, r["source"] or "", r["n"])
                    for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect())
    sizes = [n for _, _, n in totals]
    targets = share_out(sizes, weights)
    owed = [min(round(t), MAX_REPEATS * n) for t, n in zip(targets, sizes)]
    blocks = [-(-n // block_words) for n in sizes]
    slots = [-(-w * b // n) if n else 0 for w, n, b in zip(owed, sizes, blocks)]
    about = spark.createDataFrame(
        [(None if null else name, i, n, t, w, b, n // b if b else 0, n % b if b else 0, sum(sizes[:i]))
         for i, ((null, name, n), t, w, b) in enumerate(zip(totals, targets, owed, blocks))],
        "name string, source_no int, source_size long, target double, owed long, blocks long, "
        "short long, longer long, before long")
    # One row per source, of which there are few; their number does not follow that of the documents.
    checkpoint_root(spark)
    held = []
    rows = with_running_sums(
        sized.join(F.broadcast(about), F.col("source").eqNullSafe(F.col("name"))).drop("name", "owed"),
        ["source_no", "doc_id", "text_key"], {"end": "size"}, held)
    rows = rows.withColumn("begin", F.expr("end - size - before")).withColumn(
        "row", F.when(F.col("size") > 0, F.col("end"))).checkpoint()
    release(held)

    # A source of S words has blocks of S // blocks words; the first S % blocks are a word longer.
    holding = "if({0} < longer * (short + 1), {0} div (short + 1), longer + ({0} - longer * (short + 1)) div short)"
    parts = (rows.where("size > 0")
             .withColumn("block", F.explode(F.expr(
                 f"sequence({holding.format('begin')}, {holding.format('(begin + size - 1)')})")))
             .withColumn("block_first", F.expr("block * short + least(block, longer)"))
             .withColumn("block_end", F.expr("block_first + short + if(block < longer, 1, 0)"))
             .select("row", "source_no", "block", "begin", "block_first", F.greatest("begin", "block_first").alias("from"),
                     F.least(F.expr("begin + size"), "block_end").alias("to")))

    counts = draw_counts(slots, shards, seed)
    starts = np.cumsum(counts, axis=0) - counts
    drawn = spark.createDataFrame(
        [(s, i, int(starts[s, i]), int(counts[s, i])) for s in range(shards) for i in range(len(sizes)) if counts[s, i]],
        "shard int, source_no int, slot_first long, slot_count long")
    filled = (drawn.repartition("shard", "source_no")
              .join(F.broadcast(about.select("source_no", "source_size", "owed", "blocks")), "source_no")
              .withColumn("slot", F.explode(F.expr("sequence(slot_first, slot_first + slot_count - 1)")))
              .withColumns({"repeat": F.expr("cast(slot div blocks as int)"), "place": F.expr("slot % blocks")})
              .withColumn("block", F.pandas_udf(_block_of, "long")(
                  "repeat", "place", "blocks", "source_no", F.lit(seed)))
              # What is owed after the slots before this one, to within a word a block: it cuts the last slot.
              .withColumn("room", F.expr("owed - repeat * source_size - cast(place * (source_size / blocks) as bigint)"))
              .select("source_no", "block", "shard", "slot", "repeat", "room"))
    spans = (parts.join(filled, ["source_no", "block"])
             .withColumn("to", F.least("to", F.expr("block_first + room"))).where("from < to")
             .select("row", "shard", "slot", "repeat", F.expr("from - begin").alias("first"), F.expr("to - from").alias("words")))
    return rows.select("row", "doc_id", "text_key", "source", "size", "source_size", "target"), spans


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and how many words the mix takes of it."""
    rows, spans = mix_sources(table(spark, data_dir, "documents"))
    taken = spans.groupBy("row").agg(F.sum("words").alias("taken"))
    kept = ["doc_id", "size", "source_size", "target"]
    return (rows.where("size > 0").join(taken, "row", "left").select(*kept, F.coalesce("taken", F.lit(0)).alias("taken"))
            .union(rows.where("size = 0").select(*kept, F.lit(0).cast("bigint"))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its spans of words, the last column, with the white space between neighbouring words."""
    for batch in (part for whole in batches for part in slices([whole], whole.schema.names.index("text"))):
        names = batch.schema.names
        texts, spans = batch.column(names.index("text")), batch.column(len(names) - 1).to_pylist()
        words = split_words(texts)
        out = []
        for t, chosen in enumerate(spans):
            first, merged = words.first[t], []
            for a, n in sorted((s["first"], s["words"]) for s in chosen):
                if merged and merged[-1][1] == a:
                    merged[-1][1] = a + n
                else:
                    merged.append([a, a + n])
            out.append("\n".join(words.data[words.starts[first + a]:words.ends[first + b - 1]].tobytes().decode()
                                 for a, b in merged))
        batch = batch.set_column(names.index("text"), "text", pa.array(out, pa.string()))
        yield batch.select(names[:-1])


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS,
                  weights: tuple[float, ...] = WEIGHTS, seed: int = 11) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a row per text and repeat, holding the words taken.

    ``n_chars``, where there is such a column, is that of the new text.  Of rows
    equal in id, source and text, one lends its other columns to all.
    """
    key = ["doc_id", "text_key", "source"]
    rows, spans = mix_sources(docs, block_words, shards, weights, seed)
    uses = (spans.groupBy("row", "repeat").agg(F.collect_list(F.struct("first", "words")).alias("spans"))
            .join(rows.select("row", *[F.col(c).alias(f"used_{c}") for c in key]), "row"))
    # Packed, so that no column of the documents clashes with those used here.
    named = docs.select(F.struct("*").alias("doc"), "doc_id", text_key().alias("text_key"), "source").dropDuplicates(key)
    same = [F.col(c).eqNullSafe(F.col(f"used_{c}")) for c in key]
    cut = uses.join(named, same).select("doc", "spans").select("doc.*", F.col("spans").alias(unused_name(docs, "spans")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    mixed = cut.mapInArrow(_cut, kinds)
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else mixed
