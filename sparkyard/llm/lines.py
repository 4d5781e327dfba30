"""Removal of line runs that repeat across a corpus.

Documents are sequences of line ids.  A suffix array over those sequences is
sorted by prefix doubling: a suffix's rank among all suffixes cut to 2^k lines
follows from the ranks of its two halves.  Suffixes that begin with the same m
lines form an interval of the array whose longest common prefix is at least m
lines; its members share the ranks, at the level below m, of their first and of
their last 2^k lines of those m.  The shortest runs with enough words, measured
from each line on and up to each line, are looked up that way.  They cover every
longer repeated run, so sorting to a depth of ``min_words`` lines is enough,
whatever the length of the runs.

Only lines that occur twice take part.  Texts that occur twice are settled
beforehand: the first is compared with the other texts, and the copies go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkyard.llm.tables import WORD, table, text_key, word_count
from sparkyard.operators.ranges import release, with_position
from sparkyard.session import checkpoint_root

MIN_WORDS = 50


def _ranked(rows: DataFrame, keys: list[str], rank: str, held: list[DataFrame]) -> DataFrame:
    """Add the rank of the sort key among all distinct keys."""
    return rows.join(with_position(rows.select(*keys).distinct(), keys, rank, held), keys)


def _shortest_run(words: Column, min_words: int) -> Column:
    """How many entries of the array ``words`` reach ``min_words`` together; null if all do not."""
    walk = F.aggregate(words, F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("sum")),
                       lambda at, w: F.when(at["sum"] >= min_words, at).otherwise(
                           F.struct((at["n"] + 1).alias("n"), (at["sum"] + w).alias("sum"))))
    return F.when(walk["sum"] >= min_words, walk["n"])


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete: ``doc_id, text_key, line_no`` (from 0) for texts that are not wholly copies.

    A line goes if it lies in a run of lines with at least ``min_words`` words
    which also occurs earlier: in a document with a lower id, or further up and
    apart from it in the same document.  Lines are compared without white space
    at their ends, and lines without words are passed over; those inside a
    deleted run go with it.
    """
    checkpoint_root(docs.sparkSession)
    first = docs.where("text is not null").groupBy(text_key().alias("text_key")).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("_doc"))
    line = F.btrim(F.col("line"), F.lit(" \t\r\x0b\x0c"))
    lines = (docs.select("doc_id", text_key().alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .select("doc_id", "text_key", "line_no", F.xxhash64(F.lit("line"), line).alias("line"),
                     F.regexp_count("line", F.lit(WORD)).alias("words")).where("words > 0")
             # The lines of one document for each text; repeated rows count once.
             .join(first, "text_key").where(F.col("doc_id").eqNullSafe(F.col("_doc.doc_id"))).drop("_doc")
             .dropDuplicates(["text_key", "line_no"])
             .withColumn("at", F.row_number().over(Window.partitionBy("text_key").orderBy("line_no")))
             .persist())
    repeated = lines.groupBy("line").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("line")
    held = [lines]
    found = with_position(repeated, ["line"], "rank0", held)
    stretch = Window.partitionBy("text_key").orderBy("at")
    # Lines in a row that all occur twice: a stretch. Runs do not reach beyond it.
    rows = (lines.join(found, "line").drop("line")
            .withColumn("stretch", F.col("at") - F.row_number().over(stretch)).checkpoint())
    release(held)

    within = Window.partitionBy("text_key", "stretch").orderBy("at")
    ahead = F.collect_list("words").over(within.rowsBetween(0, min_words - 1))
    back = F.reverse(F.collect_list("words").over(within.rowsBetween(1 - min_words, 0)))
    rows = rows.withColumns({"ahead": _shortest_run(ahead, min_words), "back": _shortest_run(back, min_words)}).drop("words")
    depth = 1
    levels = 1
    while depth * 2 <= min_words:
        half = F.coalesce(F.lead(f"rank{levels - 1}", depth).over(within), F.lit(-1))
        rows = _ranked(rows.withColumn("half", half), [f"rank{levels - 1}", "half"], f"rank{levels}", held).drop("half")
        rows = rows.checkpoint()
        release(held)
        depth, levels = depth * 2, levels + 1

    # Runs by their first line and length, with the ranks of their first and last 2^level lines.
    runs = (rows.where("ahead is not null").select("text_key", F.col("at").alias("begin"), F.col("ahead").alias("length"))
            .union(rows.where("back is not null").select("text_key", F.expr("at - back + 1"), "back")).distinct()
            .withColumn("level", F.floor(F.log2("length")).cast("int"))
            .withColumn("tail", F.expr("begin + length - shiftleft(1, level)")))
    ranks = F.array(*[F.col(f"rank{i}") for i in range(levels)])
    at = rows.select("text_key", "doc_id", "at", "line_no", ranks.alias("ranks"))
    runs = (runs.join(at.withColumnRenamed("at", "begin"), ["text_key", "begin"])
            .withColumn("head_rank", F.expr("ranks[level]")).drop("ranks", "line_no")
            .join(at.select("text_key", F.col("at").alias("tail"), F.col("ranks").alias("tail_ranks")), ["text_key", "tail"])
            .withColumn("tail_rank", F.expr("tail_ranks[level]")).drop("tail_ranks", "tail", "level"))
    interval = ["length", "head_rank", "tail_rank"]
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "begin")
    earliest = (runs.groupBy(*interval).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").drop("_n"))
    later = (runs.join(earliest, interval)
             .where("text_key <> first.text_key or begin >= first.begin + length")
             .select("text_key", F.explode(F.expr("sequence(begin, begin + length - 1)")).alias("at"),
                     F.expr("begin + length - 1").alias("end"))
             .groupBy("text_key", "at").agg(F.max("end").alias("end")))
    # The gap to the next deleted line of a run holds only lines without words.
    nos = at.select("text_key", "at", "line_no", "doc_id")
    following = nos.select("text_key", (F.col("at") - 1).alias("at"), F.col("line_no").alias("next_no"))
    return (later.join(nos, ["text_key", "at"]).join(following, ["text_key", "at"], "left")
            .select("doc_id", "text_key", F.explode(F.when(
                F.col("end") > F.col("at"), F.sequence("line_no", F.col("next_no") - 1)
            ).otherwise(F.array("line_no"))).alias("line_no")))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, out: str = "lines_removed") -> DataFrame:
    """``docs`` with repeated runs of lines taken out of ``text``, and their number (int) in the column ``out``.

    See :func:`repeated_lines` for what is a repeat.  A later copy of a whole
    text with at least ``min_words`` words becomes empty.  Rows with equal id and
    text are one document and keep or lose the same lines.  Null texts stay null;
    all other columns stay as they are.
    """
    found = (repeated_lines(docs, min_words).groupBy("text_key").agg(F.collect_set("line_no").alias("gone")))
    copies = (docs.where("text is not null").groupBy(text_key().alias("text_key"))
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").select("text_key", F.col("first.doc_id").alias("first_doc"), F.lit(True).alias("copied")))
    rest = [c for c in docs.columns if c != out]
    packed = docs.select(F.struct(*rest).alias("doc"), text_key().alias("text_key"))
    lines = F.split("doc.text", "\n")
    a_copy = F.coalesce(F.col("copied"), F.lit(False)) & ~F.col("doc.doc_id").eqNullSafe(F.col("first_doc")) \
        & (word_count("doc.text") >= min_words)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.when(a_copy, "").when(F.col("gone").isNotNull(), F.array_join(
        F.transform(kept, lambda i: F.get(lines, i)), "\n")).otherwise(F.col("doc.text"))
    removed = F.when(a_copy, F.size(lines)).otherwise(F.coalesce(F.size("gone"), F.lit(0)))
    # One join, so that the texts are shuffled once.
    joined = packed.join(copies.join(found, "text_key", "full"), "text_key", "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in rest],
                      F.when(F.col("doc.text").isNull(), 0).otherwise(removed).cast("int").alias(out))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that repeat earlier ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
