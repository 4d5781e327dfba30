"""Market-basket analysis: parsing basket lines, frequent itemsets (FP-growth),
single-consequent association rules, basket completion and pair counts.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators import cooccurrence as C
from sparkyard.sinks.tables import array_text_sink
from sparkyard.sources.tables import load


def parse_baskets(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Basket lines -> (basket_id, items).

    A line is a basket when it has '{' and a later '}'.  The id is the text
    between the first pair of double quotes; items are the comma-separated
    text between the first '{' and the last '}', trimmed, without empties and
    without repeats (first occurrence kept, case kept).
    """
    line = F.col(line_col)
    open_at = F.instr(line, "{")
    close_at = F.length(line) - F.instr(F.reverse(line), "}") + 1
    is_basket = (open_at > 0) & (F.instr(F.reverse(line), "}") > 0) & (close_at > open_at)
    body = F.substring(line, open_at + 1, close_at - open_at - 1)
    items = F.array_distinct(F.filter(F.transform(F.split(body, ","), lambda x: F.trim(x)),
                                      lambda x: x != ""))
    keep = [c for c in ("line_id",) if c in lines.columns]
    return (lines.where(is_basket)
            .select(*keep,
                    F.regexp_extract(line, r'^[^"]*"([^"]*)"', 1).try_cast("bigint").alias("basket_id"),
                    items.alias("items")))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_baskets(load(spark, data_dir, "baskets"))


def basket_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket id and distinct item list of every basket line."""
    return baskets(spark, data_dir).select("basket_id", "items")


_SCAN_SQL = """
b0 AS (SELECT line_id, line,
              TRY_CAST(regexp_extract(line, '^[^"]*"([^"]*)"', 1) AS BIGINT) AS basket_id,
              strpos(line, '{') AS o, length(line) - strpos(reverse(line), '}') + 1 AS c
       FROM baskets WHERE strpos(line, '{') > 0 AND strpos(reverse(line), '}') > 0),
b1 AS (SELECT * FROM b0 WHERE c > o),
b2 AS (SELECT line_id, basket_id, unnest(string_split(substr(line, o + 1, c - o - 1), ',')) AS raw,
              unnest(range(1, len(string_split(substr(line, o + 1, c - o - 1), ',')) + 1)) AS pos FROM b1),
b3 AS (SELECT line_id, basket_id, trim(raw, ' ') AS item, min(pos) AS pos FROM b2
       WHERE trim(raw, ' ') <> '' GROUP BY 1, 2, 3),
bk AS (SELECT b1.line_id, b1.basket_id,
              coalesce(list(b3.item ORDER BY b3.pos) FILTER (WHERE b3.item IS NOT NULL), []) AS items
       FROM b1 LEFT JOIN b3 ON b1.line_id = b3.line_id GROUP BY b1.line_id, b1.basket_id)"""

BASKET_SCAN_SQL = f"WITH {_SCAN_SQL} SELECT basket_id, items FROM bk"


def frequent_itemsets(parsed: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Itemsets in at least ceil(min_support * baskets) baskets, items sorted.

    Uses Spark's parallel FP-growth; empty baskets count towards the total.
    """
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(
        parsed.select("items"))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def rules_from_itemsets(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.6) -> DataFrame:
    """Rules S - {c} -> c for every frequent S with two or more items."""
    big = itemsets.where(F.size("items") >= 2)
    cands = big.select(F.col("items").alias("_s"), F.col("freq").alias("_fs"),
                       F.explode("items").alias("consequent"))
    cands = cands.withColumn("antecedent", F.array_sort(F.array_remove("_s", F.col("consequent"))))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fa"))
    return (cands.join(ante, "antecedent")
            .select("antecedent", "consequent",
                    (F.col("_fs") / F.col("_fa")).alias("confidence"),
                    (F.col("_fs") / F.lit(float(n_baskets))).alias("support"))
            .where(F.col("confidence") >= min_confidence))


def basket_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.05,
                    out_dir: str | None = None) -> DataFrame:
    """The basket job over the basket table: frequent itemsets (support >= 5%).

    Itemsets and rules are also written as comma-joined text under ``out_dir``
    (a fresh folder under the checkpoint folder when not given).
    """
    from sparkyard.session import scratch_path
    out_dir = out_dir or scratch_path(spark, "basket-patterns")
    return basket_job(spark, load(spark, data_dir, "baskets"), f"{out_dir}/itemsets",
                      f"{out_dir}/rules", min_support)


def basket_job(spark: SparkSession, lines: DataFrame, itemsets_path: str, rules_path: str,
               min_support: float = 0.05, min_confidence: float = 0.6) -> DataFrame:
    """The basket job: parse, mine, and write itemsets and rules as comma-joined text."""
    parsed = parse_baskets(lines).persist()
    n = parsed.count()
    itemsets = frequent_itemsets(parsed, min_support).persist()
    rules = rules_from_itemsets(itemsets, n, min_confidence)
    array_text_sink(itemsets.select(F.concat(F.col("items"), F.array(F.col("freq").cast("string")))
                                    .alias("line")), itemsets_path, "line")
    (rules.select(F.concat_ws(",", F.array_join("antecedent", ","), "consequent",
                              F.col("confidence").cast("string")).alias("value"))
     .write.mode("overwrite").text(rules_path))
    return itemsets


def basket_rules(spark: SparkSession, data_dir: str, min_support: float = 0.05,
                 min_confidence: float = 0.6) -> DataFrame:
    """Single-consequent rules with confidence >= 0.6 from the frequent itemsets."""
    parsed = baskets(spark, data_dir).persist()
    n = parsed.count()
    return rules_from_itemsets(frequent_itemsets(parsed, min_support), n, min_confidence)


def complete_baskets(spark: SparkSession, data_dir: str, min_support: float = 0.05,
                     min_confidence: float = 0.1) -> DataFrame:
    """Extra items for each basket that is itself frequent, from its frequent supersets.

    Of all supersets that hold an extra item, the basket plus that item alone is
    the most frequent, so itemsets with one item taken out give every answer.
    """
    itemsets = frequent_itemsets(baskets(spark, data_dir), min_support).persist()
    own = itemsets.select(F.col("items").alias("key"), F.col("freq").alias("_fb"))
    extensions = (itemsets.where(F.size("items") >= 2)
                  .select("items", "freq", F.explode("items").alias("item"))
                  .select(F.array_except("items", F.array("item")).alias("key"), "item", "freq"))
    suggestions = (extensions.join(own, "key")
                   .select("key", "item", (F.col("freq") / F.col("_fb")).alias("confidence"))
                   .where(F.col("confidence") >= min_confidence))
    keyed = (baskets(spark, data_dir).where(F.size("items") > 0)
             .select("basket_id", F.array_sort("items").alias("key")))
    return (keyed.join(suggestions, "key")
            .groupBy("basket_id", "item").agg(F.max("confidence").alias("confidence")))


def item_pair_counts(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Baskets holding each item pair a < b (at least 1% of baskets), with lift."""
    parsed = baskets(spark, data_dir).persist()
    n = parsed.count()
    entries = parsed.select("line_id", F.explode("items").alias("item")).withColumn(
        "item_key", F.xxhash64("item")).withColumn("one", F.lit(1.0))
    names = entries.select("item", "item_key").distinct()
    least = math.ceil(min_share * n)
    # A pair is in no more baskets than its rarer item, so rare items need no pairing.
    counts = entries.groupBy("item_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    pairs = C.pair_moments(entries.join(counts, "item_key", "left_semi"), "line_id", "item_key", "one").where(
        F.col("shared") >= least)
    named = (pairs.join(names.select(F.col("item_key").alias("item_i"), F.col("item").alias("x")), "item_i")
             .join(names.select(F.col("item_key").alias("item_j"), F.col("item").alias("y")), "item_j")
             .join(counts.select(F.col("item_key").alias("item_i"), F.col("n").alias("nx")), "item_i")
             .join(counts.select(F.col("item_key").alias("item_j"), F.col("n").alias("ny")), "item_j"))
    return named.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"),
                        F.col("shared").alias("together"),
                        (F.col("shared") * F.lit(float(n)) / (F.col("nx") * F.col("ny"))).alias("lift"))


ITEM_PAIR_COUNTS_SQL = f"""WITH {_SCAN_SQL},
n AS (SELECT count(*)::DOUBLE AS n FROM bk),
e AS (SELECT line_id, unnest(items) AS item FROM bk),
c AS (SELECT item, count(*) AS cnt FROM e GROUP BY item),
p AS (SELECT x.item AS a, y.item AS b, count(*) AS together FROM e x JOIN e y
      ON x.line_id = y.line_id AND x.item < y.item GROUP BY 1, 2)
SELECT a, b, together, together * n.n / (ca.cnt * cb.cnt) AS lift
FROM p JOIN c ca ON p.a = ca.item JOIN c cb ON p.b = cb.item, n WHERE together >= ceil(0.01 * n.n)"""
