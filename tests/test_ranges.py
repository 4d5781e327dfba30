from pyspark.sql import functions as F

from sparkyard.operators.ranges import with_position, with_running_sums
from sparkyard.operators.relational import assign_dense_ids, minmax_per_group


def test_dense_ids_with_many_partitions_and_text(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1500")
    try:
        values = spark.range(20_000).select((F.col("id") % 7001).cast("string").alias("name"))
        rows = assign_dense_ids(values, "name").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r["index"] for r in sorted(rows, key=lambda r: r["name"])] == list(range(7001))


def test_positions_and_running_sums_follow_the_order(spark):
    df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("k"), (F.col("id") % 5).alias("n"))
    got = with_running_sums(with_position(df, [F.desc("k")]), [F.desc("k")], {"total": "n"})
    total = 0
    for i, r in enumerate(sorted(got.collect(), key=lambda r: -r["k"])):
        total += r["n"]
        assert (r["index"], r["total"]) == (i, total)


def test_empty_input_has_no_positions(spark):
    assert with_position(spark.range(0), ["id"]).count() == 0


def test_group_statistics_keep_rows_without_a_key(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (1, 5.0)], "g int, x double")
    assert sorted(r["scaled"] for r in minmax_per_group(df, "g", "x").collect()) == [0.0, 0.5, 1.0]
