from pyspark.sql import functions as F

from sparkyard.operators import cells as K
from sparkyard.operators import relational as R


def test_cell_upsert_and_lookup(spark):
    # Made-up cells: versions, an empty update and a two-part qualifier.
    stored = spark.createDataFrame([("u1", "ratings", "m1", "3.0", 1), ("u1", "ratings", "m2", "4.0", 1)],
                                   "row_key string, family string, qualifier string, value string, version long")
    updates = spark.createDataFrame([("u1", "ratings", "t.m1", "5.0", 2), ("u1", "ratings", "m2", "", 3),
                                     ("u2", "ratings", "m1", "1.0", 1)], stored.schema)
    latest = {(r.row_key, r.qualifier): r.value for r in K.cell_upsert(stored, updates).collect()}
    assert latest == {("u1", "m1"): "5.0", ("u1", "m2"): "4.0", ("u2", "m1"): "1.0"}
    req = spark.createDataFrame([("u1", "m2"), ("u2", "m2"), ("u3", "m1")], "row_key string, qualifier string")
    got = {(r.row_key, r.cell): r.value
           for r in K.cell_lookup(K.cell_upsert(stored, updates), req, "ratings", "ratings").collect()}
    assert got == {("u1", "ratings.m2"): "4.0", ("u2", "ratings.m2"): None, ("u3", "ratings.m1"): "null"}


def test_small_relational_helpers(spark):
    df = spark.createDataFrame([("1", "a b", None), ("x", "c", "k")], "n string, `col one` string, cat string")
    out = R.cast_columns(df, {"n": "int"}).collect()
    assert [r.n for r in out] == [1, None]
    assert [r.cat for r in R.fill_categories(df, ["cat"]).collect()] == ["__NA__", "k"]
    sel = R.project_filter(df, {"first": "`col one`"}, "n = '1'").collect()
    assert [r.first for r in sel] == ["a b"]
    assert R.sql_over_views("SELECT count(*) AS c FROM some_view", {"some_view": df}).first().c == 2
    R.sql_function(spark, "plus_one", "x INT", "INT", "x + 1")
    assert spark.sql("SELECT plus_one(1) AS v").first().v == 2
    vec = spark.createDataFrame([("a", [1.0, 2.0]), ("a", [3.0, 4.0]), ("b", [0.0, 1.0])], "k string, v array<double>")
    means = {r.k: (r.n, r.sum, r.mean) for r in R.vector_mean(vec, "k", "v").collect()}
    assert means["a"] == (2, [4.0, 6.0], [2.0, 3.0])
    aligned = R.align_predictions(spark.createDataFrame([(1, 2, 0.5)], "user int, item int, p double"),
                                  spark.createDataFrame([(1, 2, 1.0), (1, 3, 2.0)], "user int, item int, r double"))
    assert aligned.count() == 1 and F is not None


def test_sort_standardize_pca(spark):
    from sparkyard.operators import features as X
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.5, 5.0)], "a double, b double, c double")
    assert [r.a for r in R.sort_limit(df, [F.desc("a")], 2).collect()] == [3.0, 2.0]
    z = {r.a: r.scaled for r in X.standardize(df, ["a", "c"]).collect()}
    assert z[1.0] == [-1.0, 0.0] and z[3.0] == [1.0, 0.0]
    loadings, shares = X.pca(df, ["a", "b"], 1)
    assert len(loadings) == 1 and len(loadings[0]) == 2 and 0.9 < shares[0] <= 1.0


def test_group_edge_cases(spark):
    # Made-up ratings: user 1 constant, user 2 varies, user 3 all zero.
    df = spark.createDataFrame([(1, 10, 3.0), (1, 11, 3.0), (2, 10, 1.0), (2, 11, 5.0), (3, 10, 0.0)],
                               "u long, m long, r double")
    mm = {(x.u, x.m): x.scaled for x in R.minmax_per_group(df, "u", "r").collect()}
    assert mm[(1, 10)] == 0.5 and mm[(2, 10)] == 0.0 and mm[(2, 11)] == 1.0
    z = {(x.u, x.m): x.z for x in R.zscore_per_group(df, "u", "r").collect()}
    assert set(z) == {(2, 10), (2, 11)} and z[(2, 10)] == -1.0
    lp = {(x.u, x.m): x.normalized for x in R.lp_normalize_per_group(df, "u", "r").collect()}
    assert lp[(3, 10)] is None and abs(lp[(1, 10)] - 3.0 / (18.0 ** 0.5)) < 1e-12
    keys = spark.createDataFrame([(1,), (2,), (4,)], "u long")
    filled = {x.u: x.n for x in R.join_with_default(
        df.groupBy("u").count().withColumnRenamed("count", "n"), keys, "u", "n", 0).collect()}
    assert filled == {1: 2, 2: 2, 4: 0}
    seen = spark.createDataFrame([(1, 10)], "u long, m long")
    assert {(x.u, x.m) for x in R.exclude_seen(df, seen, ["u", "m"]).collect()} == {
        (1, 11), (2, 10), (2, 11), (3, 10)}
    first = {x.u: x.m for x in R.dedupe_by_key(df, "u", [F.desc("r"), F.asc("m")]).collect()}
    assert first == {1: 10, 2: 11, 3: 10}


def test_sample_with_repeated_rows(spark):
    # Made-up rows where one value repeats five times.
    df = spark.createDataFrame([(1,)] * 5 + [(2,), (3,)], "v long")
    got = [x.v for x in R.sample_n(df, 6, seed=3).collect()]
    assert len(got) == 6 and got.count(1) <= 5
    assert sorted(got) == sorted(x.v for x in R.sample_n(df, 6, seed=3).collect())
    assert R.sample_n(df, 100).count() == 7


def test_few_rows_of_a_key_leave_a_task(spark):
    # 40 equal values, 40 that rounding makes equal, and lower ones, for each of three keys.
    rows = spark.range(0, 60_000, 1, 2).selectExpr(
        "id % 3 AS k", "id AS t", "CASE WHEN id < 120 THEN 0.5D WHEN id < 240 THEN 0.5D + id * 1e-15 ELSE 0.4D - id * 1e-6 END AS v")
    order = [F.desc(F.round("v", 12)), F.asc("t")]
    for k in (1, 10, 100):
        kept = R.highest_in_task(rows, "k", "v", "t", k, within=1e-11, pending=5000).persist()
        assert kept.count() <= 2 * 3 * (k + 80)
        assert sorted(R.top_k_per_group(kept, "k", order, k).collect()) == sorted(R.top_k_per_group(rows, "k", order, k).collect())
    odd = spark.createDataFrame([(1, 1, None), (1, 2, float("nan")), (1, 3, 7.0), (2, 4, None)], "k long, t long, v double")
    assert sorted(r.t for r in R.highest_in_task(odd.coalesce(1), "k", "v", "t", 1).collect()) == [2, 4]
    assert R.highest_in_task(odd.where("k > 2"), "k", "v", "t", 1).count() == 0
