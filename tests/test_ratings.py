import re

import pytest
from pyspark.sql import functions as F

from sparkyard.plans import ratings as P
from tests.oracle import assert_same, duck

CASES = [
    (P.latest_ratings, P.LATEST_RATINGS_SQL),
    (P.rating_cell_lookup, P.RATING_CELL_LOOKUP_SQL),
    (P.minmax_per_user, P.MINMAX_PER_USER_SQL),
    (P.zscore_per_user, P.ZSCORE_PER_USER_SQL),
    (P.lp_normalize_per_user, P.LP_NORMALIZE_PER_USER_SQL),
    (P.dense_user_ids, P.DENSE_USER_IDS_SQL),
    (P.movie_rating_counts, P.MOVIE_RATING_COUNTS_SQL),
    (P.top_movies_per_genre, P.TOP_MOVIES_PER_GENRE_SQL),
    (P.rating_profile, P.RATING_PROFILE_SQL),
    (P.movie_rating_stats, P.MOVIE_RATING_STATS_SQL),
    (P.user_favourites, P.USER_FAVOURITES_SQL),
    (P.user_histories, P.USER_HISTORIES_SQL),
    (P.cooccurrence_pairs, P.COOCCURRENCE_PAIRS_SQL),
    (P.similarity_cosine, P.SIMILARITY_COSINE_SQL),
    (P.similarity_cosine_upper, P.SIMILARITY_COSINE_UPPER_SQL),
    (P.similarity_cosine_skewed, P.SIMILARITY_COSINE_SKEWED_SQL),
    (P.similarity_jaccard, P.SIMILARITY_JACCARD_SQL),
    (P.similarity_llr, P.SIMILARITY_LLR_SQL),
    (P.distance_euclidean, P.DISTANCE_EUCLIDEAN_SQL),
    (P.similarity_inverse_distance, P.SIMILARITY_INVERSE_DISTANCE_SQL),
    (P.similarity_error, P.SIMILARITY_ERROR_SQL),
    (P.movie_neighbours, P.MOVIE_NEIGHBOURS_SQL),
    (P.recommend_by_score, P.RECOMMEND_BY_SCORE_SQL),
    (P.recommend_by_weighted_sum, P.RECOMMEND_BY_WEIGHTED_SUM_SQL),
    (P.popularity_baseline_precision, P.POPULARITY_BASELINE_PRECISION_SQL),
    (P.popularity_baseline_coverage, P.POPULARITY_BASELINE_COVERAGE_SQL),
    (P.popularity_baseline_popularity, P.POPULARITY_BASELINE_POPULARITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_split_is_stable_and_disjoint(spark, sf001):
    a = P.split_ratings(spark, sf001)
    total = a.count()
    assert a.groupBy("split").count().collect()
    share = a.where("split = 1").count() / total
    assert 0.15 < share < 0.25
    again = P.split_ratings(spark, sf001)
    assert a.exceptAll(again).count() == 0


def test_sample_exact_size_and_reproducible(spark, sf001):
    s1 = P.sample_ratings(spark, sf001, n=500)
    s2 = P.sample_ratings(spark, sf001, n=500)
    assert s1.count() == 500
    assert s1.exceptAll(s2).count() == 0
    assert s1.exceptAll(P.ratings(spark, sf001)).count() == 0


def test_sampled_cosine_accurate_above_threshold(spark, sf001):
    est = P.similarity_cosine_sampled(spark, sf001)
    true = P.similarity_cosine_upper(spark, sf001)
    joined = true.where("similarity >= 0.1").join(est, ["movie_i", "movie_j"], "left")
    bad = joined.where(F.col("estimate").isNull()
                       | (F.abs(F.col("estimate") - F.col("similarity")) > 0.2 * F.col("similarity")))
    assert bad.count() == 0
    assert est.join(true, ["movie_i", "movie_j"], "left_anti").count() == 0


def test_cell_lookup_distinguishes_missing_rows(spark, sf001):
    rows = {(r.user_id, r.movie_id): r.value for r in P.rating_cell_lookup(spark, sf001).collect()}
    assert len(rows) == 11 * 6
    assert all(rows[(99, m)] == "null" for (u, m) in rows if u == 99)


def test_users_in_many_blocks_match_sql(spark, sf001):
    from sparkyard.operators import cooccurrence as C
    pairs = C.pair_moments(P.positive_entries(spark, sf001), "user_id", "movie_id", "rating", block_items=8)
    assert_same(pairs.select("item_i", "item_j", "shared", "dot"), duck(sf001), P.COOCCURRENCE_PAIRS_SQL)


def test_pairs_summed_in_many_cells_match_sql(spark, sf001):
    from sparkyard.operators import cooccurrence as C
    pairs = C.pair_moments_by_cell(P.positive_entries(spark, sf001), "user_id", "movie_id", "rating", cell_pairs=300)
    assert_same(pairs.select("item_i", "item_j", "shared", "dot"), duck(sf001), P.COOCCURRENCE_PAIRS_SQL)
    without_keys = spark.createDataFrame([(None, 1, 1.0), (None, 2, 1.0), (7, None, 1.0), (7, 3, 1.0)], "u long, i long, v double")
    assert C.pair_moments_by_cell(without_keys, "u", "i", "v").count() == 0


@pytest.mark.parametrize("query", [P.similarity_cosine, P.similarity_cosine_skewed, P.movie_neighbours,
                                   P.recommend_by_weighted_sum])
def test_movie_pairs_are_not_shuffled(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().toString()
    assert "hashpartitioning(cell" in plan and "hashpartitioning(item_i" not in plan


@pytest.mark.parametrize("similarity", P.ITEM_SIMILARITIES)
def test_no_choice_of_similarity_shuffles_pairs(spark, sf001, similarity):
    plan = P.ITEM_SIMILARITIES[similarity](P.positive_entries(spark, sf001))._jdf.queryExecution().toString()
    assert "hashpartitioning(cell" in plan and "hashpartitioning(item_i" not in plan


def test_candidates_are_scored_in_bounded_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(P, "RATED_PER_TASK", 50)
    lists = P.recommend_by_weighted_sum(spark, sf001)
    rated = P.effective_ratings(spark, sf001).count()
    assert f"hashpartitioning(user_id, {-(-rated // 50)})" in re.sub(r"#\d+L?", "", lists._jdf.queryExecution().toString())
    assert_same(lists, duck(sf001), P.RECOMMEND_BY_WEIGHTED_SUM_SQL)


@pytest.mark.parametrize("similarity", P.ITEM_SIMILARITIES)
def test_most_pairs_are_dropped_before_neighbours_are_sorted(spark, sf001, similarity):
    from sparkyard.operators import cooccurrence as C
    pairs = C.mirror(P.ITEM_SIMILARITIES[similarity](P.positive_entries(spark, sf001)), ["similarity"])
    plan = P.neighbours(pairs, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("MapInArrow trim")


def test_entries_travel_to_few_cells(spark):
    from sparkyard.operators import cooccurrence as C
    # 600 users with 60 of 3,000 items each: over a million pairs of 36,000 entries, which fill two groups.
    entries = spark.range(36_000).selectExpr("id % 600 AS u", "pmod(xxhash64(id), 3000) AS i", "1.0D + id % 5 AS v").dropDuplicates(["u", "i"])
    by_cell = C.pair_moments_by_cell(entries, "u", "i", "v")
    plan = by_cell._jdf.queryExecution().toString()
    assert "hashpartitioning(cell" in plan and re.search(r"hashpartitioning\(cell#\d+L?, 6\)", plan)
    columns = ["item_i", "item_j", "shared", "dot", "sq_i", "sq_j"]
    expected = C.pair_moments(entries, "u", "i", "v").select(columns)
    assert by_cell.select(columns).exceptAll(expected).count() == 0 and by_cell.count() == expected.count()


def test_totals_count_entries_without_a_user(spark):
    from sparkyard.operators import cooccurrence as C
    entries = spark.createDataFrame([(1, 5, 2.0), (1, 6, 3.0), (None, 5, 4.0), (2, 6, 1.0)], "u long, i long, v double")
    assert C.pair_moments_by_cell(entries, "u", "i", "v", totals=True).first().asDict() == {
        "item_i": 5, "item_j": 6, "shared": 1, "dot": 6.0, "n_i": 2, "n_j": 2, "s_i": 20.0, "s_j": 10.0}


def test_heavy_user_is_spread(spark):
    from sparkyard.operators import cooccurrence as C
    entries = spark.range(5000).selectExpr("1L AS u", "id AS i", "1.0D AS v")
    parts = C.item_blocks(entries).groupBy("own", "other").count().collect()
    assert len(parts) == 25 and max(r["count"] for r in parts) < 1300


def test_loads_into_the_store_rewrite_only_their_buckets(spark, sf001, tmp_path):
    import os
    from sparkyard.plans import ratings as P
    store = str(tmp_path / "store")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}
    everything = P.ratings(spark, sf001)
    P.merge_ratings(spark, store, everything.where("rated_at % 3 > 0"))
    P.merge_ratings(spark, store, everything.where("rated_at % 3 = 0"))
    assert_same(P.stored_ratings(spark, store), duck(sf001), P.LATEST_RATINGS_SQL)
    before = files()
    # One made-up later rating, an older one and an empty one of the same movie.
    one = everything.where("rating is not null").select("user_id", "movie_id").first()
    late = spark.createDataFrame([(*one, 1.5, 1 << 40), (*one, 5.0, 1), (*one, None, 1 << 41)],
                                 "user_id long, movie_id long, rating double, rated_at long")
    P.merge_ratings(spark, store, late)
    assert len(before - files()) == 1 and len(before) > 32
    got = P.stored_ratings(spark, store).where(f"user_id = {one[0]} and movie_id = {one[1]}").collect()
    assert [(r.rating, r.rated_at) for r in got] == [(1.5, 1 << 40)]
    P.merge_ratings(spark, store, late.where("rating is null"))
    assert P.stored_ratings(spark, store).count() == spark.read.parquet(store).count() > 0


def test_a_store_may_start_empty(spark, tmp_path):
    from sparkyard.plans import ratings as P
    none = spark.createDataFrame([], "user_id long, movie_id long, rating double, rated_at long")
    P.merge_ratings(spark, str(tmp_path / "store"), none)
    assert P.stored_ratings(spark, str(tmp_path / "store")).count() == 0
