"""Movie-rating analytics: the effective rating store, per-user scaling,
item-item similarities, neighbour lists, neighbourhood recommenders and a
popularity baseline with its evaluation.

*Effective ratings* are the latest non-null rating per (user, movie): the
highest ``rated_at`` wins, and the higher rating breaks a tie.  They are
computed with one grouped aggregation (``max`` over a struct), which Spark
combines map-side, so a heavy user or a blockbuster never lands whole on one
task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkyard.operators import cooccurrence as C
from sparkyard.operators import relational as R
from sparkyard.operators.cells import merge_latest
from sparkyard.operators.metrics import join_one_row
from sparkyard.session import scratch_path
from sparkyard.sources.tables import load


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ratings")


def effective(df: DataFrame) -> DataFrame:
    """Latest non-null rating per (user_id, movie_id) with its time."""
    latest = (df.where(F.col("rating").isNotNull())
              .groupBy("user_id", "movie_id")
              .agg(F.max(F.struct("rated_at", "rating")).alias("_l")))
    return latest.select("user_id", "movie_id", F.col("_l.rating").alias("rating"),
                         F.col("_l.rated_at").alias("rated_at"))


def effective_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective(ratings(spark, data_dir))


_EFFECTIVE_SQL = """
eff AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
        FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id)"""


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating store after one load: the latest non-empty rating per user and movie."""
    path = scratch_path(spark, "rating_store")
    merge_ratings(spark, path, ratings(spark, data_dir))
    return stored_ratings(spark, path)


def merge_ratings(spark: SparkSession, path: str, new: DataFrame) -> None:
    """Add a load of ratings to the store at ``path``; buckets without a new rating stay as they are."""
    merge_latest(spark, path, new, ["user_id", "movie_id"], "rated_at", "rating")


def stored_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The ratings in the store at ``path``; none if all loads so far were empty."""
    return (spark.read.schema("user_id long, movie_id long, rating double, rated_at long, bucket int")
            .parquet(path).drop("bucket"))


LATEST_RATINGS_SQL = f"WITH {_EFFECTIVE_SQL} SELECT * FROM eff"


def rating_cell_lookup(spark: SparkSession, data_dir: str, users=None, movies=None) -> DataFrame:
    """Requested (user, movie) cells of the latest-rating store.

    ``value`` is the stored rating as text, the text ``null`` when the user
    has no cell at all, and SQL null when the user exists but the cell does
    not.  The request grid is built from the two parameter lists.
    """
    users = users or [10000000001 + k for k in range(10)] + [99]
    movies = movies or [15000000001 + k for k in range(5)] + [15000000055]
    store = effective(ratings(spark, data_dir).where(F.col("user_id").isin(users)))
    req = spark.createDataFrame([(u, m) for u in users for m in movies], "user_id long, movie_id long")
    known_users = store.select("user_id").distinct().withColumn("_known", F.lit(True))
    cells = store.select("user_id", "movie_id", F.col("rating").cast("string").alias("_v"))
    return (req.join(known_users, "user_id", "left").join(cells, ["user_id", "movie_id"], "left")
            .select("user_id", "movie_id",
                    F.concat(F.lit("ratings."), F.col("movie_id").cast("string")).alias("cell"),
                    F.when(F.col("_known").isNull(), F.lit("null")).otherwise(F.col("_v")).alias("value")))


def minmax_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's effective ratings scaled to [0, 1]; 0.5 for constant users."""
    return R.minmax_per_group(effective_ratings(spark, data_dir).drop("rated_at"), "user_id", "rating")


MINMAX_PER_USER_SQL = f"""WITH {_EFFECTIVE_SQL}
SELECT user_id, movie_id, rating,
       CASE WHEN max(rating) OVER w = min(rating) OVER w THEN 0.5
            ELSE (rating - min(rating) OVER w) / (max(rating) OVER w - min(rating) OVER w) END AS scaled
FROM eff WINDOW w AS (PARTITION BY user_id)"""


def zscore_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's effective ratings standardised; users that never vary are dropped."""
    return R.zscore_per_group(effective_ratings(spark, data_dir).drop("rated_at"), "user_id", "rating")


ZSCORE_PER_USER_SQL = f"""WITH {_EFFECTIVE_SQL},
s AS (SELECT *, avg(rating) OVER w AS m, stddev_pop(rating) OVER w AS sd FROM eff
      WINDOW w AS (PARTITION BY user_id))
SELECT user_id, movie_id, rating, (rating - m) / sd AS z FROM s WHERE sd > 0"""


def lp_normalize_per_user(spark: SparkSession, data_dir: str, p: float = 2.0) -> DataFrame:
    """Each user's effective ratings divided by the p-norm of that user's ratings."""
    return R.lp_normalize_per_group(effective_ratings(spark, data_dir).drop("rated_at"),
                                    "user_id", "rating", p)


LP_NORMALIZE_PER_USER_SQL = f"""WITH {_EFFECTIVE_SQL},
s AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY user_id)) AS norm FROM eff)
SELECT user_id, movie_id, rating, CASE WHEN norm <> 0 THEN rating / norm END AS normalized FROM s"""


def dense_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-free index per distinct user, in ascending id order."""
    return R.assign_dense_ids(ratings(spark, data_dir), "user_id")


DENSE_USER_IDS_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS index
FROM (SELECT DISTINCT user_id FROM ratings)"""


def split_ratings(spark: SparkSession, data_dir: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Rows split 80/20 by a hash of (user, movie, time): disjoint and stable across runs."""
    return R.split_rows(ratings(spark, data_dir), list(weights), ["user_id", "movie_id", "rated_at"], seed)


def sample_ratings(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rating rows without replacement, reproducible for a seed."""
    return R.sample_n(ratings(spark, data_dir), n, seed)


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective ratings per catalogue movie, 0 for movies nobody rated."""
    counts = effective_ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"))
    movies = load(spark, data_dir, "movies").select("movie_id")
    return R.join_with_default(counts, movies, "movie_id", "ratings", 0)


MOVIE_RATING_COUNTS_SQL = f"""WITH {_EFFECTIVE_SQL}
SELECT m.movie_id, count(e.user_id) AS ratings FROM movies m LEFT JOIN eff e ON m.movie_id = e.movie_id
GROUP BY m.movie_id"""


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most-rated movies in each genre (ties by lower movie id)."""
    counts = effective_ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"))
    genres = (load(spark, data_dir, "movies")
              .where(F.col("genres").isNotNull() & (F.col("genres") != "(no genres listed)"))
              .select("movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre")))
    ranked = R.top_k_per_group(genres.join(counts, "movie_id"), "genre",
                               [F.desc("ratings"), F.asc("movie_id")], k)
    return ranked.select("genre", "rank", "movie_id", "ratings")


TOP_MOVIES_PER_GENRE_SQL = f"""WITH {_EFFECTIVE_SQL},
c AS (SELECT movie_id, count(*) AS ratings FROM eff GROUP BY movie_id),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
      WHERE genres IS NOT NULL AND genres <> '(no genres listed)'),
r AS (SELECT genre, g.movie_id, ratings,
             row_number() OVER (PARTITION BY genre ORDER BY ratings DESC, g.movie_id) AS rank
      FROM g JOIN c ON g.movie_id = c.movie_id)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, ratings FROM r WHERE rank <= 5"""


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of non-null ratings, distinct users and distinct movies."""
    r = ratings(spark, data_dir).where(F.col("rating").isNotNull())
    return r.agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("movie_id").alias("movies"))


RATING_PROFILE_SQL = """
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM ratings WHERE rating IS NOT NULL"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: title, highest and lowest rating, distinct raters; most-rated first."""
    stats = (ratings(spark, data_dir).where(F.col("rating").isNotNull()).groupBy("movie_id")
             .agg(F.max("rating").alias("max_rating"), F.min("rating").alias("min_rating"),
                  F.count_distinct("user_id").alias("raters")))
    movies = load(spark, data_dir, "movies").select("movie_id", "title")
    return (stats.join(movies, "movie_id")
            .select("movie_id", "title", "max_rating", "min_rating", "raters")
            .orderBy(F.desc("raters"), "movie_id"))


MOVIE_RATING_STATS_SQL = """
SELECT r.movie_id, m.title, max(rating) AS max_rating, min(rating) AS min_rating,
       count(DISTINCT user_id) AS raters
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE rating IS NOT NULL
GROUP BY r.movie_id, m.title"""


def user_favourites(spark: SparkSession, data_dir: str, user: int = 10000000004,
                    above: float = 4.5) -> DataFrame:
    """One user's effective ratings above a bound, with titles, best first."""
    mine = effective(ratings(spark, data_dir).where(F.col("user_id") == user)).where(
        F.col("rating") > above)
    movies = load(spark, data_dir, "movies").select("movie_id", "title")
    return (mine.join(movies, "movie_id").select("movie_id", "title", "rating")
            .orderBy(F.desc("rating"), "movie_id"))


USER_FAVOURITES_SQL = f"""WITH {_EFFECTIVE_SQL}
SELECT e.movie_id, title, rating FROM eff e JOIN movies m ON e.movie_id = m.movie_id
WHERE user_id = 10000000004 AND rating > 4.5"""


def user_histories(spark: SparkSession, data_dir: str, min_items: int = 3) -> DataFrame:
    """Each user's (movie, rating) list sorted by movie, for users with at least 3 movies."""
    eff = effective_ratings(spark, data_dir)
    return (eff.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("history"))
            .withColumn("items", F.size("history"))
            .where(F.col("items") >= min_items)
            .select("user_id", "items", "history"))


USER_HISTORIES_SQL = f"""WITH {_EFFECTIVE_SQL}
SELECT user_id, CAST(count(*) AS INTEGER) AS items,
       list({{'movie_id': movie_id, 'rating': rating}} ORDER BY movie_id) AS history
FROM eff GROUP BY user_id HAVING count(*) >= 3"""


# ------------------------------------------------------------------ item similarities

def positive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective ratings with a zero rating treated as absent."""
    return effective_ratings(spark, data_dir).where(F.col("rating") != 0).select(
        "user_id", "movie_id", "rating")


def _pairs(entries: DataFrame) -> DataFrame:
    return C.pair_moments_by_cell(entries, "user_id", "movie_id", "rating")


def _pairs_with_totals(entries: DataFrame) -> DataFrame:
    return C.pair_moments_by_cell(entries, "user_id", "movie_id", "rating", totals=True)


def cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie pair i < j rated by a common user: shared users and sum of rating products."""
    p = _pairs(positive_entries(spark, data_dir))
    return p.select(F.col("item_i").alias("movie_i"), F.col("item_j").alias("movie_j"), "shared", "dot")


_POS_SQL = f"""{_EFFECTIVE_SQL}, pos AS (SELECT user_id, movie_id, rating FROM eff WHERE rating <> 0),
pr AS (SELECT a.movie_id AS i, b.movie_id AS j, count(*) AS shared, sum(a.rating * b.rating) AS dot
       FROM pos a JOIN pos b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2),
tot AS (SELECT movie_id, count(*) AS n, sum(rating * rating) AS s FROM pos GROUP BY movie_id)"""

COOCCURRENCE_PAIRS_SQL = f"WITH {_POS_SQL} SELECT i AS movie_i, j AS movie_j, shared, dot FROM pr"


def cosine_upper(entries: DataFrame) -> DataFrame:
    """Cosine similarity for pairs i < j: dot / sqrt(s_i) / sqrt(s_j)."""
    pairs = _pairs_with_totals(entries)
    return pairs.select("item_i", "item_j",
                        (F.col("dot") / F.sqrt("s_i") / F.sqrt("s_j")).alias("similarity"))


def similarity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity between movies, both directions."""
    return C.mirror(cosine_upper(positive_entries(spark, data_dir)), ["similarity"])


def similarity_cosine_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity for pairs with the lower id first."""
    return cosine_upper(positive_entries(spark, data_dir)).select(
        F.col("item_i").alias("movie_i"), F.col("item_j").alias("movie_j"), "similarity")


_COSINE_SQL = f"""WITH {_POS_SQL},
up AS (SELECT i, j, dot / sqrt(ti.s) / sqrt(tj.s) AS similarity
       FROM pr JOIN tot ti ON pr.i = ti.movie_id JOIN tot tj ON pr.j = tj.movie_id)"""

SIMILARITY_COSINE_UPPER_SQL = _COSINE_SQL + " SELECT i AS movie_i, j AS movie_j, similarity FROM up"
SIMILARITY_COSINE_SQL = _COSINE_SQL + """
SELECT i AS movie_i, j AS movie_j, similarity FROM up
UNION ALL SELECT j, i, similarity FROM up"""


def skewed_cosine_upper(entries: DataFrame) -> DataFrame:
    """Cosine with uneven weights for pairs i < j: dot / s_i^0.6 / s_j^0.4."""
    pairs = _pairs_with_totals(entries)
    return pairs.select("item_i", "item_j",
                        (F.col("dot") / F.pow("s_i", 0.6) / F.pow("s_j", 0.4)).alias("similarity"))


def similarity_cosine_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """dot / s_a^0.6 / s_b^0.4 with a the lower id, the same value both ways."""
    return C.mirror(skewed_cosine_upper(positive_entries(spark, data_dir)), ["similarity"])


SIMILARITY_COSINE_SKEWED_SQL = f"""WITH {_POS_SQL},
up AS (SELECT i, j, dot / pow(ti.s, 0.6) / pow(tj.s, 0.4) AS similarity
       FROM pr JOIN tot ti ON pr.i = ti.movie_id JOIN tot tj ON pr.j = tj.movie_id)
SELECT i AS movie_i, j AS movie_j, similarity FROM up UNION ALL SELECT j, i, similarity FROM up"""


def jaccard_upper(entries: DataFrame) -> DataFrame:
    """Jaccard similarity of two movies' users, for pairs i < j."""
    pairs = _pairs_with_totals(entries)
    return pairs.select("item_i", "item_j",
                        (F.col("shared") / (F.col("n_i") + F.col("n_j") - F.col("shared"))).alias("similarity"))


def similarity_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of the sets of users who rated two movies, both directions."""
    return C.mirror(jaccard_upper(positive_entries(spark, data_dir)), ["similarity"])


SIMILARITY_JACCARD_SQL = f"""WITH {_POS_SQL},
up AS (SELECT i, j, shared / (ti.n + tj.n - shared) AS similarity
       FROM pr JOIN tot ti ON pr.i = ti.movie_id JOIN tot tj ON pr.j = tj.movie_id)
SELECT i AS movie_i, j AS movie_j, similarity FROM up UNION ALL SELECT j, i, similarity FROM up"""


def _xlogx(c):
    return F.when(c > 0, c * F.log(c)).otherwise(F.lit(0.0))


def llr_similarity(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Log-likelihood ratio (Dunning) of the 2x2 co-rating table per pair."""
    k11 = F.col("shared").cast("double")
    k12 = (F.col("n_j") - F.col("shared")).cast("double")
    k21 = (F.col("n_i") - F.col("shared")).cast("double")
    k22 = (F.col("_N") - F.col("n_i") - F.col("n_j") + F.col("shared")).cast("double")

    def h(*ks):
        total = ks[0]
        for k in ks[1:]:
            total = total + k
        out = _xlogx(total)
        for k in ks:
            out = out - _xlogx(k)
        return out

    llr = 2 * (h(k11 + k12, k21 + k22) + h(k11 + k21, k12 + k22) - h(k11, k12, k21, k22))
    return join_one_row(pairs, users).select(
        "item_i", "item_j", F.greatest(F.lit(0.0), llr).alias("similarity"))


def llr_upper(entries: DataFrame) -> DataFrame:
    """Log-likelihood-ratio similarity for pairs i < j."""
    pairs = _pairs_with_totals(entries)
    return llr_similarity(pairs, entries.agg(F.count_distinct("user_id").alias("_N")))


def similarity_llr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood-ratio similarity between movies, both directions."""
    return C.mirror(llr_upper(positive_entries(spark, data_dir)), ["similarity"])


SIMILARITY_LLR_SQL = f"""WITH {_POS_SQL},
nn AS (SELECT count(DISTINCT user_id)::DOUBLE AS n FROM pos),
k AS (SELECT i, j, shared::DOUBLE AS k11, (tj.n - shared)::DOUBLE AS k12, (ti.n - shared)::DOUBLE AS k21,
             (nn.n - ti.n - tj.n + shared)::DOUBLE AS k22
      FROM pr JOIN tot ti ON pr.i = ti.movie_id JOIN tot tj ON pr.j = tj.movie_id, nn),
x AS (SELECT i, j, k11, k12, k21, k22 FROM k),
up AS (SELECT i, j, greatest(0, 2 * (
   (CASE WHEN k11 + k12 + k21 + k22 > 0 THEN (k11 + k12 + k21 + k22) * ln(k11 + k12 + k21 + k22) ELSE 0 END)
   - (CASE WHEN k11 + k12 > 0 THEN (k11 + k12) * ln(k11 + k12) ELSE 0 END)
   - (CASE WHEN k21 + k22 > 0 THEN (k21 + k22) * ln(k21 + k22) ELSE 0 END)
   + (CASE WHEN k11 + k12 + k21 + k22 > 0 THEN (k11 + k12 + k21 + k22) * ln(k11 + k12 + k21 + k22) ELSE 0 END)
   - (CASE WHEN k11 + k21 > 0 THEN (k11 + k21) * ln(k11 + k21) ELSE 0 END)
   - (CASE WHEN k12 + k22 > 0 THEN (k12 + k22) * ln(k12 + k22) ELSE 0 END)
   - (CASE WHEN k11 + k12 + k21 + k22 > 0 THEN (k11 + k12 + k21 + k22) * ln(k11 + k12 + k21 + k22) ELSE 0 END)
   + (CASE WHEN k11 > 0 THEN k11 * ln(k11) ELSE 0 END) + (CASE WHEN k12 > 0 THEN k12 * ln(k12) ELSE 0 END)
   + (CASE WHEN k21 > 0 THEN k21 * ln(k21) ELSE 0 END) + (CASE WHEN k22 > 0 THEN k22 * ln(k22) ELSE 0 END)
   )) AS similarity FROM x)
SELECT i AS movie_i, j AS movie_j, similarity FROM up UNION ALL SELECT j, i, similarity FROM up"""


def _distances(entries: DataFrame) -> DataFrame:
    """Euclidean distance over users' z-scored ratings for pairs i < j."""
    z = R.zscore_per_group(entries, "user_id", "rating")
    z = z.where(F.col("z") != 0).select("user_id", "movie_id", F.col("z").alias("rating"))
    dist = F.sqrt(F.greatest(F.lit(0.0), F.col("sq_i") + F.col("sq_j") - 2 * F.col("dot")))
    return _pairs(z).select("item_i", "item_j", dist.alias("distance"))


def euclidean_upper(entries: DataFrame) -> DataFrame:
    """Similarity 1 / (1 + distance) over z-scored ratings for pairs i < j."""
    return _distances(entries).select("item_i", "item_j", (1.0 / (1.0 + F.col("distance"))).alias("similarity"))


def distance_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of movies over users' z-scored ratings (pairs i < j)."""
    return _distances(positive_entries(spark, data_dir)).select(
        F.col("item_i").alias("movie_i"), F.col("item_j").alias("movie_j"), "distance")


DISTANCE_EUCLIDEAN_SQL = f"""WITH {_EFFECTIVE_SQL}, pos AS (SELECT * FROM eff WHERE rating <> 0),
s AS (SELECT *, avg(rating) OVER w AS m, stddev_pop(rating) OVER w AS sd FROM pos WINDOW w AS (PARTITION BY user_id)),
z AS (SELECT user_id, movie_id, (rating - m) / sd AS z FROM s WHERE sd > 0 AND (rating - m) / sd <> 0)
SELECT a.movie_id AS movie_i, b.movie_id AS movie_j, sqrt(sum((a.z - b.z) ^ 2)) AS distance
FROM z a JOIN z b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2"""


def similarity_inverse_distance(spark: SparkSession, data_dir: str, min_items: int = 3) -> DataFrame:
    """1 / (1 + Euclidean distance) of rating vectors over users with at least 3 ratings."""
    eff = effective_ratings(spark, data_dir).select("user_id", "movie_id", "rating")
    active = eff.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_items)
    kept = eff.join(active.select("user_id"), "user_id", "left_semi")
    pairs = _pairs_with_totals(kept)
    sim = 1.0 / (1.0 + F.sqrt(F.greatest(F.lit(0.0), F.col("s_i") + F.col("s_j") - 2 * F.col("dot"))))
    return pairs.select(F.col("item_j").alias("movie_a"), F.col("item_i").alias("movie_b"),
                        sim.alias("similarity"))


SIMILARITY_INVERSE_DISTANCE_SQL = f"""WITH {_EFFECTIVE_SQL},
k AS (SELECT * FROM eff WHERE user_id IN (SELECT user_id FROM eff GROUP BY user_id HAVING count(*) >= 3)),
tot AS (SELECT movie_id, sum(rating * rating) AS s FROM k GROUP BY movie_id),
pr AS (SELECT a.movie_id AS i, b.movie_id AS j, sum(a.rating * b.rating) AS dot
       FROM k a JOIN k b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2)
SELECT j AS movie_a, i AS movie_b, 1 / (1 + sqrt(greatest(0, ti.s + tj.s - 2 * dot))) AS similarity
FROM pr JOIN tot ti ON pr.i = ti.movie_id JOIN tot tj ON pr.j = tj.movie_id"""


def similarity_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute difference of cosine against Jaccard over cosine's pairs."""
    entries = positive_entries(spark, data_dir)
    pairs = _pairs_with_totals(entries)
    both = pairs.select(
        (F.col("dot") / F.sqrt("s_i") / F.sqrt("s_j")).alias("a"),
        (F.col("shared") / (F.col("n_i") + F.col("n_j") - F.col("shared"))).alias("b"))
    # Both measures come from the same pair statistics, so every cosine pair
    # has its Jaccard value; mirrored pairs repeat the same difference.
    return both.agg((2 * F.count(F.lit(1))).alias("pairs"),
                    F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_error"))


SIMILARITY_ERROR_SQL = f"""WITH {_POS_SQL},
up AS (SELECT i, j, dot / sqrt(ti.s) / sqrt(tj.s) AS c, shared / (ti.n + tj.n - shared) AS jac
       FROM pr JOIN tot ti ON pr.i = ti.movie_id JOIN tot tj ON pr.j = tj.movie_id)
SELECT 2 * count(*) AS pairs, avg(abs(c - jac)) AS mean_abs_error FROM up"""


def similarity_cosine_sampled(spark: SparkSession, data_dir: str, threshold: float = 0.1,
                              seed: int = 17) -> DataFrame:
    """Sampled estimate of cosine similarities for pairs i < j (after DIMSUM).

    Following Zadeh and Carlsson, heavy columns are sampled with probability
    p_i = min(1, sqrt(gamma) / |c_i|).  Here whole entries are sampled, before
    they are paired in :func:`pair_moments_by_cell`: each kept entry is divided by |c_i| p_i, which makes the pair sum an unbiased
    estimate of the cosine.  gamma = 1000 ln(items) / threshold keeps light
    columns exact and leaves enough shared users in sampled pairs for the
    estimate to stay within 20% above the threshold.
    """
    entries = positive_entries(spark, data_dir)
    totals = C.item_totals(entries, "movie_id", "rating")
    items = max(2, totals.count())
    gamma = 1000.0 * math.log(items) / threshold
    p = F.least(F.lit(1.0), F.lit(gamma ** 0.5) / F.sqrt("s"))
    probs = totals.select(F.col("item").alias("movie_id"), p.alias("_p"), F.sqrt("s").alias("_norm"))
    u = R.hash_unit(["user_id", "movie_id"], seed)
    sampled = (entries.join(probs, "movie_id").where(u < F.col("_p"))
               .select("user_id", "movie_id",
                       (F.col("rating") / F.col("_norm") / F.col("_p")).alias("rating")))
    pairs = C.pair_moments_by_cell(sampled, "user_id", "movie_id", "rating")
    return pairs.select(F.col("item_i").alias("movie_i"), F.col("item_j").alias("movie_j"),
                        F.col("dot").alias("estimate"))


# ------------------------------------------------------------------ neighbours and recommenders

# Similarities that a recommendation run can choose from, each over (user_id, movie_id, rating) entries.
ITEM_SIMILARITIES = {"cosine": cosine_upper, "skewed_cosine": skewed_cosine_upper, "jaccard": jaccard_upper,
                     "log_likelihood": llr_upper, "euclidean": euclidean_upper}


def neighbours(similarity: DataFrame, k: int = 50) -> DataFrame:
    """Top-k most similar movies per movie (ties by lower id), min-max scaled among the k."""
    # Pairs are far more than neighbours: each task drops most of them before any are rounded or sorted.
    near = R.highest_in_task(similarity.select("movie_i", "movie_j", "similarity"), "movie_i", "similarity", "movie_j", k,
                             within=1e-11)
    ranked = R.top_k_per_group(near, "movie_i", [F.desc(F.round("similarity", 12)), F.asc("movie_j")], k)
    # At most k rows of a movie are left, so a window over them is small and needs no other pass.
    kept = Window.partitionBy("movie_i")
    low, high = F.min("similarity").over(kept), F.max("similarity").over(kept)
    scaled = F.when(high == low, F.lit(0.5)).otherwise((F.col("similarity") - low) / (high - low))
    return ranked.select(F.col("movie_i").alias("movie_id"), F.col("movie_j").alias("neighbour"),
                         "rank", "similarity", scaled.alias("scaled"))


def movie_neighbours(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Each movie's k most cosine-similar movies, similarities min-max scaled among them."""
    return neighbours(similarity_cosine(spark, data_dir), k)


MOVIE_NEIGHBOURS_SQL = SIMILARITY_COSINE_SQL.replace(
    "SELECT i AS movie_i, j AS movie_j, similarity FROM up\nUNION ALL SELECT j, i, similarity FROM up",
    """, bth AS (SELECT i AS movie_i, j AS movie_j, similarity FROM up UNION ALL SELECT j, i, similarity FROM up),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_i ORDER BY round(similarity, 12) DESC, movie_j) AS rank FROM bth),
k AS (SELECT *, min(similarity) OVER (PARTITION BY movie_i) AS mn, max(similarity) OVER (PARTITION BY movie_i) AS mx
      FROM r WHERE rank <= 50)
SELECT movie_i AS movie_id, movie_j AS neighbour, CAST(rank AS INTEGER) AS rank, similarity,
       CASE WHEN mx = mn THEN 0.5 ELSE (similarity - mn) / (mx - mn) END AS scaled FROM k""")


# About as many rated movies, with the neighbours of each, are scored in one task: their candidates fit its memory.
RATED_PER_TASK = 20_000


def _best_unseen(rated: DataFrame, nb: DataFrame, score: Column, n: int) -> DataFrame:
    """Per user the n best neighbours of rated movies, without the rated ones.

    ``rated`` has ``user_id, movie_id, weight``; a movie without a weight only counts as seen.
    ``score`` is an aggregate over ``scaled`` and ``weight``. A movie's neighbours travel
    as one row to the user, where they are scored, compared with the seen movies and ranked.
    """
    near = (nb.groupBy("movie_id").agg(F.collect_list(F.struct("neighbour", "scaled")).alias("_near"))
            .select("movie_id", F.col("_near.neighbour").alias("_ids"), F.col("_near.scaled").alias("_scaled")))
    tasks = max(math.ceil(rated.count() / RATED_PER_TASK), rated.sparkSession.sparkContext.defaultParallelism)
    has_weight = F.col("weight").isNotNull()
    met = (rated.join(near, "movie_id", "left")
           .select("user_id", "movie_id", "weight", *[F.when(has_weight, F.col(c)).alias(c) for c in ("_ids", "_scaled")])
           .repartition(tasks, "user_id"))
    seen = F.array(F.struct(F.col("movie_id").alias("movie_id"), F.lit(None).cast("double").alias("scaled")))
    found = F.zip_with("_ids", "_scaled", lambda i, s: F.struct(i.alias("movie_id"), s.alias("scaled")))
    scored = (met.select("user_id", "weight", F.inline(F.concat(seen, F.coalesce(found, F.array()))))
              .groupBy("user_id", "movie_id").agg(score.alias("score"), F.count_if(F.col("scaled").isNull()).alias("_seen"))
              .where(F.col("_seen") == 0))
    top = R.top_k_per_group(scored, "user_id", [F.desc(F.round("score", 12)), F.asc("movie_id")], n)
    return top.select("user_id", "movie_id", "rank", "score")


def best_match_lists(eff: DataFrame, nb: DataFrame, n: int = 30) -> DataFrame:
    """Per user the n unseen neighbours of positively rated movies with the best scaled similarity to any of them."""
    rated = eff.select("user_id", "movie_id", F.when(F.col("rating") > 0, F.lit(1.0)).alias("weight"))
    return _best_unseen(rated, nb, F.max("scaled"), n)


def weighted_sum_lists(eff: DataFrame, nb: DataFrame, n: int = 30) -> DataFrame:
    """Per user the n unseen neighbours with the best similarity-weighted mean of the user's min-max scaled ratings."""
    liked = eff.select("user_id", "movie_id", F.when(F.col("rating") > 0, F.col("rating")).alias("_liked"))
    rated = R.minmax_per_group(liked, "user_id", "_liked", out="_weight").select(
        "user_id", "movie_id", F.when(F.col("_liked").isNotNull(), F.col("_weight")).alias("weight"))
    total = F.sum("scaled")
    return _best_unseen(rated, nb, F.when(total == 0, F.lit(0.0)).otherwise(
        F.sum(F.col("scaled") * F.col("weight")) / total), n)


def recommend_by_score(spark: SparkSession, data_dir: str, n: int = 30, k: int = 50) -> DataFrame:
    """Unseen neighbours of each user's positively rated movies, ranked by best scaled similarity."""
    return best_match_lists(effective_ratings(spark, data_dir), movie_neighbours(spark, data_dir, k), n)


def recommend_by_weighted_sum(spark: SparkSession, data_dir: str, n: int = 30,
                              k: int = 50) -> DataFrame:
    """Unseen neighbours scored by similarity-weighted means of min-max scaled ratings."""
    return weighted_sum_lists(effective_ratings(spark, data_dir), movie_neighbours(spark, data_dir, k), n)


# ------------------------------------------------------------------ popularity baseline

CUT_TIME = 1738368000  # 2025-02-01 00:00 UTC


def popularity_ranks(pop: DataFrame) -> DataFrame:
    """1-based rank of each movie by popularity (descending), ties by lower movie id.

    Movies are counted per popularity value; running sums of those counts in
    descending popularity (quantile ranges, no single-partition window) give
    each value's offset, and ids are numbered within a value.
    """
    from sparkyard.operators.metrics import running_totals
    per_value = pop.groupBy("pop").agg(F.count(F.lit(1)).alias("n"))
    offsets = running_totals(per_value, "pop", ["n"], descending=True).select(
        "pop", (F.col("cum_n") - F.col("n")).alias("_offset"))
    w = Window.partitionBy("pop").orderBy("movie_id")
    return (pop.join(offsets, "pop")
            .withColumn("prank", F.col("_offset") + F.row_number().over(w)).drop("_offset"))


def popularity_recommendations(train: DataFrame, n: int = 30) -> DataFrame:
    """For each training user, the n most popular movies the user has not rated.

    A user's picks lie among the first ``n + d_u`` movies by popularity, where
    d_u is the user's own count; each user is paired only with that many
    ranks (an equi-join on rank), so the work is linear in the data.
    """
    pop = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("pop"))
    ranked = popularity_ranks(pop)
    users = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_d"))
    slots = users.select("user_id", F.explode(F.sequence(F.lit(1), F.col("_d") + n)).alias("prank"))
    cand = slots.join(ranked, "prank")
    unseen = cand.join(train.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    return R.top_k_per_group(unseen, "user_id", [F.asc("prank")], n).select("user_id", "movie_id", "rank")


def _baseline(spark, data_dir, n=30):
    eff = effective_ratings(spark, data_dir)
    train = eff.where(F.col("rated_at") < CUT_TIME)
    test = eff.where(F.col("rated_at") >= CUT_TIME)
    return train, test, popularity_recommendations(train, n)


def list_precision(recs: DataFrame, test: DataFrame) -> DataFrame:
    """Micro precision, recall and F1 of recommendation lists over users who have a list and test ratings."""
    rec_n = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_r"))
    test_n = test.groupBy("user_id").agg(F.count(F.lit(1)).alias("_t"))
    hits = (recs.join(test.select("user_id", "movie_id"), ["user_id", "movie_id"])
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("_h")))
    both = rec_n.join(test_n, "user_id").join(hits, "user_id", "left")
    s = both.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("_h"), F.lit(0)).alias("hits"),
                 F.sum("_r").alias("_r"), F.sum("_t").alias("_t"))
    p = F.try_divide(F.col("hits").cast("double"), F.col("_r"))
    r = F.try_divide(F.col("hits").cast("double"), F.col("_t"))
    return s.select("users", "hits", p.alias("precision"), r.alias("recall"),
                    F.try_divide(2 * p * r, p + r).alias("f1"))


def list_coverage(recs: DataFrame, train: DataFrame) -> DataFrame:
    """Distinct recommended movies over distinct training movies."""
    a = recs.agg(F.count_distinct("movie_id").alias("recommended"))
    b = train.agg(F.count_distinct("movie_id").alias("trained"))
    return join_one_row(a, b).select("recommended", "trained",
                                     F.try_divide(F.col("recommended").cast("double"), F.col("trained")).alias("coverage"))


def list_popularity(recs: DataFrame, train: DataFrame) -> DataFrame:
    """Mean ln(1 + training count) over all recommendation rows."""
    pop = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_c"))
    return (recs.join(pop, "movie_id", "left")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.log1p(F.coalesce("_c", F.lit(0)))).alias("popularity")))


def popularity_baseline_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro precision, recall and F1 of popularity picks before the cut against later ratings."""
    _, test, recs = _baseline(spark, data_dir)
    return list_precision(recs, test)


_BASELINE_SQL = f"""{_EFFECTIVE_SQL},
train AS (SELECT * FROM eff WHERE rated_at < {CUT_TIME}), test AS (SELECT * FROM eff WHERE rated_at >= {CUT_TIME}),
pop AS (SELECT movie_id, count(*) AS pop FROM train GROUP BY movie_id),
cand AS (SELECT u.user_id, p.movie_id, p.pop FROM (SELECT DISTINCT user_id FROM train) u, pop p
         WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.movie_id = p.movie_id)),
recs AS (SELECT user_id, movie_id FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pop DESC, movie_id) AS rk
         FROM cand) WHERE rk <= 30)"""

POPULARITY_BASELINE_PRECISION_SQL = f"""WITH {_BASELINE_SQL},
rn AS (SELECT user_id, count(*) AS r FROM recs GROUP BY 1), tn AS (SELECT user_id, count(*) AS t FROM test GROUP BY 1),
h AS (SELECT r.user_id, count(*) AS h FROM recs r JOIN test t ON r.user_id = t.user_id AND r.movie_id = t.movie_id GROUP BY 1),
b AS (SELECT rn.user_id, r, t, coalesce(h, 0) AS h FROM rn JOIN tn ON rn.user_id = tn.user_id LEFT JOIN h ON rn.user_id = h.user_id),
s AS (SELECT count(*) AS users, CAST(coalesce(sum(h), 0) AS BIGINT) AS hits, sum(r) AS r, sum(t) AS t FROM b)
SELECT users, hits, hits / r AS precision, hits / t AS recall,
       CASE WHEN hits / r + hits / t > 0 THEN 2 * (hits / r) * (hits / t) / (hits / r + hits / t) END AS f1 FROM s"""


def popularity_baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recommended movies over distinct training movies."""
    train, _, recs = _baseline(spark, data_dir)
    return list_coverage(recs, train)


POPULARITY_BASELINE_COVERAGE_SQL = f"""WITH {_BASELINE_SQL}
SELECT (SELECT count(DISTINCT movie_id) FROM recs) AS recommended,
       (SELECT count(DISTINCT movie_id) FROM train) AS trained,
       (SELECT count(DISTINCT movie_id) FROM recs) / (SELECT count(DISTINCT movie_id) FROM train) AS coverage"""


def popularity_baseline_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ln(1 + training count) over all recommendation rows."""
    train, _, recs = _baseline(spark, data_dir)
    return list_popularity(recs, train)


POPULARITY_BASELINE_POPULARITY_SQL = f"""WITH {_BASELINE_SQL}
SELECT count(*) AS rows, avg(ln(1 + coalesce(p.pop, 0))) AS popularity
FROM recs r LEFT JOIN pop p ON r.movie_id = p.movie_id"""



_RECOMMEND_BASE_SQL = f"""WITH {_EFFECTIVE_SQL},
nb AS ({MOVIE_NEIGHBOURS_SQL}),
liked AS (SELECT user_id, movie_id, rating FROM eff WHERE rating > 0)"""

RECOMMEND_BY_SCORE_SQL = _RECOMMEND_BASE_SQL + """,
cand AS (SELECT l.user_id, nb.neighbour AS movie_id, max(nb.scaled) AS score
         FROM liked l JOIN nb ON l.movie_id = nb.movie_id GROUP BY 1, 2),
unseen AS (SELECT * FROM cand c WHERE NOT EXISTS
           (SELECT 1 FROM eff e WHERE e.user_id = c.user_id AND e.movie_id = c.movie_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id) AS rank
           FROM unseen)
SELECT user_id, movie_id, CAST(rank AS INTEGER) AS rank, score FROM ranked WHERE rank <= 30"""

RECOMMEND_BY_WEIGHTED_SUM_SQL = _RECOMMEND_BASE_SQL + """,
sc AS (SELECT *, CASE WHEN max(rating) OVER w = min(rating) OVER w THEN 0.5
                      ELSE (rating - min(rating) OVER w) / (max(rating) OVER w - min(rating) OVER w) END AS r
       FROM liked WINDOW w AS (PARTITION BY user_id)),
cand AS (SELECT s.user_id, nb.neighbour AS movie_id,
                CASE WHEN sum(nb.scaled) = 0 THEN 0 ELSE sum(nb.scaled * s.r) / sum(nb.scaled) END AS score
         FROM sc s JOIN nb ON s.movie_id = nb.movie_id GROUP BY 1, 2),
unseen AS (SELECT * FROM cand c WHERE NOT EXISTS
           (SELECT 1 FROM eff e WHERE e.user_id = c.user_id AND e.movie_id = c.movie_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id) AS rank
           FROM unseen)
SELECT user_id, movie_id, CAST(rank AS INTEGER) AS rank, score FROM ranked WHERE rank <= 30"""


RATING_CELL_LOOKUP_SQL = f"""WITH {_EFFECTIVE_SQL},
u AS (SELECT * FROM (VALUES {", ".join(f"({10000000001 + k})" for k in range(10))}, (99)) t(user_id)),
m AS (SELECT * FROM (VALUES {", ".join(f"({15000000001 + k})" for k in range(5))}, (15000000055)) t(movie_id)),
req AS (SELECT user_id, movie_id FROM u, m)
SELECT r.user_id, r.movie_id, 'ratings.' || CAST(r.movie_id AS VARCHAR) AS cell,
       CASE WHEN r.user_id NOT IN (SELECT user_id FROM eff) THEN 'null' ELSE CAST(e.rating AS VARCHAR) END AS value
FROM req r LEFT JOIN eff e ON r.user_id = e.user_id AND r.movie_id = e.movie_id"""


def weekly_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week of the rating time: non-null rating rows, distinct raters and distinct movies."""
    r = ratings(spark, data_dir).where(F.col("rating").isNotNull())
    day = F.to_date(F.timestamp_seconds("rated_at"))
    return (r.groupBy(F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("week_year"),
                      F.weekofyear(day).cast("int").alias("week"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("raters"),
                 F.count_distinct("movie_id").alias("movies")))


WEEKLY_ACTIVE_RATERS_SQL = """
SELECT CAST(isoyear(to_timestamp(rated_at)) AS INTEGER) AS week_year,
       CAST(weekofyear(to_timestamp(rated_at)) AS INTEGER) AS week,
       count(*) AS ratings, count(DISTINCT user_id) AS raters, count(DISTINCT movie_id) AS movies
FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2"""
