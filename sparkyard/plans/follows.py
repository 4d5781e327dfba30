"""Follow-graph analytics: the vertex table, counts, triplets and subgraphs,
PageRank variants, components, triangles, communities and landmark hops.
Also the user-movie rating graph and personalised PageRank over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkyard.operators import graph as G
from sparkyard.operators import relational as R
from sparkyard.session import scratch_path
from sparkyard.sinks.tables import text_sink
from sparkyard.sources.files import edge_list_scan, weighted_edge_scan
from sparkyard.sources.tables import load


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "follows")


def vertex_table(follows_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Raters with their rating-row counts, plus follow endpoints that never rated."""
    raters = (ratings_df.groupBy(F.col("user_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("ratings")).withColumn("known", F.lit(True)))
    others = (G.vertices_of(follows_df).join(raters.select("id"), "id", "left_anti")
              .withColumn("ratings", F.lit(0).cast("bigint")).withColumn("known", F.lit(False)))
    return raters.unionByName(others)


def follow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex table of the follow graph with default attributes for non-raters."""
    return vertex_table(follows(spark, data_dir), load(spark, data_dir, "ratings"))


_VERTEX_SQL = """
v AS (SELECT user_id AS id, count(*) AS ratings, true AS known FROM ratings GROUP BY user_id
      UNION ALL
      SELECT id, 0, false FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
      WHERE id NOT IN (SELECT user_id FROM ratings))"""

FOLLOW_GRAPH_SQL = f"WITH {_VERTEX_SQL} SELECT * FROM v"


def follow_graph_counts(spark: SparkSession, data_dir: str, min_ratings: int = 50,
                        min_weight: int = 5) -> DataFrame:
    """Vertices with at least ``min_ratings`` ratings and edges heavier than ``min_weight``."""
    v = follow_graph(spark, data_dir).agg(F.count_if(F.col("ratings") >= min_ratings).alias("vertices"))
    e = follows(spark, data_dir).agg(F.count_if(F.col("weight") > min_weight).alias("edges"))
    from sparkyard.operators.metrics import join_one_row
    return join_one_row(v, e)


FOLLOW_GRAPH_COUNTS_SQL = f"""WITH {_VERTEX_SQL}
SELECT (SELECT count(*) FROM v WHERE ratings >= 50) AS vertices,
       (SELECT count(*) FROM follows WHERE weight > 5) AS edges"""


def follow_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follow edge with both ends' rating counts."""
    v = follow_graph(spark, data_dir).select("id", "ratings")
    e = follows(spark, data_dir)
    return (e.join(v.select(F.col("id").alias("src"), F.col("ratings").alias("src_ratings")), "src")
            .join(v.select(F.col("id").alias("dst"), F.col("ratings").alias("dst_ratings")), "dst")
            .select("src", "dst", "weight", "src_ratings", "dst_ratings"))


FOLLOW_TRIPLETS_SQL = f"""WITH {_VERTEX_SQL}
SELECT f.src, f.dst, f.weight, a.ratings AS src_ratings, b.ratings AS dst_ratings
FROM follows f JOIN v a ON f.src = a.id JOIN v b ON f.dst = b.id"""


def follow_subgraph(spark: SparkSession, data_dir: str, min_ratings: int = 20) -> DataFrame:
    """Follow edges whose both ends are active raters."""
    kept = follow_graph(spark, data_dir).where(F.col("ratings") >= min_ratings).select("id")
    e = follows(spark, data_dir)
    return (e.join(kept.select(F.col("id").alias("src")), "src", "left_semi")
            .join(kept.select(F.col("id").alias("dst")), "dst", "left_semi")
            .select("src", "dst", "weight"))


FOLLOW_SUBGRAPH_SQL = f"""WITH {_VERTEX_SQL}
SELECT src, dst, weight FROM follows
WHERE src IN (SELECT id FROM v WHERE ratings >= 20) AND dst IN (SELECT id FROM v WHERE ratings >= 20)"""


def most_followed(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n accounts with the most distinct followers (self-follows excluded)."""
    counts = (follows(spark, data_dir).where(F.col("src") != F.col("dst"))
              .select("src", "dst").distinct()
              .groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers")))
    top = counts.orderBy(F.desc("followers"), "id").limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("followers"), "id")).cast("int")
                      .alias("rank"), "id", "followers")


MOST_FOLLOWED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY followers DESC, id) AS INTEGER) AS rank, id, followers FROM (
  SELECT dst AS id, count(DISTINCT src) AS followers FROM follows WHERE src <> dst GROUP BY dst
  ORDER BY followers DESC, id LIMIT 20)"""


def follow_edge_text(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the follow edges as ``src dst`` text lines and read the folder back."""
    path = path or scratch_path(spark, "follow-edges")
    text_sink(follows(spark, data_dir), path, ["src", "dst"], " ")
    return spark.read.text(path).withColumnRenamed("value", "line")


FOLLOW_EDGE_TEXT_SQL = "SELECT CAST(src AS VARCHAR) || ' ' || CAST(dst AS VARCHAR) AS line FROM follows"


def follow_pagerank(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Fixed-round PageRank over follow rows (parallel edges count), rescaled to the vertex count."""
    return G.pagerank(follows(spark, data_dir), rounds=rounds)


def follow_pagerank_converged(spark: SparkSession, data_dir: str, tol: float = 1e-4) -> DataFrame:
    """PageRank iterated until no rank moves by more than ``tol``, rescaled."""
    return G.pagerank(follows(spark, data_dir), rounds=None, tol=tol)


def follow_pagerank_unscaled(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Ten-round PageRank over distinct follow edges, without rescaling."""
    return G.pagerank(follows(spark, data_dir), rounds=rounds, rescale=False, distinct_edges=True)


def _pagerank_sql(rounds: int, distinct: bool, rescale: bool) -> str:
    edges = "SELECT DISTINCT src, dst FROM follows" if distinct else "SELECT src, dst FROM follows"
    steps = [f"""r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM vtx)"""]
    for k in range(1, rounds + 1):
        steps.append(f"""r{k} AS (SELECT vtx.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM vtx LEFT JOIN
            (SELECT l.dst, sum(r.rank * l.w) AS x FROM lk l JOIN r{k - 1} r ON l.src = r.id GROUP BY l.dst) s
            ON vtx.id = s.dst)""")
    final = f"r{rounds}"
    tail = (f"SELECT id, rank * (SELECT count(*) FROM {final}) / (SELECT sum(rank) FROM {final}) AS rank FROM {final}"
            if rescale else f"SELECT id, rank FROM {final}")
    return f"""WITH e AS ({edges}),
vtx AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
od AS (SELECT src, count(*) AS n FROM e GROUP BY src),
lk AS (SELECT e.src, e.dst, count(*) / max(od.n) AS w FROM e JOIN od ON e.src = od.src GROUP BY e.src, e.dst),
{", ".join(steps)}
{tail}"""


FOLLOW_PAGERANK_SQL = _pagerank_sql(10, distinct=False, rescale=True)
FOLLOW_PAGERANK_UNSCALED_SQL = _pagerank_sql(10, distinct=True, rescale=False)


def pagerank_rank_error(spark: SparkSession, data_dir: str, rounds: int = 10,
                        tol: float = 1e-4) -> DataFrame:
    """Squared difference between fixed-round and converged PageRank.

    Both come from one run: the converged iteration passes through the fixed
    round count, whose ranks are kept (and rescaled the same way).  If the
    run converges earlier, the fixed-round ranks are computed separately.
    """
    snaps = {rounds: None}
    b = G.pagerank(follows(spark, data_dir), rounds=None, tol=tol, snapshots=snaps)
    a = snaps[rounds] if snaps[rounds] is not None else follow_pagerank(spark, data_dir, rounds)
    b = b.withColumnRenamed("rank", "_b")
    return (a.join(b, "id", "left")
            .agg(F.count(F.lit(1)).alias("vertices"),
                 F.sum(F.pow(F.col("rank") - F.coalesce("_b", F.lit(0.0)), 2)).alias("error")))


def follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components, named by their lowest vertex id."""
    return G.connected_components(follows(spark, data_dir))


FOLLOW_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows),
vtx AS (SELECT a AS id FROM e UNION SELECT b FROM e),
reach(id, r) AS (SELECT id, id FROM vtx UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a)
SELECT id, min(r) AS component FROM reach GROUP BY id"""


def follow_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected components of the directed follow graph, named by lowest id."""
    return G.strong_components(follows(spark, data_dir))


FOLLOW_STRONG_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src AS a, dst AS b FROM follows),
vtx AS (SELECT a AS id FROM e UNION SELECT b FROM e),
reach(id, r) AS (SELECT id, id FROM vtx UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a)
SELECT x.id, min(x.r) AS component FROM reach x JOIN reach y ON x.r = y.id AND y.r = x.id GROUP BY x.id"""


def follow_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each account of the simple undirected follow graph."""
    return G.triangle_counts(follows(spark, data_dir))


FOLLOW_TRIANGLES_SQL = """
WITH u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst),
n AS (SELECT a AS v, b AS w FROM u UNION ALL SELECT b, a FROM u),
vtx AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows),
t AS (SELECT n1.v AS id, count(*) AS c FROM n n1 JOIN n n2 ON n1.v = n2.v AND n1.w < n2.w
      JOIN u ON u.a = n1.w AND u.b = n2.w GROUP BY n1.v)
SELECT vtx.id, coalesce(t.c, 0) AS triangles FROM vtx LEFT JOIN t ON vtx.id = t.id"""


def follow_communities(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Communities by 20 steps of synchronous label propagation."""
    return G.label_propagation(follows(spark, data_dir), steps)


def follow_landmark_hops(spark: SparkSession, data_dir: str, landmarks=None) -> DataFrame:
    """Hop counts from every account to each landmark along follow direction."""
    landmarks = landmarks or [10000000007, 10000000001]
    return G.landmark_hops(follows(spark, data_dir), landmarks)


FOLLOW_LANDMARK_HOPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM follows),
vtx AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
lm AS (SELECT id AS landmark FROM vtx WHERE id IN (10000000007, 10000000001)),
bfs(id, landmark, hops) AS (
  SELECT landmark, landmark, 0 FROM lm
  UNION SELECT e.src, bfs.landmark, bfs.hops + 1 FROM bfs JOIN e ON e.dst = bfs.id WHERE bfs.hops < 60)
SELECT id, landmark, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY id, landmark"""


# ------------------------------------------------------------------ rating graph

def follow_weighted_distances(spark: SparkSession, data_dir: str, landmarks=None, path: str | None = None) -> DataFrame:
    """Least total link weight from every account to each landmark, over edges exchanged as ``src::dst::weight`` text."""
    path = path or scratch_path(spark, "weighted-follows")
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("src", "dst", "weight")]
    follows(spark, data_dir).select(F.concat_ws("::", *fields)).write.text(path)
    return G.landmark_distances(weighted_edge_scan(spark, path), landmarks or [10000000007, 10000000001])


def rating_edges(ratings_df: DataFrame) -> DataFrame:
    """User -> movie ('rated') and movie -> user ('rated_by') per distinct rated pair."""
    pairs = ratings_df.where(F.col("rating").isNotNull()).select("user_id", "movie_id").distinct()
    return (pairs.select(F.col("user_id").alias("src"), F.col("movie_id").alias("dst"),
                         F.lit("rated").alias("kind"))
            .union(pairs.select(F.col("movie_id").alias("src"), F.col("user_id").alias("dst"),
                                F.lit("rated_by").alias("kind"))))


def rating_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and movies as one graph, each rated pair linked in both directions."""
    return rating_edges(load(spark, data_dir, "ratings"))


RATING_GRAPH_SQL = """
WITH p AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IS NOT NULL)
SELECT user_id AS src, movie_id AS dst, 'rated' AS kind FROM p
UNION ALL SELECT movie_id, user_id, 'rated_by' FROM p"""


def personalized_pagerank_recommendations(spark: SparkSession, data_dir: str,
                                          source: int = 10000000004, rounds: int = 20,
                                          k: int = 10) -> DataFrame:
    """Personalised PageRank from one user: top unseen movies and most similar users."""
    r = load(spark, data_dir, "ratings")
    edges = rating_edges(r)
    ranks = G.pagerank(edges, rounds=rounds, rescale=False, source=source)
    users = r.select(F.col("user_id").alias("id")).distinct()
    seen = (r.where((F.col("user_id") == source) & F.col("rating").isNotNull())
            .select(F.col("movie_id").alias("id")).distinct())
    movies = (ranks.join(users, "id", "left_anti").join(seen, "id", "left_anti")
              .withColumn("kind", F.lit("movie")))
    people = ranks.join(users, "id", "left_semi").where(F.col("id") != source).withColumn("kind", F.lit("user"))
    top = R.top_k_per_group(movies.unionByName(people), "kind", [F.desc("rank"), F.asc("id")], k,
                            rank_col="pos")
    return top.select("kind", F.col("pos").alias("rank"), "id", F.col("rank").alias("score"))



def _ppr_sql(source: int = 10000000004, rounds: int = 20, k: int = 10) -> str:
    steps = [f"r0 AS (SELECT id, CASE WHEN id = {source} THEN 1.0 ELSE 0.0 END AS rank FROM vtx)"]
    for i in range(1, rounds + 1):
        steps.append(f"""r{i} AS (SELECT vtx.id, CASE WHEN vtx.id = {source} THEN 0.15 ELSE 0 END
                 + 0.85 * coalesce(s.x, 0) AS rank FROM vtx LEFT JOIN
            (SELECT e.dst, sum(r.rank / od.n) AS x FROM e JOIN r{i - 1} r ON e.src = r.id
             JOIN od ON e.src = od.src GROUP BY e.dst) s ON vtx.id = s.dst)""")
    return f"""WITH p AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IS NOT NULL),
e AS (SELECT user_id AS src, movie_id AS dst FROM p UNION ALL SELECT movie_id, user_id FROM p),
vtx AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
od AS (SELECT src, count(*) AS n FROM e GROUP BY src),
{", ".join(steps)},
users AS (SELECT DISTINCT user_id AS id FROM ratings),
seen AS (SELECT DISTINCT movie_id AS id FROM ratings WHERE user_id = {source} AND rating IS NOT NULL),
cand AS (SELECT 'movie' AS kind, id, rank FROM r{rounds} WHERE id NOT IN (SELECT id FROM users)
           AND id NOT IN (SELECT id FROM seen)
         UNION ALL
         SELECT 'user', id, rank FROM r{rounds} WHERE id IN (SELECT id FROM users) AND id <> {source}),
o AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY rank DESC, id) AS pos FROM cand)
SELECT kind, CAST(pos AS INTEGER) AS rank, id, rank AS score FROM o WHERE pos <= {k}"""


PERSONALIZED_PAGERANK_RECOMMENDATIONS_SQL = _ppr_sql()


def _communities_sql(steps: int = 20) -> str:
    parts = ["l0 AS MATERIALIZED (SELECT id, id AS label FROM vtx)"]
    for i in range(1, steps + 1):
        parts.append(f"""l{i} AS MATERIALIZED (
  WITH m AS (SELECT f.src AS id, l.label FROM follows f JOIN l{i - 1} l ON f.dst = l.id
             UNION ALL SELECT f.dst, l.label FROM follows f JOIN l{i - 1} l ON f.src = l.id),
  c AS (SELECT id, label, count(*) AS n FROM m GROUP BY id, label),
  b AS (SELECT id, arg_max(label, (n, -label)) AS label FROM c GROUP BY id)
  SELECT v.id, coalesce(b.label, v.label) AS label FROM l{i - 1} v LEFT JOIN b ON v.id = b.id)""")
    return f"""WITH vtx AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows),
{", ".join(parts)}
SELECT id, label FROM l{steps}"""


FOLLOW_COMMUNITIES_SQL = _communities_sql()


def follow_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct follow links (self-follows excluded) and the share that are followed back."""
    e = follows(spark, data_dir).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("_back"))
    joined = e.join(back, ["src", "dst"], "left")
    return joined.agg(F.count(F.lit(1)).alias("links"),
                      F.count_if(F.col("_back").isNotNull()).alias("reciprocated"),
                      F.try_divide(F.count_if(F.col("_back").isNotNull()).cast("double"),
                                   F.count(F.lit(1))).alias("share"))


FOLLOW_RECIPROCITY_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst)
SELECT count(*) AS links, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e b WHERE b.src = e.dst AND b.dst = e.src))
       AS reciprocated,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e b WHERE b.src = e.dst AND b.dst = e.src)) / count(*) AS share
FROM e"""


# ------------------------------------------------------------------ jobs over plain edge files

def follow_suggestions(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Whom to follow next: for each account in an edge file, the ``k`` most followed by those it follows."""
    return G.suggested_links(edge_list_scan(spark, path), k)


def follow_core_numbers(spark: SparkSession, path: str) -> DataFrame:
    """How deep each account of an edge file sits in the network's dense core."""
    return G.core_numbers(edge_list_scan(spark, path, canonical=True))
