import pytest
from pyspark.sql import functions as F

from sparkyard.plans import follows as P
from tests.oracle import assert_same, duck

CASES = [
    (P.follow_graph, P.FOLLOW_GRAPH_SQL),
    (P.follow_graph_counts, P.FOLLOW_GRAPH_COUNTS_SQL),
    (P.follow_triplets, P.FOLLOW_TRIPLETS_SQL),
    (P.follow_subgraph, P.FOLLOW_SUBGRAPH_SQL),
    (P.most_followed, P.MOST_FOLLOWED_SQL),
    (P.follow_edge_text, P.FOLLOW_EDGE_TEXT_SQL),
    (P.follow_pagerank, P.FOLLOW_PAGERANK_SQL),
    (P.follow_pagerank_unscaled, P.FOLLOW_PAGERANK_UNSCALED_SQL),
    (P.follow_components, P.FOLLOW_COMPONENTS_SQL),
    (P.follow_strong_components, P.FOLLOW_STRONG_COMPONENTS_SQL),
    (P.follow_triangles, P.FOLLOW_TRIANGLES_SQL),
    (P.follow_landmark_hops, P.FOLLOW_LANDMARK_HOPS_SQL),
    (P.rating_graph, P.RATING_GRAPH_SQL),
    (P.personalized_pagerank_recommendations, P.PERSONALIZED_PAGERANK_RECOMMENDATIONS_SQL),
    (P.follow_communities, P.FOLLOW_COMMUNITIES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_converged_pagerank_close_to_fixed(spark, sf001):
    err = P.pagerank_rank_error(spark, sf001).first()
    assert err.vertices > 0 and err.error < 1.0


def test_label_propagation_two_cliques(spark):
    # Two made-up 4-cliques joined by one edge keep two labels.
    a = [(i, j) for i in range(1, 5) for j in range(1, 5) if i < j]
    b = [(i, j) for i in range(5, 9) for j in range(5, 9) if i < j]
    edges = spark.createDataFrame(a + b + [(4, 5)], "src long, dst long")
    from sparkyard.operators.graph import label_propagation
    labels = {r.id: r.label for r in label_propagation(edges, 5).collect()}
    assert len({labels[i] for i in range(1, 4)}) == 1
    assert len({labels[i] for i in range(6, 9)}) == 1


def test_personalized_pagerank_shape(spark, sf001):
    out = P.personalized_pagerank_recommendations(spark, sf001).collect()
    kinds = {r.kind for r in out}
    assert kinds == {"movie", "user"}
    assert all(r.rank <= 10 for r in out)
    assert all(r.id != 10000000004 for r in out if r.kind == "user")


def test_strong_components_on_a_chain_with_cycles(spark):
    # A made-up graph: a chain 1->2->3, a cycle 3->4->5->3, a tail 5->6, and 7<->8.
    from sparkyard.operators.graph import strong_components
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (5, 3), (5, 6), (7, 8), (8, 7), (6, 6)],
                                  "src long, dst long")
    got = {r.id: r.component for r in strong_components(edges).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 7}


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long").repartition(8)


def test_components_of_long_paths_and_a_hub(spark):
    # A made-up path of 3,000 vertices in random order, a hub with 2,000 followers, and a pair.
    import random
    path = random.Random(5).sample(range(10_000, 13_000), 3000)
    pairs = list(zip(path, path[1:])) + [(20_000 + i, 5) for i in range(2000)] + [(2, 3), (4, 4)]
    from sparkyard.operators.graph import connected_components
    got = {r.id: r.component for r in connected_components(_edges(spark, pairs)).collect()}
    expected = {v: 10_000 for v in path} | {20_000 + i: 5 for i in range(2000)} | {5: 5, 2: 2, 3: 2, 4: 4}
    assert got == expected


def test_pagerank_spreads_the_links_of_a_busy_source(spark):
    # A made-up graph in which one account holds most of the links.
    from sparkyard.operators.graph import pagerank
    pairs = [(1, i) for i in range(2, 3000)] + [(i, i - 1) for i in range(2, 3000)]
    ranks = {i: 1.0 for i in range(1, 3000)}
    for _ in range(4):
        new = dict.fromkeys(ranks, 0.15)
        out = {1: 2998}
        for a, b in pairs:
            new[b] += 0.85 * ranks[a] / out.get(a, 1)
        ranks = new
    got = {r.id: r["rank"] for r in pagerank(_edges(spark, pairs), rounds=4, rescale=False).collect()}
    assert got.keys() == ranks.keys() and all(abs(got[i] - ranks[i]) < 1e-9 for i in ranks)


def test_strong_components_of_long_chains_and_rings(spark):
    # Made-up links: a chain of 4,000 accounts into a ring of 1,000, which leads to another chain.
    from sparkyard.operators.graph import strong_components
    ring = [(10_000 + i, 10_000 + (i + 1) % 1000) for i in range(1000)]
    pairs = [(i, i + 1) for i in range(1, 4000)] + [(4000, 10_007)] + ring + [(10_500, 20_000)]
    pairs += [(20_000 + i, 20_001 + i) for i in range(500)]
    got = {r.id: r.component for r in strong_components(_edges(spark, pairs)).collect()}
    assert got == {v: 10_000 if 10_000 <= v < 11_000 else v for pair in pairs for v in pair}


@pytest.mark.parametrize("seed,links", [(1, 60), (2, 90), (3, 150)])
def test_strong_components_match_reachability(spark, seed, links):
    # Made-up random links between 50 accounts.
    import random
    from sparkyard.operators.graph import strong_components
    rng = random.Random(seed)
    pairs = [(rng.randrange(50), rng.randrange(50)) for _ in range(links)]
    reach = {v: {v} for pair in pairs for v in pair}
    for _ in reach:
        for a, b in pairs:
            reach[a] |= reach[b]
    got = {r.id: r.component for r in strong_components(_edges(spark, pairs)).collect()}
    assert got == {v: min(w for w in reach[v] if v in reach[w]) for v in reach}


def test_jobs_over_an_edge_file(spark, tmp_path):
    # Made-up links in a file with a comment, repeats, a self-loop and weights.
    import random
    rng = random.Random(7)
    pairs = [(rng.randrange(40), rng.randrange(40) // 2) for _ in range(260)] + [(99, 99)]
    (tmp_path / "edges.txt").write_text("# src dst\n" + "".join(f"{a} {b} {a % 3}\n" for a, b in pairs + pairs[:50]))
    near, out = {v: set() for pair in pairs for v in pair}, {v: set() for pair in pairs for v in pair}
    for a, b in pairs:
        if a != b:
            near[a].add(b), near[b].add(a), out[a].add(b)
    core, left = {}, {v: set(n) for v, n in near.items()}
    while left:
        v = min(left, key=lambda x: len(left[x]))
        core[v] = max([len(left[v]), *core.values()])
        for w in left.pop(v):
            left[w].discard(v)
    assert {r.id: r.core for r in P.follow_core_numbers(spark, str(tmp_path)).collect()} == core
    expected = set()
    for v, followed in out.items():
        common = {c: sum(c in out[m] for m in followed) for c in near if c != v and c not in followed}
        best = sorted((-n, c) for c, n in common.items() if n)[:4]
        expected |= {(v, c, rank, -n) for rank, (n, c) in enumerate(best, 1)}
    assert {tuple(r) for r in P.follow_suggestions(spark, str(tmp_path), k=4).collect()} == expected


def test_suggestions_through_hubs_are_whole_and_counted_once_for_all_followers(spark):
    import random
    from collections import Counter, defaultdict
    from sparkyard.operators.graph import _hubs, suggested_links
    rng = random.Random(5)
    edges = {(a, rng.randrange(120)) for a in range(120) for _ in range(3)}
    edges |= {(a, h) for h in (7, 50, 90) for a in range(120) if rng.random() < 0.6}
    edges |= {(h, b) for h in (7, 50, 90) for b in range(120) if rng.random() < 0.4}
    df = spark.createDataFrame(sorted(edges), "src long, dst long")
    assert {7, 50, 90} <= set(_hubs(df))
    follows = defaultdict(set)
    for a, b in edges:
        if a != b:
            follows[a].add(b)
    expected = set()
    for a in list(follows):
        common = Counter(c for b in follows[a] for c in follows.get(b, ()) if c != a and c not in follows[a])
        best = sorted(common.items(), key=lambda x: (-x[1], x[0]))[:6]
        expected |= {(a, c, i, n) for i, (c, n) in enumerate(best, 1)}
    assert {tuple(r) for r in suggested_links(df, 6).collect()} == expected
