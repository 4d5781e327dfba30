import math
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkyard.llm import search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    documents, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(terms(text))
    rows = []
    for item, words in wanted.items():
        scored = []
        for doc_id, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in words if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id, score))
        scored.sort(key=lambda r: (r[0], r[1], r[2] or 0))
        rows += [(item, rank, r[2], r[3]) for rank, r in enumerate(scored[:k], 1)]
    return sorted(rows, key=str)


def found(spark, docs, items, k):
    docs = spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, score long, item string")
    items = spark.createDataFrame([(*r, 2) for r in items], "item_id long, text string, rank int")
    return sorted((tuple(r) for r in S.best_documents(docs, items, k).collect()), key=str)


def test_stored_tables_match_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        docs, items = (spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").toPandas().itertuples(index=False, name=None)
                       for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
        docs = [(None if d is None or d != d else int(d), t) for d, t in docs]
        items = [(None if i is None or i != i else int(i), t) for i, t in items]
        got = sorted((tuple(r) for r in S.benchmark_documents(spark, folder).collect()), key=str)
        assert got == brute_force(docs, items, 10)


def test_ties_nulls_repeated_rows_and_long_texts(spark, monkeypatch):
    copies = [(n, "One apple, two PEARS") for n in range(40, 0, -1)]
    docs = [*copies, (5, "one Éclair"), (5, "one Éclair"), (None, "apple"), (None, "apple"), (70, None), (71, ""), (72, "?!"),
            (73, "plum " * 300_000 + "apple"), (74, "éclair")]
    items = [(1, "apple pears"), (1, "two"), (2, None), (None, "éclair one"), (3, "nothing-here"), (4, "PLUM!"), (4, "PLUM!")]
    expected = brute_force(docs, items, 7)
    assert found(spark, docs, items, 7) == expected
    # Small blocks and several passes over the documents change nothing.
    monkeypatch.setattr(S, "TERMS_A_PASS", 3)
    assert found(spark, docs, items, 7) == expected


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")], 3) == []
    assert found(spark, [(1, "a")], [], 3) == []
    assert found(spark, [(1, None)], [(1, None)], 3) == []


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 70), st.integers(1, 40), st.integers(1, 12), st.randoms(use_true_random=False))
def test_descent_finds_the_greatest_sums(n_documents, n_terms, k, random):
    cells = [(r, c) for r in range(n_terms) for c in range(n_documents) if random.random() < 0.3] or [(0, 0)]
    values = [random.randint(0, 5) for _ in cells]
    grid = S.Grid(*(np.array(x) for x in (*zip(*cells), values)), n_terms, np.arange(n_documents) * 3)
    rows = np.array(sorted(random.sample(range(n_terms), random.randint(1, n_terms))))
    sums = Counter()
    for (r, c), v in zip(cells, values):
        sums[c * 3] += v * (r in rows)
    expected = sorted(((-s, c) for c, s in sums.items() if s), )[:k]
    best = grid.search(rows, k)
    assert [(-s, c) for s, c in zip(best.scores.tolist(), best.ids.tolist())] == expected
