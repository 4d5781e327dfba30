import numpy as np

from sparkyard.llm.vectors import CODES, FILTERS, code_books, list_filters, near_vectors


def brute(rows, cosine):
    def sound(v, label):
        return label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)
    ids, near = [r[0] for r in rows], np.zeros((len(rows), len(rows)), dtype=bool)
    for group in {(len(v), a) for _, v, a in rows if sound(v, a)}:
        at = np.array([i for i, (_, v, a) in enumerate(rows) if sound(v, a) and (len(v), a) == group])
        x = np.array([rows[i][1] for i in at], dtype=np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near[np.ix_(at, at)] = x @ x.T >= cosine
    near &= ~np.eye(len(rows), dtype=bool)
    low = np.array(ids)
    while True:
        new = np.minimum(low, np.where(near, low, 10 ** 9).min(axis=1))
        if (new == low).all():
            return sorted((i, int(n), int(c), i == c) for i, n, c in zip(ids, near.sum(axis=1), low))
        low = new


def test_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(900):
        v = rng.normal(size=32)
        if i % 3 == 0 and i:
            v = np.array(rows[rng.integers(len(rows))][1]) + rng.normal(size=32) * 0.12
        rows.append((i, v.astype(np.float32).tolist(), int(rng.integers(3))))
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(700)]
    rows += [(2000 + i, (np.array(rows[6][1]) + rng.normal(size=32) * 0.02).tolist(), rows[6][2]) for i in range(700)]
    rows += [(5000, None, 1), (5001, [0.0] * 32, 1), (5002, [float("nan")] * 32, 1), (5003, [None, 1.0], 1),
             (5004, rows[5][1], None), (5005, [1.0, 2.0], 1), (5006, [2.0, 4.0], 1), (5007, [], 1), (5008, [float("inf")] * 2, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, near_vectors(df).collect())) == brute(rows, 0.98)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_pairs_at_the_threshold_share_a_filter():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) * x
    y = 0.98 * x + np.sqrt(1 - 0.98 ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    for words in (60, 600):
        met = set()
        for code in range(CODES):
            books = code_books(64, words, code)
            pairs = [set(zip(*(a.tolist() for a in list_filters(v, books, FILTERS)))) for v in (x, y)]
            met |= {row for row, _ in pairs[0] & pairs[1]}
        assert len(met) >= 0.9995 * len(x)


def test_vectors_taken_a_few_at_a_time_give_the_same_links(spark, sf0001, monkeypatch):
    from sparkyard.llm import vectors
    whole = sorted(map(tuple, vectors.near_duplicate_vectors(spark, sf0001).collect()))
    monkeypatch.setattr(vectors, "_PRODUCTS", 1000)
    assert sorted(map(tuple, vectors.near_duplicate_vectors(spark, sf0001).collect())) == whole
