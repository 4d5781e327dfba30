import random

from sparkyard.llm.similarity import drop_near_duplicates, fewest_matches, near_texts


def shingles(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(docs):
    sets = [shingles(t) for _, t in docs]
    links = {i: {j for j in range(len(docs)) if i != j and sets[i] and sets[j]
                 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(docs))}
    out = []
    for i, (doc_id, _) in enumerate(docs):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        low = min((docs[j][0] for j in seen if docs[j][0] is not None), default=None)
        out.append((doc_id, len(links[i]), low, doc_id == low))
    return sorted(out, key=str)


def documents():
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    docs = []
    for i in range(60):
        words = text(rng.randrange(1, 160))
        docs.append((len(docs), " ".join(words)))
        for _ in range(rng.randrange(4)):
            changed = list(words)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(changed))] = "new"
            docs.append((len(docs), "\n".join(changed)))
    base = text(400)
    for i in range(300):
        changed = list(base)
        changed[rng.randrange(400)] = f"own{i}"
        docs.append((len(docs), " ".join(changed)))
    return docs + [(900 + i, docs[0][1]) for i in range(20)] + [(950, None), (951, ""), (952, "\t "), (953, "one"), (954, "one"), (955, "one two")]


def test_matches_brute_force_and_keeps_one_of_each_group(spark):
    docs = documents()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, kept string")
    got = near_texts(df).select("doc_id", "n_links", "component_id", "kept").collect()
    want = brute(docs)
    assert sorted(map(tuple, got), key=str) == want
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(w[0] for w in want if w[3])


def test_repeated_rows_missing_ids_and_no_documents(spark):
    text = "a b c d e f g"
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (None, None), (2, "z")], "doc_id long, text string")
    got = sorted(map(tuple, near_texts(df).select("doc_id", "n_links", "component_id", "kept").collect()), key=str)
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True), (None, 0, None, True),
                          (2, 0, 2, True)], key=str)
    assert sorted(map(tuple, drop_near_duplicates(df).collect()), key=str) == [(1, text), (2, "z"), (None, None), (None, None)]
    assert near_texts(df.limit(0)).count() == 0


def test_pruning_keeps_likely_pairs():
    assert fewest_matches(20) < 12 < fewest_matches(100) < 70
