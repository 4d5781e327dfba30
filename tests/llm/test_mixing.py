from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from sparkyard.llm.mixing import draw_counts, mix_documents, mix_sources, permute, share_out


def test_targets_stop_at_three_times_the_size():
    assert share_out([100, 100, 100]) == [50.0, 100.0, 150.0]
    got = share_out([1000, 10, 50, 940])
    assert got[1:3] == [30.0, 150.0] and abs(sum(got) - 2000) < 1e-6 and got[0] == got[3]
    assert share_out([0, 0]) == [0.0, 0.0] and share_out([]) == []


def test_permutation_and_draws():
    for n in (1, 2, 5, 64, 1000):
        x = permute(np.arange(n), np.full(n, n), np.full(n, 77))
        assert sorted(x) == list(range(n))
    counts = draw_counts([50, 0, 1000, 3], 7, 1)
    assert counts.sum(axis=0).tolist() == [50, 0, 1000, 3] and (counts >= 0).all()
    assert np.ptp(counts.sum(axis=1)) < 60


def documents(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(i * 7 % 90)), "big" if i % 3 else f"s{i % 4}", "en", 0) for i in range(300)]
    rows += [(7, rows[7][1], "big", "en", 0)] * 3 + [(None, "a b c", None, None, None), (None, None, None, "x", 1), (900, " ", "s1", "", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long"), rows


def test_sources_reach_their_targets_and_no_text_is_used_too_often(spark):
    df, given = documents(spark)
    rows, spans = mix_sources(df, block_words=16, shards=5)
    taken = {r["row"]: r["t"] for r in spans.groupBy("row").agg(F.sum("words").alias("t")).collect()}
    by_source, target = defaultdict(int), {}
    all_rows = rows.collect()
    assert len(all_rows) == len(given)
    for r in all_rows:
        used = taken.get(r["row"], 0) if r["size"] else 0
        assert used <= 3 * r["size"]
        by_source[r["source"]] += used
        target[r["source"]] = r["target"]
    assert all(abs(by_source[s] - t) <= max(8, 0.02 * t) for s, t in target.items())
    again = mix_sources(df.repartition(3), block_words=16, shards=5)[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, spans.collect()))


def test_documents_of_the_mix_hold_the_words_taken(spark):
    df, given = documents(spark)
    out = mix_documents(df, block_words=16, shards=5)
    assert out.columns == df.columns
    rows, spans = mix_sources(df, block_words=16, shards=5)
    got = out.collect()
    assert sum(len(r["text"].split()) for r in got) == spans.agg(F.sum("words")).first()[0]
    text = {r[0]: r[1] or "" for r in given}
    assert all(set(r["text"].split()) <= set(text[r["doc_id"]].split()) for r in got if r["doc_id"] is not None)
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert mix_documents(df.limit(0)).count() == 0
