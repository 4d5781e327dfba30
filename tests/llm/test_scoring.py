import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkyard.llm import scoring
from sparkyard.llm.scoring import CountFilter, document_scores


def test_filter_returns_counts_rounded_down_to_a_level():
    rng = np.random.default_rng(0)
    keys, counts = rng.integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2), rng.integers(2, 10 ** 6, 5000)
    counts[:1000] = rng.integers(2, 11, 1000)
    segments = [scoring.fill_segment(keys[at], counts[at]) for i in range(3) for at in [scoring.segment_of(keys, 3) == i]]
    whole = CountFilter(3, 0, np.stack(segments))
    found = whole.counts(keys)
    assert (found[:1000] == counts[:1000]).mean() > 0.995
    assert ((found <= counts) & (found * 1.2 + 1 > counts)).mean() > 0.995
    assert (whole.counts(rng.integers(0, 1 << 63, 5000, dtype=np.uint64)) > 0).mean() < 0.01
    last = CountFilter(3, 2, segments[2][None])
    mine = last.owns(keys)
    assert 0 < mine.sum() < 5000 and (last.counts(keys[mine]) == found[mine]).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_are_exact_and_the_model_beats_them_on_held_out_texts(spark, sf001, odd, folder):
    path = {"sf0.01": sf001, "odd": odd}[folder]
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) + ["\n"]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in docs if not held(i) for w in words(t))
    total = sum(counts.values())
    want = sorted(((i or -1, held(i), len(w), sum(x in counts for x in w), total,
                    sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w))
                   for i, t in docs for w in [words(t)]))
    rows = document_scores(spark, path).collect()
    got = sorted((r["doc_id"] or -1, *tuple(r)[1:6]) for r in rows)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert np.allclose([g[5] for g in got], [w[5] for w in want])
    out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in out) > sum(r["base_score"] for r in out)


@pytest.mark.parametrize("share, segment_bits", [(None, None), (1.0, None), (None, 1 << 12), (1.0, 1 << 12)])
def test_scores_follow_the_counts_of_all_words_and_pairs(spark, monkeypatch, share, segment_bits):
    """A share of 1 leaves all words to the join; small segments make a filter of several slices."""
    if share:
        monkeypatch.setattr(scoring, "WORD_SHARE", share)
    small = {"segment_bits": segment_bits, "slice_segments": 2} if segment_bits else {}
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.5, 40) % 300) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(scoring.score_documents(docs, F.col("doc_id") >= 150, **small).select("doc_id", "score").collect())
    split = [[*t.split(), "\n"] for t in texts]
    words = Counter(w for t in split[:150] for w in t)
    pairs = Counter(p for t in split[:150] for p in zip(["\n", *t], t))
    pairs, total = {p: n for p, n in pairs.items() if n >= 2}, sum(words.values())
    taken, owned = Counter(), Counter()
    for (a, b), n in pairs.items():
        taken[a] += (n - scoring.DISCOUNT) / words[a]
        owned[a] += words[b] / (total + 1)

    def chance(a, b):
        if (a, b) in pairs:
            # The filter rounds counts down to levels.
            return (max(x for x in scoring.LEVELS if x <= pairs[a, b]) - scoring.DISCOUNT) / words[a]
        return (1 - taken[a]) / (1 - owned[a]) * max(words[b], 1) / (total + 1)

    want = [sum(math.log10(chance(a, b)) for a, b in zip(["\n", *t], t)) for t in split]
    # The filter takes a pair in a thousand for one that it holds.
    close = np.isclose([got[i] for i in range(200)], want, rtol=1e-9)
    assert close.mean() > 0.95 and np.allclose([got[i] for i in range(200)], want, rtol=0.05)


def test_pairs_and_words_seen_a_few_times_count_in_a_large_corpus(spark):
    docs = [(0, "the " * 4_000_000), (1, "red fox " * 3), (2, "owl owl")]
    docs += [(i, "the") for i in range(20, 40)]
    docs += [(10, "red fox"), (11, "fox red red"), (12, "owl"), (13, "elk")]
    got = dict(scoring.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id").between(10, 13))
               .select("doc_id", "score").collect())
    assert got[10] > got[11] + 3
    assert got[12] > got[13]
