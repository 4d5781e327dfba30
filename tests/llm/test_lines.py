import random

from sparkyard.llm.lines import drop_repeated_lines


def brute(docs, min_words):
    """Compare every run of lines with every earlier one."""
    docs = sorted(set(docs), key=lambda d: (d[0] is None, d[0]))
    seqs, gone = [], {}
    for d, (_, text) in enumerate(docs):
        for no, line in enumerate((text or "").split("\n")):
            if line.split():
                seqs.append((d, no, line.strip()))
    for i in range(len(seqs)):
        for j in range(i):
            n = words = 0
            while (i + n < len(seqs) and seqs[i + n][0] == seqs[i][0] and seqs[j + n][0] == seqs[j][0]
                   and seqs[i + n][2] == seqs[j + n][2] and not (seqs[i][0] == seqs[j][0] and j + n >= i)):
                words += len(seqs[i + n][2].split())
                n += 1
            if words >= min_words:
                gone.setdefault(seqs[i][0], set()).update(range(seqs[i][1], seqs[i + n - 1][1] + 1))
    return {docs[d]: "\n".join(x for no, x in enumerate(docs[d][1].split("\n")) if no not in lines)
            for d, lines in gone.items()}


def check(spark, docs, min_words):
    df = spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, lines_removed string")
    got = drop_repeated_lines(df, min_words)
    assert got.columns == df.columns
    rows, want = got.collect(), brute(docs, min_words)
    assert len(rows) == len(docs)
    # A text that goes as a whole leaves no empty lines at its ends.
    left = sorted(((r["doc_id"] is None, r["doc_id"] or 0, (r["text"] or "").strip()) for r in rows))
    assert left == sorted((d[0] is None, d[0] or 0, (want.get(d, d[1]) or "").strip()) for d in docs)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    line = lambda: rng.choice(["a", "a b", " c d e ", "f g", "", "  ", "h i j k"])
    for _ in range(3):
        docs = [(i, "\n".join(line() for _ in range(rng.randrange(1, 14)))) for i in range(25)]
        docs += [(100, docs[3][1]), (101, docs[3][1]), (None, docs[4][1]), (102, None), docs[5], (103, "")]
        check(spark, docs, 7)


def test_a_passage_that_overlaps_itself_keeps_its_first_copy(spark):
    check(spark, [(1, "\n".join(["x y"] * 9))], 4)


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
