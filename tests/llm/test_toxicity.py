import random

from pyspark.sql import functions as F

from sparkyard.llm import toxicity as T


def test_kernel_tolerates_gaps_and_inserted_characters():
    marks = T.Landmarks(["nasty"])
    near = marks.kernel([b"nasty", b"nas.ty", b"nassty", b"nasty###", b"table", b"", b"n"], 0)[:, 0]
    assert near[0] > 0.99 and near[1:4].min() > 0.6 and near[4:].max() < 0.2


def test_learns_insults_from_labels_and_scores_unseen_texts(spark):
    # Texts of made-up words; "grumbo" and "flarnik" stand in for insults.
    rng = random.Random(2)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]

    def text(toxic, insults):
        words = [rng.choice(plain) for _ in range(rng.randrange(20, 120))]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(insults)
        return " ".join(words)

    train = [(text(i % 4 == 0, ["grumbo", "flarnik"]), int(i % 4 == 0)) for i in range(600)]
    model = T.learn(spark.createDataFrame(train, "text string, toxic int"))
    tests = [(i, text(i % 2, ["gru-mbo", "flaarnik", "flarnik!!"])) for i in range(200)]
    scored = T.score_texts(spark.createDataFrame([*tests, (500, None), (501, ""), (None, "x" * 100_000)], "doc_id long, text string"), model)
    rows = scored.collect()
    assert len(rows) == 203 and all(0 <= r["toxicity"] <= 1 for r in rows)
    right = [(r["toxicity"] >= 0.5) == bool(r["doc_id"] % 2) for r in rows[:200]]
    assert sum(right) >= 190
    left = T.drop_toxic(spark.createDataFrame(tests, "doc_id long, text string"), model)
    assert left.columns == ["doc_id", "text"] and left.where(F.col("doc_id") % 2 == 0).count() >= 95


def test_held_out_documents(spark, sf01):
    rows = T.document_toxicity(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out").collect()
    caught = [r["predicted"] for r in rows if r["toxic"] == 1]
    assert sum(caught) >= 0.85 * len(caught)
    assert sum(r["predicted"] for r in rows if r["toxic"] == 0) <= 0.02 * len(rows)


def test_without_labels_nothing_is_toxic(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    assert T.learn(none) is None
    assert T.score_texts(spark.createDataFrame([("a",)], "text string"), None).first()["toxicity"] == 0


def test_landmarks_are_found_behind_many_spellings_of_one_word(spark):
    # Made-up words stand in for insults: 25 spellings of one are more telling than the other.
    spellings = " ".join("grumboflarnikgrumbo" + c for c in "abcdefghijklmnopqrstuvwxy")
    texts = [(spellings, 1)] * 3 + [("zwick", 1)] + [("on we go", 0)] * 4
    model = T.learn(spark.createDataFrame(texts, "text string, toxic int"), landmarks=2)
    assert "zwick" in model.words and len(model.words) == 2
