from pyspark.sql import functions as F

import corpus_pipeline
from sparkyard.llm import lines, mixing, similarity
from sparkyard.operators.graph import connected_components


def test_stages_keep_the_columns_and_take_effect(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, left = docs.columns, [docs.count()]
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder).persist()
            assert docs.columns == columns
            left.append(docs.count())
            if stage is corpus_pipeline.remove_near_duplicates:
                links = similarity.near_texts(docs)
                assert links.where("n_links > 0").count() == 0
            if stage is corpus_pipeline.remove_repeated_lines:
                assert lines.repeated_lines(docs).count() == 0
        assert left[0] > left[1] >= left[2] > 0.5 * left[0]
        encoded = corpus_pipeline.encode(spark, docs, folder)
        assert encoded.where("n_tokens > 0").count() > 0


def test_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).where("n_tokens > 0").count() > 0


def test_empty_documents_and_columns_of_any_name(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns(
        {c: F.col("doc_id") for c in ("lines_removed", "toxicity", "_toxicity", "spans", "n_links", "text_key", "row", "label")})
    for part in (docs.limit(0), docs):
        left = part
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, sf0001).persist()
            assert left.columns == docs.columns
            assert left.where("not doc_id <=> lines_removed or not doc_id <=> _toxicity or not doc_id <=> spans").count() == 0
        encoded = corpus_pipeline.encode(spark, left, sf0001)
        assert (encoded.count() > 0) == (part is docs)


def test_steps_release_the_rows_that_they_persist(spark):
    # Made-up texts: each line has 30 words, and every fifth document has the same lines.
    rows = [(i, "\n".join(" ".join(f"w{i % 5 * j}_{k}" for k in range(30)) for j in range(4)), f"s{i % 3}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert lines.drop_repeated_lines(docs).where("lines_removed > 0").count() > 0
    assert mixing.mix_documents(docs).count() > 0
    assert connected_components(spark.range(9).selectExpr("id as src", "id + 1 as dst")).distinct().count() == 10
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held
