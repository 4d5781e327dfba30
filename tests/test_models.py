import numpy as np


def test_indicators_are_stored_sparse(spark):
    from sparkyard.operators import features as X
    df = spark.createDataFrame([(float(i),) for i in range(50)], "c_idx double")
    rows = X.compressed(df.select("c_idx", X.vector_of([X.indicator_block(df["c_idx"], 50)]))).collect()
    assert all(r.features.indices.tolist() == [r.c_idx] and r.features.size == 50 for r in rows)
