"""Feature helpers: category dictionaries, indicator blocks and ML vectors.

Indicator blocks are built as native array expressions from a fitted
``StringIndexer`` (whose dictionaries are the only thing the driver holds),
which keeps empty or odd category text usable and avoids per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_indexer(df: DataFrame, cols: Sequence[str]) -> StringIndexerModel:
    """Dictionaries per column: most frequent first, ties by text; unseen -> extra index."""
    return StringIndexer(inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid="keep").fit(df)


def _indicator(index: Column):
    return lambda i: F.when(i == index, 1.0).otherwise(0.0)


def indicator_block(index: Column, size: int) -> Column:
    """One 0/1 value per dictionary entry; an out-of-dictionary index gives all zeros."""
    if size == 0:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), _indicator(index))


def indicators(model: StringIndexerModel, df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """Indicator blocks for ``cols`` of a frame already transformed by ``model``."""
    sizes = {c: len(labels) for c, labels in zip(model.getInputCols(), model.labelsArray)}
    return [indicator_block(F.col(f"{c}_idx"), sizes[c]) for c in cols]


def vector_of(arrays: Sequence[Column], name: str = "features") -> Column:
    """Concatenate double arrays into one dense ML vector column."""
    return array_to_vector(F.concat(*arrays)).alias(name)


def compressed(df: DataFrame, col: str = "features") -> DataFrame:
    """Store each vector of ``col`` sparse where that is smaller, as it is with many indicators."""
    return (VectorAssembler(inputCols=[col], outputCol="_compressed").transform(df)
            .drop(col).withColumnRenamed("_compressed", col))


def scalars(*cols: Column) -> Column:
    """Numeric columns as one double array, for :func:`vector_of`."""
    return F.array(*[c.cast("double") for c in cols])


def numeric_vector(cols: Sequence[Column], name: str = "features") -> Column:
    """Dense vector of numeric columns."""
    return array_to_vector(F.array(*[c.cast("double") for c in cols])).alias(name)


def with_nominal_metadata(df: DataFrame, col: str, n_features: int,
                          nominal: dict[int, int], names: Sequence[str]) -> DataFrame:
    """Tag a vector column's features as categorical (index -> number of values).

    Tree learners read this metadata to split categorical features by value
    sets instead of thresholds.
    """
    nominal_attrs = [{"idx": i, "name": names[i], "num_vals": int(v)} for i, v in nominal.items()]
    numeric_attrs = [{"idx": i, "name": names[i]} for i in range(n_features) if i not in nominal]
    meta = {"ml_attr": {"attrs": {"nominal": nominal_attrs, "numeric": numeric_attrs},
                        "num_attrs": n_features}}
    return df.withColumn(col, F.col(col).alias(col, metadata=meta))


def standardize(df: DataFrame, cols: Sequence[str], out: str = "scaled") -> DataFrame:
    """Columns as one array of z-scores (mean 0, sample sd 1; a constant column gives 0)."""
    from sparkyard.operators.metrics import attach_totals
    aggs = {}
    for c in cols:
        aggs[f"_m_{c}"] = F.avg(c)
        aggs[f"_s_{c}"] = F.stddev_samp(c)
    s = attach_totals(df, aggs)
    z = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0))
         for c in cols]
    return s.select(*df.columns, F.array(*z).alias(out))


def pca(df: DataFrame, cols: Sequence[str], k: int):
    """Principal components of numeric columns: (loadings k x len(cols), explained variance shares)."""
    from pyspark.ml.feature import PCA
    vec = df.select(numeric_vector([F.col(c) for c in cols]))
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(vec)
    pc = model.pc.toArray()
    return [list(map(float, pc[:, i])) for i in range(k)], [float(x) for x in model.explainedVariance]
