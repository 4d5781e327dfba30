"""Model selection over a caller-supplied parameter grid.

Both helpers refit the estimator from scratch for every grid point (Spark
ML's ``CrossValidator`` / ``TrainValidationSplit``), fit grid points
concurrently, and return one row per point with its mean metric and the
chosen best point, plus the refitted best model.
"""

from __future__ import annotations

from pyspark.ml.tuning import CrossValidator, TrainValidationSplit
from pyspark.sql import DataFrame


def _rows(spark, grid, metrics, larger_is_better: bool):
    order = sorted(range(len(grid)), key=lambda i: (-metrics[i] if larger_is_better else metrics[i], i))
    best = order[0]
    rows = [(i, ", ".join(f"{p.name}={v}" for p, v in sorted(g.items(), key=lambda kv: kv[0].name)),
             float(m), i == best) for i, (g, m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(rows, "point int, params string, metric double, is_best boolean")


def cross_validate(df: DataFrame, estimator, grid, evaluator, folds: int = 5, seed: int = 42,
                   parallelism: int = 2):
    """k-fold cross validation; returns (per-point metrics frame, best model)."""
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, seed=seed, parallelism=parallelism)
    model = cv.fit(df)
    return (_rows(df.sparkSession, grid, list(model.avgMetrics), evaluator.isLargerBetter()),
            model.bestModel)


def holdout_tune(df: DataFrame, estimator, grid, evaluator, train_ratio: float = 0.8, seed: int = 42,
                 parallelism: int = 2):
    """Single train/validation split search; returns (per-point metrics frame, best model)."""
    tvs = TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=train_ratio, seed=seed, parallelism=parallelism)
    model = tvs.fit(df)
    return (_rows(df.sparkSession, grid, list(model.validationMetrics), evaluator.isLargerBetter()),
            model.bestModel)
