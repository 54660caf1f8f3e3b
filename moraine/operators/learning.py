"""Cross-fitting: each row is scored by a model that was not trained on it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from moraine.operators.joins import union_all
from moraine.session import run_concurrently

FOLDS = 3

# Feature hashing keeps the model size fixed regardless of the number of distinct states or payment types.
CATEGORY_BUCKETS = 256


def fold(key: str, seed: int) -> Column:
    """Assign each row to a fold by hashing its key, independently of storage layout and partitioning."""
    return pmod(xxhash64(lit(seed).cast("bigint"), key), lit(FOLDS)).alias("fold")


def build_ml_pipeline(
    estimator: Estimator, numeric_cols: Iterable[str], categorical_cols: Sequence[str]
) -> Pipeline:
    """Chain feature hashing, vector assembly and the estimator. The feature stages need no fitting pass."""
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="categories",
        numFeatures=CATEGORY_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "categories"], outputCol="features"
    )
    return Pipeline(stages=[hasher, assembler, estimator])


def out_of_fold_predictions(
    df: DataFrame, fit: Callable[[DataFrame], Transformer | None], prediction: Column
) -> DataFrame:
    """Add ``estimate``: the ``prediction`` of a model fitted on the other folds, or 0 if ``fit`` returns ``None``."""

    def predict_fold(holdout_fold: int) -> DataFrame:
        model = fit(df.filter(f"fold != {holdout_fold}"))
        holdout_df = df.filter(f"fold = {holdout_fold}")
        if model is None:
            return holdout_df.withColumn("estimate", lit(0.0))
        return model.transform(holdout_df).select(
            *df.columns, prediction.alias("estimate")
        )

    return union_all(
        run_concurrently(
            df.sparkSession,
            [partial(predict_fold, holdout_fold) for holdout_fold in range(FOLDS)],
        )
    )
