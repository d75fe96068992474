"""Decision trees on array features, every feature continuous, through Spark ML's tree learners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_vector(df: DataFrame, features: str) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return df.withColumn("_fv", array_to_vector(F.col(features)))


def fit_tree(df: DataFrame, kind: str, max_depth: int = 5, max_bins: int = 32, impurity: str | None = None,
             features: str = "features", label: str = "label", seed: int = 42):
    """Fit a classification (entropy) or regression (variance) tree; plain doubles, no categorical metadata.

    Without any row there is no tree, and the result is None.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.regression import DecisionTreeRegressor

    data = _with_vector(df, features).select("_fv", F.col(label).cast("double").alias("_y"))
    if data.isEmpty():
        return None
    if kind == "classification":
        est = DecisionTreeClassifier(impurity=impurity or "entropy", maxDepth=max_depth, maxBins=max_bins,
                                     featuresCol="_fv", labelCol="_y", seed=seed)
    else:
        est = DecisionTreeRegressor(impurity=impurity or "variance", maxDepth=max_depth, maxBins=max_bins,
                                    featuresCol="_fv", labelCol="_y", seed=seed)
    return est.fit(data)


def predict_tree(model, df: DataFrame, features: str = "features", out: str = "prediction") -> DataFrame:
    """Score ``df`` with a fitted tree, keeping the input columns; null without a tree."""
    if model is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    scored = model.setFeaturesCol("_fv").setPredictionCol("_pred").transform(_with_vector(df, features))
    keep = [c for c in df.columns]
    return scored.select(*keep, F.col("_pred").alias(out))
