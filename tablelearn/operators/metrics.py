"""Evaluation metrics as aggregates: accuracy, weighted F1, exact curve areas and regression errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_summary(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n_total``, ``n_correct``, ``accuracy`` and ``weighted_f1``.

    ``weighted_f1`` sums, over the label values ``c``, the share of rows labelled ``c`` times
    ``F1_c = 2 tp_c / (actual_c + predicted_c)`` (0 when ``c`` is never predicted correctly).
    Only the confusion table (classes x classes counts) is aggregated further.
    """
    conf = scored.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    actual = conf.groupBy(F.col("y").alias("c")).agg(F.sum("n").alias("actual"),
                                                     F.sum(F.when(F.col("y") == F.col("p"), F.col("n"))).alias("tp"))
    predicted = conf.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    per_class = actual.join(predicted, actual["c"].eqNullSafe(predicted["c"]), "left").select(
        "actual", F.coalesce(F.col("tp"), F.lit(0)).alias("tp"),
        F.coalesce(F.col("predicted"), F.lit(0)).alias("predicted"))
    per_class = per_class.withColumn("f1", F.when(F.col("tp") > 0, 2.0 * F.col("tp") /
                                                  (F.col("actual") + F.col("predicted"))).otherwise(F.lit(0.0)))
    return per_class.agg(
        F.coalesce(F.sum("actual"), F.lit(0)).cast("long").alias("n_total"),
        F.coalesce(F.sum("tp"), F.lit(0)).cast("long").alias("n_correct"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        (F.sum(F.col("actual") * F.col("f1")) / F.sum("actual")).alias("weighted_f1"))


def prediction_measures(scored: DataFrame, predictions: Sequence[str], label: str = "label") -> DataFrame:
    """One row per column of 0/1 ``predictions``: model, n_total, n_correct, accuracy, area_pr and area_roc.

    A prediction used as a score has two thresholds, so both curves follow from counts, and one pass over the rows
    is enough for all columns. The precision-recall curve begins at recall 0 with the precision of its first
    point. Areas are null unless both labels occur, and accuracy is null without rows.
    """
    y = F.col(label)
    counts = [F.struct(F.lit(p).alias("model"), F.count_if(F.col(p) == y).alias("n_correct"), F.count_if((F.col(p) == 1) & (y == 1)).alias("tp"),
                       F.count_if((F.col(p) == 1) & (y == 0)).alias("fp")) for p in predictions]
    row = scored.agg(F.count(F.lit(1)).alias("n_total"), F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"), F.array(*counts).alias("m"))
    tpr, fpr, base = F.try_divide("tp", "pos"), F.try_divide("fp", "neg"), F.try_divide("pos", "n_total")
    first = F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fp")), base)
    both = (F.col("pos") > 0) & (F.col("neg") > 0)
    return row.select("*", F.inline("m")).select(
        "model", "n_total", "n_correct", F.try_divide("n_correct", "n_total").alias("accuracy"),
        F.when(both, tpr * first + (1 - tpr) * (first + base) / 2).alias("area_pr"), F.when(both, (1 + tpr - fpr) / 2).alias("area_roc"))


def curve_areas(scored: DataFrame, label: str = "label", score: str = "score") -> tuple[float | None, float | None]:
    """Exact areas under the precision-recall and ROC curves (one point per distinct score); None without rows.

    Uses Spark's binary-classification evaluator without binning; it sorts the scores in a
    distributed way and sums trapezoids over cumulative counts.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"))
    if data.isEmpty():
        return None, None
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    return (ev.setMetricName("areaUnderPR").evaluate(data), ev.setMetricName("areaUnderROC").evaluate(data))


def regression_errors(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: ``n_rows``, ``mse``, ``mae``, ``msle``, ``rmsle``, ``n_invalid`` (predictions <= -1).

    The squared-log errors are null when any prediction is invalid, instead of silently skipping it.
    """
    p, y = F.col(predicted).cast("double"), F.col(actual).cast("double")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((p - y) * (p - y)).alias("mse"),
        F.avg(F.abs(p - y)).alias("mae"),
        F.avg(F.pow(F.log1p(p) - F.log1p(y), 2)).alias("_msle"),
        F.count_if(p <= -1).alias("n_invalid"))
    msle = F.when(F.col("n_invalid") == 0, F.col("_msle"))
    return agg.select("n_rows", "mse", "mae", msle.alias("msle"), F.sqrt(msle).alias("rmsle"),
                      F.col("n_invalid").cast("long").alias("n_invalid"))
