"""Labelled web-page jobs: parse and quarantine raw rows, train four binary classifiers (logistic
regression, linear SVM, naive Bayes, entropy tree) and evaluate them on the training pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.columns import clamp_negative, dot_literal, fill_missing, is_finite_decimal, strip_quotes
from tablelearn.operators.bayes import NaiveBayesModel, fit_naive_bayes
from tablelearn.operators.linear import fit_gradient, weights_from_table, weights_table
from tablelearn.operators.metrics import classification_summary, curve_areas, prediction_measures
from tablelearn.operators.trees import fit_tree, predict_tree
from tablelearn.session import run_folder, write_table
from tablelearn.sources.files import malformed_lines, scan_delimited
from tablelearn.sources.tables import SCHEMAS, read_table

N_FEATURES = 22


def page_reason(features: str = "features", label: str = "label"):
    """Why a raw page row is malformed, or null when it is well formed."""
    stripped = F.transform(F.col(features), lambda x: strip_quotes(x))
    return (F.when(F.col(features).isNull() | (F.size(features) != N_FEATURES), F.lit("wrong_width"))
            .when(F.exists(features, lambda x: x.isNull()), F.lit("null_entry"))
            .when(F.exists(stripped, lambda x: (x != "?") & ~is_finite_decimal(x)), F.lit("bad_number"))
            .when(~F.coalesce(strip_quotes(F.col(label)).isin("0", "1"), F.lit(False)), F.lit("bad_label")))


def parse_pages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into ``(clean, quarantine)``; quarantine keeps the raw row and a reason."""
    tagged = raw.withColumn("reason", page_reason())
    values = F.transform(F.col("features"), lambda x: fill_missing(strip_quotes(x)))
    clean = tagged.filter(F.col("reason").isNull()).select(
        "urlid", strip_quotes(F.col("label")).cast("double").alias("label"), values.alias("features"))
    clean = clean.withColumn("features_nonneg", F.transform("features", lambda v: clamp_negative(v)))
    return clean, tagged.filter(F.col("reason").isNotNull())


_CLEAN_SQL = """(WITH p AS (SELECT urlid, features AS raw, list_transform(features, lambda x: replace(x, '"', '')) AS f,
                          replace(label, '"', '') AS l FROM labeled_pages)
 SELECT urlid, CAST(l AS DOUBLE) AS label,
        list_transform(f, lambda x: CASE WHEN x = '?' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features,
        list_transform(f, lambda x: CASE WHEN x = '?' THEN 0.0 WHEN TRY_CAST(x AS DOUBLE) < 0 THEN 0.0
                                        ELSE TRY_CAST(x AS DOUBLE) END) AS features_nonneg
 FROM p
 WHERE raw IS NOT NULL AND len(raw) = 22 AND list_count(raw) = 22
   AND list_bool_and(list_transform(f, lambda x: x = '?' OR (regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                           AND isfinite(TRY_CAST(x AS DOUBLE)))))
   AND l IN ('0', '1'))"""

CLEAN_LABELED_PAGES_SQL = f"SELECT * FROM {_CLEAN_SQL}"


def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(read_table(spark, data_dir, "labeled_pages").drop("boilerplate"))[0]


def clean_labeled_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numeric features and labels of the well-formed pages; malformed rows quarantined. Written out."""
    out = out_dir or run_folder(spark, "clean_labeled_pages")
    clean, quarantine = parse_pages(read_table(spark, data_dir, "labeled_pages"))
    write_table(quarantine, f"{out}/quarantine")
    return write_table(clean, f"{out}/pages_clean")


def _persisted_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_pages(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


#: Columns of scored pages beside the scores.
SCORED = ("urlid", "label")


def apply_logistic(pages: DataFrame, weights: Sequence[float], keep: Sequence[str] = SCORED) -> DataFrame:
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return (pages.select(*keep, dot_literal(F.col("features"), weights).alias("margin")).withColumn("probability", prob)
            .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))


def apply_svm(pages: DataFrame, weights: Sequence[float], keep: Sequence[str] = SCORED) -> DataFrame:
    return (pages.select(*keep, dot_literal(F.col("features"), weights).alias("margin"))
            .withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0)))


def apply_naive_bayes(pages: DataFrame, model: NaiveBayesModel, keep: Sequence[str] = SCORED) -> DataFrame:
    x = F.col("features_nonneg")
    s0, s1 = F.col("score_0"), F.col("score_1")
    pred = (F.when(s0.isNull() & s1.isNull(), F.lit(None).cast("double"))
            .when(s0.isNull(), 1.0).when(s1.isNull(), 0.0).when(s1 > s0, 1.0).otherwise(0.0))
    return (pages.select(*keep, model.score(x, 0.0).alias("score_0"), model.score(x, 1.0).alias("score_1"))
            .withColumn("prediction", pred))


def apply_tree(pages: DataFrame, model, keep: Sequence[str] = SCORED) -> DataFrame:
    return predict_tree(model, pages).select(*keep, "prediction")


def score_logistic(clean: DataFrame, out_dir: str | None = None, iterations: int = 10, step: float = 1.0,
                   reg: float = 0.01) -> DataFrame:
    w = fit_gradient(clean, N_FEATURES, "logistic", iterations, step, reg, "l2")
    if out_dir:
        weights_table(clean.sparkSession, w).write.mode("overwrite").parquet(f"{out_dir}/logistic_weights")
    return apply_logistic(clean, w)


def score_svm(clean: DataFrame, out_dir: str | None = None, iterations: int = 10, step: float = 1.0,
              reg: float = 0.01) -> DataFrame:
    w = fit_gradient(clean, N_FEATURES, "hinge", iterations, step, reg, "l2")
    if out_dir:
        weights_table(clean.sparkSession, w).write.mode("overwrite").parquet(f"{out_dir}/svm_weights")
    return apply_svm(clean, w)


def score_naive_bayes(clean: DataFrame, out_dir: str | None = None, smoothing: float = 1.0) -> DataFrame:
    model = fit_naive_bayes(clean, N_FEATURES, smoothing, features="features_nonneg")
    if out_dir:
        model.table(clean.sparkSession).write.mode("overwrite").parquet(f"{out_dir}/naive_bayes_model")
    return apply_naive_bayes(clean, model)


def score_tree(clean: DataFrame, out_dir: str | None = None) -> DataFrame:
    model = fit_tree(clean, "classification", max_depth=5, max_bins=32, impurity="entropy")
    if out_dir and model:
        model.write().overwrite().save(f"{out_dir}/tree_model")
    return apply_tree(clean, model)


#: The four page classifiers: each fits on clean pages, saves its model in a folder and scores the pages.
CLASSIFIERS = {"logistic": score_logistic, "svm": score_svm, "naive_bayes": score_naive_bayes, "tree": score_tree}


def score_with_saved_models(pages: DataFrame, model_dir: str) -> DataFrame:
    """(urlid, label, and the prediction of each of :data:`CLASSIFIERS`) for clean pages, from the models saved in ``model_dir``.

    The tree's prediction is null if it had no page to learn from.
    """
    from pyspark.ml.classification import DecisionTreeClassificationModel

    spark = pages.sparkSession
    saved = {name: spark.read.parquet(f"{model_dir}/{name}") for name in ("logistic_weights", "svm_weights", "naive_bayes_model")}
    bayes = NaiveBayesModel.from_table(saved["naive_bayes_model"])
    tree = DecisionTreeClassificationModel.load(f"{model_dir}/tree_model") if bayes.classes else None
    scored = pages
    for name, apply, model in (("logistic", apply_logistic, weights_from_table(saved["logistic_weights"])),
                               ("svm", apply_svm, weights_from_table(saved["svm_weights"])),
                               ("naive_bayes", apply_naive_bayes, bayes), ("tree", apply_tree, tree)):
        scored = apply(scored, model, scored.columns).select(*scored.columns, F.col("prediction").alias(name))
    return scored.select("urlid", "label", *CLASSIFIERS)


def logistic_regression_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic regression (10 iterations, step 1, L2 0.01, no intercept) scored on every training page."""
    return score_logistic(_persisted_clean(spark, data_dir), out_dir or run_folder(spark, "logistic_pages"))


def linear_svm_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear SVM by hinge-loss gradient descent scored on every training page."""
    return score_svm(_persisted_clean(spark, data_dir), out_dir or run_folder(spark, "svm_pages"))


def naive_bayes_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multinomial naive Bayes on the non-negative features, scored on every training page."""
    return score_naive_bayes(_persisted_clean(spark, data_dir), out_dir or run_folder(spark, "naive_bayes_pages"))


def tree_classifier_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-class entropy tree (depth 5, 32 bins) scored on every training page."""
    return score_tree(_persisted_clean(spark, data_dir), out_dir or run_folder(spark, "tree_pages"))


def score_curve_areas(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: ``n_rows``, ``n_positive`` and the exact PR and ROC areas of ``score`` against ``label``."""
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1.0).alias("p")).first()
    pr, roc = curve_areas(scored, label, score) if counts["n"] else (None, None)
    return scored.sparkSession.createDataFrame(
        [(counts["n"], counts["p"], pr, roc)], "n_rows bigint, n_positive bigint, area_pr double, area_roc double")


def classifier_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy and hard-prediction curve areas of the four page classifiers, cleaning once for all."""
    out = out_dir or run_folder(spark, "classifier_scorecard")
    clean = _persisted_clean(spark, data_dir)
    for fit in CLASSIFIERS.values():
        fit(clean, out)
    measures = prediction_measures(score_with_saved_models(clean, out), list(CLASSIFIERS))
    measures = write_table(measures, f"{out}/measures")
    clean.unpersist()
    return measures


def page_lines_schema() -> T.StructType:
    """Columns of a raw page line: the features take the fields between the category and the label."""
    fields = {f.name: f for f in SCHEMAS["labeled_pages"].fields}
    return T.StructType([fields[c] for c in ("url", "urlid", "boilerplate", "category", "features", "label")])


def page_models_on_new_pages(spark: SparkSession, training: str, new: str, out_dir: str | None = None) -> DataFrame:
    """Fit the four page classifiers on one raw file, save them, and judge the saved models on another file.

    Both paths hold headerless tab-separated lines; malformed lines and pages go to quarantine tables. One row per
    model: its name, the well-formed pages of each file, and accuracy and curve areas on the new pages.
    """
    out, clean = out_dir or run_folder(spark, "page_models_on_new_pages"), {}
    for name, path in (("training", training), ("new", new)):
        write_table(malformed_lines(spark, path, page_lines_schema(), "\t"), f"{out}/{name}_malformed_lines")
        good, bad = parse_pages(scan_delimited(spark, path, page_lines_schema(), "\t"))
        write_table(bad, f"{out}/{name}_quarantine")
        clean[name] = write_table(good, f"{out}/{name}_pages")
    for fit in CLASSIFIERS.values():
        fit(clean["training"], out)
    predictions = write_table(score_with_saved_models(clean["new"], out), f"{out}/predictions")
    measures = prediction_measures(predictions, list(CLASSIFIERS))
    return measures.select("model", F.lit(clean["training"].count()).cast("long").alias("n_train"), F.col("n_total").alias("n_test"),
                           "accuracy", "area_pr", "area_roc")


def naive_bayes_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the naive Bayes page predictions."""
    scored = score_naive_bayes(_persisted_clean(spark, data_dir))
    return classification_summary(scored, "label", "prediction")


def logistic_page_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve areas of the logistic model with probabilities as scores, and with hard predictions."""
    scored = score_logistic(_persisted_clean(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    pr, roc = curve_areas(scored, "label", "probability")
    hpr, hroc = curve_areas(scored, "label", "prediction")
    scored.unpersist()
    return spark.createDataFrame([(pr, roc, hpr, hroc)],
                                 "area_pr double, area_roc double, hard_area_pr double, hard_area_roc double")


NAIVE_BAYES_PAGES_SQL = f"""
WITH c AS {_CLEAN_SQL},
x AS (SELECT urlid, unnest(features_nonneg) AS v, unnest(generate_series(1, len(features_nonneg))) AS j FROM c),
xl AS (SELECT x.*, c.label FROM x JOIN c USING (urlid)),
sums AS (SELECT label AS cls, j, sum(v) AS s FROM xl GROUP BY label, j),
tot AS (SELECT cls, sum(s) AS t FROM sums GROUP BY cls),
cnt AS (SELECT label AS cls, count(*) AS n_c FROM c GROUP BY label),
theta AS (SELECT sums.cls, j, ln((s + 1.0) / (t + 22.0)) AS th FROM sums JOIN tot USING (cls)),
prior AS (SELECT cls, ln((n_c + 1.0) / ((SELECT count(*) FROM c) + 2)) AS p FROM cnt),
sc AS (SELECT x.urlid, theta.cls, sum(theta.th * x.v) AS dot FROM x JOIN theta USING (j) GROUP BY x.urlid, theta.cls),
wide AS (SELECT sc.urlid, max(CASE WHEN sc.cls = 0 THEN dot + p END) AS score_0,
                max(CASE WHEN sc.cls = 1 THEN dot + p END) AS score_1
         FROM sc JOIN prior USING (cls) GROUP BY sc.urlid)
SELECT c.urlid, c.label, w.score_0, w.score_1,
       CASE WHEN w.score_0 IS NULL THEN 1.0 WHEN w.score_1 IS NULL THEN 0.0
            WHEN w.score_1 > w.score_0 THEN 1.0 ELSE 0.0 END AS prediction
FROM c JOIN wide w USING (urlid)
"""

NAIVE_BAYES_PAGE_METRICS_SQL = f"""
WITH p AS ({NAIVE_BAYES_PAGES_SQL}),
cls AS (SELECT label AS c, count(*) AS actual, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS tp
        FROM p GROUP BY label),
pr AS (SELECT prediction AS c, count(*) AS predicted FROM p GROUP BY prediction)
SELECT CAST(sum(actual) AS BIGINT) AS n_total, CAST(sum(tp) AS BIGINT) AS n_correct, sum(tp) / sum(actual) AS accuracy,
       sum(actual * CASE WHEN tp > 0 THEN 2.0 * tp / (actual + coalesce(predicted, 0)) ELSE 0.0 END) / sum(actual)
         AS weighted_f1
FROM cls LEFT JOIN pr USING (c)
"""


def curve_areas_sql(scored_sql: str) -> str:
    """DuckDB statement of the exact PR and ROC areas of ``(label, score)`` rows."""
    return f"""
WITH s AS ({scored_sql}),
g AS (SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
      FROM s GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM g),
tot AS (SELECT sum(pos) AS pp, sum(neg) AS nn, count(*) AS k FROM g),
pts AS (SELECT score, tp * 1.0 / pp AS tpr, fp * 1.0 / nn AS fpr, tp * 1.0 / (tp + fp) AS prec FROM c, tot),
roc AS (SELECT 0 AS o, 0.0 AS fpr, 0.0 AS tpr UNION ALL SELECT 1, fpr, tpr FROM pts UNION ALL SELECT 2, 1.0, 1.0),
roc2 AS (SELECT fpr, tpr, lag(fpr) OVER (ORDER BY o, fpr, tpr) AS f0, lag(tpr) OVER (ORDER BY o, fpr, tpr) AS t0 FROM roc),
pr AS (SELECT 0 AS o, NULL AS score, 0.0 AS r, (SELECT prec FROM pts ORDER BY score DESC LIMIT 1) AS p
       UNION ALL SELECT 1, score, tpr, prec FROM pts),
pr2 AS (SELECT r, p, lag(r) OVER (ORDER BY o, score DESC) AS r0, lag(p) OVER (ORDER BY o, score DESC) AS p0 FROM pr)
SELECT (SELECT count(*) FROM s) AS n_rows, (SELECT count(*) FROM s WHERE label = 1) AS n_positive,
       (SELECT sum((r - r0) * (p + p0) / 2) FROM pr2 WHERE r0 IS NOT NULL) AS area_pr,
       (SELECT sum((fpr - f0) * (tpr + t0) / 2) FROM roc2 WHERE f0 IS NOT NULL) AS area_roc
"""
