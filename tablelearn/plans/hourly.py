"""Hourly rental-demand jobs: validation, category index, one-hot and raw features, linear models by
gradient descent (count and log-count targets), a regression tree, a repeatable hold-out and tuning
sweeps over iterations, step size and L1/L2 penalties.

Linear models use the least-squares statistics ``X^T X``, ``X^T y`` and ``n`` computed in one pass,
so every setting of a sweep shares that pass; test errors for all settings are computed in one
more pass over the test rows.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.columns import array_dot, dot_literal
from tablelearn.operators.encoding import category_table, fit_category_index, one_hot_features, raw_features
from tablelearn.operators.linear import (
    LeastSquaresStats,
    descend_least_squares,
    holdout_log_errors,
    least_squares_stats,
    running_least_squares_stats,
    weights_table,
)
from tablelearn.operators.metrics import regression_errors
from tablelearn.operators.numbering import holdout_split
from tablelearn.operators.trees import fit_tree, predict_tree
from tablelearn.session import run_folder, write_table
from tablelearn.sources.tables import read_table

CATEGORY_COLUMNS = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
NUMERIC_COLUMNS = ["temp", "atemp", "hum", "windspeed"]
REQUIRED = CATEGORY_COLUMNS + NUMERIC_COLUMNS + ["cnt"]

SWEEPS: dict[str, list[tuple[int, float, float]]] = {
    "iterations": [(i, 0.01, 0.0) for i in (1, 5, 10, 20, 50, 100)],
    "step": [(10, s, 0.0) for s in (0.01, 0.025, 0.05, 0.1, 1.0)],
    "l2": [(10, 0.1, r) for r in (0.0, 0.01, 0.1, 1.0, 5.0, 10.0, 20.0)],
    "l1": [(10, 0.1, r) for r in (0.0, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)],
}


def _complete():
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    return ok


def split_hourly(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: rows with a null model input go to quarantine with a reason."""
    clean = raw.filter(_complete())
    quarantine = raw.filter(~_complete()).withColumn("reason", F.lit("missing_value"))
    return clean, quarantine


def clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_hourly(read_table(spark, data_dir, "hourly_demand"))[0]


_CLEAN_SQL = "(SELECT * FROM hourly_demand WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED) + ")"
_PAIRS_SQL = " UNION ".join(f"SELECT DISTINCT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM {_CLEAN_SQL}"
                            for c in CATEGORY_COLUMNS)
_ORDER_SQL = "CASE \"column\" " + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CATEGORY_COLUMNS)) + " END"
_INDEX_SQL = f"""(WITH p AS ({_PAIRS_SQL}),
  r AS (SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "C") - 1 AS INTEGER)
               AS idx, {_ORDER_SQL} AS ord FROM p),
  k AS (SELECT "column", ord, count(*) AS k FROM r GROUP BY "column", ord),
  o AS (SELECT "column", CAST(coalesce(sum(k) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS INTEGER) AS "offset" FROM k)
  SELECT r."column", r.value, r.idx, o."offset" FROM r JOIN o USING ("column"))"""

HOURLY_CATEGORY_INDEX_SQL = f"SELECT * FROM {_INDEX_SQL}"


def hourly_category_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Position of each category value in the one-hot layout; incomplete rows quarantined."""
    out = out_dir or run_folder(spark, "hourly_category_index")
    clean, quarantine = split_hourly(read_table(spark, data_dir, "hourly_demand"))
    write_table(quarantine, f"{out}/quarantine")
    return write_table(category_table(clean, CATEGORY_COLUMNS).drop("n"), f"{out}/category_index")


_VALUE_OF_SQL = "CASE i.\"column\" " + " ".join(
    f"WHEN '{c}' THEN CAST(c.{c} AS VARCHAR)" for c in CATEGORY_COLUMNS) + " END"

HOURLY_ONE_HOT_FEATURES_SQL = f"""
SELECT c.instant, CAST(c.cnt AS DOUBLE) AS label,
       list(CASE WHEN {_VALUE_OF_SQL} = i.value THEN 1.0 ELSE 0.0 END ORDER BY i."offset" + i.idx)
         || [c.temp, c.atemp, c.hum, c.windspeed] AS features
FROM {_CLEAN_SQL} c, {_INDEX_SQL} i
GROUP BY c.instant, c.cnt, c.temp, c.atemp, c.hum, c.windspeed
"""


def encoded_rows(spark: SparkSession, data_dir: str, log_target: bool = False) -> DataFrame:
    """``(instant, label, features)`` one-hot encoded, index fitted on all clean rows."""
    clean = clean_hourly(spark, data_dir)
    index = fit_category_index(clean, CATEGORY_COLUMNS)
    target = F.log(F.col("cnt").cast("double")) if log_target else F.col("cnt").cast("double")
    return clean.select("instant", target.alias("label"), one_hot_features(index, NUMERIC_COLUMNS).alias("features"),
                        F.col("cnt").cast("double").alias("cnt"))


def hourly_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot category blocks followed by the four unscaled numeric columns, per clean row."""
    return encoded_rows(spark, data_dir).select("instant", "label", "features")


HOURLY_RAW_FEATURES_SQL = f"""
SELECT instant, CAST(cnt AS DOUBLE) AS label,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in CATEGORY_COLUMNS + NUMERIC_COLUMNS)}] AS features
FROM {_CLEAN_SQL}
"""


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_hourly(spark, data_dir).select(
        "instant", F.col("cnt").cast("double").alias("label"),
        raw_features(CATEGORY_COLUMNS + NUMERIC_COLUMNS).alias("features"))


def hourly_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve input columns as plain doubles, per clean row, for tree models."""
    return raw_rows(spark, data_dir)


HOURLY_TARGET_TRANSFORMS_SQL = f"""
SELECT instant, CAST(cnt AS DOUBLE) AS cnt, ln(cnt) AS log_cnt, sqrt(cnt) AS sqrt_cnt FROM {_CLEAN_SQL}
"""


def hourly_target_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count with its natural logarithm (not log1p) and square root, per clean row."""
    c = F.col("cnt").cast("double")
    return clean_hourly(spark, data_dir).select("instant", c.alias("cnt"), F.log(c).alias("log_cnt"),
                                                F.sqrt(c).alias("sqrt_cnt"))


def _width(rows: DataFrame) -> int:
    """Length of the feature arrays; 0 without rows."""
    first = rows.select(F.size("features")).first()
    return first[0] if first else 0


def _fit_linear(rows: DataFrame, iterations: int = 10, step: float = 0.1) -> np.ndarray:
    dim = _width(rows)
    return descend_least_squares(least_squares_stats(rows, dim), iterations, step, 0.0, None)


def _linear_predictions(spark: SparkSession, data_dir: str, out: str | None, log_target: bool) -> DataFrame:
    rows = encoded_rows(spark, data_dir, log_target).persist(StorageLevel.MEMORY_AND_DISK)
    w = _fit_linear(rows)
    if out:
        weights_table(spark, w).write.mode("overwrite").parquet(
            f"{out}/{'log_linear' if log_target else 'linear'}_weights")
    pred = dot_literal(F.col("features"), w)
    if log_target:
        return rows.select("instant", F.col("cnt").alias("actual"), pred.alias("log_predicted")) \
            .withColumn("predicted", F.exp(F.col("log_predicted")))
    return rows.select("instant", F.col("label").alias("actual"), pred.alias("predicted"))


def hourly_linear_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least-squares gradient descent (10 iterations, step 0.1) on the one-hot rows; every row predicted."""
    return _linear_predictions(spark, data_dir, out_dir or run_folder(spark, "hourly_linear"), False)


def hourly_linear_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MSE, MAE and squared-log errors of the hourly linear model."""
    return regression_errors(_linear_predictions(spark, data_dir, None, False))


def hourly_log_linear_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The linear model fitted on ln(cnt); predictions on the log and the count scale."""
    return _linear_predictions(spark, data_dir, out_dir or run_folder(spark, "hourly_log_linear"), True)


def _tree(spark: SparkSession, data_dir: str, out: str | None):
    rows = raw_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_tree(rows, "regression", max_depth=5, max_bins=32, impurity="variance")
    if out and model:
        model.write().overwrite().save(f"{out}/tree_model")
    return rows, model


def hourly_tree_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Variance regression tree (depth 5, 32 bins) on the raw features; every row predicted."""
    rows, model = _tree(spark, data_dir, out_dir or run_folder(spark, "hourly_tree"))
    return predict_tree(model, rows, out="predicted").select("instant", F.col("label").alias("actual"), "predicted")


def hourly_tree_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and node count of the hourly regression tree; no row if there is nothing to learn from."""
    _, model = _tree(spark, data_dir, None)
    return spark.createDataFrame([(int(model.depth), int(model.numNodes))] if model else [], "depth int, num_nodes int")


HOURLY_HOLDOUT_SPLIT_SQL = f"""
SELECT instant, row_index,
       CAST(('0x' || substr(md5('42:' || CAST(row_index AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 < 0.2
         AS is_test
FROM (SELECT instant, row_number() OVER (ORDER BY instant) - 1 AS row_index FROM {_CLEAN_SQL})
"""


def split_rows(rows: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Number rows by instant without gaps and flag the repeatable test set."""
    return holdout_split(rows, [F.col("instant")], fraction, seed)


def hourly_holdout_split(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``(instant, row_index, is_test)`` per clean row; train and test sets and their sizes written."""
    out = out_dir or run_folder(spark, "hourly_holdout_split")
    split = write_table(split_rows(clean_hourly(spark, data_dir), fraction, seed), f"{out}/split_rows")
    write_table(split.filter(~F.col("is_test")), f"{out}/train")
    write_table(split.filter(F.col("is_test")), f"{out}/test")
    split.groupBy("is_test").agg(F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").parquet(f"{out}/sizes")
    return split.select("instant", "row_index", "is_test")


def _split_encoded(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42):
    rows = split_rows(encoded_rows(spark, data_dir), fraction, seed).persist(StorageLevel.MEMORY_AND_DISK)
    return rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))


def run_sweeps(spark: SparkSession, data_dir: str, sweeps: dict[str, list[tuple[int, float, float]]],
               out_dir: str | None = None) -> DataFrame:
    """Hold-out RMSLE of every setting of ``sweeps``: one statistics pass and one test pass in total."""
    train, test = _split_encoded(spark, data_dir)
    dim = _width(train)
    stats = least_squares_stats(train, dim)
    rows, weights = [], []
    for name, settings in sweeps.items():
        penalty = "l1" if name == "l1" else "l2"
        for iterations, step, reg in settings:
            weights.append(descend_least_squares(stats, iterations, step, reg, penalty))
            rows.append((name, penalty, iterations, step, reg))
    errors = holdout_log_errors(test, weights)
    out = [(n, p, i, s, r, e[2], e[1]) for (n, p, i, s, r), e in zip(rows, errors)]
    result = spark.createDataFrame(out, "sweep string, penalty_type string, iterations int, step double, "
                                        "reg double, rmsle double, n_invalid bigint")
    if out_dir:
        result.write.mode("overwrite").parquet(f"{out_dir}/sweep_results")
    return result


def hourly_holdout_rmsle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSLE of the linear model (10 iterations, step 0.1) trained on the hold-out training rows."""
    train, test = _split_encoded(spark, data_dir)
    dim = _width(train)
    stats = least_squares_stats(train, dim)
    w = descend_least_squares(stats, 10, 0.1, 0.0, None)
    n_test, n_invalid, rmsle = holdout_log_errors(test, [w])[0]
    return spark.createDataFrame([(stats.n, n_test, rmsle, n_invalid)],
                                 "n_train bigint, n_test bigint, rmsle double, n_invalid bigint")


def sweep_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSLE of the linear model (10 iterations, step 0.1) without and with an intercept.

    The intercept is the weight of one more feature, which is 1 in every row. Both models come from one
    pass over the training rows and one over the test rows.
    """
    train, test = (part.withColumn("features", F.array_append("features", F.lit(1.0)))
                   for part in _split_encoded(spark, data_dir))
    dim = max(1, _width(train))
    stats = least_squares_stats(train, dim)
    plain = LeastSquaresStats(stats.n, stats.xtx[:-1, :-1], stats.xty[:-1])
    weights = [np.append(descend_least_squares(plain, 10, 0.1, 0.0, None), 0.0),
               descend_least_squares(stats, 10, 0.1, 0.0, None)]
    errors = holdout_log_errors(test, weights)
    rows = [(False, None, errors[0][2], errors[0][1]), (True, float(weights[1][-1]), errors[1][2], errors[1][1])]
    return spark.createDataFrame(rows, "intercept boolean, intercept_weight double, rmsle double, n_invalid bigint")


def _one_sweep(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return run_sweeps(spark, data_dir, {name: SWEEPS[name]}).select("iterations", "step", "reg", "rmsle", "n_invalid")


def sweep_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSLE for 1, 5, 10, 20, 50 and 100 iterations at step 0.01."""
    return _one_sweep(spark, data_dir, "iterations")


def sweep_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSLE for steps 0.01, 0.025, 0.05, 0.1 and 1.0 at 10 iterations."""
    return _one_sweep(spark, data_dir, "step")


def sweep_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSLE for L2 penalties 0 to 20 at 10 iterations, step 0.1."""
    return _one_sweep(spark, data_dir, "l2")


def sweep_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSLE for L1 penalties 0 to 1000 at 10 iterations, step 0.1."""
    return _one_sweep(spark, data_dir, "l1")


def hourly_sweep_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All four sweeps (25 settings) over one prepared, persisted set of encoded rows."""
    return run_sweeps(spark, data_dir, SWEEPS, out_dir or run_folder(spark, "hourly_sweep_grid"))


def hourly_rolling_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors per month of three forecasts made from all earlier months: the linear model, the tree and a plain average.

    The average is that of the same station and hour, or of all earlier rows if there are none. The first month has
    nothing to learn from and is left out. Every forecast is written beside the actual count.
    """
    out = out_dir or run_folder(spark, "hourly_rolling_forecast")
    clean = clean_hourly(spark, data_dir)
    index = fit_category_index(clean, CATEGORY_COLUMNS)
    rows = write_table(clean.select(
        "instant", F.substring("dteday", 1, 7).alias("month"), "station_id", "hr", F.col("cnt").cast("double").alias("label"),
        one_hot_features(index, NUMERIC_COLUMNS).alias("features"), raw_features(CATEGORY_COLUMNS + NUMERIC_COLUMNS).alias("raw")), f"{out}/rows")

    stats = running_least_squares_stats(rows, index.width + len(NUMERIC_COLUMNS), "month")[1:]
    models = spark.createDataFrame([(month, s.n, descend_least_squares(s, 10, 0.1, 0.0, None).tolist()) for month, s in stats],
                                   "month string, n_train long, weights array<double>")

    def earlier_mean(*keys: str) -> DataFrame:
        """(keys, month, mean count in the months before) for the months in which the keys occur."""
        before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        sums = rows.groupBy(*keys, "month").agg(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n"))
        return sums.select(*keys, "month", (F.sum("s").over(before) / F.sum("n").over(before)).alias("_".join(("mean", *keys))))

    test = (rows.join(F.broadcast(models), "month").join(earlier_mean("station_id", "hr"), ["station_id", "hr", "month"], "left")
            .join(F.broadcast(earlier_mean()), "month"))
    test = write_table(test.select("month", "instant", "n_train", F.col("label").alias("actual"), "raw", array_dot(F.col("features"), F.col("weights")).alias("linear"),
                                   F.coalesce("mean_station_id_hr", "mean").alias("average")), f"{out}/inputs")
    trees = [predict_tree(fit_tree(rows.where(F.col("month") < month), "regression", max_depth=5, max_bins=32, impurity="variance", features="raw"),
                          test.where(F.col("month") == month), "raw", "tree") for month, _ in stats]
    forecasts = reduce(DataFrame.unionByName, trees, test.limit(0).withColumn("tree", F.lit(None).cast("double")))
    forecasts = write_table(forecasts.drop("raw"), f"{out}/forecasts")

    def errors(name: str) -> list[Column]:
        p, y = F.col(name), F.col("actual")
        usable = F.count_if((p <= -1) | (y <= -1)) == 0
        return [F.avg(F.abs(p - y)).alias(f"{name}_mae"), F.when(usable, F.sqrt(F.avg(F.pow(F.log1p(p) - F.log1p(y), 2)))).alias(f"{name}_rmsle")]

    return forecasts.groupBy("month", "n_train").agg(F.count(F.lit(1)).alias("n_test"), *errors("linear"), *errors("tree"), *errors("average")).select(
        "month", "n_train", "n_test", *[f"{name}_{error}" for name in ("linear", "tree", "average") for error in ("mae", "rmsle")])


def hourly_regression_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training errors of the linear, log-target and tree models on all clean rows."""
    out = out_dir or run_folder(spark, "hourly_regression_report")
    clean = clean_hourly(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    index = fit_category_index(clean, CATEGORY_COLUMNS)
    encoded = clean.select("instant", F.col("cnt").cast("double").alias("cnt"),
                           one_hot_features(index, NUMERIC_COLUMNS).alias("features")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    dim = index.width + len(NUMERIC_COLUMNS)
    w_lin = descend_least_squares(least_squares_stats(encoded, dim, label="cnt"), 10, 0.1, 0.0, None)
    w_log = descend_least_squares(least_squares_stats(encoded.withColumn("y", F.log("cnt")), dim, label="y"),
                                  10, 0.1, 0.0, None)
    weights_table(spark, w_lin).write.mode("overwrite").parquet(f"{out}/linear_weights")
    weights_table(spark, w_log).write.mode("overwrite").parquet(f"{out}/log_linear_weights")
    lin = encoded.select(F.col("cnt").alias("actual"), dot_literal(F.col("features"), w_lin).alias("predicted"))
    log = encoded.select(F.col("cnt").alias("actual"), F.exp(dot_literal(F.col("features"), w_log)).alias("predicted"))
    raw = clean.select(F.col("cnt").cast("double").alias("label"),
                       raw_features(CATEGORY_COLUMNS + NUMERIC_COLUMNS).alias("features"))
    tree = fit_tree(raw, "regression", max_depth=5, max_bins=32, impurity="variance")
    if tree:
        tree.write().overwrite().save(f"{out}/tree_model")
    tree_pred = predict_tree(tree, raw, out="predicted").select(F.col("label").alias("actual"), "predicted")
    parts = [regression_errors(d).withColumn("model", F.lit(m)) for m, d in
             [("linear", lin), ("log_linear", log), ("tree", tree_pred)]]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return report.select("model", "n_rows", "mse", "mae", "msle", "rmsle", "n_invalid")
