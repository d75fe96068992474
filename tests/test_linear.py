import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.linear import (
    descend_least_squares,
    fit_gradient,
    holdout_log_errors,
    least_squares_stats,
)


@pytest.fixture()
def tiny(spark):
    return spark.createDataFrame([([1.0], 2.0), ([2.0], 4.0)], "features array<double>, label double")


def test_least_squares_golden(tiny):
    stats = least_squares_stats(tiny, 1)
    assert stats.n == 2
    assert descend_least_squares(stats, 1, 0.1)[0] == pytest.approx(0.5)
    assert descend_least_squares(stats, 2, 0.1)[0] == pytest.approx(0.765165, abs=1e-6)
    assert descend_least_squares(stats, 2, 0.1, 1.0, "l2")[0] == pytest.approx(0.729810, abs=1e-6)
    assert descend_least_squares(stats, 2, 0.1, 1.0, "l1")[0] == pytest.approx(0.612132, abs=1e-6)


def test_per_iteration_aggregate_equals_statistics_path(tiny):
    for reg_type, reg in [(None, 0.0), ("l2", 1.0), ("l1", 1.0)]:
        a = fit_gradient(tiny, 1, "squared", 2, 0.1, reg, reg_type)
        b = descend_least_squares(least_squares_stats(tiny, 1), 2, 0.1, reg, reg_type)
        assert a[0] == pytest.approx(b[0], abs=1e-12)


def brute_force(x, y, iterations, step, reg=0.0, reg_type="l2", loss="squared", tol=1e-3):
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        m = x @ w
        if loss == "squared":
            mult = m - y
        elif loss == "logistic":
            mult = 1 / (1 + np.exp(-m)) - y
        else:
            s = 2 * y - 1
            mult = np.where(s * m < 1, -s, 0.0)
        g = (mult[:, None] * x).mean(axis=0)
        eta = step / math.sqrt(t)
        prev = w
        if reg_type == "l1":
            v = w - eta * g
            w = np.sign(v) * np.maximum(0, np.abs(v) - eta * reg)
        else:
            w = (1 - eta * reg) * w - eta * g
        if t >= 2 and np.linalg.norm(w - prev) < tol * max(np.linalg.norm(w), 1):
            break
    return w


def test_random_problem_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 5))
    y = x @ np.array([1.0, -2.0, 0.5, 0.0, 3.0]) + rng.normal(size=300)
    df = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)],
                               "features array<double>, label double").repartition(4)
    stats = least_squares_stats(df, 5)
    for iters, step, reg, rt in [(10, 0.1, 0.0, None), (100, 0.01, 0.0, None), (10, 0.1, 5.0, "l2"),
                                 (10, 0.1, 1.0, "l1"), (10, 1.0, 0.0, None)]:
        ours = descend_least_squares(stats, iters, step, reg, rt)
        assert np.allclose(ours, brute_force(x, y, iters, step, reg, rt), rtol=1e-9, atol=1e-9)
    labels = (y > 0).astype(float)
    cls = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, labels)],
                                "features array<double>, label double").cache()
    for loss in ["logistic", "hinge"]:
        ours = fit_gradient(cls, 5, loss, 10, 1.0, 0.01, "l2")
        assert np.allclose(ours, brute_force(x, labels, 10, 1.0, 0.01, "l2", loss), rtol=1e-9, atol=1e-9)


def test_snapshots_follow_early_stopping(spark, tiny):
    stats = least_squares_stats(tiny, 1)
    snaps = descend_least_squares(stats, step=0.01, snapshots=[1, 5, 10, 100])
    for t in [1, 5, 10, 100]:
        assert snaps[t][0] == pytest.approx(descend_least_squares(stats, t, 0.01)[0])


def test_holdout_log_errors(spark):
    df = spark.createDataFrame([([1.0], 1.0), ([1.0], 3.0)], "features array<double>, label double")
    (n, bad, rmsle), (n2, bad2, rmsle2) = holdout_log_errors(df, [np.array([3.0]), np.array([-2.0])])
    assert (n, bad) == (2, 0)
    assert rmsle == pytest.approx(0.490129, abs=1e-6)
    assert (n2, bad2, rmsle2) == (2, 2, None)
