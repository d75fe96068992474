"""The hourly models are compared with plain gradient descent in NumPy over the same rows."""

import math

import numpy as np
import pytest

from tablelearn.plans import hourly


@pytest.fixture(scope="module")
def parts(spark, sf001):
    """Features and targets of the training and of the test rows."""
    rows = hourly.split_rows(hourly.encoded_rows(spark, sf001)).select("is_test", "features", "label").collect()
    return [tuple(np.array([r[c] for r in rows if r["is_test"] == test], float) for c in ("features", "label")) for test in (False, True)]


def descend(x, y, iterations, step, l1=0.0, l2=0.0):
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        eta = step / math.sqrt(t)
        new = (1 - eta * l2) * w - eta * x.T @ (x @ w - y) / len(y)
        new = np.sign(new) * np.maximum(0, np.abs(new) - eta * l1)
        moved, w = np.linalg.norm(new - w), new
        if t > 1 and moved < 0.001 * max(1, np.linalg.norm(w)):
            break
    return w


def errors(x, y, w):
    p = x @ w
    bad = int((p <= -1).sum())
    return None if bad else math.sqrt(np.mean((np.log1p(p) - np.log1p(y)) ** 2)), bad


def test_intercept(spark, sf001, parts):
    got = {r["intercept"]: r for r in hourly.sweep_intercept(spark, sf001).collect()}
    alone = hourly.hourly_holdout_rmsle(spark, sf001).first()
    (x, y), (tx, ty) = parts
    assert got[False]["intercept_weight"] is None
    assert (got[False]["rmsle"], got[False]["n_invalid"]) == pytest.approx((alone["rmsle"], alone["n_invalid"]))
    assert (alone["n_train"], alone["n_test"]) == (len(y), len(ty))
    w = descend(np.c_[x, np.ones(len(x))], y, 10, 0.1)
    assert got[True]["intercept_weight"] == pytest.approx(w[-1])
    assert (got[True]["rmsle"], got[True]["n_invalid"]) == pytest.approx(errors(np.c_[tx, np.ones(len(tx))], ty, w))


def test_every_setting_of_the_sweeps(spark, sf001, parts):
    (x, y), test = parts
    rows = hourly.hourly_sweep_grid(spark, sf001).collect()
    assert len(rows) == 25
    for r in rows:
        w = descend(x, y, r["iterations"], r["step"], **{r["penalty_type"]: r["reg"]})
        rmsle, bad = errors(*test, w)
        assert r["n_invalid"] == bad
        assert r["rmsle"] == (None if rmsle is None else pytest.approx(rmsle))


@pytest.mark.parametrize("name", ["iterations", "step", "l2", "l1"])
def test_one_sweep_has_the_rows_of_the_grid(spark, sf001, name):
    grid = hourly.hourly_sweep_grid(spark, sf001).where(f"sweep = '{name}'").select("iterations", "step", "reg", "rmsle", "n_invalid")
    one = getattr(hourly, f"sweep_{name}")(spark, sf001)
    assert [tuple(map(pytest.approx, r)) for r in grid.na.fill(-1.0).orderBy("iterations", "step", "reg").collect()] == [
        tuple(r) for r in one.na.fill(-1.0).orderBy("iterations", "step", "reg").collect()]


def test_errors_of_the_linear_model(spark, sf001):
    predicted = hourly.hourly_linear_regression(spark, sf001).toPandas()
    got = hourly.hourly_linear_errors(spark, sf001).first()
    off = predicted["predicted"] - predicted["actual"]
    assert (got["mse"], got["mae"]) == pytest.approx(((off ** 2).mean(), off.abs().mean()))


def test_log_model_predicts_on_both_scales(spark, sf001):
    got = hourly.hourly_log_linear_regression(spark, sf001).toPandas()
    rows = hourly.encoded_rows(spark, sf001).toPandas().set_index("instant").loc[got["instant"]]
    x = np.stack(rows["features"])
    expected = x @ descend(x, np.log(rows["cnt"].to_numpy()), 10, 0.1)
    assert got["log_predicted"].to_numpy() == pytest.approx(expected)
    assert got["predicted"].to_numpy() == pytest.approx(np.exp(expected))


def test_rolling_forecast_uses_earlier_months_only(spark, sf001):
    rows = hourly.encoded_rows(spark, sf001).select("instant", "features").join(hourly.clean_hourly(spark, sf001), "instant").toPandas().sort_values("instant")
    rows["month"] = rows["dteday"].str[:7]
    x, y = np.stack(rows["features"].to_numpy()), rows["cnt"].to_numpy(float)
    got = {r["month"]: r for r in hourly.hourly_rolling_forecast(spark, sf001).collect()}
    months = sorted(rows["month"].unique())
    assert sorted(got) == months[1:]
    for month in (months[1], months[7], months[-1]):
        old, new = (rows["month"] < month).to_numpy(), (rows["month"] == month).to_numpy()
        r = got[month]
        assert (r["n_train"], r["n_test"]) == (old.sum(), new.sum())
        linear = x[new] @ descend(x[old], y[old], 10, 0.1)
        known = rows[old].groupby(["station_id", "hr"])["cnt"].mean()
        average = np.array([known.get(key, y[old].mean()) for key in zip(rows["station_id"][new], rows["hr"][new])])
        for name, p in (("linear", linear), ("average", average)):
            assert r[f"{name}_mae"] == pytest.approx(np.abs(p - y[new]).mean())
            wanted = None if (p <= -1).any() else pytest.approx(np.sqrt(np.mean((np.log1p(p) - np.log1p(y[new])) ** 2)))
            assert r[f"{name}_rmsle"] == wanted
        assert 0 <= r["tree_mae"] <= y.max()
