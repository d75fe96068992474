import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.metrics import curve_areas, prediction_measures
from tablelearn.plans import pages


def _descend(x, y, loss):
    """Plain gradient descent: 10 steps of size 1 / sqrt(t) with an L2 penalty of 0.01, stopped when nearly still."""
    w = np.zeros(x.shape[1])
    for t in range(1, 11):
        margin = x @ w
        sign = 2 * y - 1
        factor = 1 / (1 + np.exp(-margin)) - y if loss == "logistic" else np.where(sign * margin < 1, -sign, 0.0)
        before, w = w, (1 - 0.01 / np.sqrt(t)) * w - x.T @ factor / len(y) / np.sqrt(t)
        if t > 1 and np.linalg.norm(w - before) < 0.001 * max(np.linalg.norm(w), 1):
            break
    return w


@pytest.fixture(scope="module")
def clean(spark, sf001):
    rows = pages.clean_pages(spark, sf001).orderBy("urlid").collect()
    return [r["urlid"] for r in rows], np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])


@pytest.mark.parametrize("job,loss", [(pages.logistic_regression_pages, "logistic"), (pages.linear_svm_pages, "hinge")])
def test_gradient_models_match_numpy(spark, sf001, clean, job, loss):
    ids, x, y = clean
    out = {r["urlid"]: r for r in job(spark, sf001).collect()}
    margin = x @ _descend(x, y, loss)
    assert [out[i]["margin"] for i in ids] == pytest.approx(margin.tolist(), rel=1e-6, abs=1e-6)
    assert [out[i]["prediction"] for i in ids] == (margin > 0).astype(float).tolist()


def test_scorecard_and_curve_areas_follow_from_the_predictions(spark, sf001, clean):
    card = {r["model"]: r for r in pages.classifier_scorecard(spark, sf001).collect()}
    jobs = {"logistic": pages.logistic_regression_pages, "svm": pages.linear_svm_pages, "naive_bayes": pages.naive_bayes_pages, "tree": pages.tree_classifier_pages}
    assert set(card) == set(jobs)
    for name, job in jobs.items():
        scored = job(spark, sf001)
        assert card[name]["n_correct"] == scored.where("prediction = label").count() and card[name]["n_total"] == len(clean[0])
        assert (card[name]["area_pr"], card[name]["area_roc"]) == pytest.approx(curve_areas(scored, "label", "prediction"))
    assert card["tree"]["accuracy"] >= max(clean[2].mean(), 1 - clean[2].mean())
    soft = pages.logistic_page_curve_areas(spark, sf001).first()
    scored = jobs["logistic"](spark, sf001)
    assert tuple(soft) == pytest.approx((*curve_areas(scored, "label", "probability"), card["logistic"]["area_pr"], card["logistic"]["area_roc"]))


def test_measures_of_hard_predictions(spark):
    rows = spark.createDataFrame([(1.0, 1.0, 0.0), (1.0, 1.0, 0.0), (0.0, 1.0, 0.0), (1.0, 0.0, 0.0), (0.0, 0.0, 0.0)], "label double, a double, b double")
    a, b = prediction_measures(rows, ["a", "b"]).collect()
    assert tuple(a) == ("a", 5, 3, 0.6, pytest.approx(0.655556, abs=1e-6), pytest.approx(0.583333, abs=1e-6))
    assert tuple(b) == ("b", 5, 2, 0.4, pytest.approx(0.6), 0.5)
    assert [tuple(r) for r in prediction_measures(rows.where("label = 1"), ["a"]).collect()] == [("a", 3, 2, pytest.approx(2 / 3), None, None)]
    assert [tuple(r) for r in prediction_measures(rows.limit(0), ["a"]).collect()] == [("a", 0, 0, None, None, None)]


def _page_file(rows):
    """Made-up page lines: url, id, text, category, 22 features and label."""
    path = tempfile.mkdtemp() + "/pages"
    with open(path, "w") as f:
        f.writelines("\t".join(["u", str(i), "{}", '"?"', *features, label]) + "\n" for i, features, label in rows)
        f.write("abc\nu\tx\t{}\t?\t1\n")
    return path


def test_new_pages_are_judged_by_saved_models_only(spark, clean):
    _, x, y = clean
    lines = [(i, [f'"{v!r}"' for v in row], f'"{int(label)}"') for i, (row, label) in enumerate(zip(x.tolist(), y))]
    out = tempfile.mkdtemp()
    training = lines[:-12] + [(900, ["?"] * 21, "1"), (901, ["n/a"] * 22, "0")]
    rows = {r["model"]: r for r in pages.page_models_on_new_pages(spark, _page_file(training), _page_file(lines[-12:]), out).collect()}
    assert {(r["n_train"], r["n_test"]) for r in rows.values()} == {(len(lines) - 12, 12)}
    predicted = {r["urlid"]: r for r in spark.read.parquet(f"{out}/predictions").collect()}
    for name, loss in (("logistic", "logistic"), ("svm", "hinge")):
        wanted = (x[-12:] @ _descend(x[:-12], y[:-12], loss) > 0).astype(float)
        assert [predicted[i][name] for i, _, _ in lines[-12:]] == wanted.tolist()
        assert rows[name]["accuracy"] == pytest.approx(float((wanted == y[-12:]).mean()))
    assert spark.read.parquet(f"{out}/training_quarantine").groupBy("reason").count().count() == 2
    assert {r["reason"] for r in spark.read.parquet(f"{out}/new_malformed_lines").collect()} == {"wrong_width", "bad_number"}


def test_empty_files_and_tables(spark, sf001):
    rows = pages.page_models_on_new_pages(spark, _page_file([]), _page_file([(1, ["1"] * 22, "1"), (2, ["0"] * 22, "0")])).collect()
    assert len(rows) == 4 and {(r["n_train"], r["n_test"]) for r in rows} == {(0, 2)}
    rows = pages.page_models_on_new_pages(spark, _page_file([(1, ["1"] * 22, "1"), (2, ["0"] * 22, "0")]), _page_file([])).collect()
    assert all(tuple(r)[1:] == (2, 0, None, None, None) for r in rows)
    empty = tempfile.mkdtemp()
    spark.read.parquet(f"{sf001}/labeled_pages.parquet").where(F.lit(False)).write.parquet(f"{empty}/labeled_pages.parquet")
    for job in (pages.logistic_regression_pages, pages.linear_svm_pages, pages.naive_bayes_pages, pages.tree_classifier_pages):
        assert job(spark, empty).collect() == []
    assert [r["accuracy"] for r in pages.classifier_scorecard(spark, empty).collect()] == [None] * 4
    assert tuple(pages.logistic_page_curve_areas(spark, empty).first()) == (None,) * 4
