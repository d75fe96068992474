import tempfile

import numpy as np
import pytest
from tablelearn.operators.bayes import fit_naive_bayes
from tablelearn.operators.clustering import Centres, assign_clusters, cluster_members, clustering_cost, fit_kmeans
from tablelearn.plans import hourly, pages, posts


def test_assign_golden(spark):
    pts = spark.createDataFrame([(1, [1.0, 2.0]), (2, [5.0, 0.0]), (3, [9.0, 0.0]), (4, [1.0]), (5, None)],
                                "vec_id long, features array<double>")
    a = assign_clusters(pts, Centres([[0.0, 0.0], [10.0, 0.0], None]))
    got = {r["vec_id"]: (r["cluster"], r["distance"]) for r in a.collect()}
    assert got == {1: (0, 5.0), 2: (0, 25.0), 3: (1, 1.0), 4: (None, None), 5: (None, None)}
    assert tuple(clustering_cost(a).first()) == (3, 31.0)
    top = cluster_members(a, 1).collect()
    assert sorted((r["cluster"], r["vec_id"]) for r in top) == [(0, 1), (1, 3)]


def test_kmeans_recovers_blobs(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10], [5, 20]], dtype=float)
    pts = [(i, list(map(float, centres[i % 5] + rng.normal(scale=0.3, size=2)))) for i in range(500)]
    df = spark.createDataFrame(pts, "vec_id long, features array<double>")
    found = fit_kmeans(df, k=5)
    for c in centres:
        assert min(np.linalg.norm(np.array(f) - c) for f in found.vectors) < 0.5


def test_hashed_classifier_agrees_with_per_term(spark, sf01):
    hashed = {r["path"]: r["predicted"] for r in posts.classify_messages(spark, sf01, 1 << 18).collect()}
    per_term = {r["path"]: r["predicted"] for r in posts.classify_messages(spark, sf01, None).collect()}
    assert hashed.keys() == per_term.keys()
    differ = sum(hashed[p] != per_term[p] for p in hashed)
    assert differ <= 0.01 * len(hashed) + 1


def test_tree_laws(spark, sf01):
    preds = hourly.hourly_tree_regressor(spark, sf01).toPandas()
    assert preds["predicted"].nunique() <= 32
    mse = ((preds["predicted"] - preds["actual"]) ** 2).mean()
    assert mse <= preds["actual"].var(ddof=0) + 1e-9
    for _, g in preds.groupby("predicted"):
        assert g["actual"].mean() == pytest.approx(g["predicted"].iloc[0])
    shape = hourly.hourly_tree_shape(spark, sf01).first()
    assert shape["depth"] <= 5 and shape["num_nodes"] % 2 == 1 and shape["num_nodes"] <= 63


def test_classifier_laws(spark, sf01):
    tree = pages.tree_classifier_pages(spark, sf01).toPandas()
    share = max(tree["label"].mean(), 1 - tree["label"].mean())
    assert (tree["prediction"] == tree["label"]).mean() >= share - 1e-9
    nb = pages.naive_bayes_pages(spark, sf01).toPandas()
    assert ((nb["score_1"] > nb["score_0"]).astype(float) == nb["prediction"]).all()


def test_hourly_linear_matches_brute_force(spark, sf01):
    from .test_linear import brute_force

    rows = hourly.encoded_rows(spark, sf01).toPandas()
    x = np.stack(rows["features"].to_numpy())
    w = brute_force(x, rows["label"].to_numpy(), 10, 0.1, 0.0, None)
    got = hourly.hourly_linear_regression(spark, sf01).toPandas().set_index("instant").loc[rows["instant"]]
    assert np.allclose(got["predicted"].to_numpy(), x @ w, rtol=1e-9, atol=1e-7)


def test_prior_counts_classes_that_have_no_rows(spark):
    one = spark.createDataFrame([(1.0, [1.0, 0.0]), (1.0, [0.0, 2.0])], "label double, features array<double>")
    assert fit_naive_bayes(one, 2).prior == [np.log(3 / 4)]
