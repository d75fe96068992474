import numpy as np
import pytest

from tablelearn.plans.vectors import principal_components, reduce_vectors


def test_points_on_a_line(spark):
    rows = [(1, [0.0, 0.0]), (2, [2.0, 0.0]), (3, [4.0, 0.0]), (4, None), (5, [1.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0])]
    components, points = reduce_vectors(spark.createDataFrame(rows, "id int, v array<double>"), "v")
    got = components.orderBy("component").collect()
    assert [r["variance"] for r in got] == pytest.approx([4.0, 0.0])
    assert [r["share"] for r in got] == pytest.approx([1.0, 0.0])
    assert np.abs(got[0]["direction"]) == pytest.approx([1.0, 0.0])
    assert {r["id"]: abs(r["coordinates"][0]) for r in points.collect()} == pytest.approx({1: 0.0, 2: 2.0, 3: 4.0})


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])]])
def test_too_few_points(spark, rows):
    components, points = reduce_vectors(spark.createDataFrame(rows, "id int, v array<double>"), "v")
    assert components.count() == 0
    assert all(r["coordinates"] == [] for r in points.collect())


def test_equal_points_have_no_shares(spark):
    components, _ = reduce_vectors(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "id int, v array<double>"), "v")
    assert [(r["variance"], r["share"]) for r in components.collect()] == [(0.0, None)] * 2


def test_embeddings_match_numpy(spark, sf001):
    got = sorted(principal_components(spark, sf001).collect())
    points = np.array([r[0] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("embedding").collect()], float)
    covariance = np.cov(points.T)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert [r["variance"] for r in got] == pytest.approx(values[:10], rel=1e-6)
    assert [r["share"] for r in got] == pytest.approx(values[:10] / values.sum(), rel=1e-6)
    for r in got:
        direction = np.array(r["direction"])
        assert covariance @ direction == pytest.approx(r["variance"] * direction, abs=1e-6)
