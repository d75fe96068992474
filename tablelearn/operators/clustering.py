"""K-means: best-of-N fitting with Spark ML, nearest-centre assignment, members and cost.

Centres are model-sized (k x dimensions), so assignment inlines them into one generated
expression per centre; points are never joined to centres.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.columns import sq_distance_literal


@dataclass
class Centres:
    vectors: list[list[float] | None]

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame([(i, v) for i, v in enumerate(self.vectors)], "cluster int, center array<double>")


def fit_kmeans(points: DataFrame, k: int = 5, iterations: int = 10, seeds: Sequence[int] = (42, 43, 44),
               features: str = "features") -> Centres:
    """Fit k-means once per seed and keep the run with the lowest training cost; no centres without points."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = points.select(array_to_vector(F.col(features)).alias("_fv")).persist(StorageLevel.MEMORY_AND_DISK)
    if data.isEmpty():
        return Centres([])
    best = None
    for seed in seeds:
        model = KMeans(k=k, maxIter=iterations, seed=seed, featuresCol="_fv").fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    data.unpersist()
    return Centres([[float(x) for x in c] for c in best[1].clusterCenters()])


def assign_clusters(points: DataFrame, centres: Centres, features: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower index) and ``distance`` (squared, double).

    A centre that is null, holds a null or differs in length from the point is not a candidate; a
    point without candidates gets nulls.
    """
    v = F.col(features)
    ok_point = v.isNotNull() & ~F.exists(v, lambda x: x.isNull())
    near = []
    for i, c in enumerate(centres.vectors):
        if c is not None and all(x is not None for x in c):
            # The distance comes first, so the least of these structs is the nearest centre.
            near.append(F.when(ok_point & (F.size(v) == len(c)), F.struct(sq_distance_literal(v, c).alias("distance"), F.lit(i).alias("cluster"))))
    best = F.array_min(F.array(*near)) if near else F.lit(None).cast("struct<distance:double,cluster:int>")
    nearest = points.withColumn("_near", best)
    return nearest.withColumn("cluster", F.col("_near.cluster")).withColumn("distance", F.col("_near.distance")).drop("_near")


def cluster_members(assigned: DataFrame, n: int = 5, key: str = "vec_id") -> DataFrame:
    """The ``n`` members nearest each centre (ties to the smaller key), ranked from 1."""
    w = Window.partitionBy("cluster").orderBy(F.col("distance").asc(), F.col(key).asc())
    return (assigned.filter(F.col("cluster").isNotNull()).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n).select("cluster", F.col("rank").cast("int").alias("rank"), key, "distance"))


def clustering_cost(assigned: DataFrame) -> DataFrame:
    """One row: assigned points and the sum of their squared distances (0 when none)."""
    a = assigned.filter(F.col("cluster").isNotNull())
    return a.agg(F.count(F.lit(1)).alias("n_points"),
                 F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"))


def centre_summary(assigned: DataFrame, centres: Centres) -> DataFrame:
    """Per centre: its vector, the number of points assigned to it and their share of the cost."""
    spark = assigned.sparkSession
    sizes = assigned.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("distance").alias("cost"))
    return centres.table(spark).join(sizes, "cluster", "left").select(
        "cluster", "center", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"))


def usable_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    """Rows whose vector is non-null, has no null element and has the most common length."""
    ok = df.filter(F.col(features).isNotNull() & ~F.exists(features, lambda x: x.isNull()))
    common = ok.groupBy(F.size(features).alias("n")).agg(F.count(F.lit(1)).alias("c")) \
        .orderBy(F.col("c").desc(), F.col("n").asc()).limit(1).collect()
    if not common:
        return ok
    return ok.filter(F.size(features) == common[0]["n"])
