"""Jobs on tables of vectors: principal components."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.clustering import usable_vectors
from tablelearn.session import run_folder, write_table
from tablelearn.sources.tables import read_table

COMPONENTS = "component int, variance double, share double, direction array<double>"


def reduce_vectors(table: DataFrame, vector: str, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """``(components, points)``: the ``k`` directions of largest variance, and ``table`` with ``coordinates`` along them.

    Rows without a vector, with null or non-finite elements, or of another than the most common length are
    left out. Fewer than two points have no components, and their coordinates are empty. Coordinates
    are those of the points as they are, not of the centred ones.
    """
    spark = table.sparkSession
    values = F.col(vector).cast("array<double>")
    points = usable_vectors(table.withColumn("_v", F.when(F.forall(values, lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))), values)), "_v")
    points = points.withColumn("_v", array_to_vector("_v"))
    seen = points.agg(F.count(F.lit(1)).alias("n"), Summarizer.variance(F.col("_v")).alias("variance")).first() if points.head(1) else None
    if seen is None or seen["n"] < 2 or not len(seen["variance"]):
        return spark.createDataFrame([], COMPONENTS), points.drop("_v").withColumn("coordinates", F.array().cast("array<double>"))
    total = float(sum(seen["variance"]))
    model = PCA(k=min(k, len(seen["variance"])), inputCol="_v", outputCol="_c").fit(points)
    rows = [(i + 1, float(share) * total if total else 0.0, float(share) if total else None, direction.tolist())
            for i, (share, direction) in enumerate(zip(model.explainedVariance, model.pc.toArray().T))]
    placed = model.transform(points).withColumn("coordinates", vector_to_array("_c")).drop("_v", "_c")
    return spark.createDataFrame(rows, COMPONENTS), placed


def principal_components(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten leading principal components of the embeddings; every point's coordinates along them are written out."""
    out = out_dir or run_folder(spark, "principal_components")
    components, points = reduce_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    write_table(points.select("vec_id", "coordinates"), f"{out}/coordinates")
    return write_table(components, f"{out}/components")
