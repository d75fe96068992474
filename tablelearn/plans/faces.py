"""Face-image folder listing: paths without the scheme prefix, and a count with the first path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.sources.files import strip_scheme
from tablelearn.sources.tables import read_table

IMAGE_MANIFEST_SQL = "SELECT replace(path, 'file:', '') AS path FROM face_files"


def image_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed file's path with each 'file:' removed; only the path column is read."""
    return read_table(spark, data_dir, "face_files").select(strip_scheme(F.col("path")).alias("path"))


IMAGE_MANIFEST_SUMMARY_SQL = f"""
SELECT count(*) AS n_files, min(path COLLATE "C") AS first_path FROM ({IMAGE_MANIFEST_SQL})
"""


def image_manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of listed files and the smallest path in code-point order."""
    return image_manifest(spark, data_dir).agg(F.count(F.lit(1)).alias("n_files"), F.min("path").alias("first_path"))
