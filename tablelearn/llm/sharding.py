"""Cut documents into contiguous shards of near equal bytes by global prefix sums.

Documents are ordered by doc_id and spread over partitions by range. Each partition's total gives
the offset at which the next one starts, and running sums inside the partitions do the rest, so no
task sees more than one range. A document goes to the shard in which the middle of its bytes
falls, which puts every cut within half a document of its equal target.

A document's size is the number of UTF-8 bytes of its text plus 1, so null and empty texts have size
1. Rows with the same doc_id are ordered by size and checksum; rows that are alike in all three are
interchangeable. Rows without an id come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.session import run_folder, write_table

N_SHARDS = 16


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, size, text_crc32, shard and its gapless slot in the shard."""
    order = ["doc_id", "size", "text_crc32"]
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    # Written once, so that a task that runs again meets the same ranges.
    ranged = write_table(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
                         run_folder(docs.sparkSession, "shard-ranges"))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    offsets = parts.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                           F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumn("end", F.sum("size").over(inside)).withColumn("row", F.count(F.lit(1)).over(inside)).join(offsets, "part")
    middle = F.col("bytes_before") + F.col("end") - F.col("size") / 2
    placed = placed.select(*order, (F.col("rows_before") + F.col("row")).alias("row"),
                           F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / F.col("total"))).cast("int").alias("shard"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(first, "shard").select(*order, "shard", (F.col("row") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, in 16 shards of near equal bytes."""
    shards = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


DOCUMENT_SHARDS_SQL = """
WITH d AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
s AS (SELECT doc_id, size, sum(size) OVER (ORDER BY doc_id) - size / 2 AS middle, sum(size) OVER () AS total FROM d),
p AS (SELECT doc_id, size, least(15, floor(middle * 16 / total))::INT AS shard FROM s)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM p
"""
