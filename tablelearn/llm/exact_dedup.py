"""Exact duplicate removal by content-defined chunk recipes.

Texts are equal when they are identical after each run of white space becomes one space. Every
text is cut into chunks at places that its own content defines, and each chunk gets a 64-bit
identifier. Chunks are deduplicated by identifier and verified by digest: an identifier that
two different chunks share is replaced by their digests. Texts are then grouped by their ordered
identifier lists, so after the first pass over the texts only short lists move, never texts.

Null counts as empty text. Of equal texts the row with the smallest doc_id stays; rows without an
id stay only where no equal text has one. Rows that repeat both id and text share one verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import run_folder, write_table

#: A chunk ends at the first blank after 400 characters that has a, e or o before it and a to m behind it.
CHUNKS = r"(?s).{400,4000}?[aeo] (?=[a-m])|.{1,4000}"


def normalised(text: Column) -> Column:
    """Text with each run of blanks and control spaces as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256, n_chunks and raw_hash of the text."""
    chunks = F.transform(F.regexp_extract_all("normal", F.lit(CHUNKS), F.lit(0)),
                         lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
    parts = docs.select("doc_id", F.xxhash64("text").alias("raw_hash"), normalised(F.col("text")).alias("normal")).select(
        "doc_id", "raw_hash", F.sha2("normal", 256).alias("text_sha256"), chunks.alias("chunks"))
    parts = write_table(parts, run_folder(docs.sparkSession, "chunk-recipes"))

    distinct = parts.select(F.explode("chunks").alias("c")).groupBy("c.id").agg(
        F.min("c.digest").alias("low"), F.max("c.digest").alias("high"))
    # Of n chunks, about n * n / 2^65 pairs share an identifier, which leaves this list empty or tiny.
    shared = [r["id"] for r in distinct.where("low <> high").select("id").collect()]
    verified = F.transform("chunks", lambda c: F.struct(c["id"], F.when(c["id"].isin(shared), c["digest"]).alias("digest"))) \
        if shared else F.col("chunks.id")
    recipes = parts.select("doc_id", "raw_hash", "text_sha256", F.size("chunks").alias("n_chunks"), verified.alias("recipe"))

    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return recipes.join(groups, "recipe").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "n_chunks", "raw_hash")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the smallest doc_id, any of those if it occurs repeatedly."""
    copies = write_table(find_copies(docs), run_folder(docs.sparkSession, "copies"))
    own = [F.col("doc_id").alias("_id"), F.col("raw_hash").alias("_hash")]
    same_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    first = docs.join(copies.where("not kept").select(*own).distinct(), same_row, "left_anti")
    tied = copies.where("kept").groupBy("text_sha256").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if tied.isEmpty():
        return first
    # Only rows that tie are dealt by their text.
    tied = copies.where("kept").join(tied, "text_sha256", "left_semi").select(*own, F.col("text_sha256").alias("_text")).distinct()
    marked = first.join(tied, same_row, "left")
    return marked.where("_text is null").unionByName(marked.where("_text is not null").dropDuplicates(["_text"])).select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and a digest of its normalised text."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("raw_hash")


DOCUMENT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
