"""Preparation of a training corpus from the documents table, stage by stage.

Every stage takes what its predecessor kept, in the columns of documents, and is written as Parquet
before the next one reads it, so a lost executor never costs more than one stage:

1. ``quality``: texts of high perplexity go.
2. ``exact copies``: of equal texts one stays.
3. ``near copies``: of linked similar texts one stays.
4. ``benchmark passages``: benchmark text is cut out; texts that mainly consist of it go.
5. ``encode``: the texts become token ids, which are decoded again to check them.

Null texts count as empty. Rows are told apart by id and text, so a repeated id takes no other text with it, and of identical
rows one stays. An empty table gives an empty corpus. Other columns pass all stages but the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import bpe, decontaminate, exact_dedup, near_dedup, quality
from tablelearn.session import run_folder, write_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose perplexity is out of line with the texts labelled as good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.drop_poor_texts(docs, labels.where("quality = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each component of similar texts."""
    return near_dedup.drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts, whose length in characters is counted anew."""
    cut = decontaminate.remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in cut.columns else cut


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, by the ranks in the folder that TOKENIZER_DIR names, and whether they decode to its text."""
    codec = bpe.Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    encoded = bpe.encode_texts(docs, codec)
    return encoded.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          (codec.decode(F.col("token_ids")) == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result is the encoded corpus."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
