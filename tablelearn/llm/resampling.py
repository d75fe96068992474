"""Draw documents that resemble a target collection, by importance weights of hashed words and word pairs.

Words are runs of letters and digits (all characters beyond ASCII count as letters), with A-Z in lower case.
Each word and each pair of neighbours falls into one of ``BUCKETS`` buckets. A bucket's gain is the logarithm of how much likelier it is
in the target than in the documents; a document weighs the mean gain of its features. A fixed random
number per doc_id is added, and the highest scores are drawn, which samples without replacement in
proportion to the importance weights.

The texts of a batch are joined by a sentinel and searched for words once; where a word stands tells its
document, and pairs that reach across a sentinel are left out. Only the counts of the buckets, as many for any
input, pass through the driver. Ranks come from ranges of scores and the number of rows in each.

Null texts count as empty. Texts without words weigh 0, and those with fewer than ``MIN_WORDS`` words are never
drawn. Equal scores are ordered by doc_id; a null doc_id comes first and draws like an empty one. An empty target
makes all buckets alike but for how common they are in the documents. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, pairwise, repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.texts import slices
from tablelearn.session import run_folder, write_table

BUCKETS = 10_000
MIN_WORDS = 20
#: Percentage of the documents with enough words that is drawn.
SHARE = 25
SEED = 7

_SENTINEL = b"\0"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words handled at once, which bounds the memory that a long text takes.
_AT_ONCE = 1 << 18


def feature_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (buckets, their rows, rows of the words among them) for parts of a column of texts."""
    for first, data, offsets in slices(column):
        raw = data.tobytes()
        joined = _SENTINEL.join(raw[a:b] for a, b in pairwise(offsets)).lower()
        begins = offsets[:-1] + np.arange(len(offsets) - 1)
        matches, last = _WORD.finditer(joined), []
        while part := list(islice(matches, _AT_ONCE)):
            words = [m[0] for m in last + part]
            rows = first + np.searchsorted(begins, [m.start() for m in last + part], "right") - 1
            single = list(map(crc32, words))
            # The checksum of "a b" goes on from that of "a".
            double = np.fromiter(map(crc32, words[1:], map(crc32, repeat(b" "), single)), np.int64, len(words) - 1)
            inside = rows[1:] == rows[:-1]
            own = rows[len(last):]
            yield np.concatenate([single[len(last):], double[inside]]).astype(np.int64) % BUCKETS, np.concatenate([own, rows[1:][inside]]), own
            last = part[-1:]


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many features of all rows of ``texts`` (text) fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _, _ in feature_buckets(batch["text"]):
                total += np.bincount(buckets, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, rounded down."""
    all_source, all_target = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([floor(1000 * log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def rank_by_importance(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = SEED) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, ...): ``doc`` (the row without its text), n_features, weight, score and rank.

    ``rank`` counts the drawn rows from 1 and is null for all others. ``target`` has a column text.
    """
    gains = bucket_gains(count_buckets(docs), count_buckets(target))

    @F.arrow_udf(returnType="struct<n_words:long,n_features:long,weight:long>")
    def weighed(column: pa.Array) -> pa.Array:
        n_words, n_features, total = np.zeros((3, len(column)), np.int64)
        for buckets, rows, words in feature_buckets(column):
            n_words += np.bincount(words, minlength=len(column))
            n_features += np.bincount(rows, minlength=len(column))
            total += np.bincount(rows, gains[buckets], len(column)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_features), pa.array(total // np.maximum(n_features, 1))],
                                          ["n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    rest = [c for c in docs.columns if c != "text"]
    scored = docs.select(F.struct(*rest).alias("doc"), weighed("text").alias("w"), F.floor(-1000 * F.log(-F.log(drawn))).alias("luck"))
    scored = scored.select("doc", "w.n_features", "w.weight", (F.col("w.weight") + F.col("luck")).alias("score"), (F.col("w.n_words") >= MIN_WORDS).alias("fit"))
    # Written once, so that a task that runs again meets the same ranges.
    order = [F.desc("fit"), F.desc("score"), F.col("doc.doc_id")]
    ranged = write_table(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), run_folder(docs.sparkSession, "importance"))

    parts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if("fit").alias("fit_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = parts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
                           F.floor(F.sum("fit_rows").over(Window.partitionBy()) * share / 100).alias("n_drawn"))
    placed = ranged.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy(*order))).join(offsets, "part")
    place = (F.col("before") + F.col("place")).cast("long")
    return placed.select("doc", "n_features", "weight", "score", F.when(place <= F.col("n_drawn"), place).alias("rank"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for the benchmark texts, and the rank of those drawn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ranked = rank_by_importance(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return ranked.select("doc.doc_id", "n_features", "weight", "score", "rank")
